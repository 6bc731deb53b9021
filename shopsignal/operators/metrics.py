"""Exact ranking metrics for a score against a 0/1 label.

Both metrics only need, for each distinct score, how many positives and
negatives lie strictly below it. That is a prefix sum over distinct scores,
computed with `ranking.cumulative_before` (range-bucketed, no single-task
window), so the work stays spread over the cluster however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.ranking import cumulative_before


def _per_score(df: DataFrame, score: str, label: str) -> DataFrame:
    d = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    return d.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_auc(df: DataFrame, score: str, label: str, buckets: int | None = None) -> DataFrame:
    """One row: positives, negatives and the AUC, i.e. the share of (positive,
    negative) pairs where the positive scores higher, ties counting one half."""
    c = cumulative_before(_per_score(df, score, label), "score", {"neg": "neg"}, None, (), buckets)
    agg = c.agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)).cast("double").alias("_pairs"),
    )
    return agg.select(
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
    )


def threshold_table(df: DataFrame, score: str, label: str, buckets: int | None = None) -> DataFrame:
    """Precision, recall and F1 when predicting positive for score >= t, for every
    distinct score t; `is_best` marks the greatest F1, ties to the higher t."""
    c = cumulative_before(_per_score(df, score, label), "score", {"pos": "pos", "neg": "neg"}, None, (), buckets)
    m = c.select(
        F.col("score").alias("threshold"),
        (F.col("pos_total") - F.col("pos_before")).cast("long").alias("tp"),
        (F.col("neg_total") - F.col("neg_before")).cast("long").alias("fp"),
        F.col("pos_before").cast("long").alias("fn"),
    )
    m = m.withColumns(
        {
            "precision": F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")),
            "recall": F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")),
            "f1": F.try_divide((2 * F.col("tp")).cast("double"), 2 * F.col("tp") + F.col("fp") + F.col("fn")),
        }
    )
    best = m.select(F.max(F.struct(F.coalesce("f1", F.lit(-1.0)), "threshold")).alias("_b")).select(
        F.col("_b.threshold").alias("_bt")
    )
    return m.join(F.broadcast(best), m["threshold"] == best["_bt"], "left").select(
        "threshold", "tp", "fp", "fn", "precision", "recall", "f1", F.col("_bt").isNotNull().alias("is_best")
    )


def best_f1(df: DataFrame, score: str, label: str) -> float | None:
    """The greatest F1 over all thresholds, as a Python number."""
    row = threshold_table(df, score, label).agg(F.max("f1")).first()
    return None if row is None else row[0]


def auc_value(df: DataFrame, score: str, label: str) -> float | None:
    row = roc_auc(df, score, label).first()
    return None if row is None else row["auc"]
