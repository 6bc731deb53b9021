"""Seeded, partition-independent sampling: stratified splits, class weights and
column permutations.

Randomness comes from an MD5 of (seed, salt, row key), never from `rand()`,
whose stream depends on how rows happen to be partitioned. Exact counts come
from `ranking.row_positions`, which never funnels a class into one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions import seeded_order_key
from shopsignal.operators.ranking import ceil_fraction, row_positions


def stratified_split(
    df: DataFrame, label: str, key: str, p: float | Fraction = 0.9, seed: int = 1234, buckets: int | None = None
) -> DataFrame:
    """Add `is_train`: for each label value with n rows, exactly ceil(p*n) rows
    (the first by the seeded order of their key) train; the rest are the holdout."""
    d = df.withColumn("_h", seeded_order_key(seed, key, "split"))
    ranked = row_positions(d, "_h", label, (key,), buckets)
    return ranked.withColumn("is_train", F.col("_pos") < ceil_fraction(p, F.col("_n"))).drop("_h", "_pos", "_n")


def at_most(df: DataFrame, label: str, key: str, most: int, seed: int = 1234) -> DataFrame:
    """All rows, or a seeded share of each label value of about `most` rows in total."""
    rows = df.count()
    if rows <= most:
        return df
    share = stratified_split(df, label, key, Fraction(most, rows), seed)
    return share.where("is_train").drop("is_train")


def class_weights(split: DataFrame, label: str) -> DataFrame:
    """Per label value: training rows and the weight n / (classes * rows) that gives
    every class the same total weight. One row per class, so it is safe to broadcast."""
    per = split.where(F.col("is_train")).groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    total = per.select(F.sum("train_rows")).scalar()
    classes = per.select(F.count(F.lit(1))).scalar()
    return per.withColumn("weight", (total / (classes * F.col("train_rows"))).cast("double"))


def with_class_weights(split: DataFrame, label: str) -> DataFrame:
    w = class_weights(split, label).select(label, "weight")
    return split.join(F.broadcast(w), label, "left")


def permute_columns(
    df: DataFrame, key: str, columns: list[str] | tuple[str, ...], seed: int = 1234, buckets: int | None = None
) -> DataFrame:
    """Shuffle each listed column independently over all rows, keeping its multiset
    of values (NULLs included). Row i of the output takes the value held by the
    row whose seeded "source" rank equals row i's seeded "target" rank; both
    ranks are exact, so the result is a true permutation and repeats exactly
    for a seed whatever the partitioning."""
    out = df
    for c in columns:
        target = row_positions(
            df.select(key).withColumn("_h", seeded_order_key(seed, key, f"{c}:target")), "_h", None, (key,), buckets
        ).select(key, F.col("_pos").alias("_rank"))
        source = row_positions(
            df.select(key, c).withColumn("_h", seeded_order_key(seed, key, f"{c}:source")), "_h", None, (key,), buckets
        ).select(F.col("_pos").alias("_rank"), F.col(c).alias("_v"))
        moved = target.join(source, "_rank").select(key, F.col("_v").alias(c))
        out = out.drop(c).join(moved, key)
    return out.select(*df.columns)
