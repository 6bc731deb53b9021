"""Mixes sources to target weights by drawing documents in a fixed random order.

Every document has a hash key. Within its source, documents are sorted by it in
ranges of the key; range totals give each range its start, so running word counts
need no task that sees a whole source. A source's budget is filled with whole passes
over it and, in the last one, by the documents before the place where it is used up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.plans.storage import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
SEED = 20
#: Documents a range should hold; the number of ranges follows from a source's documents.
RANGE_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw_key(doc_id: Column, text: Column) -> Column:
    """A document's place in the random order, from 0 to 2^62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id, text), 2)


def source_targets(totals: DataFrame, weights: tuple[int, ...], share: float, passes: int) -> DataFrame:
    """Each source's words to take, from (source, source_size, docs).

    Sources in code point order, null last, get the weights in turn. Targets are
    weight * level, at most `passes` times the source's size; the level is where
    they sum up to `share` of all words. Sorted by size per weight, capped sources
    come first, so running sums show which are capped."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    rank = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = rank.rowsBetween(Window.unboundedPreceding, -1)
    t = totals.withColumn("weight", weight).withColumn("cap", F.lit(passes) * F.col("source_size"))
    t = t.withColumn("need", F.least(F.lit(share), F.lit(float(passes))) * F.sum("source_size").over(every))
    left = F.col("need") - F.coalesce(F.sum("cap").over(before), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    t = t.withColumn("level", left / open_weight)
    # The first source that its share does not fill sets the level for all behind it.
    fits = F.when(F.col("cap") > F.col("weight") * F.col("level"), F.col("level"))
    t = t.withColumn("level", F.first(fits, ignorenulls=True).over(rank))
    target = F.coalesce(F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")), F.col("cap").cast("double"))
    return t.select("source", "source_size", "docs", target.alias("target"))


def mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = MOST_PASSES
) -> DataFrame:
    """doc_id, source, key, size, source_size, target and taken, one row per input row.

    `taken` counts the words the mix takes of a document, repeats included: its size
    for every whole pass, and in the last pass all of it, none, or a part of the one
    document at the cut. Equal keys are ordered by doc_id and size. Blank and null
    texts have no words and give none; an empty table gives no rows."""
    sized = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw_key(F.col("doc_id"), F.col("text")).alias("key"))
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = materialize(source_targets(totals, weights, share, passes))
    ranges = F.ceil(F.col("docs") / RANGE_ROWS)
    placed = sized.withColumnRenamed("source", "_source").join(
        F.broadcast(targets) if targets.count() <= 10_000 else targets, F.col("_source").eqNullSafe(F.col("source"))
    ).drop("_source").withColumn("range", F.floor(F.col("key") / F.lit(2.0**62) * ranges))
    starts = placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(
        F.col("source").alias("_source"), F.col("range").alias("_range"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    run = placed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    run = run.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor(F.col("target")) - whole * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start") - F.col("before")))
    return run.select(
        "doc_id", "source", "key", "size", "source_size", "target", (whole * F.col("size") + part).cast("long").alias("taken")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the default mix of all sources takes."""
    return mix(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken")


def drawn(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = MOST_PASSES) -> DataFrame:
    """The mixed documents with their own columns, each as often as the mix takes it.

    The document at a source's cut comes whole if at least half of it is taken.
    Blank documents add no words and are left out."""
    cuts = mix(docs, weights, share, passes).where("size > 0")
    times = F.floor(F.col("taken") / F.col("size") + 0.5)
    # A source's last pass ends at one key, so the texts need no shuffle.
    by_source = materialize(
        cuts.withColumn("times", times)
        .groupBy("source")
        .agg(F.min("times").alias("_least"), F.max("times").alias("_most"), F.max(F.struct("times", "key")).getField("key").alias("_cut"))
        .withColumnRenamed("source", "_source")
    )
    count = F.when(draw_key(F.col("doc_id"), F.col("text")) <= F.col("_cut"), F.col("_most")).otherwise(F.col("_least"))
    kept = docs.where(word_count(F.col("text")) > 0).join(
        F.broadcast(by_source) if by_source.count() <= 10_000 else by_source, F.col("source").eqNullSafe(F.col("_source"))
    )
    return kept.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), count.cast("int")))).select(*docs.columns)
