"""Removes lines that an earlier document already holds, in Spark expressions only.

Documents arrive in batches, in the order of their ids. The store of lines seen so far is
a few runs: tables of line hashes, each with the first document that holds the line,
bucketed and sorted by hash. A batch's own hashes are merged against every run, and those
in none of them become the next run. When a level has its fill of runs, they are merged
into one of the next level, so a batch never meets more than a few runs per level.

A line stays where its first document is the one it stands in. That match is on hash and
document together, so a line that a third of all documents share is spread over all tasks."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import whitespace_trimmed
from shopsignal.plans.storage import new_location, write_table

#: Shorter lines, in code points, are never removed.
LEAST_LENGTH = 10
BATCHES = 6
RUNS_PER_LEVEL = 3
HASH = ["hash_a", "hash_b"]


def line_key(line: Column) -> Column:
    """What makes two lines the same: no white space around them, A-Z counting as a-z.

    `lower` changes other letters too, but is much faster where a line is plain ASCII."""
    line = whitespace_trimmed(line)
    plain = F.octet_length(line) == F.length(line)
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def hashed_lines(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(doc_id, version, place, hash_a, hash_b) of every line that is long enough.

    `place` counts from 1; `version` tells texts apart that share a doc_id."""
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    key = line_key(F.col("line"))
    return lines.where(F.length(whitespace_trimmed("line")) >= least_length).select(
        "doc_id", "version", (F.col("place") + 1).alias("place"), F.xxhash64(F.lit("a"), key).alias("hash_a"), F.xxhash64(F.lit("b"), key).alias("hash_b")
    )


class LineRuns:
    """The lines seen so far, as sorted runs in levels.

    Runs are tables of the session's catalog, as only those keep their buckets; `close`
    takes them out of the catalog."""

    def __init__(self, spark: SparkSession, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.runs_per_level = spark, runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> None:
        """Adds the lines of a batch that no run holds yet, each with its smallest doc_id."""
        fresh = lines.groupBy(*HASH).agg(F.min("doc_id").alias("doc_id"))
        for run in self.runs():
            fresh = fresh.join(run.select(*HASH).hint("merge"), HASH, "left_anti")
        self.levels[0].append(self._stored(fresh))
        for i, level in enumerate(self.levels):
            if len(level) >= self.runs_per_level:
                self._compact(i)

    def _compact(self, i: int) -> None:
        """Merges a level's runs, which share no line, into one run of the next level."""
        merged, *others = map(self.spark.table, self.levels[i])
        for run in others:
            merged = merged.unionByName(run)
        if i + 1 == len(self.levels):
            self.levels.append([])
        self.levels[i + 1].append(self._stored(merged))
        self._forget(self.levels[i])
        self.levels[i] = []

    def _stored(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = run.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
        writer.option("path", new_location(self.spark, "line-runs")).saveAsTable(name)
        return name

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        for level in self.levels:
            self._forget(level)
        self.levels = [[]]


def in_batches(docs: DataFrame, lines: DataFrame, batches: int) -> list[DataFrame]:
    """`lines`, stored and cut into ranges of doc_id with about as many documents each."""
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []
    batch = sum((F.col("doc_id") > b).cast("int") for b in bounds) if bounds else F.lit(0)
    stored = write_table(lines.withColumn("batch", batch), new_location(docs.sparkSession, "lines"), ["batch"])
    return [stored.where(F.col("batch") == i).drop("batch") for i in range(len(bounds) + 1)]


def repeated_lines(docs: DataFrame, batches: int = BATCHES, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(doc_id, version, places): where a document repeats lines of one with a smaller id."""
    seen = LineRuns(docs.sparkSession)
    try:
        arrived = in_batches(docs, hashed_lines(docs, least_length), batches)
        for batch in arrived:
            seen.add(batch)
        lines, (first, *others) = arrived[0], seen.runs()
        for batch in arrived[1:]:
            lines = lines.unionByName(batch)
        for run in others:
            first = first.unionByName(run)
        places = lines.join(first, [*HASH, "doc_id"], "left_anti").groupBy("doc_id", "version").agg(
            F.array_sort(F.collect_set("place")).alias("places")
        )
        return write_table(places, new_location(docs.sparkSession, "repeated-lines"))
    finally:
        seen.close()


def kept_lines(lines: Column, places: Column) -> Column:
    """The lines without those at `places` (sorted, from 1), as the stretches between them."""
    edges = F.concat(F.array(F.lit(0)), places, F.array(F.size(lines) + 1))
    stretch = lambda edge, i: F.slice(lines, edge + 1, F.get(edges, i + 1) - edge - 1)
    return F.flatten(F.transform(F.slice(edges, 1, F.size(places) + 1), stretch))


def with_kept_lines(docs: DataFrame, **options) -> DataFrame:
    """(doc, n_lines, n_dropped, kept): every row as a struct, its number of lines before
    and of those removed, and its text without them.

    Lines count as the same without white space around them and in any case of A-Z. Those of
    at least `least_length` code points that several documents hold stay only in the one with
    the smallest doc_id, there as often as they stand. A null text is one empty line. Rows
    that share a doc_id are one document; rows without one keep all lines and take none from
    others. An empty table gives no rows."""
    repeated = repeated_lines(docs.select("doc_id", "text"), **options)
    rows = docs.select(F.struct("*").alias("doc"))
    same = (F.col("doc.doc_id") == repeated["doc_id"]) & (F.xxhash64("doc.text") == repeated["version"])
    lines = F.split(F.coalesce("doc.text", F.lit("")), "\n")
    return rows.join(repeated, same, "left").select(
        "doc",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.coalesce("doc.text", F.lit("")))
        .otherwise(F.array_join(kept_lines(lines, F.col("places")), "\n"))
        .alias("kept"),
    )


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """The same rows and columns, `text` without the lines that earlier documents hold."""
    return with_kept_lines(docs, **options).select(
        *[F.col("kept").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    )


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to earlier ones, with a digest of what it keeps."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_kept_lines(docs).select(F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
