"""Compares how often the sources of a language use its terms.

A term's share in a source is smoothed and kept as an integer, so all sums are exact. Two
sources differ by the sum of |p - q| over all terms of their language. Most terms occur in
few sources, so that sum starts from what two sources without any term would give, and only
terms that occur are put right:

- A term's row is the path of the sources that hold it, in order, with their shares. Equal
  paths are one row with a multiplicity, and sorted rows form a frequent-pattern tree: what
  two neighbours share at the front are the same nodes.
- A node corrects its source against each source that lacks the term, and against each
  ancestor once, for all terms below it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.llm.blocks import KEPT_WORDS, Numbers, text_slices
from shopsignal.plans.storage import new_location, write_table

#: Terms are runs of letters: A-Z, which count as a-z, and all characters beyond ASCII.
LETTERS = bytes(c if c > 127 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SCALE, ADDED = 1_000_000_000, 5
#: Words that a task gathers before it hands on their counts.
BLOCK_WORDS = 1 << 22
#: Entries of the path table that are looked at together.
BLOCK_ENTRIES = 1 << 20


class TermCounts:
    """Counts terms per group of documents, and the documents that hold them."""

    def __init__(self) -> None:
        self.terms, self.groups = Numbers(), Numbers()
        self.code: list[np.ndarray] = []
        self.lengths: list[int] = []
        self.group: list[int] = []
        self.words = 0

    def add(self, texts: list[bytes], groups: list[tuple[str, str]]) -> None:
        for text, group in zip(texts, groups):
            own = text.translate(LETTERS).split()
            self.code.append(self.terms.of(own))
            self.lengths.append(len(own))
            self.group.append(self.groups[group])
            self.words += len(own)

    def full(self) -> bool:
        return self.words > BLOCK_WORDS or len(self.terms) > KEPT_WORDS

    def batch(self) -> pa.RecordBatch:
        """(lang, source, term, occurrences, documents), and starts anew."""
        width = max(1, len(self.terms))
        document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        held, times = np.unique(document * width + np.concatenate([np.zeros(0, np.int64), *self.code]), return_counts=True)
        pair = np.array(self.group, np.int64)[held // width] * width + held % width
        order = np.argsort(pair, kind="stable")
        pair, starts, documents = np.unique(pair[order], return_index=True, return_counts=True)
        lang, source = (pa.array([g[i] for g in self.groups], pa.string()) for i in (0, 1))
        terms = pa.array(list(self.terms), pa.binary()).cast(pa.string())
        found = pa.RecordBatch.from_arrays(
            [
                lang.take(pa.array(pair // width)),
                source.take(pa.array(pair // width)),
                terms.take(pa.array(pair % width)),
                pa.array(np.add.reduceat(times[order], starts) if len(starts) else times),
                pa.array(documents),
            ],
            names=["lang", "source", "term", "occurrences", "documents"],
        )
        self.__init__()
        return found


def counted_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = TermCounts()
    for batch in batches:
        for part, texts in text_slices(batch):
            counts.add(texts, list(zip(part.column("lang").to_pylist(), part.column("source").to_pylist())))
            if counts.full():
                yield counts.batch()
    if counts.words:
        yield counts.batch()


def share(count: Column | int, spread: Column) -> Column:
    """A smoothed share in billionths, from 1. `spread` is null where no term is kept."""
    smoothed = (F.lit(count) if isinstance(count, int) else count).cast("decimal(20,0)") + F.lit(ADDED)
    whole = F.call_function("div", smoothed * F.lit(SCALE).cast("decimal(10,0)"), spread.cast("decimal(20,0)"))
    return whole.cast("long") + 1


def tree_corrections(at: np.ndarray, value: np.ndarray, size: np.ndarray, times: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """(sources, sources) corrections of sorted paths; add its transpose for both orders.

    A path has `size` entries, each a source and its share, and stands for `times` terms.
    `zero` has the sources' shares without an occurrence."""
    rows, width = len(size), int(size.max())
    place = np.arange(width)
    there = place < size[:, None]
    source, share_ = np.zeros((rows, width), np.int64), np.zeros((rows, width), np.int64)
    source[there], share_[there] = at, value
    same = (source[1:] == source[:-1]) & (share_[1:] == share_[:-1]) & there[1:] & there[:-1]
    shared = np.append(0, np.logical_and.accumulate(same, axis=1).sum(axis=1))
    # A path's entries beyond those that it shares with the one before are new nodes.
    fresh = there & (place >= shared[:, None])
    node = np.maximum.accumulate(np.where(fresh, np.arange(rows)[:, None], 0), axis=0)
    terms = np.zeros((rows, width), np.int64)
    np.add.at(terms, (node[there], np.broadcast_to(place, there.shape)[there]), np.repeat(times, size))
    out = np.zeros((len(zero), len(zero)), np.int64)
    for i in range(width):
        own = np.flatnonzero(fresh[:, i])
        s, p, n = source[own, i], share_[own, i], terms[own, i]
        alone = np.abs(p[:, None] - zero) - np.abs(zero[s][:, None] - zero)
        np.add.at(out, s, alone * n[:, None])
        for j in range(i):
            r, q = source[own, j], share_[own, j]
            both = np.abs(p - q) - np.abs(p - zero[r]) - np.abs(zero[s] - q) + np.abs(zero[s] - zero[r])
            np.add.at(out, (s, r), both * n)
    return out


def corrected_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, a, b, correction) summed over each language's paths in a task."""
    lang, sums = None, np.zeros((0, 0), np.int64)

    def done() -> pa.RecordBatch:
        a, b = np.nonzero(sums)
        return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(a), pa.string()), "a": a, "b": b, "correction": sums[a, b]})

    for batch in batches:
        names = batch.column("lang").to_pylist()
        edges = [0, *[i for i in range(1, len(names)) if names[i] != names[i - 1]], len(names)]
        for start, stop in zip(edges, edges[1:]):
            zero = np.array(batch.column("zero")[start].as_py(), np.int64)
            if names[start] != lang:
                if len(sums):
                    yield done()
                lang, sums = names[start], np.zeros((len(zero), len(zero)), np.int64)
            step = max(1, BLOCK_ENTRIES // len(zero))
            for first in range(start, stop, step):
                part = batch.slice(first, min(step, stop - first))
                path = part.column("path")
                entries = path.flatten()
                size = path.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                at, value = (entries.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                found = tree_corrections(at, value, size, part.column("times").to_numpy(), zero)
                sums += found + found.T
    if len(sums):
        yield done()


class SourceAudit:
    """The sources of every language, and the terms that enough of its documents hold.

    Null text, lang and source are empty ones; every row is a document of its own."""

    def __init__(self, docs: DataFrame, least_documents: int = LEAST_DOCUMENTS):
        spark = docs.sparkSession
        blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
        counts = docs.select(blank("lang"), blank("source"), blank("text")).mapInArrow(
            counted_batches, "lang string, source string, term string, occurrences long, documents long"
        )
        per_source = counts.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents"))
        # One row per kept term; it holds as many entries as the language has sources.
        terms = per_source.groupBy("lang", "term").agg(
            F.sum("documents").alias("documents"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("used")
        )
        terms = terms.where(F.col("documents") >= least_documents).drop("documents")
        self.terms = write_table(terms, new_location(spark, "source-terms"))
        sums = self.terms.select("lang", F.explode("used").alias("u")).groupBy("lang", F.col("u.source").alias("source")).agg(F.sum("u.n").alias("words"))
        kept = self.terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
        sources = docs.select(blank("lang"), blank("source")).distinct().join(sums, ["lang", "source"], "left").join(kept, "lang", "left")
        spread = F.coalesce("words", F.lit(0)) + F.lit(ADDED) * F.col("kept")
        # (lang, source, kept, spread, zero): the share of a source without an occurrence.
        self.sources = write_table(
            sources.select("lang", "source", "kept", spread.alias("spread")).withColumn("zero", share(0, F.col("spread"))),
            new_location(spark, "source-spreads"),
        )

    def _languages(self) -> DataFrame:
        """One row per language: its sources in order, and all its words."""
        own = F.sort_array(F.collect_list(F.struct("source", "spread", "zero")))
        whole = F.sum(F.col("spread") - F.lit(ADDED) * F.col("kept")) + F.lit(ADDED) * F.first("kept")
        return self.sources.where("kept is not null").groupBy("lang").agg(own.alias("own"), whole.alias("whole"))

    def distances(self) -> DataFrame:
        """(lang, source, other, value): the sum of |p - q| over the language's terms, for
        every two sources in both orders."""
        at = lambda u: F.array_position(F.col("own.source"), u["source"]).cast("int")
        entry = lambda u: F.struct((at(u) - 1).alias("at"), share(u["n"], F.element_at("own", at(u))["spread"]).alias("value"))
        paths = (
            self.terms.join(self._languages(), "lang")
            .select("lang", F.sort_array(F.transform("used", entry)).alias("path"), F.col("own.zero").alias("zero"))
            .groupBy("lang", "path", "zero")
            .agg(F.count(F.lit(1)).alias("times"))
        )
        sorted_paths = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
        corrections = sorted_paths.mapInArrow(
            corrected_batches, "lang string, a long, b long, correction long"
        )
        corrections = corrections.groupBy("lang", "a", "b").agg(F.sum("correction").alias("correction"))
        named = self._languages().select("lang", F.posexplode("own.source").alias("at", "source"))
        corrections = corrections.join(named.toDF("lang", "a", "source"), ["lang", "a"]).join(named.toDF("lang", "b", "other"), ["lang", "b"])
        pairs = self.sources.join(self.sources.select("lang", F.col("source").alias("other"), F.col("zero").alias("other_zero")), "lang")
        apart = F.coalesce(F.col("kept") * F.abs(F.col("zero") - F.col("other_zero")), F.lit(0))
        return (
            pairs.where("source != other")
            .join(corrections, ["lang", "source", "other"], "left")
            .select("lang", "source", "other", (apart + F.coalesce("correction", F.lit(0))).alias("value"))
        )

    def surplus_terms(self) -> DataFrame:
        """(lang, source, term, value): by how much a source's share of a term that it holds
        exceeds the whole language's."""
        entries = self.terms.select("lang", "term", "total", F.explode("used").alias("u")).select("lang", "term", "total", "u.*")
        spreads = self.sources.select("lang", "source", "spread")
        known = entries.join(spreads, ["lang", "source"]).join(self._languages().select("lang", "whole"), "lang")
        value = share(F.col("n"), F.col("spread")) - share(F.col("total"), F.col("whole"))
        return known.select("lang", "source", "term", value.alias("value")).where("value > 0")


def source_report(docs: DataFrame, top: int = TOP_TERMS, **options) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source is from each other one
    of its language (`pair`), and the `top` terms it uses more than the language (`term`).

    Larger values come first, equal ones in the byte order of the item. A language without
    kept terms has pairs of value 0; an empty table gives no rows."""
    audit = SourceAudit(docs, **options)
    pairs = audit.distances().select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    terms = audit.surplus_terms().select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Which sources of the documents write differently from the others, and in which terms."""
    return source_report(spark.read.parquet(f"{root}/documents.parquet"))
