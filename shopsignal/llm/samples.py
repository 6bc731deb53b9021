"""Bounded samples of texts, and models that a single task fits on them.

Only a fitted model comes back to Spark's driver, however long the texts are."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most bytes of text in a sample. A text of more than a 64th of that is never drawn.
SAMPLE_BYTES = 1 << 25


def drawing_order() -> list[Column]:
    return [F.xxhash64(F.lit("sample"), "doc_id"), F.col("doc_id")]


def bounded(texts: DataFrame, rows: int, most_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """The first of some drawn texts, at most `rows` and `most_bytes`; callers draw few."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    so_far = Window.orderBy(*drawing_order(), "text").rowsBetween(Window.unboundedPreceding, 0)
    ranked = texts.where(size <= most_bytes // 64).withColumns(
        {"_rows": F.count(F.lit(1)).over(so_far), "_bytes": F.sum(size).over(so_far)}
    )
    return ranked.where((F.col("_rows") <= rows) & (F.col("_bytes") <= most_bytes)).drop("_rows", "_bytes")


def sample(docs: DataFrame, rows: int, among: Column | None = None) -> DataFrame:
    """(doc_id, text) of at most `rows` documents, the same ones on every run.

    Documents come in the order of a hash of their id. Only ids are sorted; texts are
    fetched for the chosen ones alone. Rows with a null doc_id are left out, and documents
    without a row for which `among` holds."""
    wanted = docs if among is None else docs.where(among)
    ids = wanted.where(F.col("doc_id").isNotNull()).select("doc_id").distinct().orderBy(*drawing_order()).limit(rows)
    return bounded(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi"), rows)


def fitted_in_task(rows: DataFrame, fit: Callable[[list[dict]], Any]) -> Any:
    """What `fit` makes of all rows, in the order of their doc_id, in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [row for batch in batches for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit(found))]})

    gathered = rows.repartition(1).sortWithinPartitions("doc_id")
    done = gathered.mapInArrow(run, "model binary").collect()
    return pickle.loads(done[0]["model"]) if done else fit([])
