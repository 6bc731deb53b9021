"""Runs a set of query vectors against all rows of a vector table, in blocks.

Queries are collected in blocks of a fixed size and broadcast; every task searches its
own rows, one shard of bounded size at a time, and returns only its best ones, which
are merged by query."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.plans.storage import materialize

QUERY_BLOCK = 8192
SHARD_ROWS = 1 << 15


def usable(ids: pa.Array, vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors (in double precision) of the rows with an id and `width` finite components."""
    good = pc.and_(pc.is_valid(ids), pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False))
    ids, vectors = ids.filter(good), vectors.filter(good)
    x = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    fine = np.isfinite(x).all(axis=1)
    return ids.to_numpy(zero_copy_only=False)[fine], x[fine]


def best_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(ids) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        among = np.flatnonzero(scores >= least)
    else:
        among = np.arange(len(ids))
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def top_matches(table: DataFrame, is_query: Column, k: int, search: Search, score_type: str) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best rows by `search`.

    `search` gets a shard's ids and vectors and the queries' ids and vectors, and yields
    each query's place with the ids and scores of its best rows there. Rows with the
    query's own vec_id are no candidates; repeated ids count once. Vectors that are null,
    hold null or non-finite components, or have another length than most take no part."""
    spark = table.sparkSession
    rows = table.select("vec_id", "embedding")
    width = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kind = rows.schema["vec_id"].dataType.simpleString()
    shape = f"query_id {kind}, vec_id {kind}, score {score_type}"
    if width is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score {score_type}")
    width = width["n"]
    asked = rows.where(is_query)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"]).toArrow().combine_chunks()
        query_ids, queries = (
            usable(own.column("vec_id").combine_chunks(), own.column("embedding").combine_chunks(), width)
            if own.num_rows
            else (np.zeros(0, np.int64), np.zeros((0, width)))
        )
        sent = spark.sparkContext.broadcast((query_ids, queries))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            query_ids, queries = sent.value

            def searched(parts: list) -> Iterator[pa.RecordBatch]:
                ids, x = (np.concatenate(p) for p in zip(*parts))
                if not len(ids) or not len(query_ids):
                    return
                ids, once = np.unique(ids, return_index=True)
                hits = list(search(ids, x[once], query_ids, queries, k))
                names = np.repeat(query_ids[[q for q, _, _ in hits]], [len(i) for _, i, _ in hits])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(np.concatenate([i for _, i, _ in hits])), pa.array(np.concatenate([s for _, _, s in hits]))],
                    names=["query_id", "vec_id", "score"],
                )

            parts, held = [], 0
            for batch in batches:
                parts.append(usable(batch.column("vec_id"), batch.column("embedding"), width))
                held += batch.num_rows
                if held >= SHARD_ROWS:
                    yield from searched(parts)
                    parts, held = [], 0
            if parts:
                yield from searched(parts)

        best = rows.mapInArrow(run, shape).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(materialize(best) if blocks > 1 else best)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("query_id", "rank", "vec_id", "score")
