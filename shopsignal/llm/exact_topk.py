"""Exact top-k search by integer inner product, reading sorted lists without random access.

Every component has a list of all rows by value. A query reads the lists of its positive
weights from the top and those of its negative weights from the bottom, in strides. What a
row has shown so far, plus the least and the most that the unread rest of the lists still
allows, bounds its score. When few rows can still reach the k-th best lower bound, reading
stops and their scores are resolved. Queries of one block read together, so each stride is
a few matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.vectors import best_rows, top_matches

BEST = 20
QUERY_EVERY = 20
SCALE = 64
#: Shares of each list read before bounds are compared; after the last, all is read.
STRIDES = (0.05, 0.25, 0.5, 0.75, 0.9)
TOGETHER = 128


def whole(x: np.ndarray) -> np.ndarray:
    """Components as integers, kept as doubles: exact while scores stay under 2^53."""
    return np.floor(SCALE * x)


def search_lists(
    ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's k best rows of one shard."""
    x, queries = whole(x), whole(queries)
    exact_in_single = x.shape[1] * np.abs(x).max() * max(1, np.abs(queries).max(initial=0)) < 2**23
    x, queries = (v.astype(np.float32 if exact_in_single else np.float64) for v in (x, queries))
    lists = np.sort(x, axis=0)
    bottom, top = lists[0], lists[-1]
    own = np.searchsorted(ids, query_ids)
    own = np.where(ids[own % len(ids)] == query_ids, own, -1)
    waiting = np.arange(len(queries))
    for share in STRIDES:
        if not len(waiting) or len(ids) <= 2 * k:
            break
        depth = min(len(ids) - 1, int(share * len(ids)))
        high, low = lists[-1 - depth], lists[depth]
        above, below = np.maximum(x - high, 0).T, np.minimum(x - low, 0).T
        shown_above, shown_below = ((x - bottom) * (x >= high)).T, ((x - top) * (x <= low)).T
        left = []
        for start in range(0, len(waiting), TOGETHER):
            some = waiting[start : start + TOGETHER]
            u, d = np.maximum(queries[some], 0), np.minimum(queries[some], 0)
            most = u @ above + d @ below + (u @ high + d @ low)[:, None]
            least = u @ shown_above + d @ shown_below + (u @ bottom + d @ top)[:, None]
            hidden = np.flatnonzero(own[some] >= 0)
            least[hidden, own[some[hidden]]] = -np.inf
            most[hidden, own[some[hidden]]] = -np.inf
            sure = np.partition(least, least.shape[1] - k, axis=1)[:, -k]
            open_ = most >= sure[:, None]
            few = open_.sum(axis=1) <= max(4 * k, len(ids) // 16)
            for row in np.flatnonzero(few).tolist():
                near = np.flatnonzero(open_[row])
                yield from resolved(int(some[row]), ids[near], x[near] @ queries[some[row]], k)
            left.append(some[~few])
        waiting = np.concatenate(left)
    for start in range(0, len(waiting), TOGETHER):
        some = waiting[start : start + TOGETHER]
        scores = queries[some] @ x.T
        for row, at in enumerate(some.tolist()):
            rest = np.delete(np.arange(len(ids)), own[at]) if own[at] >= 0 else slice(None)
            yield from resolved(at, ids[rest], scores[row][rest], k)


def resolved(query: int, ids: np.ndarray, scores: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    if len(ids):
        best = best_rows(ids, scores, k)
        yield query, ids[best], scores[best].astype(np.int64)


def highest_scores(spark: SparkSession, root: str) -> DataFrame:
    """The 20 rows with the highest integer inner products for every twentieth vector."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_matches(table, F.col("vec_id") % QUERY_EVERY == 0, BEST, search_lists, "long")
