"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

Every tree is a sorted array of long hash strings, one bit for each of its random planes.
A query descends in all trees to the rows that share its longest prefixes, then ascends in
all of them together: each step shortens the prefix and brings more candidates. It stops
when a row as near as its present k-th best would hardly have been missed so far."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.vectors import best_rows, top_matches

NEIGHBOURS = 20
QUERY_EVERY = 20
TREES = 96
BITS = 24
#: Prefix lengths on the way up; at 0 every row is a candidate.
LEVELS = (24, 20, 16, 14, 12, 10, 9, 8, 7, 6, 5, 4, 0)
MISSED = 0.04
SEED = 6


def hash_strings(x: np.ndarray) -> np.ndarray:
    """(trees, rows) hash strings, the first plane's bit highest."""
    planes = np.random.default_rng(SEED).standard_normal((x.shape[1], TREES * BITS)).astype(np.float32)
    out = np.zeros((TREES, len(x)), np.uint32)
    for start in range(0, len(x), 4096):
        bits = (x[start : start + 4096].astype(np.float32) @ planes > 0).reshape(-1, TREES, BITS)
        out[:, start : start + 4096] = (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.uint32))).T
    return out


def search_forest(
    ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's k nearest rows found in one shard.

    One more component makes all rows equally long, so the angle to a query orders them
    as the inner product does. Zero vectors take no part."""
    size = np.linalg.norm(x, axis=1)
    ids, x, size = ids[size > 0], x[size > 0], size[size > 0]
    reach = np.linalg.norm(queries, axis=1)
    asked = np.flatnonzero(reach > 0)
    if not len(ids):
        return
    longest = size.max()
    level = np.sqrt(np.maximum(0, 1 - (size / longest) ** 2))
    codes = hash_strings(np.column_stack([x / longest, level]))
    order = np.argsort(codes, axis=1, kind="stable").astype(np.int32)
    codes = np.take_along_axis(codes, order, axis=1)
    wanted = hash_strings(np.column_stack([queries[asked] / reach[asked, None], np.zeros(len(asked))]))
    edges = np.zeros((len(LEVELS), 2, TREES, len(asked)), np.int32)
    for i, length in enumerate(LEVELS):
        low = wanted >> np.uint32(BITS - length) << np.uint32(BITS - length)
        high = low + np.uint32((1 << (BITS - length)) - 1)
        for tree in range(TREES):
            edges[i, 0, tree] = np.searchsorted(codes[tree], low[tree])
            edges[i, 1, tree] = np.searchsorted(codes[tree], high[tree], side="right")
    met = np.zeros(len(ids), bool)
    for at, query in enumerate(asked.tolist()):
        met[:] = False
        met[np.searchsorted(ids, query_ids[query]) % len(ids)] = own = query_ids[query] in ids[[np.searchsorted(ids, query_ids[query]) % len(ids)]]
        places, scores = np.zeros(0, np.int64), np.zeros(0)
        for i, length in enumerate(LEVELS):
            before = met.copy()
            if length:
                for tree, (a, b) in enumerate(zip(edges[i, 0, :, at].tolist(), edges[i, 1, :, at].tolist())):
                    if b > a:
                        met[order[tree, a:b]] = True
            else:
                met[:] = True
            new = np.flatnonzero(met & ~before)
            if len(new):
                # Summed row by row, so that equal vectors have exactly equal scores.
                places = np.concatenate([places, new])
                scores = np.concatenate([scores, np.einsum("ij,j->i", x[new], queries[query])])
                keep = best_rows(ids[places], scores, k)
                places, scores = places[keep], scores[keep]
            if len(places) == min(k, len(ids) - own):
                alike = 1 - np.arccos(np.clip(scores[-1:] / (longest * reach[query]), -1, 1)) / np.pi
                if not len(alike) or (1 - alike[0] ** length) ** TREES <= MISSED:
                    break
        if len(places):
            yield query, ids[places], scores


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth vector, by inner product."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_matches(table, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS, search_forest, "double")
