"""Connected components against union-find, on shapes that converge slowly."""

import random

from shopsignal.operators.graph import connected_components


def test_shuffled_chain_star_and_strays(spark):
    r = random.Random(2)
    ids = r.sample(range(10_000), 1000)
    edges = [*zip(ids, ids[1:]), *((20_000, 20_000 + i) for i in range(1, 300)), (5, 5), (None, 3)]
    edges += edges[:50]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == dict.fromkeys(ids, min(ids)) | {20_000 + i: 20_000 for i in range(300)}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
