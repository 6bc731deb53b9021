"""Exact distributed helpers against brute force on small inputs the tests build."""

import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsignal.operators import metrics as MT
from shopsignal.operators import sampling as SP
from shopsignal.operators.ranking import cumulative_before, order_statistics, row_positions


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50), st.integers(0, 9)), min_size=1, max_size=60),
    st.sampled_from([1, 3, 8]),
)
def test_cumulative_before_matches_brute_force(spark, rows, buckets):
    data = [(i, g, v, w) for i, (g, v, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g int, v long, w long").repartition(3)
    got = {
        r["id"]: (r["w_before"], r["w_total"])
        for r in cumulative_before(df, "v", {"w": "w"}, "g", ("id",), buckets).collect()
    }
    for i, g, v, w in data:
        before = sum(w2 for j, g2, v2, w2 in data if g2 == g and (v2, j) < (v, i))
        total = sum(w2 for _, g2, _, w2 in data if g2 == g)
        assert got[i] == (before, total)


def test_row_positions_without_groups_are_a_permutation(spark):
    df = spark.range(0, 500).withColumn("v", (F.col("id") * 7919) % 1000)
    pos = [r["_pos"] for r in row_positions(df, "v", None, ("id",), 16).collect()]
    assert sorted(pos) == list(range(500))


def test_order_statistics_with_hot_value(spark):
    # One value holds most of the rows: the discrete quantiles must still be exact.
    values = [5] * 70 + list(range(100, 130))
    vc = spark.createDataFrame([(v,) for v in values], "x long").groupBy("x").agg(F.count("*").alias("c"))
    pos = {j: F.floor((F.col("_n") * j + 3) / 4) for j in (1, 2, 3)}
    got = {r["j"]: r["value"] for r in order_statistics(vc, "x", "c", pos, None, 4).collect()}
    s = sorted(values)
    n = len(s)
    assert got == {j: s[math.ceil(j * n / 4) - 1] for j in (1, 2, 3)}


@settings(max_examples=5, deadline=None)
@given(st.integers(1, 40), st.integers(1, 40), st.integers(0, 10_000))
def test_stratified_split_is_exact_and_repeatable(spark, neg, pos, seed):
    rows = [(i, 0) for i in range(neg)] + [(10_000 + i, 1) for i in range(pos)]
    df = spark.createDataFrame(rows, "k long, y int")
    a = SP.stratified_split(df.repartition(4), "y", "k", 0.9, seed).collect()
    b = SP.stratified_split(df.repartition(1), "y", "k", 0.9, seed).collect()
    assert sorted(a) == sorted(b)
    for label, n in ((0, neg), (1, pos)):
        train = sum(1 for r in a if r["y"] == label and r["is_train"])
        assert train == math.ceil(Fraction(9, 10) * n)


def test_split_counts_and_weights_from_fixture(spark):
    # 25 negatives and 11 positives at p = 0.9: 23 and 10 train rows, weights 33/46 and 33/20.
    rows = [(i, 0) for i in range(25)] + [(100 + i, 1) for i in range(11)]
    split = SP.stratified_split(spark.createDataFrame(rows, "k long, y int"), "y", "k", 0.9, 1234)
    w = {r["y"]: (r["train_rows"], r["weight"]) for r in SP.class_weights(split, "y").collect()}
    assert w[0][0] == 23 and w[1][0] == 10
    assert abs(w[0][1] - 33 / 46) < 1e-12 and abs(w[1][1] - 33 / 20) < 1e-12


def test_permutation_keeps_multiset_and_ignores_partitioning(spark):
    rows = [(i, (i % 7) if i % 5 else None, i * 3) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, a long, b long")
    p1 = SP.permute_columns(df.repartition(5), "k", ["a", "b"], 1234).collect()
    p2 = SP.permute_columns(df.repartition(2), "k", ["a", "b"], 1234).collect()
    assert sorted(p1) == sorted(p2)
    assert sorted(r["k"] for r in p1) == list(range(200))
    for c in ("a", "b"):
        assert sorted((r[c] is None, r[c] or 0) for r in p1) == sorted((x[1 if c == "a" else 2] is None, x[1 if c == "a" else 2] or 0) for x in rows)
    assert any(r["a"] != rows[r["k"]][1] for r in p1)
    other = SP.permute_columns(df, "k", ["a"], 99).collect()
    assert sorted(r["a"] or -1 for r in other) == sorted(x[1] or -1 for x in rows)


def test_metrics_fixture(spark):
    pairs = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]
    df = spark.createDataFrame(pairs, "s double, y int")
    auc = MT.roc_auc(df, "s", "y").first()
    assert (auc["positives"], auc["negatives"]) == (3, 3)
    assert abs(auc["auc"] - 5 / 6) < 1e-12
    tab = {r["threshold"]: r for r in MT.threshold_table(df, "s", "y").collect()}
    best = [r for r in tab.values() if r["is_best"]]
    assert len(best) == 1 and best[0]["threshold"] == 0.4 and abs(best[0]["f1"] - 6 / 7) < 1e-12


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 1)), min_size=2, max_size=50))
def test_auc_matches_pair_count(spark, pairs):
    df = spark.createDataFrame([(float(s), y) for s, y in pairs], "s double, y int")
    got = MT.roc_auc(df, "s", "y").first()
    p = [s for s, y in pairs if y == 1]
    n = [s for s, y in pairs if y == 0]
    if not p or not n:
        assert got["auc"] is None
        return
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in p for b in n) / (len(p) * len(n))
    assert abs(got["auc"] - want) < 1e-12


def test_bounded_share_keeps_the_mix_of_labels(spark):
    rows = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(2000)], "id long, label int")
    share = SP.at_most(rows, "label", "id", 200)
    assert dict(share.groupBy("label").count().collect()) == {0: 180, 1: 20}
    assert share.columns == rows.columns
    assert sorted(share.collect()) == sorted(SP.at_most(rows.repartition(5), "label", "id", 200).collect())
    assert SP.at_most(rows, "label", "id", 2000).count() == 2000
