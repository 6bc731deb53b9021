"""Model jobs: valid probabilities, fit on training rows only, saved model reproduces scores."""

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from folders import data_root
from shopsignal.operators import model, sampling
from shopsignal.plans import returns


@pytest.fixture(scope="module")
def large_split(spark):
    rows = returns._labelled_rows(spark, data_root("sf0.1"))
    return returns._split_weighted(rows, returns.SPLIT_P, returns.SEED)


def test_forest_ranks_returned_lines_higher(spark, large_split):
    assert returns.fit_and_evaluate(spark, large_split)[2] >= 0.62


def test_forest_learns_nothing_from_shuffled_labels(spark, large_split):
    shuffled = sampling.permute_columns(large_split.drop("weight"), "ID_RigheOrdini", ("is_returned",))
    data = returns.materialize(sampling.with_class_weights(shuffled, "is_returned"))
    assert 0.45 <= returns.fit_and_evaluate(spark, data)[2] <= 0.55


def test_return_prediction_and_saved_model_agree(spark, root):
    hold = returns.return_prediction(spark, root)
    rows = hold.collect()
    assert rows and all(0.0 <= r["score"] <= 1.0 for r in rows)
    split = returns.stratified_split(spark, root)
    holdout_ids = {r["ID_RigheOrdini"] for r in split.where(~F.col("is_train")).collect()}
    assert {r["ID_RigheOrdini"] for r in rows} == holdout_ids
    path = spark.conf.get(f"shopsignal.return_model.{root}")
    again = {r["ID_RigheOrdini"]: r["score"] for r in returns.return_scores(spark, root, path).collect()}
    for r in rows:
        assert abs(again[r["ID_RigheOrdini"]] - r["score"]) < 1e-9


def test_permutation_retrain_reports_change(spark, root):
    r = returns.permutation_retrain(spark, root).first()
    assert r["f1"] > 0 and r["f1_shuffled"] > 0
    assert abs(r["f1_change_pct"] - round((r["f1_shuffled"] / r["f1"] - 1) * 100, 2)) < 1e-9


def test_a_fit_uses_no_more_partitions_than_its_rows_need(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        wanted = {rows: model.fit_partitions(spark.range(rows)) for rows in (10, 1_500_001, 90_000_000)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert wanted == {10: 8, 1_500_001: 31, 90_000_000: 40}


def test_forest_keeps_node_ids_and_stays_the_same(spark):
    rows = [(float(i % 7 < 3), 1.0 + i % 2, Vectors.dense(i % 7, i % 11, i % 13)) for i in range(400)]
    data = spark.createDataFrame(rows, ["label", "weight", "features"]).coalesce(1)
    kept = model.forest(num_trees=5, max_depth=6)
    assert kept.getCacheNodeIds()
    walked = model.forest(num_trees=5, max_depth=6).setCacheNodeIds(False)
    trees = [[t.toDebugString.split("\n", 1)[1] for t in f.fit(data).trees] for f in (kept, walked)]
    assert trees[0] == trees[1]


def test_a_fit_builds_its_features_once(spark, monkeypatch):
    class Reader:
        def fit(self, rows):
            self.rows, self.kept = rows, rows.storageLevel.useMemory
            return self

    reader = Reader()
    monkeypatch.setattr(model, "learner", lambda *settings: reader)
    same = [F.lit(1).alias(c) for c in (*model.CATEGORICAL, *model.NUMERIC, model.LABEL, "weight")]
    model.fit_model(spark.range(20).select(F.col("id").alias(model.KEY), *same))
    assert reader.kept and not reader.rows.storageLevel.useMemory
