"""Customer models on customers they were not fitted on, against simple guesses, and the
comparison of return models."""

import pytest

from folders import data_root
from shopsignal.operators.metrics import auc_value
from shopsignal.plans import returns, web


def test_approximate_breaks_are_close_in_rank(spark, root):
    metrics = web.rfm_metrics(spark, root).select("last_date", "frequency", "monetary").toPandas()
    got = web.approx_rfm_breaks(spark, root).collect()
    assert len(got) == 12
    for g in got:
        own, value = metrics[g["metric"]], g["break_date"] or g["break_number"]
        share = g["j"] / 5
        assert (own == value).any()
        assert (own < value).mean() <= share + 0.01 and (own <= value).mean() >= share - 0.01


def test_model_search_ranks_every_family(spark):
    board = sorted(returns.model_search(spark, data_root("sf0.1")).collect(), key=lambda r: r["rank"])
    assert {r["family"] for r in board} == set(returns.SEARCH_GRID) and [r["rank"] for r in board] == [1, 2, 3]
    assert [r["auc"] for r in board] == sorted((r["auc"] for r in board), reverse=True)
    assert board[0]["auc"] >= 0.62 and all(0 < r["best_f1"] < 1 for r in board)
