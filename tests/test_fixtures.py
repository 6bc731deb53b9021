"""Hand-built inputs with edge cases (made up for the tests) and plan checks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopsignal.functions import gender_match, recode_user_gender, whitespace_trimmed
from shopsignal.operators import sessions as S
from shopsignal.plans.web import score_transactions
from shopsignal.sources import SCHEMAS, session_range_scan


def _session(visitor, date, revenue, dims, shard=None, visit=1):
    return (
        visitor, visit, 1, 1_500_000_000 + visit, date, shard or date, "Direct",
        (1, 3, 3, 60, 1 if revenue else None, revenue),
        ("desktop", "Chrome"), ("IT",),
        [(i, v) for i, v in dims],
        [],
    )


@pytest.fixture
def week_sessions(spark):
    rows = [
        _session("v1", "20170901", 10_000_000, [(48, "a")], visit=1),
        _session("v1", "20170901", 10_000_000, [(48, "a")], shard="20170902", visit=1),  # re-export
        _session("v2", "20170907", 5_500_000, [(1, "z"), (48, "a")], visit=2),
        _session("v3", "20170903", None, [(48, "b")], visit=3),
        _session("v3", "20170904", 20_000_000, [(48, "a"), (48, "b")], visit=4),
        _session("v4", "20170905", 7_000_000, [(48, "")], visit=5),
        _session("v5", "20170905", 3_000_000, [], visit=6),
        _session("v6", "20170902", 0, [(48, "c")], visit=7),
        _session("v1", "20170908", 9_000_000, [(48, "a")], visit=8),
    ]
    return spark.createDataFrame(rows, SCHEMAS["web_sessions"])


def test_rfm_by_customer_fixture(week_sessions):
    s = session_range_scan(week_sessions, "2017-09-01", "2017-09-07")
    scores = {r["id"]: r for r in score_transactions(S.identified_transactions(s)).collect()}
    assert set(scores) == {"a", "b"}
    a, b = scores["a"], scores["b"]
    assert (a["last_date"], a["recency_days"], a["frequency"], a["monetary"]) == (dt.date(2017, 9, 7), 0, 2, 15.5)
    assert (a["r_class"], a["f_class"], a["m_class"]) == (3, 3, 1)
    assert (b["last_date"], b["recency_days"], b["frequency"], b["monetary"]) == (dt.date(2017, 9, 4), 3, 1, 20.0)
    assert (b["r_class"], b["f_class"], b["m_class"]) == (1, 1, 3)


def test_rfm_by_cookie_fixture(week_sessions):
    s = session_range_scan(week_sessions, "2017-09-01", "2017-09-07")
    tx = S.session_transactions(s).collect()
    assert sorted(r["id"] for r in tx) == ["v1", "v2", "v3", "v4", "v5"]


def test_gender_match_fixture(spark):
    rows = [("F", "W "), ("M", "W"), (" ", "W"), ("N", None), ("", "W"), ("M", None), (None, "W")]
    df = spark.createDataFrame(rows, "utenti_sesso string, item string")
    out = df.select(
        recode_user_gender("utenti_sesso").alias("user_gender"), whitespace_trimmed("item").alias("item_gender"), "utenti_sesso"
    ).select(gender_match("utenti_sesso", "user_gender", "item_gender").alias("m"))
    assert [r["m"] for r in out.collect()] == ["yes", "no", "unknown", "unknown", "no", None, None]


def test_shard_filter_reaches_the_scan(spark, root):
    from shopsignal.sources import Tables

    df = session_range_scan(Tables(spark, root).web_sessions, "2017-09-01", "2017-09-07").select("fullVisitorId")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "shard" in plan
    assert "ReadSchema: struct<fullVisitorId:string,shard:string>" in plan


def test_no_python_udfs_in_relational_jobs(spark, root):
    from shopsignal.plans import returns, store
    from shopsignal.sources import Tables

    for df in (store.order_line_features(spark, root), returns.training_frame(Tables(spark, root))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_custom_dimension_value_rules(spark):
    rows = [
        _session("v", "20170901", None, [(48, "b"), (48, None), (48, "")]),
        _session("w", "20170901", None, [(1, "x")]),
        _session("x", "20170901", None, [(48, "")]),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["web_sessions"])
    got = {r["fullVisitorId"]: (r["value"], r["n_entries"]) for r in S.custom_dimension_value(df).collect()}
    assert got == {"v": ("b", 3), "w": (None, 0), "x": ("", 1)}


def test_test_data_folder_is_configured():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
