"""Estimated reports against exact answers."""

import pytest
from pyspark.sql import functions as F

from shopsignal.functions import login_ids, session_date
from shopsignal.operators.sketches import heavy_hitters
from shopsignal.plans import web
from shopsignal.sources import Tables


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_daily_customers_count_every_login(spark, folder, request):
    root = request.getfixturevalue(folder)
    sessions = Tables(spark, root).web_sessions.withColumn("day", session_date("date"))
    cookies = dict(sessions.groupBy("day").agg(F.countDistinct("fullVisitorId")).collect())
    logins = sessions.select("day", F.explode(login_ids("customDimensions")).alias("id"))
    customers = dict(logins.groupBy("day").agg(F.countDistinct("id")).collect())
    got = web.approx_daily_customers(spark, root).collect()
    assert {r["date"] for r in got} == set(cookies)
    for r in got:
        assert r["est_cookies"] == pytest.approx(cookies[r["date"]], rel=0.05, abs=0.5)
        assert r["est_customers"] == pytest.approx(customers.get(r["date"], 0), rel=0.05, abs=0.5)


def test_top_visitors_stay_within_the_error_bound(spark, root):
    sessions = Tables(spark, root).web_sessions
    exact, rows = dict(sessions.groupBy("fullVisitorId").count().collect()), sessions.count()
    for r in web.approx_top_visitors(spark, root).collect():
        assert abs(r["est_sessions"] - exact[r["fullVisitorId"]]) <= 0.001 * rows
    assert len(web.approx_top_visitors(spark, root).collect()) == 10


def test_frequent_items_of_odd_columns(spark):
    rows = [("a",)] * 5 + [("c",)] * 3 + [("b",)] * 3 + [("",)] + [(None,)] * 9
    table = spark.createDataFrame(rows, "v string")
    got = [tuple(r) for r in heavy_hitters(table, "v", 3).collect()]
    assert got == [(1, "a", 5.0), (2, "b", 3.0), (3, "c", 3.0)]
    assert heavy_hitters(table.limit(0), "v").count() == 0
