"""Web-analytics jobs over the daily session export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import login_id, login_ids, revenue_units, session_date
from shopsignal.operators import rfm as R
from shopsignal.operators import sessions as S
from shopsignal.plans.storage import materialize, new_location, write_table
from shopsignal.sources import Tables, session_range_scan

# Default shard ranges of the two RFM jobs (inclusive).
CUSTOMER_RFM_RANGE = ("2017-09-01", "2017-09-07")
COOKIE_RFM_RANGE = ("2017-01-01", "2017-08-31")


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).web_sessions


def session_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Cookie-keyed transaction log: one row per purchasing session."""
    t = S.session_transactions(_sessions(spark, root))
    return t.select("id", "visitId", "visitStartTime", "payment", "date")


def identified_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction log keyed by the hashed e-mail carried in custom dimension 48."""
    t = S.identified_transactions(_sessions(spark, root))
    return t.select("id", "fullVisitorId", "visitId", "payment", "date")


def custom_dimension_value(spark: SparkSession, root: str, index: int = 48) -> DataFrame:
    """One custom dimension per exported row."""
    return S.custom_dimension_value(_sessions(spark, root), index)


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per identified customer over all shards: last date, recency, count and spend."""
    return R.rfm_metrics(S.identified_transactions(_sessions(spark, root)), store=materialize)


def rfm_breaks(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Exact RFM class boundaries over all shards."""
    m = R.rfm_metrics(S.identified_transactions(_sessions(spark, root)), store=materialize)
    return R.rfm_breaks(m, k)


def approx_rfm_breaks(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Sketch-based RFM class boundaries (rank error <= 0.1% of customers)."""
    m = R.rfm_metrics(S.identified_transactions(_sessions(spark, root)), store=materialize)
    return R.approx_rfm_breaks(m, k, accuracy=1000)


def score_transactions(transactions: DataFrame, k: int = 5, as_of=None) -> DataFrame:
    """Metrics, exact boundaries and classes. The metrics are materialised once and
    both the boundary pass and the class projection read that copy."""
    m = R.rfm_metrics(transactions, as_of, store=materialize)
    bounds = R.collect_breaks(R.rfm_breaks(m, k))
    return R.rfm_classes(m, bounds).select(
        "id", "last_date", "recency_days", "frequency", "monetary", "r_class", "f_class", "m_class"
    )


def customer_scores(
    spark: SparkSession, root: str, start=CUSTOMER_RFM_RANGE[0], end=CUSTOMER_RFM_RANGE[1], k: int = 5, as_of=None
) -> DataFrame:
    sessions = session_range_scan(_sessions(spark, root), start, end)
    return score_transactions(S.identified_transactions(sessions), k, as_of)


def rfm_by_customer(
    spark: SparkSession,
    root: str,
    start=CUSTOMER_RFM_RANGE[0],
    end=CUSTOMER_RFM_RANGE[1],
    k: int = 5,
    as_of=None,
    out_root: str | None = None,
) -> DataFrame:
    """RFM per hashed e-mail over a shard range; writes the scores table and returns it.
    The best six customers go to a report table next to it."""
    scores = customer_scores(spark, root, start, end, k, as_of)
    scores = write_table(scores, new_location(spark, "rfm_customer_scores", out_root))
    write_table(R.rfm_top(scores), new_location(spark, "rfm_customer_top", out_root))
    return scores


def rfm_by_cookie(
    spark: SparkSession,
    root: str,
    start=COOKIE_RFM_RANGE[0],
    end=COOKIE_RFM_RANGE[1],
    k: int = 5,
    as_of=None,
    out_root: str | None = None,
) -> DataFrame:
    """RFM per browser cookie over a shard range; writes the scores table and returns it."""
    sessions = session_range_scan(_sessions(spark, root), start, end)
    scores = score_transactions(S.session_transactions(sessions), k, as_of)
    return write_table(scores, new_location(spark, "rfm_cookie_scores", out_root))


def rfm_top_customers(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The n best identified customers by frequency class, then monetary class."""
    return R.rfm_top(customer_scores(spark, root), n)


def rfm_preview(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """First n rows of the customer RFM table by id."""
    return R.rfm_preview(customer_scores(spark, root), n)


def rfm_segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers and spend per occupied RFM cell."""
    return R.rfm_segment_counts(customer_scores(spark, root))


def all_shard_customer_scores(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return score_transactions(S.identified_transactions(_sessions(spark, root)), k)


def daily_web_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, visitors, purchases and revenue per session day (late rows on their own day)."""
    rev = F.col(S.REVENUE)
    s = S.distinct_sessions(
        _sessions(spark, root),
        {
            "fullVisitorId": "fullVisitorId",
            "date": session_date("date"),
            "micros": F.when(rev > 0, rev),
            "identified": (rev > 0) & login_id("customDimensions").isNotNull(),
        },
    )
    return s.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("fullVisitorId").alias("visitors"),
        F.count("micros").alias("purchases"),
        F.count_if("identified").alias("identified_purchases"),
        (F.coalesce(F.sum("micros"), F.lit(0)).cast("double") / F.lit(1e6)).alias("revenue"),
    )


def revenue_by_channel_month(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, purchases, conversion and revenue per channel, device category and month."""
    rev = F.col(S.REVENUE)
    s = S.distinct_sessions(
        _sessions(spark, root),
        {
            "channelGrouping": "channelGrouping",
            "deviceCategory": "device.deviceCategory",
            "month": F.trunc(session_date("date"), "month"),
            "micros": F.when(rev > 0, rev),
        },
    )
    return s.groupBy("channelGrouping", "deviceCategory", "month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("micros").alias("purchases"),
        (F.count("micros") / F.count(F.lit(1))).cast("double").alias("conversion"),
        (F.coalesce(F.sum("micros"), F.lit(0)).cast("double") / F.lit(1e6)).alias("revenue"),
    )


def _any_hit(pred) -> Column:
    return F.exists(F.col("hits"), pred)


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far sessions get, per channel and month: sessions that viewed a
    product page (a page hit whose path section after the language is
    `product`), opened a product zoom, opened the return policy, and bought
    (revenue > 0), each with its share of the sessions. The stage flags are
    evaluated inside each session's hit array before the de-duplication
    shuffle, so only five small columns move."""
    rev = F.col(S.REVENUE)
    product = _any_hit(
        lambda h: (h["type"] == F.lit("PAGE")) & (F.split_part(h["page"]["pagePath"], F.lit("/"), F.lit(3)) == F.lit("product"))
    )

    def event(action: str) -> Column:
        return _any_hit(lambda h: (h["type"] == F.lit("EVENT")) & (h["eventInfo"]["eventAction"] == F.lit(action)))

    s = S.distinct_sessions(
        _sessions(spark, root),
        {
            "channelGrouping": "channelGrouping",
            "month": F.trunc(session_date("date"), "month"),
            "product": F.coalesce(product, F.lit(False)),
            "zoom": F.coalesce(event("zoom_open"), F.lit(False)),
            "policy": F.coalesce(event("return_policy_open"), F.lit(False)),
            "purchase": F.coalesce(rev > 0, F.lit(False)),
        },
    )
    stages = ("product", "zoom", "policy", "purchase")
    out = s.groupBy("channelGrouping", "month").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count_if(c).alias(f"{c}_sessions") for c in stages]
    )
    return out.withColumns({f"{c}_share": (F.col(f"{c}_sessions") / F.col("sessions")).cast("double") for c in stages})


def approx_daily_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cookies and identified customers per session day.
    A session counts for every login value it holds. Copies of a session do not change distinct counts, so no de-duplication
    shuffle is needed: one HyperLogLog++ aggregation with map-side combine."""
    from shopsignal.operators.sketches import approx_distinct

    s = _sessions(spark, root).select(
        session_date("date").alias("date"), "fullVisitorId", F.explode_outer(login_ids("customDimensions")).alias("_id")
    )
    return approx_distinct(s, "date", {"est_cookies": F.col("fullVisitorId"), "est_customers": F.col("_id")}, rsd)


def approx_top_visitors(spark: SparkSession, root: str, n: int = 10, tracked: int = 10_000) -> DataFrame:
    """Cookies with the most exported rows (bots, shop tablets), from a frequency
    sketch of at most `tracked` cookies."""
    from shopsignal.operators.sketches import heavy_hitters

    hh = heavy_hitters(_sessions(spark, root), "fullVisitorId", n, tracked)
    return hh.withColumnRenamed("est", "est_sessions")
