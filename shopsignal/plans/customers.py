"""Customer identity and behaviour jobs linking web sessions to the order store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import blanks_trimmed, login_id, login_ids, session_date
from shopsignal.operators import sessions as S
from shopsignal.operators import star as ST
from shopsignal.operators.graph import connected_components
from shopsignal.plans.storage import materialize, new_location, write_table
from shopsignal.plans.store import customer_profiles
from shopsignal.sources import Tables

ZOOM_ACTION = "zoom_open"
POLICY_ACTION = "return_policy_open"


def _event_count(action: str):
    hits = F.filter(
        F.col("hits"), lambda h: (h["type"] == F.lit("EVENT")) & (h["eventInfo"]["eventAction"] == F.lit(action))
    )
    return F.size(hits).cast("long")


def _transaction_ids():
    ids = F.transform(
        F.filter(F.col("hits"), lambda h: h["type"] == F.lit("TRANSACTION")),
        lambda h: h["transaction"]["transactionId"],
    )
    return F.array_distinct(F.filter(ids, lambda v: v.isNotNull() & (v != F.lit(""))))


def behaviour_table(sessions: DataFrame) -> DataFrame:
    """Zooms and return-policy views per (hashed e-mail, order number), summed over
    the distinct sessions that hold the pair. Counting happens inside each
    session's hit array on the map side; only small per-session rows shuffle."""
    withid = sessions.withColumn("_id", login_id("customDimensions")).where(F.col("_id").isNotNull())
    per_session = S.distinct_sessions(
        withid.where(F.size(_transaction_ids()) > 0),
        {
            "emailHashed": "_id",
            "tx": _transaction_ids(),
            "zoom": _event_count(ZOOM_ACTION),
            "policy": _event_count(POLICY_ACTION),
        },
    )
    return (
        per_session.select("emailHashed", F.explode("tx").alias("transactionId"), "zoom", "policy")
        .groupBy("emailHashed", "transactionId")
        .agg(
            F.sum("zoom").cast("long").alias("zoomOpenCount"),
            F.sum("policy").cast("long").alias("returnPolicyCount"),
        )
    )


def behaviour_counts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Behaviour table keyed by hashed e-mail and order number; written and returned."""
    b = behaviour_table(Tables(spark, root).web_sessions)
    return write_table(b, new_location(spark, "behaviour_counts", out_root))


def identity_links(sessions: DataFrame) -> DataFrame:
    """Distinct sessions exploded to (cookie, id, date) for each non-empty login value."""
    s = S.distinct_sessions(
        sessions.where(F.size(login_ids("customDimensions")) > 0),
        {"fullVisitorId": "fullVisitorId", "ids": login_ids("customDimensions"), "date": session_date("date")},
    )
    return s.select("fullVisitorId", F.explode("ids").alias("id"), "date")


def cookie_identity_map(spark: SparkSession, root: str) -> DataFrame:
    """Cookies and the hashed e-mails that logged in on them, with first and last day."""
    links = identity_links(Tables(spark, root).web_sessions)
    return links.groupBy("fullVisitorId", "id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("sessions")
    )


def shared_cookies(spark: SparkSession, root: str, min_ids: int = 2) -> DataFrame:
    """Cookies used by at least `min_ids` identified customers (shop tablets and the like).

    Distinct ids are counted from distinct (cookie, id) pairs rather than by
    collecting ids per cookie, so a cookie with very many logins never becomes
    one in-memory list."""
    s = S.distinct_sessions(
        Tables(spark, root).web_sessions,
        {
            "fullVisitorId": "fullVisitorId",
            "ids": login_ids("customDimensions"),
            "purchase": F.coalesce(F.col(S.REVENUE) > 0, F.lit(False)),
        },
    )
    s = materialize(s)
    per_cookie = s.groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).alias("n_sessions"), F.count_if("purchase").alias("n_purchases")
    )
    ids = (
        s.select("fullVisitorId", F.explode("ids").alias("id"))
        .distinct()
        .groupBy("fullVisitorId")
        .agg(F.count(F.lit(1)).alias("n_ids"))
        .where(F.col("n_ids") >= min_ids)
    )
    return ids.join(per_cookie, "fullVisitorId").select("fullVisitorId", "n_ids", "n_sessions", "n_purchases")


def identity_components(spark: SparkSession, root: str, max_ids: int = 3) -> DataFrame:
    """Person-level components of hashed e-mails linked through shared cookies.

    Cookies with more than `max_ids` distinct ids (shop tablets) are ignored. Each
    cookie links its ids to its smallest one; an id without another stays alone."""
    links = identity_links(Tables(spark, root).web_sessions).select("fullVisitorId", "id").distinct()
    degree = links.groupBy("fullVisitorId").agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_first"))
    kept = materialize(links.join(degree.where(F.col("_n") <= max_ids), "fullVisitorId"))
    groups = connected_components(kept.select(F.col("id").alias("a"), F.col("_first").alias("b")))
    labels = kept.select("id").distinct().join(groups.withColumnRenamed("node", "id"), "id", "left")
    labels = materialize(labels.select("id", F.coalesce("component", "id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ids"))
    cookies = (
        kept.join(labels, "id")
        .select("label", "fullVisitorId")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("cookies"))
    )
    return (
        labels.join(sizes, "label")
        .join(cookies, "label")
        .select("id", F.col("label").alias("component"), "ids", "cookies")
    )


def customer_360(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Web purchases and cookies next to store orders and returns, per hashed e-mail."""
    t = Tables(spark, root)
    links = identity_links(t.web_sessions)
    web_ids = links.groupBy("id").agg(F.countDistinct("fullVisitorId").alias("cookies"))
    tx = S.identified_transactions(t.web_sessions).groupBy("id").agg(
        F.count(F.lit(1)).alias("web_purchases"),
        (F.sum("micros").cast("double") / F.lit(1e6)).alias("web_revenue"),
        F.max("date").alias("web_last_date"),
    )
    web = web_ids.join(tx, "id", "left")
    store = customer_profiles(t).select(
        F.col("customer_id").alias("id"), "orders", "returned_lines", "return_rate", "spend"
    )
    out = web.join(store, "id", "full").select(
        F.col("id").alias("customer_id"),
        F.coalesce("web_purchases", F.lit(0)).cast("long").alias("web_purchases"),
        F.coalesce("web_revenue", F.lit(0.0)).alias("web_revenue"),
        "web_last_date",
        F.coalesce("cookies", F.lit(0)).cast("long").alias("cookies"),
        "orders",
        "returned_lines",
        "return_rate",
        "spend",
    )
    return write_table(out, new_location(spark, "customer_360", out_root))


def web_order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Web transactions matched to stored orders by order number, with both amounts."""
    t = Tables(spark, root)
    tx_hits = F.filter(
        F.col("hits"),
        lambda h: (h["type"] == F.lit("TRANSACTION"))
        & h["transaction"]["transactionId"].isNotNull()
        & (h["transaction"]["transactionId"] != F.lit("")),
    )
    s = S.distinct_sessions(
        t.web_sessions.where(F.size(tx_hits) > 0), {"tx": F.transform(tx_hits, lambda h: h["transaction"])}
    )
    web = (
        s.select(F.explode("tx").alias("h"))
        .groupBy(blanks_trimmed(F.col("h.transactionId")).alias("order_no"))
        .agg((F.sum("h.transactionRevenue").cast("double") / F.lit(1e6)).alias("web_revenue"))
        .withColumn("in_web", F.lit(True))
    )
    heads = t.order_heads.select("ID_Ordini", ST.order_number().alias("order_no"))
    paid = (
        ST.distinct_lines(t.order_rows)
        .select("Ordini_ID", "OrderValue")
        .groupBy("Ordini_ID")
        .agg(F.sum("OrderValue").alias("_paid"))
    )
    store = (
        heads.join(paid, heads["ID_Ordini"] == paid["Ordini_ID"], "left")
        .groupBy("order_no")
        .agg(F.sum("_paid").cast("double").alias("store_paid"))
        .withColumn("in_store", F.lit(True))
    )
    return web.join(store, "order_no", "full").select(
        "order_no",
        F.coalesce("in_store", F.lit(False)).alias("in_store"),
        F.coalesce("in_web", F.lit(False)).alias("in_web"),
        "web_revenue",
        "store_paid",
    )


def session_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export shard: rows, exact copies, late rows, re-exported sessions and
    purchases without a customer id."""
    from pyspark.sql import Window

    keyed = S.session_fingerprint(Tables(spark, root).web_sessions)
    key = list(S.SESSION_KEY)
    per = keyed.groupBy(*key, "shard").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(F.col("date") < F.col("shard")).alias("_late"),
        F.first((F.col(S.REVENUE) > 0) & login_id("customDimensions").isNull()).alias("_anon"),
    )
    per = per.withColumn("_first", F.min("shard").over(Window.partitionBy(*key)))
    return per.groupBy("shard").agg(
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("exact_copies"),
        F.sum(F.when(F.col("_late"), F.col("_rows")).otherwise(0)).cast("long").alias("late_rows"),
        F.count_if(F.col("shard") > F.col("_first")).alias("reexported"),
        F.count_if(F.coalesce(F.col("_anon"), F.lit(False))).alias("anonymous_purchases"),
    )
