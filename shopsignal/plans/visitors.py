"""Jobs on how visitors reach the shop, what they look at and how they develop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions import login_id, product_code, ratio
from shopsignal.operators import sessions as S
from shopsignal.operators.ranking import order_statistics
from shopsignal.plans.storage import materialize
from shopsignal.plans.store import _return_counts, _valid_lines, _with_rate
from shopsignal.sources import Tables

DAY_SECONDS = 86_400
TEST_CELL_DIMENSION = 12

# The code of a product page, at the end of its path.
PRODUCT_PAGE = r"/product/([^/]{10})\.html\z"


def _micros() -> Column:
    revenue = F.col(S.REVENUE)
    return F.when(revenue > 0, revenue)


def _units(micros: Column) -> Column:
    return F.coalesce(micros, F.lit(0)).cast("double") / F.lit(1e6)


def channel_attribution(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Purchases and revenue per channel, credited to the channel of the purchase itself
    and, in equal parts, to every visit the customer made in the `days` before.

    Purchases are never paired with visits. For every channel a customer came by, the
    visits up to a purchase are a running count, and those too old another. Time is cut
    into stretches as long as the look-back, and every visit also counts in the stretch
    after its own, so one very busy customer is spread over many tasks."""
    span = days * DAY_SECONDS
    sessions = Tables(spark, root).web_sessions.withColumn("_id", login_id("customDimensions"))
    visits = S.distinct_sessions(
        sessions.where(F.col("_id").isNotNull()),
        {"id": "_id", "at": "visitStartTime", "channel": "channelGrouping", "micros": _micros()},
    )
    # Visits of one customer, second and channel get the same credit, so they are one row.
    moments = materialize(
        visits.groupBy("id", "at", "channel").agg(
            F.count(F.lit(1)).alias("visits"), F.count("micros").alias("purchases"), F.sum("micros").alias("micros")
        )
    )
    stretch = F.floor(F.col("at") / F.lit(span))
    touches = moments.select(
        "id",
        "channel",
        F.explode(F.array(stretch, stretch + 1)).alias("stretch"),
        "at",
        "visits",
        F.lit(None).cast("struct<channel:string,purchases:bigint,micros:bigint>").alias("bought"),
    )
    came_by = moments.select("id", "channel").distinct()
    bought = moments.where(F.col("purchases") > 0).select(
        "id", "at", stretch.alias("stretch"), F.struct("channel", "purchases", "micros").alias("bought")
    )
    asked = bought.join(came_by, "id").select("id", "channel", "stretch", "at", F.lit(0).alias("visits"), "bought")
    by_time = Window.partitionBy("id", "channel", "stretch").orderBy("at")
    until = F.sum("visits").over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    too_old = F.sum("visits").over(by_time.rangeBetween(Window.unboundedPreceding, -span - 1))
    credited = (
        touches.unionByName(asked)
        .withColumn("touches", until - F.coalesce(too_old, F.lit(0)))
        .where(F.col("bought").isNotNull() & (F.col("touches") > 0))
    )
    of_purchase = Window.partitionBy("id", "at", "bought.channel")
    own = F.col("channel").eqNullSafe(F.col("bought.channel"))
    share = F.col("bought.micros") * F.col("touches") / F.sum("touches").over(of_purchase)
    per_channel = credited.select(
        "channel",
        F.when(own, F.col("bought.purchases")).alias("purchases"),
        F.when(own, F.col("bought.micros")).alias("micros"),
        F.when(F.col("touches") > F.when(own, 1).otherwise(0), F.col("bought.purchases")).alias("assisted"),
        share.alias("share"),
    )
    return per_channel.groupBy(F.col("channel").alias("channelGrouping")).agg(
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"),
        _units(F.sum("micros")).alias("revenue"),
        F.coalesce(F.sum("assisted"), F.lit(0)).alias("assisted_purchases"),
        _units(F.sum("share")).alias("shared_revenue"),
    )


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per product: sessions and visitors that saw its page, lines sold and returned.

    The codes are read inside each session's hits, and sessions that saw no product go,
    before copies of sessions are removed. Both sides are aggregated before they meet."""
    t = Tables(spark, root)
    pages = F.filter("hits", lambda h: h["type"] == F.lit("PAGE"))
    codes = F.transform(pages, lambda h: F.regexp_extract(h["page"]["pagePath"], PRODUCT_PAGE, 1))
    seen = t.web_sessions.withColumn("_codes", F.array_distinct(F.filter(codes, lambda c: c != F.lit(""))))
    seen = S.distinct_sessions(seen.where(F.size("_codes") > 0), {"visitor": "fullVisitorId", "codes": "_codes"})
    views = (
        seen.select("visitor", F.explode("codes").alias("product_code"))
        .groupBy("product_code")
        .agg(F.count(F.lit(1)).alias("view_sessions"), F.countDistinct("visitor").alias("visitors"))
    )
    lines = _valid_lines(t, ("Stato",)).withColumn("product_code", product_code())
    sold = lines.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(*_return_counts())
    counts = ("view_sessions", "visitors", "lines", "flagged_lines", "returned_lines")
    both = views.join(sold, "product_code", "full").na.fill(0, counts)
    return _with_rate(both.withColumn("lines_per_view", ratio("lines", "view_sessions"))).select(
        "product_code", *counts, "lines_per_view", "return_rate"
    )


def cells_of_session(dims: str = "customDimensions") -> Column:
    """The distinct test cells a session names, without empty ones."""
    entries = F.filter(dims, lambda e: (e["index"] == F.lit(TEST_CELL_DIMENSION)) & (e["value"] != F.lit("")))
    return F.array_distinct(F.transform(entries, lambda e: e["value"]))


def test_cell_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Conversion and revenue per visitor of the site's test cells, each compared with
    the cell that sorts first: a two-proportion z and Welch's t. Visitors that were in
    several cells are left out."""
    sessions = Tables(spark, root).web_sessions.withColumn("_cells", cells_of_session())
    visits = S.distinct_sessions(
        sessions.where(F.size("_cells") > 0),
        {"visitor": "fullVisitorId", "low": F.array_min("_cells"), "high": F.array_max("_cells"), "micros": _micros()},
    )
    visitors = visits.groupBy("visitor").agg(
        F.min("low").alias("cell"), F.max("high").alias("_high"), _units(F.sum("micros")).alias("revenue")
    )
    cells = materialize(
        visitors.where(F.col("cell") == F.col("_high"))
        .groupBy("cell")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count_if(F.col("revenue") > 0).alias("buyers"),
            F.avg("revenue").alias("mean_revenue"),
            F.var_samp("revenue").alias("_variance"),
        )
        .withColumn("conversion", ratio("buyers", "visitors"))
    )
    control = cells.select(F.min(F.struct("cell", *[c for c in cells.columns if c != "cell"]))).scalar()
    compared = cells.withColumn("_control", control)

    def first(name: str) -> Column:
        return F.col("_control")[name]

    pooled = (F.col("buyers") + first("buyers")) / (F.col("visitors") + first("visitors"))
    z_spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("visitors") + 1 / first("visitors")))
    t_spread = F.sqrt(F.col("_variance") / F.col("visitors") + first("_variance") / first("visitors"))
    other = F.col("cell") != first("cell")
    return compared.select(
        "cell",
        "visitors",
        "buyers",
        "conversion",
        "mean_revenue",
        F.when(other, F.try_divide(F.col("conversion") - first("conversion"), z_spread)).alias("conversion_z"),
        F.when(other, F.try_divide(F.col("mean_revenue") - first("mean_revenue"), t_spread)).alias("revenue_t"),
    )


RUNNING = ("last_date", "frequency", "micros")


def _customers_at_period_ends(transactions: DataFrame) -> DataFrame:
    """Every customer's figures so far at the end of each quarter since the first
    purchase: one row per customer and quarter, however many purchases there were."""
    active = materialize(
        transactions.where(F.col("date").isNotNull())
        .groupBy("id", F.trunc("date", "quarter").alias("quarter"))
        .agg(F.max("date").alias("last_date"), F.count(F.lit(1)).alias("frequency"), F.sum("micros").alias("micros"))
    )
    so_far = Window.partitionBy("id").orderBy("quarter")
    held = active.select(
        "id",
        "quarter",
        F.lead("quarter").over(so_far).alias("_next"),
        "last_date",
        F.sum("frequency").over(so_far).alias("frequency"),
        F.sum("micros").over(so_far).alias("micros"),
        # As many values as the calendar has quarters.
        active.select(F.collect_set("quarter")).scalar().alias("_quarters"),
    )
    holds = F.filter("_quarters", lambda q: (q >= F.col("quarter")) & (F.col("_next").isNull() | (q < F.col("_next"))))
    return held.select("id", F.explode(holds).alias("period"), *RUNNING)


def rfm_class_transitions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """How many customers moved from one recency, frequency and monetary cell to another
    in each quarter. At every quarter's end all customers so far are scored anew."""
    states = materialize(_customers_at_period_ends(S.identified_transactions(Tables(spark, root).web_sessions)))
    positions = {j: F.floor((F.col("_n") * F.lit(j) + F.lit(k - 1)) / F.lit(k)) for j in range(1, k)}
    scored = states
    for metric in RUNNING:
        counts = states.groupBy("period", metric).agg(F.count(F.lit(1)).alias("_cnt"))
        breaks = order_statistics(counts, metric, "_cnt", positions, "period")
        # k - 1 values for each quarter of the calendar.
        breaks = breaks.groupBy("period").agg(F.collect_list("value").alias(f"_{metric}"))
        scored = scored.join(F.broadcast(breaks), "period")

    def class_of(metric: str) -> Column:
        return (F.size(F.filter(f"_{metric}", lambda b: b < F.col(metric))) + 1).cast("int")

    cell = F.struct(*[class_of(m).alias(n) for m, n in zip(RUNNING, ("r", "f", "m"))])
    moved = scored.select("id", "period", cell.alias("to")).withColumn(
        "from", F.lag("to").over(Window.partitionBy("id").orderBy("period"))
    )
    first = states.select(F.min("period")).scalar()
    ends = [F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("from", "to") for c in ("r", "f", "m")]
    return moved.where(F.col("period") > first).groupBy("period", *ends).agg(F.count(F.lit(1)).alias("customers"))
