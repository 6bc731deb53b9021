"""Daily summaries of web sessions that answer questions on any range of days.

Each day is summarised once, in sketches that can be merged. A range of days is then a merge
of stored sketches; the sessions are not read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions import session_date
from shopsignal.operators import sessions as S
from shopsignal.plans.storage import new_location, write_table
from shopsignal.sources import Tables

RANGE = ("2017-01-01", "2017-08-31")
#: Binary logarithm of the visitors a sketch keeps; 2^14 give a standard error of 0.8%.
VISITOR_BITS = 14
#: Size of a value sketch; ranks are off by less than 0.5%.
VALUE_SIZE = 800
LEVELS = (0.25, 0.5, 0.75, 0.9)


def _within(summaries: DataFrame, start: str, end: str) -> DataFrame:
    return summaries.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def store_daily_visitors(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stores (date, channel, visitors), a theta sketch for each day and channel."""
    sessions = Tables(spark, root).web_sessions.select(session_date("date").alias("date"), F.col("channelGrouping").alias("channel"), "fullVisitorId")
    daily = sessions.where(F.col("date").isNotNull()).groupBy("date", "channel").agg(F.theta_sketch_agg("fullVisitorId", VISITOR_BITS).alias("visitors"))
    return write_table(daily, new_location(spark, "daily_visitors", out_root))


def reach_in_range(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Visitors that any two channels reached in a range of days, from stored summaries."""
    reached = _within(summaries, start, end).groupBy("channel").agg(F.theta_union_agg("visitors", VISITOR_BITS).alias("visitors"))
    # Channels are few. Each is matched with the numbers of those behind it.
    numbered = reached.select(
        "channel", "visitors", F.row_number().over(Window.orderBy("channel")).alias("number"), F.count(F.lit(1)).over(Window.partitionBy()).alias("channels")
    )
    numbered = write_table(numbered, new_location(summaries.sparkSession, "range_visitors"))
    first = numbered.where("number < channels").select(
        F.col("channel").alias("channel_a"), F.col("visitors").alias("a"), F.explode(F.sequence(F.col("number") + 1, F.col("channels").cast("int"))).alias("number")
    )
    second = numbered.select("number", F.col("channel").alias("channel_b"), F.col("visitors").alias("b"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return first.join(second, "number").select(
        "channel_a",
        "channel_b",
        estimate(F.col("a")).alias("est_a"),
        estimate(F.col("b")).alias("est_b"),
        estimate(F.theta_intersection("a", "b")).alias("est_both"),
        estimate(F.theta_union("a", "b", VISITOR_BITS)).alias("est_either"),
    )


def channel_reach(spark: SparkSession, root: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """How many visitors marketing channels reach, alone and in common."""
    return reach_in_range(store_daily_visitors(spark, root), start, end)


def store_daily_values(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stores (date, country, purchases, payments), with a sketch of each day's payments."""
    payments = S.distinct_sessions(
        S.purchases(Tables(spark, root).web_sessions), {"date": session_date("date"), "country": "geoNetwork.country", "micros": S.REVENUE}
    )
    daily = payments.where(F.col("date").isNotNull()).groupBy("date", "country").agg(
        F.count(F.lit(1)).alias("purchases"), F.kll_sketch_agg_bigint("micros", VALUE_SIZE).alias("payments")
    )
    return write_table(daily, new_location(spark, "daily_purchase_values", out_root))


def values_in_range(summaries: DataFrame, start: str, end: str, levels: tuple[float, ...] = LEVELS) -> DataFrame:
    """Payments at some levels per country in a range of days, from stored summaries."""
    merged = _within(summaries, start, end).groupBy("country").agg(
        F.sum("purchases").alias("purchases"), F.kll_merge_agg_bigint("payments", VALUE_SIZE).alias("payments")
    )
    at = [F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_bigint("payments", F.lit(q)).alias("micros")) for q in levels]
    return merged.select("country", "purchases", F.explode(F.array(*at)).alias("level")).select(
        "country", "level.q", "purchases", (F.col("level.micros") / F.lit(float(1_000_000))).alias("est_payment")
    )


def purchase_value_levels(spark: SparkSession, root: str, start: str = RANGE[0], end: str = RANGE[1]) -> DataFrame:
    """Typical and high purchase values per country, to set spend limits."""
    return values_in_range(store_daily_values(spark, root), start, end)
