"""Jobs on how customers come back: waits between purchases, the months they are still
expected to buy in, and the web visit that came before each purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions import login_id, session_date
from shopsignal.operators import history as H
from shopsignal.operators.lifetime import fit_months, outlook
from shopsignal.plans.storage import materialize
from shopsignal.plans.store import purchase_lines
from shopsignal.sources import Tables

AS_OF = dt.date(2017, 12, 31)
#: Purchases from this one on are reported together.
LAST_PURCHASE_NO = 4


def _known_lines(t: Tables, as_of: dt.date | None = None) -> DataFrame:
    """Lines of known customers with an order date, up to `as_of`."""
    lines = purchase_lines(t).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return lines if as_of is None else lines.where(F.col("order_date") <= F.lit(as_of))


def repurchase_curve(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How long customers take to buy again, counting those who still wait (Kaplan-Meier).

    Purchases of one day count once, so no customer has more rows than the calendar has
    days; the curves are windows over counts per length, also a calendar at most."""
    days = _known_lines(Tables(spark, root), as_of).select("customer_id", "order_date").distinct()
    by_time = Window.partitionBy("customer_id").orderBy("order_date")
    following = F.lead("order_date").over(by_time)
    waits = days.select(
        F.least(F.row_number().over(by_time), F.lit(LAST_PURCHASE_NO)).alias("purchase_no"),
        F.datediff(F.coalesce(following, F.lit(as_of)), "order_date").alias("day"),
        following.isNotNull().alias("ended"),
    )
    lengths = waits.groupBy("purchase_no", "day").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("bought"))
    longer = Window.partitionBy("purchase_no").orderBy(F.desc("day"))
    waiting = lengths.withColumn("waiting", F.sum("waits").over(longer)).where(F.col("bought") > 0)
    so_far = Window.partitionBy("purchase_no").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    away = F.product(1 - F.col("bought") / F.col("waiting")).over(so_far)
    return waiting.select("purchase_no", "day", "waiting", "bought", away.alias("still_away"))


def expected_purchases(spark: SparkSession, root: str, as_of: dt.date = AS_OF, ahead: int = 6) -> DataFrame:
    """Per customer: the chance to be still active at `as_of`, the end of a month, and the
    number of the next `ahead` months with a purchase.

    The model sees only how many months a customer was watched, how many had a purchase and
    which was the last. Customers are counted by these three, so what is fitted grows with
    the calendar, not with the customers."""
    month = F.trunc("order_date", "month")
    bought = _known_lines(Tables(spark, root), as_of).select("customer_id", month.alias("month")).distinct()
    start = F.min("month")
    number = lambda d: F.months_between(d, F.col("first")).cast("int")
    per_customer = bought.groupBy("customer_id").agg(
        start.alias("first"), F.max("month").alias("last"), (F.count(F.lit(1)) - 1).cast("int").alias("bought_months")
    )
    states = materialize(
        per_customer.select(
            "customer_id",
            number(F.trunc(F.lit(as_of), "month")).alias("months"),
            "bought_months",
            number(F.col("last")).alias("last_month"),
        )
    )
    key = ["months", "bought_months", "last_month"]
    counts = [tuple(r) for r in states.groupBy(*key).agg(F.count(F.lit(1))).collect()]
    known = [(*c[:3], *o) for c, o in zip(counts, outlook(fit_months(counts), counts, ahead))]
    chances = spark.createDataFrame(known, "months int, bought_months int, last_month int, active_chance double, expected_months double")
    return states.join(F.broadcast(chances), key).select("customer_id", *key, "active_chance", "expected_months")


def last_visit_before_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase of a known customer with the customer's last web visit on an earlier day.

    Both sides become one row per customer and day before they meet, and a window carries the
    last visit forward, so purchases are never paired with all earlier visits."""
    t = Tables(spark, root)
    purchases = materialize(H.purchases(_known_lines(t)).select(*H.PURCHASE_KEY))
    visits = t.web_sessions.select(
        login_id("customDimensions").alias("customer_id"),
        session_date("date").alias("day"),
        F.struct(session_date("date").alias("visit_date"), "visitStartTime", "channelGrouping").alias("visit"),
    )
    # Of one day's visits the greatest is the last: latest start, then channel, NULL lowest.
    visits = visits.where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
    bought = purchases.select("customer_id", F.col("order_date").alias("day"), F.lit(None).cast(visits.schema["visit"].dataType).alias("visit"))
    days = visits.unionByName(bought.distinct()).groupBy("customer_id", "day").agg(F.max("visit").alias("visit"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", F.col("day").alias("order_date"), F.last("visit", ignorenulls=True).over(earlier).alias("visit"))
    return purchases.join(days, ["customer_id", "order_date"]).select(
        *H.PURCHASE_KEY, "visit.*", F.datediff("order_date", "visit.visit_date").alias("days_since_visit")
    )
