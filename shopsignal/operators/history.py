"""Purchase history: orders per customer in time order.

A purchase is a distinct (customer, order number, date, promo, device); an
order split across two head rows with different promo or device counts twice,
as in the source model. Every per-customer figure (sequence, running returns,
previous date, first date) is a window over one `partitionBy(customer_id)`
ordering, so they share a single shuffle; a self-join on sequence numbers,
quadratic per customer, is never built.

A customer with more purchases than one task should sort (see
`ranking.hot_groups`) is cut into ranges of the purchase order. Each range is
totalled, the small table of range totals gets running offsets, and the window
runs inside each range, so the figures stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.operators import ranking as R

PURCHASE_KEY = ("customer_id", "order_no", "order_date", "promo", "device")


def purchases(lines: DataFrame, *more: Column) -> DataFrame:
    """Collapse lines (with customer_id, order_no, order_date, promo, device and
    FlagReso) to purchases: has_return = greatest flag, n_lines = lines, and `more`
    aggregates of the caller's."""
    return lines.groupBy(*PURCHASE_KEY).agg(
        F.max("FlagReso").cast("int").alias("has_return"),
        F.count(F.lit(1)).alias("n_lines"),
        *more,
    )


# Purchase order within a customer. Ascending sort puts NULLs first; the last
# three keys make the order total.
ORDER_COLS = ("order_date", "order_no", "promo", "device")


def customer_order() -> Window:
    return Window.partitionBy("customer_id").orderBy(*ORDER_COLS)


def add_sequence(p: DataFrame, hot_floor: int = R.HOT_FLOOR) -> DataFrame:
    """order_seq, n_orders, prior_returns, previous_date, days_since_last,
    first_date and days_since_first for purchases of known customers.

    `p` is read several times (hot-customer check, range sample, the windows);
    callers pass a materialized table."""
    hot, limit = R.hot_groups(p, "customer_id", hot_floor)
    if not hot:
        return _with_gaps(_sequence_small(p))
    bounds = R.hot_ranges(p, "customer_id", ORDER_COLS, hot, limit)
    cold = p.join(F.broadcast(bounds.select("customer_id")), "customer_id", "left_anti")
    out = _sequence_small(cold).unionByName(_sequence_split(p, bounds))
    return _with_gaps(out)


def _sequence_small(p: DataFrame) -> DataFrame:
    w = customer_order()
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("customer_id")
    prev = F.lag("order_date").over(w)
    out = p.withColumns(
        {
            "order_seq": F.row_number().over(w).cast("int"),
            "n_orders": F.count(F.lit(1)).over(whole).cast("int"),
            "prior_returns": (F.sum("has_return").over(upto) - F.col("has_return")).cast("long"),
            "previous_date": F.coalesce(prev, F.col("order_date")),
            "first_date": F.min("order_date").over(whole),
        }
    )
    return out


def _sequence_split(p: DataFrame, bounds: DataFrame) -> DataFrame:
    """The same figures for the customers in `bounds`, one window per range."""
    d = p.join(F.broadcast(bounds), "customer_id").withColumn("_range", R.range_index("_bounds", ORDER_COLS))
    d = d.drop("_bounds")
    totals = d.groupBy("customer_id", "_range").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum("has_return").alias("_r"),
        F.max("order_date").alias("_last"),
        F.min("order_date").alias("_first"),
    )
    # At most a few rows per range: small enough to window and broadcast.
    by_range = Window.partitionBy("customer_id").orderBy("_range")
    before = by_range.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("customer_id")
    offsets = totals.select(
        "customer_id",
        "_range",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_oc"),
        F.coalesce(F.sum("_r").over(before), F.lit(0)).alias("_or"),
        F.max("_last").over(before).alias("_olast"),
        F.sum("_c").over(whole).cast("int").alias("n_orders"),
        F.min("_first").over(whole).alias("first_date"),
    )
    w = Window.partitionBy("customer_id", "_range").orderBy(*ORDER_COLS)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(w)
    prev = F.when(rn == 1, F.col("_olast")).otherwise(F.lag("order_date").over(w))
    out = d.join(F.broadcast(offsets), ["customer_id", "_range"]).withColumns(
        {
            "order_seq": (F.col("_oc") + rn).cast("int"),
            "prior_returns": (F.col("_or") + F.sum("has_return").over(upto) - F.col("has_return")).cast("long"),
            "previous_date": F.coalesce(prev, F.col("order_date")),
        }
    )
    return out.drop("_range", "_oc", "_or", "_olast")


def _with_gaps(out: DataFrame) -> DataFrame:
    return out.withColumns(
        {
            "days_since_last": F.datediff("order_date", "previous_date").cast("int"),
            "days_since_first": F.datediff("order_date", "first_date").cast("int"),
            "has_prior_return": F.when(F.col("prior_returns") > 0, 1)
            .when(F.col("prior_returns") == 0, 0)
            .cast("int"),
        }
    )
