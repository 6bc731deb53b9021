"""Basket features: SKU parts, line numbering, basket size and repeated products.

All per-order figures are windows partitioned by the order number, and the
per-(order, product) count reuses that partitioning, so one shuffle serves all
of them. An order with more lines than one task should sort (a bulk or
marketplace order) is cut into ranges of its line ids instead; each range is
numbered from an offset taken on the small table of range totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions import model_code, product_code, variant_code
from shopsignal.operators import ranking as R


def sku_parts(lines: DataFrame) -> DataFrame:
    """Product (1-10), model (1-8) and variant (11-12) codes of the SKU as stored."""
    return lines.select(
        "ID_RigheOrdini",
        "Codice12",
        product_code("Codice12").alias("product_code"),
        model_code("Codice12").alias("model_code"),
        variant_code("Codice12").alias("variant"),
    )


def _order_key(order_col: str) -> F.Column:
    # A line without an order number is an order of its own; giving it a
    # private key also keeps all such lines out of one shared partition.
    return F.coalesce(
        F.col(order_col), F.concat(F.lit("\u0000line:"), F.col("ID_RigheOrdini").cast("string"))
    )


def add_basket_features(
    lines: DataFrame,
    order_col: str = "order_no",
    product_col: str = "product_code",
    hot_floor: int = R.HOT_FLOOR,
) -> DataFrame:
    """Add line_no (position by line id), basket_size (lines in the order) and
    has_repeat_product (another line of the order has the same non-NULL product).
    Line ids must be unique."""
    d = lines.withColumn("_order", _order_key(order_col))
    hot, limit = R.hot_groups(d.select("_order"), "_order", hot_floor)
    if not hot:
        return _features_small(d, product_col).drop("_order")
    bounds = R.hot_ranges(d, "_order", ("ID_RigheOrdini",), hot, limit)
    cold = d.join(F.broadcast(bounds.select("_order")), "_order", "left_anti")
    out = _features_small(cold, product_col).unionByName(_features_split(d, bounds, product_col))
    return out.drop("_order")


def _features_small(d: DataFrame, product_col: str) -> DataFrame:
    by_order = Window.partitionBy("_order")
    by_product = Window.partitionBy("_order", product_col)
    return d.withColumns(
        {
            "line_no": F.row_number().over(by_order.orderBy("ID_RigheOrdini")).cast("int"),
            "basket_size": F.count(F.lit(1)).over(by_order).cast("int"),
            "has_repeat_product": F.when(F.count(product_col).over(by_product) > 1, F.lit(1))
            .otherwise(F.lit(0))
            .cast("int"),
        }
    )


def _features_split(d: DataFrame, bounds: DataFrame, product_col: str) -> DataFrame:
    """The same figures for the orders in `bounds`, one window per range of line ids."""
    d = d.join(F.broadcast(bounds), "_order").withColumn("_range", R.range_index("_bounds", ("ID_RigheOrdini",)))
    d = d.drop("_bounds")
    totals = d.groupBy("_order", "_range").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("_order").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_order",
        "_range",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_oc"),
        F.sum("_c").over(Window.partitionBy("_order")).cast("int").alias("basket_size"),
    )
    # Aggregated with a map-side combine, so a product repeated across a huge
    # order is one row per task before the shuffle.
    repeats = (
        d.where(F.col(product_col).isNotNull())
        .groupBy("_order", product_col)
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    w = Window.partitionBy("_order", "_range").orderBy("ID_RigheOrdini")
    out = (
        d.join(F.broadcast(offsets), ["_order", "_range"])
        .join(repeats, ["_order", product_col], "left")
        .withColumns(
            {
                "line_no": (F.col("_oc") + F.row_number().over(w)).cast("int"),
                "has_repeat_product": F.when(F.col("_same") > 1, F.lit(1)).otherwise(F.lit(0)).cast("int"),
            }
        )
    )
    return out.drop("_range", "_oc", "_same")


def order_product_counts(lines: DataFrame, order_col: str = "order_no", product_col: str = "product_code") -> DataFrame:
    """Lines per (order, product); the NULL product is a group with n_lines 0."""
    return (
        lines.groupBy(order_col, product_col)
        .agg(F.count(product_col).alias("n_lines"))
        .withColumn("has_repeat_product", F.when(F.col("n_lines") > 1, 1).otherwise(0).cast("int"))
    )
