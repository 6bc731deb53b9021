"""Product subcategories that customers send back together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import ratio, whitespace_trimmed
from shopsignal.operators import star as ST
from shopsignal.plans.storage import materialize
from shopsignal.plans.store import _valid_lines
from shopsignal.sources import Tables

#: A set is reported if at least one in so many orders with a return sends it back.
ONE_IN = 1000


def baskets_by_subcategory(t: Tables) -> DataFrame:
    """(held, returned, orders): what orders hold and send back, equal orders counted."""
    lines = ST.with_products(_valid_lines(t, ("NumeroOrdine", "Stato")), t.product_hier)
    lines = lines.select(ST.order_number().alias("order_no"), F.upper(whitespace_trimmed("Micro")).alias("subcategory"), "FlagReso")
    orders = lines.where(F.col("subcategory") != F.lit("")).groupBy("order_no").agg(
        F.sort_array(F.collect_set("subcategory")).alias("held"),
        F.sort_array(F.collect_set(F.when(F.col("FlagReso") == 1, F.col("subcategory")))).alias("returned"),
    )
    return orders.groupBy("held", "returned").agg(F.count(F.lit(1)).alias("orders"))


def returned_together(spark: SparkSession, root: str, one_in: int = ONE_IN) -> DataFrame:
    """Sets of subcategories that come back in one order, how often that happens to orders
    that hold them all, and how much more often than by chance.

    Frequent sets come from FP-growth. To count the orders that hold a set, orders with equal
    contents are one row and meet only sets that begin with something they hold."""
    baskets = materialize(baskets_by_subcategory(Tables(spark, root)))
    returning = baskets.where(F.size("returned") > 0)
    total = returning.agg(F.coalesce(F.sum("orders"), F.lit(0))).first()[0]
    # A little below the share itself, so that rounding loses no set; the exact count follows.
    miner = FPGrowth(itemsCol="returned", minSupport=max(0.0, 1 / one_in - 1e-9))
    repeated = returning.select("returned", F.explode(F.sequence(F.lit(1), F.col("orders").cast("int")))).select("returned")
    found = miner.fit(repeated).freqItemsets.where(F.col("freq") * one_in >= total)
    found = materialize(found.select(F.sort_array("items").alias("items"), F.col("freq").alias("returned_orders")))
    sets = found.where(F.size("items") > 1)
    held = baskets.groupBy("held").agg(F.sum("orders").alias("orders")).withColumn("first", F.explode("held"))
    holding = sets.select("items", F.col("items")[0].alias("first")).join(held, "first")
    holding = holding.where(F.size(F.array_except("items", "held")) == 0).groupBy("items").agg(F.sum("orders").alias("held_orders"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("returned_orders") / total).alias("share"))
    chance = sets.select("items", F.explode("items").alias("item")).join(single, "item").groupBy("items").agg(F.product("share").alias("chance"))
    return sets.join(holding, "items").join(chance, "items").select(
        F.array_join("items", " + ").alias("subcategories"),
        "returned_orders",
        "held_orders",
        ratio("returned_orders", "held_orders").alias("return_rate"),
        (F.col("returned_orders") / total / F.col("chance")).alias("lift"),
    )
