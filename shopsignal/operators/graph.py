"""Connected components of large graphs by repeated star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.plans.storage import materialize


# Edges that one task takes up when the next step starts; small graphs thus make few
# tasks and few shuffle files, whatever the number of shuffle partitions.
EDGES_PER_TASK = 250_000


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link every node's larger (or else smaller) neighbours to its smallest one.

    `edges` holds (a, b) with a > b. Minima are combined before the shuffle and
    joined back, so a node with very many neighbours is no single task's work."""
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(flipped) if larger else edges
    least = around.groupBy("a").agg(F.min("b").alias("m"))
    if larger:
        least = least.select("a", F.least("a", "m").alias("m"))
        moved = flipped.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.unionByName(least.withColumnRenamed("m", "b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (columns a and b), the component
    being its smallest node. Self-links and nulls are ignored.

    Alternates large-star and small-star steps until every node hangs directly on
    its smallest one; the number of steps grows with the logarithm of the longest
    path. Every step is checkpointed, so no plan grows with the graph."""
    state = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        # Unchanged edges are a fixed point; two independent sums tell them apart.
        mark = state.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")),
            F.sum(F.xxhash64("b", "a", F.lit(7)).cast("decimal(20,0)")),
        ).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        state = state.coalesce(-(-mark[0] // EDGES_PER_TASK))
        state = materialize(_stars(_stars(state, larger=True), larger=False))
    roots = state.select(F.col("b").alias("node")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
