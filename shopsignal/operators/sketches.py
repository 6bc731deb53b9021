"""Bounded-memory approximate answers: distinct counts and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, columns: dict[str, F.Column], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog distinct counts per group (relative standard error `rsd`).

    These sketches list their values while they are few, so small groups are exact."""
    registers = min(21, max(4, math.ceil(2 * math.log2(0.83 / rsd))))
    estimate = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, registers)), F.lit(0))
    return df.groupBy(group).agg(*[estimate(c).cast("double").alias(n) for n, c in columns.items()])


def heavy_hitters(df: DataFrame, column: str, n: int = 10, tracked: int = 10_000) -> DataFrame:
    """Top-n non-null items by estimated frequency, in one pass with bounded memory.

    Each task keeps a sketch of at most `tracked` items and the sketches are merged. An
    estimate is off by at most 3.5 / `tracked` of the rows, so every item above that
    share is found; items that are still tracked compete for the last places, ties to
    the smaller item."""
    # The sketch takes fewer items asked for than tracked; all of them are ranked below.
    sketch = F.call_function("approx_top_k", F.col(column), F.lit(tracked), F.lit(tracked))
    found = df.where(F.col(column).isNotNull()).agg(F.explode(sketch).alias("e")).select(
        F.col("e.item").alias(column), F.col("e.count").cast("double").alias("est")
    )
    order = [F.desc("est"), F.asc(column)]
    return found.orderBy(*order).limit(n).select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "est")
