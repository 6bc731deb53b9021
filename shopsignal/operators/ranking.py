"""Exact global ranks and prefix sums without a single-partition window.

A window with no PARTITION BY (or partitioned by a two-valued label) runs in
one or two tasks. Instead, rows are cut into value ranges whose boundaries come
from an approximate quantile sketch, each range is summed, the small table of
range totals gets running offsets, and a window *inside* each range adds the
rest. The sketch only balances the work; the results are exact.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.plans.storage import materialize

# Tables of range boundaries or totals with at most this many values are broadcast;
# larger ones are joined.
BROADCAST_VALUES = 200_000


def range_count(df: DataFrame, buckets: int | None = None) -> int:
    """`buckets`, or as many ranges as the session has shuffle partitions; two at least."""
    return max(2, buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _range_of(value: Column, bounds: Column, marks: Column, step: int) -> Column:
    """How many of the sorted `bounds` lie below `value`. `marks` holds every
    `step`-th bound, so only one step of the bounds is looked through."""
    whole = F.size(F.filter(marks, lambda b: b < value)) * F.lit(step)
    return whole + F.size(F.filter(F.slice(bounds, whole + 1, F.lit(step)), lambda b: b < value))


def cumulative_before(
    df: DataFrame,
    order_col: str,
    sums: dict[str, Column | str],
    group_col: str | None = None,
    tiebreak: list[str] | tuple[str, ...] = (),
    buckets: int | None = None,
    bounds: list | None = None,
) -> DataFrame:
    """For each row add `<name>_before` (sum of `expr` over rows ordered strictly
    before it within its group) and `<name>_total` (sum over the group).

    Rows are ordered by `order_col`, then `tiebreak`; that order must be total
    within a group (callers pass distinct values or a unique key). `order_col`
    must be numeric, a date or a timestamp, and never NULL. A NULL group is a
    group like any other.

    `bounds` may pass precomputed range boundaries for rows without groups; an
    empty list puts every row in one range, which callers use when they know the
    input is small.
    """
    names = list(sums)
    buckets = range_count(df, buckets)
    step = max(1, int(buckets**0.5))
    value = F.col(order_col)
    quantiles = F.percentile_approx(value, [i / buckets for i in range(1, buckets)], 10_000)
    d = df.withColumns({f"_s_{n}": (F.col(e) if isinstance(e, str) else e) for n, e in sums.items()})
    small = True
    if group_col:
        # Stored, so that both uses below see the same boundaries.
        cuts = df.groupBy(F.col(group_col).alias("_cut_group")).agg(F.sort_array(F.array_distinct(quantiles)).alias("_cuts"))
        cuts = materialize(cuts.withColumn("_marks", F.filter("_cuts", lambda _, i: (i + 1) % step == 0)))
        small = cuts.count() * buckets <= BROADCAST_VALUES
        same = F.col(group_col).eqNullSafe(F.col("_cut_group"))
        d = d.join(F.broadcast(cuts) if small else cuts, same)
        d = d.withColumn("_bucket", _range_of(value, F.col("_cuts"), F.col("_marks"), step))
        d = d.drop("_cut_group", "_cuts", "_marks")
    else:
        if bounds is None:
            bounds = df.agg(quantiles).first()[0] or []
        cut = [F.lit(b) for b in sorted(set(bounds))]
        marks = F.array(*cut[step - 1 :: step]) if len(cut) >= step else F.slice(F.array(*cut), 1, 0)
        d = d.withColumn("_bucket", _range_of(value, F.array(*cut), marks, step) if cut else F.lit(0))

    gcols = [group_col] if group_col else []
    totals = d.groupBy(*gcols, "_bucket").agg(*[F.sum(f"_s_{n}").alias(f"_t_{n}") for n in names])
    # Without groups the totals table has at most `buckets` rows, so one task is fine here.
    whole = Window.partitionBy(*(gcols or [F.lit(0)]))
    prior = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias("_at_group") for g in gcols],
        F.col("_bucket").alias("_at_bucket"),
        *[F.coalesce(F.sum(f"_t_{n}").over(prior), F.lit(0)).alias(f"_o_{n}") for n in names],
        *[F.sum(f"_t_{n}").over(whole).alias(f"{n}_total") for n in names],
    )
    inner = (
        Window.partitionBy(*gcols, "_bucket")
        .orderBy(order_col, *tiebreak)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    same = F.col("_bucket") == F.col("_at_bucket")
    if group_col:
        same = same & F.col(group_col).eqNullSafe(F.col("_at_group"))
    joined = d.join(F.broadcast(offsets) if small else offsets, same)
    out = joined.withColumns(
        {
            f"{n}_before": F.col(f"_o_{n}") + F.coalesce(F.sum(f"_s_{n}").over(inner), F.lit(0))
            for n in names
        }
    )
    return out.drop("_bucket", "_at_bucket", "_at_group", *[f"_s_{n}" for n in names], *[f"_o_{n}" for n in names])


def row_positions(
    df: DataFrame,
    order_col: str,
    group_col: str | None = None,
    tiebreak: list[str] | tuple[str, ...] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Exact 0-based position of each row in its group (`_pos`) and the group size (`_n`)."""
    out = cumulative_before(df, order_col, {"_c": F.lit(1)}, group_col, tiebreak, buckets)
    return out.withColumnRenamed("_c_before", "_pos").withColumnRenamed("_c_total", "_n")


def ceil_fraction(p: float | str | Fraction, n: Column) -> Column:
    """ceil(p * n) in exact integer arithmetic (0.9 * 10 is 9, not 10)."""
    fr = Fraction(str(p)) if not isinstance(p, Fraction) else p
    num, den = fr.numerator, fr.denominator
    if den == 1:
        return (n * F.lit(num)).cast("long")
    return F.floor((n.cast("long") * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long")


def order_statistics(
    value_counts: DataFrame,
    value_col: str,
    count_col: str,
    positions: dict[int, Column],
    group_col: str | None = None,
    buckets: int | None = None,
    bounds: list | None = None,
) -> DataFrame:
    """The value at 1-based sorted positions of a multiset given as distinct values with counts.

    `positions` maps a label j to a Column giving the position m_j; m_j may
    refer to `_n`, the total count of the group. Returns one row per (group, j):
    the smallest value whose cumulative count reaches m_j.
    """
    c = cumulative_before(value_counts, value_col, {"_k": F.col(count_col)}, group_col, (), buckets, bounds)
    c = c.withColumnRenamed("_k_total", "_n")
    js = F.array(*[F.struct(F.lit(j).alias("j"), m.cast("long").alias("m")) for j, m in positions.items()])
    hits = F.filter(
        js, lambda e: (F.col("_k_before") < e["m"]) & (e["m"] <= F.col("_k_before") + F.col(count_col))
    )
    gcols = [group_col] if group_col else []
    return (
        c.select(*gcols, value_col, F.explode(hits).alias("_j"))
        .select(*gcols, F.col("_j.j").alias("j"), F.col(value_col).alias("value"))
    )


# ---------------------------------------------------------------- hot groups
#
# A window partitioned by a key sorts each key's rows in one task. When one key
# holds a large share of the rows (a shop account used for every phone order, a
# guest id), that task does not scale out. Such "hot" groups are cut into
# ranges of their sort key instead: at most `HOT_SPLITS` groups can exceed
# total / HOT_SPLITS rows, and their ranges number at most 2 * HOT_SPLITS, so
# the range table is small whatever the data size.

HOT_FLOOR = 1_000_000
HOT_SPLITS = 4096
SAMPLES_PER_RANGE = 16


def hot_groups(df: DataFrame, group_col: str, floor: int = HOT_FLOOR, splits: int = HOT_SPLITS) -> tuple[list, int]:
    """Groups with more than max(floor, ceil(rows / splits)) rows, as
    [(key, rows)], and that row limit. NULL keys are never hot (callers drop them)."""
    per = df.where(F.col(group_col).isNotNull()).groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    stats = per.agg(F.sum("_n").alias("total"), F.max("_n").alias("top")).first()
    if stats is None or stats["top"] is None or stats["top"] <= floor:
        return [], floor
    limit = max(floor, -(-stats["total"] // splits))
    rows = per.where(F.col("_n") > limit).limit(splits + 1).collect()
    return [(r[group_col], r["_n"]) for r in rows], limit


def hot_ranges(
    df: DataFrame,
    group_col: str,
    order_cols: list[str] | tuple[str, ...],
    hot: list,
    rows_per_range: int,
    seed: int = 17,
) -> DataFrame:
    """Range boundaries for each hot group: a small table (group_col, _bounds),
    `_bounds` a sorted array of sort-key structs, about `rows_per_range` rows of
    the group between two boundaries. The keys come from a sample, sorted in
    Spark; the table is collected and rebuilt so every later use sees the same
    boundaries. The sort key must be unique within a group."""
    fractions = {}
    for key, n in hot:
        ranges = -(-n // rows_per_range)
        fractions[key] = min(1.0, SAMPLES_PER_RANGE * ranges / n)
    key = F.struct(*[F.col(c) for c in order_cols]).alias("_k")
    sample = df.sampleBy(group_col, fractions, seed).select(group_col, key)
    step = SAMPLES_PER_RANGE
    bounds = sample.groupBy(group_col).agg(
        F.filter(F.sort_array(F.collect_list("_k")), lambda k, i: (i + 1) % step == 0).alias("_bounds")
    )
    spark = df.sparkSession
    return spark.createDataFrame(bounds.collect(), schema=bounds.schema)


def range_index(bounds_col: str, order_cols: list[str] | tuple[str, ...]) -> Column:
    """Number of boundaries below the row's sort key: the row's range within its group."""
    key = F.struct(*[F.col(c) for c in order_cols])
    return F.size(F.filter(F.col(bounds_col), lambda b: b < key))
