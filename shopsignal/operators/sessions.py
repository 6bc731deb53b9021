"""Web sessions: de-duplication across export shards and transaction logs.

The export delivers some sessions twice (again in the next shard, or twice in
one shard). A session is a row without its `shard` column. Comparing whole
rows would shuffle every hit of every session, so each row gets a 128-bit
fingerprint of its JSON form on the map side and only the key plus the columns
a job needs cross the shuffle. The key also carries the visitor, visit id and
start time, so two different sessions could only merge if they agreed on those
and on both 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions import (
    custom_dimension,
    custom_dimension_count,
    login_id,
    revenue_units,
    session_date,
)

SESSION_COLUMNS = (
    "fullVisitorId",
    "visitId",
    "visitNumber",
    "visitStartTime",
    "date",
    "channelGrouping",
    "totals",
    "device",
    "geoNetwork",
    "customDimensions",
    "hits",
)

SESSION_KEY = ("fullVisitorId", "visitId", "visitStartTime", "_fp1", "_fp2")

REVENUE = "totals.transactionRevenue"


def session_fingerprint(sessions: DataFrame) -> DataFrame:
    """Add `_fp1`, `_fp2`: two independent 64-bit hashes of the row without `shard`."""
    body = F.to_json(F.struct(*[F.col(c) for c in SESSION_COLUMNS]))
    return sessions.withColumns(
        {"_fp1": F.xxhash64(F.lit("session-a"), body), "_fp2": F.xxhash64(F.lit("session-b"), body)}
    )


def distinct_sessions(
    sessions: DataFrame,
    columns: dict[str, Column | str],
    first_shard: bool = False,
) -> DataFrame:
    """One row per session (rows equal but for `shard`), with the given output columns.

    Columns are evaluated before the shuffle, so only what the caller needs is
    moved. Copies agree on them, so whole rows are compared, without a sort. With `first_shard`, the earliest shard the session came in is kept.
    Hash partitioning on the full key spreads even a cookie that holds a large
    share of all sessions over all tasks.
    """
    cols = {n: (F.col(e) if isinstance(e, str) else e) for n, e in columns.items()}
    keyed = session_fingerprint(sessions)
    key = [f"_k{i}" for i in range(len(SESSION_KEY))]
    proj = keyed.select(
        *[F.col(k).alias(a) for k, a in zip(SESSION_KEY, key)],
        *[c.alias(n) for n, c in cols.items()],
        "shard",
    )
    if first_shard:
        out = proj.groupBy(*key).agg(
            *[F.first(n).alias(n) for n in cols],
            F.min("shard").alias("first_shard"),
        )
    else:
        out = proj.drop("shard").distinct()
    return out.select(*list(cols), *(["first_shard"] if first_shard else []))


def purchases(sessions: DataFrame) -> DataFrame:
    """Sessions with positive revenue; NULL revenue drops. Filtering before the
    de-duplication is safe because copies agree on revenue, and it keeps the
    shuffle to purchasing sessions only."""
    return sessions.where(F.col(REVENUE) > F.lit(0))


def session_transactions(sessions: DataFrame) -> DataFrame:
    """Transaction log keyed by browser cookie: one row per purchasing session.

    `micros` keeps the revenue in millionths so sums stay exact."""
    return distinct_sessions(
        purchases(sessions),
        {
            "id": "fullVisitorId",
            "visitId": "visitId",
            "visitStartTime": "visitStartTime",
            "payment": revenue_units(REVENUE),
            "date": session_date("date"),
            "micros": REVENUE,
        },
    )


def identified_transactions(sessions: DataFrame) -> DataFrame:
    """Transaction log keyed by the hashed e-mail of custom dimension 48.

    The id is the greatest lower-cased login value; sessions without one drop.
    `micros` keeps the revenue in millionths so sums stay exact.
    """
    withid = purchases(sessions).withColumn("_id", login_id("customDimensions"))
    return distinct_sessions(
        withid.where(F.col("_id").isNotNull()),
        {
            "id": "_id",
            "fullVisitorId": "fullVisitorId",
            "visitId": "visitId",
            "payment": revenue_units(REVENUE),
            "date": session_date("date"),
            "micros": REVENUE,
        },
    )


def custom_dimension_value(sessions: DataFrame, index: int = 48) -> DataFrame:
    """One row per exported row: the greatest value of custom dimension `index`
    (binary order, NULL values ignored) and how many entries carry that index."""
    return sessions.select(
        "fullVisitorId",
        "visitId",
        "shard",
        custom_dimension(index, "customDimensions").alias("value"),
        custom_dimension_count(index, "customDimensions").alias("n_entries"),
    )
