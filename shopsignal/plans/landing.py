"""Lands web sessions in two flat tables that later jobs read instead of the raw export.

Shards arrive in lots, in any order and perhaps again. A lot adds only sessions that are new,
or that it knows from an earlier shard than stored so far, and the hits of new ones; copies
meet when the table is read. A lot counts once its sessions are committed, and they name
the folder of its hits, so a run that dies leaves nothing that readers see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import login_id, session_date
from shopsignal.operators import sessions as S
from shopsignal.plans.storage import new_location, write_table
from shopsignal.sources import Tables
from shopsignal.streaming.table import VersionedTable

KEY = [f"key_{i}" for i in range(len(S.SESSION_KEY))]
HITS_AT = "hits_at"
#: Sessions that need a closer look are marked by a hash of so many values (a power of two),
#: which bounds the list.
MARKS = 1 << 22


def _events(action: str) -> Column:
    of_action = lambda h: (h["type"] == F.lit("EVENT")) & (h["eventInfo"]["eventAction"] == F.lit(action))
    return F.size(F.filter("hits", lambda h: F.coalesce(of_action(h), F.lit(False)))).cast("long")


SESSION_COLUMNS = {
    "fullVisitorId": F.col,
    "visitId": F.col,
    "visitNumber": F.col,
    "visitStartTime": F.col,
    "date": lambda _: session_date("date"),
    "first_shard": lambda _: F.col("shard"),
    "customer_id": lambda _: login_id("customDimensions"),
    "channelGrouping": F.col,
    "device_category": lambda _: F.col("device.deviceCategory"),
    "browser": lambda _: F.col("device.browser"),
    "country": lambda _: F.col("geoNetwork.country"),
    "pageviews": lambda _: F.col("totals.pageviews"),
    "revenue_micros": lambda _: F.col(S.REVENUE),
    "zoom_count": lambda _: _events("zoom_open"),
    "policy_count": lambda _: _events("return_policy_open"),
}


def _merged(rows: DataFrame, *more: Column) -> DataFrame:
    """One row per session, with its earliest shard; copies agree on all else."""
    others = [F.first(c).alias(c) for c in SESSION_COLUMNS if c != "first_shard"]
    return rows.groupBy(*KEY).agg(F.min("first_shard").alias("first_shard"), *others, *more)


def _new_hits(rows: DataFrame, lot: DataFrame) -> DataFrame:
    """The `hits` of each session that `lot` does not know yet, once.

    Nearly all sessions are new and came once. Their rows stay where they are read; only
    rows that share a mark with a known or repeated session are brought together."""
    mark = F.col(KEY[-1]).bitwiseAND(F.lit(MARKS - 1))
    new = F.col("_known").isNull()
    marked = F.broadcast(lot.where(~new | (F.col("_copies") > 1)).select(mark.alias("_mark")).distinct())
    rows = rows.select(*KEY, "fullVisitorId", "date", "hits", mark.alias("_mark"))
    once = rows.join(marked, "_mark", "left_anti").drop("_mark")
    others = rows.join(marked, "_mark", "left_semi").groupBy(*KEY).agg(
        *[F.first(c).alias(c) for c in ("fullVisitorId", "date", "hits")]
    )
    wanted = lot.where(new).select(*[F.col(k).alias(f"_{k}") for k in KEY])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY]
    return once.unionByName(others.join(wanted, same, "left_semi"))


def _lots(spark: SparkSession, store: str) -> tuple[VersionedTable, DataFrame | None]:
    table = VersionedTable(spark, f"{store}/sessions")
    paths = list(table.committed().values())
    return table, spark.read.parquet(*paths) if paths else None


def land_sessions(sessions: DataFrame, store: str) -> None:
    """Adds the sessions of some shards to those at `store`."""
    spark = sessions.sparkSession
    table, stored = _lots(spark, store)
    key = [F.col(c).alias(k) for c, k in zip(S.SESSION_KEY, KEY)]
    flat = S.session_fingerprint(sessions).select(*key, *[of(c).alias(c) for c, of in SESSION_COLUMNS.items()], "hits")
    lot = write_table(_merged(flat, F.count(F.lit(1)).alias("_copies")), new_location(spark, "arrived", store))
    if stored is not None:
        known = stored.groupBy(*KEY).agg(F.min("first_shard").alias("_known"))
        lot = lot.join(known, KEY, "left")
    else:
        lot = lot.withColumn("_known", F.lit(None).cast("string"))
    hits_at = new_location(spark, "hits", store)
    hits = _new_hits(flat, lot).select(*KEY, "fullVisitorId", "date", F.explode("hits").alias("hit"))
    write_table(hits.select(*KEY, "fullVisitorId", "date", "hit.*"), hits_at)
    lot = lot.where(F.col("_known").isNull() | (F.col("first_shard") < F.col("_known")))
    table.commit(max(table.versions(), default=-1) + 1, lot.select(*KEY, *SESSION_COLUMNS, F.lit(hits_at).alias(HITS_AT)))


def landed_sessions(spark: SparkSession, store: str) -> DataFrame:
    """One row per session landed at `store`."""
    return _merged(_lots(spark, store)[1]).select(*SESSION_COLUMNS)


def landed_hits(spark: SparkSession, store: str) -> DataFrame:
    """The hits of all landed sessions, each once."""
    return spark.read.parquet(*[r[0] for r in _lots(spark, store)[1].select(HITS_AT).distinct().collect()])


def session_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Lands all shards under `root` and returns the flat session table."""
    store = store or new_location(spark, "landed")
    land_sessions(Tables(spark, root).web_sessions, store)
    return landed_sessions(spark, store)
