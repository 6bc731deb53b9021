"""Streaming jobs over web-session export shards.

Shards are files landing in a folder, read with a file stream in arrival
order. Each micro-batch:

1. de-duplicates its own rows by session fingerprint, keeping the earliest shard;
2. drops sessions already seen in earlier batches by an anti-join against the
   stored session keys, read only for the session days present in the batch
   (keys are stored by session day first, so the lookup lists and reads only
   those days however long the stream runs);
3. commits the new keys together with its output in one batch commit.

Outputs are either appended per batch (the transaction log) or kept as a
keyed table (metrics, daily revenue, behaviour counts). A keyed table is
merged on read: each batch writes only its own aggregate, every
`compact_every`-th batch writes the whole table instead, and the current table
is the latest such snapshot combined with the batch aggregates after it. The
combine step is a per-key sum or maximum, so order does not matter. A replayed
batch id is skipped, and a day stays open to late sessions for as long as they
keep coming.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignal.functions import login_id, revenue_units, session_date
from shopsignal.operators import sessions as S
from shopsignal.plans.customers import _event_count, _transaction_ids
from shopsignal.sources import SCHEMAS
from shopsignal.streaming.batchlog import BatchLog
from shopsignal.streaming.snapshots import mark_whole, since_whole

KEY = [f"_k{i}" for i in range(len(S.SESSION_KEY))]

SEEN_SCHEMA = T.StructType(
    [
        T.StructField("_k0", T.StringType()),
        T.StructField("_k1", T.LongType()),
        T.StructField("_k2", T.LongType()),
        T.StructField("_k3", T.LongType()),
        T.StructField("_k4", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("session_day", T.DateType()),
    ]
)


def _batch_sessions(batch: DataFrame, columns: dict) -> DataFrame:
    """Distinct sessions of one batch with `first_shard` and `session_day`."""
    keyed = S.session_fingerprint(batch)
    cols = {n: (F.col(e) if isinstance(e, str) else e) for n, e in columns.items()}
    proj = keyed.select(
        *[F.col(k).alias(a) for k, a in zip(S.SESSION_KEY, KEY)],
        *[c.alias(n) for n, c in cols.items()],
        F.coalesce(session_date("date"), session_date("shard")).alias("session_day"),
        "shard",
    )
    return proj.groupBy(*KEY).agg(
        *[F.first(n).alias(n) for n in cols],
        F.first("session_day").alias("session_day"),
        F.min("shard").alias("first_shard"),
    )


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    log: BatchLog,
    columns: dict,
    emit: Callable[[DataFrame, str], None],
    prefilter=None,
) -> None:
    """Run steps 1-3 for one micro-batch; `emit(new_sessions, out_path)` writes the output."""
    if batch_id in log.committed():
        return
    if prefilter is not None:
        batch = batch.where(prefilter)
    fresh = _batch_sessions(batch, columns).persist()
    try:
        days = [r[0] for r in fresh.select("session_day").distinct().collect()]
        seen = log.read_by_key("seen", SEEN_SCHEMA, "session_day", days, before=batch_id) if days else None
        new = fresh if seen is None else fresh.join(seen.select(*KEY), KEY, "left_anti")
        new = new.persist()
        attempt = log.new_attempt()
        log.write_by_key(new.select(*KEY, "session_day"), "seen", "session_day", batch_id, attempt)
        emit(new, log.path("out", batch_id, attempt))
        log.commit(batch_id, attempt)
        new.unpersist()
    finally:
        fresh.unpersist()


def _run(spark: SparkSession, source_dir: str, checkpoint: str, handler, max_files_per_trigger: int) -> None:
    stream = (
        spark.readStream.schema(SCHEMAS["web_sessions"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_session_transactions(
    spark: SparkSession, source_dir: str, location: str, checkpoint: str, max_files_per_trigger: int = 7
) -> DataFrame:
    """De-duplicated transaction log appended once per session; returns the log."""
    log = BatchLog(spark, location)
    columns = {
        "fullVisitorId": "fullVisitorId",
        "visitId": "visitId",
        "customer_id": login_id("customDimensions"),
        "payment": revenue_units(S.REVENUE),
        "date": session_date("date"),
    }

    def emit(new: DataFrame, path: str) -> None:
        new.select("fullVisitorId", "visitId", "customer_id", "payment", "date", "first_shard").write.parquet(path)

    def handler(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, log, columns, emit, F.col(S.REVENUE) > 0)

    _run(spark, source_dir, checkpoint, handler, max_files_per_trigger)
    schema = "fullVisitorId string, visitId bigint, customer_id string, payment double, date date, first_shard string, batch bigint, attempt string"
    out = log.read("out", schema)
    if out is None:
        return spark.createDataFrame([], schema).drop("batch", "attempt")
    return out.drop("batch", "attempt")


# Every this many batches a keyed table is written whole, which bounds how many
# batch aggregates a read has to combine.
COMPACT_EVERY = 16


def _is_snapshot(batch_id: int, compact_every: int) -> bool:
    return batch_id % compact_every == compact_every - 1


def current_table(
    log: BatchLog, combine: Callable[[DataFrame], DataFrame], before: int | None = None
) -> DataFrame | None:
    """The keyed table as of the committed batches (before `before`): the latest
    snapshot combined with the batch aggregates after it."""
    done = {b: a for b, a in log.committed().items() if before is None or b < before}
    if not done:
        return None
    paths = since_whole(log.spark, {b: log.path("out", b, a) for b, a in done.items()})
    return combine(log.spark.read.parquet(*paths))


def _merge_table(
    spark: SparkSession,
    source_dir: str,
    location: str,
    checkpoint: str,
    columns: dict,
    prefilter,
    aggregate: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame | None:
    log = BatchLog(spark, location)

    def handler(batch: DataFrame, batch_id: int) -> None:
        def emit(new: DataFrame, path: str) -> None:
            delta, whole = aggregate(new), _is_snapshot(batch_id, compact_every)
            if whole:
                prev = current_table(log, combine, before=batch_id)
                delta = delta if prev is None else combine(prev.unionByName(delta))
            delta.write.parquet(path)
            if whole:
                mark_whole(spark, path)

        process_batch(spark, batch, batch_id, log, columns, emit, prefilter)

    _run(spark, source_dir, checkpoint, handler, max_files_per_trigger)
    return current_table(log, combine)


def stream_customer_rfm_metrics(
    spark: SparkSession,
    source_dir: str,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int = 7,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Per-customer last date, purchase count and spend, upserted each batch."""
    columns = {"id": login_id("customDimensions"), "micros": S.REVENUE, "date": session_date("date")}

    def aggregate(new: DataFrame) -> DataFrame:
        return new.where(F.col("id").isNotNull()).groupBy("id").agg(
            F.max("date").alias("last_date"), F.count(F.lit(1)).alias("frequency"), F.sum("micros").alias("micros")
        )

    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy("id").agg(
            F.max("last_date").alias("last_date"), F.sum("frequency").alias("frequency"), F.sum("micros").alias("micros")
        )

    t = _merge_table(
        spark, source_dir, location, checkpoint, columns, F.col(S.REVENUE) > 0, aggregate, combine,
        max_files_per_trigger, compact_every,
    )
    schema = "id string, last_date date, frequency bigint, monetary double"
    if t is None:
        return spark.createDataFrame([], schema)
    return t.select("id", "last_date", "frequency", (F.col("micros").cast("double") / F.lit(1e6)).alias("monetary"))


def stream_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int = 7,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Purchases and revenue per session day; late sessions update their own day."""
    rev = F.col(S.REVENUE)
    columns = {"date": session_date("date"), "micros": F.when(rev > 0, rev)}

    def aggregate(new: DataFrame) -> DataFrame:
        return new.groupBy("date").agg(
            F.count("micros").alias("purchases"), F.coalesce(F.sum("micros"), F.lit(0)).alias("micros")
        )

    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy("date").agg(F.sum("purchases").alias("purchases"), F.sum("micros").alias("micros"))

    t = _merge_table(
        spark, source_dir, location, checkpoint, columns, None, aggregate, combine, max_files_per_trigger, compact_every
    )
    schema = "date date, purchases bigint, revenue double"
    if t is None:
        return spark.createDataFrame([], schema)
    return t.select("date", F.col("purchases").cast("long"), (F.col("micros").cast("double") / F.lit(1e6)).alias("revenue"))


def stream_behaviour_counts(
    spark: SparkSession,
    source_dir: str,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int = 7,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Zoom and return-policy counts per (hashed e-mail, order number), upserted each batch."""
    columns = {
        "emailHashed": login_id("customDimensions"),
        "tx": _transaction_ids(),
        "zoom": _event_count("zoom_open"),
        "policy": _event_count("return_policy_open"),
    }

    def aggregate(new: DataFrame) -> DataFrame:
        return (
            new.where(F.col("emailHashed").isNotNull())
            .select("emailHashed", F.explode("tx").alias("transactionId"), "zoom", "policy")
            .groupBy("emailHashed", "transactionId")
            .agg(F.sum("zoom").alias("zoomOpenCount"), F.sum("policy").alias("returnPolicyCount"))
        )

    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy("emailHashed", "transactionId").agg(
            F.sum("zoomOpenCount").alias("zoomOpenCount"), F.sum("returnPolicyCount").alias("returnPolicyCount")
        )

    # Copies agree on ids and orders, so only sessions that count need to be compared and remembered.
    counted = login_id("customDimensions").isNotNull() & (F.size(_transaction_ids()) > 0)
    t = _merge_table(
        spark, source_dir, location, checkpoint, columns, counted, aggregate, combine, max_files_per_trigger, compact_every
    )
    schema = "emailHashed string, transactionId string, zoomOpenCount bigint, returnPolicyCount bigint"
    if t is None:
        return spark.createDataFrame([], schema)
    return t.select(
        "emailHashed", "transactionId", F.col("zoomOpenCount").cast("long"), F.col("returnPolicyCount").cast("long")
    )
