"""Continuous merge of the order-line change feed into the current line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators import changes as C
from shopsignal.operators import star as ST
from shopsignal.sources import SCHEMAS, Tables
from shopsignal.streaming.snapshots import since_whole
from shopsignal.streaming.table import VersionedTable

DECISION_SCHEMA = "ID_RigheOrdini bigint, decision struct<ts: timestamp, is_delete: int, flag_rank: int, flag: int, op: string>"


# Every this many batches the decision table is written whole; in between a
# batch stores only the deciding changes of its own messages.
COMPACT_EVERY = 16


def _is_snapshot(batch_id: int, compact_every: int) -> bool:
    return batch_id % compact_every == compact_every - 1


def current_decisions(table: VersionedTable, before: int | None = None) -> DataFrame | None:
    """Deciding change per line: the latest snapshot combined with the batch
    decisions committed after it."""
    done = {v: p for v, p in table.committed().items() if before is None or v < before}
    if not done:
        return None
    return C.combine_decisions(table.spark.read.parquet(*since_whole(table.spark, done)))


def merge_change_batch(
    spark: SparkSession,
    lines: DataFrame,
    changes: DataFrame,
    location: str,
    batch_id: int,
    compact_every: int = COMPACT_EVERY,
    decisions: VersionedTable | None = None,
) -> DataFrame:
    """Commit one batch of changes as version `batch_id` of `<location>/decisions`
    and return the current lines.

    Only decisions are written, one row per changed line: a batch never
    rewrites the unchanged lines, which are joined with the decisions when
    read. Replaying a batch id that is already committed changes nothing."""
    table = decisions or VersionedTable(spark, f"{location}/decisions")
    if batch_id not in table.committed():
        batch = C.deciding_changes(changes)
        whole = _is_snapshot(batch_id, compact_every)
        if whole:
            prev = current_decisions(table, before=batch_id)
            batch = batch if prev is None else C.merge_decisions(prev, batch)
        table.commit(batch_id, batch, whole)
    return current_lines(spark, lines, location, table)


def current_lines(
    spark: SparkSession,
    lines: DataFrame,
    location: str,
    decisions: VersionedTable | None = None,
) -> DataFrame:
    """The lines with the committed decisions applied."""
    table = decisions or VersionedTable(spark, f"{location}/decisions")
    merged = current_decisions(table)
    return lines if merged is None else C.apply_decisions(lines, merged)


def stream_order_rows_upsert(
    spark: SparkSession,
    lines_root: str,
    changes_dir: str,
    location: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Read change files from `changes_dir` as a stream and merge each
    micro-batch into the current line table at `location`. The stream's
    checkpoint records the feed position; a restart resumes after the last
    committed batch. Returns the final current line table."""
    lines = ST.distinct_lines(Tables(spark, lines_root).order_rows)
    feed = (
        spark.readStream.schema(SCHEMAS["order_row_changes"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(changes_dir)
    )

    decisions = VersionedTable(spark, f"{location}/decisions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_change_batch(spark, lines, batch, location, batch_id, compact_every, decisions)

    q = feed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return current_lines(spark, lines, location, decisions)
