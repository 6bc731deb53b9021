"""Order-line change feed: deciding change per line and merge into the lines.

The deciding change of a line is the greatest by (effect time, delete before
update, greater return flag with NULL lowest). Taking a maximum is
associative, commutative and idempotent, so the merge gives the same result
in any arrival order, with repeated or stale messages, and when a batch is
replayed after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Smallest INT, standing in for a NULL flag when ranking updates.
_NULL_FLAG_RANK = -(2**31)


def change_rank() -> Column:
    """Sort key of a change; its maximum per line is the deciding change."""
    return F.struct(
        F.col("DataAggiornamento").alias("ts"),
        F.when(F.col("Operazione") == "D", 1).otherwise(0).alias("is_delete"),
        F.coalesce(F.col("FlagReso"), F.lit(_NULL_FLAG_RANK)).alias("flag_rank"),
        F.col("FlagReso").alias("flag"),
        F.col("Operazione").alias("op"),
    )


def deciding_changes(changes: DataFrame) -> DataFrame:
    """One row per line id: `decision` struct (ts, is_delete, flag_rank, flag, op).
    A plain aggregation with map-side combine, so a line with very many
    messages is reduced before the shuffle."""
    return changes.groupBy("ID_RigheOrdini").agg(F.max(change_rank()).alias("decision"))


def merge_decisions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two decision tables (the stored state and a new batch) by maximum."""
    return combine_decisions(left.unionByName(right))


def combine_decisions(parts: DataFrame) -> DataFrame:
    """One decision per line from any number of stacked decision tables."""
    return parts.groupBy("ID_RigheOrdini").agg(F.max("decision").alias("decision"))


def new_decisions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The decisions of `batch` that a merge into `stored` would add or change."""
    known = stored.select("ID_RigheOrdini", F.col("decision").alias("_known"))
    both = batch.join(known, "ID_RigheOrdini", "left")
    return both.where(F.col("_known").isNull() | (F.col("decision") > F.col("_known"))).drop("_known")


def apply_decisions(lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Current lines: deleted lines drop, updated lines take the new flag unless it is
    NULL, lines without a change pass unchanged, changes for unknown lines are ignored."""
    cols = lines.columns
    d = decisions.select(F.col("ID_RigheOrdini").alias("_id"), "decision")
    j = lines.join(d, lines["ID_RigheOrdini"] == d["_id"], "left")
    j = j.where(F.col("decision").isNull() | (F.col("decision.is_delete") == 0))
    return j.withColumn("FlagReso", F.coalesce(F.col("decision.flag"), F.col("FlagReso")).cast("int")).select(*cols)


def line_versions(changes: DataFrame) -> DataFrame:
    """(ID_RigheOrdini, valid_from, valid_to, FlagReso, is_deleted): one row for every
    longest period in which neither a line's flag nor its deletion changes.

    Of changes with one effect time the deciding one counts. `valid_to` is excluded and NULL
    for the last period; a deleted line has no flag."""
    moments = changes.groupBy("ID_RigheOrdini", "DataAggiornamento").agg(F.max(change_rank()).alias("decision"))
    deleted = F.col("decision.is_delete") == 1
    states = moments.select(
        "ID_RigheOrdini",
        F.col("DataAggiornamento").alias("valid_from"),
        F.struct(F.when(~deleted, F.col("decision.flag")).alias("FlagReso"), deleted.alias("is_deleted")).alias("state"),
    )
    by_time = Window.partitionBy("ID_RigheOrdini").orderBy("valid_from")
    changed = states.withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select("ID_RigheOrdini", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "state.*")
