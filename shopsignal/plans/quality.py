"""Data-quality and landing jobs for the order star, and the change-feed merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import blanks_trimmed, ratio
from shopsignal.operators import changes as C
from shopsignal.operators import star as ST
from shopsignal.plans.storage import materialize, new_location, write_table
from shopsignal.sources import STAR_TABLES, Tables
from shopsignal.streaming.changes import current_decisions, merge_change_batch
from shopsignal.streaming.table import VersionedTable

# (foreign key in order_rows, dimension table, its key)
FOREIGN_KEYS = (
    ("Ordini_ID", "order_heads", "ID_Ordini"),
    ("Articolo_ID", "product_hier", "Articolo_ID"),
    ("Divisione_Acquisto_ID", "divisions", "ID_Divisione"),
    ("Data_ID", "calendar_days", "ID_Data"),
    ("Utenti_ID", "shop_users", "ID_Utenti"),
    ("Sesso_ID", "genders", "ID_Sesso"),
)


def star_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per foreign key of the order lines: NULL keys, lines pointing nowhere and
    the distinct dangling values. The lines are read once and reduced to one row per
    key value, so the join with the dimensions moves no single lines."""
    t = Tables(spark, root)
    keys = F.array(*[F.struct(F.lit(fk).alias("fk"), F.col(fk).cast("long").alias("k")) for fk, _, _ in FOREIGN_KEYS])
    per_key = (
        ST.distinct_lines(t.order_rows)
        .select(F.explode(keys).alias("e"))
        .groupBy(F.col("e.fk").alias("fk_column"), F.col("e.k").alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    known = [t[table].select(F.lit(fk).alias("fk_column"), F.col(pk).cast("long").alias("_k")) for fk, table, pk in FOREIGN_KEYS]
    known = reduce(DataFrame.unionByName, known).distinct().withColumn("_hit", F.lit(True))
    orphan = F.col("_k").isNotNull() & F.col("_hit").isNull()
    found = per_key.join(known, ["fk_column", "_k"], "left").groupBy("fk_column").agg(
        F.sum(F.when(F.col("_k").isNull(), F.col("_n"))).alias("lines_null"),
        F.sum(F.when(orphan, F.col("_n"))).alias("lines_orphan"),
        F.count_if(orphan).alias("orphan_keys"),
    )
    # Every key has its row, also when there are no lines.
    every = spark.createDataFrame([(fk,) for fk, _, _ in FOREIGN_KEYS], "fk_column string")
    return every.join(found, "fk_column", "left").na.fill(0)


def _presence(lines: DataFrame, dim: DataFrame, fk: str, pk: str, flag: str, broadcast: bool = False) -> DataFrame:
    keys = dim.select(F.col(pk).alias(f"_{flag}")).distinct()
    if broadcast:
        keys = F.broadcast(keys)
    j = lines.join(keys, lines[fk] == keys[f"_{flag}"], "left")
    return j.withColumn(flag, F.col(f"_{flag}").isNotNull()).drop(f"_{flag}")


def validated_lines(t: Tables) -> DataFrame:
    """Distinct lines with `reasons` (sorted defect codes) and `is_valid`."""
    lines = ST.distinct_lines(t.order_rows)
    lines = _presence(lines, t.calendar_days, "Data_ID", "ID_Data", "_has_date", broadcast=True)
    lines = _presence(lines, t.order_heads, "Ordini_ID", "ID_Ordini", "_has_order")
    lines = _presence(lines, t.shop_users, "Utenti_ID", "ID_Utenti", "_has_user")
    lines = _presence(lines, t.product_hier, "Articolo_ID", "Articolo_ID", "_has_product")
    sku = blanks_trimmed("Codice12")
    checks = [
        ("bad_sku", F.col("Codice12").isNull() | (F.length(sku) != 12)),
        ("no_paid", F.col("OrderValue").isNull()),
        ("zero_list", F.col("PotentialOrderValue").isNull() | (F.col("PotentialOrderValue") <= 0)),
        ("no_flag", F.col("FlagReso").isNull()),
        ("no_date", ~F.col("_has_date")),
        ("no_order", ~F.col("_has_order")),
        ("no_user", ~F.col("_has_user")),
        ("no_product", ~F.col("_has_product")),
    ]
    reasons = F.array_sort(
        F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda x: x.isNotNull())
    )
    out = lines.withColumn("reasons", reasons).withColumn("is_valid", F.size("reasons") == 0)
    return out.drop("_has_date", "_has_order", "_has_user", "_has_product")


def order_rows_validation(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Check every line against simple rules; valid lines go to the clean table and
    failing lines, with their reasons, to the quarantine table."""
    checked = write_table(validated_lines(Tables(spark, root)), new_location(spark, "order_rows_checked", out_root))
    line_cols = [c for c in checked.columns if c not in ("reasons", "is_valid")]
    write_table(checked.where("is_valid").select(*line_cols), new_location(spark, "order_rows_clean", out_root))
    write_table(
        checked.where(~F.col("is_valid")).select(*line_cols, "reasons"),
        new_location(spark, "order_rows_quarantine", out_root),
    )
    return checked.select("ID_RigheOrdini", "is_valid", "reasons")


def order_star_extract(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Land the seven star tables with declared schemas (exact copies of order
    lines dropped) and report rows read, rows written and NULL keys per table."""
    t = Tables(spark, root)
    reports = []
    for name in STAR_TABLES:
        df = t[name]
        key = df.columns[0]
        out = df.dropDuplicates() if name == "order_rows" else df
        written = write_table(out, new_location(spark, f"lake/{name}", out_root))
        read = df.agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col(key).isNull()).alias("null_keys")
        )
        rows_written = written.select(F.count(F.lit(1))).scalar()
        reports.append(
            read.select(
                F.lit(name).alias("table_name"), "rows_read", rows_written.alias("rows_written"), "null_keys"
            )
        )
    rep = reports[0]
    for r in reports[1:]:
        rep = rep.unionByName(r)
    return write_table(rep, new_location(spark, "lake/_load_report", out_root))


def current_lines(t: Tables) -> DataFrame:
    """Order lines after merging the whole change feed."""
    decisions = C.deciding_changes(t.order_row_changes)
    return C.apply_decisions(ST.distinct_lines(t.order_rows), decisions)


def _files_behind(df: DataFrame) -> str:
    """A fingerprint of the files that `df` reads, taken without reading their columns."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = df.select(file.cast("decimal(38,0)").alias("file")).distinct()
    return files.agg(F.concat_ws(":", F.count("file"), F.sum("file")).alias("files")).first()["files"]


def order_rows_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the change feed into the line table at `table` (a new one if not given)
    and return its current lines.

    `table` also keeps how far the feed was read: a later run merges only messages
    that arrived since and those without an arrival time, and reading some of them
    twice changes nothing. If they decide nothing new and the extract's files are the
    same, the stored lines are returned and nothing is written. The position is
    committed last, so a run that dies is repeated as a whole."""
    t = Tables(spark, root)
    location = table or new_location(spark, "order_rows_current")
    position = VersionedTable(spark, f"{location}/position")
    decisions = VersionedTable(spark, f"{location}/decisions")
    lines = VersionedTable(spark, f"{location}/lines")
    stored = position.read()
    last = stored.first().asDict() if stored is not None else {}
    until = last.get("until")
    feed, arrival = t.order_row_changes, F.col("DataCaricamento")
    if until is not None:
        feed = feed.where(arrival.isNull() | (arrival >= F.lit(until)))
    arrived = feed.agg(F.greatest(F.max(arrival), F.lit(until).cast("timestamp")).alias("until"))
    arrived = materialize(arrived.withColumn("files", F.lit(_files_behind(t.order_rows))))
    # Messages that arrive while this runs belong to the next run.
    feed = feed.join(F.broadcast(arrived), arrival.isNull() | (arrival <= F.col("until"))).drop("until", "files")
    if last and last.get("files") == arrived.first()["files"]:
        news = materialize(C.new_decisions(current_decisions(decisions), C.deciding_changes(feed)))
        if news.isEmpty():
            return lines.read()
    batch = max(decisions.versions(), default=-1) + 1
    state = merge_change_batch(spark, ST.distinct_lines(t.order_rows), feed, location, batch, decisions=decisions)
    current = lines.commit(batch, state, whole=True)
    position.commit(batch, arrived)
    return current


def order_row_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every order line's return flag and deletion over time, to report any past day."""
    return C.line_versions(Tables(spark, root).order_row_changes)


def return_rate_current_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly return rate after late return updates, next to the extract's rate."""
    t = Tables(spark, root)

    def monthly(lines: DataFrame, prefix: str) -> DataFrame:
        lines = ST.with_calendar(lines, t.calendar_days, "inner")
        lines = ST.with_heads(lines, t.order_heads, "inner", ST.valid_status(), ("Stato",))
        return lines.groupBy(F.trunc(F.to_date("Data"), "month").alias("month")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_lines"),
            ratio(F.count_if(F.col("FlagReso") == 1), F.count("FlagReso")).alias(f"{prefix}_rate"),
        )

    extract = monthly(ST.distinct_lines(t.order_rows), "extract")
    current = monthly(current_lines(t), "current")
    return extract.join(current, "month", "full").select(
        "month",
        F.coalesce("current_lines", F.lit(0)).cast("long").alias("current_lines"),
        "extract_rate",
        "current_rate",
    )
