"""The order-line table that repeated runs of the change-feed merge keep."""

import datetime as dt
import tempfile

from shopsignal.plans.quality import order_rows_upsert
from shopsignal.sources import SCHEMAS
from shopsignal.streaming.table import VersionedTable


def test_later_runs_continue_from_the_feed_position(spark):
    root, table = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="lines-")
    lines = [{"ID_RigheOrdini": i, "FlagReso": 0} for i in range(4)]
    empty = {f.name: None for f in SCHEMAS["order_rows"]}

    def extract(rows: list) -> None:
        rows = spark.createDataFrame([tuple((empty | r).values()) for r in rows], SCHEMAS["order_rows"])
        rows.write.mode("append").parquet(f"{root}/order_rows.parquet")

    extract(lines)

    def arrive(day: int, line: int, operation: str, timed: bool = True) -> None:
        at = dt.datetime(2017, 9, day)
        row = {"ID_RigheOrdini": line, "Operazione": operation, "FlagReso": 1, "DataAggiornamento": at, "DataCaricamento": at if timed else None}
        schema = SCHEMAS["order_row_changes"]
        spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema).write.mode("append").parquet(f"{root}/order_row_changes.parquet")

    def flags() -> dict:
        return {r["ID_RigheOrdini"]: r["FlagReso"] for r in order_rows_upsert(spark, root, table).collect()}

    arrive(1, 0, "U")
    assert flags() == {0: 1, 1: 0, 2: 0, 3: 0}
    assert flags() == {0: 1, 1: 0, 2: 0, 3: 0}
    arrive(1, 1, "U")
    arrive(2, 2, "D")
    assert flags() == {0: 1, 1: 1, 3: 0}
    arrive(1, 3, "U", timed=False)
    assert flags() == flags() == {0: 1, 1: 1, 3: 1}
    stored = VersionedTable(spark, f"{table}/lines").versions()
    arrive(1, 1, "U")
    assert flags() == {0: 1, 1: 1, 3: 1}
    assert VersionedTable(spark, f"{table}/lines").versions() == stored, "a repeated message writes nothing"
    extract([{"ID_RigheOrdini": 9, "FlagReso": 0}])
    assert flags() == {0: 1, 1: 1, 3: 1, 9: 0}, "new lines of the extract are taken in"
