"""Keyed stream tables merged on read, on batch outputs the tests write."""

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shopsignal.sources import SCHEMAS
from shopsignal.streaming.batchlog import BatchLog
from shopsignal.streaming.changes import merge_change_batch
from shopsignal.streaming.sessions import (
    SEEN_SCHEMA,
    current_table,
    stream_behaviour_counts,
    stream_daily_revenue,
    stream_session_transactions,
)
from shopsignal.streaming.snapshots import mark_whole


def _combine(parts):
    return parts.groupBy("k").agg(F.sum("n").alias("n"))


def test_latest_snapshot_plus_later_batches(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="stream-table-"))
    # Batch 2 holds the whole table, the others their own counts.
    outputs = {
        0: [("a", 1), ("b", 2)],
        1: [("a", 10)],
        2: [("a", 111), ("b", 2), ("c", 5)],
        3: [("c", 1)],
        4: [("a", 1), ("d", 7)],
    }
    for b, rows in outputs.items():
        a = log.new_attempt()
        spark.createDataFrame(rows, "k string, n long").write.parquet(log.path("out", b, a))
        if b == 2:
            mark_whole(spark, log.path("out", b, a))
        log.commit(b, a)
    # An attempt of batch 5 that never committed must not be read.
    spark.createDataFrame([("a", 1000)], "k string, n long").write.parquet(log.path("out", 5, log.new_attempt()))

    got = {r["k"]: r["n"] for r in current_table(log, _combine).collect()}
    assert got == {"a": 112, "b": 2, "c": 6, "d": 7}
    before = {r["k"]: r["n"] for r in current_table(log, _combine, before=2).collect()}
    assert before == {"a": 11, "b": 2}
    assert current_table(log, _combine, before=0) is None


def test_keys_by_day_read_only_committed_attempts(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="stream-keys-"))
    d1, d2 = dt.date(2017, 9, 1), dt.date(2017, 9, 2)
    rows = spark.createDataFrame([("x", d1), ("y", d2)], "k string, day date")
    a0 = log.new_attempt()
    log.write_by_key(rows, "seen", "day", 0, a0)
    log.commit(0, a0)
    # Batch 1 writes a key but dies before its commit.
    log.write_by_key(spark.createDataFrame([("z", d1)], "k string, day date"), "seen", "day", 1, log.new_attempt())
    a2 = log.new_attempt()
    log.write_by_key(spark.createDataFrame([("w", d1)], "k string, day date"), "seen", "day", 2, a2)
    log.commit(2, a2)

    schema = "k string, batch bigint, attempt string, day date"
    got = log.read_by_key("seen", schema, "day", [d1, dt.date(2017, 9, 3)])
    assert sorted(r["k"] for r in got.collect()) == ["w", "x"]
    got = log.read_by_key("seen", schema, "day", [d1], before=2)
    assert [r["k"] for r in got.collect()] == ["x"]
    assert log.read_by_key("seen", schema, "day", [dt.date(2017, 9, 3)]) is None


def test_restart_with_another_cadence_keeps_earlier_changes(spark):
    location = tempfile.mkdtemp(prefix="stream-cadence-")
    lines = spark.createDataFrame([(i, 0) for i in range(6)], "ID_RigheOrdini long, FlagReso int")
    schema = "ID_RigheOrdini long, Operazione string, FlagReso int, DataAggiornamento timestamp, DataCaricamento timestamp"
    at = dt.datetime(2017, 9, 1)
    for batch in range(6):
        # The first three batches ran with snapshots every 16th batch, the others every 3rd or 4th.
        every = 16 if batch < 3 else 3 if batch < 5 else 4
        change = spark.createDataFrame([(batch, "U", 1, at, at)], schema)
        out = merge_change_batch(spark, lines, change, location, batch, every)
        assert out.where("FlagReso = 1").count() == batch + 1


@pytest.mark.parametrize("job", [stream_daily_revenue, stream_session_transactions])
def test_stopped_stream_ends_like_one_that_ran_through(spark, root, job, monkeypatch):
    sessions = spark.read.parquet(f"{root}/web_sessions.parquet").where("shard between '20170901' and '20170912'")
    landed = tempfile.mkdtemp(prefix="stream-shards-") + "/sessions"
    # Every shard arrives twice, so sessions also repeat across batches.
    sessions.unionByName(sessions).repartitionByRange(8, "shard", F.rand(1)).write.parquet(landed)
    place = lambda: [tempfile.mkdtemp(prefix="stream-restart-") + f"/{part}" for part in ("state", "checkpoint")]
    rows = lambda df: sorted(df.collect(), key=str)
    through = rows(job(spark, landed, *place(), 2))

    stopped, commit = place(), BatchLog.commit

    def dies(self, batch, attempt):
        if batch == 2:
            raise RuntimeError("stopped between writing a batch and committing it")
        commit(self, batch, attempt)

    monkeypatch.setattr(BatchLog, "commit", dies)
    with pytest.raises(StreamingQueryException):
        job(spark, landed, *stopped, 2)
    monkeypatch.setattr(BatchLog, "commit", commit)
    assert through and rows(job(spark, landed, *stopped, 2)) == through


def test_plan_names_only_batches_of_the_days_read(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="stream-plan-"))
    days = [dt.date(2017, 9, d) for d in range(1, 7)]
    for batch, day in enumerate(days):
        a = log.new_attempt()
        log.write_by_key(spark.createDataFrame([(f"k{i}", day) for i in range(50)], "k string, day date"), "seen", "day", batch, a)
        log.commit(batch, a)
    read = log.read_by_key("seen", "k string, batch bigint, attempt string, day date", "day", days[:2])
    assert read.count() == 100 and len(read.inputFiles()) == 2, "one file per day and batch"
    assert {r["batch"] for r in read.select("batch").distinct().collect()} == {0, 1}


def test_behaviour_stream_remembers_only_sessions_with_a_customer_and_an_order(spark):
    def session(visit, customer, order, shard):
        # Made-up sessions for this test.
        hits = [{"type": "EVENT", "eventInfo": {"eventAction": "zoom_open"}}]
        if order:
            hits.append({"type": "TRANSACTION", "transaction": {"transactionId": order}})
        return {
            "fullVisitorId": "v", "visitId": visit, "visitNumber": 1, "visitStartTime": visit, "date": "20170901",
            "totals": {}, "customDimensions": [{"index": 48, "value": customer}], "hits": hits, "shard": shard,
        }

    rows = [session(1, "ann", "A1", "20170901"), session(2, "ann", None, "20170901"), session(3, None, "A2", "20170901")]
    rows += [session(1, "ann", "A1", "20170902"), session(4, "ann", "A1", "20170902")]
    at = tempfile.mkdtemp(prefix="stream-behaviour-")
    sessions = spark.createDataFrame(rows, SCHEMAS["web_sessions"])
    sessions.repartitionByRange(2, "shard").write.parquet(f"{at}/shards")
    got = stream_behaviour_counts(spark, f"{at}/shards", f"{at}/state", f"{at}/checkpoint", 1)
    assert [tuple(r) for r in got.collect()] == [("ann", "A1", 2, 0)]
    seen = BatchLog(spark, f"{at}/state").read_by_key("seen", SEEN_SCHEMA, "session_day", [dt.date(2017, 9, 1)])
    assert sorted(r["_k1"] for r in seen.collect()) == [1, 4]
