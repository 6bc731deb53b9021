"""A table kept as numbered, atomically committed versions on shared storage.

Layout: `<location>/v=<N>/attempt-<id>/` holds the data of one attempt to
write version N and an empty `<location>/v=<N>/_COMMITTED-attempt-<id>` file
marks which attempt won. Readers only follow markers, so an attempt that died
half-way is invisible; nothing is ever deleted. Writing version N again after
it was committed is a no-op, which makes stream batches idempotent on replay.
One object is used by the one query that writes the table: it lists the
committed versions once and keeps that list current as it commits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopsignal.streaming.snapshots import mark_whole

_MARK = "_COMMITTED-"


class VersionedTable:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._committed: dict[int, str] | None = None

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _version_dir(self, version: int) -> str:
        return f"{self.location}/v={version:012d}"

    def committed_attempt(self, version: int) -> str | None:
        fs, p = self._fs(self._version_dir(version))
        if not fs.exists(p):
            return None
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith(_MARK):
                return f"{self._version_dir(version)}/{name[len(_MARK):]}"
        return None

    def committed(self) -> dict[int, str]:
        """{version: path of its committed attempt}."""
        if self._committed is None:
            fs, p = self._fs(self.location)
            found: dict[int, str] = {}
            if fs.exists(p):
                for st in fs.listStatus(p):
                    name = st.getPath().getName()
                    if name.startswith("v="):
                        path = self.committed_attempt(int(name[2:]))
                        if path is not None:
                            found[int(name[2:])] = path
            self._committed = found
        return dict(self._committed)

    def versions(self) -> list[int]:
        return sorted(self.committed())

    def read(self, before: int | None = None) -> DataFrame | None:
        """The latest committed version (strictly before `before` if given)."""
        done = self.committed()
        vs = [v for v in sorted(done) if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.parquet(done[vs[-1]])

    def commit(self, version: int, df: DataFrame, whole: bool = False) -> DataFrame:
        """Write `df` as `version` unless that version is already committed.
        `whole` marks it as complete without earlier versions."""
        done = self.committed_attempt(version)
        if done is not None:
            return self.spark.read.parquet(done)
        attempt = f"attempt-{uuid.uuid4().hex}"
        path = f"{self._version_dir(version)}/{attempt}"
        df.write.parquet(path)
        if whole:
            mark_whole(self.spark, path)
        fs, marker = self._fs(f"{self._version_dir(version)}/{_MARK}{attempt}")
        fs.createNewFile(marker)
        won = self.committed_attempt(version)
        if self._committed is not None:
            self._committed[version] = won
        return self.spark.read.parquet(won)
