"""Per-micro-batch commit log on shared storage.

Each batch attempt writes under `<location>/<kind>/batch=<N>/attempt=<id>/`
and becomes visible only when `<location>/commits/batch=<N>/_COMMITTED-<id>`
exists. A replayed batch id that is already committed is skipped; files of
attempts that died are never read and never deleted.

One streaming query writes a log. It lists the commits once and then keeps
its own copy up to date, so a long-running stream does not list every earlier
batch at every new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARK = "_COMMITTED-"


class BatchLog:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._done: dict[int, str] | None = None

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def committed(self) -> dict[int, str]:
        """{batch id: winning attempt id} for every committed batch."""
        if self._done is None:
            self._done = self._list_commits()
        return dict(self._done)

    def _list_commits(self) -> dict[int, str]:
        fs, root = self._fs(f"{self.location}/commits")
        if not fs.exists(root):
            return {}
        out: dict[int, str] = {}
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if not name.startswith("batch="):
                continue
            for m in fs.listStatus(st.getPath()):
                mark = m.getPath().getName()
                if mark.startswith(_MARK):
                    out[int(name[len("batch="):])] = mark[len(_MARK):]
                    break
        return out

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def path(self, kind: str, batch: int, attempt: str) -> str:
        return f"{self.location}/{kind}/batch={batch}/attempt={attempt}"

    def commit(self, batch: int, attempt: str) -> None:
        fs, marker = self._fs(f"{self.location}/commits/batch={batch}/{_MARK}{attempt}")
        fs.createNewFile(marker)
        if self._done is not None:
            self._done.setdefault(batch, attempt)

    def read(self, kind: str, schema, before: int | None = None) -> DataFrame | None:
        """Rows of `kind` from committed attempts (of batches before `before`)."""
        done = {b: a for b, a in self.committed().items() if before is None or b < before}
        return self._read_folders(kind, schema, [self.path(kind, b, a) for b, a in sorted(done.items())])

    def _read_folders(self, kind: str, schema, paths: list[str]) -> DataFrame | None:
        if not paths:
            return None
        return self.spark.read.schema(schema).option("basePath", f"{self.location}/{kind}").parquet(*paths)

    def write_by_key(self, df: DataFrame, kind: str, key_col: str, batch: int, attempt: str) -> None:
        """Append `df` as `<location>/<kind>/<key_col>=<v>/batch=<N>/attempt=<id>/`:
        the key first, so a reader lists only the keys it looks up. Rows are brought
        together by key first, so a batch writes few files per key."""
        out = df.withColumns({"batch": F.lit(batch).cast("long"), "attempt": F.lit(attempt)})
        out = out.hint("rebalance", F.col(key_col))
        out.write.mode("append").partitionBy(key_col, "batch", "attempt").parquet(f"{self.location}/{kind}")

    def read_by_key(
        self, kind: str, schema, key_col: str, values: list, before: int | None = None
    ) -> DataFrame | None:
        """Committed rows of `kind` (of batches before `before`) for the given key values.

        Only those values' folders are listed, and the plan names only the batches that
        wrote to them, however many batches the log holds."""
        done = self.committed()
        root = f"{self.location}/{kind}"
        paths = []
        for v in values:
            name = "__HIVE_DEFAULT_PARTITION__" if v is None else str(v)
            fs, p = self._fs(f"{root}/{key_col}={name}")
            if not fs.exists(p):
                continue
            for st in fs.listStatus(p):
                folder = st.getPath().getName()
                b = int(folder[len("batch="):]) if folder.startswith("batch=") else None
                if b not in done or (before is not None and b >= before):
                    continue
                path = f"{root}/{key_col}={name}/{folder}/attempt={done[b]}"
                # A committed batch can have left this folder to an attempt that died.
                fs, p2 = self._fs(path)
                if fs.exists(p2):
                    paths.append(path)
        return self._read_folders(kind, schema, paths)

    def latest(self, kind: str, before: int | None = None) -> DataFrame | None:
        """The `kind` output of the latest committed batch (for copy-on-write tables)."""
        done = {b: a for b, a in self.committed().items() if before is None or b < before}
        if not done:
            return None
        b = max(done)
        return self.spark.read.parquet(self.path(kind, b, done[b]))
