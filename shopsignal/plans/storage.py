"""Where jobs write, and how they cut lineage.

Both use the folder the cluster names in `spark.checkpoint.dir`, which must be
shared storage visible to every executor. Each written table goes to a fresh
run folder, so a job never overwrites or deletes output it did not create.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to delete a query's shuffle files as soon as it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at `spark.checkpoint.dir` if it is not set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def new_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for one written table: `<root or shared>/<name>/run-<uuid>`."""
    base = (root or (shared_dir(spark) + "/tables")).rstrip("/")
    return f"{base}/{name}/run-{uuid.uuid4().hex}"


@contextmanager
def _freeing_shuffles(df: DataFrame) -> Iterator[DataFrame]:
    """`df`, planned so that its shuffle files go once it is stored. Without that they stay
    until the driver collects its garbage, and a job of many steps fills the disks.

    The plan is a new one, so using `df` itself again finds no files missing."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        yield df.select("*")
    finally:
        conf.set(FREE_SHUFFLES, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage (reliable checkpoint on shared storage),
    so re-reading it after an executor loss does not recompute the whole plan."""
    ensure_checkpoint_dir(df.sparkSession)
    with _freeing_shuffles(df) as planned:
        return planned.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write Parquet to a new folder and return the table read back from it.

    The schema is known, so no file is opened to find it, and an empty table can be read."""
    with _freeing_shuffles(df) as planned:
        w = planned.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
