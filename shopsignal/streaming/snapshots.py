"""Marks batch outputs that hold a whole table, so readers need not know the cadence."""

from __future__ import annotations

from pyspark.sql import SparkSession

_WHOLE = "_WHOLE_TABLE"


def _file(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{_WHOLE}")
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def mark_whole(spark: SparkSession, path: str) -> None:
    """Record that the output at `path` is a whole table; done before it is committed."""
    fs, p = _file(spark, path)
    fs.createNewFile(p)


def since_whole(spark: SparkSession, outputs: dict[int, str]) -> list[str]:
    """Paths from the latest whole table on, or all if there is none yet."""
    paths: list[str] = []
    for batch in sorted(outputs, reverse=True):
        paths.append(outputs[batch])
        fs, p = _file(spark, outputs[batch])
        if fs.exists(p):
            break
    return paths[::-1]
