"""Table access: Parquet lake tables, shard-range scans and JDBC extracts."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.sources.schemas import SCHEMAS


def _table_path(root: str, name: str) -> str:
    """A table is either `<root>/<name>.parquet` (file or folder) or `<root>/<name>/`."""
    single = f"{root.rstrip('/')}/{name}.parquet"
    if "://" in root or os.path.exists(single):
        return single
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(_table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one root folder: `Tables(spark, root).order_rows`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def shard_bounds(start: str | _dt.date, end: str | _dt.date) -> tuple[str, str]:
    """Normalise an inclusive date range to `yyyyMMdd` shard names."""

    def norm(d):
        if isinstance(d, (_dt.date, _dt.datetime)):
            return d.strftime("%Y%m%d")
        return str(d).replace("-", "")

    return norm(start), norm(end)


def shard_in_range(start, end, column: str = "shard") -> Column:
    lo, hi = shard_bounds(start, end)
    return F.col(column).between(F.lit(lo), F.lit(hi))


def session_range_scan(sessions: DataFrame, start, end, column: str = "shard") -> DataFrame:
    """Keep the daily export shards between two dates, both inclusive.

    The predicate is a plain comparison on the shard column, so Spark prunes
    partitions of a `shard=`-partitioned layout and pushes the filter into the
    Parquet reader's row-group statistics otherwise.
    """
    return sessions.where(shard_in_range(start, end, column))


def relational_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table or `(query) alias` from a relational store over JDBC.

    With a numeric `partition_column` and bounds, Spark issues one range query
    per partition, so large fact tables are read in parallel.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
