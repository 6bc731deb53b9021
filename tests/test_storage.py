"""Stored steps leave no shuffle files behind."""

import os
import time

from pyspark.sql import functions as F

from shopsignal.plans.storage import FREE_SHUFFLES, materialize, new_location, write_table


def shuffle_files(spark):
    folders = os.walk(spark.conf.get("spark.local.dir"))
    return {f for _, _, files in folders for f in files if f.startswith("shuffle_")}


def test_stored_steps_free_their_shuffle_files(spark):
    setting = spark.conf.get(FREE_SHUFFLES)
    counted = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.count("*").alias("n"))
    before = shuffle_files(spark)
    stored = [materialize(counted), write_table(counted, new_location(spark, "counted"))]
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    for df in (*stored, counted, counted):
        assert {tuple(r) for r in df.collect()} == {(k, 100) for k in range(100)}
    assert spark.conf.get(FREE_SHUFFLES) == setting
