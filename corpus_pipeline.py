"""Turns a table of raw documents into packed training sequences.

Toxic documents go, one document of every near-duplicate group stays, secrets are
masked, sources are mixed to their target weights, and what is left is packed. Every
stage is written to shared storage and read again, so a lost executor costs one stage
at most.

Documents with a null or empty text pass the first three stages and add nothing to the mix.
Rows that share doc_id and text count once. Extra columns stay up to the packing, which
returns its own; an empty table gives no sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.mixing import drawn
from shopsignal.llm.near_duplicates import without_near_duplicates
from shopsignal.llm.packing import pack
from shopsignal.llm.secret_spans import fitted, without_secrets
from shopsignal.llm.toxicity import trained, without_toxic
from shopsignal.plans.storage import new_location, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_toxic(docs, trained(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    masked = without_secrets(docs, fitted(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drawn(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of all documents under `root`."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, root), new_location(spark, "corpus-" + name.replace(" ", "-")))
    return docs
