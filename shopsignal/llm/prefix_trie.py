"""Finds what conversations have in common from their first turn on.

Conversations that start with the same turns share a node for each of them, so the nodes
form a trie below a textless root. Figures of whole subtrees are rolled up in bands of
BAND depths:

1. Every node adds its own figures to its ancestors inside its band only.
2. The nodes at the top of the bands form a smaller trie, which is rolled up the same way.
3. The finished totals of those tops are added to their ancestors in the band above.

A node thus never goes to more than BAND ancestors at a time, and the number of rounds
grows with the logarithm of the longest conversation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.plans.storage import new_location, write_table

BAND = 16
#: Conversations whose ids share all but the last bits are digested together.
DIGEST_BITS = 10
SUMS = ("n_leaves", "saved_tokens")


def conversation_rows(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows of (conv_id, turn, role, text).

    Turns are sorted by turn (null first), then role and text. A null role or text is an
    empty one. A conversation must fit into one row."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = F.sort_array(F.collect_list(said))
    return turns.groupBy("conv_id").agg(F.transform(sorted_turns, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def node_batches(batches: Iterator[pa.RecordBatch], band: int) -> Iterator[pa.RecordBatch]:
    """The nodes on each conversation's path: `near` are the ancestors a node adds to, its
    parent last, and `tops` the earlier band tops, for band tops only."""
    for batch in batches:
        conv, depth, key, near, tops, words, ends = [], [], [], [], [], [], []
        for i, turns in enumerate(batch.column("turns").to_pylist()):
            path, spoken = [b"\0" * 16], [0]
            for t in turns or []:
                role, text = (t[c].encode() for c in ("role", "text"))
                path.append(xxhash.xxh3_128_digest(b"%b%d:%b%b" % (path[-1], len(role), role, text)))
                spoken.append(len(text.split()))
            n = len(path)
            conv += [i] * n
            depth += range(n)
            key += path
            words += spoken
            near += [path[(d - 1) // band * band : d] if d else [] for d in range(n)]
            tops += [path[:d:band] if d % band == 0 else [] for d in range(n)]
            ends += [False] * (n - 1) + [True]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id").take(pa.array(conv, pa.int64())),
                pa.array(depth, pa.int32()),
                pa.array(key, pa.binary()),
                pa.array(near, pa.list_(pa.binary())),
                pa.array(tops, pa.list_(pa.binary())),
                pa.array(words, pa.int64()),
                pa.array(ends, pa.bool_()),
            ],
            names=["conv_id", "depth", "key", "near", "tops", "words", "ends"],
        )


def summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(*[F.sum(c).alias(c) for c in SUMS])


def handed_up(nodes: DataFrame) -> DataFrame:
    """Each node's figures, once for every ancestor in `near`."""
    return nodes.select(F.explode("near").alias("key"), *SUMS)


def rolled_up(nodes: DataFrame, band: int) -> DataFrame:
    """(key, *SUMS): the figures of every node, summed over its subtree.

    `nodes` has key, depth, near, tops and each node's own figures."""
    spark, top = nodes.sparkSession, F.col("depth") % band == 0
    inside = summed(nodes.select("key", *SUMS).unionByName(handed_up(nodes.where(~top))))
    inside = write_table(inside, new_location(spark, "trie-bands"))
    if nodes.where(top & (F.col("depth") > 0)).isEmpty():
        return inside
    # The band tops, as a trie of their own in which each band is one step deep.
    depth = F.col("depth") / band
    before = F.when(depth > 0, (depth - 1) % band + 1).otherwise(0).cast("int")
    tops = nodes.where(top).select(
        "key",
        depth.cast("int").alias("depth"),
        F.slice("tops", F.greatest(F.size("tops") - before + 1, F.lit(1)), before).alias("near"),
        F.when(depth % band == 0, F.filter("tops", lambda _, i: i % band == 0)).otherwise(F.slice("tops", 1, 0)).alias("tops"),
    )
    totals = rolled_up(tops.join(inside, "key"), band)
    below = handed_up(nodes.where(top & (F.col("depth") > 0)).select("key", "near").join(totals, "key"))
    others = inside.join(totals.select("key"), "key", "left_anti")
    lower = summed(others.unionByName(below)).join(totals.select("key"), "key", "left_anti")
    return write_table(lower.unionByName(totals), new_location(spark, "trie-totals"))


def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key from its sorted stretches of ids, read one after the other."""
    key, digest = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if own == key:
                digest.update(b",")
            else:
                done += [(key, digest.hexdigest())] if digest else []
                key, digest = own, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.binary()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def end_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): the SHA-256 of each node's sorted conv_ids, joined by commas.

    Ids are sorted and joined in stretches of close ids. A digest has to be taken in order,
    so one task reads all stretches of a node, but holds only a few at a time."""
    stretch = F.shiftright(F.col("conv_id"), DIGEST_BITS)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = ends.groupBy("key", stretch.alias("stretch")).agg(ids.alias("ids"))
    parts = parts.repartition("key").sortWithinPartitions("key", "stretch")
    return parts.select("key", "ids").mapInArrow(digested, "key binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, band: int = BAND) -> DataFrame:
    """One row per distinct start of conversations, given as (conv_id, turns) with an array
    of (role, text).

    A node is named by its smallest conv_id and its depth. n_convs counts the conversations
    that start with it, n_children the different turns that follow, n_leaves the nodes below
    it (or itself) that nothing follows. saved_tokens are the words that need no second pass
    below it if each node's last turn is read once for all its conversations. ends_sha256
    digests the conversations that end there.

    Conversations without turns end at the root. Rows with the same conv_id count as several
    conversations, those without one are left out. An empty table gives no rows."""
    spark = conversations.sparkSession
    paths = write_table(
        conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), "turns").mapInArrow(
            lambda batches: node_batches(batches, band),
            "conv_id long, depth int, key binary, near array<binary>, tops array<binary>, words long, ends boolean",
        ),
        new_location(spark, "trie-paths"),
    )
    # Equal nodes agree on all but the conversation.
    same = ("depth", "near", "tops", "words")
    nodes = paths.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.first(c).alias(c) for c in same])
    nodes = write_table(nodes.withColumn("parent", F.element_at("near", F.when(F.size("near") > 0, -1))), new_location(spark, "trie-nodes"))
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.select(
        "key",
        "depth",
        "near",
        "tops",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(rolled_up(own, band), "key")
        .join(end_digests(paths.where("ends").select("key", "conv_id")), "key", "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
