"""Groups documents whose word shingles overlap by a given share.

1. Every document gets the distinct hashes of its 5-word shingles, a 128-bit key of
   that set and a SuperMinHash signature: each shingle visits the signature's slots
   in an order of its own with growing ranks, so a document is finished as soon as
   no slot can still improve.
2. Equal sets form one class; only one document of each goes on.
3. Classes that agree on all values of a signature band share a bucket. In each
   bucket all members are compared with one hub, the member that meets most others.
4. What the hubs left apart is compared inside the buckets, in blocks: first with its
   likeliest partners, then with all that the signatures don't rule out.
5. All links are confirmed on the full sets, and linked classes are grouped."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.llm.blocks import KEPT_WORDS, ranges, text_slices
from shopsignal.operators.graph import connected_components
from shopsignal.plans.storage import materialize, new_location, write_table

WORDS = 5
PERCENT = 75
SLOTS, ROWS = 128, 4
ERROR = (PERCENT / 100 * (1 - PERCENT / 100) / SLOTS) ** 0.5
#: Signatures that agree on less are no likely partners, and below the second limit not compared at all;
#: at six standard errors under the threshold that loses fewer pairs than the bands do.
LIKELY, SURELY_APART = PERCENT / 100 - 4 * ERROR, PERCENT / 100 - 6 * ERROR
BLOCK = 1024
LIKELIEST = 4
OPEN = np.uint64(2**64 - 1)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit mix of every value, another one for every seed."""
    x = x + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def shingle_sets(texts: list[bytes], known: WordHashes) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles. A-Z count as a-z; words
    end at ASCII white space; a text of fewer words is one shingle."""
    if len(known) > KEPT_WORDS:
        known.clear()
    words = [t.lower().split() for t in texts]
    flat = [w for own in words for w in own]
    h = np.fromiter(map(known.__getitem__, flat), np.uint64, len(flat))
    rolled = np.zeros(max(0, len(h) - WORDS + 1), np.uint64)
    for i in range(WORDS):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + h[i : i + len(rolled)]
    rolled, sets, start = mixed(rolled), [], 0
    for own in words:
        n = len(own)
        if 0 < n < WORDS:
            sets.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(own), seed=n)], np.uint64))
        else:
            sets.append(np.unique(rolled[start : start + n - WORDS + 1]) if n else np.zeros(0, np.uint64))
        start += n
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures of non-empty sets, cut to 16 bits a slot."""
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    item, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    best = np.full(len(sets) * SLOTS, OPEN)
    order = None
    for step in range(SLOTS):
        draw = mixed(item, step + 1)
        pick = (step + (draw & np.uint64(0xFFFF)) % np.uint64(SLOTS - step)).astype(np.int64)
        if step == 0:
            slot = pick
        else:
            row = np.arange(len(item))
            slot = order[row, pick].astype(np.int64)
            order[row, pick] = order[:, step]
        np.minimum.at(best, owner * SLOTS + slot, np.uint64(step << 48) | (draw >> np.uint64(16)))
        # A later visit ranks at least step + 1, so slots below that are final.
        unsettled = (best.reshape(-1, SLOTS) >= np.uint64((step + 1) << 48)).any(axis=1)
        stay = unsettled[owner]
        if not stay.any():
            break
        if step == 0:
            slot, item, owner = slot[stay], item[stay], owner[stay]
            order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(item), 1))
            order[np.arange(len(item)), slot] = 0
        elif not stay.all():
            item, owner, order = item[stay], owner[stay], order[stay]
    return (mixed(best) & np.uint64(0xFFFF)).astype(np.uint16).reshape(-1, SLOTS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of ROWS slots, different from band to band."""
    bands = np.ascontiguousarray(signature).view(np.uint64)
    return mixed(bands ^ mixed(np.arange(bands.shape[1], dtype=np.uint64), 99)).view(np.int64)


def signed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        for part, texts in text_slices(batch):
            sets = shingle_sets(texts, known)
            size = np.fromiter(map(len, sets), np.int64, len(sets))
            full = np.flatnonzero(size)
            keys, bands = np.zeros((2, len(sets)), np.int64), np.zeros((len(sets), SLOTS // ROWS), np.int64)
            packed = np.zeros((len(sets), SLOTS), np.uint16)
            if len(full):
                item, starts = np.concatenate(sets), (np.cumsum(size) - size)[full]
                for i in range(2):
                    keys[i, full] = np.add.reduceat(mixed(item, 200 + i), starts).view(np.int64)
                packed[full] = signatures([sets[i] for i in full])
                bands[full] = band_keys(packed[full])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(size),
                    pa.array(keys[0]),
                    pa.array(keys[1]),
                    pa.array([row.tobytes() for row in packed], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), bands.ravel()),
                ],
                names=["doc_id", "n_shingles", "key_a", "key_b", "signature", "bands"],
            )


def set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        for part, texts in text_slices(batch):
            sets = [s.tobytes() for s in shingle_sets(texts, known)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.large_binary())], names=["id", "items"])


def confirmed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets overlap by PERCENT of their union."""
    for batch in batches:
        left, right = batch.column("items_a"), batch.column("items_b")
        keep = []
        for i in range(batch.num_rows):
            a, b = (np.frombuffer(x[i].as_buffer(), np.uint64) for x in (left, right))
            both = np.concatenate([a, b])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= PERCENT * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The links among candidate pairs (a, b)."""
    kind = pairs.schema["a"].dataType.simpleString()
    both = pairs.join(sets.toDF("a", "items_a"), "a").join(sets.toDF("b", "items_b"), "b")
    return both.select("a", "b", "items_a", "items_b").mapInArrow(confirmed_batches, f"a {kind}, b {kind}")


def overlapping(items: np.ndarray, others: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which of some sets, given one after the other, overlap with `items` by PERCENT."""
    at = np.minimum(np.searchsorted(items, others), len(items) - 1)
    common = np.add.reduceat((items[at] == others).astype(np.int64), np.cumsum(size) - size)
    return 100 * common >= PERCENT * (len(items) + size - common)


def pairs_apart(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs of one bucket's block in different groups.

    Without the column `items`, these are each member's LIKELIEST partners by signature.
    With it, they are all links: pairs that the signatures don't rule out are confirmed
    on the full sets here, so that only links leave the task. A pair comes from the first
    band on which it agrees, so few pairs come twice."""
    same, exact = block["i"].iat[0] == block["j"].iat[0], "items" in block
    first = block[block["own"] == block["i"]].reset_index(drop=True)
    second = first if same else block[block["own"] == block["j"]].reset_index(drop=True)
    if first.empty or second.empty:
        return pd.DataFrame({"a": block["id"][:0], "b": block["id"][:0]})
    table = [np.frombuffer(b"".join(x["signature"]), np.uint16).reshape(-1, SLOTS) for x in (first, second)]
    band = int(np.flatnonzero(band_keys(table[0][:1])[0] == block["key"].iat[0])[0])
    if exact:
        size = second["items"].map(len).to_numpy() // 8
        flat, starts = np.frombuffer(b"".join(second["items"]), np.uint64), np.cumsum(size) - size
    a, b = [], []
    group = second["component"].to_numpy()
    for row in range(len(first)):
        other = np.flatnonzero(group != first["component"].iat[row])
        if same and exact:
            other = other[other > row]
        agree = table[1][other] == table[0][row]
        shared = agree.sum(axis=1)
        near = shared >= (SURELY_APART if exact else LIKELY) * SLOTS
        other, agree, shared = other[near], agree[near], shared[near]
        own = agree.reshape(len(other), SLOTS // ROWS, ROWS).all(axis=2).argmax(axis=1) == band
        other, shared = other[own], shared[own]
        if exact and len(other):
            items = np.frombuffer(first["items"].iat[row], np.uint64)
            other = other[overlapping(items, flat[ranges(starts[other], size[other])], size[other])]
        elif len(other) > LIKELIEST:
            other = other[np.argsort(-shared, kind="stable")[:LIKELIEST]]
        a.append(np.full(len(other), row))
        b.append(other)
    x = first["id"].to_numpy()[np.concatenate(a)]
    y = second["id"].to_numpy()[np.concatenate(b)]
    return pd.DataFrame({"a": np.maximum(x, y), "b": np.minimum(x, y)})


def apart_in_buckets(met: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """`pairs_apart` of all buckets whose members are not all in one group yet.

    `members` has each one's id, signature and perhaps items. Large buckets are dealt
    out as pairs of blocks."""
    placed = met.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", "n", F.coalesce("component", "id").alias("component")
    )
    ends = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (
        placed.join(ends.where("low != high").select("key"), "key")
        .join(members, "id")
        .withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("i", F.least("own", "other"))
        .withColumn("j", F.greatest("own", "other"))
        .drop("n", "other")
    )
    kind = met.schema["id"].dataType.simpleString()
    return dealt.groupBy("key", "i", "j").applyInPandas(pairs_apart, f"a {kind}, b {kind}").distinct()


def regrouped(groups: DataFrame, links: DataFrame) -> DataFrame:
    """`groups` (node, component) after more links. Only the links between groups make up
    the graph that is searched, however large the groups are."""
    if links.isEmpty():
        return groups
    ends = links.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
    merged = connected_components(ends.select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")))
    known = groups.join(merged.toDF("component", "merged"), "component", "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return materialize(known.unionByName(merged.join(groups.select("node"), "node", "left_anti")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id of its group) and kept.

    One row per input row. Null or blank texts have no shingles and stay alone.
    Rows that share a doc_id count as one document; a null doc_id is always kept and
    has no component. An empty table gives no rows."""
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    signed = write_table(
        texts.mapInArrow(
            signed_batches,
            f"doc_id {kind}, n_shingles long, key_a long, key_b long, signature binary, bands array<long>",
        ),
        new_location(spark, "signatures"),
    )
    full = signed.where("n_shingles > 0 and doc_id is not null")
    equal = full.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("id"))
    classes = materialize(equal)
    one = full.select(F.col("doc_id").alias("id"), "signature", "bands").join(classes.select("id"), "id", "left_semi")
    buckets = one.select("id", F.explode("bands").alias("key")).distinct()
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = materialize(buckets.join(shared, "key"))

    sets = write_table(
        texts.join(met.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(
            set_batches, f"id {kind}, items binary"
        ),
        new_location(spark, "shingles"),
    )
    weight = met.groupBy("id").agg(F.sum("n").alias("weight"))
    hubs = met.join(weight, "id").groupBy("key").agg(F.max_by("id", F.struct("weight", "id")).alias("hub"))
    starred = materialize(
        met.join(hubs, "key")
        .where("id != hub")
        .select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b"))
        .distinct()
    )
    groups = connected_components(confirmed(starred, sets))
    # Members apart from their hub mostly link to the likeliest others; only what then
    # is still apart needs all its pairs looked at.
    members = one.select("id", "signature").dropDuplicates(["id"])
    likely = apart_in_buckets(met, members, groups).join(starred, ["a", "b"], "left_anti")
    groups = regrouped(groups, materialize(confirmed(likely, sets)))
    groups = regrouped(groups, materialize(apart_in_buckets(met, members.join(sets, "id"), groups)))
    final = (
        classes.join(groups.toDF("id", "c"), "id", "left").select("key_a", "key_b", F.coalesce("c", "id").alias("component"))
    )
    return signed.select("doc_id", "n_shingles", "key_a", "key_b").join(final, ["key_a", "key_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, to keep one of each."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with its own columns; repeated rows stay once."""
    extra = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    own = docs.join(extra, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    turn = F.row_number().over(Window.partitionBy("doc_id", "_text").orderBy("_text"))
    return own.withColumn("_turn", turn).where("_turn = 1").select(*docs.columns)
