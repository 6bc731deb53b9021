"""Counts the byte-level BPE tokens of every document.

Texts are cut into pieces that tokenize independently; only distinct pieces are
tokenized. Their pre-tokens lie in one ragged numpy array of symbols, and every
round applies the lowest-ranked pair of all sequences at once, until no pair is
left. The surviving symbols are the tokens."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.blocks import KEPT_WORDS, Numbers, ranges, text_slices
from shopsignal.llm.pieces import pieces, tokenizer_path

NEVER = np.int32(2**31 - 1)
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
TOKEN_LIMIT = 1024


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class Merges:
    """The vocabulary and merge table of a tokenizer file; merges as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = self.ids = spec["model"]["vocab"]
        self.size = max(ids.values()) + 1
        self.of_byte = np.array([ids[c] for c in byte_letters()], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left = np.array([ids[a] for a, _ in pairs], np.int64)
        right = np.array([ids[b] for _, b in pairs], np.int64)
        made = np.array([ids[a + b] for a, b in pairs], np.int32)
        rank = np.arange(len(pairs), dtype=np.int32)
        order = np.argsort(left * self.size + right, kind="stable")
        self.keys, self.ranks, self.made = (left * self.size + right)[order], rank[order], made
        first_use = np.full(self.size, NEVER)
        np.minimum.at(first_use, left, rank)
        np.minimum.at(first_use, right, rank)
        # All occurrences may merge at once unless the new symbol has an earlier merge.
        self.together = first_use[made] > rank
        self.special_ids = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        special = "|".join(map(regex.escape, self.special_ids))
        self.special = regex.compile(f"({special})") if special else None

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pre-tokens in one array, and each one's number of them."""
        raw = ["!" if w in self.special_ids else w for w in words]
        raw = [w.encode() for w in raw]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        alive, lengths, ended = np.arange(len(raw)), size.copy(), []
        rank = self._ranks(symbols, size)
        while len(alive):
            starts = np.cumsum(size) - size
            best = np.minimum.reduceat(rank, starts)
            done = best == NEVER
            if done.any():
                lengths[alive[done]] = size[done]
                stay = np.repeat(~done, size)
                ended.append((alive[done], symbols[~stay]))
                symbols, rank, alive, size, best = symbols[stay], rank[stay], alive[~done], size[~done], best[~done]
                if not len(alive):
                    break
                starts = np.cumsum(size) - size
            hit = np.flatnonzero(rank == np.repeat(best, size))
            hit = self._apart(hit, rank, starts)
            symbols[hit] = self.made[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            size = size - np.add.reduceat((~keep).astype(np.int64), starts)
            at = np.cumsum(keep)[hit] - 1
            symbols, rank = symbols[keep], rank[keep]
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(size) - 1] = True
            near = np.concatenate([at, at[at > 0] - 1])
            near = near[~last[near]]
            rank[at] = NEVER
            rank[near] = self.rank_of(symbols[near], symbols[near + 1])
        ids, starts = np.zeros(int(lengths.sum()), np.int32), np.cumsum(lengths) - lengths
        for which, own in ended:
            ids[ranges(starts[which], lengths[which])] = own
        for i, w in enumerate(words):
            if w in self.special_ids:
                ids[starts[i]] = self.special_ids[w]
        return ids, lengths

    def _ranks(self, symbols: np.ndarray, size: np.ndarray) -> np.ndarray:
        rank = np.full(len(symbols), NEVER)
        rank[:-1] = self.rank_of(symbols[:-1], symbols[1:])
        rank[np.cumsum(size) - 1] = NEVER
        return rank

    def _apart(self, hit: np.ndarray, rank: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Occurrences that merge now: every second one of a run of overlapping
        pairs, and only a sequence's first where merging all could change the order."""
        fresh = np.ones(len(hit), bool)
        fresh[1:] = np.diff(hit) > 1
        run = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
        sequence = np.searchsorted(starts, hit, side="right")
        first = np.ones(len(hit), bool)
        first[1:] = np.diff(sequence) > 0
        return hit[first | self.together[rank[hit]]]


@lru_cache(maxsize=2)
def merges(path: str) -> Merges:
    return Merges(path)


def pre_tokens(table: Merges, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The pre-tokens of all texts: which text each is from, its number, and the
    distinct ones by number; special strings are one each.

    Texts without white space but a leading space are split together, with line
    feeds between them; those become pre-tokens of their own."""
    numbers = Numbers()
    lone = np.array(["\n" not in t for t in texts], bool)
    plain = [t for t in texts if "\n" not in t]
    joined = "\n".join(plain)
    blanks = max(0, len(plain) - 1) + sum(t[:1] == " " for t in plain)
    if sum(map(len, joined.split())) + blanks != len(joined) or (table.special and table.special.search(joined)):
        lone[:] = False
        joined = ""
    code = numbers.of(SPLIT.findall(joined))
    feed = code == numbers["\n"]
    owner = (np.flatnonzero(lone)[np.cumsum(feed)] if len(code) else code)[~feed]
    found: list[tuple[int, int]] = []
    for i in np.flatnonzero(~lone).tolist():
        parts = table.special.split(texts[i]) if table.special else [texts[i]]
        for part in parts:
            found += [(i, numbers[w]) for w in ([part] if part in table.special_ids else SPLIT.findall(part))]
    if found:
        more = np.array(found).T
        owner, code = np.concatenate([owner, more[0]]), np.concatenate([code[~feed], more[1]])
        order = np.argsort(owner, kind="stable")
        return owner[order], code[order], list(numbers)
    return owner, code[~feed], list(numbers)


class KnownPieces:
    """Token counts, and ids if asked for, of the pieces seen lately."""

    def __init__(self, table: Merges, with_ids: bool = False):
        self.table, self.with_ids = table, with_ids
        self._empty()

    def _empty(self) -> None:
        self.numbers, self.lengths, self.ids = Numbers(), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts by number, and how many each text has."""
        if len(self.numbers) > KEPT_WORDS:
            self._empty()
        counts, found = [], []
        for text in texts:
            own = pieces(text.decode())
            counts.append(len(own))
            found += own
        code = self.numbers.of(found)
        if len(self.numbers) > len(self.lengths):
            fresh = list(islice(self.numbers, len(self.lengths), None))
            owner, word, words = pre_tokens(self.table, fresh)
            ids, size = self.table.encode(words)
            lengths = np.bincount(owner, size[word], len(fresh)).astype(np.int64)
            self.lengths = np.concatenate([self.lengths, lengths])
            if self.with_ids:
                self.ids = np.concatenate([self.ids, ids[ranges((np.cumsum(size) - size)[word], size[word])]])
        return code, np.array(counts, np.int64)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values; empty runs give 0."""
    ends, stop = np.concatenate([[0], np.cumsum(values)]), np.cumsum(counts)
    return ends[stop] - ends[stop - counts]


def count_batches(batches: Iterator[pa.RecordBatch], path: str | None) -> Iterator[pa.RecordBatch]:
    known = KnownPieces(merges(tokenizer_path(path)))
    for batch in batches:
        for part, texts in text_slices(batch):
            code, counts = known.of(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(sums(known.lengths[code], counts), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, UTF-8 bytes, tokens and whether they exceed `limit`, one row per
    input row (repeated ones too). A null text is empty: no bytes, no tokens."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(
        lambda batches: count_batches(batches, tokenizer), f"doc_id {kind}, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, to plan context lengths and token budgets."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"))
