"""Packs tokenized documents into training sequences, keeping their order.

Each task reads its documents as one stream of token ids and cuts it into windows
of at most `size` tokens. Windows may end after a document, after a sentence, or,
in long sentences, at regular places inside. A cut costs the
padding it leaves and a penalty for what it truncates; dynamic programming finds
the cheapest cuts. The best earlier cut within reach is the head of a monotone
queue, so the work is linear in the number of places. Nothing is shuffled, and a
task holds one stretch of its stream at a time."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shopsignal.llm.blocks import ranges, text_slices
from shopsignal.llm.pieces import tokenizer_path
from shopsignal.llm.token_counts import KnownPieces, Merges, merges, sums

SIZE = 1024
END_OF_DOCUMENT = 0
SENTENCE_CUT = 4
INNER_CUT = 24
STRETCH = 1 << 19


def sentence_ends(table: Merges) -> np.ndarray:
    """Which token ids close a sentence: those ending in a stop or a line feed."""
    closes = np.zeros(max([table.size, *(i + 1 for i in table.special_ids.values())]), bool)
    for text, i in table.ids.items():
        closes[i] = text[-1] in ".!?Ċ"
    return closes


def cut_places(closes: np.ndarray, document_ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut (0 first, its end last), and each cut's penalty."""
    end = closes.copy()
    end[document_ends - 1] = True
    places = np.append(0, np.flatnonzero(end) + 1)
    wide = np.flatnonzero(np.diff(places) > size // 8)
    step = max(1, size // 16)
    inner = (np.diff(places)[wide] - 1) // step
    inside = np.repeat(places[wide], inner) + step * (ranges(np.zeros(len(wide), np.int64), inner) + 1)
    places = np.insert(places, np.repeat(wide + 1, inner), inside)
    penalty = np.full(len(places), SENTENCE_CUT)
    penalty[np.searchsorted(places, inside)] = INNER_CUT
    penalty[np.searchsorted(places, document_ends)] = 0
    return places, penalty


def best_cuts(places: np.ndarray, penalty: np.ndarray, size: int) -> list[int]:
    """The cheapest cuts from the first place to the last.

    The cost up to place i, cut after j, is cost(j) + padding + penalty(i). Padding
    is size - (i - j), so cost(i) + i = size + penalty(i) + (cost(j) + j): the best j
    is the least key cost(j) + j among the places within `size` before i."""
    where, extra = places.tolist(), (penalty + size).tolist()
    back, queue, keys, head = [0] * len(where), [0], [0], 0
    for i in range(1, len(where)):
        reach = where[i] - size
        while where[queue[head]] < reach:
            head += 1
        back[i] = queue[head]
        key = keys[head] + extra[i]
        while len(queue) > head and keys[-1] >= key:
            queue.pop()
            keys.pop()
        queue.append(i)
        keys.append(key)
    cuts, i = [], len(where) - 1
    while i:
        cuts.append(where[i])
        i = back[i]
    return cuts[::-1]


class Stream:
    """The documents of one task that wait to be packed."""

    def __init__(self, table: Merges, size: int, first_sequence: int):
        self.closes, self.size, self.sequence = sentence_ends(table), size, first_sequence
        self.ids = np.zeros(0, np.int32)
        self.docs: list = []
        self.starts = self.lengths = self.totals = np.zeros(0, np.int64)

    def add(self, docs: list, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.docs += docs
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, np.zeros(len(docs), np.int64)])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.totals = np.concatenate([self.totals, lengths])

    def packed(self, last: bool) -> dict[str, list]:
        """The pieces of all finished sequences; the newest stays open unless `last`."""
        ends = np.cumsum(self.lengths)
        cuts = best_cuts(*cut_places(self.closes[self.ids], ends, self.size), self.size)
        if not last:
            cuts = cuts[:-1]
        done = cuts[-1] if cuts else 0
        edges = np.union1d(np.array([0, *cuts]), ends[ends < done])
        begin, length = edges[:-1], np.diff(edges)
        doc = np.searchsorted(ends, begin, side="right")
        sequence = np.searchsorted(np.array(cuts), begin, side="right")
        opened = np.array([0, *cuts])[sequence]
        raw = memoryview(np.ascontiguousarray(self.ids[:done], "<u4")).cast("B")
        out = {
            "doc_id": [self.docs[i] for i in doc.tolist()],
            "start": (self.starts[doc] + begin - (ends - self.lengths)[doc]).tolist(),
            "length": length.tolist(),
            "ids_crc32": [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())],
            "doc_tokens": self.totals[doc].tolist(),
            "sequence_id": (self.sequence + sequence).tolist(),
            "offset": (begin - opened).tolist(),
            "ids": [self.ids[a:b] for a, b in zip(begin.tolist(), (begin + length).tolist())],
        }
        self.sequence += len(cuts)
        first = int(np.searchsorted(ends, done, side="right"))
        if first < len(self.docs):
            used = done - int(ends[first] - self.lengths[first])
            self.starts[first] += used
            self.lengths[first] -= used
        self.docs, self.ids = self.docs[first:], self.ids[done:].copy()
        self.starts, self.lengths, self.totals = self.starts[first:], self.lengths[first:], self.totals[first:]
        return out


def pack_batches(batches: Iterator[pa.RecordBatch], path: str | None, size: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    table = merges(tokenizer_path(path))
    known = KnownPieces(table, with_ids=True)
    task = TaskContext.get()
    stream = Stream(table, size, (task.partitionId() if task else 0) << 40)
    kind = None

    def made(last: bool) -> pa.RecordBatch:
        out = stream.packed(last)
        columns = {"doc_id": pa.array(out.pop("doc_id"), kind)}
        ids = out.pop("ids")
        columns |= {k: pa.array(v, pa.int64()) for k, v in out.items()}
        if with_ids:
            columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        kind = batch.column("doc_id").type
        for part, texts in text_slices(batch):
            code, counts = known.of(texts)
            size_of = known.lengths
            ids = known.ids[ranges((np.cumsum(size_of) - size_of)[code], size_of[code])]
            lengths = sums(size_of[code], counts)
            stream.add(part.column("doc_id").to_pylist(), np.insert(ids, np.cumsum(lengths), END_OF_DOCUMENT), lengths + 1)
            if len(stream.ids) >= STRETCH:
                yield made(last=False)
    if stream.docs:
        yield made(last=True)


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = SIZE, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence.

    `start` counts the document's ids before the piece, `offset` those before it
    in its sequence; `ids` are its token ids, the last piece of a document ending
    in the end-of-document id. A null or empty text is that id alone; repeated rows
    are packed each for itself; an empty table gives no rows."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: pack_batches(batches, tokenizer, size, with_ids),
        f"doc_id {kind}, {columns}" + ", ids array<int>" * with_ids,
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, without the ids themselves."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), with_ids=False)
