"""Scores texts for toxicity with a bidirectional gated recurrent network.

The network reads overlapping windows of words. A word goes in as a vector of its own and
the mean vector of its character n-grams, so unseen forms of a known stem count too.
Attention pools the states of both directions; a text is as toxic as its worst window.
Training is plain numpy on a bounded sample of labelled documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.blocks import KEPT_WORDS, Numbers, ranges, text_slices
from shopsignal.llm.samples import bounded, fitted_in_task

WINDOW, STRIDE = 32, 24
SIZE, HIDDEN = 8, 8
WORD_ROWS, GRAM_ROWS = 1 << 14, 1 << 15
GRAMS = (4, 5)
#: Most labelled documents of each class that training uses.
SAMPLE_PER_CLASS = 1500
EPOCHS, BATCH, RATE = 6, 128, 0.02
#: Words and n-grams in fewer documents of the sample say nothing; others are judged as if
#: they had been in PRIOR more documents of each class.
LEAST_DOCUMENTS, PRIOR = 3, 2


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def word_rows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' own rows, the rows of all their n-grams, and how many each has."""
    own = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_ROWS
    run = np.frombuffer(b"".join(b"^%b$   " % w for w in words), np.uint8).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 5
    starts, rows, rolled = np.cumsum(size) - size, [], np.zeros(len(run), np.uint64)
    for i in range(max(GRAMS)):
        rolled[: len(run) - i] = rolled[: len(run) - i] * np.uint64(0x9E3779B97F4A7C15) + run[i:]
        if i + 1 in GRAMS:
            rows.append(((rolled >> np.uint64(20)) % np.uint64(GRAM_ROWS)).astype(np.int64))
    # N-grams start at every character but the closing marks.
    count = np.maximum(1, size - 5)
    at = ranges(starts, count)
    return own, np.stack([r[at] for r in rows], axis=1).ravel(), count * len(GRAMS)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of texts with `lengths` words: each one's text, and its (windows,
    WINDOW) places in the run of all words, -1 behind the end of a text."""
    count = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(lengths)), count)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    place = first[:, None] + np.arange(WINDOW)
    start = (np.cumsum(lengths) - lengths)[text]
    return text, np.where(place < lengths[text][:, None], start[:, None] + place, -1)


class Network:
    """Weights: word and n-gram vectors, input and recurrent gates of both directions
    (update, reset, new), attention, and the output."""

    def __init__(self, seed: int = 1):
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) * 0.3).astype(np.float32)
        self.w = {
            "word": draw(WORD_ROWS, SIZE) * 0.1,
            "gram": draw(GRAM_ROWS, SIZE) * 0.1,
            "input": draw(2 * SIZE, 6 * HIDDEN),
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "state": draw(2, HIDDEN, 3 * HIDDEN),
            "look": draw(2 * HIDDEN, HIDDEN),
            "ask": draw(HIDDEN),
            "out": draw(2 * HIDDEN),
            "level": np.zeros(1, np.float32),
        }

    def vectors(self, rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        own, grams, count = rows
        if not len(own):
            return np.zeros((0, 2 * SIZE), np.float32)
        sums = np.add.reduceat(self.w["gram"][grams], np.cumsum(count) - count)
        return np.hstack([self.w["word"][own], sums / np.sqrt(count)[:, None]]).astype(np.float32)

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """What words add to the gates of both directions."""
        return vectors @ self.w["input"] + self.w["bias"]

    def forward(self, x: np.ndarray, there: np.ndarray, keep: bool = False):
        """Window scores from (windows, WINDOW, 6 * HIDDEN) gate inputs. With `keep`,
        also what the way back needs."""
        n, h3 = len(x), 3 * HIDDEN
        both = np.stack([x[:, :, :h3], x[:, ::-1, h3:]])
        on = np.stack([there, there[:, ::-1]])[..., None]
        h, states, steps = np.zeros((2, n, HIDDEN), np.float32), np.zeros((2, n, WINDOW, HIDDEN), np.float32), []
        for t in range(WINDOW):
            u = h @ self.w["state"]
            gates = sigmoid(both[:, :, t, : 2 * HIDDEN] + u[..., : 2 * HIDDEN])
            z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(both[:, :, t, 2 * HIDDEN :] + r * u[..., 2 * HIDDEN :])
            if keep:
                steps.append((h, z, r, new, u[..., 2 * HIDDEN :]))
            h = np.where(on[:, :, t], new + z * (h - new), h)
            states[:, :, t] = h
        s = np.concatenate([states[0], states[1][:, ::-1]], axis=2)
        looked = np.tanh(s @ self.w["look"])
        a = np.where(there, looked @ self.w["ask"], -30)
        a = np.exp(a - a.max(axis=1, keepdims=True))
        a /= a.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,nth->nh", a, s)
        score = pooled @ self.w["out"] + self.w["level"]
        return (score, (on, steps, s, looked, a, pooled)) if keep else score

    def backward(self, kept, error: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights above the inputs, and of the gate inputs."""
        on, steps, s, looked, a, pooled = kept
        g = {"out": pooled.T @ error, "level": error.sum(keepdims=True)}
        down = error[:, None] * self.w["out"]
        da = np.einsum("nth,nh->nt", s, down)
        da = a * (da - (a * da).sum(axis=1, keepdims=True))
        g["ask"] = np.einsum("nt,nth->h", da, looked)
        dl = da[..., None] * self.w["ask"] * (1 - looked**2)
        g["look"] = np.einsum("nti,ntj->ij", s, dl)
        ds = a[..., None] * down[:, None] + dl @ self.w["look"].T
        ds = np.stack([ds[:, :, :HIDDEN], ds[:, ::-1, HIDDEN:]])
        dx, dh, g["state"] = np.zeros((2, *ds.shape[1:3], 3 * HIDDEN), np.float32), 0, np.zeros_like(self.w["state"])
        for t in range(WINDOW - 1, -1, -1):
            h, z, r, new, un = steps[t]
            dh = dh + ds[:, :, t]
            live = dh * on[:, :, t]
            dn = live * (1 - z) * (1 - new**2)
            dz, dr = live * (h - new) * z * (1 - z), dn * un * r * (1 - r)
            du = np.concatenate([dz, dr, dn * r], axis=2)
            dx[:, :, t] = np.concatenate([dz, dr, dn], axis=2)
            g["state"] += np.swapaxes(h, 1, 2) @ du
            dh = dh - live + live * z + du @ np.swapaxes(self.w["state"], 1, 2)
        return g, np.concatenate([dx[0], dx[1][:, ::-1]], axis=2)


def worst(score: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """The place of each text's highest window; texts without windows have none (-1)."""
    order = np.lexsort((score, text))
    out = np.full(count, -1)
    out[text[order]] = order
    return out


def train(texts: list[bytes], toxic: np.ndarray) -> Network | None:
    """Fits a network; None if the sample lacks one of the classes.

    N-gram and word vectors start with one component that says how much more often a
    row occurs in toxic documents. Every epoch learns from each document's worst window
    and a random one of each clean document."""
    if len(set(toxic.tolist())) < 2:
        return None
    net, numbers, r = Network(), Numbers(), np.random.default_rng(2)
    split = [t.lower().split() for t in texts]
    lengths = np.array([len(s) for s in split])
    code = numbers.of([w for s in split for w in s])
    own, grams, count = rows = word_rows(list(numbers))
    starts = np.cumsum(count) - count
    del split
    # Documents of each class that hold each row.
    holds = {"word": np.zeros((2, WORD_ROWS)), "gram": np.zeros((2, GRAM_ROWS))}
    for y, part in zip(toxic.tolist(), np.split(code, np.cumsum(lengths)[:-1])):
        words = np.unique(part)
        holds["word"][y, own[words]] += 1
        holds["gram"][y, np.unique(grams[ranges(starts[words], count[words])])] += 1
    common: dict[str, np.ndarray] = {}
    for name, (good, bad) in holds.items():
        net.w[name][:, 0] = np.log((bad + PRIOR) / (good * ((toxic == 1).sum() / (toxic == 0).sum()) + PRIOR))
        common[name] = (bad + good >= LEAST_DOCUMENTS)[:, None]
        net.w[name] *= common[name]
    net.w["input"][[0, SIZE]] = np.abs(net.w["input"][[0, SIZE]])
    text, place = windows(lengths)
    there = place >= 0
    score = np.where(there, net.vectors(rows)[:, [0, SIZE]].sum(axis=1)[code[place]], -9).max(axis=1)
    moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in net.w.items()}
    step = 0
    for _ in range(EPOCHS):
        clean = np.flatnonzero(toxic[text] == 0)
        top = worst(score, text, len(texts))
        chosen = np.concatenate([top[top >= 0], r.choice(clean, min(len(clean), int((toxic == 0).sum())), replace=False)])
        chosen = r.permutation(chosen)
        for at in range(0, len(chosen), BATCH):
            pick = chosen[at : at + BATCH]
            used, which = np.unique(code[place[pick]], return_inverse=True)
            parts = own[used], grams[ranges(starts[used], count[used])], count[used]
            v = net.vectors(parts)
            which = which.reshape(len(pick), WINDOW)
            out, kept = net.forward(net.inputs(v)[which], there[pick], keep=True)
            g, dx = net.backward(kept, ((sigmoid(out) - toxic[text[pick]]) / len(pick)).astype(np.float32))
            dx *= there[pick][..., None]
            summed = np.zeros((len(used), 6 * HIDDEN), np.float32)
            np.add.at(summed, which.ravel(), dx.reshape(-1, 6 * HIDDEN))
            g["input"], g["bias"] = v.T @ summed, summed.sum(axis=0)
            dv = summed @ net.w["input"].T
            g["word"], g["gram"] = np.zeros_like(net.w["word"]), np.zeros_like(net.w["gram"])
            np.add.at(g["word"], parts[0], dv[:, :SIZE])
            np.add.at(g["gram"], parts[1], np.repeat(dv[:, SIZE:] / np.sqrt(parts[2])[:, None], parts[2], axis=0))
            step += 1
            for name, w in net.w.items():
                mean, square = moments[name]
                mean += 0.1 * (g[name] - mean)
                square += 0.01 * (g[name] ** 2 - square)
                w -= RATE * common.get(name, 1) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        gates = net.inputs(net.vectors(rows))
        score = np.concatenate([net.forward(gates[code[p]], p >= 0) for p in np.array_split(place, 1 + len(place) // 2048)])
    return net


class Scorer:
    """Scores texts, keeping the gate inputs of the words seen lately."""

    def __init__(self, net: Network | None):
        self.net, self.numbers, self.gates = net, Numbers(), np.zeros((0, 6 * HIDDEN), np.float32)

    def of(self, texts: list[bytes]) -> np.ndarray:
        out = np.zeros(len(texts))
        if self.net is None:
            return out
        if len(self.numbers) > KEPT_WORDS:
            self.numbers, self.gates = Numbers(), self.gates[:0]
        split = [t.lower().split() for t in texts]
        code = self.numbers.of([w for s in split for w in s])
        fresh = list(islice(self.numbers, len(self.gates), None))
        self.gates = np.concatenate([self.gates, self.net.inputs(self.net.vectors(word_rows(fresh)))])
        text, place = windows(np.fromiter(map(len, split), np.int64, len(split)))
        for at in range(0, len(place), 4096):
            part = place[at : at + 4096]
            score = self.net.forward(self.gates[code[part]], part >= 0)
            np.maximum.at(out, text[at : at + 4096], sigmoid(score))
        return out


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept from training, to measure it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def trained(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Network | None:
    """A network trained, in one task, on at most `per_class` documents of either label.

    The documents are the first ones by a hash of their id, as far as `bounded`
    lets their bytes go; held-out ones are left out."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    order = F.xxhash64(F.lit("toxicity"), "doc_id")
    first = [known.where(F.col("_toxic") == y).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    chosen = docs.select("doc_id", "text").join(F.broadcast(first[0].unionByName(first[1])), "doc_id")

    def fit(found: list[dict]) -> Network | None:
        return train([(r["text"] or "").encode() for r in found], np.array([r["_toxic"] for r in found]))

    return fitted_in_task(bounded(chosen, 2 * per_class), fit)


def score_toxicity(docs: DataFrame, net: Network | None) -> DataFrame:
    """doc_id and score from 0 to 1, one row per input row. Null and blank texts score 0,
    as does everything without a network; an empty table gives no rows."""
    sent = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(sent.value)
        for batch in batches:
            for part, texts in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scorer.of(texts))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, net: Network | None, least: float = 0.5) -> DataFrame:
    """The rows whose text scores under `least`, with their own columns."""
    sent = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(sent.value)
        for batch in batches:
            for part, texts in text_slices(batch):
                yield part.filter(pa.array(scorer.of(texts) < least))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of all documents, by a network trained on the labels next to them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = score_toxicity(docs, trained(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
