"""Finds secrets in texts: by fixed patterns, and by a linear-chain conditional random field.

The field tags every word as the beginning of a secret, its inside, or outside. A word's
scores come from its own make, shape, length and wording, from those of its neighbours, and
from how much of the document looks like code. It is fitted on a bounded sample of documents,
part of it drawn from those with secrets. The patterns tag their own matches there. Secrets
that no pattern fits are made up and put between words of the sample, and so are harmless
lookalikes, so the field also finds passwords in running text, keys with unusual characters
and the like. The best tags of a whole text are found by Viterbi."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.blocks import KEPT_WORDS, Numbers, text_slices
from shopsignal.llm.samples import fitted_in_task, sample

#: Kind, pattern and the least length of the match (or of its last group).
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 16),
    ("hex", re.compile(r"[0-9a-f]+"), 32),
)
#: What a single word must hold for a kind's pattern to match around it, and whether in lower case.
HINTS = (
    (re.compile(rb"password|passwd|secret|token|api_?key"), True),
    (re.compile(rb"AKIA"), False),
    (re.compile(rb"[0-9a-f]{32}"), False),
)
#: The same patterns for Spark's own search; the first is slow and only tried on texts with one of its names.
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
NAMED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}"""
UNNAMED = "AKIA[A-Z0-9]{12}|[0-9a-f]{32}"
TAGGED = "tagged"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Characters that close a secret when they follow a pattern match.
AROUND = frozenset("\"'`()[]{}<>,;.: \t\n\v\f\r")
#: Words of a training example.
BLOCK_WORDS = 32
OUTSIDE, BEGIN, INSIDE = range(3)
BUCKETS = 1 << 15
CODE_LEVELS = 4
SAMPLE_DOCUMENTS = 4000
FORBIDDEN = -1e4
SHAPES = bytes.maketrans(
    bytes(range(256)),
    bytes(97 if 97 <= c <= 122 or c > 127 else 65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c for c in range(256)),
)
#: Shapes of ordinary words, runs of one class written once.
PLAIN = {b"a", b"Aa", b"A", b"a.", b"a,", b"Aa.", b"Aa,"}
MARKS = b"\"'`:;=,.!?()[]<>#&*"
#: Made-up examples: what a text may call a secret, what may stand between, and characters
#: of random secrets; secrets that people choose, and lookalikes, in which 0 stands for any digit, a for any letter.
CALLED = ("password", "Password:", "passwd", "pwd", "passphrase", "secret", "token", "api key", "access key", "credentials")
BETWEEN = ("is", "->", "=>", "was", "for admin is", "=", ":", "")
ALPHABETS = (
    "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789",
    "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789$!%+/_-",
    "ABCDEFGHJKLMNPQRSTUVWXYZ23456789",
    "0123456789ABCDEF",
    "0123456789abcdef",
)
CHOSEN = ("Aaaaaa0Aaaaaa0aaa", "Aa0aa0aaa!0", "aaaa0AAA00aa", "aA00aa00Aaa", "Aaaaa_00_Aaaa!", "0aaAAaa0Aa", "aaa-0a0a-A0A0-aa", "aA0aaaaAaA0.aaAaAaA0AaA0", "AaaaaAaaaa0000!")
LOOKALIKES = (
    "0000-00-00", "00:00:00", "v0.00.0", "aaaa.00@aaaaa0.example.com", "https://aaaa.example.org/aaa/0000/aaaaa-aaa", "+00 000 0000000",
    "000-0-00-000000-0", "0000000000000000", "00,000.00", "AAAAA00", "aaaaaa_0000.pdf", "10.0.00.000", "aaaaaaaaaaaaaaaaaaaa", "Aaaaa0",
    "AA-0000-000000", "aaaaa-aaaaaa-aaaaa", "00000aa", "#0000", "Aaaa00Aaaaaaa", "AaaaAaaaaaAaaaaaa", "0A000AA00000000000", "AaaaaaAaaa0",
)
MADE_UP = 2000


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches that are long enough, in order."""
    spans = []
    for kind, (_, pattern, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if len(m[m.lastindex or 0]) >= least:
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def has_match(text: Column) -> Column:
    """Whether a text has a pattern match that is long enough."""
    named = F.lit(False)
    for name in NAMES:
        named = named | F.lower(text).contains(name)
    return text.rlike(UNNAMED) | (named & text.rlike(NAMED))


def make_up(shapes: list[bytes]) -> np.ndarray:
    """What words are made of: eight times the runs of one class (9 at most), plus 4 for
    digits, 2 for capitals and 1 for other letters. Marks around a word don't count."""
    made = {}
    for shape in set(shapes):
        s = shape.strip(MARKS)
        made[shape] = 8 * min(len(s), 9) + 4 * (b"0" in s) + 2 * (b"A" in s) + (b"a" in s)
    return np.fromiter(map(made.__getitem__, shapes), np.int64, len(shapes))


class WordTraits:
    """Feature buckets, code-likeness and pattern hints of the words seen lately."""

    def __init__(self, field: Field | None = None):
        self.field = field
        self._empty()

    def _empty(self) -> None:
        self.numbers = Numbers()
        self.features, self.code, self.hints = np.zeros((0, 4), np.int64), np.zeros(0), np.zeros(0, np.uint8)
        self.random = np.zeros(0, bool)
        self.scores = np.zeros((0, 3, 3))

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self.numbers) > KEPT_WORDS:
            self._empty()
        code = self.numbers.of(words)
        fresh = list(islice(self.numbers, len(self.code), None))
        if fresh:
            # All new words are looked at in one run of bytes, a line feed behind each.
            run = b"\n".join([*fresh, b""])
            size = np.fromiter(map(len, fresh), np.int64, len(fresh))
            classes = np.frombuffer(run.translate(SHAPES), np.uint8)
            shape = classes[np.append(True, classes[1:] != classes[:-1])].tobytes().split(b"\n")[:-1]
            wording = (w.strip(MARKS) for w in run.lower().split(b"\n")[:-1])
            marks = [map(zlib.crc32, shape), map(zlib.crc32, wording)]
            make = make_up(shape)
            found = [np.fromiter(m, np.int64, len(fresh)) for m in marks]
            found += [np.minimum(size, 48) * 7919, make * 104729 + np.searchsorted([6, 8, 12, 20, 32], size, side="right") * 1299709]
            features = np.stack(found, axis=1) % BUCKETS
            named = np.fromiter((b"@" in s or b"//" in s for s in shape), bool, len(fresh))
            self.random = np.concatenate([self.random, (size >= 8) & (make % 8 >= 5) & (make >= 8 * 4) & ~named])
            self.features = np.concatenate([self.features, features])
            if self.field:
                self.scores = np.concatenate([self.scores, self.field.word_scores(features)])
            self.code = np.concatenate([self.code, np.fromiter((s not in PLAIN for s in shape), float, len(fresh))])
            hints, ends = np.zeros(len(fresh), np.uint8), np.cumsum(size + 1)
            for i, (hint, lower) in enumerate(HINTS):
                at = [m.start() for m in hint.finditer(run.lower() if lower else run)]
                hints[np.searchsorted(ends, at, side="right")] |= 1 << i
            self.hints = np.concatenate([self.hints, hints])
        return code


class Field:
    """Weights of the conditional random field."""

    def __init__(self):
        # Feature weights of the word itself, the one before and the one after.
        self.word = np.zeros((3, BUCKETS, 3))
        self.code = np.zeros((CODE_LEVELS, 3))
        # A text begins as if behind an outside word.
        self.step = np.zeros((3, 3))
        self.step[OUTSIDE, INSIDE] = FORBIDDEN

    def weights(self) -> list[np.ndarray]:
        return [self.word, self.code, self.step]

    def word_scores(self, features: np.ndarray) -> np.ndarray:
        """(words, 3, 3): what each word says about its own tag and its neighbours'."""
        return np.stack([sum(w[f] for f in features.T) for w in self.word], axis=1)

    def scores(self, words: np.ndarray, level: np.ndarray, inner: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """(words, 3) tag scores of consecutive words; `inner` says which have a word
        of the same text before and after them."""
        out = words[:, 0] + self.code[level]
        out[1:] += words[:-1, 1] * inner[0][1:, None]
        out[:-1] += words[1:, 2] * inner[1][:-1, None]
        return out


def code_level(share: np.ndarray) -> np.ndarray:
    """How code-like a text is, from the share of words with unusual shapes."""
    return np.searchsorted([0.05, 0.2, 0.5], share).astype(np.int64)


def laid_out(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word stands when texts are cut into blocks: (block, place), and
    the number of words of every block."""
    blocks = -(-lengths // BLOCK_WORDS)
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    block = np.repeat(np.cumsum(blocks) - blocks, lengths) + within // BLOCK_WORDS
    return block, within % BLOCK_WORDS, np.bincount(block, minlength=int(blocks.sum()))


def viterbi(field: Field, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The best tags of runs of words, given one after the other with `sizes` words each.
    An outside word comes before each run. All runs take their next word at once."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left")
    back, tags = np.zeros(scores.shape, np.int8), np.zeros(len(scores), np.int8)
    best = np.tile(np.where(np.arange(3) == OUTSIDE, 0, 2 * FORBIDDEN), (len(sizes), 1)).astype(float)
    for t, n in enumerate(running.tolist()):
        ways = best[:n, :, None] + field.step
        back[starts[:n] + t] = ways.argmax(axis=1)
        best[:n] = ways.max(axis=1) + scores[starts[:n] + t]
    tag = best.argmax(axis=1)
    for t, n in reversed(list(enumerate(running.tolist()))):
        at = starts[:n] + t
        tags[at] = tag[:n]
        tag[:n] = back[at, tag[:n]]
    return tags


def best_tags(field: Field, scores: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The best tags of whole texts; `text` says which one each word is from.

    A word is outside in the best way through its text if that gains more than it can cost to
    change three steps, and the next word from inside to beginning. Most words are, so only the
    runs between them are searched."""
    steps = field.step[field.step > FORBIDDEN / 2]
    next_word = np.append(np.maximum(scores[:, INSIDE] - scores[:, BEGIN], 0)[1:], 0)
    most = 3 * np.ptp(steps) + next_word
    open_ = scores[:, OUTSIDE] - scores[:, BEGIN:].max(axis=1) <= most
    # An outside word that may follow a run belongs to it, as its tag is a step further.
    first = np.append(True, text[1:] != text[:-1])
    search = open_ | np.append(False, open_[:-1] & ~first[1:])
    begins = search & (first | ~np.append(False, search[:-1]))
    tags = np.zeros(len(scores), np.int8)
    tags[search] = viterbi(field, scores[search], np.bincount(np.cumsum(begins)[search] - 1))
    return tags


def marginals(field: Field, scores: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities of every word, and expected steps between tags over all blocks."""

    def added(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0] + field.step[OUTSIDE]
    for t in range(1, BLOCK_WORDS):
        forward[:, t] = added(forward[:, t - 1, :, None] + field.step, 1) + scores[:, t]
    for t in range(BLOCK_WORDS - 2, -1, -1):
        on = added(field.step + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        backward[:, t] = np.where((t + 1 < sizes)[:, None], on, 0)
    total = added(forward[:, 0] + backward[:, 0], 1)
    inside = np.arange(BLOCK_WORDS) < sizes[:, None]
    tags = np.exp(forward + backward - total[:, None, None]) * inside[:, :, None]
    steps = forward[:, :-1, :, None] + field.step + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
    expected = (np.exp(np.minimum(steps, 0)) * inside[:, 1:, None, None]).sum(axis=(0, 1))
    expected[OUTSIDE] += tags[:, 0].sum(axis=0)
    return tags, expected


def gold_tags(text: str) -> np.ndarray:
    """Each word's tag by the patterns."""
    spans, tags, at = pattern_spans(text), [], 0
    for m in WORD.finditer(text):
        while at < len(spans) and spans[at][2] <= m.start():
            at += 1
        inside = at < len(spans) and spans[at][0] < m.end()
        tags.append((BEGIN if spans[at][0] >= m.start() else INSIDE) if inside else OUTSIDE)
    return np.array(tags, np.int64)


def made_up(split: list[list[bytes]], count: int = MADE_UP) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """(words, tags, hidden): stretches of the sample's texts with a secret or a lookalike
    put in. In half of them the wording of what was put in is hidden, so that a field learns
    from its make as well."""
    r = random.Random(11)
    any_of = {"0": "0123456789", "a": "abcdefghijklmnopqrstuvwxyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    filled = lambda form: "".join(r.choice(any_of.get(c, c)) for c in form)
    texts = [words for words in split if words] or [[b"-"]]
    for _ in range(count):
        own = r.choice(texts)
        at = r.randrange(len(own))
        words = own[at : at + r.randint(2, 16)]
        place, secret = r.randint(0, len(words)), r.random() < 0.5
        called = f"{r.choice(CALLED)} {r.choice(BETWEEN)} "
        if secret:
            value = filled(r.choice(CHOSEN)) if r.random() < 0.5 else "".join(r.choices(r.choice(ALPHABETS), k=r.randint(10, 40)))
            added = (called if r.random() < 0.7 else "") + value + r.choice(["", "", ",", "."])
        else:
            # What is called a secret may be none: "the password is wrong".
            added = filled(r.choice(LOOKALIKES)) if r.random() < 0.7 else called
        put = added.encode().split()
        tags = np.zeros(len(words) + len(put), np.int64)
        tags[place : place + len(put)] = [BEGIN] + [INSIDE] * (len(put) - 1) if secret else OUTSIDE
        hidden = np.zeros(len(tags), bool)
        hidden[place : place + len(put)] = r.random() < 0.5
        yield words[:place] + put + words[place:], tags, hidden


def fit_field(texts: list[str], rounds: int = 50, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """Fits the field by gradient steps on blocks with secrets, some without, and made-up ones.

    Blocks with a word that looks random but fits no pattern are left out: it may be a secret."""
    field, traits = Field(), WordTraits()
    rows, with_secrets = [], 0
    split = [text.encode().split() for text in texts]
    every, start = traits.of([w for words in split for w in words]), 0
    for text, words in zip(texts, split):
        tags, code = gold_tags(text), every[start : start + len(words)]
        start += len(words)
        hit = np.unique(np.flatnonzero(tags) // BLOCK_WORDS).tolist()
        with_secrets += len(hit)
        unclear = set((np.flatnonzero(traits.random[code] & (tags == OUTSIDE)) // BLOCK_WORDS).tolist())
        # Ten blocks without secrets for each with one keep the sample small.
        plain = range(0, -(-len(words) // BLOCK_WORDS), 7) if len(rows) < 11 * with_secrets + 400 else ()
        for b in {*hit, *plain} - unclear:
            part = slice(b * BLOCK_WORDS, (b + 1) * BLOCK_WORDS)
            rows.append((traits.features[code[part]], tags[part], traits.code[code].mean()))
    examples = list(made_up(split))
    every, start = traits.of([w for words, _, _ in examples for w in words]), 0
    for words, tags, hidden in examples:
        code = every[start : start + len(words)]
        start += len(words)
        features = traits.features[code]
        features[hidden, 1] = 0
        rows.append((features, tags, traits.code[code].mean()))
    sizes = np.array([len(tags) for _, tags, _ in rows])
    features, gold = np.concatenate([f for f, _, _ in rows]), np.concatenate([t for _, t, _ in rows])
    level = np.repeat(code_level(np.array([c for _, _, c in rows])), sizes)
    block, place, _ = laid_out(sizes)
    inner = place > 0, np.append(place[1:] > 0, False)
    wanted = np.eye(3)[gold]
    stepped = np.zeros((3, 3))
    np.add.at(stepped, (gold[:-1][inner[1][:-1]], gold[1:][inner[1][:-1]]), 1)
    np.add.at(stepped[OUTSIDE], gold[place == 0], 1)
    squares = [np.full(w.shape, 1e-6) for w in field.weights()]
    for _ in range(rounds):
        scores = np.zeros((len(sizes), BLOCK_WORDS, 3))
        scores[block, place] = field.scores(field.word_scores(features), level, inner)
        tags, steps = marginals(field, scores, sizes)
        off = wanted - tags[block, place]
        before, after = np.zeros_like(off), np.zeros_like(off)
        before[:-1], after[1:] = off[1:] * inner[0][1:, None], off[:-1] * inner[1][:-1, None]
        gradients = [np.zeros_like(field.word), np.zeros_like(field.code), stepped - steps]
        for i, part in enumerate((off, before, after)):
            for tag in range(3):
                summed = np.bincount(features.ravel(), np.repeat(part[:, tag], features.shape[1]), BUCKETS)
                gradients[0][i, :, tag] = summed
        np.add.at(gradients[1], level, off)
        for weight, gradient, square in zip(field.weights(), gradients, squares):
            gradient = gradient - decay * len(sizes) * np.clip(weight, -10, 10)
            square += gradient**2
            weight += rate * gradient / np.sqrt(square)
        field.step[OUTSIDE, INSIDE] = FORBIDDEN
    return field


def tagged_spans(text: str, tags: np.ndarray, likely: np.ndarray) -> list[tuple[int, int, int]]:
    """The spans of tagged words, each up to its last word that is `likely` to be a secret;
    without one, as in talk about passwords, it is none."""
    spans: list[tuple[int, int, int]] = []
    start = None
    for m, tag, own in zip(WORD.finditer(text), tags.tolist(), likely.tolist()):
        if tag == BEGIN or (tag == INSIDE and start is None):
            start = m.start()
        elif tag == OUTSIDE:
            start = None
        if own and start is not None:
            if spans and spans[-1][0] == start:
                spans.pop()
            spans.append((start, len(PATTERNS), m.end()))
    return spans


def reaches_beyond(text: str, span: tuple[int, int, int], base: list[tuple[int, int, int]]) -> bool:
    """Whether a tagged span holds more of a secret than the pattern matches inside it.

    Marks behind a closing quote or the like are no part of it, letters and digits always are."""
    at, rest = span[0], []
    for start, _, end in base:
        if start < span[2] and end > at:
            if end < span[2] and text[end] not in AROUND:
                return True
            rest.append(text[at:start])
            at = end
    return at == span[0] or any(map(str.isalnum, "".join([*rest, text[at : span[2]]])))


def all_spans(traits: WordTraits, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """The spans of every text: pattern matches, and tagged ones that reach beyond them.

    A pattern stops at the first character outside its set, which may be in the middle of
    a secret, so words that hold part of a match are always tagged."""
    field, words = traits.field, [t.split() for t in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not lengths.sum():
        return out
    code = traits.of([w for own in words for w in own])
    text = np.repeat(np.arange(len(texts)), lengths)
    share = np.bincount(text, traits.code[code], len(texts)) / np.maximum(lengths, 1)
    edge = np.diff(text, prepend=-1, append=-1) != 0
    scores = field.scores(traits.scores[code], code_level(share)[text], (~edge[:-1], ~edge[1:]))
    tags = best_tags(field, scores, text)
    ends = np.cumsum(lengths)
    for i in np.unique(text[(traits.hints[code] > 0) | (tags != OUTSIDE)]).tolist():
        plain = texts[i].decode()
        base = pattern_spans(plain)
        own = tags[ends[i] - lengths[i] : ends[i]]
        likely = traits.random[code[ends[i] - lengths[i] : ends[i]]]
        if base:
            gold = gold_tags(plain)
            own, likely = np.where(gold == OUTSIDE, own, gold), likely | (gold != OUTSIDE)
        out[i] = sorted(base + [s for s in tagged_spans(plain, own, likely) if reaches_beyond(plain, s, base)])
    return out


def joined(spans: list[tuple[int, int, int]]) -> str:
    names = [name for name, _, _ in PATTERNS] + [TAGGED]
    return ",".join(f"{names[kind]}:{start}:{end}" for start, kind, end in spans)


def fitted(docs: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> Field:
    """A field fitted, in one task, on at most `rows` documents, up to an eighth of them drawn
    from those with a pattern match, so that it also learns from secrets that are rare."""
    matching = sample(docs, rows // 8, among=has_match(F.col("text"))).withColumn("drawn", F.lit(True))
    others = sample(docs, rows - rows // 8).withColumn("drawn", F.lit(False))

    def fit(found: list[dict]) -> Field:
        return fit_field([r["text"] for r in found if r["text"] and (r["drawn"] or not pattern_spans(r["text"]))])

    return fitted_in_task(matching.unionByName(others), fit)


def find_secrets(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id, matches per pattern, a digest of the pattern spans, and all spans as
    `kind:start:end`, one row per input row. Offsets count code points. Null and
    empty texts have no spans; an empty table gives no rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits = WordTraits(field)
        for batch in batches:
            for part, texts in text_slices(batch):
                spans = all_spans(traits, texts)
                base = [[s for s in own if s[1] < len(PATTERNS)] for own in spans]
                counts = [pa.array([sum(s[1] == k for s in own) for own in base], pa.int64()) for k in range(len(PATTERNS))]
                digests = [hashlib.sha256(joined(own).encode()).hexdigest() for own in base]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.array(map(joined, spans), pa.string())],
                    names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def without_secrets(docs: DataFrame, field: Field, mark: str = "<secret>") -> DataFrame:
    """The same rows and columns, every secret in `text` replaced by `mark`."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits = WordTraits(field)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part, texts in text_slices(batch):
                new = part.column(at).to_pylist()
                for i, spans in enumerate(all_spans(traits, texts)):
                    if spans:
                        kept, end = [], 0
                        for start, _, stop in spans:
                            if start >= end:
                                kept += [new[i][end:start], mark]
                            end = max(end, stop)
                        new[i] = "".join([*kept, new[i][end:]])
                yield part.set_column(at, part.schema.field(at), pa.array(new, part.column(at).type))

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of all documents, to remove them before training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_secrets(docs, fitted(docs))
