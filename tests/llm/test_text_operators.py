"""Text operators on small made-up rows, against plain versions of the same rules."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from shopsignal.llm import mixing, near_duplicates, packing, secret_spans, token_counts, toxicity
from shopsignal.llm.samples import bounded, sample

# Made up for the tests: nulls, blanks, repeated rows, special strings and a long text.
ODD = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \n\t ", None),
    (4, "it's  we'll <|endoftext|> x<|endoftext|>\n\n y ", "b"),
    (5, "aaaaaaaaaaaaaaaaaaaaaaaab " * 40, "b"),
    (6, "日本語 🙂🙂 çé\x1c ß", "b"),
    (7, "one two three. " * 3000, "a"),
    (7, "one two three. " * 3000, "a"),
    (None, "no id", "c"),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_match_the_library(documents, tokenizer):
    got = token_counts.count_tokens(documents(ODD)).collect()
    want = [(d, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, t, _ in ODD]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([tuple(r)[:3] for r in got], key=key) == sorted(want, key=key)
    assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in got)
    assert token_counts.count_tokens(documents([])).count() == 0


def test_any_white_space_is_counted_as_the_library_does(documents, tokenizer):
    r = random.Random(8)
    texts = ["a\tb\tc\n\n\nd"] + ["".join(r.choice("ab1 \n\t\r\x1c\u2003.'") for _ in range(r.randint(1, 14))) for _ in range(5000)]
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    docs = documents([(i, t, "a") for i, t in enumerate(texts)])
    assert {g["doc_id"]: g["n_tokens"] for g in token_counts.count_tokens(docs).collect()} == {i: len(w) for i, w in enumerate(want)}
    packed: dict[int, list[int]] = {}
    for p in sorted(packing.pack(docs).collect(), key=lambda p: p["start"]):
        packed.setdefault(p["doc_id"], []).extend(p["ids"])
    assert packed == {i: w + [0] for i, w in enumerate(want)}


def test_packing_keeps_every_token_once(documents, tokenizer):
    rows = [r for r in ODD if r[0] is not None][:-1]
    pieces = packing.pack(documents(rows).coalesce(1)).collect()
    texts, filled = {}, {}
    for p in pieces:
        own = texts.setdefault(p["doc_id"], [])
        assert p["start"] == len(own) and p["length"] == len(p["ids"])
        own += p["ids"]
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
        assert p["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in p["ids"]))
    assert texts == {d: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for d, t, _ in rows}
    assert max(filled.values()) <= 1024
    assert sum(filled.values()) > 0.9 * 1024 * (len(filled) - 1)
    assert packing.pack(documents([])).count() == 0


def test_cuts_are_the_cheapest():
    r = random.Random(3)
    for _ in range(30):
        places = [0, *itertools.accumulate(r.randint(1, 9) for _ in range(14))]
        penalty = [0, *(r.choice([0, 4]) for _ in places[1:])]
        cost = lambda cuts: sum(16 - (b - a) + penalty[places.index(b)] for a, b in itertools.pairwise([0, *cuts]))
        best = [0] + [10**9] * (len(places) - 1)
        for i, j in itertools.product(range(1, len(places)), range(len(places))):
            if j < i and places[i] - places[j] <= 16:
                best[i] = min(best[i], best[j] + 16 - (places[i] - places[j]) + penalty[i])
        cuts = packing.best_cuts(packing.np.array(places), packing.np.array(penalty), 16)
        assert cuts[-1] == places[-1] and cost(cuts) == best[-1]


def words(text):
    return (text or "").lower().split()


def test_near_duplicates_match_comparing_all_pairs(documents):
    r = random.Random(5)
    base = [[f"w{r.randint(0, 500)}" for _ in range(60)] for _ in range(6)]
    rows = [r_ for r_ in ODD if r_[0] is not None]
    for i in range(120):
        copy = list(r.choice(base))
        for _ in range(r.randint(0, 5)):
            copy[r.randrange(60)] = f"x{r.randint(0, 10**6)}"
        rows.append((100 + i, " ".join(copy), "a"))
    rows += [(900, "Two Words", None), (901, "two\twords", None)]
    sets = {d: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for d, t, _ in rows}
    root = {d: d for d in sets}
    find = lambda d: d if root[d] == d else find(root[d])
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            root[max(find(a), find(b))] = min(find(a), find(b))
    got = near_duplicates.near_duplicate_groups(documents(rows + [(None, "no id", "c")])).collect()
    assert len(got) == len(rows) + 1
    for g in got:
        if g["doc_id"] is None:
            assert g["kept"] and g["component_id"] is None
        else:
            assert (g["n_shingles"], g["component_id"]) == (len(sets[g["doc_id"]]), find(g["doc_id"]))
    kept = near_duplicates.without_near_duplicates(documents(rows))
    assert kept.count() == len({find(d) for d in sets}) and "key" in kept.columns


def test_overlapping_sets_are_linked_though_signatures_differ():
    items = np.arange(100, dtype=np.uint64)
    one = np.arange(near_duplicates.SLOTS, dtype=np.uint16)
    other = np.where(one < 72, one, one + 1000).astype(np.uint16)
    block = pd.DataFrame({"id": [1, 2], "component": [1, 2], "signature": [one.tobytes(), other.tobytes()]})
    block = block.assign(key=near_duplicates.band_keys(one[None])[0, 0], own=0, i=0, j=0, items=[items.tobytes(), items[:80].tobytes()])
    assert near_duplicates.pairs_apart(block).to_numpy().tolist() == [[2, 1]]


def test_secrets_keep_all_pattern_matches(documents):
    # Made-up credentials.
    rows = [r for r in ODD if r[0] is not None] + [
        (20, f'é say "Token"  = "{"ab12" * 10}" and AKIA{"Z9" * 8} now', "a"),
        (21, "password: short and secret=longenough1", "a"),
        (22, "plain words only here", "a"),
    ]
    docs = documents(rows)
    field = secret_spans.fitted(docs)
    got = {r["doc_id"]: r for r in secret_spans.find_secrets(docs, field).collect()}
    assert [got[20][c] for c in ("n_assign", "n_access", "n_hex")] == [1, 1, 1]
    assert [got[21][c] for c in ("n_assign", "n_access", "n_hex")] == [1, 0, 0]
    for d, t, _ in rows:
        base = secret_spans.joined(secret_spans.pattern_spans(t or ""))
        assert got[d]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(got[d]["spans"].split(","))
    clean = {r["doc_id"]: r for r in secret_spans.without_secrets(docs, field).collect()}
    assert "ab12" not in clean[20]["text"] and clean[20]["key"] == "k" and clean[22]["text"] == rows[-1][1]
    assert secret_spans.find_secrets(documents([]), secret_spans.fitted(documents([]))).count() == 0


def test_secrets_are_masked_beyond_the_pattern(documents):
    # Made-up credentials with characters that no pattern allows.
    rows = [
        (1, "login password=Abcdefgh1$restofit then more", "a"),
        (2, 'set "token": "abcdefgh12", and go on', "a"),
        (3, "plain words only here", "a"),
        (4, 'then secret="abcdefgh34"### and password=Abcdefgh1! too', "a"),
    ]
    docs = documents(rows)
    for field in (secret_spans.fitted(docs), secret_spans.fitted(documents(rows[2:3]))):
        clean = {r["doc_id"]: r["text"] for r in secret_spans.without_secrets(docs, field).collect()}
        assert clean[1] == "login <secret> then more" and clean[2] == 'set "<secret>", and go on'
        assert clean[3] == rows[2][1] and clean[4] == 'then <secret>"### and <secret> too'


def test_rare_secrets_are_learned(documents):
    # Made-up credentials.
    secrets = ["x Api_Key' : 'abcd1234", f"AKIA{'Z9' * 6}", "ab12" * 8, "PASSWD=a.b-c/d+"]
    near = ["password: short", f"AKIA{'Z' * 11}", "ab12" * 7 + "abc", "token abcdefgh12", None, ""]
    docs = documents([(i, t, "a") for i, t in enumerate(secrets + near)])
    found = {r["doc_id"] for r in docs.where(secret_spans.has_match(docs["text"])).collect()}
    assert found == {i for i, t in enumerate(secrets + near) if secret_spans.pattern_spans(t or "")} == set(range(4))
    docs = documents([(0, "login password=abcdefgh12 then", "a")] + [(i, f"plain words {i}", "a") for i in range(1, 401)])
    assert 0 not in {r["doc_id"] for r in sample(docs, 40).collect()}, "a plain sample misses it"
    assert sample(docs, 1, among=secret_spans.has_match(docs["text"])).first()["doc_id"] == 0


def test_samples_are_bounded_in_rows_and_bytes(documents):
    docs = documents([(i, "x" * (i % 7), "a") for i in range(100)] + [(200, "y" * 5000, "a"), (201, None, "a"), (None, "z", "a")])
    drawn = sample(docs, 30).collect()
    assert len(drawn) == 30 and drawn == sample(docs.repartition(5), 30).collect()
    some = bounded(docs, 1000, 6400 // 64 * 3)
    assert 0 < some.selectExpr("sum(length(text))").first()[0] <= 300 and some.where("doc_id = 200").count() == 0


@pytest.fixture(scope="module")
def secret_field():
    r = random.Random(4)
    text = lambda: " ".join(r.choice(["the", "word", "goes", "on,", "with", "more", "lines.", "And", "so", "forth"]) for _ in range(60))
    return secret_spans.fit_field([text() for _ in range(200)])


# Made-up credentials that just miss every pattern, and harmless lookalikes.
NEAR_MISSES = [
    "so the password is Hunter2Hunter2xyz and then more",
    "with pwd -> kX93jd02Lqp goes on",
    "the credentials for admin is Zk29$kd8!mQ2x1 and so forth",
    "with token => Qm3kd8Xz71LpR2 for more",
    "the word 9233A8ECF7C5B09FE5949719B6B82BC439E9329B goes on",
]
HARMLESS = [
    "the password is wrong and so the token goes on",
    "more at https://www.example.org/en/2023/some-long-name and so forth",
    "with words.92@mail6.example.com on 2023-11-04 and 12,345.00 more",
    "the number 4761598977407687 goes on with report_2023.pdf",
]


def test_field_finds_secrets_that_no_pattern_fits(secret_field):
    traits = secret_spans.WordTraits(secret_field)
    found = secret_spans.all_spans(traits, [t.encode() for t in NEAR_MISSES + HARMLESS])
    hits = [any(t[a:b].strip() and t[a:b].split()[-1] in t and any(c.isdigit() for c in t[a:b]) for a, _, b in own) for t, own in zip(NEAR_MISSES, found)]
    assert sum(hits) >= 4 and not any(found[len(NEAR_MISSES) :])
    assert not any(secret_spans.pattern_spans(t) for t in NEAR_MISSES)
    untrained = secret_spans.WordTraits(secret_spans.Field())
    assert not any(secret_spans.all_spans(untrained, [t.encode() for t in NEAR_MISSES]))


def test_best_tags_are_the_best_of_all():
    r = np.random.default_rng(3)
    field = secret_spans.Field()
    field.step += r.normal(size=(3, 3))
    lengths = r.integers(1, 7, 60)
    text = np.repeat(np.arange(60), lengths)
    scores = r.normal(size=(len(text), 3)) * 2
    scores[r.random(len(text)) < 0.4, 0] += 30
    tags = secret_spans.best_tags(field, scores, text)
    total = lambda own, way: sum(own[i, t] + field.step[way[i - 1] if i else 0, t] for i, t in enumerate(way))
    for i in range(60):
        own = scores[text == i]
        best = max(itertools.product(range(3), repeat=len(own)), key=lambda way: total(own, way))
        assert total(own, tags[text == i].tolist()) == pytest.approx(total(own, best))


def test_mix_reaches_targets(documents):
    r = random.Random(9)
    rows = [(i, " ".join("w" * r.randint(0, 30)), s) for i, s in enumerate(["a"] * 300 + ["b"] * 40 + ["c"] * 200 + [None] * 60)]
    got = mixing.mix(documents(rows + ODD)).collect()
    assert len(got) == len(rows) + len(ODD)
    every = sum(g["size"] for g in got)
    assert sum(t for _, t in {(g["source"], g["target"]) for g in got}) == pytest.approx(1.5 * every)
    for source in ("a", "b", "c", None):
        own = [g for g in got if g["source"] == source]
        assert {g["source_size"] for g in own} == {sum(g["size"] for g in own)}
        assert abs(sum(g["taken"] for g in own) - own[0]["target"]) < 1
        assert all(0 <= g["taken"] <= 2 * g["size"] for g in own)
    drawn = mixing.drawn(documents(rows))
    assert drawn.columns == documents([]).columns
    assert mixing.mix(documents([])).count() == 0


def test_toxicity_learns_from_labels(spark, documents):
    r = random.Random(1)
    text = lambda bad: " ".join(r.choice(["meanest", "meaner"]) if bad and i == 40 else f"w{r.randint(0, 60)}" for i in range(80))
    rows = [(i, text(i % 3 == 0), "a") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    net = toxicity.trained(documents(rows), labels)
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    got = {g["doc_id"]: g["score"] for g in toxicity.score_toxicity(documents(rows), net).collect()}
    assert sum((got[i] >= 0.5) == (i % 3 == 0) for i in held) >= 0.95 * len(held)
    odd = toxicity.score_toxicity(documents(ODD), net).collect()
    assert len(odd) == len(ODD) and all(0 <= g["score"] <= 1 for g in odd)
    assert toxicity.trained(documents(rows), labels.where("toxic = 0")) is None
    assert toxicity.without_toxic(documents(rows), net).columns == documents([]).columns
