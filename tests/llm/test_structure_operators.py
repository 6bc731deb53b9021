"""Repeated lines, source differences and conversation tries against plain versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from shopsignal.llm import line_dedup, prefix_trie, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made up for the test: nulls, blank lines, other cases of the same line, repeated rows.
LINED = [
    (1, "Terms of use apply\nfirst\n\nTerms of use apply", "a"),
    (2, " \tterms OF use apply\r\nshort\nÄrger über Öl", "a"),
    (3, None, "b"),
    (4, "", "b"),
    (5, "Ärger über Öl\närger über Öl\nonly once here", None),
    (5, "Ärger über Öl\närger über Öl\nonly once here", None),
    (5, "another text of five\nTerms of use apply", None),
    (6, "short\nshort\n" + "very long line " * 5000 + "\nterms of use apply\n", "c"),
    (7, "very long line " * 5000, "c"),
    (None, "Terms of use apply\nno id at all", "c"),
]


def kept_by_hand(rows):
    first, out = {}, []
    for d, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            first.setdefault(line.strip(" \t\n\v\f\r").translate(LOWER), d)
    for d, text, _ in rows:
        keys = [(line, line.strip(" \t\n\v\f\r").translate(LOWER)) for line in (text or "").split("\n")]
        kept = [line for line, key in keys if d is None or len(key) < 10 or first[key] == d]
        out.append((d, len(keys), len(keys) - len(kept), "\n".join(kept)))
    return Counter(out)


@pytest.mark.parametrize("batches", [1, 4, 8])
def test_lines_stay_in_their_first_document(spark, documents, batches):
    r = random.Random(2)
    rows = LINED + [(10 + i, "\n".join(f"some line number {r.randint(0, 99)}" for _ in range(r.randint(0, 9))), "a") for i in range(80)]
    rows += [(200 + i, "a line in a third of all\nanother line", "a") for i in range(40)]
    tables = spark.catalog.listTables()
    got = line_dedup.with_kept_lines(documents(rows), batches=batches).collect()
    assert Counter((g["doc"]["doc_id"], g["n_lines"], g["n_dropped"], g["kept"]) for g in got) == kept_by_hand(rows)
    assert spark.catalog.listTables() == tables


def test_lines_keep_other_columns(documents):
    clean = line_dedup.without_repeated_lines(documents(LINED))
    assert clean.schema == documents([]).schema and clean.where("key = 'k' and score = 1").count() == len(LINED)
    assert line_dedup.without_repeated_lines(documents([])).count() == 0


def sources_by_hand(rows, least, top):
    holds, used, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(words)
        holds[lang or ""].update(set(words))
    for lang in holds:
        kept = [t for t, n in holds[lang].items() if n >= least]
        own = {s: {t: c[t] for t in kept} for (of, s), c in used.items() if of == lang}
        own[None] = {t: sum(c[t] for c in own.values()) for t in kept}
        share = {s: {t: 1 + 10**9 * (n + 5) // (sum(c.values()) + 5 * len(kept)) for t, n in c.items()} for s, c in own.items()}
        for s in own.keys() - {None}:
            apart = [(-sum(abs(share[s][t] - share[r][t]) for t in kept), r.encode()) for r in own.keys() - {None, s}]
            above = [(share[None][t] - share[s][t], t.encode()) for t in kept if own[s][t] and share[s][t] > share[None][t]]
            for part, items in (("pair", sorted(apart)), ("term", sorted(above)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(items, 1)}
    return out


def test_sources_differ_as_counted_by_hand(spark, monkeypatch):
    r = random.Random(7)
    # Made up: few words, so that paths are shared and values tie; a language without kept terms.
    rows = [
        (" ".join(r.choice(["Öl", "öl", "oil", "OIL,gas", "x1y", "", "tie", "eit"]) for _ in range(r.randint(0, 12))), r.choice(["en", "de", None]), r.choice("abcde"))
        for _ in range(400)
    ]
    rows += [(None, "en", None), ("", "xx", "a"), ("rare words", "xx", "b"), ("oil " * 20000, "en", "a")]
    docs = spark.createDataFrame([(*row, "k") for row in rows], "text string, lang string, source string, term string")
    want = sources_by_hand(rows, 6, 4)
    for entries in (source_divergence.BLOCK_ENTRIES, 12):
        monkeypatch.setattr(source_divergence, "BLOCK_ENTRIES", entries)
        got = source_divergence.source_report(docs, top=4, least_documents=6).collect()
        assert len(got) == len(want) and {tuple(g) for g in got} == want
    assert source_divergence.source_report(docs.limit(0)).count() == 0


def trie_by_hand(conversations):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, len(turns)))
    children.update(node[:-1] for node in members if node)
    for node, own in members.items():
        words = (len(own) - 1) * len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += words
    digest = lambda node, own: hashlib.sha256(",".join(str(c) for c, n in sorted(own) if n == len(node)).encode()).hexdigest()
    return Counter(
        (min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own), children[node], leaves[node], saved[node], digest(node, own))
        for node, own in members.items()
    )


@pytest.mark.parametrize("band", [2, 16])
def test_trie_matches_counting_by_hand(spark, band):
    r = random.Random(1)
    # Made-up turns; most conversations share their beginning, some are equal or empty.
    conversations = [(i, [("user", f"say {r.randint(0, 1)}") for _ in range(r.choice([0, 1, 5, 20]))]) for i in range(40)]
    conversations += [(3000 * i, [("user", "say 0"), ("assistant", "")]) for i in range(2, 30)]
    table = spark.createDataFrame(
        [(c, [{"role": role, "text": text} for role, text in turns]) for c, turns in conversations] + [(None, [])],
        "conv_id long, turns array<struct<role:string,text:string>>",
    )
    assert Counter(tuple(g) for g in prefix_trie.prefix_trie(table, band).collect()) == trie_by_hand(conversations)
    assert prefix_trie.prefix_trie(table.limit(0), band).count() == 0


def test_conversation_rows_are_in_order(spark):
    turns = [(1, 1, "b", "x"), (1, None, None, None), (1, 0, "a", "y"), (1, 1, "b", "x"), (2, 0, "", "z")]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, turns int")
    got = {g["conv_id"]: [tuple(t) for t in g["turns"]] for g in prefix_trie.conversation_rows(table).collect()}
    assert got == {1: [("", ""), ("a", "y"), ("b", "x"), ("b", "x")], 2: [("", "z")]}
