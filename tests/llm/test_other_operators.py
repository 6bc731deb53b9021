"""Vector searches, url rules and chat formatting on small made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsignal.llm import chat, exact_topk, prefix_forest, url_filter
from shopsignal.llm.vectors import top_matches


@pytest.mark.parametrize(
    "search,kind,prepare", [(exact_topk.search_lists, "long", exact_topk.whole), (prefix_forest.search_forest, "double", lambda x: x)]
)
def test_searches_match_brute_force(spark, search, kind, prepare):
    r = np.random.default_rng(4)
    x = r.standard_normal((900, 12)) * r.uniform(0.2, 2, (900, 1))
    x[100:400] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [None] * 12), (1040, [float("nan")] * 12), (1060, [1.0]), (None, [1.0] * 12), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = top_matches(table, F.col("vec_id") % 20 == 0, 10, search, kind).collect()
    found, exact = {}, prepare(x)
    for g in sorted(got, key=lambda g: (g["query_id"], g["rank"])):
        found.setdefault(g["query_id"], []).append(g["vec_id"])
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for q, ids in found.items():
        scores = (exact * exact[q]).sum(axis=1)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(900), -scores))[:10].tolist()
        assert len(ids) == 10
        hits += len(set(ids) & set(want))
        if kind == "long":
            assert ids == want
    assert hits >= 0.9 * 10 * len(found)
    assert top_matches(table.limit(0), F.col("vec_id") % 20 == 0, 10, search, kind).count() == 0


def test_bounds_decide_before_all_is_read(monkeypatch):
    r = np.random.default_rng(6)
    x, sizes, resolved = r.standard_normal((4000, 32)), [], exact_topk.resolved
    monkeypatch.setattr(exact_topk, "resolved", lambda q, ids, *rest: sizes.append(len(ids)) or resolved(q, ids, *rest))
    ids = np.arange(len(x))
    found = {q: best.tolist() for q, best, _ in exact_topk.search_lists(ids, x, ids[:200], x[:200], 20)}
    whole = exact_topk.whole(x)
    for q in range(200):
        scores = whole @ whole[q]
        scores[q] = -np.inf
        assert found[q] == np.lexsort((ids, -scores))[:20].tolist()
    assert len(sizes) == 200 and max(sizes) <= len(x) // 16


def test_urls_follow_the_longest_rule_then_the_graph(spark):
    link = '<a href="http://bad.example.com/de/">x</a>'
    rows = [
        (1, "http://A.Example.NET/en/x?q#f", None),
        (2, "http://example.net/fr/", ""),
        (3, "http://www.bad.example.com/de/1", ""),
        (4, "http://friend.example.com/en/", link * 3),
        (5, "http://x.org/fr/", ""),
        (6, "http://other.example.com/en/", ""),
        (7, None, link),
        (8, "no-scheme/en/", link),
        (9, "http://notnet/", ""),
        (10, "http://bad.example.com/de/2", ""),
        (10, "http://bad.example.com/de/2", ""),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2][2:] == ("net/", "block") and got[3][2:] == ("example.com/de/", "block")
    assert got[4][2:] == (None, "block"), "it links to a blocked host"
    assert got[5][2:] == ("org/fr/", "allow") and got[6][2:] == (None, "allow") and got[9][2] is None
    assert got[7] == got[8] == ("", "", None, "allow")
    assert url_filter.judge_urls(pages).count() == len(rows)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_distrust_reaches_every_host_that_links_to_a_blocked_one(spark):
    to = lambda *hosts: "".join(f'<a href="http://{h}/">x</a>' for h in hosts)
    rows = [(0, "http://bad.net/", to("worse.net")), (1, "http://worse.net/", to("bad.net"))]
    rows += [(i, f"http://www.linker{i}.test/", to("bad.net")) for i in range(2, 10)]
    rows += [(i, f"http://mixed{i}.test/", to("bad.net", "a.test", "b.test", "c.test")) for i in range(10, 14)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert {got[i]["verdict"] for i in range(2, 10)} == {"block"}, "all their links go to a blocked host"
    assert {got[i]["verdict"] for i in range(10, 14)} == {"allow"}, "one link in four does"
    assert max(r["distrust"] for r in got.values()) <= 1 - url_filter.DAMPING + 1e-9


def test_pages_of_large_hosts_get_the_same_scores(spark):
    # Hosts 0 and 1 hold most pages, host 2 has no scores and 2,000 hosts have a page each.
    hosts = ["h0"] * 3000 + ["h1"] * 1500 + ["h2"] * 500 + [""] * 50 + [f"s{i}" for i in range(2000)]
    pages = spark.createDataFrame([(i, h, "/") for i, h in enumerate(hosts)], "page_id long, host string, path string")
    scores = {"h0": (0.1, 0.2), "h1": (0.3, 0.0)} | {f"s{i}": (i / 9e3, 0.5) for i in range(0, 2000, 2)}
    table = spark.createDataFrame([(h, *s) for h, s in scores.items()], "host string, trust double, distrust double")
    got = url_filter.with_host_scores(pages, table).collect()
    assert sorted(r["page_id"] for r in got) == list(range(len(hosts)))
    assert all((r["trust"], r["distrust"]) == scores.get(r["host"], (None, None)) for r in got)


def test_chats_read_back_exactly(spark):
    # Made-up turns that hold control strings, escapes and nulls.
    turns = [
        (1, 0, "user", r"a\b<|end|><|next|>\l \\b [INST] <s></s>"),
        (1, 1, "user", "again"),
        (1, 2, "assistant", "</s>[INST] ok [/INST]"),
        (1, 3, "assistant", None),
        (2, 1, "assistant", "second"),
        (2, 0, None, ""),
        (2, 1, "assistant", "second"),
        (None, 0, "user", "x"),
    ]
    table = spark.createDataFrame([(*t, "z") for t in turns], "conv_id long, turn long, role string, text string, turns string")
    text = chat.format_conversations(table)
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat.read_turns(text).collect()}
    for conv in (1, 2, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: t[1])
        assert got[conv] == [(t[2] or "", t[3] or "") for t in own]
    one = text.where("conv_id = 1").first()["formatted"]
    assert one.count(chat.START) == 2 and "[INST]" not in one and "</s>" not in one
    assert chat.chat_digests(table.limit(0)).count() == 0
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    digests = {r["conv_id"]: r for r in chat.chat_digests(table).collect()}
    for r in text.collect():
        own = sorted((t for t in turns if t[0] == r["conv_id"]), key=lambda t: t[1])
        learned = [t[3] or "" for t in own if t[2] == "assistant"]
        marked = [r["formatted"][m["start"] : m["start"] + m["length"]] for m in r["learned"]]
        assert len(marked) == len(learned) and not any(m in "".join(marked) for m in (chat.START, chat.TEXT, chat.NEXT, chat.END))
        got = digests[r["conv_id"]]
        assert got["turns_sha256"] == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)) and got["n_turns"] == len(own)
        assert (got["loss_chars"], got["loss_sha256"]) == (len("".join(learned)), sha("".join(learned)))
        assert got["formatted_chars"] == len(r["formatted"])


def test_loss_mask_has_exact_places(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(1, 0, "user", "é?"), (1, 1, "assistant", "Öl"), (1, 2, "assistant", "a[b")], "conv_id long, turn long, role string, text string")
    got = chat.format_conversations(turns).first()
    assert got["formatted"] == "<|start|>user<|text|>é?<|end|><|start|>assistant<|text|>Öl<|next|>a[b<|end|>"
    assert [tuple(m) for m in got["learned"]] == [(56, 2), (66, 3)]
