"""Judges page urls by host rules and, where none fits, by a host's place in the link graph.

Hosts are linked by the absolute links of their pages, and to the domain above them.
Trust starts at hosts whose pages rules allow and follows links (personalised PageRank);
distrust starts at hosts whose pages rules block and goes against links, to whoever
points there, by the share of the pointing host's links and however many others point
there too. A host with clearly more distrust than trust is blocked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.plans.storage import materialize

#: Verdict, host and path prefix; a rule covers the host's subdomains too.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
DAMPING = 0.85
STEPS = 12
#: Blocked above this surplus of distrust. A host that rules block as a whole has 1 - DAMPING, the most
#: there is, so a host without trust is blocked when about three in five of its links go to such hosts.
SURPLUS = 0.5 * (1 - DAMPING)
#: Hosts with at least one in this many pages have their scores sent to every task, so
#: this is also the most hosts that are sent.
HOT_SHARE = 1000
LINK = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for urls without `://`."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule as `host/path`, and its verdict; null if none fits."""
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in longest]
    rule = F.coalesce(*(F.when(f, F.lit(h + p)) for f, (_, h, p) in zip(fits, longest)))
    return rule, F.coalesce(*(F.when(f, F.lit(v)) for f, (v, _, _) in zip(fits, longest)))


def host_links(pages: DataFrame) -> DataFrame:
    """(a, b, n, above): links from host a to host b; `above` marks the one to the domain above."""
    host, _ = url_parts(F.col("url"))
    target = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    out = (
        pages.select(host.alias("a"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
        .select("a", url_parts(target)[0].alias("b"))
        .where("a != '' and b != '' and a != b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # A host counts as linking to the domain above it, so a blocked domain taints its hosts,
    # but a blocked host neither its domain nor its neighbours.
    above = pages.select(host.alias("a")).where("a != ''").distinct()
    above = above.select("a", F.regexp_extract("a", r"^[^.]+\.(.+\..+)$", 1).alias("b")).where("b != ''")
    return out.withColumn("above", F.lit(False)).unionByName(above.select("a", "b", F.lit(1).cast("long").alias("n"), F.lit(True).alias("above")))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """(host, trust, distrust) after `steps` steps from seeds (host, trust, distrust).

    A host passes its trust on to the hosts it links to, in proportion to the number of
    links. Its distrust is its own and the mean over its links, or that of the domain
    above if greater, but never more than that of a host blocked as a whole."""
    trusting = links.groupBy("a").agg(F.sum("n").alias("all"))
    distrusting = links.groupBy("a", "above").agg(F.sum("n").alias("all"))
    part = (F.col("n") / F.col("all")).alias("part")
    flows = materialize(
        links.join(trusting, "a")
        .select(F.col("a").alias("host"), F.col("b").alias("to"), F.lit("trust").alias("kind"), F.lit("links").alias("way"), part)
        .unionByName(
            links.join(distrusting, ["a", "above"]).select(
                F.col("b").alias("host"),
                F.col("a").alias("to"),
                F.lit("distrust").alias("kind"),
                F.when(F.col("above"), "above").otherwise("links").alias("way"),
                part,
            )
        )
    )
    start = materialize(
        seeds.select("host", F.lit("trust").alias("kind"), ((1 - damping) * F.col("trust")).alias("score"))
        .unionByName(seeds.select("host", F.lit("distrust").alias("kind"), ((1 - damping) * F.col("distrust")).alias("score")))
        .where("score > 0")
    )
    came = lambda way: F.coalesce(F.sum(F.when(F.col("way") == way, F.col("score"))), F.lit(0.0))
    every = came("own") + F.greatest(came("links"), came("above"))
    state = start
    for step in range(1, steps + 1):
        passed = flows.join(state, ["host", "kind"]).select(
            F.col("to").alias("host"), "kind", "way", (damping * F.col("part") * F.col("score")).alias("score")
        )
        state = (
            start.withColumn("way", F.lit("own"))
            .unionByName(passed)
            .groupBy("host", "kind")
            .agg(every.alias("score"))
            .withColumn("score", F.when(F.col("kind") == "trust", F.col("score")).otherwise(F.least("score", F.lit(1 - damping))))
        )
        if step % 4 == 0:
            state = materialize(state)
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return state.groupBy("host").agg(score("trust"), score("distrust"))


def with_host_scores(pages: DataFrame, scores: DataFrame) -> DataFrame:
    """`pages` with their host's trust and distrust, null for hosts without scores.

    Pages of the largest hosts get them from a broadcast of at most HOT_SHARE rows and are
    dealt over all tasks of the join that serves the others."""
    sizes = pages.where("host != ''").groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    hot = sizes.where(F.col("n") >= sizes.agg(F.sum("n") / HOT_SHARE).scalar()).join(scores, "host", "left")
    hot = materialize(hot.select("host", F.struct("trust", "distrust").alias("_hot")))
    # Part 0 has the scores; hot pages look in the other parts and find none.
    part = F.when(F.col("_hot").isNull() & (F.col("host") != ""), 0).otherwise(1 + F.pmod(F.xxhash64("page_id", "path"), F.lit(HOT_SHARE)))
    dealt = pages.join(F.broadcast(hot), "host", "left").withColumn("_part", part.cast("int"))
    found = dealt.join(scores.withColumn("_part", F.lit(0)), ["host", "_part"], "left")
    either = {c: F.coalesce(F.col(f"_hot.{c}"), F.col(c)) for c in ("trust", "distrust")}
    return found.withColumns(either).drop("_hot", "_part")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust, one row per input row.

    Urls without a host are allowed unless a rule says otherwise; null html has no
    links; an empty table gives no rows. `rules` is a short list."""
    host, path = url_parts(F.col("url"))
    rule, ruled = fitting_rule(F.col("host"), F.col("path"), rules)
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parted.withColumn("rule", rule).withColumn("_ruled", ruled)
    share = lambda verdict: F.avg(F.when(F.col("_ruled") == verdict, 1.0).otherwise(0.0))
    seeds = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = propagate(materialize(host_links(pages.select("url", "html"))), seeds)
    both = with_host_scores(judged, scores).na.fill(0.0, ["trust", "distrust"])
    own = F.when(F.col("distrust") - F.col("trust") > SURPLUS, F.lit("block")).otherwise(F.lit("allow"))
    return both.select("page_id", "host", "path", "rule", F.coalesce("_ruled", own).alias("verdict"), "trust", "distrust")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's url under the default rules."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
