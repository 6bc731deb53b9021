"""Models and sketches against exact answers, and landing in lots against landing at once."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import duck
from shopsignal.operators import lifetime
from shopsignal.plans import landing, summaries
from shopsignal.sources import SCHEMAS, Tables

RANGE = ("2017-03-01", "2017-05-31")


def simulated(r, customers, months, a, b, c, d):
    """(months bought in) of made-up customers, and whether each is still active."""
    p, q = r.beta(a, b, customers), r.beta(c, d, customers)
    active, bought = np.ones(customers, bool), []
    for _ in range(months):
        active = active & (r.random(customers) >= q)
        bought.append(active & (r.random(customers) < p))
    return np.array(bought), active


def test_customer_model_finds_its_own_kind():
    r = np.random.default_rng(5)
    bought, _ = simulated(r, 40_000, 26, 1.2, 4.0, 0.8, 6.0)
    seen, later = bought[:20], bought[20:]
    months = np.arange(1, 21)[:, None]
    states = list(zip(*(x.tolist() for x in (seen.sum(axis=0), (seen * months).max(axis=0)))))
    counts = [(20, *state, states.count(state)) for state in sorted(set(states))]
    fitted = lifetime.fit_months(counts)
    assert lifetime.log_likelihood(fitted, counts) >= lifetime.log_likelihood(np.log([1.2, 4.0, 0.8, 6.0]), counts)
    expected = dict(zip((c[1:3] for c in counts), lifetime.outlook(fitted, counts, 6)))
    assert sum(expected[s][1] for s in states) == pytest.approx(later.sum(), rel=0.05)
    for least, most in ((0, 0), (1, 3), (4, 20)):
        own = [i for i, s in enumerate(states) if least <= s[0] <= most]
        assert sum(expected[states[i]][1] for i in own) == pytest.approx(later[:, own].sum(), rel=0.12)


def test_chances_of_all_histories_add_up_to_one():
    months = 6
    total = 0.0
    for way in itertools.product((0, 1), repeat=months):
        last = max((i + 1 for i, x in enumerate(way) if x), default=0)
        total += np.exp(lifetime.log_likelihood(np.log([0.7, 2.0, 1.5, 9.0]), [(months, sum(way), last, 1)]))
    assert total == pytest.approx(1)


def test_reach_is_close_to_exact_counts(spark, root):
    stored = summaries.store_daily_visitors(spark, root)
    got = {(g["channel_a"], g["channel_b"]): g for g in summaries.reach_in_range(stored, *RANGE).collect()}
    rows = duck(root).execute(
        f"SELECT channelGrouping, list(DISTINCT fullVisitorId) FROM web_sessions "
        f"WHERE try_strptime(date, '%Y%m%d') BETWEEN '{RANGE[0]}' AND '{RANGE[1]}' GROUP BY 1 ORDER BY 1 NULLS FIRST"
    ).fetchall()
    assert len(got) == len(rows) * (len(rows) - 1) // 2
    for (a, own), (b, other) in itertools.combinations([(c, set(v)) for c, v in rows], 2):
        g, either = got[a, b], len(own | other)
        near = lambda x, y, of: abs(x - y) <= max(2, 0.05 * of)
        assert near(g["est_a"], len(own), len(own)) and near(g["est_b"], len(other), len(other))
        assert near(g["est_either"], either, either) and near(g["est_both"], len(own & other), either)


def test_value_levels_keep_their_rank(spark, root):
    got = summaries.values_in_range(summaries.store_daily_values(spark, root), *RANGE).collect()
    exact = dict(
        duck(root).execute(
            f"SELECT geoNetwork.country, list(totals.transactionRevenue / 1e6) FROM (SELECT DISTINCT * EXCLUDE (shard) FROM web_sessions) "
            f"WHERE totals.transactionRevenue > 0 AND try_strptime(date, '%Y%m%d') BETWEEN '{RANGE[0]}' AND '{RANGE[1]}' GROUP BY 1"
        ).fetchall()
    )
    assert len(got) == len(exact) * len(summaries.LEVELS)
    for g in got:
        own = np.array(exact[g["country"]])
        assert g["purchases"] == len(own) and np.isclose(own, g["est_payment"]).any()
        below, until = (own < g["est_payment"] - 1e-9).sum(), (own <= g["est_payment"] + 1e-9).sum()
        assert below <= (g["q"] + 0.02) * len(own) and until >= (g["q"] - 0.02) * len(own)


def test_shards_may_land_in_any_order_and_again(spark, root, tmp_path):
    sessions = Tables(spark, root).web_sessions.where(F.col("shard").between("20170301", "20170420"))
    landing.land_sessions(sessions, f"{tmp_path}/once")
    late, early = sessions.where("shard > '20170325'"), sessions.where("shard <= '20170325'")
    for lot in (late, early, late):
        landing.land_sessions(lot, f"{tmp_path}/lots")
    once, lots = (landing.landed_sessions(spark, f"{tmp_path}/{x}") for x in ("once", "lots"))
    assert once.count() == lots.count() > 0 and once.exceptAll(lots).isEmpty()
    once, lots = (landing.landed_hits(spark, f"{tmp_path}/{x}") for x in ("once", "lots"))
    assert once.count() == lots.count() > 0 and once.exceptAll(lots).isEmpty()


def test_only_repeated_sessions_are_brought_together_with_their_hits(spark, tmp_path):
    """Three made-up sessions: one came once, one twice in a shard, one in two shards."""

    def row(visitor, shard):
        hits = [{"hitNumber": n, "time": n, "type": "PAGE", "page": {"pagePath": f"/it/{n}"}} for n in (1, 2)]
        return {"fullVisitorId": visitor, "visitId": 1, "visitStartTime": 1, "date": "20170301", "shard": shard,
                "customDimensions": [], "hits": hits}

    shards = [("once", "20170301"), ("twice", "20170301"), ("twice", "20170301"), ("late", "20170302"), ("late", "20170301")]
    sessions = spark.createDataFrame([row(*x) for x in shards], SCHEMAS["web_sessions"])
    for _ in range(2):
        landing.land_sessions(sessions, f"{tmp_path}/store")
        hits = landing.landed_hits(spark, f"{tmp_path}/store").groupBy("fullVisitorId").count()
        assert {tuple(r) for r in hits.collect()} == {("once", 2), ("twice", 2), ("late", 2)}
    found = landing.landed_sessions(spark, f"{tmp_path}/store").select("fullVisitorId", "first_shard")
    assert sorted(map(tuple, found.collect())) == [(v, "20170301") for v in ("late", "once", "twice")]
    # Whole sessions are large, so what is sorted and merged holds none of their hits.
    assert "hits" not in spark.read.parquet(f"{tmp_path}/store/arrived/*").columns
