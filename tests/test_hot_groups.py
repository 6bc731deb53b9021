"""Purchase history and basket features with hot groups cut into ranges,
against the single-window results on inputs the tests build."""

import datetime as dt

from shopsignal.operators import baskets as B
from shopsignal.operators import history as H
from shopsignal.operators import ranking as R

SCHEMA = "customer_id string, order_no string, order_date date, promo int, device int, has_return int, n_lines long"


def _purchases(spark):
    day = dt.date(2017, 3, 1)
    rows = []
    # One customer holds most purchases: repeated dates, NULL promo and device,
    # one order number under two promos.
    for i in range(230):
        rows.append(
            (
                "hot",
                f"N{i % 97:03d}",
                day + dt.timedelta(days=i // 7),
                None if i % 5 == 0 else i % 3,
                None if i % 11 == 0 else 1,
                int(i % 4 == 0),
                1 + i % 2,
            )
        )
    rows.append(("hot", "N001", day, 9, 1, 1, 1))
    # A second hot customer whose purchases all fall on one day.
    for i in range(40):
        rows.append(("busy", f"B{i:02d}", day, None, i % 2, int(i % 3 == 0), 1))
    # Small customers stay on the plain window.
    for c in range(6):
        for i in range(c % 4):
            rows.append((f"c{c}", f"S{c}{i}", day + dt.timedelta(days=3 * i), 0, 0, int(i == 1), 1))
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _rows(df):
    cols = (*H.PURCHASE_KEY, "order_seq", "n_orders", "prior_returns", "previous_date", "days_since_last",
            "first_date", "days_since_first", "has_prior_return")
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_split_matches_single_window(spark):
    p = _purchases(spark)
    hot, limit = R.hot_groups(p, "customer_id", floor=5)
    assert {k for k, _ in hot} == {"hot", "busy"}
    bounds = R.hot_ranges(p, "customer_id", H.ORDER_COLS, hot, limit)
    assert max(len(r["_bounds"]) for r in bounds.collect()) > 3
    split = H.add_sequence(p, hot_floor=5)
    plain = H._with_gaps(H._sequence_small(p))
    assert _rows(split) == _rows(plain)


def test_split_sequence_is_a_permutation_per_customer(spark):
    got = H.add_sequence(_purchases(spark), hot_floor=5).collect()
    by_customer = {}
    for r in got:
        by_customer.setdefault(r["customer_id"], []).append(r["order_seq"])
        assert r["n_orders"] == sum(1 for x in got if x["customer_id"] == r["customer_id"])
    for seqs in by_customer.values():
        assert sorted(seqs) == list(range(1, len(seqs) + 1))


def test_no_hot_groups_below_floor(spark):
    hot, limit = R.hot_groups(_purchases(spark), "customer_id")
    assert hot == [] and limit == R.HOT_FLOOR


LINES = "ID_RigheOrdini long, order_no string, product_code string"


def _lines(spark):
    rows = []
    # A bulk order of 300 lines with repeated and NULL products.
    for i in range(300):
        rows.append((10_000 - 7 * i, "BULK", None if i % 13 == 0 else f"P{i % 40:02d}"))
    # Lines without an order number are orders of their own.
    rows += [(1, None, "P01"), (2, None, "P01"), (3, "  ", None)]
    # Small orders, one with a repeated product.
    rows += [(20, "A", "P01"), (21, "A", "P01"), (22, "A", "P02"), (30, "B", None)]
    return spark.createDataFrame(rows, LINES).repartition(4)


def test_basket_split_matches_single_window(spark):
    cols = ("ID_RigheOrdini", "order_no", "line_no", "basket_size", "has_repeat_product")
    lines = _lines(spark)
    split = B.add_basket_features(lines, hot_floor=10).select(*cols).collect()
    plain = B._features_small(lines.withColumn("_order", B._order_key("order_no")), "product_code")
    plain = plain.select(*cols).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, plain))
    bulk = sorted((r["ID_RigheOrdini"], r["line_no"]) for r in split if r["order_no"] == "BULK")
    assert [n for _, n in bulk] == list(range(1, 301))
