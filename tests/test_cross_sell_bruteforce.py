"""Cross-sell against a direct restatement in plain Python on random small ledgers that
include rows without customer or product, repeated rows and products nobody shares."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from salescope.operators import cross_sell as X

SCHEMA = "ts timestamp_ntz, customer string, product string, amount decimal(28,6)"


def brute(rows, n):
    counts = Counter(p for _, c, p, _ in rows if p is not None)
    top = [p for p, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:n]]
    basket = {(c, p) for _, c, p, _ in rows if c is not None and p in top}
    by_product = defaultdict(set)
    for c, p in basket:
        by_product[p].add(c)
    products = sorted(by_product)
    cooc = {(a, b): len(by_product[a] & by_product[b]) for a in products for b in products}
    out = []
    for a in products:
        others = [b for b in products if b != a]
        if not others:
            continue
        partner = min(others, key=lambda b: (-cooc[(a, b)], b))
        targets = sorted(c for c in by_product[a] if c not in by_product[partner])
        if targets:
            out.append((a, partner, len(targets), ", ".join(targets[:3])))
    out.sort(key=lambda r: (-r[2], r[0]))
    return [(i + 1,) + r for i, r in enumerate(out)], cooc


def random_rows(seed, n_rows, n_customers, n_products):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n_rows):
        c = rnd.choice([None] + [f"c{i:02d}" for i in range(n_customers)])
        p = rnd.choice([None] + [f"p{i:02d}" for i in range(n_products)])
        rows.append((datetime(2025, 1, 1 + rnd.randrange(28)), c, p, None))
    rows += rows[: n_rows // 10]
    return rows


@pytest.mark.parametrize("seed,n_rows,n_customers,n_products,top_n", [
    (1, 200, 30, 8, 50), (2, 400, 60, 70, 50), (3, 50, 5, 3, 2), (4, 300, 40, 130, 100), (5, 10, 2, 1, 50),
])
def test_matches_bruteforce(spark, seed, n_rows, n_customers, n_products, top_n):
    rows = random_rows(seed, n_rows, n_customers, n_products)
    ledger = spark.createDataFrame(rows, SCHEMA)
    job = X.CrossSell(ledger, n=top_n)
    expected, cooc = brute(rows, top_n)
    got = [tuple(r) for r in job.opportunities().orderBy("rank").collect()]
    assert got == expected
    got_cooc = {(r.product_a, r.product_b): r.shared_customers for r in job.cooccurrence().collect()}
    assert got_cooc == cooc


def test_sample_sorts_text(spark):
    rows = [(datetime(2025, 1, 1), c, "a", None) for c in ["100", "10", "9", "2"]] + [(datetime(2025, 1, 1), "x", "b", None)]
    got = X.CrossSell(spark.createDataFrame(rows, SCHEMA)).opportunities().collect()
    assert got[0].customer_bought == "a" and got[0].target_customers == "10, 100, 2"
