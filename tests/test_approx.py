"""Approximate aggregates stay within their error bounds of the exact values."""

import warnings

import duckdb
import pytest

from compare import data_dir
from salescope.plans import approx
from salescope.plans.sql_parts import invoice_ledger_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def exact(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW invoice_uploads AS SELECT * FROM read_parquet('{folder}/invoice_uploads.parquet')")
    return con.execute(sql.format(ledger=invoice_ledger_sql())).fetchall()


def run(fn, spark, folder):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        return fn(spark, folder).collect()


def test_buyers_within_five_percent(spark, folder):
    truth = {p: (n, b) for p, n, b in exact(folder, "SELECT product, count(*), count(DISTINCT customer) FROM ({ledger}) "
                                                    "WHERE customer IS NOT NULL AND product IS NOT NULL GROUP BY product")}
    got = run(approx.approx_buyers_per_product, spark, folder)
    assert len(got) == len(truth)
    for r in got:
        n, b = truth[r.product]
        assert r.line_count == n and abs(r.buyers_estimate - b) <= 0.05 * b


def test_monthly_customers_within_five_percent(spark, folder):
    truth = dict(exact(folder, "SELECT last_day(ts::DATE), count(DISTINCT customer) FROM ({ledger}) WHERE customer IS NOT NULL GROUP BY 1"))
    got = run(approx.approx_distinct_customers_by_month, spark, folder)
    assert len(got) == len(truth)
    for r in got:
        assert abs(r.customers_estimate - truth[r.month_end]) <= 0.05 * truth[r.month_end]


def test_top_products_bounds(spark, folder):
    counts = dict(exact(folder, "SELECT product, count(*) FROM ({ledger}) WHERE product IS NOT NULL GROUP BY product"))
    total = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    fiftieth = ranked[min(49, len(ranked) - 1)]
    got = {r.product: r.line_count_estimate for r in run(approx.approx_top_products, spark, folder)}
    assert len(got) <= 50
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * total
    for p, n in counts.items():
        if n > fiftieth + 0.002 * total:
            assert p in got


def test_quantiles_within_rank_bounds(spark, folder):
    rows = exact(folder, "SELECT category, list(amount::DOUBLE ORDER BY amount) FROM ({ledger}) WHERE category IS NOT NULL GROUP BY 1")
    sorted_amounts = dict(rows)
    got = run(approx.approx_amount_quantiles_by_category, spark, folder)
    assert len(got) == len(sorted_amounts)
    for r in got:
        values = sorted_amounts[r.category]
        n = len(values)
        assert r.row_count == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
