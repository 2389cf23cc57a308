"""Queries without a SQL restatement: forecasts against a direct fit of the real monthly
series, the crosstab against SQL counts, and the composite jobs against their parts."""

import warnings

import pytest

from compare import data_dir, duckdb_rows
from test_forecast import direct
from salescope.plans import cross_sell, pos, projections, reports
from salescope.plans.sql_parts import CLEAN_INVOICE_LEDGER_SQL


def run(fn, spark, folder):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        return fn(spark, folder)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("series,forecast,key", [
    (projections.monthly_revenue, projections.revenue_forecast, None),
    (projections.monthly_revenue_by_category, projections.revenue_forecast_by_category, "category"),
    (pos.store_monthly_revenue, pos.revenue_forecast_by_store, "Store"),
])
def test_forecasts_match_direct_fit(spark, scale, series, forecast, key):
    folder = data_dir(scale)
    rows = run(series, spark, folder).collect()
    by_key = {}
    for r in sorted(rows, key=lambda r: r.month_end):
        by_key.setdefault(r[key] if key else None, []).append(r.revenue)
    got = {(r[key] if key else None): r for r in run(forecast, spark, folder).collect()}
    assert set(got) == set(by_key)
    for k, ys in by_key.items():
        assert got[k].n_months == len(ys)
        if len(ys) < 3:
            assert got[k].forecast is None
        else:
            assert got[k].forecast == pytest.approx(direct(ys), rel=1e-9, abs=1e-6)


def test_crosstab_counts(spark):
    folder = data_dir("sf0.001")
    wide = run(cross_sell.purchase_crosstab, spark, folder)
    products = wide.columns[1:]
    got = {(r.customer, p): r[p] for r in wide.collect() for p in products if r[p]}
    _, rows = duckdb_rows(f"""WITH l AS ({CLEAN_INVOICE_LEDGER_SQL}),
        top AS (SELECT product FROM l WHERE product IS NOT NULL GROUP BY product ORDER BY count(*) DESC, product LIMIT 50)
        SELECT customer, product, count(*) FROM l WHERE customer IS NOT NULL AND product IN (SELECT product FROM top) GROUP BY ALL""", folder)
    assert got == {(c, p): n for c, p, n in rows}
    _, top = duckdb_rows(f"""SELECT product FROM ({CLEAN_INVOICE_LEDGER_SQL}) WHERE product IS NOT NULL
        GROUP BY product ORDER BY count(*) DESC, product LIMIT 50""", folder)
    assert products == [p for (p,) in top]


def test_projections_job_equals_parts(spark):
    folder = data_dir("sf0.001")
    sections = run(reports.projections_job, spark, folder).collect()
    monthly = {(r.month_end, r.revenue) for r in run(projections.monthly_revenue, spark, folder).collect()}
    assert {(r.month_end, r.revenue) for r in sections if r.section == "monthly"} == monthly
    seasonal = {tuple(r) for r in run(projections.seasonality, spark, folder).collect()}
    assert {(r.month_num, r.month_name, r.avg_amount) for r in sections if r.section == "seasonal"} == seasonal
    peak = run(projections.peak_and_lean_month, spark, folder).first()
    extremes = {r.label: (r.month_num, r.month_name) for r in sections if r.section == "extremes"}
    assert extremes == {"peak": (peak.peak_month_num, peak.peak_month), "lean": (peak.lean_month_num, peak.lean_month)}
    fc = run(projections.revenue_forecast, spark, folder).first()
    [f] = [r for r in sections if r.section == "forecast"]
    assert (f.n_months, f.forecast_month) == (fc.n_months, fc.forecast_month) and f.forecast == pytest.approx(fc.forecast)


def test_growth_summary_equals_parts(spark):
    from salescope.plans import retention

    folder = data_dir("sf0.001")
    g = run(reports.growth_summary, spark, folder).first()
    assert g.snapshot_ts == run(retention.snapshot_date, spark, folder).first().snapshot_ts
    assert (g.customer_count, g.total_revenue) == tuple(run(retention.portfolio_kpis, spark, folder).first())
    assert (g.high_risk_count, g.revenue_at_risk) == tuple(run(retention.revenue_at_risk, spark, folder).first())
    assert g.opportunity_rows == run(cross_sell.cross_sell_opportunities, spark, folder).count()
    fc = run(projections.revenue_forecast, spark, folder).first()
    assert g.forecast_month == fc.forecast_month and g.forecast == pytest.approx(fc.forecast)
    peak = run(projections.peak_and_lean_month, spark, folder).first()
    assert (g.peak_month, g.lean_month) == (peak.peak_month, peak.lean_month)
