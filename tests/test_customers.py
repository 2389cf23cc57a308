"""Spellings, cohorts and backtests on small ledgers with results worked out by hand."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.operators import retention as R
from salescope.operators.forecast import boosted_forecast, forecast_backtest
from salescope.operators.spellings import main_spellings, with_main_spellings


def ledger_of(spark, sales):
    rows = [(datetime.fromisoformat(day), customer, "Pen", Decimal(amount)) for day, customer, amount in sales]
    return spark.createDataFrame(rows, "ts timestamp_ntz, customer string, product string, amount decimal(28,6)")


def test_spellings(spark):
    composed, decomposed = "René Roy", "René Roy"
    typed = [composed] * 2 + [decomposed] * 3 + ["RENÉ  ROY", " rené roy "] + ["Rene Roy", "Ann-Lee", "Ann Lee", "b", "B", None]
    ledger = ledger_of(spark, [("2025-01-01", name, 1) for name in typed])
    found = {r.customer: (r.line_count, r.merged_customer) for r in main_spellings(ledger).collect()}
    assert found == {
        composed: (2, decomposed), decomposed: (3, decomposed), "RENÉ  ROY": (1, decomposed), " rené roy ": (1, decomposed),
        "Rene Roy": (1, "Rene Roy"), "Ann-Lee": (1, "Ann-Lee"), "Ann Lee": (1, "Ann Lee"), "b": (1, "B"), "B": (1, "B"),
    }
    merged = with_main_spellings(ledger)
    assert merged.columns == ledger.columns and merged.count() == len(typed)
    assert {r.customer: r["count"] for r in merged.groupBy("customer").count().collect()} == {
        decomposed: 7, "Rene Roy": 1, "Ann-Lee": 1, "Ann Lee": 1, "B": 2, None: 1}


SALES = [
    ("2025-01-10", "A", 10), ("2025-01-20", "A", 5), ("2025-01-15", "B", 7), ("2025-02-03", "B", -2), ("2025-02-28", "C", 4),
    ("2025-04-01", "A", 1), ("2025-04-30", "B", 3), ("2025-04-02", None, 50),
]


def test_cohorts(spark):
    rows = sorted((str(r[0]), str(r[1]), *r[2:]) for r in R.retention_cohorts(ledger_of(spark, SALES)).collect())
    assert rows == [
        ("2025-01-31", "2025-01-31", 0, 2, 2, 1.0, 22.0), ("2025-01-31", "2025-02-28", 1, 2, 1, 0.5, -2.0),
        ("2025-01-31", "2025-04-30", 3, 2, 2, 1.0, 4.0), ("2025-02-28", "2025-02-28", 0, 1, 1, 1.0, 4.0),
    ]


def test_flags_tested_against_later_sales(spark):
    """Days since the last purchase: A 1 and B 6 in January, A 40, B 26 and C 1 in February, A 30, B 1 and C 62
    in April."""
    ledger = ledger_of(spark, SALES)
    rows = sorted((str(r[0]), *r[1:]) for r in R.churn_flag_backtest(ledger).collect())
    assert rows == [("2025-01-31", 1, 1, 1, 1), ("2025-02-28", 1, 1, 2, 1), ("2025-04-30", 1, 0, 2, 0)]
    history = {str(r.month_end): r for r in R.monthly_at_risk_history(ledger).collect()}
    assert all((history[m].high_risk_count, history[m].customer_count) == (flagged, flagged + stable) for m, flagged, _, stable, _ in rows)


def test_month_without_customers(spark):
    ledger = ledger_of(spark, [("2025-01-10", None, 1), ("2025-02-01", "A", 1)])
    assert sorted(tuple(r)[1:] for r in R.churn_flag_backtest(ledger).collect()) == [(0, 0, 0, 0), (1, 0, 0, 0)]


def series(spark, values):
    rows = [(date(2020 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "month date, revenue double").select(F.last_day("month").alias("month_end"), "revenue")


def test_forecasts_of_past_months(spark):
    rng = random.Random(7)
    values = [rng.uniform(0, 100) + (50 if i > 25 else 0) for i in range(47)]
    rows = forecast_backtest(series(spark, values)).orderBy("n_months").collect()
    assert [r.n_months for r in rows] == list(range(3, 47))
    for r in rows:
        assert r.forecast == pytest.approx(boosted_forecast(values[: r.n_months]))
        assert r.revenue == values[r.n_months] and r.error == r.forecast - r.revenue


def test_forecasts_know_nothing_of_their_month(spark):
    values = [10.0, 20.0, 30.0, 40.0, 50.0]
    before = {r.month_end: r.forecast for r in forecast_backtest(series(spark, values)).collect()}
    after = {r.month_end: r.forecast for r in forecast_backtest(series(spark, [*values[:3], 999.0, 50.0])).collect()}
    april, may = date(2020, 4, 30), date(2020, 5, 31)
    assert before == {april: 20.0, may: 25.0} and after[april] == 20.0 and after[may] != 25.0
    assert forecast_backtest(series(spark, values[:3])).count() == 0


def test_negative_totals_keep_their_sign(spark):
    profile = spark.createDataFrame([("A", x, 1, 5.0) for x in (-0.3, -0.5, 0.0, -1234.5, 2.5)], "customer string, total_ltv double, recency_days long, churn_risk_score double")
    assert [r.ltv_plain for r in R.report_display_text(profile).collect()] == ["-0", "-0", "0", "-1,234", "2"]


def test_why_revenue_changed(spark):
    sales = SALES + [("2025-02-10", "D", 5), ("2025-03-10", "D", 5), ("2025-03-11", "C", 6), ("2025-04-11", "C", 2)]
    rows = sorted((str(r[0])[:7], *r[1:]) for r in R.revenue_change_drivers(ledger_of(spark, sales)).collect())
    assert rows == [
        ("2025-01", "new", 2, 22.0),
        ("2025-02", "less", 1, -9.0), ("2025-02", "lost", 1, -15.0), ("2025-02", "new", 2, 9.0),
        ("2025-03", "lost", 1, 2.0), ("2025-03", "more", 1, 2.0), ("2025-03", "same", 1, 0.0),
        ("2025-04", "less", 1, -4.0), ("2025-04", "lost", 1, -5.0), ("2025-04", "no customer", 0, 50.0), ("2025-04", "returned", 2, 4.0),
    ]
