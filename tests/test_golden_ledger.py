"""A hand-built ledger with a bad date, a bad amount, a refund, a missing customer, an
empty month, scores of exactly 70 and 80 and a product that shares no customers. The
expected values are worked out by hand from the rules."""

import warnings

import pytest
from pyspark.sql import functions as F

from salescope.operators import cross_sell as X
from salescope.operators import forecast as FC
from salescope.operators import projections as P
from salescope.operators import retention as R
from salescope.operators.ledger import clean_ledger
from salescope.sources.roles import bind_roles

ROWS = [
    ("2025-01-05", "A", "Pen", "100"),
    ("2025-01-21", "A", "Ink", "200"),
    ("2025-01-10", "B", "Pen", "50"),
    ("2025-02-10", "B", "Ink", "abc"),
    ("2025-02-20", "C", "Pen", "400"),
    ("2025-04-01", "D", "Pen", "80"),
    ("2025-04-02", "D", "Pad", "-30"),
    ("2025-04-29", "E", "Mug", "300"),
    ("2025-04-30", "", "Pen", "1000"),
    ("not-a-date", "F", "Pen", "999"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    raw = spark.createDataFrame(ROWS, "Order_Date string, Customer string, Product string, Amount string")
    return clean_ledger(raw, bind_roles(raw.columns))


def test_cleaning_keeps_nine_rows(ledger):
    assert ledger.count() == 9
    assert ledger.where(F.col("customer").isNull()).count() == 1


def test_snapshot(ledger):
    assert str(R.snapshot_date(ledger).first()[0]) == "2025-05-01 00:00:00"


def test_profile(ledger):
    got = {r["customer"]: r for r in R.customer_rfm(ledger).collect()}
    expected = {
        "A": (100, 2, 300.0, 150.0, 100.0),
        "B": (80, 2, 50.0, 25.0, 80.0),
        "C": (70, 1, 400.0, 400.0, 70.0),
        "D": (29, 2, 50.0, 25.0, 28.999999999999996),
        "E": (2, 1, 300.0, 300.0, 2.0),
    }
    assert set(got) == set(expected)
    for c, (rec, freq, ltv, mean, score) in expected.items():
        r = got[c]
        assert (r.recency_days, r.frequency_count, r.total_ltv, r.avg_order_value, r.churn_risk_score) == (rec, freq, ltv, mean, score)


def test_lists_and_totals(ledger):
    profile = R.customer_profile(ledger)
    assert tuple(R.portfolio_kpis(profile).first()) == (5, 1100.0)
    assert tuple(R.revenue_at_risk(profile).first()) == (2, 350.0)
    assert [r.customer for r in R.priority_call_list(profile).orderBy("rank").collect()] == ["C", "A", "E", "B", "D"]
    assert [r.customer for r in R.recovery_list(profile).orderBy("rank").collect()] == ["A", "B"]
    assert {r.customer for r in R.at_risk(profile).collect()} == {"A", "B"}


def test_outreach(ledger):
    rows = {r.customer: r for r in R.outreach_messages(ledger).collect()}
    assert rows["A"].message == "Hi A, it's been a while! We wanted to restock your Ink. Can we help?"
    assert rows["B"].message == "Hi B, it's been a while! We wanted to check on your Ink. Can we help?"
    assert rows["D"].last_item == "Pad" and rows["E"].last_item == "Mug"


def test_display_text(ledger):
    rows = {r.customer: r for r in R.report_display_text(R.customer_rfm(ledger)).collect()}
    assert (rows["D"].ltv_inr, rows["D"].risk_pct, rows["D"].recency_short, rows["D"].recency_long) == ("INR 50", "28%", "29d", "29 days")
    assert rows["A"].ltv_rupee == "₹300"


def test_cross_sell(ledger):
    rows = [tuple(r) for r in X.CrossSell(ledger).opportunities().orderBy("rank").collect()]
    assert rows == [(1, "Pen", "Ink", 2, "C, D"), (2, "Mug", "Ink", 1, "E")]


def test_projections(ledger):
    monthly = [(str(r.month_end), r.revenue) for r in P.monthly_revenue(ledger).orderBy("month_end").collect()]
    assert monthly == [("2025-01-31", 350.0), ("2025-02-28", 400.0), ("2025-03-31", 0.0), ("2025-04-30", 1350.0)]
    seasonal = {r.month_num: (r.month_name, r.avg_amount) for r in P.seasonality(ledger).collect()}
    assert seasonal[4] == ("April", 337.5) and seasonal[2] == ("February", 200.0) and 3 not in seasonal
    assert tuple(P.peak_and_lean_month(P.seasonality(ledger)).first()) == (4, "April", 1, "January")
    fc = FC.revenue_forecast(P.monthly_revenue(ledger)).first()
    assert (fc.n_months, str(fc.forecast_month), fc.forecast) == (4, "2025-05-31", 525.0)


def test_missing_role_is_named(spark):
    raw = spark.createDataFrame([("2025-01-01", "A", 3)], "Date string, Customer string, Quantity int")
    with pytest.raises(ValueError, match="amount"):
        bind_roles(raw.columns)


def test_empty_ledger_keeps_schemas(spark):
    raw = spark.createDataFrame([("TBD", "A", "Pen", "1")], "Order_Date string, Customer string, Product string, Amount string")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        ledger = clean_ledger(raw, bind_roles(raw.columns))
    profile = R.customer_profile(ledger)
    assert tuple(R.portfolio_kpis(profile).first()) == (0, 0.0)
    assert R.snapshot_date(ledger).count() == 0
    assert P.peak_and_lean_month(P.seasonality(ledger)).count() == 0
    assert X.CrossSell(ledger).opportunities().count() == 0
