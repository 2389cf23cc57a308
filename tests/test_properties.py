"""Properties that hold for any ledger: results do not depend on row order or
partitioning, the stalest customer scores 100, pair counts are symmetric and bounded by
the buyer counts, missed buyers equal buyers minus shared, and months sum to the ledger."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.operators import cross_sell as X
from salescope.operators import projections as P
from salescope.operators import retention as R

SCHEMA = "ts timestamp_ntz, customer string, product string, amount decimal(28,6)"

rows = st.lists(
    st.tuples(
        st.integers(0, 900).map(lambda h: datetime(2024, 1, 1) + timedelta(hours=h * 7)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "B", "c ", "d", "e"])),
        st.one_of(st.none(), st.sampled_from(["p1", "p2", "p3", "P1", "p4"])),
        st.integers(-500, 5000).map(lambda c: Decimal(c) / 100),
    ),
    min_size=1, max_size=40,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, data, parts=None):
    df = spark.createDataFrame(data, SCHEMA)
    return df.repartition(parts) if parts else df


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@SETTINGS
@given(rows)
def test_order_and_partitioning_do_not_matter(spark, data):
    a = R.customer_rfm(_frame(spark, data), store=False)
    b = R.customer_rfm(_frame(spark, list(reversed(data)), 5), store=False)
    assert _rows(a) == _rows(b)
    scores = [r.churn_risk_score for r in a.collect()]
    if scores:
        assert max(scores) == 100.0 and min(scores) > 0


@SETTINGS
@given(rows)
def test_pairs_and_invariants(spark, data):
    job = X.CrossSell(_frame(spark, data, 3), store=False)
    cooc = {(r.product_a, r.product_b): r.shared_customers for r in job.cooccurrence().collect()}
    for (a, b), n in cooc.items():
        assert cooc[(b, a)] == n and n <= min(cooc[(a, a)], cooc[(b, b)])
    for r in job.partners().collect():
        assert r.buyers == cooc[(r.product, r.product)] and r.shared_customers == cooc[(r.product, r.partner)]
    targets = {}
    for r in job.targets().collect():
        targets[r.product] = targets.get(r.product, 0) + 1
    for r in job.opportunities().collect():
        assert r.missed_opportunities == targets[r.customer_bought]


@SETTINGS
@given(rows)
def test_months_sum_to_ledger(spark, data):
    ledger = _frame(spark, data, 2)
    months = P.monthly_revenue(ledger).agg(F.sum("revenue")).first()[0]
    assert abs(months - float(sum(r[3] for r in data))) < 1e-6
