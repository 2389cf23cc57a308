"""Physical plans: scans read only the columns a query needs, Python runs only in the
forecast, a product's sample targets are limited before the shuffle, and uncapped
rankings do not sort every row in one task."""

import warnings

import pytest

from compare import data_dir
from salescope.plans import cross_sell, projections, retention, uploads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def build(fn, spark):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        return fn(spark, data_dir("sf0.001"))


def _scans(text):
    """Column names each scan of the uploads table reads."""
    out = []
    for line in text.splitlines():
        if "FileScan parquet" in line and "invoice_uploads" in line:
            fields = line.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
            out.append({f.split(":")[0] for f in fields.split(",")})
    return out


def test_scans_are_pruned(spark):
    from salescope.operators import retention as R
    from salescope.plans.ledgers import invoice_ledger

    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        lazy = R.customer_rfm(invoice_ledger(spark, data_dir("sf0.001")), store=False)
    scans = _scans(plan(lazy))
    assert scans and all(s <= {"Customer_ID", "Invoice_Date", "Unit_Price"} for s in scans)
    scans = _scans(plan(build(projections.monthly_revenue, spark)))
    assert scans and all(s <= {"Invoice_Date", "Unit_Price"} for s in scans)


@pytest.mark.parametrize("fn", [retention.customer_rfm, retention.recovery_list, cross_sell.cross_sell_opportunities,
                                projections.monthly_revenue, uploads.monthly_at_risk_history, uploads.upload_quality_counts])
def test_no_python_outside_forecast(spark, fn):
    text = plan(build(fn, spark))
    assert not any(node in text for node in PYTHON_NODES)


def test_forecast_in_place_with_arrow_batches(spark):
    """Series are fitted in Arrow batches where they were packed: one scan, no join back to them."""
    text = plan(build(projections.revenue_forecast_by_customer, spark)).split("== Initial Plan ==")[0]
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text
    assert "Join" not in text and len(_scans(text)) == 1


def test_sample_limited_before_shuffle(spark):
    text = plan(build(cross_sell.cross_sell_opportunities, spark))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_recovery_ranking_is_partitioned(spark):
    text = plan(build(retention.recovery_list, spark))
    numbering = [line for line in text.splitlines() if "row_number()" in line]
    assert numbering and all("windowspecdefinition(_part" in line for line in numbering)
