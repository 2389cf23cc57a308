"""From any sales CSV to the retention, cross-sell and projection tables."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from salescope.plans.jobs import analyze_csv
from salescope.sources.csv_files import read_sales_csv

# Made-up sales with day-first dates, an impossible date and an unreadable amount.
DAY_FIRST = """Paid,Customer,Sold on,Product
10.50,007,25-12-2024,pen
4.00,007,26-12-2024,ink
x,Ann,3-1-2025,pen
9.00,Ann,31-02-2025,ink
"""


def _file(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write(text)
    return path


def test_day_first_file_gives_all_three_analyses(spark, scratch):
    path = _file(scratch, "sales.csv", DAY_FIRST)
    found = analyze_csv(spark, path, f"{scratch}/out", date_formats=["d-M-yyyy"], date="Sold on", amount="Paid")
    ledger = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/ledger").collect()}
    assert ledger == {
        (datetime(2024, 12, 25), "007", "pen", Decimal("10.5")), (datetime(2024, 12, 26), "007", "ink", Decimal(4)),
        (datetime(2025, 1, 3), "Ann", "pen", Decimal(0)),
    }
    summary = found["retention"].filter("section = 'summary'").first()
    assert (summary.customer_count, summary.total_revenue) == (2, 14.5)
    assert [(r.customer_bought, r.likely_needs, r.target_customers) for r in found["cross_sell"].filter("missed_opportunities > 0").collect()] == [("pen", "ink", "Ann")]
    assert found["projections"].count() > 0


def test_file_without_products(spark, scratch):
    path = _file(scratch, "plain.csv", "Order Date,Customer,Total\n2025-01-05,Ann,3\n1/6/2025,Bob,4\n")
    with pytest.warns(UserWarning, match="no product column"):
        found = analyze_csv(spark, path, f"{scratch}/out")
    assert found["cross_sell"].count() == 0
    assert found["retention"].filter("section = 'summary'").first().total_revenue == 7


def test_declared_columns_are_found_by_name(spark, scratch):
    path = _file(scratch, "moved.csv", "extra,b,a\nz,2025-01-05,1\n")
    assert [tuple(r) for r in read_sales_csv(spark, path, "a int, b string").collect()] == [(1, "2025-01-05")]
    with pytest.raises(ValueError, match="no column c"):
        read_sales_csv(spark, path, "a int, c string")
