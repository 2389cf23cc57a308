"""Lenient parsing of dirty cells, header role binding and display strings."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.functions.display import whole_with_separators
from salescope.functions.parsing import amount_or_zero, parse_invoice_date, parse_till_time
from salescope.sources.roles import MissingRoleError, bind_roles, match_roles


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# The cells below are made up for the tests, dirty on purpose.


def test_invoice_dates(spark):
    got = _one(spark, ["2025-01-05", "1/18/2024", "2025-01-05 10:11:12", "12/1/2024 9:05", "2025-02-30",
                       "13/45/2024", "00/00/0000", "TBD", "NA", "", None, "2025-1-5"], parse_invoice_date)
    assert got[:4] == [dt.datetime(2025, 1, 5), dt.datetime(2024, 1, 18), dt.datetime(2025, 1, 5, 10, 11, 12), dt.datetime(2024, 12, 1, 9, 5)]
    assert got[4:] == [None] * 8


def test_till_times_keep_wall_clock(spark):
    got = _one(spark, ["2024-05-29T14:42:05+05:30", "2024-05-29T14:42:05Z", "2024-05-29T14:42:05-04:00",
                       "2024-05-29 14:42:05", "3/28/2024 18:57", "31/31/2024 25:00", "pending", "0", "--"], parse_till_time)
    assert got[:3] == [dt.datetime(2024, 5, 29, 14, 42, 5)] * 3
    assert got[3:5] == [dt.datetime(2024, 5, 29, 14, 42, 5), dt.datetime(2024, 3, 28, 18, 57)]
    assert got[5:] == [None] * 4


def test_amounts(spark):
    got = _one(spark, ["105.43", " 105.43 ", "1.054e+02", "$5", "1,200", "", "abc", "#VALUE!", "-", None, "-30", "1.2345675"],
               lambda c: amount_or_zero(c))
    assert got == [Decimal("105.430000"), Decimal("105.430000"), Decimal("105.400000")] + [Decimal("0E-6")] * 7 + [
        Decimal("-30.000000"), Decimal("1.234568")]


@pytest.mark.parametrize("header,expected", [
    ("InvoiceNo,Description,InvoiceDate,UnitPrice,CustomerID", ("InvoiceDate", "CustomerID", "UnitPrice", "Description")),
    ("Timestamp,Name,Value", ("Timestamp", "Name", "Value", None)),
    ("Product Name,Customer,Date,Total", ("Date", "Product Name", "Total", "Product Name")),
    ("Date,Customer,Price,Total", ("Date", "Customer", "Price", None)),
])
def test_roles(header, expected):
    found = match_roles(header.split(","))
    assert (found["date"], found["customer"], found["amount"], found["product"]) == expected


def test_roles_are_case_sensitive():
    with pytest.raises(MissingRoleError):
        bind_roles(["date", "customer", "amount"])
    with pytest.raises(MissingRoleError, match="amount"):
        bind_roles(["Date", "Customer", "Quantity"])
    assert bind_roles(["Date", "Customer", "Quantity"], amount="Quantity").amount == "Quantity"


def test_money_text(spark):
    got = _one(spark, [1234.5, 1235.5, -1234567.4, 0.4, 2.5], whole_with_separators, "double")
    assert got == ["1,234", "1,236", "-1,234,567", "0", "2"]
