"""CSV round trips, order-line pricing, upload merging and report-job reruns."""

import os
import warnings
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from salescope.operators import invoicing as I
from salescope.operators import uploads as U
from salescope.plans import jobs as J
from salescope.plans.csv_export import EXPORT_SCHEMA, export_ledger_csv
from salescope.plans.ledgers import invoice_ledger_from
from salescope.sources.csv_files import read_csv_in_file_order, read_sales_csv
from salescope.sources.schemas import INVOICE_LINE_COLUMNS, INVOICE_UPLOADS


def _upload(invoice, customer, day, sku, qty, price, terms="Net30", upload=1, at=datetime(2025, 1, 1)):
    return (invoice, customer, day, sku, "Tools", qty, price, None, terms, upload, at)


# Made-up upload lines for the tests, with awkward text on purpose.
ODD_LINES = [
    _upload("INV-2025-00001", "CUST-1", "2025-01-05", "PROD-A", 2, " 105.43 ", 'Net30, "rush"\nsecond line'),
    _upload("INV-2025-00002", "NA", "1/18/2025", "PROD-B", 1, "$5"),
    _upload("INV-2025-00003", "", "TBD", None, None, "1.054e+02"),
    _upload("INV-2025-00004", "cust-1 ", "2025-02-30", "PROD-A", 60, "abc"),
]


def test_csv_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame(ODD_LINES, INVOICE_UPLOADS)
    path = os.path.join(scratch, "uploads_csv")
    df.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                     timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)
    back = {r.Invoice_ID: r for r in read_sales_csv(spark, path, INVOICE_UPLOADS).collect()}
    assert len(back) == 4
    assert back["INV-2025-00001"].Payment_Terms == 'Net30, "rush"\nsecond line'
    assert back["INV-2025-00001"].Unit_Price == " 105.43 "
    assert back["INV-2025-00002"].Customer_ID is None
    assert back["INV-2025-00003"].Customer_ID is None and back["INV-2025-00003"].Quantity is None
    assert back["INV-2025-00004"].Customer_ID == "cust-1 "


def test_export_is_date_ordered(spark, scratch):
    rows = [(datetime(2025, 1, d % 28 + 1, d % 24), f"c{d % 7}", f"p{d % 5}", Decimal(d), f"INV-{d}") for d in range(500)]
    ledger = spark.createDataFrame(rows, "ts timestamp_ntz, customer string, product string, amount decimal(28,6), Invoice_ID string")
    path = os.path.join(scratch, "ledger_csv")
    export_ledger_csv(ledger.repartition(7), path)
    back = read_csv_in_file_order(spark, path, EXPORT_SCHEMA).orderBy("row_position").collect()
    assert [r.row_position for r in back] == list(range(500))
    stamps = [r.ts for r in back]
    assert stamps == sorted(stamps)
    parts = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    assert all(open(os.path.join(path, f)).readline().startswith("ts,customer") for f in parts)


def test_pricing_rules(spark):
    # Made-up order lines and catalog rows for the test.
    lines = spark.createDataFrame([
        (1, 1, "C", date(2025, 1, 2), "X10", 50), (1, 2, "C", date(2025, 1, 2), "X10", 51),
        (1, 2, "C", date(2025, 1, 2), "X10", 51), (2, 1, "D", None, "X10", 5),
        (3, 1, "D", date(2025, 3, 1), "OLD", 5), (4, 1, "D", date(2025, 3, 1), "NOPRICE", 5),
        (5, 1, "D", date(2025, 3, 1), "A55", 0), (123456, 1, "E", date(2024, 12, 31), "A55", 3),
    ], "Order_ID bigint, Line_No int, Customer_ID string, Order_Date date, SKU_ID string, Quantity int")
    catalog = spark.createDataFrame([("X10", "n", "Electronics", Decimal("120.00")), ("A55", "m", "Office", Decimal("15.00")),
                                     ("NOPRICE", "z", None, None)], "SKU_ID string, Product_Name string, Product_Category string, List_Price decimal(12,2)")
    priced = {(r.Order_ID, r.Line_No): r for r in I.priced_with_reasons(lines, catalog).collect()}
    assert len(priced) == 7
    assert priced[(1, 1)].line_total == Decimal("6000.00") and priced[(1, 2)].line_total == Decimal("5508.00")
    assert priced[(1, 2)].unit_price == Decimal("108.000")
    assert {k: r.reason for k, r in priced.items() if r.reason} == {
        (2, 1): "missing_date", (3, 1): "unknown_sku", (4, 1): "missing_price", (5, 1): "bad_quantity"}
    invoices = {r.Invoice_ID for r in I.invoice_lines(spark.createDataFrame(list(priced.values()))).collect()}
    assert invoices == {"INV-2025-00001", "INV-2024-123456"}


def test_merge_is_idempotent(spark, scratch):
    rows = ODD_LINES + [ODD_LINES[0][:9] + (2, datetime(2025, 2, 1)), ODD_LINES[1]]
    uploads = spark.createDataFrame(rows, INVOICE_UPLOADS)
    path = os.path.join(scratch, "merged")
    U.merge_uploads(spark, uploads.where("Upload_ID = 1"), path, "1")
    U.merge_uploads(spark, uploads, path, "2")
    U.merge_uploads(spark, uploads, path, "2")
    U.merge_uploads(spark, uploads, path, "3")
    merged = U.read_merged_ledger(spark, path).collect()
    assert len(merged) == 4 and {r.Upload_ID for r in merged} == {1}


def test_merge_stores_nothing_aside(spark, scratch, monkeypatch):
    """A merge into a filled ledger writes only the ledger: no copy of the upload on the way."""
    uploads = spark.createDataFrame(ODD_LINES, INVOICE_UPLOADS)
    path = os.path.join(scratch, "merged")
    U.merge_uploads(spark, uploads, path)
    written = []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, to, *a, _write=DataFrameWriter.parquet, **k: (written.append(to), _write(self, to, *a, **k)))
    U.merge_uploads(spark, uploads.withColumn("Quantity", F.lit(77).cast("long")), path)
    assert U.read_merged_ledger(spark, path).count() == 2 * uploads.select(*INVOICE_LINE_COLUMNS).distinct().count()
    assert written == [f"{path}/batch=2"]


def test_merging_again_rewrites_nothing(spark, scratch):
    uploads = spark.createDataFrame(ODD_LINES, INVOICE_UPLOADS)
    path = os.path.join(scratch, "merged")

    def files():
        return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    U.merge_uploads(spark, uploads, path)
    first = files()
    U.merge_uploads(spark, uploads, path)
    assert first and files() == first
    assert U.read_merged_ledger(spark, path).count() == 4


def test_merge_reads_matching_buckets_only(spark, scratch):
    lines = [(f"INV-{i}", *ODD_LINES[0][1:]) for i in range(500)]
    path = os.path.join(scratch, "merged")
    U.merge_uploads(spark, spark.createDataFrame(lines, INVOICE_UPLOADS), path, "1")
    few = spark.createDataFrame(lines[:3], INVOICE_UPLOADS).withColumn("bucket", U.line_bucket())
    found = U.matching_lines(spark, path, few, ["1"])
    scan = next(line for line in found._jdf.queryExecution().toString().splitlines() if "FileScan" in line)
    assert "bucket" in scan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert found.select("bucket").distinct().count() <= 3 and U.new_lines(few, found).count() == 0


def test_rerun_replaces_reports(spark, scratch):
    raw = spark.createDataFrame(ODD_LINES, INVOICE_UPLOADS)
    ledger = J.write_ledger(spark, invoice_ledger_from(raw), scratch)
    first = J.retention_audit(spark, ledger, scratch).collect()
    second = J.retention_audit(spark, ledger, scratch).collect()
    assert sorted(map(str, first)) == sorted(map(str, second))
    summary = [r for r in second if r.section == "summary"][0]
    assert (summary.customer_count, summary.total_revenue) == (1, 105.43)


def test_invoice_csv_feeds_ledger_cleaning(spark, scratch):
    from salescope.operators.ledger import clean_ledger
    from salescope.plans.invoicing import run_invoice_export
    from salescope.sources.roles import bind_roles

    # Made-up order lines and catalog rows for the test.
    lines = spark.createDataFrame([
        (7, 1, "CUST-9", date(2025, 1, 2), "X10", 51), (7, 2, "CUST-9", date(2025, 1, 2), "A55", 2),
        (8, 1, "CUST-8", date(2024, 12, 30), "X10", 1), (9, 1, "CUST-7", None, "X10", 1),
    ], "Order_ID bigint, Line_No int, Customer_ID string, Order_Date date, SKU_ID string, Quantity int")
    catalog = spark.createDataFrame([("X10", "n", "Electronics", Decimal("120.00")), ("A55", "m", "Office", Decimal("15.00"))],
                                    "SKU_ID string, Product_Name string, Product_Category string, List_Price decimal(12,2)")
    run_invoice_export(spark, lines, catalog, scratch)
    raw = read_sales_csv(spark, os.path.join(scratch, "invoices"))
    assert raw.columns == ["Invoice_ID", "Customer_ID", "Invoice_Date", "SKU_ID", "Product_Category", "Quantity",
                           "Unit_Price", "Total_Revenue", "Payment_Terms"]
    dates = [r.Invoice_Date for r in spark.read.option("header", True).csv(os.path.join(scratch, "invoices")).collect()]
    assert [str(d) for d in dates] == sorted(str(d) for d in dates)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        ledger = clean_ledger(raw, bind_roles(raw.columns), keep=("Invoice_ID",))
    got = sorted((r.customer, float(r.amount)) for r in ledger.collect())
    assert got == [("CUST-8", 120.0), ("CUST-9", 15.0), ("CUST-9", 108.0)]
    rejects = spark.read.parquet(os.path.join(scratch, "rejects")).collect()
    assert [(r.Order_ID, r.reason) for r in rejects] == [(9, "missing_date")]
