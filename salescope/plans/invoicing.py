"""Invoicing queries: catalog lookup, pricing, rejects, invoice export and price audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import invoicing as I
from salescope.plans.sql_parts import read_amount_sql
from salescope.sources.csv_files import write_sorted_csv
from salescope.sources.storage import job_folder
from salescope.sources.tables import read_table


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and list price for every order line."""
    lines = read_table(spark, data_dir, "order_lines")
    return I.catalog_lookup(lines, read_table(spark, data_dir, "sku_catalog")).select(
        "Order_ID", "Line_No", "SKU_ID", "Quantity", "Product_Category", "List_Price"
    )


def price_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price and line total of each distinct order line."""
    priced = I.price_order_lines(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "sku_catalog"))
    return priced.select("Order_ID", "Line_No", "Quantity", "List_Price", "unit_price", "line_total")


def order_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that cannot be invoiced and why."""
    priced = I.priced_with_reasons(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "sku_catalog"))
    return I.order_line_rejects(priced)


def run_invoice_export(spark: SparkSession, lines: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Price order lines, write rejects (Parquet) and invoice lines (CSV with a header, no
    index column, in ascending Invoice_Date order) under ``out_dir``, replacing earlier
    output. Returns the invoice lines as written (text exactly as given; a CSV reader
    would turn an empty Customer_ID into null)."""
    priced = I.priced_with_reasons(lines, catalog)
    priced.write.mode("overwrite").parquet(f"{out_dir}/priced")
    priced = spark.read.parquet(f"{out_dir}/priced")
    I.order_line_rejects(priced).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    invoices = I.invoice_lines(priced)
    write_sorted_csv(invoices, f"{out_dir}/invoices", [F.col("Invoice_Date"), F.col("Invoice_ID"), F.col("SKU_ID")])
    return invoices


def invoice_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines to priced invoice lines written as a date-ordered CSV."""
    out = job_folder(spark, "invoice_export", data_dir)
    return run_invoice_export(spark, read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "sku_catalog"), out)


def invoice_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded lines priced off the catalog and volume rule."""
    return I.invoice_price_audit(read_table(spark, data_dir, "invoice_uploads"), read_table(spark, data_dir, "sku_catalog"))


CATALOG_LOOKUP_SQL = """SELECT o.Order_ID, o.Line_No, o.SKU_ID, o.Quantity, c.Product_Category, c.List_Price
FROM order_lines o LEFT JOIN sku_catalog c ON c.SKU_ID = o.SKU_ID"""

_PRICED = """WITH d AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT d.*, c.Product_Category, c.List_Price, c.SKU_ID IS NOT NULL AS known,
  (CASE WHEN d.Quantity > 50 THEN c.List_Price * 0.9 WHEN d.Quantity IS NOT NULL THEN c.List_Price END)::DECIMAL(15,3) AS unit_price
  FROM d LEFT JOIN sku_catalog c ON c.SKU_ID = d.SKU_ID),
q AS (SELECT *, round(Quantity * unit_price, 2)::DECIMAL(18,2) AS line_total,
  CASE WHEN Order_Date IS NULL THEN 'missing_date' WHEN SKU_ID IS NULL OR NOT known THEN 'unknown_sku'
       WHEN List_Price IS NULL THEN 'missing_price' WHEN Quantity IS NULL OR Quantity < 1 THEN 'bad_quantity' END AS reason
  FROM p)"""

PRICE_ORDER_LINES_SQL = _PRICED + "\nSELECT Order_ID, Line_No, Quantity, List_Price, unit_price, line_total FROM q"

ORDER_LINE_REJECTS_SQL = _PRICED + "\nSELECT Order_ID, Line_No, SKU_ID, Quantity, reason FROM q WHERE reason IS NOT NULL"

INVOICE_EXPORT_JOB_SQL = _PRICED + """
SELECT 'INV-' || lpad(year(Order_Date)::VARCHAR, 4, '0') || '-' || CASE WHEN Order_ID >= 100000 THEN Order_ID::VARCHAR ELSE lpad(Order_ID::VARCHAR, 5, '0') END AS Invoice_ID,
  Customer_ID, strftime(Order_Date, '%Y-%m-%d') AS Invoice_Date, SKU_ID, Product_Category, Quantity,
  unit_price AS Unit_Price, line_total AS Total_Revenue, 'Net30' AS Payment_Terms FROM q WHERE reason IS NULL"""

INVOICE_PRICE_AUDIT_SQL = f"""SELECT Invoice_ID, SKU_ID, Quantity, Unit_Price, expected_unit_price, Upload_ID FROM (
  SELECT u.Invoice_ID, u.SKU_ID, u.Quantity, u.Unit_Price, u.Upload_ID, {read_amount_sql("u.Unit_Price")} AS r,
    round(CASE WHEN u.Quantity > 50 THEN c.List_Price * 0.9 ELSE c.List_Price END, 2)::DECIMAL(14,2) AS expected_unit_price
  FROM invoice_uploads u JOIN sku_catalog c ON c.SKU_ID = u.SKU_ID
  WHERE c.List_Price IS NOT NULL AND u.Quantity IS NOT NULL) WHERE r IS NOT NULL AND r <> expected_unit_price"""
