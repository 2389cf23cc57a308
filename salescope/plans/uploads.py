"""Queries about the uploads themselves: cleaning, quarantine, quality and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators import retention as R
from salescope.operators import uploads as U
from salescope.operators.ledger import quarantine_bad_times
from salescope.plans.ledgers import invoice_ledger, invoice_ledger_from
from salescope.plans.sql_parts import CLEAN_INVOICE_LEDGER_SQL, INVOICE_TS_SQL, invoice_ledger_sql, nm, profile_sql, read_amount_sql
from salescope.sources.roles import role_rows
from salescope.sources.schemas import INVOICE_LINE_COLUMNS, TABLES
from salescope.sources.storage import job_folder
from salescope.sources.tables import read_table, table_path


def clean_invoice_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger of the invoice upload."""
    return invoice_ledger(spark, data_dir)


def quarantine_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines dropped by cleaning for a missing or unreadable date, written to
    their own table (replacing an earlier one) and read back."""
    raw = read_table(spark, data_dir, "invoice_uploads")
    bad = quarantine_bad_times(raw, "Invoice_Date", ["Invoice_ID", "Customer_ID", "Invoice_Date", "Upload_ID"])
    path = job_folder(spark, "quarantine_bad_dates", data_dir)
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upload_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: lines and counts of each kind of bad cell."""
    return U.upload_quality_counts(read_table(spark, data_dir, "invoice_uploads"), read_table(spark, data_dir, "upload_log"))


def ledger_merge_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all uploads into the persistent ledger of distinct lines for this source,
    merge them once more (which inserts nothing) and return the ledger as stored. Running
    the query again merges into the same ledger and changes nothing."""
    uploads = read_table(spark, data_dir, "invoice_uploads")
    path = job_folder(spark, "invoice_lines", data_dir)
    U.merge_uploads(spark, uploads, path)
    U.merge_uploads(spark, uploads, path)
    return U.read_merged_ledger(spark, path)


def customer_rfm_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer profile over distinct lines, re-sent and doubled lines counted once."""
    distinct = U.first_delivery(read_table(spark, data_dir, "invoice_uploads"))
    return R.customer_rfm(invoice_ledger_from(distinct))


def customer_rfm_by_upload_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer profile split by the channel through which the upload came."""
    sources = read_table(spark, data_dir, "upload_log").select("Upload_ID", F.col("Source").alias("source"))
    return R.customer_rfm_within(invoice_ledger(spark, data_dir).join(sources, "Upload_ID", "left"), "source")


def invoice_payment_terms_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of invoices and revenue by payment terms in each month."""
    ledger = invoice_ledger(spark, data_dir, keep=("Invoice_ID", "Payment_Terms"), amount="Total_Revenue")
    return U.payment_terms_mix(ledger)


def monthly_at_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk customers and their revenue as seen at the end of each month."""
    return R.monthly_at_risk_history(invoice_ledger(spark, data_dir))


def detect_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column takes each analysis role in each table's stored header."""
    rows = []
    for name in TABLES:
        rows.extend(role_rows(name, spark.read.parquet(table_path(data_dir, name)).columns))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("role", T.StringType()),
        T.StructField("column_name", T.StringType()), T.StructField("usable", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


# The clean ledger restated in SQL (the same statement the other modules build on).
CLEAN_INVOICE_LEDGER_SQL = CLEAN_INVOICE_LEDGER_SQL

QUARANTINE_BAD_DATES_SQL = f"""SELECT Invoice_ID, Customer_ID, Invoice_Date, Upload_ID,
  CASE WHEN {nm('Invoice_Date')} IS NULL THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM invoice_uploads WHERE ({INVOICE_TS_SQL}) IS NULL"""

UPLOAD_QUALITY_COUNTS_SQL = f"""WITH c AS (SELECT Upload_ID, count(*) AS line_rows,
  count(*) FILTER (WHERE ({INVOICE_TS_SQL}) IS NULL) AS bad_date_rows,
  count(*) FILTER (WHERE {nm('Unit_Price')} IS NOT NULL AND {read_amount_sql('Unit_Price')} IS NULL) AS bad_amount_rows,
  count(*) FILTER (WHERE {nm('Customer_ID')} IS NULL) AS missing_customer_rows,
  count(*) FILTER (WHERE {nm('SKU_ID')} IS NULL) AS missing_product_rows
  FROM invoice_uploads GROUP BY Upload_ID)
SELECT l.Upload_ID, l.Uploaded_At, l.File_Name, COALESCE(line_rows, 0)::BIGINT AS line_rows,
  COALESCE(bad_date_rows, 0)::BIGINT AS bad_date_rows, COALESCE(bad_amount_rows, 0)::BIGINT AS bad_amount_rows,
  COALESCE(missing_customer_rows, 0)::BIGINT AS missing_customer_rows, COALESCE(missing_product_rows, 0)::BIGINT AS missing_product_rows
FROM upload_log l LEFT JOIN c USING (Upload_ID)"""

_LINE = ", ".join(INVOICE_LINE_COLUMNS)

LEDGER_MERGE_NEW_LINES_SQL = f"""SELECT {_LINE}, min(Upload_ID) AS Upload_ID, arg_min(Uploaded_At, Upload_ID) AS Uploaded_At
FROM invoice_uploads GROUP BY ALL"""

CUSTOMER_RFM_DEDUPLICATED_SQL = profile_sql(
    invoice_ledger_sql().replace("FROM invoice_uploads", f"FROM (SELECT DISTINCT {_LINE}, NULL::BIGINT AS Upload_ID FROM invoice_uploads)")
) + """
SELECT customer, recency_days, frequency_count, total_ltv, avg_order_value, churn_risk_score FROM profile"""

MONTHLY_AT_RISK_HISTORY_SQL = f"""WITH ledger AS ({CLEAN_INVOICE_LEDGER_SQL}),
months AS (SELECT unnest(generate_series(date_trunc('month', min(ts)), date_trunc('month', max(ts)), INTERVAL 1 MONTH))::DATE AS m FROM ledger),
cut AS (SELECT months.m, l.* FROM months JOIN ledger l ON l.ts < months.m + INTERVAL 1 MONTH),
snap AS (SELECT m, max(ts) + INTERVAL 1 DAY AS s FROM cut GROUP BY m),
c AS (SELECT m, customer, max(ts) AS last_ts, sum(amount) AS ltv FROM cut WHERE customer IS NOT NULL GROUP BY m, customer),
r AS (SELECT c.*, (epoch_us(s) - epoch_us(last_ts)) // 86400000000 AS rec FROM c JOIN snap USING (m)),
sc AS (SELECT *, rec::DOUBLE / (max(rec) OVER (PARTITION BY m))::DOUBLE * 100 AS score FROM r)
SELECT last_day(months.m) AS month_end, count(sc.customer)::BIGINT AS customer_count,
  count(sc.customer) FILTER (WHERE score > 70)::BIGINT AS high_risk_count,
  COALESCE(sum(ltv) FILTER (WHERE score > 70), 0)::DOUBLE AS revenue_at_risk
FROM months LEFT JOIN sc USING (m) GROUP BY months.m"""

DETECT_COLUMN_ROLES_SQL = """WITH cols AS (SELECT table_name, column_name, column_index FROM duckdb_columns()
  WHERE table_name IN ('invoice_uploads', 'upload_log', 'sku_catalog', 'order_lines', 'pos_receipts')),
roles AS (SELECT * FROM (VALUES ('date', ['Date', 'Time']), ('customer', ['Customer', 'Name']),
  ('amount', ['Total', 'Amount', 'Price', 'Value']), ('product', ['Product', 'Item', 'Description', 'SKU'])) r(role, words)),
m AS (SELECT table_name, role, arg_min(column_name, column_index) AS column_name FROM cols, roles
  WHERE list_bool_or(list_transform(words, lambda w: contains(column_name, w))) GROUP BY ALL),
u AS (SELECT table_name, count(*) FILTER (WHERE role IN ('date', 'customer', 'amount')) = 3 AS usable FROM m GROUP BY ALL)
SELECT table_name, role, column_name, usable FROM m JOIN u USING (table_name)"""
