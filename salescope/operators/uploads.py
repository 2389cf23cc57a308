"""Upload handling: de-duplication of re-sent lines and per-upload data quality.

An uploaded line is identified by all nine exported columns (nulls equal to nulls); the
merge keeps each distinct line once, with the first upload that delivered it. Grouping
on the full line (not a hash) keeps the merge exact at any volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from salescope.functions.parsing import is_missing, parse_amount, parse_invoice_date
from salescope.sources.schemas import INVOICE_LINE_COLUMNS, INVOICE_UPLOADS
from salescope.sources.storage import materialize

# Storage partitions of a merged ledger. All merges into one ledger must use the same number.
LINE_BUCKETS = 64
# Parts in which the lines of one bucket are merged.
BUCKET_SHARES = 8


def first_delivery(uploads: DataFrame, line_columns=INVOICE_LINE_COLUMNS) -> DataFrame:
    """One row per distinct line with the smallest Upload_ID among its copies and that
    upload's time."""
    first = F.min(F.struct("Upload_ID", "Uploaded_At")).alias("first")
    return uploads.groupBy(*line_columns).agg(first).select(
        *line_columns, F.col("first.Upload_ID").alias("Upload_ID"), F.col("first.Uploaded_At").alias("Uploaded_At")
    )


def new_lines(candidates: DataFrame, ledger: DataFrame, line_columns=INVOICE_LINE_COLUMNS) -> DataFrame:
    """Rows of ``candidates`` whose line is not yet in ``ledger`` (null-safe equality)."""
    cond = [candidates[c].eqNullSafe(ledger[c]) for c in line_columns]
    return candidates.join(ledger.select(*line_columns), cond, "left_anti")


def _slot(slots: int, line_columns=INVOICE_LINE_COLUMNS) -> Column:
    return F.pmod(F.xxhash64(*line_columns), F.lit(slots)).cast("int")


def line_bucket(line_columns=INVOICE_LINE_COLUMNS) -> Column:
    """Storage partition of a line: a hash of its columns. Copies of a line share a bucket, and an upload
    of few lines touches few buckets, however large the ledger is."""
    return _slot(LINE_BUCKETS, line_columns)


def _batches(spark: SparkSession, path: str) -> list[str]:
    """Names of the ``batch=`` partitions already under a ledger folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName()[len("batch="):] for s in fs.listStatus(hpath) if s.getPath().getName().startswith("batch=")]


def _stored(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger table with its partition columns, read with a declared schema: batch labels stay
    text, and a ledger of empty batches can be read."""
    fields = [*INVOICE_UPLOADS.fields, StructField("bucket", IntegerType()), StructField("batch", StringType())]
    return spark.read.schema(StructType(fields)).parquet(ledger_path)


def merge_uploads(spark: SparkSession, uploads: DataFrame, ledger_path: str, batch: str | None = None) -> None:
    """Upsert uploads into the persistent ledger table at ``ledger_path``.

    The table is partitioned by batch and line bucket. The distinct lines of ``uploads``
    that no earlier batch holds are written as partition ``batch=<batch>``; only the
    buckets that the upload's lines fall in are read to find the lines already there
    (Spark prunes the others). Merging an upload again appends nothing, and re-running a
    batch replaces only its own partition, so a retried merge never doubles a line. Without
    a label the batch gets a new number, and nothing stored is rewritten.

    Uploaded and stored lines are shuffled once, by bucket, and grouped and written where they are.
    """
    stored = _batches(spark, ledger_path)
    if batch is None:
        batch = str(max((int(b) for b in stored if b.isdecimal()), default=0) + 1)
    arrived = ["Upload_ID", "Uploaded_At"]
    lines = uploads.select(*INVOICE_LINE_COLUMNS, *arrived, F.lit(True).alias("is_new"))
    earlier = [b for b in stored if b != batch]
    if earlier:
        known = matching_lines(spark, ledger_path, uploads.select(line_bucket().alias("bucket")), earlier)
        unread = [F.lit(None).cast(INVOICE_UPLOADS[c].dataType).alias(c) for c in arrived]
        lines = lines.unionByName(known.select(*INVOICE_LINE_COLUMNS, *unread, F.lit(False).alias("is_new")))
    slots = lines.withColumn("slot", _slot(LINE_BUCKETS * BUCKET_SHARES)).repartition("slot")  # each lies in one bucket
    groups = slots.groupBy("slot", *INVOICE_LINE_COLUMNS)
    first = groups.agg(F.min(F.struct("is_new", *arrived)).alias("first")).where("first.is_new")  # a stored line comes first
    first = first.select(*INVOICE_LINE_COLUMNS, *[F.col(f"first.{c}").alias(c) for c in arrived], (F.col("slot") % LINE_BUCKETS).alias("bucket"))
    first.write.mode("overwrite").partitionBy("bucket").parquet(f"{ledger_path}/batch={batch}")


def matching_lines(spark: SparkSession, ledger_path: str, candidates: DataFrame, batches: list[str]) -> DataFrame:
    """The stored lines of ``batches`` in the buckets that ``candidates`` fall in. There are at most
    LINE_BUCKETS buckets, so their numbers are listed in the filter and others are not read."""
    buckets = [r[0] for r in candidates.select("bucket").distinct().collect()]
    return _stored(spark, ledger_path).where(F.col("batch").isin(batches) & F.col("bucket").isin(buckets))


def read_merged_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The merged ledger's lines, without the storage partition columns."""
    return _stored(spark, ledger_path).select(*[f.name for f in INVOICE_UPLOADS.fields])


def upload_quality_counts(uploads: DataFrame, upload_log: DataFrame) -> DataFrame:
    """Per upload_log row: line count and counts of bad dates, unreadable amounts,
    missing customers and missing products among its lines (0 when it had none)."""
    counts = uploads.groupBy("Upload_ID").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.count_if(parse_invoice_date(F.col("Invoice_Date")).isNull()).alias("bad_date_rows"),
        F.count_if(~is_missing(F.col("Unit_Price")) & parse_amount(F.col("Unit_Price")).isNull()).alias("bad_amount_rows"),
        F.count_if(is_missing(F.col("Customer_ID"))).alias("missing_customer_rows"),
        F.count_if(is_missing(F.col("SKU_ID"))).alias("missing_product_rows"),
    )
    cols = ["line_rows", "bad_date_rows", "bad_amount_rows", "missing_customer_rows", "missing_product_rows"]
    return upload_log.select("Upload_ID", "Uploaded_At", "File_Name").join(counts, "Upload_ID", "left").select(
        "Upload_ID", "Uploaded_At", "File_Name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


PAYMENT_TERMS = ("Net30", "Net60", "Due on receipt")


def payment_terms_mix(ledger: DataFrame) -> DataFrame:
    """Per calendar month and payment terms: distinct invoices and exact revenue, each with its share
    of the month. Notes other than the usual terms count as ``other``, missing terms as null.

    An invoice is counted by first reducing the ledger to one row per month, terms and invoice, so no
    task holds the invoices of a whole month."""
    text = F.col("Payment_Terms")
    terms = F.when(is_missing(text), F.lit(None)).when(text.isin(*PAYMENT_TERMS), text).otherwise("other")
    month = F.last_day(F.col("ts").cast("date"))
    invoices = ledger.groupBy(month.alias("month_end"), "Invoice_ID", terms.alias("terms")).agg(F.sum("amount").alias("spent"))
    invoices = materialize(invoices, "invoice_terms")
    by_terms = invoices.groupBy("month_end", "terms").agg(F.count("Invoice_ID").alias("invoice_count"), F.sum("spent").alias("spent"))
    by_month = invoices.groupBy("month_end", "Invoice_ID").agg(F.sum("spent").alias("spent"))
    by_month = by_month.groupBy("month_end").agg(F.count("Invoice_ID").alias("month_invoices"), F.sum("spent").alias("month_spent"))
    whole = F.col("month_spent").cast("double")
    return by_terms.join(by_month, "month_end").select(
        "month_end", "terms", "invoice_count",
        (F.col("invoice_count") / F.col("month_invoices")).alias("invoice_share"),
        F.col("spent").cast("double").alias("revenue"),
        F.when(whole != 0, F.col("spent").cast("double") / whole).alias("revenue_share"),
    )
