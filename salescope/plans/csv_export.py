"""Export of the clean ledger as date-ordered CSV, read back in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.plans.ledgers import invoice_ledger
from salescope.sources.csv_files import read_csv_in_file_order, write_sorted_csv
from salescope.sources.storage import new_run_folder

EXPORT_SCHEMA = "ts string, customer string, product string, amount decimal(28,6), Invoice_ID string"


def export_ledger_csv(ledger: DataFrame, path: str) -> None:
    """Write ts (``yyyy-MM-dd HH:mm:ss``), customer, product, amount and Invoice_ID as
    CSV part files with a header, in ascending ts order. The other columns break ties in
    the sort, so that range partitioning can split a day that holds many rows across
    several part files instead of one."""
    rows = ledger.select(
        "ts", F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("ts_text"), "customer", "product", "amount", "Invoice_ID"
    )
    order = [F.col(c) for c in ("ts", "Invoice_ID", "customer", "product", "amount")]
    write_sorted_csv(rows.drop("ts").withColumnRenamed("ts_text", "ts"), path, order)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean ledger to a new folder and read it back with row positions."""
    path = new_run_folder(spark, "ledger_csv")
    export_ledger_csv(invoice_ledger(spark, data_dir), path)
    back = read_csv_in_file_order(spark, path, EXPORT_SCHEMA)
    return back.select(
        "row_position", F.to_timestamp_ntz("ts", F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
        "customer", "product", "amount", "Invoice_ID",
    )
