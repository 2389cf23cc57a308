"""The clean ledgers that the queries start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions.parsing import null_missing, parse_till_time
from salescope.operators.ledger import clean_ledger, q
from salescope.sources.roles import bind_roles
from salescope.sources.tables import read_table

INVOICE_KEEP = ("Invoice_ID", "Quantity", "Upload_ID")
POS_KEEP = ("Receipt_No", "Store")


def invoice_ledger_from(raw: DataFrame, keep=INVOICE_KEEP, with_category: bool = False, **roles) -> DataFrame:
    """Clean ledger of an invoice upload; roles by header text unless given."""
    bound = bind_roles(raw.columns, **roles)
    ledger = clean_ledger(raw, bound, keep=tuple(keep) + (("Product_Category",) if with_category else ()))
    if with_category:
        ledger = ledger.withColumn("category", null_missing(q("Product_Category"))).drop("Product_Category")
    return ledger


def invoice_ledger(spark: SparkSession, data_dir: str, keep=INVOICE_KEEP, with_category: bool = False, **roles) -> DataFrame:
    return invoice_ledger_from(read_table(spark, data_dir, "invoice_uploads"), keep, with_category, **roles)


def pos_ledger_from(raw: DataFrame, keep=POS_KEEP, **roles) -> DataFrame:
    """Clean ledger of a till export: sale times with time of day, names as typed."""
    bound = bind_roles(raw.columns, **roles)
    return clean_ledger(raw, bound, keep=keep, time_parser=parse_till_time)


def pos_ledger(spark: SparkSession, data_dir: str, keep=POS_KEEP, **roles) -> DataFrame:
    return pos_ledger_from(read_table(spark, data_dir, "pos_receipts"), keep, **roles)
