"""Approximate queries over the invoice upload, for ledgers too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import approx as A
from salescope.plans.ledgers import invoice_ledger


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers of each product."""
    return A.approx_buyers_per_product(invoice_ledger(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month."""
    return A.approx_distinct_customers_by_month(invoice_ledger(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top 50 products by line count."""
    return A.approx_top_products(invoice_ledger(spark, data_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amount per category."""
    return A.approx_amount_quantiles(invoice_ledger(spark, data_dir, with_category=True))
