"""Approximate aggregates for very large ledgers, on Spark's built-in mergeable sketches
(HyperLogLog, frequent items, quantile summaries). Each task builds a small sketch of
its rows and only sketches are shuffled, so hot keys cost nothing extra."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bins of the distinct-count sketch, as a power of two: estimates stay well within 5%, and the
# sketch of a product with few buyers stays small and nearly exact.
DISTINCT_LG_BINS = 14
# Items tracked by the frequent-items sketch; its count error is a few millionths of the
# row count at this size, well inside one thousandth.
TOP_ITEMS_TRACKED = 100_000
# Accuracy of the quantile summaries: rank error about 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_buyers_per_product(ledger: DataFrame, lg_bins: int = DISTINCT_LG_BINS) -> DataFrame:
    """Per product: exact line count and the approximate number of distinct buyers."""
    rows = ledger.where(F.col("customer").isNotNull() & F.col("product").isNotNull())
    return rows.groupBy("product").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer", F.lit(lg_bins))).cast("double").alias("buyers_estimate"),
    )


def approx_distinct_customers_by_month(ledger: DataFrame, lg_bins: int = DISTINCT_LG_BINS) -> DataFrame:
    """Per calendar month with customer rows: approximate distinct customers."""
    rows = ledger.where(F.col("customer").isNotNull())
    return rows.groupBy(F.last_day(F.col("ts").cast("date")).alias("month_end")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer", F.lit(lg_bins))).cast("double").alias("customers_estimate")
    )


def approx_top_products(ledger: DataFrame, n: int = 50, tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """Up to ``n`` products with the largest approximate line counts."""
    rows = ledger.where(F.col("product").isNotNull())
    top = rows.agg(F.expr(f"approx_top_k(product, {int(n)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("product"), F.col("t.count").cast("long").alias("line_count_estimate")
    )


def approx_amount_quantiles(ledger: DataFrame, key: str = "category", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key: exact row count and approximate median, 90th and 99th percentile of the
    line amount (as double)."""
    rows = ledger.where(F.col(key).isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"), q.alias("q")).select(
        key, "row_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
