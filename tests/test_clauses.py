"""Hand-worked rows for null and boundary clauses of the sales operators. All rows are made up."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from salescope.operators import approx, cross_sell, invoicing, projections, retention, uploads
from salescope.sources.schemas import INVOICE_UPLOADS

LEDGER = "ts timestamp_ntz, customer string, product string, amount decimal(28,6)"


def ledger(spark, *rows):
    return spark.createDataFrame([(datetime.fromisoformat(t), c, p, Decimal(a)) for t, c, p, a in rows], LEDGER)


def test_no_price_without_a_quantity(spark):
    lines = spark.createDataFrame(
        [(1, 1, "A", None), (1, 2, "A", 50), (1, 3, "A", 51), (1, 4, "B", 2)], "Order_ID long, Line_No int, SKU_ID string, Quantity int")
    catalog = spark.createDataFrame(
        [("A", "x", Decimal("10.05")), ("B", "x", None)], "SKU_ID string, Product_Category string, List_Price decimal(12,2)")
    priced = invoicing.price_order_lines(lines, catalog).orderBy("Line_No").select("unit_price", "line_total")
    assert [tuple(r) for r in priced.collect()] == [
        (None, None), (Decimal("10.050"), Decimal("502.50")), (Decimal("9.045"), Decimal("461.30")), (None, None)]


def test_empty_months_between_sales(spark):
    rows = ledger(spark, ("2024-01-31", "a", "p", "1"), ("2024-04-01", "a", "p", "2"), ("2024-04-02", "b", "p", "3"))
    found = projections.monthly_revenue(rows).orderBy("month_end").collect()
    assert [(str(r.month_end), r.revenue) for r in found] == [
        ("2024-01-31", 1.0), ("2024-02-29", 0.0), ("2024-03-31", 0.0), ("2024-04-30", 5.0)]


def test_monthly_revenue_scans_once(spark, scratch):
    ledger(spark, ("2024-01-31", "a", "p", "1")).write.parquet(f"{scratch}/ledger")
    found = projections.monthly_revenue(spark.read.parquet(f"{scratch}/ledger"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_history_with_a_mistyped_year(spark):
    rows = ledger(spark, ("2024-01-10", "a", "p", "5"), ("2024-03-10", "b", "p", "7"), ("2924-03-10", "c", "p", "1"))
    found = retention.monthly_at_risk_history(rows).orderBy("month_end").collect()
    assert len(found) == 900 * 12 + 3
    first = [(str(r.month_end), r.customer_count, r.high_risk_count, r.revenue_at_risk) for r in found[:3]]
    assert first == [("2024-01-31", 1, 1, 5.0), ("2024-02-29", 1, 1, 5.0), ("2024-03-31", 2, 1, 5.0)]


def test_buyer_counts_of_many_small_products(spark):
    rows = spark.range(20_000 * 15).select(
        F.concat(F.lit("c"), F.col("id")).alias("customer"), (F.col("id") % 20_000).cast("string").alias("product"))
    off = approx.approx_buyers_per_product(rows).filter(F.abs(F.col("buyers_estimate") - 15) > 0.75)
    assert off.isEmpty()


def test_crosstab_with_dots_and_case(spark):
    rows = ledger(spark, ("2024-01-01", "a", "A.1", "1"), ("2024-01-01", "a", "pen", "1"), ("2024-01-01", "b", "Pen", "1"), ("2024-01-01", "b", "Pen", "1"))
    top = spark.createDataFrame([(1, "Pen"), (2, "A.1"), (3, "pen")], "rank int, product string")
    wide = cross_sell.purchase_crosstab(rows, top)
    assert wide.columns == ["customer", "Pen", "A.1", "pen (2)"]
    assert sorted(tuple(r) for r in wide.collect()) == [("a", 0, 1, 1), ("b", 2, 0, 0)]


def test_merge_after_an_empty_batch_and_with_zero_in_labels(spark, scratch):
    empty = spark.createDataFrame([], INVOICE_UPLOADS)
    at = datetime(2024, 1, 2)
    lines = spark.createDataFrame([("INV-2024-1", "c", "2024-01-01", "A", "x", 1, "1.0", "1.0", "Net30", 1, at)], INVOICE_UPLOADS)
    for batch, rows in (("00", empty), ("01", lines), ("02", lines)):
        uploads.merge_uploads(spark, rows, f"{scratch}/merged", batch)
    assert uploads.read_merged_ledger(spark, f"{scratch}/merged").count() == 1


def test_payment_terms_mix(spark):
    rows = [("2024-01-01", "I1", "Net30", "5"), ("2024-01-01", "I1", "Net30", "5"), ("2024-01-02", "I2", "call me", "10"),
            ("2024-01-02", "I2", "NA", "20"), ("2024-02-02", "I3", None, "0")]
    table = spark.createDataFrame([(datetime.fromisoformat(t), i, p, Decimal(a)) for t, i, p, a in rows],
                                  "ts timestamp_ntz, Invoice_ID string, Payment_Terms string, amount decimal(28,6)")
    found = {tuple(r)[1:] for r in uploads.payment_terms_mix(table).collect()}
    assert found == {("Net30", 1, 0.5, 10.0, 0.25), ("other", 1, 0.5, 10.0, 0.25), (None, 1, 0.5, 20.0, 0.5), (None, 1, 1.0, 0.0, None)}


def test_profile_split_by_source(spark):
    rows = ledger(spark, ("2024-01-01", "a", "p", "1"), ("2024-01-10", "a", "p", "2"), ("2024-01-11", "b", "p", "3"))
    split = rows.withColumn("source", F.when(F.col("amount") < 3, F.concat(F.lit("s"), F.day("ts"))))
    found = {(r.source, r.customer, r.recency_days, r.churn_risk_score) for r in retention.customer_rfm_within(split, "source").collect()}
    assert {x[:3] for x in found} == {("s1", "a", 11), ("s10", "a", 2), (None, "b", 1)}
    assert max(x[3] for x in found) == 100.0
