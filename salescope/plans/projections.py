"""Projection queries over the invoice upload: monthly series, seasonality, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import forecast as FC
from salescope.operators import projections as P
from salescope.plans.ledgers import invoice_ledger
from salescope.plans.sql_parts import CLEAN_INVOICE_LEDGER_SQL, invoice_ledger_sql, monthly_sql, seasonal_sql


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month, empty months filled with 0."""
    return P.monthly_revenue(invoice_ledger(spark, data_dir))


def monthly_revenue_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with the amount role bound to the line totals."""
    return P.monthly_revenue(invoice_ledger(spark, data_dir, amount="Total_Revenue"))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line amount per month of the year."""
    return P.seasonality(invoice_ledger(spark, data_dir))


def peak_and_lean_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest and weakest month of the year."""
    return P.peak_and_lean_month(seasonality(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's revenue from the boosted-tree rule on the monthly series."""
    return FC.revenue_forecast(monthly_revenue(spark, data_dir))


def revenue_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the forecast would have said for each past month, beside the revenue that came."""
    return FC.forecast_backtest(monthly_revenue(spark, data_dir))


def monthly_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's revenue was known when, as files arrive late."""
    return P.revenue_restatements(invoice_ledger(spark, data_dir, keep=("Uploaded_At",)), "Uploaded_At")


def monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled monthly revenue of each product category."""
    ledger = invoice_ledger(spark, data_dir, with_category=True)
    return P.monthly_revenue(ledger, ["category"])


def seasonality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line amount per category and month of the year."""
    return P.seasonality(invoice_ledger(spark, data_dir, with_category=True), ["category"])


def revenue_forecast_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month forecast of every category in parallel."""
    return FC.revenue_forecast(monthly_revenue_by_category(spark, data_dir), ["category"])


def customer_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled monthly revenue of every customer over their own span."""
    return P.monthly_revenue(invoice_ledger(spark, data_dir), ["customer"])


def revenue_forecast_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month forecast of every customer in parallel."""
    return FC.revenue_forecast(customer_monthly_revenue(spark, data_dir), ["customer"])


_CATEGORY_LEDGER = f"SELECT ts, category, amount FROM ({invoice_ledger_sql()})"

MONTHLY_REVENUE_SQL = monthly_sql(CLEAN_INVOICE_LEDGER_SQL)
MONTHLY_REVENUE_LINE_TOTALS_SQL = monthly_sql(invoice_ledger_sql("Total_Revenue"))
MONTHLY_REVENUE_BY_CATEGORY_SQL = monthly_sql(_CATEGORY_LEDGER, ("category",))
CUSTOMER_MONTHLY_REVENUE_SQL = monthly_sql(CLEAN_INVOICE_LEDGER_SQL, ("customer",))
SEASONALITY_SQL = seasonal_sql(CLEAN_INVOICE_LEDGER_SQL)
SEASONALITY_BY_CATEGORY_SQL = seasonal_sql(_CATEGORY_LEDGER, ("category",))
PEAK_AND_LEAN_MONTH_SQL = f"""WITH s AS ({SEASONALITY_SQL})
SELECT p.month_num AS peak_month_num, p.month_name AS peak_month, l.month_num AS lean_month_num, l.month_name AS lean_month
FROM (SELECT * FROM s ORDER BY avg_amount DESC, month_num LIMIT 1) p,
     (SELECT * FROM s ORDER BY avg_amount, month_num LIMIT 1) l"""

MONTHLY_REVENUE_RESTATEMENTS_SQL = f"""WITH ledger AS ({invoice_ledger_sql(more="Uploaded_At")}),
added AS (SELECT last_day(ts::DATE) AS month_end, last_day(Uploaded_At::DATE) AS known_month_end, count(*)::BIGINT AS line_count,
  sum(amount) AS added FROM ledger GROUP BY ALL)
SELECT month_end, known_month_end, line_count, added::DOUBLE AS revenue_added,
  (sum(added) OVER (PARTITION BY month_end ORDER BY known_month_end))::DOUBLE AS revenue_known,
  revenue_known / nullif((sum(added) OVER (PARTITION BY month_end))::DOUBLE, 0) AS share_known
FROM added"""
