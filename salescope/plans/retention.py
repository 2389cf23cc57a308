"""Retention queries over the invoice upload: who is lapsing and what they are worth.

Each function takes (spark, data_dir) and returns a DataFrame; the SQL constants restate
the same results in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import retention as R
from salescope.plans.ledgers import invoice_ledger
from salescope.plans.sql_parts import CLEAN_INVOICE_LEDGER_SQL, invoice_ledger_sql, profile_sql


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis date: latest sale in the clean ledger plus one day."""
    return R.snapshot_date(invoice_ledger(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, spend and churn score per customer of the invoice upload."""
    return R.customer_rfm(invoice_ledger(spark, data_dir))


def customer_rfm_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer profile with spend read from the line totals, bound explicitly."""
    return R.customer_rfm(invoice_ledger(spark, data_dir, amount="Total_Revenue"))


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of customers scoring strictly above 70."""
    return R.at_risk(customer_rfm(spark, data_dir))


def customer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, recency and score of every customer."""
    return R.customer_health(customer_rfm(spark, data_dir))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and total revenue analysed."""
    return R.portfolio_kpis(R.customer_profile(invoice_ledger(spark, data_dir)))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact lifetime spend of at-risk customers."""
    return R.revenue_at_risk(R.customer_profile(invoice_ledger(spark, data_dir)))


def priority_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most valuable customers with a dashboard risk flag."""
    return R.priority_call_list(customer_rfm(spark, data_dir)).drop("churn_risk_score")


def recovery_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All at-risk customers, most valuable first."""
    return R.recovery_list(customer_rfm(spark, data_dir))


def outreach_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A win-back message per customer."""
    return R.outreach_messages(invoice_ledger(spark, data_dir))


def report_display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display strings of each customer's value, recency and risk."""
    return R.report_display_text(customer_rfm(spark, data_dir))


PROFILE_WITH = profile_sql(invoice_ledger_sql())

CUSTOMER_RFM_SQL = PROFILE_WITH + """
SELECT customer, recency_days, frequency_count, total_ltv, avg_order_value, churn_risk_score FROM profile"""

CUSTOMER_RFM_LINE_TOTALS_SQL = profile_sql(invoice_ledger_sql("Total_Revenue")) + """
SELECT customer, recency_days, frequency_count, total_ltv, avg_order_value, churn_risk_score FROM profile"""

AT_RISK_CUSTOMERS_SQL = CUSTOMER_RFM_SQL + " WHERE churn_risk_score > 70"

CUSTOMER_HEALTH_SQL = PROFILE_WITH + """
SELECT customer, total_ltv, recency_days, churn_risk_score FROM profile"""

PORTFOLIO_KPIS_SQL = PROFILE_WITH + """
SELECT count(*)::BIGINT AS customer_count, COALESCE(sum(ltv), 0)::DOUBLE AS total_revenue FROM profile"""

REVENUE_AT_RISK_SQL = PROFILE_WITH + """
SELECT count(*) FILTER (WHERE churn_risk_score > 70)::BIGINT AS high_risk_count,
  COALESCE(sum(ltv) FILTER (WHERE churn_risk_score > 70), 0)::DOUBLE AS revenue_at_risk FROM profile"""

PRIORITY_CALL_LIST_SQL = PROFILE_WITH + """
SELECT (row_number() OVER (ORDER BY total_ltv DESC, recency_days DESC, customer))::INTEGER AS rank,
  customer, total_ltv, recency_days,
  CASE WHEN churn_risk_score > 70 THEN '🚩 HIGH RISK' ELSE '✅ STABLE' END AS risk_flag
FROM profile ORDER BY total_ltv DESC, recency_days DESC, customer LIMIT 10"""

RECOVERY_LIST_SQL = PROFILE_WITH + """
SELECT (row_number() OVER (ORDER BY total_ltv DESC, customer))::INTEGER AS rank, customer, total_ltv,
  recency_days, churn_risk_score FROM profile WHERE churn_risk_score > 70"""

SNAPSHOT_DATE_SQL = f"""SELECT max(ts) + INTERVAL 1 DAY AS snapshot_ts FROM ({CLEAN_INVOICE_LEDGER_SQL}) HAVING max(ts) IS NOT NULL"""

OUTREACH_MESSAGES_SQL = PROFILE_WITH + """,
items AS (SELECT customer, arg_max(product, (ts, product)) AS last_item FROM ledger
          WHERE customer IS NOT NULL AND product IS NOT NULL GROUP BY customer)
SELECT p.customer, p.churn_risk_score, i.last_item,
  'Hi ' || p.customer || ', it''s been a while! We wanted to ' ||
  CASE WHEN p.churn_risk_score > 80 THEN 'restock' ELSE 'check on' END || ' your ' || i.last_item || '. Can we help?' AS message
FROM profile p LEFT JOIN items i USING (customer)"""

REPORT_DISPLAY_TEXT_SQL = PROFILE_WITH + """,
t AS (SELECT customer, recency_days, churn_risk_score,
  CASE WHEN total_ltv < 0 THEN '-' ELSE '' END || format('{:,}', abs(round_even(total_ltv, 0))::BIGINT) AS v FROM profile)
SELECT customer, 'INR ' || v AS ltv_inr, '₹' || v AS ltv_rupee, v AS ltv_plain, recency_days::VARCHAR || 'd' AS recency_short,
  recency_days::VARCHAR || ' days' AS recency_long, trunc(churn_risk_score)::BIGINT::VARCHAR || '%' AS risk_pct FROM t"""
