"""Queries over the till export: POS ledger, quarantine, profiles, cross-sell, projections
and per-store series. Roles bind by header text: Timestamp, Name, Value and Item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions.parsing import parse_till_time
from salescope.operators import cross_sell as X
from salescope.operators import forecast as FC
from salescope.operators import projections as P
from salescope.operators import retention as R
from salescope.operators.ledger import clean_ledger, quarantine_bad_times
from salescope.plans import jobs as J
from salescope.plans.ledgers import POS_KEEP, pos_ledger
from salescope.plans.sql_parts import amount_sql, audit_sql, cross_sell_sql, monthly_sql, nm, profile_sql, seasonal_sql
from salescope.sources.roles import bind_roles
from salescope.sources.storage import job_folder
from salescope.sources.tables import read_table


def clean_pos_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean till ledger: sale times with time of day, names and items as typed."""
    return pos_ledger(spark, data_dir)


def pos_quarantine_bad_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till rows whose sale time is missing or unreadable, written to their own table
    (replacing an earlier one) and read back."""
    raw = read_table(spark, data_dir, "pos_receipts")
    bad = quarantine_bad_times(raw, "Timestamp", raw.columns, parse_till_time, ("missing_time", "bad_time"))
    path = job_folder(spark, "pos_quarantine_bad_times", data_dir)
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pos_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, spend and churn risk per till customer name."""
    return R.customer_rfm(pos_ledger(spark, data_dir))


def pos_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sell opportunities with items as products and names as customers."""
    return X.CrossSell(pos_ledger(spark, data_dir)).opportunities()


def _pos_written(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    raw = read_table(spark, data_dir, "pos_receipts")
    ledger = clean_ledger(raw, bind_roles(raw.columns), keep=POS_KEEP, time_parser=parse_till_time)
    return J.write_ledger(spark, ledger, out)


def pos_retention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retention audit's report tables for the till export."""
    out = job_folder(spark, "pos_retention_audit", data_dir)
    return J.retention_audit(spark, _pos_written(spark, data_dir, out), out)


def pos_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly, seasonal, extremes and forecast tables of the till export."""
    out = job_folder(spark, "pos_projections", data_dir)
    return J.projections(spark, _pos_written(spark, data_dir, out), out)


def pos_outreach_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A win-back message per till customer naming the last item bought."""
    return R.outreach_messages(pos_ledger(spark, data_dir))


def store_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean till line amount per store and month of the year."""
    return P.seasonality(pos_ledger(spark, data_dir), ["Store"])


def store_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled monthly till revenue of every store."""
    return P.monthly_revenue(pos_ledger(spark, data_dir), ["Store"])


def revenue_forecast_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month till revenue forecast of every store in parallel."""
    return FC.revenue_forecast(store_monthly_revenue(spark, data_dir), ["Store"])


_T = nm("Timestamp")
_LOCAL = f"regexp_replace({_T}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '')"
_POS_TS = f"""CASE
  WHEN {_T} LIKE '%/%' THEN CASE WHEN regexp_full_match({_T}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
       THEN try_strptime({_T}, '%m/%d/%Y %H:%M') END
  WHEN {_T} LIKE '%T%' THEN CASE WHEN regexp_full_match({_LOCAL}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime({_LOCAL}, '%Y-%m-%dT%H:%M:%S') END
  WHEN regexp_full_match({_T}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime({_T}, '%Y-%m-%d %H:%M:%S') END"""

POS_LEDGER_SQL = f"""SELECT * FROM (SELECT ({_POS_TS})::TIMESTAMP AS ts, {nm('Name')} AS customer, {nm('Item')} AS product,
  {amount_sql('Value')} AS amount, Receipt_No, Store FROM pos_receipts) WHERE ts IS NOT NULL"""

CLEAN_POS_LEDGER_SQL = POS_LEDGER_SQL

POS_QUARANTINE_BAD_TIMES_SQL = f"""SELECT Receipt_No, Store, Timestamp, Name, Item, Value,
  CASE WHEN {_T} IS NULL THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM pos_receipts WHERE ({_POS_TS}) IS NULL"""

POS_CUSTOMER_RFM_SQL = profile_sql(POS_LEDGER_SQL) + """
SELECT customer, recency_days, frequency_count, total_ltv, avg_order_value, churn_risk_score FROM profile"""

POS_CROSS_SELL_SQL = cross_sell_sql(POS_LEDGER_SQL) + """
SELECT (row_number() OVER (ORDER BY missed_opportunities DESC, customer_bought))::INTEGER AS rank,
  customer_bought, likely_needs, missed_opportunities, target_customers FROM opp"""

STORE_MONTHLY_REVENUE_SQL = monthly_sql(POS_LEDGER_SQL, ("Store",))

POS_SEASONALITY_SQL = seasonal_sql(POS_LEDGER_SQL)

POS_RETENTION_AUDIT_SQL = audit_sql(profile_sql(POS_LEDGER_SQL))

POS_OUTREACH_MESSAGES_SQL = profile_sql(POS_LEDGER_SQL) + """,
items AS (SELECT customer, arg_max(product, (ts, product)) AS last_item FROM ledger
          WHERE customer IS NOT NULL AND product IS NOT NULL GROUP BY customer)
SELECT p.customer, p.churn_risk_score, i.last_item,
  'Hi ' || p.customer || ', it''s been a while! We wanted to ' ||
  CASE WHEN p.churn_risk_score > 80 THEN 'restock' ELSE 'check on' END || ' your ' || i.last_item || '. Can we help?' AS message
FROM profile p LEFT JOIN items i USING (customer)"""

STORE_SEASONALITY_SQL = seasonal_sql(POS_LEDGER_SQL, ("Store",))
