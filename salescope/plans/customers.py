"""Queries that follow customers: their spellings, cohorts and what became of those flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import retention as R
from salescope.operators import spellings as SP
from salescope.plans.ledgers import invoice_ledger, pos_ledger
from salescope.plans.pos import CLEAN_POS_LEDGER_SQL
from salescope.plans.retention import OUTREACH_MESSAGES_SQL
from salescope.plans.sql_parts import CLEAN_INVOICE_LEDGER_SQL, cross_sell_sql, invoice_ledger_sql, profile_sql


def customer_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a customer in the invoice and till ledgers with the main one it belongs to."""
    ledgers = {"invoices": invoice_ledger(spark, data_dir), "till": pos_ledger(spark, data_dir)}
    invoices, till = (SP.main_spellings(ledger).select(F.lit(name).alias("ledger"), "*") for name, ledger in ledgers.items())
    return invoices.unionAll(till)


def pos_customer_rfm_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The till customers' profile with every customer counted once, under their main spelling."""
    return R.customer_rfm(SP.with_main_spellings(pos_ledger(spark, data_dir)))


def churn_flag_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers flagged or stable at each month's end, how many bought again later."""
    return R.churn_flag_backtest(invoice_ledger(spark, data_dir))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers won in each month still buy in the months after, and what they spend."""
    return R.retention_cohorts(invoice_ledger(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why revenue rose or fell from one month to the next."""
    return R.revenue_change_drivers(invoice_ledger(spark, data_dir))


def customer_action_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's value and risk, the message to send and the products to offer."""
    return R.customer_action_sheet(invoice_ledger(spark, data_dir))


_MERGED = """counts AS (SELECT customer, count(*) AS line_count, trim(regexp_replace(lower(nfc_normalize(customer)), ' +', ' ', 'g')) AS plain
  FROM ledger WHERE customer IS NOT NULL GROUP BY customer),
merged AS (SELECT customer, line_count, first_value(customer) OVER (PARTITION BY plain ORDER BY line_count DESC, customer) AS merged_customer FROM counts)"""

CUSTOMER_SPELLING_MERGE_SQL = " UNION ALL ".join(
    f"SELECT * FROM (WITH ledger AS ({ledger}), {_MERGED} SELECT '{name}' AS ledger, customer, line_count, merged_customer FROM merged)"
    for name, ledger in (("invoices", CLEAN_INVOICE_LEDGER_SQL), ("till", CLEAN_POS_LEDGER_SQL)))

POS_CUSTOMER_RFM_MERGED_SQL = profile_sql(f"""WITH ledger AS ({CLEAN_POS_LEDGER_SQL}), {_MERGED}
  SELECT ts, merged_customer AS customer, amount FROM ledger LEFT JOIN merged USING (customer)""") + """
SELECT customer, recency_days, frequency_count, total_ltv, avg_order_value, churn_risk_score FROM profile"""

CHURN_FLAG_BACKTEST_SQL = f"""WITH ledger AS ({CLEAN_INVOICE_LEDGER_SQL}),
months AS (SELECT DISTINCT date_trunc('month', ts)::DATE AS m FROM ledger),
cut AS (SELECT months.m, l.* FROM months JOIN ledger l ON l.ts < months.m + INTERVAL 1 MONTH),
snap AS (SELECT m, max(ts) + INTERVAL 1 DAY AS s FROM cut GROUP BY m),
c AS (SELECT m, customer, max(ts) AS last_ts FROM cut WHERE customer IS NOT NULL GROUP BY m, customer),
r AS (SELECT c.*, (epoch_us(s) - epoch_us(last_ts)) // 86400000000 AS rec FROM c JOIN snap USING (m)),
flags AS (SELECT r.m, r.customer, rec::DOUBLE / (max(rec) OVER (PARTITION BY m))::DOUBLE * 100 > 70 AS risky,
  EXISTS (SELECT 1 FROM ledger l WHERE l.customer = r.customer AND l.ts >= r.m + INTERVAL 1 MONTH) AS returned FROM r)
SELECT last_day(months.m) AS month_end, count(*) FILTER (WHERE risky)::BIGINT AS high_risk_count,
  count(*) FILTER (WHERE risky AND returned)::BIGINT AS high_risk_returned,
  count(*) FILTER (WHERE NOT risky)::BIGINT AS stable_count,
  count(*) FILTER (WHERE NOT risky AND returned)::BIGINT AS stable_returned
FROM months LEFT JOIN flags USING (m) GROUP BY months.m"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""WITH ledger AS (SELECT * FROM ({CLEAN_INVOICE_LEDGER_SQL}) WHERE customer IS NOT NULL),
won AS (SELECT customer, date_trunc('month', min(ts))::DATE AS cohort FROM ledger GROUP BY customer),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM won GROUP BY cohort)
SELECT last_day(cohort) AS cohort_month_end, last_day(date_trunc('month', ts)::DATE) AS month_end,
  datediff('month', cohort, date_trunc('month', ts)::DATE)::INTEGER AS months_since, any_value(cohort_size) AS cohort_size,
  count(DISTINCT customer)::BIGINT AS active_customers, count(DISTINCT customer)::DOUBLE / any_value(cohort_size) AS retention,
  sum(amount)::DOUBLE AS revenue
FROM ledger JOIN won USING (customer) JOIN sizes USING (cohort) GROUP BY ALL"""

REVENUE_CHANGE_DRIVERS_SQL = f"""WITH ledger AS ({CLEAN_INVOICE_LEDGER_SQL}),
spent AS (SELECT customer, date_trunc('month', ts)::DATE AS m, sum(amount) AS s FROM ledger GROUP BY ALL),
span AS (SELECT min(m) AS lo, max(m) AS hi FROM spent),
each AS (SELECT DISTINCT customer, x.m::DATE AS m FROM spent, span, unnest([spent.m, (spent.m + INTERVAL 1 MONTH)::DATE]) x(m) WHERE x.m <= hi),
c AS (SELECT e.customer, e.m, now.s AS now, before.s AS before,
  (SELECT min(m) FROM spent f WHERE f.customer = e.customer) AS first_month
  FROM each e LEFT JOIN spent now ON now.customer IS NOT DISTINCT FROM e.customer AND now.m = e.m
  LEFT JOIN spent before ON before.customer IS NOT DISTINCT FROM e.customer AND before.m = e.m - INTERVAL 1 MONTH),
d AS (SELECT *, CASE WHEN customer IS NULL THEN 'no customer' WHEN now IS NULL THEN 'lost' WHEN first_month = m THEN 'new'
  WHEN before IS NULL THEN 'returned' WHEN now > before THEN 'more' WHEN now < before THEN 'less' ELSE 'same' END AS driver FROM c)
SELECT last_day(m) AS month_end, driver, count(customer)::BIGINT AS customer_count,
  sum(COALESCE(now, 0) - COALESCE(before, 0))::DOUBLE AS revenue_change FROM d GROUP BY m, driver"""

CUSTOMER_ACTION_SHEET_SQL = f"""WITH messages AS ({OUTREACH_MESSAGES_SQL}),
profiles AS ({profile_sql(invoice_ledger_sql())} SELECT * FROM profile),
offered AS ({cross_sell_sql(CLEAN_INVOICE_LEDGER_SQL)} SELECT customer, list_sort(list(DISTINCT partner)) AS offers FROM targets GROUP BY customer)
SELECT customer, total_ltv, recency_days, p.churn_risk_score, CASE WHEN p.churn_risk_score > 70 THEN '🚩 HIGH RISK' ELSE '✅ STABLE' END AS risk_flag,
  message, COALESCE(offers, []::VARCHAR[]) AS offers
FROM profiles p JOIN messages m USING (customer) LEFT JOIN offered USING (customer)"""
