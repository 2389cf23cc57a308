"""Report jobs over the invoice upload: retention audit, cross-sell, projections and the
one-row growth summary. Each job writes its tables under a new run folder in the shared
storage root and returns what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators.ledger import clean_ledger
from salescope.plans import jobs as J
from salescope.plans.ledgers import INVOICE_KEEP
from salescope.plans.sql_parts import CLEAN_INVOICE_LEDGER_SQL, audit_sql, cross_sell_sql, invoice_ledger_sql, profile_sql
from salescope.sources.roles import bind_roles
from salescope.sources.storage import job_folder
from salescope.sources.tables import read_table


def _clean_written(spark: SparkSession, data_dir: str, out: str, **roles) -> DataFrame:
    raw = read_table(spark, data_dir, "invoice_uploads")
    return J.write_ledger(spark, clean_ledger(raw, bind_roles(raw.columns, **roles), keep=INVOICE_KEEP), out)


def retention_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean, profile and write summary, priority and recovery report tables."""
    out = job_folder(spark, "retention_audit", data_dir)
    return J.retention_audit(spark, _clean_written(spark, data_dir, out), out)


def cross_sell_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and write the cross-sell opportunities table."""
    out = job_folder(spark, "cross_sell", data_dir)
    raw = read_table(spark, data_dir, "invoice_uploads")
    roles = bind_roles(raw.columns)
    ledger = J.write_ledger(spark, clean_ledger(raw, roles, keep=INVOICE_KEEP), out)
    return J.cross_sell(spark, ledger, out, has_product=roles.product is not None)


def projections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and write the monthly, seasonal, extremes and forecast tables."""
    out = job_folder(spark, "projections", data_dir)
    return J.projections(spark, _clean_written(spark, data_dir, out), out)


def growth_summary(spark: SparkSession, data_dir: str, **roles) -> DataFrame:
    """One row answering retention, expansion and projection questions; roles may be
    given explicitly in place of header detection."""
    out = job_folder(spark, "growth_summary", data_dir)
    return J.growth_summary(spark, _clean_written(spark, data_dir, out, **roles))


CROSS_SELL_JOB_SQL = cross_sell_sql(CLEAN_INVOICE_LEDGER_SQL) + """
SELECT (row_number() OVER (ORDER BY missed_opportunities DESC, customer_bought))::INTEGER AS rank,
  customer_bought, likely_needs, missed_opportunities, target_customers FROM opp"""

RETENTION_AUDIT_JOB_SQL = audit_sql(profile_sql(invoice_ledger_sql()))
