"""End-to-end jobs: read a sales table with a declared schema, clean it, write the clean
ledger, compute report sections from that one written ledger (a consistent snapshot, and
the lineage is cut so nothing is re-parsed) and write one report table per section.

Every write replaces earlier output at the same path, so a rerun never appends.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.display import REPORT_FLAGS
from salescope.functions.parsing import date_parser, parse_invoice_date
from salescope.operators import cross_sell as X
from salescope.operators import forecast as FC
from salescope.operators import projections as P
from salescope.operators import retention as R
from salescope.operators.ledger import clean_ledger
from salescope.sources.csv_files import read_sales_csv
from salescope.sources.roles import bind_roles

AUDIT_COLUMNS = [
    ("section", "string"), ("rank", "int"), ("customer", "string"), ("total_ltv", "double"),
    ("recency_days", "bigint"), ("churn_risk_score", "double"), ("status", "string"),
    ("customer_count", "bigint"), ("total_revenue", "double"), ("high_risk_count", "bigint"),
    ("revenue_at_risk", "double"),
]


def write_ledger(spark: SparkSession, ledger: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean ledger and return it read back from storage."""
    path = f"{out_dir}/ledger"
    ledger.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _conform(df: DataFrame, columns) -> DataFrame:
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns])


def retention_audit(spark: SparkSession, ledger: DataFrame, out_dir: str, threshold: float = R.RISK_THRESHOLD) -> DataFrame:
    """Summary, priority call list and recovery list of one ledger, written as three report
    tables under ``out_dir`` and returned as their union tagged by ``section``."""
    profile_path = f"{out_dir}/profile"
    R.customer_profile(ledger).write.mode("overwrite").parquet(profile_path)
    profile = spark.read.parquet(profile_path)
    kpis = R.portfolio_kpis(profile)
    risk = R.revenue_at_risk(profile, threshold)
    summary = kpis.select(
        F.lit("summary").alias("section"), "customer_count", "total_revenue",
        risk.select("high_risk_count").scalar().alias("high_risk_count"),
        risk.select("revenue_at_risk").scalar().alias("revenue_at_risk"),
    )
    priority = R.priority_call_list(profile, threshold=threshold, labels=REPORT_FLAGS).select(
        F.lit("priority").alias("section"), "rank", "customer", "total_ltv", "recency_days",
        F.col("risk_flag").alias("status"),
    )
    recovery = R.recovery_list(profile, threshold).select(F.lit("recovery").alias("section"), "*")
    sections = {"summary": summary, "priority": priority, "recovery": recovery}
    out = None
    for name, df in sections.items():
        _conform(df, AUDIT_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/report/{name}")
        back = spark.read.parquet(f"{out_dir}/report/{name}")
        out = back if out is None else out.unionByName(back)
    return out


def projections(spark: SparkSession, ledger: DataFrame, out_dir: str) -> DataFrame:
    """Monthly series, seasonal profile, extremes and forecast of one ledger, each written
    as a report table and returned as their union tagged by ``section``."""
    monthly_path = f"{out_dir}/report/monthly"
    P.monthly_revenue(ledger).write.mode("overwrite").parquet(monthly_path)
    monthly = spark.read.parquet(monthly_path)
    seasonal_path = f"{out_dir}/report/seasonal"
    P.seasonality(ledger).write.mode("overwrite").parquet(seasonal_path)
    seasonal = spark.read.parquet(seasonal_path)
    P.peak_and_lean_month(seasonal).write.mode("overwrite").parquet(f"{out_dir}/report/extremes")
    FC.revenue_forecast(monthly).write.mode("overwrite").parquet(f"{out_dir}/report/forecast")
    return P.projection_sections(
        monthly, seasonal, spark.read.parquet(f"{out_dir}/report/extremes"), spark.read.parquet(f"{out_dir}/report/forecast")
    )


def cross_sell(spark: SparkSession, ledger: DataFrame, out_dir: str, has_product: bool = True) -> DataFrame:
    """Cross-sell opportunities of one ledger, written as a table (replacing an earlier
    one). Without a product column the job warns and returns an empty table."""
    schema = T.StructType([
        T.StructField("rank", T.IntegerType()), T.StructField("customer_bought", T.StringType()),
        T.StructField("likely_needs", T.StringType()), T.StructField("missed_opportunities", T.LongType()),
        T.StructField("target_customers", T.StringType()),
    ])
    job = None
    if not has_product:
        warnings.warn("no product column: cross-sell skipped", stacklevel=2)
        result = spark.createDataFrame([], schema)
    else:
        job = X.CrossSell(ledger)
        result = job.opportunities()
    result.write.mode("overwrite").parquet(f"{out_dir}/opportunities")
    if job is not None:
        job.release()
    return spark.read.parquet(f"{out_dir}/opportunities")


def growth_summary(spark: SparkSession, ledger: DataFrame) -> DataFrame:
    """One row answering the three questions: retention figures, the number of cross-sell
    opportunities and the next-month forecast with peak and lean months. Each part is a
    one-row scalar subquery; a part without a result is null."""
    profile = R.customer_profile(ledger)
    kpis = R.portfolio_kpis(profile)
    risk = R.revenue_at_risk(profile)
    opportunities = X.CrossSell(ledger).opportunities()
    fc = FC.revenue_forecast(P.monthly_revenue(ledger))
    extremes = P.peak_and_lean_month(P.seasonality(ledger))
    parts = {
        "snapshot": R.snapshot_date(ledger),
        "kpis": kpis,
        "risk": risk,
        "opportunities": opportunities.agg(F.count(F.lit(1)).alias("opportunity_rows")),
        "forecast": fc.select("forecast_month", "forecast"),
        "extremes": extremes.select("peak_month", "lean_month"),
    }
    # One scalar subquery per part, returning all of its fields as a struct; each is
    # evaluated once however many fields are taken from it.
    values = {name: df.select(F.struct(*df.columns).alias("v")).scalar() for name, df in parts.items()}
    fields = [
        ("snapshot", "snapshot_ts"), ("kpis", "customer_count"), ("kpis", "total_revenue"),
        ("risk", "high_risk_count"), ("risk", "revenue_at_risk"), ("opportunities", "opportunity_rows"),
        ("forecast", "forecast_month"), ("forecast", "forecast"), ("extremes", "peak_month"), ("extremes", "lean_month"),
    ]
    return spark.range(1).select(*[values[part].getField(field).alias(field) for part, field in fields])


def analyze_csv(
    spark: SparkSession,
    path: str,
    out_dir: str,
    date_formats: Sequence[str] = (),
    multi_line: bool = True,
    **columns: str | None,
) -> dict[str, DataFrame]:
    """All three analyses of any sales CSV (a file or a folder of part files): the clean
    ledger is written to ``out_dir/ledger`` and the report tables of each analysis to
    ``out_dir/retention``, ``out_dir/cross_sell`` and ``out_dir/projections``, from which the
    returned tables are read.

    ``columns`` names the column of a role (``date``, ``customer``, ``amount``, ``product``)
    where its header text does not tell. ``date_formats`` lists how dates are written
    (see :func:`~salescope.functions.parsing.date_parser`); without it ISO and
    month-first dates are read."""
    raw = read_sales_csv(spark, path, infer_types=False, multi_line=multi_line)
    roles = bind_roles(raw.columns, **columns)
    parser = date_parser(date_formats) if date_formats else parse_invoice_date
    ledger = write_ledger(spark, clean_ledger(raw, roles, time_parser=parser), out_dir)
    return {
        "retention": retention_audit(spark, ledger, f"{out_dir}/retention"),
        "cross_sell": cross_sell(spark, ledger, f"{out_dir}/cross_sell", has_product=roles.product is not None),
        "projections": projections(spark, ledger, f"{out_dir}/projections"),
    }


def csv_report(found: dict[str, DataFrame]) -> DataFrame:
    """The tables of :func:`analyze_csv` as one report, every line tagged with its ``section``; columns that a
    section lacks are null."""
    opportunities = found["cross_sell"].select(F.lit("opportunities").alias("section"), "*")
    lines = found["retention"].unionByName(opportunities, allowMissingColumns=True)
    return lines.unionByName(found["projections"], allowMissingColumns=True)
