"""Projections: gap-filled monthly revenue, the seasonal profile and its extremes.

Monthly series are aggregated per (series key, month) first, so everything after the
first shuffle works on one row per key and month, a table bounded by keys times months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month(ts: str = "ts"):
    return F.trunc(F.col(ts).cast("date"), "month")


def monthly_revenue(ledger: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per series key (none for one overall series): one row per calendar month from the
    key's first month to its last, none skipped; revenue is the exact sum as double, 0
    for months without rows. ``month_end`` is the month's last day."""
    keys = list(keys)
    rows = ledger.where(F.col("ts").isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    sums = rows.groupBy(*keys, _month().alias("month")).agg(F.sum("amount").alias("rev"))
    # each month with rows also stands for the empty months up to the next one
    following = F.lead("month").over(Window.partitionBy(*(keys or [F.lit(0)])).orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("month"))
    filled = sums.withColumn("until", until).select(
        *keys, "month", "rev", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("each")
    )
    revenue = F.when(F.col("each") == F.col("month"), F.coalesce(F.col("rev"), F.lit(0))).otherwise(F.lit(0))
    return filled.select(*keys, F.last_day("each").alias("month_end"), revenue.cast("double").alias("revenue"))


def revenue_restatements(ledger: DataFrame, known_at: str) -> DataFrame:
    """How much of each month's revenue was known when: per month of sale and month in which rows became
    known (by their time ``known_at``) the rows and revenue added, the revenue known by then and its
    share of all revenue of the month of sale, null when that is 0."""
    known = F.trunc(F.col(known_at).cast("date"), "month").alias("known")
    added = ledger.groupBy(_month().alias("month"), known).agg(F.count(F.lit(1)).alias("line_count"), F.sum("amount").alias("added"))
    upto = Window.partitionBy("month").orderBy("known").rowsBetween(Window.unboundedPreceding, 0)
    sums = added.withColumn("so_far", F.sum("added").over(upto)).withColumn("whole", F.sum("added").over(Window.partitionBy("month")))
    so_far, whole = F.col("so_far").cast("double"), F.col("whole").cast("double")
    return sums.select(
        F.last_day("month").alias("month_end"), F.last_day("known").alias("known_month_end"), "line_count",
        F.col("added").cast("double").alias("revenue_added"), so_far.alias("revenue_known"),
        F.when(whole != 0, so_far / whole).alias("share_known"))


def seasonality(ledger: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean line amount per month of the year, all years pooled (per key if given); months
    without rows are absent. ``month_name`` is the full English name."""
    keys = list(keys)
    rows = ledger
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return (
        rows.groupBy(*keys, F.month("ts").alias("month_num"))
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"), F.min("ts").alias("any_ts"))
        .select(
            *keys, "month_num",
            F.date_format("any_ts", "MMMM").alias("month_name"),
            (F.col("total").cast("double") / F.col("n")).alias("avg_amount"),
        )
    )


def peak_and_lean_month(seasonal: DataFrame) -> DataFrame:
    """The months with the greatest and least mean; the earliest month wins ties. No row
    when the profile is empty."""
    peak = F.min(F.struct((-F.col("avg_amount")).alias("k"), "month_num", "month_name"))
    lean = F.min(F.struct(F.col("avg_amount").alias("k"), "month_num", "month_name"))
    return (
        seasonal.agg(peak.alias("peak"), lean.alias("lean"))
        .where(F.col("peak").isNotNull())
        .select(
            F.col("peak.month_num").alias("peak_month_num"), F.col("peak.month_name").alias("peak_month"),
            F.col("lean.month_num").alias("lean_month_num"), F.col("lean.month_name").alias("lean_month"),
        )
    )


def projection_sections(monthly: DataFrame, seasonal: DataFrame, extremes: DataFrame, forecast: DataFrame) -> DataFrame:
    """The four projection tables as one, tagged by section; absent columns are null."""
    m = monthly.select(F.lit("monthly").alias("section"), "month_end", "revenue")
    s = seasonal.select(F.lit("seasonal").alias("section"), "month_num", "month_name", "avg_amount")
    peak = extremes.select(F.lit("extremes").alias("section"), F.lit("peak").alias("label"),
                           F.col("peak_month_num").alias("month_num"), F.col("peak_month").alias("month_name"))
    lean = extremes.select(F.lit("extremes").alias("section"), F.lit("lean").alias("label"),
                           F.col("lean_month_num").alias("month_num"), F.col("lean_month").alias("month_name"))
    f = forecast.select(F.lit("forecast").alias("section"), "n_months", "forecast_month", "forecast")
    out = m.unionByName(s, allowMissingColumns=True).unionByName(peak, allowMissingColumns=True)
    out = out.unionByName(lean, allowMissingColumns=True).unionByName(f, allowMissingColumns=True)
    return out.select(
        "section", F.col("label").cast("string"), F.col("month_end").cast("date"), F.col("revenue").cast("double"),
        F.col("month_num").cast("int"), F.col("month_name").cast("string"), F.col("avg_amount").cast("double"),
        F.col("n_months").cast("long"), F.col("forecast_month").cast("date"), F.col("forecast").cast("double"),
    )
