"""Retention: customer profiles (recency, frequency, spend), churn risk and the lists
and figures built on them.

The snapshot (latest sale plus one day) and the largest recency are global scalars. They
are computed as one-row aggregates used as scalar subqueries, so no window moves all
customers into one task and no cross join is planned. Per-customer aggregation is
algebraic (max, count, sum), so a hot customer is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.display import DASHBOARD_FLAGS, outreach_message, risk_flag, whole_with_separators
from salescope.operators.cross_sell import CrossSell
from salescope.operators.ranking import with_rank
from salescope.sources.storage import materialize

RISK_THRESHOLD = 70.0
URGENT_THRESHOLD = 80.0

PROFILE_COLUMNS = ["customer", "recency_days", "frequency_count", "total_ltv", "avg_order_value", "churn_risk_score"]


def customer_totals(ledger: DataFrame, within: Sequence[str] = (), **more: Column) -> DataFrame:
    """Per customer, the null customer included: latest sale, row count and exact spend, and the
    aggregates ``more``; split by the columns ``within`` if given."""
    return ledger.groupBy(*within, "customer").agg(
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("frequency_count"),
        F.sum("amount").alias("ltv_exact"),
        *[value.alias(name) for name, value in more.items()],
    )


def snapshot_date(ledger: DataFrame) -> DataFrame:
    """One row: the latest ts of the ledger plus exactly one day; no row when empty."""
    return ledger.agg(F.max("ts").alias("latest")).where(F.col("latest").isNotNull()).select(
        (F.col("latest") + F.expr("INTERVAL 1 DAY")).alias("snapshot_ts")
    )


def score_totals(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Profile of every non-null customer from :func:`customer_totals` rows, with their columns ``within``.

    Keeps ``ltv_exact`` (the decimal sum) beside the output columns so that totals over
    customers can be summed exactly before any conversion to double.
    """
    bounds = totals.agg(
        F.max("last_ts").alias("latest"),
        F.min(F.when(F.col("customer").isNotNull(), F.col("last_ts"))).alias("stalest"),
    ).select(
        F.struct(
            (F.col("latest") + F.expr("INTERVAL 1 DAY")).alias("snapshot"),
            F.timestamp_diff("DAY", F.col("stalest"), F.col("latest") + F.expr("INTERVAL 1 DAY")).alias("max_recency"),
        ).alias("b")
    )
    b = bounds.scalar()
    recency = F.timestamp_diff("DAY", F.col("last_ts"), b.getField("snapshot"))
    return totals.where(F.col("customer").isNotNull()).select(
        *within,
        "customer",
        recency.alias("recency_days"),
        "frequency_count",
        F.col("ltv_exact").cast("double").alias("total_ltv"),
        (F.col("ltv_exact").cast("double") / F.col("frequency_count")).alias("avg_order_value"),
        (recency.cast("double") / b.getField("max_recency").cast("double") * F.lit(100.0)).alias("churn_risk_score"),
        "ltv_exact",
    )


def customer_profile(ledger: DataFrame, store: bool = True) -> DataFrame:
    """Profile with the exact spend column kept (see :func:`score_totals`).

    The per-customer totals are read twice (for the global snapshot and per customer), so
    by default they are computed once and stored: one pass over the ledger instead of two,
    and the stored table is one row per customer.
    """
    totals = customer_totals(ledger)
    return score_totals(materialize(totals, "customer_totals") if store else totals)


def customer_rfm_within(ledger: DataFrame, column: str) -> DataFrame:
    """The customer profile split by a column of the ledger, nulls included. All parts share the
    ledger's snapshot and the largest recency of any part."""
    totals = materialize(customer_totals(ledger, [column]), "customer_totals")
    return score_totals(totals, [column]).select(column, *PROFILE_COLUMNS)


def customer_rfm(ledger: DataFrame, store: bool = True) -> DataFrame:
    """Per customer: whole 24-hour periods since the last sale up to the snapshot (at
    least 1), row count, lifetime spend, mean line amount and the churn risk score, which
    is the recency as a percentage of the largest recency."""
    return customer_profile(ledger, store).select(*PROFILE_COLUMNS)


def at_risk(profile: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Customers whose score is strictly above the threshold."""
    return profile.where(F.col("churn_risk_score") > F.lit(threshold))


def customer_health(profile: DataFrame) -> DataFrame:
    """Value, recency and score of every customer (the health-matrix chart's table)."""
    return profile.select("customer", "total_ltv", "recency_days", "churn_risk_score")


def portfolio_kpis(profile: DataFrame) -> DataFrame:
    """Customer count and total revenue of the profile; both 0 with no customers."""
    return profile.agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.coalesce(F.sum("ltv_exact"), F.lit(0)).cast("double").alias("total_revenue"),
    )


def revenue_at_risk(profile: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Number of at-risk customers and their exact lifetime spend; 0 when none."""
    risky = F.col("churn_risk_score") > F.lit(threshold)
    return profile.agg(
        F.count_if(risky).alias("high_risk_count"),
        F.coalesce(F.sum(F.when(risky, F.col("ltv_exact"))), F.lit(0)).cast("double").alias("revenue_at_risk"),
    )


def priority_call_list(
    profile: DataFrame, size: int = 10, threshold: float = RISK_THRESHOLD, labels: tuple[str, str] = DASHBOARD_FLAGS
) -> DataFrame:
    """The most valuable customers, stalest first among equals, flagged by risk. Not
    filtered on risk. A global top-k: each task keeps its own top rows before the merge."""
    order = [F.desc("total_ltv"), F.desc("recency_days"), F.asc("customer")]
    top = profile.orderBy(*order).limit(size)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer", "total_ltv", "recency_days",
        risk_flag(F.col("churn_risk_score"), threshold, labels).alias("risk_flag"),
        "churn_risk_score",
    )


def recovery_list(profile: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Every at-risk customer, most valuable first, ranked 1.. without a cap."""
    ranked = with_rank(at_risk(profile, threshold), [F.desc("total_ltv"), F.asc("customer")])
    return ranked.select("rank", "customer", "total_ltv", "recency_days", "churn_risk_score")


def outreach_messages(ledger: DataFrame, urgent_above: float = URGENT_THRESHOLD) -> DataFrame:
    """A win-back message per customer naming the last product: that of the latest row that has
    one, on equal times the greatest product text. The message is null without a product. Totals
    and last products come from one pass over the ledger."""
    last = F.max(F.when(F.col("product").isNotNull(), F.struct("ts", "product"))).getField("product")
    totals = materialize(customer_totals(ledger, last_item=last), "customer_totals")
    return score_totals(totals, ["last_item"]).select(
        "customer", "churn_risk_score", "last_item",
        outreach_message(F.col("customer"), F.col("churn_risk_score"), F.col("last_item"), urgent_above).alias("message"),
    )


def report_display_text(profile: DataFrame) -> DataFrame:
    """Display strings of money, days and risk percent for each customer."""
    v = whole_with_separators(F.col("total_ltv"))
    days = F.col("recency_days").cast("string")
    return profile.select(
        "customer",
        F.concat(F.lit("INR "), v).alias("ltv_inr"),
        F.concat(F.lit("₹"), v).alias("ltv_rupee"),
        v.alias("ltv_plain"),
        F.concat(days, F.lit("d")).alias("recency_short"),
        F.concat(days, F.lit(" days")).alias("recency_long"),
        F.concat(F.col("churn_risk_score").cast("long").cast("string"), F.lit("%")).alias("risk_pct"),
    )


def month_end_states(ledger: DataFrame, threshold: float = RISK_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """The months that have sales, and each customer as scored at the end of each such month from
    their first purchase on: exact spend so far, whether the score is above the threshold, and
    ``last_month``, the month of their latest purchase of all.

    The profile at a month's end takes only rows before the next month (snapshot = their latest ts
    plus a day). Each customer's state is carried over the months with a running window per customer
    (one row per customer and such month), so all months together cost one pass instead of one profile
    per month. Per-month scalars (latest sale, stalest customer) form a table bounded by the number
    of months and are broadcast.
    """
    month = F.trunc(F.col("ts").cast("date"), "month")
    # One pass over the ledger: per customer and month (the customerless rows as one more
    # group, for the latest sale of each month), stored because every later step reads it.
    per_all = materialize(
        ledger.groupBy("customer", month.alias("month")).agg(F.max("ts").alias("last_in_month"), F.sum("amount").alias("spent")),
        "customer_months",
    )
    per_cm = per_all.where(F.col("customer").isNotNull())
    by_month = per_all.groupBy("month").agg(F.max("last_in_month").alias("latest_in_month"))
    sale_months = by_month.agg(F.collect_list("month").alias("months")).scalar()
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    latest = by_month.select(
        "month", (F.max("latest_in_month").over(upto) + F.expr("INTERVAL 1 DAY")).alias("snapshot")
    )
    spans = per_cm.groupBy("customer").agg(F.min("month").alias("first"), F.max("month").alias("last_month"))
    grid = spans.withColumn("months", sale_months).select(
        "customer", "last_month", F.explode(F.filter("months", lambda m: m >= F.col("first"))).alias("month"))
    running = Window.partitionBy("customer").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    state = grid.join(per_cm, ["customer", "month"], "left").select(
        "customer", "month", "last_month",
        F.max("last_in_month").over(running).alias("last_ts"),
        F.sum("spent").over(running).alias("ltv_exact"),
    )
    stalest = state.groupBy("month").agg(F.min("last_ts").alias("stalest"))
    scalars = latest.join(stalest, "month", "left").select(
        "month", "snapshot", F.timestamp_diff("DAY", F.col("stalest"), F.col("snapshot")).alias("max_recency")
    )
    recency = F.timestamp_diff("DAY", F.col("last_ts"), F.col("snapshot"))
    risky = recency.cast("double") / F.col("max_recency").cast("double") * F.lit(100.0) > F.lit(threshold)
    scored = state.join(F.broadcast(scalars), "month").select("month", "customer", "ltv_exact", "last_month", risky.alias("high_risk"))
    return by_month.select("month"), scored


def monthly_at_risk_history(ledger: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """For each calendar month from the first to the last sale: the profile as it stood at
    the month's end, with its customer count, at-risk count and the exact spend of the at-risk
    customers (see :func:`month_end_states`)."""
    sale_months, scored = month_end_states(ledger, threshold)
    counts = scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if("high_risk").alias("high_risk_count"),
        F.sum(F.when(F.col("high_risk"), F.col("ltv_exact"))).alias("at_risk_exact"),
    )
    # a month without sales has the figures of the month before it
    until = F.coalesce(F.add_months(F.lead("month").over(Window.orderBy("month")), -1), F.col("month"))
    known = sale_months.select("month", until.alias("until")).join(counts, "month", "left")
    return known.withColumn("each", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))).select(
        F.last_day("each").alias("month_end"),
        F.coalesce(F.col("customer_count"), F.lit(0)).cast("long").alias("customer_count"),
        F.coalesce(F.col("high_risk_count"), F.lit(0)).cast("long").alias("high_risk_count"),
        F.coalesce(F.col("at_risk_exact"), F.lit(0)).cast("double").alias("revenue_at_risk"),
    )


def churn_flag_backtest(ledger: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """For each month with sales: how many customers were flagged at its end and how many were stable,
    and how many of each have bought again since, whatever the amount. The score knows nothing of
    later sales; a customer has returned when the month of their latest purchase is a later one."""
    sale_months, scored = month_end_states(ledger, threshold)
    returned = F.col("last_month") > F.col("month")
    counts = scored.groupBy("month").agg(
        F.count_if("high_risk").alias("high_risk_count"),
        F.count_if(F.col("high_risk") & returned).alias("high_risk_returned"),
        F.count_if(~F.col("high_risk")).alias("stable_count"),
        F.count_if(~F.col("high_risk") & returned).alias("stable_returned"),
    )
    return sale_months.join(counts, "month", "left").select(
        F.last_day("month").alias("month_end"), *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts.columns[1:]])


def retention_cohorts(ledger: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase, and for each later month in which any of
    them bought: how many did, their share of the cohort and their exact spend.

    The ledger is reduced to one row per customer and month first; the cohort's size is the number of
    its customers in their first month, so no second count is needed."""
    month = F.trunc(F.col("ts").cast("date"), "month").alias("month")
    months = ledger.where(F.col("customer").isNotNull()).groupBy("customer", month).agg(F.sum("amount").alias("spent"))
    cohort = F.min("month").over(Window.partitionBy("customer")).alias("cohort")
    active = months.select("month", "spent", cohort).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("spent"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.last_day("cohort").alias("cohort_month_end"), F.last_day("month").alias("month_end"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        F.col("spent").cast("double").alias("revenue"),
    )


def revenue_change_drivers(ledger: DataFrame) -> DataFrame:
    """Why revenue changed from each month to the next: the change and the number of customers by driver.
    Customers are ``new``, ``returned`` after a month or more without a purchase, ``lost`` (they bought in
    the month before only) or buy ``more``, ``less`` or the ``same``; rows without a customer are their own
    driver and count no customers.

    Each customer's months are compared with the one before along a window per customer, so a customer
    has at most two rows per month of theirs: one for it, and one for the month after if they skip it."""
    month = F.trunc(F.col("ts").cast("date"), "month").alias("month")
    spent = materialize(ledger.groupBy("customer", month).agg(F.sum("amount").alias("spent")), "customer_months")
    last = spent.agg(F.max("month")).scalar()
    history = Window.partitionBy("customer").orderBy("month")
    months = spent.select(
        "*", last.alias("last"), F.lag(F.struct("month", "spent")).over(history).alias("before"), F.lead("month").over(history).alias("following"))
    next_month = F.add_months("month", 1)
    steady = F.add_months("before.month", 1) == F.col("month")
    change = F.when(steady, F.col("spent") - F.col("before.spent")).otherwise(F.col("spent"))
    driver = (
        F.when(F.col("before").isNull(), "new").when(~steady, "returned")
        .when(change > 0, "more").when(change < 0, "less").otherwise("same"))
    own = F.struct(F.col("month"), driver.alias("driver"), change.alias("change"))
    skips = (next_month <= F.col("last")) & F.coalesce(F.col("following") != next_month, F.lit(True))
    lost = F.struct(next_month.alias("month"), F.lit("lost").alias("driver"), (-F.col("spent")).alias("change"))
    events = months.select("customer", F.explode(F.array_compact(F.array(own, F.when(skips, lost)))).alias("event"))
    known = F.col("customer").isNotNull()
    by_driver = events.groupBy("event.month", F.when(known, F.col("event.driver")).otherwise("no customer").alias("driver"))
    return by_driver.agg(F.count("customer").alias("customer_count"), F.sum("event.change").cast("double").alias("revenue_change")).select(
        F.last_day("month").alias("month_end"), "driver", "customer_count", "revenue_change")


def customer_action_sheet(ledger: DataFrame) -> DataFrame:
    """One row per customer for the sales team: value, recency and score, a risk flag, the win-back message
    (null without a product) and ``offers``, the products that buyers of the same things also bought and
    this customer never did, in text order.

    The ledger is read once, into a row per customer and product; the profile, the last products
    and the baskets all come from that table."""
    pairs = materialize(
        ledger.groupBy("customer", "product").agg(F.max("ts").alias("ts"), F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")),
        "customer_products")
    last = F.max(F.when(F.col("product").isNotNull(), F.struct("ts", "product"))).getField("product")
    totals = pairs.groupBy("customer").agg(
        F.max("ts").alias("last_ts"), F.sum("lines").alias("frequency_count"), F.sum("amount").alias("ltv_exact"), last.alias("last_item"))
    bought = pairs.where(F.col("product").isNotNull())
    counts = bought.groupBy("product").agg(F.sum("lines").alias("line_count"))
    targets = CrossSell(bought, line_counts=counts, masks_from=bought).targets()
    offers = targets.groupBy("customer").agg(F.sort_array(F.collect_set("partner")).alias("offers"))
    score = F.col("churn_risk_score")
    return score_totals(materialize(totals, "customer_totals"), ["last_item"]).join(offers, "customer", "left").select(
        "customer", "total_ltv", "recency_days", "churn_risk_score", risk_flag(score, RISK_THRESHOLD).alias("risk_flag"),
        outreach_message(F.col("customer"), score, F.col("last_item"), URGENT_THRESHOLD).alias("message"),
        F.coalesce("offers", F.array().cast("array<string>")).alias("offers"))
