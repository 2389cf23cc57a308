"""Display text for reports and dashboards, built from JVM-side string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the risk flag: dashboard wording and printed-report wording.
DASHBOARD_FLAGS = ("🚩 HIGH RISK", "✅ STABLE")
REPORT_FLAGS = ("!!! FLAG !!!", "Stable")


def whole_with_separators(x: Column) -> Column:
    """A number rounded to a whole number, halves to even, with comma thousands
    separators and a leading minus when negative (``-1,234``), also if it rounds to zero (``-0``)."""
    return F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), F.format_number(F.abs(F.bround(x, 0)), 0))


def risk_flag(score: Column, threshold: float = 70.0, labels: tuple[str, str] = DASHBOARD_FLAGS) -> Column:
    """High-risk label when the score is strictly above the threshold, else the stable label."""
    return F.when(score > F.lit(threshold), F.lit(labels[0])).otherwise(F.lit(labels[1]))


def outreach_message(customer: Column, score: Column, last_item: Column, urgent_above: float = 80.0) -> Column:
    """Win-back text; the wording turns to a restock offer above the urgency score.
    Null when there is no last item."""
    action = F.when(score > F.lit(urgent_above), F.lit("restock")).otherwise(F.lit("check on"))
    return F.concat(
        F.lit("Hi "), customer, F.lit(", it's been a while! We wanted to "), action,
        F.lit(" your "), last_item, F.lit(". Can we help?"),
    )
