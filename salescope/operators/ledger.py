"""From a raw sales table to a clean ledger of typed sales lines.

The clean ledger has one row per kept input row with columns ``ts`` (timestamp_ntz),
``customer``, ``product``, ``amount`` (decimal(28,6)) plus any pass-through columns.
Rows whose date does not parse are dropped (and can be set aside with
:func:`quarantine_bad_times`); unreadable amounts become 0 and the row stays.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.parsing import AMOUNT_TYPE, amount_or_zero, is_missing, null_missing, parse_invoice_date
from salescope.sources.roles import Roles

LEDGER_COLUMNS = ["ts", "customer", "product", "amount"]


def q(name: str) -> Column:
    """A column by its exact header text, even when it holds spaces or dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def _is_text(df: DataFrame, name: str) -> bool:
    return dict(df.dtypes)[name] == "string"


def _key(df: DataFrame, name: str | None) -> Column:
    if name is None:
        return F.lit(None).cast("string")
    return null_missing(q(name)) if _is_text(df, name) else q(name)


def parsed_time(df: DataFrame, roles: Roles, time_parser: Callable[[Column], Column]) -> Column:
    if _is_text(df, roles.date):
        return time_parser(q(roles.date))
    return q(roles.date).cast("timestamp_ntz")


def clean_ledger(
    raw: DataFrame,
    roles: Roles,
    keep: Sequence[str] = (),
    time_parser: Callable[[Column], Column] = parse_invoice_date,
) -> DataFrame:
    """Bind roles, parse dates and amounts, null missing-value tokens and drop rows
    without a valid date. Customer and product keep their exact text."""
    amount = amount_or_zero(q(roles.amount), numeric=not _is_text(raw, roles.amount))
    extra = [q(c).alias(c) for c in keep]
    return (
        raw.select(
            parsed_time(raw, roles, time_parser).alias("ts"),
            _key(raw, roles.customer).alias("customer"),
            _key(raw, roles.product).alias("product"),
            amount.cast(AMOUNT_TYPE).alias("amount"),
            *extra,
        )
        .where(F.col("ts").isNotNull())
    )


def quarantine_bad_times(
    raw: DataFrame,
    date_column: str,
    columns: Sequence[str],
    time_parser: Callable[[Column], Column] = parse_invoice_date,
    reasons: tuple[str, str] = ("missing_date", "bad_date"),
) -> DataFrame:
    """The rows that :func:`clean_ledger` drops, with their columns unchanged and a reason:
    the first label when the date cell is null or a missing token, else the second."""
    d = q(date_column)
    return raw.where(time_parser(d).isNull()).select(
        *[q(c).alias(c) for c in columns],
        F.when(is_missing(d), F.lit(reasons[0])).otherwise(F.lit(reasons[1])).alias("reason"),
    )
