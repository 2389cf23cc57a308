"""Lenient parsing of uploaded text cells into typed values.

All parsing uses Spark's ``try_`` built-ins so that bad cells become nulls instead of
failing the job under ANSI mode, and everything stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text cells that spreadsheet and CSV exports use for "no value". A cell equal to one of
# these, exactly, is treated as null (the usual pandas missing-value tokens).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Money and amounts are summed exactly in this type so that totals do not depend on
# partitioning; six decimal places are kept.
AMOUNT_TYPE = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing(c: Column | str) -> Column:
    """The cell, or null when it is exactly one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_missing(c: Column | str) -> Column:
    """True when the cell is null or exactly a missing-value token."""
    return null_missing(c).isNull()


def parse_amount(c: Column | str) -> Column:
    """A decimal number (sign, digits, point, exponent, surrounding blanks) as
    decimal(28,6), rounded to six places; null for any other text."""
    return null_missing(c).try_cast(AMOUNT_TYPE)


def amount_or_zero(c: Column | str, numeric: bool = False) -> Column:
    """The amount role: parsed text, or an already numeric column, with 0 for
    anything unreadable. Rows are never dropped for a bad amount."""
    c = _col(c)
    parsed = c.try_cast(AMOUNT_TYPE) if numeric else parse_amount(c)
    return F.coalesce(parsed, F.lit(0).cast(AMOUNT_TYPE))


def _ts(text: Column, fmt: str) -> Column:
    """Wall-clock time of ``text`` in pattern ``fmt`` as timestamp_ntz, or null. The
    ``try_`` parse only validates (it yields null for text that is not a real date or
    time); the value itself comes from the zone-free parser, so the session time zone
    never shifts it."""
    return F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))


def _digit(t: Column, pos: int) -> Column:
    ch = F.substring(t, pos, 1)
    return (ch >= F.lit("0")) & (ch <= F.lit("9"))


def _iso_shape(t: Column, with_time: bool) -> Column:
    """Fixed-width ``yyyy-MM-dd`` (or ``yyyy-MM-dd HH:mm:ss``) shape: separators in place
    and digits at both ends. For text of this shape Spark's built-in cast accepts exactly
    the real dates (and times) that the pattern parser accepts, at a fraction of its cost."""
    shape = (F.substring(t, 5, 1) == "-") & (F.substring(t, 8, 1) == "-") & _digit(t, 1)
    if with_time:
        return (F.length(t) == 19) & shape & (F.substring(t, 11, 1) == " ") & (F.substring(t, 14, 1) == ":") \
            & (F.substring(t, 17, 1) == ":") & _digit(t, 19)
    return (F.length(t) == 10) & shape & _digit(t, 10)


def parse_invoice_date(c: Column | str) -> Column:
    """Invoice dates: ``yyyy-MM-dd`` with optional `` HH:mm:ss``, else ``M/d/yyyy``
    with optional `` H:mm`` or `` H:mm:ss``. Anything else, including impossible dates
    such as 2025-02-30, is null."""
    t = null_missing(c)
    iso = (
        F.when(_iso_shape(t, False), t.try_cast("date").cast("timestamp_ntz"))
        .when(_iso_shape(t, True), t.try_cast("timestamp_ntz"))
    )
    us = F.coalesce(_ts(t, "M/d/yyyy"), _ts(t, "M/d/yyyy H:mm"), _ts(t, "M/d/yyyy H:mm:ss"))
    return F.when(t.contains("/"), us).otherwise(iso)


def date_parser(formats: Sequence[str]) -> Callable[[Column | str], Column]:
    """A parser of dates written in any of ``formats`` (Spark datetime patterns such as
    ``d-M-yyyy`` or ``dd.MM.yyyy HH:mm``): the first that fits counts, else the date is null."""
    return lambda c: F.coalesce(*[_ts(null_missing(c), f) for f in formats])


def parse_till_time(c: Column | str) -> Column:
    """Till sale times: ``yyyy-MM-dd HH:mm:ss``; ``yyyy-MM-ddTHH:mm:ss`` with an optional
    ``Z``, ``+hh:mm`` or ``-hh:mm`` suffix that is ignored (wall-clock time is kept);
    or ``M/d/yyyy H:mm``. Anything else is null."""
    t = null_missing(c)
    local = F.regexp_replace(t, r"(Z|[+-][0-9]{2}:[0-9]{2})$", "")
    return (
        F.when(t.contains("/"), _ts(t, "M/d/yyyy H:mm"))
        .when(t.contains("T"), _ts(local, "yyyy-MM-dd'T'HH:mm:ss"))
        .when(_iso_shape(t, True), t.try_cast("timestamp_ntz"))
    )
