"""Reading corpus tables and small expression helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder, read with the schema its files carry."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row: it is bound to a lambda variable,
    which the optimizer never inlines, however often the expression refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def packed(df: DataFrame, **more: Column) -> DataFrame:
    """All columns of ``df`` in one struct ``row``, beside the columns ``more``: helper names
    cannot clash with the columns of the input, and ``select("row.*")`` restores them."""
    return df.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in more.items()])
