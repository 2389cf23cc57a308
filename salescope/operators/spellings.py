"""Customers typed in several ways: which spellings mean one customer, and the main one of each.

Spellings belong together when they differ only in case, surplus spaces or the way accents are
stored (one character, or a letter and an accent after it). Accents themselves and punctuation still
tell customers apart."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _composed(name: Column) -> Column:
    """The name with letters and their accents composed into single characters (Unicode NFC), which
    Spark has no function for."""

    def compose(names: pd.Series) -> pd.Series:
        return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")

    return F.pandas_udf(compose, "string")(name)


def main_spellings(ledger: DataFrame) -> DataFrame:
    """Per distinct customer text: its ledger rows and ``merged_customer``, the spelling of that customer
    with most rows, on a tie the smallest text by code point. Rows without a customer are left out.

    The ledger is counted first, so names are composed once per distinct text, and a customer with a
    large share of all rows is one row here."""
    counts = ledger.where(F.col("customer").isNotNull()).groupBy("customer").agg(F.count(F.lit(1)).alias("line_count"))
    plain = F.regexp_replace(F.trim(F.lower(_composed(F.col("customer")))), " +", " ")
    main = Window.partitionBy("plain").orderBy(F.desc("line_count"), "customer")
    return counts.withColumn("plain", plain).select("customer", "line_count", F.first("customer").over(main).alias("merged_customer"))


def with_main_spellings(ledger: DataFrame) -> DataFrame:
    """The ledger with every customer under their main spelling, all columns and rows kept."""
    changed = main_spellings(ledger).where("customer != merged_customer").select("customer", "merged_customer")
    merged = F.coalesce("merged_customer", "customer")
    return ledger.join(changed, "customer", "left").withColumn("customer", merged).select(*ledger.columns)
