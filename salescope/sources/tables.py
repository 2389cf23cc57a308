"""Readers of the sales tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known sales table with its declared schema (no inference, so the scan is
    pruned to the columns a query uses and filters are pushed into the Parquet reader)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
