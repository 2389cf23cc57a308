"""Distributed positions equal a single-task row_number over the same total order."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from salescope.operators.ranking import with_position, with_rank


def test_positions_match_row_number(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:05d}", float(rnd.choice([1, 2, 3, 4.5, None]) or 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, v double")
    order = [F.desc("v"), F.asc("key")]
    got = {r.key: r.rank for r in with_rank(df, order).collect()}
    ref = {r.key: r.rn for r in df.select("key", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == ref


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], "key string")
    assert with_position(empty, [F.col("key")]).count() == 0
    one = spark.createDataFrame([("a",)], "key string")
    assert with_position(one, [F.col("key")]).first().position == 0


def test_positions_hold_on_skewed_partitions(spark):
    big = spark.range(0, 200_000, 1, numPartitions=1)
    small = spark.range(200_000, 200_040, 1, numPartitions=8)
    df = big.union(small).select(((F.col("id") * 7919) % 200_040).alias("k"))
    positioned = with_position(df, [F.col("k")])
    assert positioned.where(F.col("position") != F.col("k")).count() == 0
    ordered = positioned.select("k", F.lag("k").over(Window.orderBy("position")).alias("prev"))
    assert ordered.where(F.col("k") < F.col("prev")).count() == 0


def test_file_order_positions_on_many_lines(spark, scratch):
    """Line tags from a CSV scan feed two range shuffles when counted and numbered
    separately; with enough rows their bounds can differ, which this catches."""
    import os

    from salescope.sources.csv_files import read_csv_in_file_order, write_sorted_csv

    path = os.path.join(scratch, "lines_csv")
    rows = spark.range(120_000).select(F.format_string("%08d", "id").alias("ts"), (F.col("id") % 97).cast("string").alias("c"))
    write_sorted_csv(rows, path, [F.col("ts")])
    back = read_csv_in_file_order(spark, path, "ts string, c string")
    ordered = back.select("ts", F.lag("ts").over(Window.orderBy("row_position")).alias("prev"))
    assert ordered.where(F.col("ts") < F.col("prev")).count() == 0
    assert back.agg(F.countDistinct("row_position"), F.max("row_position")).first() == (120_000, 119_999)
