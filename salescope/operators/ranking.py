"""Global positions in a total order without moving all rows into one task.

A plain ``row_number()`` over an unpartitioned window sorts every row in a single task.
Here rows are range-partitioned on the order (and stored with their partition number),
numbered within each range partition by a window over that partition, counted per
partition, and each row's position is its partition's offset (a running sum over one row
per partition, a table bounded by the partition count) plus its number in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.sources.storage import materialize


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the 0-based position (bigint) of each row in the given order. The order should
    be total (end it with a key); rows that tie take consecutive positions in any order.

    The rows are range-partitioned once and stored with their partition number, because
    the counts and the numbering must see the same partitions: two separate range
    shuffles of the same rows may sample different bounds.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "ranked_rows")
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.withColumn("_row", F.row_number().over(within) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    position = (F.col("_offset") + F.col("_row")).cast("long")
    return numbered.join(F.broadcast(offsets), "_part").select(*[F.col(f"`{c}`") for c in df.columns], position.alias(name))


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position (int) of each row in the given order."""
    return with_position(df, order, "_pos").withColumn(name, (F.col("_pos") + 1).cast("int")).drop("_pos")
