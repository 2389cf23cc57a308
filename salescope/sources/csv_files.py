"""CSV sources and sinks for sales tables.

Reading keeps text exactly (no trimming of blanks), survives quoted fields with commas,
quotes and line breaks, and nulls the usual missing-value tokens in text columns.
Writing in a sort order range-partitions the rows, so part files sorted by name are in
order; reading back "in file order" numbers rows by file name, block and line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.parsing import null_missing
from salescope.operators.ledger import q
from salescope.operators.ranking import with_position

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_EXACT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIMESTAMP_TEXT,
}


def _null_tokens(df: DataFrame) -> DataFrame:
    return df.select(*[
        null_missing(q(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else q(f.name)
        for f in df.schema.fields
    ])


def read_sales_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    infer_types: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Read every part file of a CSV folder (or one file) with a header row.

    With a schema the columns are typed as declared (the production path: no extra pass
    over the data) and found by name, so their order in the file is free; a declared column
    that the header lacks is an error, and so is a part file whose header differs from the
    others. Without a schema types are inferred, or every column is text if ``infer_types``
    is false. Text cells equal to a missing-value token become null; other text is kept
    exactly, blanks included.

    A file is read by one task, because a quoted field may hold line breaks. Where none
    does, turn ``multi_line`` off and large files are split.
    """
    reader = spark.read.options(multiLine=multi_line, enforceSchema=False, **_EXACT)
    if schema is None:
        return _null_tokens(reader.option("inferSchema", infer_types).csv(path))
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header = reader.csv(path).columns
    missing = [name for name in declared.names if name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}; its header is {', '.join(header)}")
    in_file = T.StructType([declared[name] if name in declared.names else T.StructField(name, T.StringType()) for name in header])
    return _null_tokens(reader.schema(in_file).csv(path).select(*[q(name) for name in declared.names]))


def write_sorted_csv(df: DataFrame, path: str, order: Sequence[Column], timestamp_format: str = TIMESTAMP_TEXT) -> None:
    """Write CSV part files with a header, replacing the folder, globally sorted by
    ``order`` so that part files sorted by name hold ascending rows."""
    opts = dict(_EXACT, timestampNTZFormat=timestamp_format)
    df.orderBy(*order).write.mode("overwrite").options(**opts).csv(path)


def read_csv_in_file_order(spark: SparkSession, path: str, schema: T.StructType | str, name: str = "row_position") -> DataFrame:
    """Read a CSV folder and number its rows (0-based) by part-file name, then line."""
    raw = spark.read.options(multiLine=True, **_EXACT).schema(schema).csv(path)
    tagged = raw.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
    ordered = with_position(tagged, [F.col("_file"), F.col("_block"), F.col("_line")], name)
    return ordered.drop("_file", "_block", "_line")
