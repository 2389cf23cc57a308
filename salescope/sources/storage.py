"""Where jobs write their tables.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir`` (the same
folder that holds checkpoints), falling back to the session's warehouse folder. Each run
writes into a new sub-folder so that runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/salescope/{job}-{uuid.uuid4().hex[:12]}"


def stored_table(df, name: str):
    """Write ``df`` once as a Parquet table under the shared root (the checkpoint folder)
    and return ``(table, path)``: a DataFrame reading the stored rows, with its lineage
    cut, and the folder it lives in."""
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def materialize(df, name: str):
    """Compute ``df`` once and return a DataFrame that reads the stored result, cutting its
    lineage (see :func:`stored_table`): one job, and the table carries size statistics
    the optimizer uses. Used for intermediates read several times."""
    return stored_table(df, name)[0]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (callers pass only their own folders)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def free_shuffle_files(spark: SparkSession) -> None:
    """Have Spark delete the files of finished shuffles, which it does when the JVM collects garbage. Between
    the steps of a long job this keeps them from filling the disk."""
    spark.sparkContext._jvm.System.gc()


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The output folder of a job over one source: stable, so that running the job again
    on the same source replaces its earlier tables instead of adding new ones."""
    import hashlib

    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/salescope/jobs/{job}/{tag}"
