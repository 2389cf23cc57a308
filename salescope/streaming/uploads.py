"""Streaming jobs over invoice uploads: ingestion, de-duplication, and live monthly
revenue, customer profiles and cross-sell."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.operators import cross_sell as X
from salescope.operators import projections as P
from salescope.operators import retention as R
from salescope.operators import uploads as U
from salescope.operators.ledger import quarantine_bad_times
from salescope.plans.ledgers import invoice_ledger_from
from salescope.sources.schemas import INVOICE_UPLOADS
from salescope.sources.storage import remove_folder, stored_table


def upload_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Invoice upload files in a landing folder as a stream, oldest files first. With one
    file per upload, the default of one file per micro-batch refreshes every result after
    each upload; raise ``files_per_batch`` to catch up on a backlog in fewer batches."""
    return (
        spark.readStream.schema(INVOICE_UPLOADS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, path: str, complete: bool) -> list[int]:
    """Numbers of the versions under ``path``; with ``complete`` only of those fully written."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    folders = [st.getPath() for st in fs.listStatus(hpath) if st.getPath().getName().startswith("v=")]
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [int(f.getName()[2:]) for f in folders if not complete or fs.exists(marker(f, "_SUCCESS"))]


class _Publisher:
    """Publishes a result table as numbered versions ``<path>/v=<number>``: a version is
    complete once its ``_SUCCESS`` marker exists, so readers never see a half-written
    table. Numbers go on from the highest in the folder, so a restarted job, even one with
    a new checkpoint, publishes what readers see next. Versions this publisher wrote before
    the previous one are removed."""

    def __init__(self, path: str):
        self.path = path
        self.written: list[int] = []

    def __call__(self, df: DataFrame) -> None:
        version = max(_versions(df.sparkSession, self.path, complete=False), default=-1) + 1
        df.write.parquet(f"{self.path}/v={version}")
        self.written.append(version)
        while len(self.written) > 2:
            old = self.written.pop(0)
            hpath, fs = _fs(df.sparkSession, f"{self.path}/v={old}")
            fs.delete(hpath, True)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table published by a streaming job."""
    versions = _versions(spark, path, complete=True)
    if not versions:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(f"{path}/v={max(versions)}")


def _run(query_builder, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def ingest_ledger(stream: DataFrame, out_dir: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Append each batch's clean rows to ``out_dir/ledger`` and its bad-date rows to
    ``out_dir/quarantine``. Late rows (dated long before their upload) are kept."""

    def write(batch: DataFrame, batch_id: int) -> None:
        invoice_ledger_from(batch).write.mode("overwrite").parquet(f"{out_dir}/ledger/batch_id={batch_id}")
        bad = quarantine_bad_times(batch, "Invoice_Date", ["Invoice_ID", "Customer_ID", "Invoice_Date", "Upload_ID"])
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    return _run(stream.writeStream.foreachBatch(write), checkpoint, until_done)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written batch by batch, without its batch column."""
    return spark.read.parquet(path).drop("batch_id")


def dedup_lines(stream: DataFrame, out_dir: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Emit each distinct invoice line once, at its first arrival, into ``out_dir/lines``
    (read it with :func:`salescope.operators.uploads.read_merged_ledger`). Within a batch
    the copy from the smallest Upload_ID is kept; a line emitted by an earlier batch is
    dropped. The emitted table is the set of seen lines, so it survives restarts, and a
    re-run batch replaces only its own output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        U.merge_uploads(batch.sparkSession, batch, f"{out_dir}/lines", str(batch_id))

    return _run(stream.writeStream.foreachBatch(write), checkpoint, until_done)


def _complete(aggregated: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, until_done: bool) -> StreamingQuery:
    """Run a complete-mode aggregation, handing each batch's full state to ``on_batch``.
    The state is cached for the batch because the handler reads it more than once."""

    def cached(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return _run(aggregated.writeStream.outputMode("complete").foreachBatch(cached), checkpoint, until_done)


def live_monthly_revenue(stream: DataFrame, out_dir: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Keep the table published at ``out_dir/monthly`` (see :func:`read_latest`) equal to the gap-filled monthly revenue of everything seen.
    Monthly sums are streaming state (no watermark: a late line updates its own month);
    each batch rewrites the table from that state, which is bounded by the months."""
    ledger = invoice_ledger_from(stream)
    sums = ledger.groupBy(F.trunc(F.col("ts").cast("date"), "month").alias("month")).agg(F.sum("amount").alias("amount"))

    publish = _Publisher(f"{out_dir}/monthly")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("month").cast("timestamp_ntz").alias("ts"), "amount")
        publish(P.monthly_revenue(rows))

    return _complete(sums, write, checkpoint, until_done)


def live_customer_rfm(stream: DataFrame, out_dir: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Keep the customer profile of everything seen under ``out_dir/profile`` (read it with
    :func:`read_profile`). Per-customer totals are keyed streaming state, and a batch writes only the
    customers that it changed, so an upload costs as much as it holds. Scores are left to the
    reader, because a later sale moves everyone's recency."""
    totals = R.customer_totals(invoice_ledger_from(stream))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/profile/batch_id={batch_id}")

    return _run(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, until_done)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """The current customer profile from the changes that :func:`live_customer_rfm` wrote. Every change adds
    rows to a customer, so the entry with most rows is the latest, also after a job that began
    anew with an empty checkpoint."""
    changes = spark.read.parquet(path)
    latest = changes.groupBy("customer").agg(
        F.max("last_ts").alias("last_ts"), F.max("frequency_count").alias("frequency_count"),
        F.max_by("ltv_exact", "frequency_count").alias("ltv_exact"))
    return R.score_totals(latest).select(*R.PROFILE_COLUMNS)


def live_cross_sell(stream: DataFrame, out_dir: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Keep the baskets of everything seen under ``out_dir/baskets``; :func:`read_opportunities` offers products
    from them. The line count of each (customer, product) pair is keyed streaming state, and a batch
    writes only the pairs that it changed, so the offers are current after each upload at the
    cost of that upload, however many customers there are."""
    pairs = X.pair_line_counts(invoice_ledger_from(stream, keep=()))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/baskets/batch_id={batch_id}")

    return _run(pairs.writeStream.outputMode("update").foreachBatch(write), checkpoint, until_done)


def read_opportunities(spark: SparkSession, path: str, n: int = X.TOP_N) -> DataFrame:
    """The current cross-sell table from the changes that :func:`live_cross_sell` wrote. Lines are only ever
    added to a pair, so its highest count is the latest."""
    changes = spark.read.parquet(path)
    pairs, folder = stored_table(changes.groupBy("customer", "product").agg(F.max("lines").alias("lines")), "live_baskets")
    job = X.CrossSell(pairs, n=n, line_counts=pairs.groupBy("product").agg(F.sum("lines").alias("line_count")), masks_from=pairs)
    remove_folder(spark, folder)  # the job has stored what it needs of it
    return job.opportunities()
