"""Streaming jobs over small made-up upload files: the results after a stop and restart
equal the batch results over all rows."""

import os
import time
from datetime import datetime

import pytest

from salescope.operators import cross_sell as X
from salescope.operators import retention as R
from salescope.operators import uploads as U
from salescope.plans.ledgers import invoice_ledger_from
from salescope.sources.schemas import INVOICE_UPLOADS
from salescope.streaming import uploads as S


def made_up_uploads():
    rows = []
    for upload in range(1, 7):
        at = datetime(2025, 1, upload)
        for i in range(5):
            day = f"2024-{(upload + i) % 12 + 1:02d}-1{i}"
            rows.append((f"INV-{upload}-{i}", f"CUST-{(upload * i) % 4}", day, f"P{i % 3}", "Tools", i, f"{10 + i}.5",
                         None, "Net30", upload, at))
        rows.append(rows[-1])
    rows.append(rows[0][:9] + (6, datetime(2025, 1, 6)))
    rows.append(("INV-late", None, "bad", "P1", None, 1, "x", None, None, 6, datetime(2025, 1, 6)))
    return rows


def land(spark, rows, landing, uploads):
    base = time.time() - 10_000
    for u in uploads:
        part = [r for r in rows if r[9] == u]
        folder = os.path.join(landing, f"upload={u}")
        spark.createDataFrame(part, INVOICE_UPLOADS).coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (base + u, base + u))


@pytest.fixture()
def run_twice(spark, scratch):
    rows = made_up_uploads()

    def run(job):
        landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
        land(spark, rows, landing, [1, 2, 3])
        job(S.upload_stream(spark, landing + "/upload=*", files_per_batch=1), out, ckpt)
        land(spark, rows, landing, [4, 5, 6])
        job(S.upload_stream(spark, landing + "/upload=*", files_per_batch=2), out, ckpt)
        job(S.upload_stream(spark, landing + "/upload=*", files_per_batch=2), out, ckpt)
        return out, spark.createDataFrame(rows, INVOICE_UPLOADS)

    return run


def same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_ingest(spark, run_twice):
    out, table = run_twice(S.ingest_ledger)
    assert same(S.read_batches(spark, f"{out}/ledger"), invoice_ledger_from(table))
    assert S.read_batches(spark, f"{out}/quarantine").count() == 1


def test_dedup(spark, run_twice):
    out, table = run_twice(S.dedup_lines)
    assert same(U.read_merged_ledger(spark, f"{out}/lines"), U.first_delivery(table))


def test_live_profile(spark, run_twice):
    out, table = run_twice(S.live_customer_rfm)
    assert same(S.read_profile(spark, f"{out}/profile"), R.customer_rfm(invoice_ledger_from(table), store=False))


def test_live_profile_writes_changed_customers_only(spark, scratch):
    rows = made_up_uploads()
    for i in range(1, 50):
        rows.append((f"INV-{i}", f"OLD-{i}", "2024-01-01", "P1", None, 1, "1", None, None, 1, datetime(2025, 1, 1)))
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, rows, landing, [1, 2])
    S.live_customer_rfm(S.upload_stream(spark, landing + "/upload=*"), out, f"{scratch}/ckpt")
    second = {r[1] for r in rows if r[9] == 2}
    assert {r.customer for r in spark.read.parquet(f"{out}/profile/batch_id=1").collect()} == second


def test_live_cross_sell_is_current_after_each_upload(spark, scratch):
    rows = made_up_uploads()
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for upload in (1, 2):
        land(spark, rows, landing, [upload])
        S.live_cross_sell(S.upload_stream(spark, landing + "/upload=*"), out, f"{scratch}/ckpt")
        seen = invoice_ledger_from(spark.createDataFrame([r for r in rows if r[9] <= upload], INVOICE_UPLOADS))
        assert same(S.read_opportunities(spark, f"{out}/baskets"), X.CrossSell(seen).opportunities())
        changed = spark.read.parquet(f"{out}/baskets/batch_id={upload - 1}").count()
        assert changed == len({(r[1], r[3]) for r in rows if r[9] == upload and r[2] != "bad"})


def test_new_checkpoint_publishes_what_readers_see(spark, scratch):
    rows = made_up_uploads()
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, rows, landing, [1, 2, 3])
    S.live_monthly_revenue(S.upload_stream(spark, landing + "/upload=*"), out, f"{scratch}/first")
    before = S.read_latest(spark, f"{out}/monthly").agg({"revenue": "sum"}).first()[0]
    land(spark, rows, landing, [4])
    S.live_monthly_revenue(S.upload_stream(spark, landing + "/upload=*", files_per_batch=4), out, f"{scratch}/second")
    table = spark.createDataFrame([r for r in rows if r[9] <= 4], INVOICE_UPLOADS)
    after = S.read_latest(spark, f"{out}/monthly").agg({"revenue": "sum"}).first()[0]
    assert before < after == float(invoice_ledger_from(table).agg({"amount": "sum"}).first()[0])
