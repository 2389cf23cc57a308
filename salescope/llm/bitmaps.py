"""Sets of hashes as a bitmap of fixed size that every worker can hold.

A hash that was never entered is found with a probability that grows with the set: harmless where the
hits are counted or compared exactly afterwards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def _bit(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - BITS)


def bitmap_of(hashes: DataFrame) -> Broadcast:
    """A bitmap of the only column of ``hashes``, 64-bit integers. The tasks' bits are united before they
    come here: at most 2**(BITS - 6) numbers."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = _bit(batch.column(0).to_numpy().view(np.uint64))
            slot, within = (bit >> np.uint64(6)).astype(np.int32), np.uint64(1) << (bit & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(within.view(np.int64))], ["slot", "bits"])

    rows = hashes.mapInArrow(bits, "slot int, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITS - 6), np.uint64)
    bitmap[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the bitmap marks."""
    bit = _bit(hashes)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
