"""A Bloom filter that holds rounded counts.

A count is one of :data:`STEPS`, rounded down. An item with the count ``STEPS[k]`` is entered ``k + 1``
times, each time together with the number of the step; its count is read by asking for step after step
until one is missing. So frequent items, of which there are few, take more room than rare ones, and no
item is ever stored. An item that was never entered is found with a probability of about 0.4%.

The filter is built in chunks of fixed size, one task each, and used in segments of as many chunks as
a worker may hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.hashing import mixed
from salescope.sources.storage import materialize

LEAST_COUNT = 2
#: Binary digits that a rounded count keeps.
DIGITS = 2
STEPS = np.array([m << s for s in range(0, 60) for m in range(1 << (DIGITS - 1), 1 << DIGITS)], np.int64)
#: A chunk is 2**CHUNK_BITS blocks of 64 bits: a megabyte.
CHUNK_BITS = 17
SEGMENT_CHUNKS = 256
BITS_PER_ENTRY = 16
MARKS = 5


def rounded(count: Column) -> Column:
    """The count as the filter gives it back."""
    dropped = F.greatest(F.length(F.bin(count)) - DIGITS, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", count, dropped), dropped)


def _chunk(hashes: np.ndarray, chunks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(chunks) >> np.uint64(32)).astype(np.int32)


def _entries(hashes: np.ndarray, step: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block within its chunk of every item at a step, and the bits that mark it there."""
    own = mixed(hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(step + 1, np.uint64))
    bits = np.zeros(len(hashes), np.uint64)
    for k in range(MARKS):
        bits |= np.uint64(1) << (own >> np.uint64(6 * k) & np.uint64(63))
    return (own >> np.uint64(64 - CHUNK_BITS)).astype(np.int64), bits


def chunk_table(counts: DataFrame) -> tuple[DataFrame, int]:
    """``chunk`` and its ``bits``, and the number of chunks, for a table of ``item`` (a 64-bit hash) and
    ``n``, a count of :data:`LEAST_COUNT` or more."""
    steps = (1 << (DIGITS - 1)) * (F.length(F.bin(F.col("n"))) - DIGITS + 1)
    entries = counts.agg(F.sum(steps)).first()[0] or 0
    chunks = int(entries) * BITS_PER_ENTRY // (64 << CHUNK_BITS) + 1

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, n = batch.column("item"), batch.column("n")
            yield pa.RecordBatch.from_arrays([pa.array(_chunk(item.to_numpy().view(np.uint64), chunks)), item, n], ["chunk", "item", "n"])

    def filled(key: tuple, items: pa.Table) -> pa.Table:
        hashes = items.column("item").to_numpy().view(np.uint64)
        last = np.searchsorted(STEPS, items.column("n").to_numpy(), "right") - 1
        blocks = np.zeros(1 << CHUNK_BITS, np.uint64)
        for step in range(int(np.searchsorted(STEPS, LEAST_COUNT)), int(last.max()) + 1):
            np.bitwise_or.at(blocks, *_entries(hashes[last >= step], step))
        return pa.table({"chunk": pa.array([key[0].as_py()], pa.int32()), "bits": [blocks.tobytes()]})

    rows = counts.select("item", "n").mapInArrow(dealt, "chunk int, item long, n long")
    return materialize(rows.groupBy("chunk").applyInArrow(filled, "chunk int, bits binary"), "count-filter"), chunks


class Segment:
    """A run of chunks in memory: answers for the items of those chunks."""

    def __init__(self, chunks: int, first: int, blocks: Broadcast):
        self.chunks, self.first, self.blocks = chunks, first, blocks

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether this segment answers for each item; exactly one of all segments does."""
        chunk = _chunk(hashes, self.chunks)
        return (chunk >= self.first) & (chunk < self.first + SEGMENT_CHUNKS)

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """The rounded count of every item, 0 for items that were never entered."""
        blocks = self.blocks.value
        found, asked = np.zeros(len(hashes), np.int64), np.arange(len(hashes))
        base = (_chunk(hashes, self.chunks).astype(np.int64) - self.first) << CHUNK_BITS
        step = int(np.searchsorted(STEPS, LEAST_COUNT))
        while len(asked):
            block, bits = _entries(hashes[asked], step)
            asked = asked[blocks[base[asked] + block] & bits == bits]
            found[asked] = STEPS[step]
            step += 1
        return found


def segments(table: DataFrame, chunks: int) -> Iterator[Segment]:
    """The filter of :func:`chunk_table`, a segment at a time; each is released before the next."""
    context = table.sparkSession.sparkContext
    for first in range(0, chunks, SEGMENT_CHUNKS):
        blocks = np.zeros(min(SEGMENT_CHUNKS, chunks - first) << CHUNK_BITS, np.uint64)
        for row in table.filter(F.col("chunk").between(first, first + SEGMENT_CHUNKS - 1)).toLocalIterator():
            start = (row.chunk - first) << CHUNK_BITS
            blocks[start : start + (1 << CHUNK_BITS)] = np.frombuffer(row.bits, np.uint64)
        shared = context.broadcast(blocks)
        del blocks
        yield Segment(chunks, first, shared)
        shared.destroy()
