"""Token-id files of a corpus: every document's ids in ascending ``doc_id`` order, compressed
shard by shard with a Re-Pair grammar.

The files are a Parquet table with one row per shard: the documents it holds, their numbers of
ids, and the grammar's rules, expansion lengths and symbols as binary columns. Spark's writer
commits them, so lost executors leave no partial shard behind."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.bpe import PIECES, Vocabulary, tokenizer_file
from salescope.llm.grammar import Grammar, compress
from salescope.llm.tables import corpus_table
from salescope.sources.storage import new_run_folder

#: A shard ends with the document that takes it to this many ids.
SHARD_IDS = 1 << 20
SHARDS = "part int, shard int, before long, first_id int, doc_ids array<long>, n_ids array<int>, rules binary, lengths binary, symbols binary"


@lru_cache(maxsize=1)
def _encoding(source: str) -> tiktoken.Encoding:
    """A fast encoder with the tokens and ids of a byte-level vocabulary whose ids follow the
    order of its merges."""
    vocabulary = Vocabulary(source)
    special = vocabulary.special
    ranks = {token: i for i, token in vocabulary.tokens.items() if i not in special.values()}
    return tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def _library(source: str) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(text: str, source: str) -> np.ndarray:
    """The ids of ``text``. Very long runs of white space exceed the stack of the fast encoder's pattern
    search; such texts are left to the slower tokenizers library, which gives the same ids."""
    try:
        return _encoding(source).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_library(source).encode(text, add_special_tokens=False).ids, np.uint32)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Write the ids of every document of ``docs`` (``doc_id``, ``text``), each followed by
    ``end_id``, to ``path``. A null or empty text has only the end id; rows without ``doc_id``
    come first; rows of one ``doc_id`` are ordered by text."""
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        source = file.read()
    added = json.loads(source).get("added_tokens", [])
    n_ids = 1 + max([*json.loads(source)["model"]["vocab"].values(), *(t["id"] for t in added)])
    shared = spark.sparkContext.broadcast(source)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, shard = 0, 0
        doc_ids, found, size, part = [], [], 0, 0

        def row() -> pa.RecordBatch:
            grammar = compress(np.concatenate(found), n_ids)
            values = {"part": part, "shard": shard, "before": before, "first_id": n_ids, "doc_ids": doc_ids, "n_ids": [len(x) for x in found], **grammar.packed()}
            return pa.RecordBatch.from_pylist([values], schema=SHARD_SCHEMA)

        for batch in batches:
            for doc_id, text, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "part"))):
                ids = token_ids(text or "", shared.value)
                doc_ids.append(doc_id)
                found.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
                if size >= SHARD_IDS:
                    yield row()
                    before, shard, size, doc_ids, found = before + size, shard + 1, 0, [], []
        if found:
            yield row()

    order = [F.col("doc_id").asc_nulls_first(), "text"]
    sorted_docs = docs.select("doc_id", "text").repartitionByRange(order[0]).sortWithinPartitions(*order)
    sorted_docs.withColumn("part", F.spark_partition_id()).mapInArrow(shards, SHARDS).write.parquet(path)


SHARD_SCHEMA = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("first_id", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.list_(pa.int32())),
    ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary()),
])


def _spelled(row: dict) -> np.ndarray:
    return Grammar.unpacked(row["first_id"], row["rules"], row["lengths"], row["symbols"]).ids()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all documents before it) and
    ``ids``, the end id included."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum([0, *row["n_ids"]])
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(_spelled(row).astype(np.int32)))
                starts = pa.array(row["before"] + ends[:-1])
                parts = pa.array(np.full(len(starts), row["part"], np.int32))
                yield pa.RecordBatch.from_arrays([parts, pa.array(row["doc_ids"], pa.int64()), starts, ids], ["part", "doc_id", "start", "ids"])

    return _placed(spark.read.parquet(path), documents, "part int, doc_id long, start long, ids array<int>")


def _placed(shards: DataFrame, documents, schema: str) -> DataFrame:
    """Documents with ``start`` counted from the first shard of all, not of their part. There is
    one offset for each part, that is for each task that wrote."""
    sizes = shards.groupBy("part").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    offsets = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))
    found = shards.mapInArrow(documents, schema).join(F.broadcast(offsets), "part")
    return found.withColumn("start", F.col("start") + F.col("offset")).drop("part", "offset")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of its
    ids as little-endian 32-bit integers, computed where the shard is decoded."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, ends = memoryview(_spelled(row).astype("<u4").tobytes()), np.cumsum([0, *row["n_ids"]])
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                parts = pa.array(np.full(len(sums), row["part"], np.int32))
                columns = [parts, pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends[:-1]), pa.array(np.diff(ends)), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    return _placed(spark.read.parquet(path), documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place,
    size and checksum."""
    path = new_run_folder(spark, "token-files")
    write_token_files(corpus_table(spark, data_dir, "documents"), tokenizer_file(), path)
    return token_checksums(spark, path)
