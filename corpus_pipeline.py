"""A corpus from raw documents to token ids: quality, near copies, personal data, mix, tokens.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the columns
of ``docs``; the last adds the token ids. :func:`run` writes each stage's result and reads it again,
so a stage never recomputes those before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import bpe, jaccard_join, mixing, pseudonyms, quality_model
from salescope.llm.tables import corpus_table
from salescope.sources.storage import materialize


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on ``docs``, keeps."""
    judged = quality_model.judged(docs, quality_model.fit(docs))
    return judged.filter(quality_model.keeps("row.text")).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every component of near copies."""
    return jaccard_join.without_near_copies(docs)


def private_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    changed = pseudonyms.pseudonymized(docs, pseudonyms.session_key(spark))
    return changed.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of the sources: a document taken several times is repeated as often."""
    taken = mixing.mixed(docs).filter("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids in column ``ids``."""
    return bpe.encode(docs, "text", bpe.tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("near copies", distinct_documents),
    ("personal data", private_documents),
    ("source mix", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
