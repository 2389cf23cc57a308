"""Log probabilities of texts under a bigram language model.

A word's probability is the count of its pair with the word before, less a discount, over that word's
count; for pairs that the training texts lack, the word's own probability, scaled so that all words
together have probability 1. The counts of pairs, by far the largest part of the model, lie in a
:mod:`~salescope.llm.count_filter` that every worker holds.

A text's log probability is a sum over its words, so every part can be added where it is known. Frequent
words have their figures in a small table sent to all workers. The others, each a tiny share of the
corpus, are counted per text and joined with the table of all words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.count_filter import LEAST_COUNT, Segment, chunk_table, rounded, segments
from salescope.llm.hashing import mixed, slices, word_hashes
from salescope.llm.tables import corpus_table
from salescope.sources.storage import materialize

#: Stands after the last word of a text and before its first.
END = np.uint64(1)
#: Taken from the count of every pair for the pairs that the training texts lack.
DISCOUNT = 0.75
#: Words of at least this share of all words are sent to all workers: no more than 1 / share.
FREQUENT_SHARE = 1 / 1_000_000
#: Tokens that are counted together before they go to Spark.
BLOCK_TOKENS = 1_000_000
COUNTERS = ("as_word", "as_new", "before_known", "before_new")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with an END after each text, and the text that each stands in."""
    words, bounds = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds) + 1)
    tokens = np.full(len(owner), END)
    last = np.zeros(len(owner), bool)
    last[bounds[1:] + np.arange(len(texts))] = True
    tokens[~last] = words
    return tokens, owner


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of every token with the one before."""
    return mixed(np.concatenate([[END], tokens[:-1]]) * np.uint64(31) + tokens)


def _blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """The tokens of all texts, whole texts together, about BLOCK_TOKENS at a time."""
    held: list[np.ndarray] = []
    for a, b in slices(texts):
        held.append(_tokens(texts.slice(a, b - a))[0])
        if sum(map(len, held)) > BLOCK_TOKENS:
            yield np.concatenate(held)
            held = []
    if held:
        yield np.concatenate(held)


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in _blocks(batch.column(0)):
            words, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in _blocks(batch.column(0)):
            _, at, n = np.unique(_pairs(tokens), return_index=True, return_counts=True)
            before = np.where(at > 0, tokens[at - 1], END)
            yield pa.RecordBatch.from_arrays([pa.array(before.view(np.int64)), pa.array(tokens[at].view(np.int64)), pa.array(n)], ["before", "word", "n"])


@dataclass(frozen=True)
class Model:
    """``words`` has the count ``n`` of every word and the log10 of its ``backoff`` weight; ``filter`` the
    counts of pairs in ``chunks`` chunks; ``tokens`` and ``types`` count all words and the distinct ones."""

    words: DataFrame
    filter: DataFrame
    chunks: int
    tokens: int
    types: int

    def own(self, n: Column) -> Column:
        """log10 of the probability of a word by its own count."""
        return F.log10((n + 1) / F.lit(float(self.tokens + self.types + 1)))

    def frequent(self) -> DataFrame:
        return self.words.filter((F.col("n") >= self.tokens * FREQUENT_SHARE) | (F.col("word") == int(END)))


def fit(texts: DataFrame) -> Model:
    """The model of all rows of the column ``text``; null texts are empty, an empty table is fine."""
    texts = texts.select("text")
    words = materialize(texts.mapInArrow(_counted_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    pairs = texts.mapInArrow(_counted_pairs, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))
    pairs = materialize(pairs.filter(F.col("n") >= LEAST_COUNT), "pair-counts")

    known = Model(words, words, 0, tokens, types)
    likely = known.frequent().select("word", F.pow(F.lit(10.0), known.own(F.col("n"))).alias("own"))
    seen = pairs.join(F.broadcast(likely), "word", "left").groupBy(F.col("before").alias("word")).agg(
        F.sum(rounded(F.col("n")) - DISCOUNT).alias("seen"), F.coalesce(F.sum("own"), F.lit(0.0)).alias("likely"))
    left = (F.col("n") - F.col("seen")) / F.col("n") / (1 - F.col("likely"))
    weighted = words.join(seen, "word", "left").select("word", "n", F.coalesce(F.log10(left), F.lit(0.0)).alias("backoff"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("before", "word"))
            yield pa.RecordBatch.from_arrays([pa.array(mixed(before * np.uint64(31) + word).view(np.int64)), batch.column("n")], ["item", "n"])

    table, chunks = chunk_table(pairs.mapInArrow(hashed, "item long, n long"))
    return Model(materialize(weighted, "word-weights"), table, chunks, tokens, types)


def _scored(texts: DataFrame, model: Model, segment: Segment, frequent: dict[str, np.ndarray]) -> DataFrame:
    """What ``segment`` knows of each text: a row per text, with ``word`` null, and one for each of its words
    that are not frequent, with the number of times that its figures are still to be added."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def part(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        table = shared.value
        tokens, owner = _tokens(texts)
        place = np.minimum(np.searchsorted(table["word"], tokens), len(table["word"]) - 1)
        common = table["word"][place] == tokens
        end = np.searchsorted(table["word"], END)
        before = np.concatenate([[end], place[:-1]])
        common_before = np.concatenate([[True], common[:-1]])
        pairs = _pairs(tokens)
        mine = segment.holds(pairs)
        count = np.zeros(len(tokens), np.int64)
        count[mine] = segment.counts(pairs[mine])
        # a pair occurs no more often than its words; what says so was found by accident
        count[(common & (count > table["n"][place])) | (common_before & (count > table["n"][before]))] = 0
        known, new = mine & (count > 0), mine & (count == 0)
        own = np.where(common, table["own"][place], 0.0)
        score = np.where(new, own + np.where(common_before, table["backoff"][before], 0.0), 0.0)
        score[known] += np.log10(count[known] - DISCOUNT) - np.where(common_before, np.log10(table["n"][before]), 0.0)[known]
        sums = [np.bincount(owner, w, len(texts)) for w in (mine, mine & common & (table["n"][place] > 0), np.where(mine, own, 0.0), score)]

        after = [np.append(x[1:], False) for x in (known, new)]
        at = np.flatnonzero(~common & (mine | after[0] | after[1]))
        _, first, group = np.unique(mixed(tokens[at] + mixed(owner[at].astype(np.uint64))), return_index=True, return_inverse=True)
        counters = [np.bincount(group, x[at], len(first)).astype(np.int64) for x in (mine, new, *after)]
        return sums, [owner[at][first], tokens[at][first].view(np.int64), *counters]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "word", "n_tokens", "n_known", "base_score", "score", *COUNTERS]
        for batch in batches:
            ids = batch.column("id")
            for a, b in slices(batch.column("text")):
                sums, (owner, word, *counters) = part(batch.column("text").slice(a, b - a))
                n, m = b - a, len(owner)
                whole = [pa.array(np.concatenate([x.astype(t), np.zeros(m, t)])) for x, t in zip(sums, (np.int64, np.int64, float, float))]
                rest = [pa.array(np.concatenate([np.zeros(n, np.int64), x])) for x in counters]
                words = pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(word)])
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate([np.arange(a, b), a + owner]))), words, *whole, *rest], names)

    return texts.mapInArrow(run, "id long, word long, n_tokens long, n_known long, base_score double, score double, " + ", ".join(f"{c} long" for c in COUNTERS))


def log_probabilities(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_tokens`` with the end, ``n_known`` of them in the training
    texts, and log10 probabilities: ``base_score`` by single words, ``score`` by the model. Null texts are
    empty; repeated rows and ids keep a row each."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("id"))
    figures = model.frequent().select("word", "n", "backoff", model.own(F.col("n")).alias("own")).toArrow()
    order = np.argsort(figures["word"].to_numpy().view(np.uint64))
    frequent = {c: figures[c].to_numpy()[order] for c in figures.column_names}
    frequent["word"] = frequent["word"].view(np.uint64)
    if END not in frequent["word"]:  # nothing was learnt
        frequent = {"word": np.array([END]), "n": np.zeros(1, np.int64), "backoff": np.zeros(1), "own": np.log10(np.full(1, 1 / (model.tokens + model.types + 1)))}

    parts = None
    for segment in segments(model.filter, model.chunks):
        found = materialize(_scored(texts.select("id", "text"), model, segment, frequent), "scored-words")
        parts = found if parts is None else parts.unionAll(found)
    n = F.coalesce("n", F.lit(0))
    base = F.col("as_word") * model.own(n)
    # only a pair found by accident stands after a word that is rarer than any kept pair
    context = F.log10(F.greatest(n, F.lit(LEAST_COUNT)))
    score = F.col("as_new") * model.own(n) + F.col("before_new") * F.coalesce("backoff", F.lit(0.0)) - F.col("before_known") * context
    rare = parts.filter("word is not null").join(model.words, "word", "left")
    rare = rare.select("id", F.lit(0).cast("long").alias("n_tokens"), F.when(n > 0, F.col("as_word")).otherwise(0).alias("n_known"), base.alias("base_score"), score.alias("score"))
    sums = parts.filter("word is null").select(*rare.columns).unionAll(rare).groupBy("id").agg(*[F.sum(c).alias(c) for c in rare.columns[1:]])
    return texts.select("id", "doc_id").join(sums, "id").drop("id")


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a model of those whose id has a CRC-32 that leaves another remainder than
    2 by 7; the others are held out."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = fit(docs.filter(~held_out))
    scores = log_probabilities(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
