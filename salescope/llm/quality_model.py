"""A quality classifier that needs no labelled documents.

Several heuristics each call a document junk or fine, or abstain. How the votes agree over the
whole corpus tells how accurate each heuristic is: expectation maximisation estimates that from
the number of documents per combination of votes, which Spark counts. The documents of a sample,
with the probability that their votes give them, then train a linear scorer over hashed word
shapes, which also judges documents on which the heuristics abstain."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.hashing import slices, text_bytes, word_hashes, word_shapes
from salescope.llm.tables import corpus_table, packed

#: The scorer is fitted on about this many documents; all documents take part in the vote counts.
FIT_ROWS = 10_000
SHAPES = 1 << 16
STEPS = 300

#: Per heuristic: a measure of the text, the value from which it votes junk and the value up to
#: which it votes fine. Between the two it abstains.
HEURISTICS = {
    "capitals among letters": (0.5, 0.15),
    "symbols among characters": (0.04, 0.01),
    "runs of symbols per word": (0.4, 0.1),
    "exclamation marks per word": (0.3, 0.1),
    "repeats of the word before": (0.2, 0.05),
    "words seen before in the last eight": (0.5, 0.3),
    "digits among characters": (0.4, 0.1),
    "characters per word": (25.0, 14.0),
}


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


CAPITALS = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SMALL = _bytes_in("abcdefghijklmnopqrstuvwxyz")
SYMBOLS = _bytes_in("#*$%&|<>{}[]\\^~=_+@")
DIGITS = _bytes_in("0123456789")
MARKS = _bytes_in("!")
SPACES = _bytes_in(" \t\n\v\f\r")


def measures(texts: pa.Array) -> np.ndarray:
    """The measure of every heuristic for every text; nan where the text has nothing to measure."""
    data, offsets = text_bytes(texts)

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])[offsets])

    words, bounds = word_hashes(texts)
    n_words = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), n_words)
    again, recent = np.zeros(len(words), bool), np.zeros(len(words), bool)
    for back in range(1, 9):
        same = (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
        recent[back:] |= same
        if back == 1:
            again[1:] = same
    symbols = SYMBOLS[data]
    starts = np.diff(np.concatenate([[0], np.cumsum(symbols & ~np.concatenate([[False], symbols[:-1]]))])[offsets])
    capitals, small, marks = count(CAPITALS), count(SMALL), count(MARKS)
    solid = np.diff(offsets) - count(SPACES)
    repeats, seen = (np.bincount(owner, x, len(texts)) for x in (again, recent))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.stack([
            capitals / (capitals + small), count(SYMBOLS) / solid, starts / n_words, marks / n_words,
            repeats / n_words, seen / n_words, count(DIGITS) / solid, solid / n_words,
        ], 1)


def votes(texts: pa.Array) -> np.ndarray:
    """A number per text that holds each heuristic's vote as a base-3 digit: 0 abstains, 1 fine,
    2 junk."""
    found, limits = measures(texts), np.array([*HEURISTICS.values()])
    digits = np.where(found >= limits[:, 0], 2, np.where(found <= limits[:, 1], 1, 0))
    return digits @ 3 ** np.arange(len(limits))


def _digits(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3


def junk_probability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that documents with each combination of votes are junk, by expectation
    maximisation: heuristics err independently, each with its own rates for junk and fine texts."""
    vote = _digits(patterns)
    junk, fine = (vote == 2).sum(1), (vote == 1).sum(1)
    belief = np.where(junk > 0, (junk + 0.5) / (junk + 1), 0.05 + 0.1 * (fine == 0))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - belief), counts * belief])
        share = (weight.sum(1) + 1) / (weight.sum() + 2)
        rates = np.stack([weight @ (vote == v) + 0.1 * (1 + (v == 1)) for v in range(3)], 2)
        rates /= rates.sum(2, keepdims=True)
        # a heuristic says junk of junk at least as often as of fine texts
        rates[1, :, 2] = np.maximum(rates[1, :, 2], rates[0, :, 2])
        logs = np.log(share)[:, None] + np.log(rates[:, np.arange(vote.shape[1]), vote]).sum(2)
        belief = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return belief


def shapes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, feature, share)``: the hashed shapes of a text's words with their share of its
    words. A shape is the sequence of kinds of characters in a word; a repeat of one of the eight
    words before has a shape of its own."""
    words, bounds = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    seen = np.zeros(len(words), bool)
    for back in range(1, 9):
        seen[back:] |= (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
    kinds = word_shapes(texts)
    feature = ((kinds >> np.uint64(49)).astype(np.int64) << 1) | seen
    pairs, counts = np.unique(owner * SHAPES + feature, return_counts=True)
    text = pairs // SHAPES
    return text, pairs % SHAPES, counts / np.diff(bounds)[text]


@dataclass
class QualityModel:
    """A text's score is the logistic function of ``bias`` and the mean weight of its words."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.empty(len(texts))
        for a, b in slices(texts):
            text, feature, share = shapes(texts.slice(a, b - a))
            out[a:b] = self.bias + np.bincount(text, self.weights[feature] * share, b - a)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def fitted(rows: list[tuple[np.ndarray, np.ndarray]], junk: np.ndarray) -> QualityModel:
    """Fit the scorer to texts given as ``(features, shares)`` and their junk probabilities; its
    score is the probability that a text is fine."""
    n = len(rows)
    model = QualityModel(np.zeros(SHAPES), 0.0 if n else 1.0)
    if not n:
        return model
    owner = np.repeat(np.arange(n), [len(f) for f, _ in rows])
    feature, share = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
    used, feature = np.unique(feature, return_inverse=True)
    parts = [np.zeros(len(used)), np.zeros(1)]
    means, spreads = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):  # Adam over all rows
        z = parts[1] + np.bincount(owner, parts[0][feature] * share, n)
        slope = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - (1 - junk)) / n
        grads = [np.bincount(feature, slope[owner] * share, len(used)) + 1e-6 * parts[0], slope.sum(keepdims=True)]
        for p, g, m, s in zip(parts, grads, means, spreads):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    model.weights[used] = parts[0]
    model.bias = float(parts[1][0])
    return model


def fit(docs: DataFrame, max_rows: int = FIT_ROWS) -> QualityModel:
    """Learn from the texts of ``docs``: vote counts over all of them, the scorer from a sample
    of different ones, about ``max_rows`` at most, drawn by a hash of the text."""
    texts = docs.select("text").filter(F.length("text") > 0)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            found = np.concatenate([votes(column.slice(a, b - a)) for a, b in slices(column)] or [np.zeros(0, np.int64)])
            pattern, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(n)], ["pattern", "n"])

    rows = texts.mapInArrow(counted, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    patterns, counts = np.array([r.pattern for r in rows], np.int64), np.array([r.n for r in rows], np.float64)
    if not len(patterns):
        return fitted([], np.zeros(0))
    junk = dict(zip(patterns.tolist(), junk_probability(patterns, counts).tolist()))
    part = min(1.0, max_rows / counts.sum())
    schema = pa.schema({"junk": pa.float64(), "feature": pa.list_(pa.int64()), "share": pa.list_(pa.float64())})

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column("text").slice(i, 1)
                _, feature, share = shapes(text)
                yield pa.RecordBatch.from_pylist([{"junk": junk[int(votes(text)[0])], "feature": feature.tolist(), "share": share.tolist()}], schema)

    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(part * (1 << 30))).distinct()
    table = sample.mapInArrow(described, "junk double, feature array<long>, share array<double>").toArrow().combine_chunks()
    pairs = [(f.values.to_numpy(), s.values.to_numpy()) for f, s in zip(table.column("feature"), table.column("share"))]
    return fitted(pairs, table.column("junk").to_numpy())


def judged(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``score``: the probability that the text is fine."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("row"), scores], ["row", "score"])

    rows = packed(docs, text=F.col("text"))
    return rows.mapInArrow(run, rows.select("row").schema.add("score", "double"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and whether it is kept. Texts without a word are not."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return judged(docs, fit(docs)).select("row.doc_id", "score", keeps("row.text").alias("kept"))


def keeps(text: str):
    """Whether a judged text stays: it has a word and is more likely fine than junk."""
    return F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False)) & (F.col("score") >= 0.5)
