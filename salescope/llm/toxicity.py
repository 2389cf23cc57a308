"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term the model holds a short vector per term; the product of two terms'
vectors is the weight of their meeting in one text, such as an insult beside the mention of a
group, which a sum of single weights cannot express."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.hashing import slices, word_hashes
from salescope.llm.tables import corpus_table

BUCKETS = 1 << 20
#: The model is fitted on at most this many labelled rows, chosen by a hash of their ids.
FIT_ROWS = 12_000
#: Terms whose share differs between toxic and other texts by this many standard errors, up to
#: MAX_TERMS of them, take part in the model, and so do the pairs that tell what these miss.
MIN_DIFFERENCE = 4.0
MAX_TERMS = 512
#: A pair tells something if it stands in at least this many misjudged texts, and chance would
#: bring that about with a probability of about exp(-MIN_EVIDENCE).
MIN_TOGETHER = 6
MIN_EVIDENCE = 20.0
#: Pairs are formed of this many terms at most, the most frequent in misjudged texts: it bounds memory.
PAIRED_TERMS = 4096
FACTORS = 8
#: A missed toxic text counts as much as this many wrongly accused ones.
TOXIC_WEIGHT = 4.0
#: The first part of the steps fits the single weights alone, so that one telling term is enough.
STEPS = 600
LINEAR_STEPS = 300


@dataclass
class ToxicityModel:
    """``slots`` maps a term's bucket to its place in the model, -1 for terms without one."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text, read whole; null and empty texts get the bias."""
        out = np.empty(len(texts))
        for a, b in slices(texts):
            out[a:b] = self._sums(*known_terms(texts.slice(a, b - a), self.slots), b - a)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))

    def _sums(self, owner: np.ndarray, slot: np.ndarray, n: int) -> np.ndarray:
        sums = np.stack([np.bincount(owner, f[slot], n) for f in self.factors.T], 1)
        squares = np.bincount(owner, (self.factors[slot] ** 2).sum(1), n)
        return self.bias + np.bincount(owner, self.weights[slot], n) + 0.5 * ((sums**2).sum(1) - squares)

    def judged(self, owner: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Above 0 for toxic texts, given the distinct ``(text, bucket)`` pairs of ``n`` texts."""
        slot = self.slots[term]
        return self._sums(owner[slot >= 0], slot[slot >= 0], n)


def known_terms(texts: pa.Array, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``(text, slot)`` pairs of all terms that have a slot."""
    words, bounds = word_hashes(texts, letters_only=True)
    found = slots[(words >> np.uint64(44)).astype(np.int64)]
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = np.unique(owner[found >= 0] * len(slots) + found[found >= 0])
    return pairs // len(slots), pairs % len(slots)


def telling_pairs(owner: np.ndarray, term: np.ndarray, wrong: np.ndarray, right: np.ndarray) -> set[int]:
    """Terms of pairs that stand together in ``wrong`` texts far more often than in ``right`` ones,
    though each term alone may not. The most telling pair comes first; the texts it explains
    no longer count for the next."""
    frequent = np.bincount(term[wrong[owner]], minlength=BUCKETS)
    used = np.argsort(-frequent, kind="stable")[:PAIRED_TERMS]
    used = used[frequent[used] >= MIN_TOGETHER]
    if not len(used):
        return set()
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))

    def table(texts: np.ndarray) -> np.ndarray:
        row = np.full(len(wrong), -1)
        row[texts] = np.arange(len(texts))
        known = (row[owner] >= 0) & (place[term] >= 0)
        out = np.zeros((len(texts), len(used)), np.float32)
        out[row[owner[known]], place[term[known]]] = 1
        return out

    others = np.flatnonzero(right)
    beside = np.zeros((len(used), len(used)), np.float32)
    for start in range(0, len(others), 2000):
        part = table(others[start : start + 2000])
        beside += part.T @ part
    left = table(np.flatnonzero(wrong))
    together = left.T @ left
    found: set[int] = set()
    while len(left) >= MIN_TOGETHER:
        best, pair = MIN_EVIDENCE, None
        share = len(left) / (len(left) + len(others))
        for i in range(len(used)):
            after = np.flatnonzero(together[i, i + 1 :] >= MIN_TOGETHER) + i + 1
            seen = together[i, after]
            expected = (seen + beside[i, after]) * share
            evidence = np.where(seen > expected, seen * np.log(seen / expected) - seen + expected, 0)
            if len(after) and evidence.max() > best:
                best, pair = evidence.max(), (i, after[evidence.argmax()])
        if pair is None:
            break
        found |= {int(used[i]) for i in pair}
        explained = (left[:, pair[0]] > 0) & (left[:, pair[1]] > 0)
        together -= left[explained].T @ left[explained]
        left = left[~explained]
    return found


def fitted(terms: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Fit the model on texts given as arrays of distinct term buckets, with labels 0 and 1.
    Without examples of both labels every text gets the share of toxic ones as its score."""
    n, positives = len(toxic), int(toxic.sum())
    slots = np.full(BUCKETS, -1, np.int32)
    share = (positives + 0.01) / (n + 0.02 + 0.98 * (n == 0))
    model = ToxicityModel(slots, float(np.log(share / (1 - share))), np.zeros(1), np.zeros((1, FACTORS)))
    if not 0 < positives < n:
        return model
    owner, term = np.repeat(np.arange(n), [len(t) for t in terms]), np.concatenate(terms)
    both, bad = np.bincount(term, minlength=BUCKETS), np.bincount(term, toxic[owner], BUCKETS)
    pooled = both / n
    error = np.sqrt(pooled * (1 - pooled) * (1 / positives + 1 / (n - positives))) + 1e-9
    gap = np.where(both >= 3, np.abs(bad / positives - (both - bad) / (n - positives)) / error, 0)
    chosen = np.argsort(-gap, kind="stable")[:MAX_TERMS]
    chosen = chosen[gap[chosen] >= MIN_DIFFERENCE]
    alone = _trained(owner, term, toxic, chosen, model, LINEAR_STEPS)
    accused = alone.judged(owner, term, n) >= 0
    for verdict in (False, True):
        wrong = (accused == verdict) & (toxic != verdict)
        more = telling_pairs(owner, term, wrong, (accused == verdict) & ~wrong) - set(chosen.tolist())
        chosen = np.concatenate([chosen, np.array(sorted(more), np.int64)])
    return _trained(owner, term, toxic, chosen, model, STEPS)


def _trained(owner: np.ndarray, term: np.ndarray, toxic: np.ndarray, chosen: np.ndarray, model: ToxicityModel, steps: int) -> ToxicityModel:
    """The model with the ``chosen`` terms after so many steps; ``model`` itself without terms."""
    if not len(chosen):
        return model
    n, slots = len(toxic), np.full(BUCKETS, -1, np.int32)
    slots[chosen] = np.arange(len(chosen))
    rows = np.zeros((n, len(chosen)), bool)
    known = slots[term] >= 0
    rows[owner[known], slots[term[known]]] = True
    _, first, like = np.unique(np.packbits(rows, axis=1), axis=0, return_index=True, return_inverse=True)
    x = rows[first].astype(np.float32)  # texts with the same terms make one row
    weight = np.where(toxic == 1, TOXIC_WEIGHT, 1.0)
    count = (np.bincount(like.ravel(), weight) / n).astype(np.float32)
    target = (np.bincount(like.ravel(), weight * toxic) / n).astype(np.float32)
    start = np.random.default_rng(7).normal(0, 0.05, (len(chosen), FACTORS))
    parts = [p.astype(np.float32) for p in (np.array([model.bias]), np.zeros(len(chosen)), start)]
    means, spreads = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):  # Adam over all rows
        bias, w, v = parts
        pairs = step > LINEAR_STEPS
        xv = x @ v if pairs else np.zeros((len(x), FACTORS), np.float32)
        z = bias + x @ w + pairs * 0.5 * ((xv**2).sum(1) - x @ (v**2).sum(1))
        slope = count / (1 + np.exp(-np.clip(z, -30, 30))) - target
        xs = slope @ x
        grads = [slope.sum(keepdims=True), xs + 1e-6 * w]
        if pairs:
            grads.append(x.T @ (slope[:, None] * xv) - xs[:, None] * v + 1e-4 * v)
        for p, g, m, s in zip(parts, grads, means, spreads):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(slots, float(parts[0][0]), parts[1], parts[2] * (steps > LINEAR_STEPS))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks 0 or
    1. Rows without an id or label are left out; an id with both labels counts as toxic."""
    known = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter("doc_id is not null")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text"), []
            for a, b in slices(texts):
                words, bounds = word_hashes(texts.slice(a, b - a), letters_only=True)
                buckets = (words >> np.uint64(44)).astype(np.int32)
                found += [np.unique(buckets[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "terms"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))
    table = rows.mapInArrow(terms, "toxic int, terms array<int>").toArrow().combine_chunks()
    lists = [x.values.to_numpy() for x in table.column("terms")]
    return fitted(lists, table.column("toxic").to_numpy().astype(np.float64))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with column ``score``, from 0 to 1; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    order = [c for c in docs.columns if c.lower() != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*(batch.column(c) for c in order), pa.array(shared.value.scores(batch.column("text")))]
            yield pa.RecordBatch.from_arrays(columns, [*order, "score"])

    return docs.mapInArrow(run, docs.select(*order).schema.add("score", "double"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, by checksum, never takes part in fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document; the model learns from labelled documents
    that are not held out."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    found = scored(docs, fit(docs, labels))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
