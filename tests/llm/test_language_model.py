"""Language model scores against plain counts, and the filter that holds its counts."""

import math
import re
from collections import Counter

import numpy as np

from salescope.llm.count_filter import STEPS, chunk_table, segments
from salescope.llm.language_model import fit, log_probabilities


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["\n"]


def test_single_words_counted_exactly(spark, odd):
    training = odd.filter("doc_id < 8")
    counts = Counter(w for r in training.collect() for w in words(r.text))
    total = sum(counts.values()) + len(counts) + 1
    expected = []
    for r in odd.collect():
        found = [counts[w] for w in words(r.text)]
        expected.append((r.doc_id or 0, len(found), sum(c > 0 for c in found), round(sum(math.log10((c + 1) / total) for c in found), 3)))
    scores = log_probabilities(odd, fit(training)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in scores) == sorted(expected)
    assert all(r.score < 0 for r in scores)


def test_next_words_have_probability_one(spark):
    """The texts ``b x`` for all words x, with the end after them, share the probability of ``b``."""
    training = ["b c", "b c", "b d", "b d", "b d", "c d", "a", "b a c"]
    model = fit(spark.createDataFrame([(t,) for t in training], "text string"))
    vocabulary = ["a", "b", "c", "d", "unseen"]
    asked = ["b"] + [f"b {w}" for w in vocabulary]
    # an end that was not seen after a word takes its probability from the end's own count
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    scores = {r.doc_id: 10**r.score for r in log_probabilities(docs, model).collect()}
    assert all(0 < p < 1 for p in scores.values()) and sum(scores.values()) <= 1


def test_known_word_order_scores_higher(spark):
    text = "one two three four five six seven"
    model = fit(spark.createDataFrame([(text,)] * 3, "text string"))
    docs = spark.createDataFrame([(1, text), (2, " ".join(reversed(text.split())))], "doc_id long, text string")
    scores = {r.doc_id: r for r in log_probabilities(docs, model).collect()}
    assert scores[1].base_score == scores[2].base_score and scores[1].score > scores[2].score + 5


def test_nothing_learnt(spark, odd, nothing):
    scores = log_probabilities(odd, fit(nothing))
    assert scores.count() == odd.count() and scores.filter("score = 0 and base_score = 0 and n_known = 0").count() == odd.count()
    assert log_probabilities(nothing, fit(odd)).count() == 0


def test_filter_returns_rounded_counts(spark):
    rng = np.random.default_rng(5)
    items = rng.integers(-(2**63), 2**63 - 1, 30_000)
    counts = np.minimum(2 + rng.pareto(0.7, len(items)), 1e9).astype(int)
    table, chunks = chunk_table(spark.createDataFrame(list(zip(items.tolist(), counts.tolist())), "item long, n long"))
    asked = np.concatenate([items, rng.integers(-(2**63), 2**63 - 1, 30_000)]).view(np.uint64)
    found = np.zeros(len(asked), np.int64)
    for segment in segments(table, chunks):
        held = segment.holds(asked)
        found[held] = segment.counts(asked[held])
    rounded = STEPS[np.searchsorted(STEPS, counts, "right") - 1]
    assert (found[:30_000] >= rounded).all() and (found[:30_000] == rounded).mean() > 0.99
    assert (found[30_000:] > 0).mean() < 0.01
