"""Corpus operators against plain Python versions, on small made-up tables."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescope.llm import jaccard_join, mixing, neighbours, rules


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for i in range(30):
        text = [f"w{rng.randrange(400)}" for _ in range(rng.choice((3, 30, 80, 200)))]
        texts.append(text)
        for _ in range(rng.randrange(5)):
            text = list(text)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = f"w{rng.randrange(400)}"
            texts.append(text)
    sets = [{tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))} for t in texts]
    lowest = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                if lowest[a] != lowest[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                    changed = True
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.linked(docs).collect()}
    assert found == {i: (len(s), lowest[i]) for i, s in enumerate(sets)}


def test_neighbours_equal_all_pairs(spark):
    vectors = np.random.default_rng(5).normal(size=(400, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, lambda i: i % 50 == 0).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit @ unit.T
    np.fill_diagonal(scores, -2)
    best = {(q, int(i)) for q in range(0, 400, 50) for i in np.argsort(-scores[q])[:5]}
    assert len(found) == len(best) and len(found & best) >= 0.9 * len(best)


def test_leaves_do_not_grow_with_the_table():
    vectors = np.random.default_rng(9).normal(size=(20_000, 8))
    leaves = [sum(not below for below in neighbours.fitted(pa.array(list(vectors[:n])), total).children) for n, total in ((10_000, 10_000), (20_000, 10**7))]
    assert 16 < leaves[1] < 1.5 * leaves[0]


def test_neighbours_on_several_pages(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PAGE", 20)
    test_neighbours_equal_all_pairs(spark)


def test_source_targets_equal_sharing_step_by_step(spark):
    sizes = {"a": 10, "b": 5000, "c": 300, "d": 40, "e": 9000, "f": 1, None: 700}
    weights = dict(zip(sizes, (5, 2, 1, 5, 2, 1, 5)))
    targets, left = {}, float(sum(sizes.values()))
    while True:
        rest = {s: left * weights[s] / sum(w for t, w in weights.items() if t not in targets) for s in sizes if s not in targets}
        over = [s for s, share in rest.items() if share > 3 * sizes[s]]
        if not over:
            break
        targets |= {s: 3 * sizes[s] for s in over}
        left = sum(sizes.values()) - sum(targets.values())
    table = spark.createDataFrame([(s, n, 1, 1.0) for s, n in sizes.items()], "source string, source_size long, docs long, middle double")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(targets | rest)


@pytest.mark.parametrize("light", (0, 10, 50, 99, 100))
def test_no_stretch_of_keys_is_crowded(spark, light):
    weight = F.when(F.col("id") % 100 < light, 0.1).otherwise(1.0)
    keys = spark.range(100_000).select((-F.log(1 - F.rand(1)) / weight).alias("key"))
    middle = keys.agg(F.avg("key")).first()[0]
    spread = keys.groupBy(F.floor(mixing.key_spread(F.col("key"), F.lit(middle)) * 50)).count()
    assert spread.agg(F.max("count")).first()[0] < 4 * 100_000 / 50


def test_rules_keep_long_texts_and_other_languages(spark):
    rng = random.Random(4)
    vocabulary = ["the", "of", "and", *(f"{a}{b}" for a in ("gar", "riv", "sto", "mil") for b in ("den", "er", "ne", "ling"))]
    vocabulary += [f"{w}s" for w in vocabulary[3:]] + ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    italian = "Ogni mattina Giulia apriva tutte le finestre mentre suo fratello preparava caffè"
    rows = [
        ("long", "en", " ".join(rng.choices(vocabulary, k=60_000))),
        ("italian", "it", italian),
        ("repeating", "en", "the cat and the dog " * 300),
        ("no running text", "en", "garden river stone milling " * 3),
        ("empty", None, ""),
    ]
    docs = spark.createDataFrame(rows, "name string, lang string, text string")
    kept = docs.filter(rules.passes(F.col("text"), F.col("lang"), list(rules.RULES)))
    assert {r.name for r in kept.collect()} == {"long", "italian"}


def test_base_measures_equal_plain_counts(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a", "bé", "#", "|x", " ", " ", "\n", "\t", "𝒳"], k=rng.randrange(200))) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in rules.measured(docs).collect():
        text = texts[row.row.doc_id]
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
