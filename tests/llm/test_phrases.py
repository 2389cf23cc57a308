"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

from salescope.llm.phrases import collocations


SMALL = {i: i + 32 for i in range(65, 91)}


def plainly(rows, limit, least):
    """All phrases counted and scored one by one, by the definitions alone."""
    counts, lists = {}, []
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, all_counts in counts.items():
        found = {p: a for p, a in all_counts.items() if a >= least}
        inside = {q for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * found[q := p[i : i + n]]}
        scores = []
        for p, a in found.items():
            if len(p) > 1 and p not in inside:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scores.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        n = sum(a for p, a in all_counts.items() if len(p) == 1)
        lists += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(lists)


def invented(seed):
    rng = random.Random(seed)
    fixed = ["new york", "salt and pepper", "once upon a time", "the red fox", "Über uns"]
    words = ["the", "a", "red", "fox", "salt", "time", "york", "uns", "\tand", "new."]
    rows = [(" ".join(rng.choice(fixed if rng.random() < 0.3 else words) for _ in range(60)), rng.choice(["en", "de", None])) for _ in range(60)]
    return rows + [(None, "en"), ("", "fr"), (" . ,\n", "fr"), rows[0], rows[0]]


def test_all_phrases_found(spark):
    rows = invented(1)
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = collocations(docs, limit=40, least=5)
    assert sorted(map(tuple, found.collect())) == plainly(rows, 40, 5)


def test_frontier_widens_until_lists_are_full(spark):
    rows = invented(2)
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = collocations(docs, limit=25, least=3, frontier=4)
    assert sorted(map(tuple, found.collect())) == plainly(rows, 25, 3)


def test_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string, phrase string")
    assert collocations(docs).count() == 0
    assert collocations(spark.createDataFrame([("a b c", "en", "x")], docs.schema)).count() == 0
