"""Corpus operators against brute force, round trips and held-out rows, on small made-up tables."""

import re
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm import bpe, jaccard_join, mixing, neighbours, pseudonyms, quality_model, rules, token_files, toxicity
from salescope.llm.grammar import Grammar, compress


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_bpe_equals_the_library_and_decodes(odd, nothing):
    path = bpe.tokenizer_file()
    library = Tokenizer.from_file(path)
    encoded = bpe.encode(odd, "text", path)
    for row in bpe.decode(encoded, "ids", path, "decoded").collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert bpe.encode(nothing, "text", path).isEmpty()


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 3000):
        ids = rng.zipf(1.5, n) % 500
        grammar = Grammar.unpacked(500, **compress(ids, 500).packed())
        assert (grammar.ids() == ids).all()
        for start in range(0, n, 97):
            assert (grammar.ids(start, min(start + 50, n)) == ids[start : start + 50]).all()


def test_token_files_in_id_order(spark, odd, scratch):
    path = bpe.tokenizer_file()
    token_files.write_token_files(odd, path, f"{scratch}/tokens")
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9]
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) for r in rows[:-1])]).tolist()
    assert rows[4].ids == [0] and rows[1].ids[-1] == 0


def test_near_copies(odd, nothing):
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.linked(odd).collect()}
    ids = {a: c for a, _, c in found}
    assert ids == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, None: None, 7: 7, 8: 8, 9: 9}
    assert {n for a, n, _ in found if a == 8} == {1}
    kept = jaccard_join.without_near_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id is not null").collect()) in ([1, 4, 5, 6, 7, 8, 9], [1, 4, 7, 8, 9])
    assert jaccard_join.linked(nothing).isEmpty()


def test_different_texts_with_null_or_equal_ids_stay(spark):
    texts = {None: ["one text about ships", "another on gardens", "", " "], 5: ["a third names rivers", "the fourth is on bread"]}
    rows = [(i, text) for i, own in texts.items() for text in own]
    docs = spark.createDataFrame([*rows, (None, texts[None][0]), (6, texts[5][1])], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in jaccard_join.without_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted(rows, key=str)


def test_pseudonyms_keep_formats_and_links(spark):
    rows = [(1, "card 4111111111111111 or 4111-1111-1111-1111, not 4111111111111112"), (2, "on 2024-02-29, not 2024-02-30"), (3, "mail a.b@c.example"), (4, None), (5, "plain 12 text")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    new = {r.row.doc_id: r.text for r in pseudonyms.pseudonymized(docs, "key").collect()}
    card, dashed, bad = re.findall(r"\d[\d-]{14,}", new[1])
    assert card == dashed.replace("-", "") != "4111111111111111" and bad == "4111111111111112"
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(card))) % 10 == 0
    day, other = re.findall(r"\d{4}-\d\d-\d\d", new[2])
    assert date.fromisoformat(day) != date(2024, 2, 29) and other == "2024-02-30"
    assert re.fullmatch(r"mail [a-z]\.[a-z]@[a-z]\.example", new[3]) and new[4] is None and new[5] == rows[4][1]


def test_pseudonyms_of_national_formats(spark):
    # All values are made up for the test.
    key = "9233A8EC" * 5
    values = [
        "+33 6 12 34 56 78", "06 12 34 56 78", "030 1234567", "(030) 1234567", "0171/1234567", "612 34 56 78", "+44 (0)20 7946 0958",
        "12/03/1985", "12.03.1985", "03/25/1985", "1/12/1985", "1985/03/12", "password: hunter2", "api_key = abcd", f'TOKEN = "{key}"', key, key.lower(),
    ]
    plain = ["the token: a plain word", "version 1.2.3 of 31.02.1985", "3.14159 and 1234567"]
    docs = spark.createDataFrame(list(enumerate(f"see {v} there" for v in values + plain)), "doc_id int, text string")
    new = [r.text[4:-6] for r in pseudonyms.pseudonymized(docs, "key").orderBy("row.doc_id").collect()]
    assert new[len(values) :] == plain
    shape = lambda v: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", v)))
    by_value = dict(zip(values, new))
    for old, other in by_value.items():
        assert other != old
        if key.lower() not in old.lower():
            assert shape(other) == shape(old)
    assert by_value["+33 6 12 34 56 78"][5:] == by_value["06 12 34 56 78"][2:]
    assert datetime.strptime(by_value["12/03/1985"], "%d/%m/%Y") and datetime.strptime(by_value["12.03.1985"], "%d.%m.%Y")
    assert datetime.strptime(by_value["03/25/1985"], "%m/%d/%Y").day > 12
    assert re.fullmatch("[0-9A-F]{40}", by_value[key]) and re.fullmatch("[0-9a-f]{40}", by_value[key.lower()])
    assert by_value[f'TOKEN = "{key}"'] == f'TOKEN = "{by_value[key]}"'


def test_mix_reaches_targets(spark, odd, nothing):
    docs = spark.range(3000).select("id", F.expr("case when id % 3 = 0 then 'big' else concat('s', id % 7) end").alias("source"))
    docs = docs.select(F.col("id").alias("doc_id"), "source", F.expr("repeat('word ', cast(1 + id % 13 as int))").alias("text"))
    found = mixing.mixed(docs).groupBy("row.source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("times")).alias("taken"), F.max("times").alias("most"))
    rows = found.collect()
    assert all(abs(r.taken - r.target) <= 7 and r.most <= 3 for r in rows)
    assert sum(r.target for r in rows) == pytest.approx(sum(1 + i % 13 for i in range(3000)))
    assert {r.times for r in mixing.mixed(odd).filter("size = 0").collect()} == {0}
    assert mixing.mixed(nothing).isEmpty()


def test_repeated_words_and_lines(spark):
    texts = ["a b c a b c", "a a a a", "x y", None, "one two three four\none two three four\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = rules.measured(docs).orderBy("row.doc_id").collect()
    assert [(r.n_words, r.n_repeat_words, r.n_dup_lines) for r in found] == [(6, 6, 0), (4, 4, 0), (2, 0, 0), (0, 0, 0), (8, 8, 1)]


def test_neighbours_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in rng.normal(size=8)] for _ in range(60)]
    rows = [*enumerate(vectors), *((i, vectors[0]) for i in range(60, 90)), (90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, lambda i: i % 50 == 0).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found if r.query_id == 0] == [60, 61, 62, 63, 64]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = max(float(unit[50] @ unit[i]) for i in range(60) if i != 50)
    assert found[5].score == pytest.approx(best)


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(3)
    bad = ["vileword", "meanword", "foulword"]  # stand for insults
    rows = [(i, " ".join([f"w{x}" for x in rng.integers(0, 500, 30)] + ([str(rng.choice(bad))] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.filter("doc_id < 1000"), table.filter("doc_id < 1000").select("doc_id", "toxic"))
    wrong = toxicity.scored(table.filter("doc_id >= 1000"), model).filter("(score >= 0.5) != (toxic = 1)").count()
    assert wrong <= 5
    empty = toxicity.fit(table, table.filter("false").select("doc_id", "toxic"))
    assert toxicity.scored(table, empty).filter("score not between 0 and 1").isEmpty()


def test_words_toxic_only_together(spark):
    rng = np.random.default_rng(5)

    def text(i):  # made up: "left" and "right" are harmless alone, "vileword" stands for an insult
        own = ["left", "right"] if i % 100 == 0 else [["left"], ["right"], [], []][rng.integers(4)] + ["vileword"] * (i % 10 == 0)
        return " ".join([f"w{x}" for x in rng.integers(0, 500, 30)] + own)

    table = spark.createDataFrame([(i, text(i), int(i % 10 == 0)) for i in range(6000)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table.filter("doc_id < 4000"), table.filter("doc_id < 4000").select("doc_id", "toxic"))
    wrong = toxicity.scored(table.filter("doc_id >= 4000"), model).filter("(score >= 0.5) != (toxic = 1)").count()
    assert wrong <= 2


def test_quality_without_labels(spark, odd, nothing):
    rng = np.random.default_rng(4)
    fine = lambda: " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(60))
    junk = [lambda: fine().upper().replace(" ", "!! "), lambda: " ".join(f"{w}$$$" for w in fine().split())]
    rows = [(i, junk[i % 2]() if i % 10 < 2 else fine(), i % 10 < 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, junk boolean")
    judged = quality_model.judged(docs, quality_model.fit(docs)).filter(quality_model.keeps("row.text") == F.col("row.junk"))
    assert judged.count() <= 4
    model = quality_model.fit(nothing)
    assert quality_model.judged(odd, model).count() == odd.count()
