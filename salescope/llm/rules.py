"""Quality rules as a short-circuit cascade.

Each rule rejects texts by one measure. On a sample every rule's running time and share of
rejected texts are measured; the rules then run in the order of rejections per second, and a
text that one rejects is not measured by the rest. The order changes the cost, never the verdict."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import SPACE, corpus_table, let, packed

#: About this many texts are measured to order the rules.
SAMPLE_ROWS = 1000
MIN_WORDS = 50

LANGUAGES = ("en", "de", "fr", "es")
#: Common short words of these languages; running text is full of them.
COMMON_WORDS = (
    "the of and to in is that it for was on are as with be by this "
    "der die und das den von zu mit ist ein eine im "
    "le la les des et est une un dans que pour "
    "el los las del y en por con una se"
).split()


def words_of(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def _share(part: Column, of: Column) -> Column:
    return part / F.greatest(of, F.lit(1))


#: Words repeat more the longer a text is, so their variety is measured in stretches of so many words.
STRETCH_WORDS = 1000


def _variety(words: Column) -> Column:
    """Different words per word, each stretch counted by itself."""
    return _share(F.size(F.array_distinct(F.transform(words, lambda w, i: F.xxhash64(w, F.floor(i / STRETCH_WORDS))))), F.size(words))


#: What rejects a text, by the name of the measure. Each takes the text and its language.
RULES = {
    "capitals": lambda t, _: _share(F.regexp_count(t, F.lit("[A-Z]")), F.length(t)) > 0.4,
    "symbols": lambda t, _: _share(F.regexp_count(t, F.lit(r"[#*$%&|<>{}\[\]\\^~]")), F.length(t)) > 0.03,
    "exclamations": lambda t, _: _share(F.regexp_count(t, F.lit("!")), F.length(t)) > 0.03,
    "letters": lambda t, _: _share(F.regexp_count(t, F.lit(r"[\p{L}]{2,}")), F.regexp_count(t, F.lit(r"\s+")) + 1) < 0.5,
    "repeated words": lambda t, _: let(words_of(t), lambda w: _variety(w) < 0.08),
    # a text of unknown language is taken to be in one of them
    "common words": lambda t, lang: F.coalesce(lang.isin(*LANGUAGES), F.lit(True)) & let(
        F.split(F.lower(t), r"[^\p{L}]+"),
        lambda w: F.size(F.array_intersect(w, F.array(*map(F.lit, COMMON_WORDS)))) < 2,
    ),
}


def ordered_rules(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The names of the rules by rejections per second, measured on about ``sample_rows`` texts."""
    total = docs.count()
    part = min(1.0, sample_rows / max(total, 1))
    sample = docs.select("text", "lang").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(part * (1 << 30))).cache()
    try:
        n = max(sample.count(), 1)
        gain = {}
        for name, rule in RULES.items():
            started = time.perf_counter()
            rejected = sample.filter(rule(F.col("text"), F.col("lang"))).count()
            gain[name] = (rejected + 0.5) / n / (time.perf_counter() - started)
    finally:
        sample.unpersist()
    return sorted(RULES, key=lambda name: -gain[name])


def passes(text: Column, lang: Column, order: list[str]) -> Column:
    """Whether no rule rejects the text; a rule is evaluated only if those before it passed."""
    verdict = reduce(lambda rest, name: F.when(RULES[name](text, lang), False).otherwise(rest), reversed(order), F.lit(True))
    return F.coalesce(verdict, F.lit(False))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that occurs at least twice in the text.

    The runs are sorted by hash with their places, so equal runs are neighbours; the places of
    repeated runs, sorted again, each cover three words less those the next one covers too."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def places(runs: Column) -> Column:
        def twin(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(runs, i)["run"] == F.get(runs, j)["run"], F.lit(False))

        return F.array_sort(F.transform(F.filter(runs, lambda _, i: twin(i, i - 1) | twin(i, i + 1)), lambda r: r["at"]))

    def covered(at: Column) -> Column:
        spans = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(spans, F.lit(0).cast("long"), lambda total, n: total + n)

    def found(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        # most texts repeat no run, which a set tells without sorting
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), none).otherwise(let(let(placed, places), covered))

    none = F.lit(0).cast("long")
    return F.when(F.size(words) < 3, none).otherwise(let(runs, found))


def measured(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``) and the base measures of ``text``: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``. A null text counts as
    empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda total, w: total + F.length(w)).alias("word_chars"),
        repeated_words(words).alias("n_repeat_words"),
    ))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    found = packed(docs, counts=counts, n_symbols=symbols.cast("long"), n_dup_lines=let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    return found.select("row", "counts.n_words", "counts.word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words")


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures of every document, whether it fails them, and whether it is kept: it passes
    the base measures and every rule of the cascade."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = measured(docs).withColumn("base_failed", failed)
    kept = F.when(F.col("base_failed"), False).otherwise(passes(F.col("row.text"), F.col("row.lang"), ordered_rules(docs)))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))
