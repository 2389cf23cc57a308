"""Collocations: phrases whose words belong together in their language.

A phrase scores by how often it occurs against how often its two parts do, at the cut where that is
least. No phrase can occur more often than its beginning, so the counts of a beginning bound the score
of every phrase that grows from it. The search grows phrases word by word, best bound first: only the
beginnings that can still reach a language's list are counted on. If the list is not full at the
bound reached, the frontier widens for that language.

Texts are read once per length. A word is known by a 64-bit hash of its language and letters, a phrase
by those of its words in a row. Which phrases are grown further is told to the tasks by a bitmap of
fixed size: a phrase marked by accident is counted for nothing, but exactly."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.bitmaps import bitmap_of, has
from salescope.llm.hashing import mixed, run_hashes, slices, text_bytes
from salescope.llm.tables import corpus_table
from salescope.sources.storage import materialize

LONGEST = 4
LEAST_COUNT = 30
PHRASES = 2000
#: A phrase is dropped if a longer one around it occurs at least this often, in percent.
SWALLOWED_PERCENT = 80
PERFECT = 1_000_000
#: Beginnings of each language that are grown at first, and by how much the frontier widens.
FRONTIER = 4 * PHRASES
WIDENED = 8
#: Words that are counted together before they go to Spark.
BLOCK_WORDS = 500_000
#: Texts that a worker reads at a time, and rows that it hands over at a time.
BATCH_TEXTS, BATCH_ROWS = 500, 50_000


def _letter_codes() -> np.ndarray:
    """Per byte value its code in a word's hash, 0 between words; A-Z count as a-z."""
    codes = np.arange(1, 257, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[[*b" \t.,;:!?\n\v\f\r"]] = 0
    return codes


_CODES = _letter_codes()
_ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32


class Words(NamedTuple):
    """Words in reading order: their ``ids``, the running number of the ``piece`` they stand in, and
    where they start and end in ``letters``."""

    ids: np.ndarray
    piece: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    letters: np.ndarray
    texts: np.ndarray


def _read(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of the column ``text``, about a megabyte at a time."""
    texts, langs = batch.column("text"), batch.column("lang_hash").to_numpy().view(np.uint64)
    for a, b in slices(texts):
        data, offsets = text_bytes(texts.slice(a, b - a))
        codes = _CODES[data]
        inside = codes != 0
        first = offsets[:-1][np.diff(offsets) > 0]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[first] = inside[first]
        ends[:-1] &= ~inside[1:]
        ends[first[1:] - 1] = inside[first[1:] - 1]
        at = np.flatnonzero(begins)
        owner = np.searchsorted(offsets, at, "right") - 1
        piece = np.cumsum(_ENDS_PIECE[data])[at] + owner if len(at) else at
        yield Words(mixed(run_hashes(codes, at) + langs[a + owner]), piece, at, np.flatnonzero(ends) + 1, _SMALL[data], a + owner)


def _phrase_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` ids."""
    n = max(len(ids) - length + 1, 0)
    found = ids[:n]
    for k in range(1, length):
        found = mixed(found * np.uint64(31) + ids[k : k + n])
    return found


def _in_parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_parts(batches, BATCH_TEXTS):
        langs = batch.column("lang")
        for words in _read(batch):
            ids, at, n = np.unique(words.ids, return_index=True, return_counts=True)
            lengths = (words.ends - words.starts)[at]
            ends = np.cumsum(np.concatenate([[0], lengths]))
            letters = words.letters[np.repeat(words.starts[at] - ends[:-1], lengths) + np.arange(ends[-1])]
            spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(letters)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([_phrases([ids]), langs.take(pa.array(words.texts[at])), spelled, pa.array(n)], ["phrase", "lang", "letters", "n"])


def _phrases(ids: list[np.ndarray]) -> pa.Array:
    """Phrases as binary values, eight bytes for the id of each word."""
    rows = np.ascontiguousarray(np.stack(ids, 1))
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (8 * len(ids))
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


class Need(NamedTuple):
    """A condition on the parts of ``size`` words that a phrase has: ``all`` or any are marked."""

    size: int
    marks: Broadcast
    all: bool


def marked(phrases: DataFrame, size: int) -> Broadcast:
    """A bitmap that marks the column ``phrase``, phrases of ``size`` words each."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64).reshape(-1, size)
            hashes = ids[:, 0]
            for k in range(1, size):
                hashes = mixed(hashes * np.uint64(31) + ids[:, k])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["hash"])

    return bitmap_of(phrases.select("phrase").mapInArrow(hashed, "hash long"))


def count_phrases(docs: DataFrame, length: int, needs: list[Need], least: int) -> DataFrame:
    """``phrase`` and ``a``, its number of occurrences, for the phrases of ``length`` words that meet all
    ``needs`` and occur at least ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in _in_parts(batches, BATCH_TEXTS):
            for words in _read(batch):
                n = max(len(words.ids) - length + 1, 0)
                fit = words.piece[:n] == words.piece[length - 1 :]
                for need in needs:
                    known = has(need.marks.value, _phrase_hashes(words.ids, need.size))
                    parts = [known[k : k + n] for k in range(length - need.size + 1)]
                    fit &= (np.logical_and if need.all else np.logical_or).reduce(parts)
                at = np.flatnonzero(fit)
                held.append([words.ids[at + k] for k in range(length)])
                if sum(len(x[0]) for x in held) > BLOCK_WORDS:
                    yield summed(held)
                    held = []
        yield summed(held)

    def summed(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        ids = [np.concatenate([x[k] for x in held] or [np.zeros(0, np.uint64)]) for k in range(length)]
        hashes = ids[0]
        for k in range(1, length):
            hashes = mixed(hashes * np.uint64(31) + ids[k])
        _, at, n = np.unique(hashes, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([_phrases([x[at] for x in ids]), pa.array(n)], ["phrase", "n"])

    rows = docs.select("text", "lang_hash").mapInArrow(lambda batches: _in_parts(count(batches), BATCH_ROWS), "phrase binary, n long")
    found = rows.groupBy("phrase").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
    return materialize(found, f"phrases-of-{length}")


def _part(phrase: str, start: int, words: int = LONGEST) -> Column:
    """The part of a phrase that begins at word ``start``, counted from 0."""
    return F.substring(phrase, 8 * start + 1, 8 * words)


def _share(whole: str) -> Column:
    """``2 * PERFECT * a / whole``, rounded down; exact also where the product has over 64 bits."""
    return F.expr(f"(cast({2 * PERFECT} as decimal(7,0)) * cast(a as decimal(19,0))) div cast({whole} as decimal(20,0))")


def with_bounds(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with their ``lang`` and the ``bound`` on the score of them and all that grow from
    them: such a phrase occurs at most ``a`` times, and its other part at least as often as itself."""
    first = words.select(F.col("phrase").alias("first"), "lang", F.col("a").alias("l"))
    return phrases.join(first, _part("phrase", 0, 1) == F.col("first")).select("phrase", "a", "lang", _share("l + a").alias("bound"))


def scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """``phrases`` with ``score`` and the counts ``l`` and ``r`` of the two parts at the cut that scores
    least, the first of several; ``known`` has the counts of all parts."""
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), (F.length("phrase") / 8).cast("int") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring(phrase, 1, 8 * k)")).withColumn("right", F.expr("substring(phrase, 8 * k + 1)"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select(F.col("phrase").alias(side), F.col("a").alias(count)), side)
    least = F.min(F.struct(_share("l + r").alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("phrase", "lang", "a").agg(least).select("phrase", "lang", "a", "cut.l", "cut.r", "cut.score")


def without_swallowed(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """``phrases`` without those that stand in one of ``longer``, a word longer, nearly as often. A phrase
    still longer occurs no more often than the one a word longer within it."""
    parts = F.array(F.expr("substring(phrase, 1, length(phrase) - 8)"), F.expr("substring(phrase, 9)"))
    around = longer.select(F.explode(parts).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("around"))
    swallowed = F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * SWALLOWED_PERCENT
    return phrases.join(around, "phrase", "left").filter(~F.coalesce(swallowed, F.lit(False))).drop("around")


def spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with their words, joined by blanks, in ``text``."""
    each = phrases.select("phrase", F.explode(F.sequence(F.lit(0), (F.length("phrase") / 8).cast("int") - 1)).alias("k"))
    each = each.withColumn("word", F.expr("substring(phrase, 8 * k + 1, 8)"))
    letters = words.select(F.col("phrase").alias("word"), F.col("letters").cast("string").alias("letters"))
    texts = each.join(letters, "word").groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("k", "letters"))).alias("words"))
    return phrases.join(texts.select("phrase", F.array_join("words.letters", " ").alias("text")), "phrase")


def _ranked(phrases: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """The phrases that the place ``limit`` of their language's list leaves room for, ties included, and
    per language how many there are."""
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    best = materialize(phrases.withColumn("place", place).filter(F.col("place") <= limit).drop("place"), "best-phrases")
    return best, best.groupBy("lang").agg(F.count("phrase").alias("found"))


def collocations(docs: DataFrame, limit: int = PHRASES, least: int = LEAST_COUNT, frontier: int = FRONTIER) -> DataFrame:
    """The ``limit`` best phrases of two to four words per language of ``docs`` (``text``, ``lang``): lang,
    ``rank`` from 1, phrase, its count ``a``, the counts ``l`` and ``r`` of its parts, the language's
    number of words ``n`` and the score.

    Null texts are empty and rows without a language count as ``und``; repeated rows count as often as
    they occur. Languages without a phrase that occurs ``least`` times have no row."""
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    texts = texts.withColumn("lang_hash", F.xxhash64("lang"))
    counted = texts.mapInArrow(_counted_words, "phrase binary, lang string, letters binary, n long")
    words = materialize(counted.groupBy("phrase", "lang", "letters").agg(F.sum("n").alias("a")), "words")
    frequent = words.filter(F.col("a") >= least)
    pairs = count_phrases(texts, 2, [Need(1, marked(frequent, 1), True)], least)
    pairs = materialize(with_bounds(pairs, frequent), "pairs")
    linked = Need(2, marked(pairs, 2), True)

    lists, wanted = None, pairs
    while True:
        by_bound = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("bound")))
        first = wanted.select("lang", "bound", by_bound.alias("place")).filter(F.col("place") <= frontier)
        floors = first.groupBy("lang").agg(F.when(F.count("place") == frontier, F.min("bound")).otherwise(0).alias("floor"))
        floors = materialize(floors, "score-floors")

        def growing(phrases: DataFrame) -> DataFrame:
            return phrases.join(floors, "lang").filter("bound >= floor")

        # a phrase is counted if it grows from a promising one, or stands around it and may swallow it
        triples = count_phrases(texts, 3, [linked, Need(2, marked(growing(pairs), 2), False)], least)
        triples = materialize(with_bounds(triples, frequent), "triples")
        fours = count_phrases(texts, 4, [linked, Need(3, marked(growing(triples), 3), False)], least)
        fours = materialize(with_bounds(fours, frequent), "fours")
        ends = growing(fours).select(_part("phrase", 1).alias("phrase")).distinct().join(triples, "phrase", "left_anti")
        ends = materialize(ends, "uncounted-ends")
        others = count_phrases(texts, 3, [linked, Need(3, marked(ends, 3), False)], least).join(ends, "phrase", "left_semi")

        known = frequent.select("phrase", "a").unionAll(pairs.select("phrase", "a")).unionAll(triples.select("phrase", "a")).unionAll(others.select("phrase", "a"))
        longer = triples.select("phrase", "a").unionAll(fours.select("phrase", "a"))
        candidates = scored(growing(pairs.unionAll(triples).unionAll(fours)).select("phrase", "lang", "a"), known)
        settled = candidates.join(floors, "lang").filter("score >= floor").drop("floor")
        best, sizes = _ranked(without_swallowed(settled, longer), limit)
        short = floors.filter("floor > 0").join(sizes, "lang", "left").filter(F.coalesce("found", F.lit(0)) < limit)
        short = materialize(short.select("lang"), "unsettled-languages")
        full = best.join(short, "lang", "left_anti")
        lists = full if lists is None else lists.unionAll(full)
        if short.isEmpty():
            break
        frontier *= WIDENED
        wanted, texts = pairs.join(short, "lang", "left_semi"), texts.join(short, "lang", "left_semi")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    ranked = spelled(lists, frequent).withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= limit)
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language of the documents."""
    return collocations(corpus_table(spark, data_dir, "documents"))
