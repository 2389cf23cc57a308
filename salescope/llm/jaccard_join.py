"""Documents linked by the Jaccard similarity of their word shingles, and their components.

1. Every document becomes its set of shingles; documents with equal sets are one class from here
   on, however many there are.
2. Classes that may be similar are routed to common pages by minima of hashed shingles. Two
   classes at the threshold miss each other on all pages with a probability below one in ten
   million; classes with little in common hardly meet.
3. On each page one class is compared with all others, then a few more with the classes that are
   not yet in their component. A page whose classes all end up in one component needs no more. On
   the others an R-tree over shingle counts per hash group
   (:mod:`~salescope.llm.count_tree`) finds the pairs across components whose bound on the overlap
   reaches the threshold.
4. The shingles of the pairs that the bound lets pass are compared exactly.

Large groups of near copies thus cost a few comparisons per member, not one per pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.components import components
from salescope.llm.count_tree import CountTree, group_counts
from salescope.llm.hashing import mixed, shingle_hashes, slices, word_hashes
from salescope.llm.tables import corpus_table, packed
from salescope.sources.storage import materialize

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 24, 3
#: Classes compared at once; larger pages are cut into pieces and joined piece by piece.
PIECE = 500
#: How often pages with several components compare further classes before they are searched.
TURNS = 4

_seeds = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).reshape(2, -1)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*word_hashes(texts), SHINGLE_WORDS)


def _pages(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The pages of every text that has shingles: one number per band."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, np.uint64)
        for row in range(band * ROWS, (band + 1) * ROWS):
            least = np.minimum.reduceat((shingles ^ _seeds[0, row]) * (_seeds[1, row] | np.uint64(1)), starts) if len(starts) else key
            key = mixed(key * np.uint64(31) + least)
        out[:, band] = key
    return out.view(np.int64)


def _node(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a set of shingles."""
    return np.array([np.add.reduce(mixed(shingles)), np.bitwise_xor.reduce(mixed(shingles + np.uint64(1)))]).tobytes()


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, nodes, pages = batch.column("text"), [], [], []
        for a, b in slices(texts):
            shingles, bounds = _shingles(texts.slice(a, b - a))
            found = iter(_pages(shingles, bounds))
            for i, j in zip(bounds[:-1], bounds[1:]):
                own = np.unique(shingles[i:j])
                sizes.append(len(own))
                nodes.append(_node(own) if len(own) else None)
                pages.append(next(found) if len(own) else None)
        columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(pages, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("hash"), *columns], ["doc_id", "hash", "n", "node", "pages"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for a, b in slices(texts):
            shingles, bounds = _shingles(texts.slice(a, b - a))
            own = [np.unique(shingles[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
            columns = [pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64())), pa.array([group_counts(s) for s in own], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("node").slice(a, b - a), *columns], ["node", "shingles", "counts"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of classes on one page, in different components, that the tree lets pass."""
    for batch in batches:
        for members in batch.column("members"):
            rows = members.values.flatten()
            names = [members.values.type.field(i).name for i in range(members.values.type.num_fields)]
            column = dict(zip(names, rows))
            label, first = (np.unique(np.array(column["label"].to_pylist(), object), return_inverse=True)[1], column["first"].to_numpy(zero_copy_only=False))
            sizes, counts = column["n"].to_numpy(), column["counts"].flatten().to_numpy().reshape(len(rows[0]), -1)
            points = np.flatnonzero(first)
            queries = points if first.all() else np.flatnonzero(~first)
            if not len(points) or not len(queries):
                continue
            query, point = CountTree(sizes[points], counts[points]).search(sizes[queries], counts[queries], PERCENT / 100)
            query, point = queries[query], points[point]
            across = label[query] != label[point]
            if first.all():
                across &= query < point
            node = column["node"]
            yield pa.RecordBatch.from_arrays([node.take(pa.array(query[across])), node.take(pa.array(point[across]))], ["a", "b"])


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets reach the similarity. The bound by counts comes first, so
    few shingles are moved."""
    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    def enough(shared: Column, a: Column, b: Column) -> Column:
        return 100 * shared >= PERCENT * (a + b - shared)

    sizes = F.col("n_a"), F.col("n_b")
    least = F.aggregate(F.zip_with("counts_a", "counts_b", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda x, y: x + y)
    possible = pairs.join(side("a", "counts", "n"), "a").join(side("b", "counts", "n"), "b").filter(enough(least, *sizes)).select("a", "b")
    both = possible.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both.filter(enough(shared, F.size("shingles_a"), F.size("shingles_b"))).select("a", "b")


def linked(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``hash`` of the text, ``n_shingles``, ``component`` and ``component_id`` of every
    row of ``docs`` (``doc_id``, ``text``).

    ``component`` is unique to a component. Its ``component_id`` is the smallest ``doc_id`` of its
    rows, which others share if ids repeat. A text without words is linked with nothing: it has
    its own id and no ``component``. Rows without an id take part; a component of such rows alone
    has no id."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    described = materialize(texts.mapInArrow(_described, "doc_id long, hash long, n long, node binary, pages array<long>"), "shingle-pages")
    rows = described.filter("n > 0")
    classes = materialize(rows.groupBy("node").agg(F.min(F.struct("doc_id", "hash", "n", "pages")).alias("sample"), F.min("doc_id").alias("least_id")), "shingle-classes")
    members = classes.select("node", F.explode("sample.pages").alias("page"))
    pages = members.groupBy("page").agg(F.min("node").alias("pivot"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = materialize(members.join(pages, "page"), "shared-pages")
    stars = materialize(shared.filter("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), "page-stars")

    alike = stars.select(F.col("a").alias("node")).unionAll(stars.select("b")).distinct()
    chosen = classes.join(alike, "node", "left_semi").select("node", F.col("sample.doc_id").alias("id"), F.col("sample.hash").alias("of"))
    found = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("of"))).select("node", "text")
    found = found.mapInArrow(_sets, "node binary, shingles array<long>, counts array<int>")
    sets = materialize(found.groupBy("node").agg(F.first("shingles").alias("shingles"), F.first("counts").alias("counts")).withColumn("n", F.size("shingles")), "shingle-sets")

    links = materialize(_similar(stars, sets), "links")
    for turn in range(TURNS):
        members = _unsettled(shared, links)
        if members.isEmpty():
            break
        links = materialize(links.unionAll(_similar(_further(members, turn), sets)), "links")
    links = links.unionAll(_similar(_searched(_unsettled(shared, links), sets), sets))

    label = components(links)
    named = classes.select("node", "least_id").join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = materialize(named, "class-components")
    ids = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(ids, "component").select(F.col("node").alias("class"), "component", "component_id")
    whole = described.join(named, F.col("node") == F.col("class"), "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return whole.select("doc_id", "hash", F.col("n").alias("n_shingles"), "component", own.alias("component_id"))


def _unsettled(shared: DataFrame, links: DataFrame) -> DataFrame:
    """``page``, ``size``, ``node`` and ``label`` (its component) on pages with several components. A
    page of two classes is settled once they have been compared."""
    label = components(links).withColumnRenamed("component", "known")
    members = shared.filter("size > 2").select("page", "size", "node").join(label, "node", "left")
    members = materialize(members.select("page", "size", "node", F.coalesce("known", "node").alias("label")), "page-members")
    several = members.groupBy("page").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
    return materialize(members.join(several.select("page"), "page"), "unsettled-members")


def _further(members: DataFrame, turn: int) -> DataFrame:
    """On each page one class of the first and one of the last component, another every turn, paired
    with the classes of other components."""
    order = F.struct("label", F.xxhash64("node", F.lit(turn)), "node")
    ends = members.groupBy("page").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    both = members.join(ends, "page").select("node", "label", F.explode(F.array("first", "last")).alias("end"))
    return both.filter("label != end.label").select(F.greatest("node", "end.node").alias("a"), F.least("node", "end.node").alias("b")).distinct()


def _searched(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Distinct pairs that the tree finds on pages whose classes lie in several components. A page
    of many classes is dealt into pieces, and every two pieces meet in a task of their own."""
    pieces = F.ceil(F.col("size") / PIECE)
    own = F.pmod(F.xxhash64("node"), pieces)
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
    dealt = dealt.select("page", "node", "label", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), (F.col("own") <= F.col("other")).alias("first"))
    points = sets.select("node", "counts", "n")
    groups = dealt.join(points, "node").groupBy("page", "p", "q").agg(F.collect_list(F.struct("node", "label", "first", "n", "counts")).alias("members"))
    pairs = groups.select("members").mapInArrow(_candidates, "a binary, b binary")
    return materialize(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "tree-pairs")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id, then text hash. Of
    the texts without words only rows that repeat both id and text go."""
    found = linked(docs)
    alone = F.when(F.col("component").isNull(), F.struct("doc_id", "hash"))
    keepers = found.groupBy("component", alone.alias("alone")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "hash")).alias("keeper"))
    chosen = keepers.select(F.col("keeper.doc_id").alias("id"), F.coalesce("keeper.hash", F.lit(0)).alias("of"))
    rows = packed(docs, doc_id=F.col("doc_id"), hash=F.coalesce(F.xxhash64("text"), F.lit(0)))
    kept = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("of")), "left_semi")
    return kept.dropDuplicates(["doc_id", "hash"]).select("row.*")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of distinct shingles and component of near copies."""
    return linked(corpus_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
