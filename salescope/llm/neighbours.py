"""Nearest vectors by cosine, through a hierarchical k-means tree.

The tree is fitted on a bounded sample and indexes every vector. A query walks it best bin first: a
priority queue holds the branches seen so far, nearest centre on top, and gives the leaves in the
order in which to visit them. How many leaves a search visits is calibrated: sample queries are
answered exactly, and visits are widened until the tree would have found the asked share of their
neighbours. Equal vectors are one entry of the index, so many copies of one vector cost nothing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.tables import corpus_table
from salescope.sources.storage import materialize

#: The tree is fitted on about this many vectors.
FIT_ROWS = 20_000
#: A leaf holds at most this many vectors, or one in LEAF_SHARE where that is more. So the number of leaves, and
#: with it what a search passes on, doesn't grow with the table.
LEAF_ROWS = 200
LEAF_SHARE = 32
BRANCHES = 8
CALIBRATION_QUERIES = 150
RECALL = 0.98
#: Vectors of a leaf, and queries at it, that meet in one group.
PAGE = 50_000
#: Queries that are walked down the tree at a time, and cosines computed at a time.
WALKED, COSINES = 500, 2_000_000


@dataclass
class Tree:
    """Node 0 is the root; ``children`` lists the nodes below each, none for a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def grow(self, points: np.ndarray, leaf_rows: float, rng: np.random.Generator) -> int:
        """Add the tree over ``points``, unit vectors, and return its root."""
        own = len(self.children)
        self.centres.append(points.mean(0) if len(points) else np.zeros(1))
        self.children.append([])
        if len(points) > leaf_rows and (points != points[0]).any():
            centres = points[rng.choice(len(points), min(BRANCHES, len(points)), replace=False)]
            for _ in range(8):
                nearest = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
                centres = np.stack([points[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
            groups = [points[nearest == c] for c in range(len(centres)) if (nearest == c).any()]
            if len(groups) > 1:
                self.children[own] = [self.grow(g, leaf_rows, rng) for g in groups]
        return own

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf of every point: down the branch with the nearest centre."""
        node = np.zeros(len(points), np.int64)
        pending = {0: np.arange(len(points))}
        while pending:
            parent, rows = pending.popitem()
            below = self.children[parent]
            if not below or not len(rows):
                node[rows] = parent
                continue
            centres = np.stack([self.centres[c] for c in below])
            nearest = (points[rows] @ centres.T - (centres**2).sum(1) / 2).argmax(1)
            pending |= {c: rows[nearest == i] for i, c in enumerate(below)}
        return node

    def leaves(self, point: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (float(((point - self.centres[child]) ** 2).sum()), child))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def _best(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, row, cosine)`` of each query's ``k`` nearest rows and all rows that tie with the
    last of them. Cosines are summed row by row, so equal rows have equal ones."""
    a, b = _unit(queries), _unit(rows)
    rough = a @ b.T
    limit = np.partition(rough, -min(k, len(b)), 1)[:, -min(k, len(b))] - 1e-12
    query, row = np.nonzero(rough >= limit[:, None])
    return query, row, np.einsum("ij,ij->i", a[query], b[row])


def fitted(sample: pa.Array, total: int) -> Tree:
    """The tree of an index of ``total`` vectors, grown over a sample of them."""
    tree = Tree()
    points = _unit(_matrix(sample)) if len(sample) else np.zeros((0, 1))
    tree.grow(points, max(8.0, len(points) * max(LEAF_ROWS / max(total, 1), 1 / LEAF_SHARE)), np.random.default_rng(3))
    return tree


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the vectors that take part: with an id, no null or non-finite part,
    not all zero, and of the most frequent dimension."""
    v = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    fine = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = rows.filter(F.col("id").isNotNull() & F.coalesce(fine, F.lit(False)))
    common = rows.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size(v) == (common.n if common else 0)).distinct()


def nearest(vectors: DataFrame, is_query, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest other vectors found for each
    vector whose id ``is_query`` (a function of the id column) chooses; ties go to smaller ids."""
    spark = vectors.sparkSession
    name = F.concat_ws("-", F.hex(F.xxhash64("vector")), F.hex(F.xxhash64(F.reverse("vector"))))
    rows = materialize(usable(vectors, id_column, vector_column).withColumn("name", name), "vectors")
    first = Window.partitionBy("name").orderBy("id")
    few = rows.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
    entries = few.groupBy("name").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))
    asked = rows.filter(is_query(F.col("id"))).select("name", F.col("id").alias("query_id"))
    entries = materialize(entries.join(asked.select("name").distinct().withColumn("asked", F.lit(True)), "name", "left"), "vector-entries")

    total = entries.count()
    part = F.pmod(F.xxhash64("name"), F.lit(1 << 30)) < int(min(1.0, FIT_ROWS / max(total, 1)) * (1 << 30))
    sample = entries.filter(part).select("vector").toArrow().combine_chunks().column("vector").combine_chunks()
    tree = fitted(sample, total)
    shared = spark.sparkContext.broadcast(tree)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = pa.array(shared.value.leaf_of(_unit(_matrix(batch.column("vector")))))
                yield pa.RecordBatch.from_arrays([leaf, *batch.columns], ["leaf", *batch.schema.names])

    index = materialize(entries.mapInArrow(placed, "leaf long, name string, vector array<double>, ids array<long>, asked boolean"), "vector-leaves")
    visits = _calibrated(index, tree, k)
    sizes = np.ones(len(tree.children), np.int64)
    for row in index.groupBy("leaf").count().collect():  # one row per leaf of the bounded tree
        sizes[row.leaf] = -(-row["count"] // PAGE)

    parts = -(-index.filter("asked").count() // PAGE) or 1

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, WALKED):
                few = batch.slice(start, WALKED)
                found = [(i, leaf, page) for i, point in enumerate(_unit(_matrix(few.column("vector")))) for leaf, _ in zip(shared.value.leaves(point), range(visits)) for page in range(sizes[leaf])]
                row, leaf, page = (pa.array(x, pa.int64()) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([leaf, page, *(few.column(c).take(row) for c in ("part", "name", "vector"))], ["leaf", "page", "part", "name", "vector"])

    def compared(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"name": [], "ids": [], "score": []}).astype({"name": object, "ids": object})]
        step = max(1, COSINES // max(len(rows), 1))
        vectors = np.stack(rows.vector) if len(rows) and len(queries) else None
        for start in range(0, len(queries) if len(rows) else 0, step):
            few = queries.iloc[start : start + step]
            query, row, score = _best(np.stack(few.vector), vectors, k + 1)
            found.append(pd.DataFrame({"name": few.name.to_numpy()[query], "ids": rows.ids.to_numpy()[row], "score": score}))
        return pd.concat(found[1:]) if found[1:] else found[0]

    key = ["leaf", "page", "part"]
    part = F.pmod(F.xxhash64("name", F.lit("part")), F.lit(parts)).alias("part")
    queries = index.filter("asked").select(part, "name", "vector").mapInArrow(walked, "leaf long, page long, part long, name string, vector array<double>")
    pages = index.withColumn("page", F.pmod(F.xxhash64("name", F.lit("page")), F.element_at(F.array(*[F.lit(int(n)) for n in sizes]), F.col("leaf").cast("int") + 1)) if sizes.max() > 1 else F.lit(0).cast("long"))
    pages = pages.select("leaf", "page", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "vector", "ids")
    scored = queries.groupBy(*key).cogroup(pages.groupBy(*key)).applyInPandas(compared, "name string, ids array<long>, score double")
    by_score = Window.partitionBy("name").orderBy(F.desc("score"), F.col("ids")[0])
    near = scored.withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= k + 1)
    pairs = asked.join(near.select("name", "score", F.explode("ids").alias("vec_id")), "name").filter("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "name").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _calibrated(index: DataFrame, tree: Tree, k: int) -> int:
    """The number of leaves to visit: sample queries are compared with every vector, and visits
    widen until they would have found RECALL of the true neighbours."""
    rows = index.filter("asked").orderBy(F.xxhash64("name"), "name").limit(CALIBRATION_QUERIES).select("vector").toArrow().column("vector").combine_chunks()
    if not len(rows):
        return 1
    queries = _matrix(rows)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                query, row, score = _best(queries, _matrix(batch.column("vector")), k + 1)
                yield pa.RecordBatch.from_arrays([pa.array(query), batch.column("leaf").take(pa.array(row)), pa.array(score)], ["query", "leaf", "score"])

    scored = index.select("leaf", "vector").mapInArrow(exact, "query long, leaf long, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "leaf"))
    truth = scored.withColumn("place", place).filter(F.col("place") <= k + 1).collect()
    order = [{leaf: i for i, leaf in enumerate(tree.leaves(point))} for point in _unit(queries)]
    needed = np.sort([order[r.query][r.leaf] + 1 for r in truth if r.place > 1])
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1]) if len(needed) else 1


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every embedding whose id is divisible by 50."""
    return nearest(corpus_table(spark, data_dir, "embeddings"), lambda i: i % 50 == 0)
