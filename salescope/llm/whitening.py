"""Whitening of embeddings: components along which all vectors vary alike and independently.

Entries are read on a grid of 1/64, so the scatter of all distinct vectors is a sum of whole numbers:
it is exact, however the rows are dealt to tasks. Its pivoted Cholesky factor has one column per
direction in which the vectors vary at all. One-sided Jacobi rotations make those columns orthogonal;
their squared norms are then the eigenvalues, and the columns over their norms the components."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.tables import corpus_table
from salescope.sources.storage import materialize

COMPONENTS = 16
STEPS = 64
SHIFT = 1_000_000
#: Rows that are summed at once.
BLOCK = 4096
#: Vectors with an entry this many grid steps or more from 0 take no part: a block of them could
#: overflow 64-bit sums.
REACH = 2**50
EXACT = pa.decimal128(38, 0)


def grid_points(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` with the whole-numbered grid point of ``column`` in ``point``, 64-bit integers in a
    row. Vectors that are null, empty, out of reach or hold a null or non-finite entry are left out,
    and so are those whose length is not the most frequent one (the greatest, if several are)."""
    entries = F.col(column).cast("array<double>")
    fine = F.forall(entries, lambda c: F.coalesce(F.abs(c) < REACH / STEPS, F.lit(False)) & ~F.isnan(c))
    kept = vectors.filter(fine & (F.size(entries) > 0))
    usual = kept.groupBy(F.size(column).alias("length")).count().agg(F.max(F.struct("count", "length"))["length"]).scalar()
    steps = F.transform(entries, lambda c: F.floor(c * STEPS) + SHIFT)
    return kept.filter(F.size(column) == usual).withColumn("point", steps)


def _points(column: pa.Array) -> np.ndarray:
    """The grid points of a column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = 0, 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = _points(batch.column("point").slice(start, BLOCK))
            total, n = total + part.sum(0).astype(object), n + len(part)
    if n:
        values = pa.array([Decimal(int(x)) for x in total], EXACT)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values, pa.array([n] * len(total))], ["i", "total", "n"])


def mean_point(points: DataFrame) -> tuple[int, list[int]]:
    """The number of rows and the exact sum of each dimension."""
    sums = points.select("point").mapInArrow(_sums, "i int, total decimal(38,0), n long").groupBy("i").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    rows = sums.orderBy("i").collect()
    return (rows[0].n if rows else 0), [int(r.total) for r in rows]


def _products(a: np.ndarray) -> np.ndarray:
    """The exact product of ``a`` transposed with ``a``, as Python integers where doubles could round."""
    safe = float(np.abs(a).max(initial=0)) ** 2 * len(a) < 2**53
    exact = a.astype(float) if safe else a.astype(object)
    return (exact.T @ exact).astype(object)


def scatter(points: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance of all rows, with divisor ``n``: centred on the whole numbers next to the means,
    multiplied and summed exactly, then moved by what is left to the means themselves."""
    near = np.array([round(Fraction(s, n)) for s in sums], np.int64)

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = _products(_points(batch.column("point").slice(start, BLOCK)) - near)
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape, np.int32).reshape(2, -1)
            values = pa.array([Decimal(int(x)) for x in total.ravel()], EXACT)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), values], ["i", "j", "total"])

    found = points.select("point").mapInArrow(multiplied, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    left = [s - n * int(m) for s, m in zip(sums, near)]
    covariance = np.zeros((len(sums), len(sums)))
    for r in found.toLocalIterator():
        covariance[r.i, r.j] = float(Fraction(int(r.total) * n - left[r.i] * left[r.j], n * n))
    return covariance


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """A factor ``f`` with ``f @ f.T == a`` for a positive semidefinite ``a``; its columns are as many as
    the rank of ``a``. Each step takes the largest variance that is left."""
    left = a.copy()
    columns = []
    least = np.finfo(float).eps * len(a) * np.diag(a).max(initial=0.0)
    for _ in range(len(a)):
        pivot = int(np.diag(left).argmax())
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot], left[:, pivot] = 0.0, 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(a)).T


def _disjoint_pairs(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of ``n`` columns in rounds of disjoint pairs, as in a round-robin tournament."""
    players = np.arange(n + n % 2)
    for _ in range(len(players) - 1):
        a, b = players[: len(players) // 2], players[: len(players) // 2 - 1 : -1]
        real = (a < n) & (b < n)
        yield a[real], b[real]
        players[1:] = np.roll(players[1:], 1)


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns, without those of eigenvalue 0."""
    f = pivoted_cholesky(covariance)
    turned = f.shape[1] > 1
    while turned:
        turned = False
        for i, j in _disjoint_pairs(f.shape[1]):
            a, b = f[:, i], f[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            skewed = np.abs(ab) > 4 * np.finfo(float).eps * np.sqrt(aa * bb)
            if skewed.any():
                turned = True
                slope = (bb - aa) / (2 * np.where(skewed, ab, 1.0))
                tangent = np.where(skewed, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
                cosine = 1 / np.hypot(1.0, tangent)
                f[:, i], f[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
    norms = np.sqrt((f * f).sum(0))
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, f[:, order] / norms[order]


def _projected(points: np.ndarray, n: int, sums: list[int], axes: np.ndarray) -> np.ndarray:
    near = np.array([round(Fraction(s, n)) for s in sums], np.int64)
    left = np.array([float(Fraction(s, n) - int(m)) for s, m in zip(sums, near)])
    return ((points - near) - left) @ axes


def _deviations(points: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum of ``(n * x - S) ** 2`` over the dimensions; None where it has more than 64 bits."""
    total = np.array(sums, object)
    reach = max((max(abs(n * int(x) - s) for x in (low, high)) for low, high, s in zip(points.min(0), points.max(0), sums)), default=0) if len(points) else 0
    if reach**2 * len(sums) < 2**63 and max(map(abs, sums)) < 2**62:
        return ((n * points - total.astype(np.int64)) ** 2).sum(1).tolist()
    exact = ((n * points.astype(object) - total) ** 2).sum(1)
    return [int(x) if x < 2**63 else None for x in exact]


def _identity_error(points: DataFrame, n: int, sums: list[int], axes: np.ndarray) -> float:
    """How far the covariance of the whitened rows is from the identity: the largest absolute entry of
    the difference."""

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1] + 1, axes.shape[1] + 1))
        for batch in batches:
            z = _projected(_points(batch.column("point")), n, sums, axes) if batch.num_rows else np.zeros((0, axes.shape[1]))
            z = np.hstack([z, np.ones((len(z), 1))])
            total += z.T @ z
        i, j = np.indices(total.shape, np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])

    found = np.zeros((axes.shape[1] + 1, axes.shape[1] + 1))
    for r in points.select("point").mapInArrow(multiplied, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        found[r.i, r.j] = r.total / n
    return float(np.abs(found[:-1, :-1] - np.outer(found[:-1, -1], found[:-1, -1]) - np.eye(axes.shape[1])).max())


def whiten(vectors: DataFrame, column: str, components: int = COMPONENTS) -> DataFrame:
    """``vectors`` in struct ``row`` with ``values``, one per component: ``component`` from 1 by falling
    variance, ``whitened`` and the share of the variance it has ``explained``; beside them ``n``,
    ``deviation`` (exact squared distance from the mean, times ``n`` squared; null beyond 64 bits) and
    ``identity_error``.

    The components are fitted to each distinct grid point once. Vectors that :func:`grid_points` leaves
    out have no row. There are as many components as directions in which the vectors vary: none, and
    so no rows, if the table is empty or all vectors are equal."""
    spark = vectors.sparkSession
    rows = grid_points(vectors.select(F.struct("*").alias("row"), F.col(column).alias("vector")), "vector")
    points = materialize(rows.select("point").distinct(), "grid-points")
    n, sums = mean_point(points)
    kinds = "values array<struct<component int, whitened double, explained double>>, n long, deviation long, identity_error double"
    schema = spark.createDataFrame([], kinds).schema
    found = rows.select("row", "point")
    if n > 1:
        covariance = scatter(points, n, sums)
        variances, axes = principal_components(covariance)
        explained = variances[:components] / np.trace(covariance)
        axes = axes[:, :components] / np.sqrt(variances[:components])
        error = _identity_error(points, n, sums, axes)
    else:
        explained, axes, error = np.zeros(0), np.zeros((len(sums), 0)), 0.0
    if not len(explained):
        return found.filter("false").select("row", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(explained)
        for batch in batches:
            points = _points(batch.column("point")) if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            fields = [np.tile(np.arange(1, width + 1, dtype=np.int32), len(points)), _projected(points, n, sums, axes).ravel(), np.tile(explained, len(points))]
            values = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["component", "whitened", "explained"])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1, dtype=np.int32) * width), values)
            same = [pa.array([x] * len(points), t) for x, t in ((n, pa.int64()), (error, pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), lists, same[0], pa.array(_deviations(points, n, sums), pa.int64()), same[1]], ["row", *schema.names])

    out = found.select("row").schema
    for f in schema:
        out = out.add(f)
    return found.mapInArrow(project, out)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along the 16 components of greatest variance: one row per vector and component."""
    found = whiten(corpus_table(spark, data_dir, "embeddings"), "embedding")
    each = found.select(F.col("row.vec_id").alias("vec_id"), "n", "deviation", "identity_error", F.explode("values").alias("value"))
    return each.select("vec_id", "value.component", "n", "deviation", "value.whitened", "value.explained", "identity_error")
