"""Next-period forecast of monthly series by least-squares gradient boosting on the
period index, fitted for many series in parallel.

The model: start from the mean; ``rounds`` times, fit a regression tree to the residuals
and add ``learning_rate`` times its prediction. A tree splits a run of consecutive indices
into ``<= t`` and ``> t``; each leaf holds at least ``min_leaf`` points; the tree grows
best-first (the split with the largest drop in squared error first, the smallest ``t``
on ties) up to ``max_leaves`` leaves; a split must lower the squared error; a leaf
predicts its mean residual. The forecast is the prediction at index n, which falls in the
leaf of the last point. With fewer than ``2 * min_leaf`` points no split is possible and
the forecast is the mean, so such series are handled in SQL; only longer series are
fitted with NumPy in Python workers, all series of one length together.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The per-series fit runs in Python workers; ship this module's functions with the task so
# that executors need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDS = 100
LEARNING_RATE = 0.1
MAX_LEAVES = 31
MIN_LEAF = 20
MIN_MONTHS = 3


def _best_split(prefix: np.ndarray, start: int, end: int, min_leaf: int) -> tuple[float, int]:
    """Best split of residuals[start:end] given prefix sums; returns (gain, t) where the
    left part is start..t inclusive, or (0.0, -1) when no split lowers the error."""
    n = end - start
    if n < 2 * min_leaf:
        return 0.0, -1
    total = prefix[end] - prefix[start]
    left_n = np.arange(min_leaf, n - min_leaf + 1)
    left_sum = prefix[start + left_n] - prefix[start]
    right_sum = total - left_sum
    gain = left_sum**2 / left_n + right_sum**2 / (n - left_n) - total**2 / n
    k = int(np.argmax(gain))
    if not gain[k] > 0.0:
        return 0.0, -1
    return float(gain[k]), start + int(left_n[k]) - 1


def _fit_tree(residual: np.ndarray, max_leaves: int, min_leaf: int) -> list[tuple[int, int]]:
    """Leaves of one best-first tree as (start, end) index ranges, in index order."""
    prefix = np.concatenate([[0.0], np.cumsum(residual)])
    leaves: list[tuple[int, int]] = []
    heap: list[tuple[float, int, int, int]] = []

    def push(start: int, end: int) -> None:
        gain, t = _best_split(prefix, start, end, min_leaf)
        if t >= 0:
            heapq.heappush(heap, (-gain, start, end, t))
        else:
            leaves.append((start, end))

    push(0, len(residual))
    while heap and len(leaves) + len(heap) < max_leaves:
        _, start, end, t = heapq.heappop(heap)
        push(start, t + 1)
        push(t + 1, end)
    leaves.extend((s, e) for _, s, e, _ in heap)
    return sorted(leaves)


def boosted_forecast(
    y: Sequence[float], rounds: int = ROUNDS, learning_rate: float = LEARNING_RATE,
    max_leaves: int = MAX_LEAVES, min_leaf: int = MIN_LEAF,
) -> float:
    """Prediction at index len(y) of the boosted model fitted to y at indices 0..n-1.

    A round whose tree has a single leaf shifts every prediction by the same amount, and a
    uniform shift of the residuals leaves every split gain unchanged, so all later rounds
    are single leaves too; their sum is added in closed form instead of looping.
    """
    y = np.asarray(y, dtype="float64")
    pred = np.full(len(y), y.mean())
    at_next = float(y.mean())
    for done in range(rounds):
        residual = y - pred
        leaves = _fit_tree(residual, max_leaves, min_leaf)
        if len(leaves) == 1:
            m = float(residual.mean())
            remaining = rounds - done
            return at_next + m * (1.0 - (1.0 - learning_rate) ** remaining)
        for start, end in leaves:
            value = residual[start:end].mean()
            pred[start:end] += learning_rate * value
            if end == len(y):
                at_next += learning_rate * value
    return at_next


def boosted_forecasts(
    y: np.ndarray, rounds: int = ROUNDS, learning_rate: float = LEARNING_RATE,
    max_leaves: int = MAX_LEAVES, min_leaf: int = MIN_LEAF,
) -> np.ndarray:
    """:func:`boosted_forecast` for many series of one length at once (rows of ``y``).

    With one ordered feature a tree's leaves are runs of consecutive indices. While the
    leaf cap cannot bind (fewer than ``max_leaves * min_leaf`` points) the grown tree does
    not depend on the order of splits: every run is split at its best point until no split
    lowers the error. So each round splits all runs of all series together, level by
    level, with the same prefix-sum arithmetic as the single-series fit.
    """
    y = np.asarray(y, dtype="float64")
    s, n = y.shape
    if s == 0:
        return np.zeros(0)
    if n >= max_leaves * min_leaf:
        return np.array([boosted_forecast(row, rounds, learning_rate, max_leaves, min_leaf) for row in y])
    rows = np.arange(s)[:, None]
    idx = np.arange(n)[None, :]
    mean = y.mean(axis=1)
    pred = np.repeat(mean[:, None], n, axis=1)
    at_next = mean.copy()
    for _ in range(rounds):
        residual = y - pred
        prefix = np.concatenate([np.zeros((s, 1)), np.cumsum(residual, axis=1)], axis=1)
        start = np.zeros((s, n), dtype=np.int64)
        end = np.full((s, n), n - 1, dtype=np.int64)
        while True:
            left_n = idx - start + 1
            right_n = end - idx
            ok = (left_n >= min_leaf) & (right_n >= min_leaf)
            if not ok.any():
                break
            base = prefix[rows, start]
            total = prefix[rows, end + 1] - base
            left = prefix[:, 1:] - base
            right = total - left
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = left**2 / left_n + right**2 / right_n - total**2 / (end - start + 1)
            gain = np.where(ok, gain, -np.inf).ravel()
            key = (rows * n + start).ravel()
            run_starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            run_len = np.diff(np.append(run_starts, key.size))
            best = np.maximum.reduceat(gain, run_starts)
            flat = np.arange(key.size)
            first = np.minimum.reduceat(np.where(gain == np.repeat(best, run_len), flat, key.size), run_starts)
            split = best > 0.0
            if not split.any():
                break
            cut = np.repeat(np.where(split, first - (first // n) * n, -1), run_len).reshape(s, n)
            active = cut >= 0
            end = np.where(active & (idx <= cut), cut, end)
            start = np.where(active & (idx > cut), cut + 1, start)
        value = (prefix[rows, end + 1] - prefix[rows, start]) / (end - start + 1)
        pred += learning_rate * value
        at_next += learning_rate * value[:, -1]
    return at_next


def _fitted(min_leaf: int) -> Callable[[Column], Column]:
    """The boosted forecast of a column of arrays, each the revenue of one series in month order. All series
    of one length in an Arrow batch are fitted together; null arrays, those of short series, cost
    nothing."""

    def fit(series: pd.Series) -> pd.Series:
        lengths = series.map(len, na_action="ignore")
        forecasts = pd.Series(np.nan, series.index)
        for n in lengths.dropna().unique():
            of_length = series[lengths == n]
            forecasts[of_length.index] = boosted_forecasts(np.stack(of_length.to_list()), min_leaf=min_leaf)
        return forecasts

    return F.pandas_udf(fit, "double")


def next_value(revenue: Column, min_months: int = MIN_MONTHS, min_leaf: int = MIN_LEAF) -> Column:
    """The forecast for the month after an array of monthly revenue: null under ``min_months`` months, the
    mean while no split is possible, else that of the boosted model."""
    n = F.size(revenue)
    mean = F.aggregate(revenue, F.lit(0.0), lambda total, x: total + x) / n
    boosted = _fitted(min_leaf)(F.when(n >= 2 * min_leaf, revenue))
    return F.when(n >= 2 * min_leaf, boosted).when(n >= min_months, mean)


def packed_series(monthly: DataFrame, keys: Sequence[str] = (), spread: int | None = None) -> DataFrame:
    """One row per series of gap-filled monthly revenue (``month_end``, ``revenue``): its keys and its
    ``months`` and ``revenue`` as arrays in month order, which are as long as the series has months.

    Fitting is CPU-bound on small data, and adaptive execution would merge small partitions into a few
    tasks; so the rows are dealt over ``spread`` partitions (default: the cluster's parallelism)."""
    keys = list(keys)
    spark = monthly.sparkSession
    spread = spread or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    points = monthly.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("month_end", "revenue"))).alias("points"))
    points = points.where(F.size("points") > 0)
    packed = points.select(*keys, F.col("points.month_end").alias("months"), F.col("points.revenue").alias("revenue"))
    return packed.repartition(spread, *keys) if keys else packed


def revenue_forecast(monthly: DataFrame, keys: Sequence[str] = (), min_months: int = MIN_MONTHS, min_leaf: int = MIN_LEAF,
                     spread: int | None = None) -> DataFrame:
    """Per series (``keys``; none for one overall series) of gap-filled monthly revenue
    (``month_end``, ``revenue``): n_months, forecast_month (the month after the last)
    and the forecast, null under ``min_months`` months. No row without months.

    Each series is one row (see :func:`packed_series`) and its forecast is computed in place."""
    return packed_series(monthly, keys, spread).select(
        *keys, F.size("months").cast("long").alias("n_months"),
        F.last_day(F.add_months(F.element_at("months", -1), 1)).alias("forecast_month"),
        next_value(F.col("revenue"), min_months, min_leaf).alias("forecast"),
    )


def forecast_backtest(monthly: DataFrame, keys: Sequence[str] = (), min_months: int = MIN_MONTHS, min_leaf: int = MIN_LEAF,
                      spread: int | None = None) -> DataFrame:
    """What :func:`revenue_forecast` would have said for each past month from the months before it alone:
    month_end, n_months (the earlier ones), the forecast, the month's own revenue and the error,
    forecast minus revenue. Months with under ``min_months`` earlier ones have no row.

    Every month of every series is a row of its own with the revenue before it, and these rows are dealt
    over the cluster, so a single long series is also fitted in parallel."""
    keys = list(keys)
    series = packed_series(monthly, keys, spread)
    spark = monthly.sparkSession
    spread = spread or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = series.where(F.size("months") > min_months).withColumn(
        "n", F.explode(F.sequence(F.lit(min_months), F.size("months") - 1)))
    past = cuts.select(
        *keys, F.expr("months[n]").alias("month_end"), F.col("n").cast("long").alias("n_months"),
        F.expr("slice(revenue, 1, n)").alias("earlier"), F.expr("revenue[n]").alias("revenue"))
    forecast = past.repartition(spread, *keys, "month_end").withColumn("forecast", next_value(F.col("earlier"), min_months, min_leaf))
    return forecast.select(*keys, "month_end", "n_months", "forecast", "revenue", (F.col("forecast") - F.col("revenue")).alias("error"))
