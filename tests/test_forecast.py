"""The boosted forecast against closed forms and a direct tree-by-tree restatement."""

import random
from datetime import date

import numpy as np
import pytest

from salescope.operators.forecast import boosted_forecast, revenue_forecast


def direct(y, rounds=100, lr=0.1, max_leaves=31, min_leaf=20):
    y = [float(v) for v in y]
    n = len(y)
    mean = sum(y) / n
    pred = [mean] * n
    at_next = mean
    for _ in range(rounds):
        r = [y[i] - pred[i] for i in range(n)]
        leaves = [(0, n)]
        while len(leaves) < max_leaves:
            best = None
            for li, (s, e) in enumerate(leaves):
                total = sum(r[s:e])
                for t in range(s + min_leaf - 1, e - min_leaf):
                    left = sum(r[s:t + 1])
                    nl, nr = t + 1 - s, e - t - 1
                    gain = left**2 / nl + (total - left) ** 2 / nr - total**2 / (e - s)
                    if gain > 1e-9 * (1 + abs(total)) and (best is None or gain > best[0] + 1e-12):
                        best = (gain, li, t)
            if best is None:
                break
            _, li, t = best
            s, e = leaves.pop(li)
            leaves += [(s, t + 1), (t + 1, e)]
        for s, e in leaves:
            v = sum(r[s:e]) / (e - s)
            for i in range(s, e):
                pred[i] += lr * v
            if e == n:
                at_next += lr * v
    return at_next


def test_short_series_is_the_mean():
    assert boosted_forecast([30, 0, 60]) == pytest.approx(30.0)
    y = list(range(39))
    assert boosted_forecast(y) == pytest.approx(np.mean(y))


def test_forty_months_closed_form():
    y = [100.0] * 20 + [200.0] * 20
    mean = 150.0
    expected = mean + (1 - 0.9**100) * (200.0 - mean)
    assert boosted_forecast(y) == pytest.approx(expected, rel=1e-12)
    assert expected == pytest.approx(199.99867, abs=1e-5)


@pytest.mark.parametrize("seed,n", [(1, 45), (2, 60), (3, 81), (4, 100)])
def test_matches_direct(seed, n):
    rnd = random.Random(seed)
    y = [rnd.uniform(0, 1000) + 5 * i for i in range(n)]
    assert boosted_forecast(y) == pytest.approx(direct(y), rel=1e-9)


def test_per_series_in_spark(spark):
    rows = []
    for key, n in [("a", 2), ("b", 3), ("c", 40), ("d", 55)]:
        for i in range(n):
            m = date(2020 + (i // 12), i % 12 + 1, 1)
            rows.append((key, m, float((i * 37) % 11 + (100 if i >= n // 2 else 0))))
    from pyspark.sql import functions as F
    monthly = spark.createDataFrame(rows, "k string, m date, revenue double").select("k", F.last_day("m").alias("month_end"), "revenue")
    got = {r.k: r for r in revenue_forecast(monthly, ["k"]).collect()}
    series = {k: [v for kk, _, v in rows if kk == k] for k in "abcd"}
    assert got["a"].forecast is None and got["a"].n_months == 2
    assert got["b"].forecast == pytest.approx(np.mean(series["b"]))
    for k in "cd":
        assert got[k].forecast == pytest.approx(direct(series[k]), rel=1e-9)
    assert str(got["b"].forecast_month) == "2020-04-30"
