"""Exact order statistics and the exact-size split, against brute force."""

from __future__ import annotations

import math
import random

import pytest

from tillroll.operators.classification import train_test_split
from tillroll.operators.stats import interpolated_quantiles, order_statistics


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    # Many ties plus a wide spread, so narrowing has to handle both.
    data = [float(rng.choice([1, 2, 2, 3])) for _ in range(3000)] + [rng.gauss(0, 100) for _ in range(7000)]
    return data, spark.createDataFrame([(v,) for v in data], "v double").repartition(7)


def test_order_statistics_match_sorting(values):
    data, df = values
    ordered = sorted(data)
    ranks = [0, 1, 2500, 4999, 5000, 9998, 9999]
    got = order_statistics(df, "v", ranks, collect_limit=50, accuracy=100)
    assert got == {r: ordered[r] for r in ranks}


def test_interpolated_quantiles_match_numpy_definition(values):
    data, df = values
    ordered = sorted(data)
    n = len(ordered)
    got = interpolated_quantiles(df, "v", [0.25, 0.5, 0.75], n)
    for p, q in zip([0.25, 0.5, 0.75], got):
        pos = p * (n - 1)
        lo = int(math.floor(pos))
        hi = min(lo + 1, n - 1)
        want = ordered[lo] + (ordered[hi] - ordered[lo]) * (pos - lo)
        assert q == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_split_has_exact_size_and_is_stable(spark):
    # Ids are made up for this test.
    customers = spark.createDataFrame([(f"C{i:05d}",) for i in range(1003)], "customer_id string")
    a = {r.customer_id: r.side for r in train_test_split(customers, 0.2, 42).collect()}
    b = {r.customer_id: r.side for r in train_test_split(customers.repartition(13), 0.2, 42).collect()}
    assert a == b
    assert sum(1 for s in a.values() if s == "test") == math.ceil(0.2 * 1003)
    assert set(a) == {f"C{i:05d}" for i in range(1003)}
    c = {r.customer_id: r.side for r in train_test_split(customers, 0.2, 7).collect()}
    assert c != a
