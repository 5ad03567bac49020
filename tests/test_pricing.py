"""Price advice on sales made up for these tests, with known responses to prices."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tillroll.operators.pricing import price_recommendations, t_quantile
from tillroll.schema import CLEAN_LINES_SCHEMA


def _sales(spark, elasticities, noise, seed=3):
    """Lines of 25 customers; those who buy much also pay less."""
    rng, rows = random.Random(seed), []
    for i, (product, e) in enumerate(elasticities.items()):
        for customer in range(25):
            for _ in range(4):
                price = Decimal(str(round(rng.uniform(5, 20) / (1 + customer / 8), 2)))
                units = 5000 * (1 + i % 5) * (1 + customer) ** 2 * float(price) ** e * rng.lognormvariate(0, noise)
                rows.append(_line(product, customer, units, price))
    return rows


def _line(product, customer, units, price, code="10001"):
    units = Decimal(str(round(units, 3)))
    return ("1", code, product, units, dt.datetime(2024, 1, 1), Decimal(price), str(customer), "France", units * Decimal(price))


def test_elasticity_is_free_of_customers_habits(spark):
    want = {"STIFF": -0.3, "EVEN": -1.0, "SOFT": -2.5}
    rows = _sales(spark, want, noise=0)
    rows += [_line("ONE PRICE", c, 5 + c, "2.5") for c in (1, 1, 1, 2, 2)] + [_line("ONCE EACH", c, 5, 2 + c) for c in range(40)]
    rows += [_line("POSTAGE", 1, 1, "3", "SHIP"), _line("LOST", 1, 1, "3", "nan"), _line("BACK", 1, -1, "3")]
    got = {r.description: r for r in price_recommendations(spark.createDataFrame(rows, CLEAN_LINES_SCHEMA)).collect()}
    assert set(got) == {*want, "ONE PRICE", "ONCE EACH"}
    for product, e in want.items():
        assert got[product].elasticity == pytest.approx(e, abs=0.01)
    assert (got["STIFF"].advice, got["SOFT"].advice) == ("raise", "lower")
    assert got["STIFF"].revenue_effect == pytest.approx(1.1**0.7 - 1, abs=1e-3)
    assert got["SOFT"].revenue_effect == pytest.approx(0.9**-1.5 - 1, abs=1e-3)
    for product in ("ONE PRICE", "ONCE EACH"):
        row = got[product]
        assert (row.elasticity, row.elasticity_lower, row.elasticity_upper, row.advice, row.revenue_effect) == (None, None, None, "keep", 0.0)


def test_intervals_hold_the_true_elasticity(spark):
    want = {f"P{i}": -0.02 * i for i in range(150)}
    rows = _sales(spark, want, noise=0.8)
    got = price_recommendations(spark.createDataFrame(rows, CLEAN_LINES_SCHEMA)).collect()
    held = sum(r.elasticity_lower <= want[r.description] <= r.elasticity_upper for r in got)
    assert 0.88 * len(want) <= held < len(want)


def test_products_with_millions_of_lines_have_intervals(spark):
    sold = spark.createDataFrame([(10,), (5_000_000,)], "df long")
    few, many = (r[0] for r in sold.select(t_quantile(sold.df)).collect())
    assert (few, many) == (pytest.approx(2.228, abs=1e-3), pytest.approx(1.96, abs=1e-4))
