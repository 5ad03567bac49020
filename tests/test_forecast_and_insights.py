"""Forecasting on a planted series and price elasticity on planted demand (both built here)."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators import forecasting, insights

START = dt.date(2020, 1, 6)


def _series(spark, days, noise=0.0, seed=1):
    rng = random.Random(seed)
    rows = []
    for d in range(days):
        y = 100 + 0.1 * d + 0.3 * max(d - 400, 0) + 10 * math.sin(2 * math.pi * d / 7) + rng.gauss(0, noise)
        rows.append((START + dt.timedelta(days=d), y))
    return spark.createDataFrame(rows, "ds date, y double")


def test_planted_weekly_cycle_and_components(spark):
    daily = _series(spark, 800)
    model = forecasting.fit_forecast(daily)
    assert model.weekly and model.yearly
    comps = forecasting.forecast_components(model, forecasting.future_calendar(daily, 30)).cache()
    assert comps.count() == 830
    week = [r.weekly for r in comps.orderBy("ds").limit(14).collect()]
    amplitude = (max(week) - min(week)) / 2
    assert amplitude == pytest.approx(10, rel=0.05)
    assert all(abs(a - b) < 1e-6 for a, b in zip(week[:7], week[7:]))
    total = comps.agg(F.max(F.abs(F.col("trend") + F.col("weekly") + F.col("yearly") - F.col("yhat")))).first()[0]
    assert total < 1e-6


def test_noisy_history_mostly_inside_bounds_and_bounds_widen(spark):
    daily = _series(spark, 800, noise=5.0)
    model = forecasting.fit_forecast(daily)
    fc = forecasting.forecast(model, forecasting.future_calendar(daily, 60), 0.95).cache()
    inside = (
        fc.join(daily, "ds")
        .agg(F.avg(((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))).cast("double")))
        .first()[0]
    )
    assert 0.9 <= inside <= 0.99
    widths = [r.w for r in fc.orderBy("ds").select((F.col("yhat_upper") - F.col("yhat_lower")).alias("w")).collect()]
    assert widths[-1] > widths[799] >= widths[0] - 1e-9
    tail = forecasting.forecast_tail(fc, 30).collect()
    assert len(tail) == 30 and tail[-1].ds == START + dt.timedelta(days=859)


@pytest.mark.parametrize("noise", [0.0, 3.0])
def test_bounds_widen_on_a_straight_trend(spark, noise):
    rng = random.Random(5)
    rows = [(START + dt.timedelta(days=d), 50 + 0.2 * d + rng.gauss(0, noise)) for d in range(400)]
    daily = spark.createDataFrame(rows, "ds date, y double")
    model = forecasting.fit_forecast(daily)
    fc = forecasting.forecast(model, forecasting.future_calendar(daily, 90), 0.95).orderBy("ds").collect()
    widths = [r.yhat_upper - r.yhat_lower for r in fc]
    assert all(b > a for a, b in zip(widths[399:], widths[400:]))
    assert widths[-1] > 1.01 * widths[0]
    if noise:
        inside = sum(r.yhat_lower <= y <= r.yhat_upper for r, (_, y) in zip(fc, rows)) / len(rows)
        assert 0.92 <= inside <= 0.98


def test_short_series(spark):
    ten = forecasting.fit_forecast(_series(spark, 10))
    assert not ten.weekly and not ten.yearly
    with pytest.raises(ValueError):
        forecasting.fit_forecast(_series(spark, 1))


def test_planted_elasticity(spark):
    rows = []
    for desc, e in (("ELASTIC", -2.0), ("INELASTIC", -0.5)):
        for price in (1.0, 2.0, 4.0, 8.0):
            rows.append((desc, price, 10000 * price ** e))
    rows.append(("ONE PRICE", 3.0, 7.0))
    points = spark.createDataFrame(rows, "description string, unit_price double, quantity double")
    got = {r.description: (r.n_prices, r.slope, r.sensitivity) for r in insights.price_elasticity(points).collect()}
    assert got["ELASTIC"][2] == "elastic" and got["ELASTIC"][1] == pytest.approx(-2.0)
    assert got["INELASTIC"][2] == "inelastic" and got["INELASTIC"][1] == pytest.approx(-0.5)
    assert got["ONE PRICE"] == (1, None, "undetermined")


def test_one_trend_break_needs_few_changes(spark):
    import datetime as dt
    import random

    from tillroll.operators import forecasting

    noise = random.Random(5)
    days = [(dt.date(2023, 1, 1) + dt.timedelta(days=i), 100 + 0.2 * i + 1.5 * max(i - 200, 0) + noise.gauss(0, 15)) for i in range(500)]
    model = forecasting.fit_forecast(spark.createDataFrame(days, "ds date, y double"))
    sizes = sorted(map(abs, model.deltas), reverse=True)
    assert sum(s > 0.01 * sizes[0] for s in sizes) <= 8
    assert sum(sizes[:3]) > 0.8 * sum(sizes)
    before = model.slope + sum(d for at, d in zip(model.changepoints, model.deltas) if at < 0.3)
    after = model.slope + sum(model.deltas)
    per_day = model.y_scale / model.span_days
    assert abs(before * per_day - 0.2) < 0.15 and abs(after * per_day - 1.7) < 0.15
