"""Basket pairs, product demand, churn, backtests and segments over time, on data planted here.

All lines and customers are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets, churn, customers, demand, forecasting
from tillroll.plans import modelling, segment_history
from tillroll.schema import CLEAN_LINES_SCHEMA, RAW_LINES_SCHEMA, Z_FEATURES
from tillroll.session import work_dir

START = dt.datetime(2022, 1, 3, 10)


def _line(invoice, product, day=0, quantity=1, customer="1", price="2.5"):
    price, date = Decimal(price), None if day is None else START + dt.timedelta(days=day)
    return (str(invoice), "10001", product, Decimal(quantity), date, price, customer, "France", price * quantity)


def _lines(spark, rows):
    return spark.createDataFrame(rows, CLEAN_LINES_SCHEMA)


# ---------------------------------------------------------------- baskets

def test_pairs_match_brute_force(spark):
    rng = random.Random(1)
    bought = {i: {f"P{int(rng.expovariate(0.3))}" for _ in range(rng.randint(1, 8))} for i in range(60)}
    rows = [_line(i, p, None if i % 9 == 0 else i) for i, own in bought.items() for p in own for _ in range(1 + i % 2)]
    odd = [_line("nan", "P0"), _line("nan", "P1"), _line(1, "Unknown Description"), _line(2, "GONE", quantity=-1), _line(3, "FREE", price="0")]
    for share in (0.05, 0.1):
        got = {(r.product, r.partner): r for r in baskets.cross_sell_pairs(_lines(spark, rows + odd), share).collect()}
        single = Counter(p for own in bought.values() for p in own)
        pairs = Counter(pair for own in bought.values() for pair in itertools.permutations(own, 2))
        want = {pair: n for pair, n in pairs.items() if n >= share * 60 - 1e-9}
        assert {pair: r.pair_baskets for pair, r in got.items()} == want
        for (a, b), r in got.items():
            assert r.confidence == pytest.approx(r.pair_baskets / single[a])
            assert r.lift == pytest.approx(r.confidence / (single[b] / 60))


def test_no_known_baskets_give_no_pairs(spark):
    assert baskets.cross_sell_pairs(_lines(spark, [_line("nan", "P0")])).collect() == []


# ---------------------------------------------------------------- demand of products

def test_steady_products_are_forecast_as_they_sell(spark):
    rows = [_line(d, "STEADY", d, 4) for d in range(730)] + [_line(d, "SLOW", d, 7) for d in range(0, 730, 7)]
    rows += [_line("r", "STEADY", 729, -50), _line("x", "NEW", 725, 3), _line("u", "UNDATED", None, 9)]
    got, rule = demand.product_demand_forecast(_lines(spark, rows))
    got = {r.description: r for r in got.collect()}
    assert set(got) == {"STEADY", "SLOW", "NEW"} and rule.window in demand.WINDOWS
    assert got["STEADY"].expected_units == pytest.approx(120, rel=0.1)
    assert (got["STEADY"].recent_units, got["NEW"].recent_units) == (120, 3)
    assert all(0 <= r.lower_units <= r.expected_units <= r.upper_units for r in got.values())


def test_irregular_products_beat_the_last_month_and_stay_within_bounds(spark):
    rng = random.Random(4)
    rate = {f"P{i}": rng.uniform(0.01, 0.2) for i in range(150)}
    sales = [(p, d, rng.choice((1, 2, 6))) for p, r in rate.items() for d in range(540) if rng.random() < r]
    past = _lines(spark, [_line(i, p, d, q) for i, (p, d, q) in enumerate(sales) if d < 510] + [_line("end", "P0", 509)])
    actual = Counter()
    for p, d, q in sales:
        actual[p] += q * (d >= 510)
    got = demand.product_demand_forecast(past)[0].collect()
    assert sum(abs(actual[r.description] - r.expected_units) for r in got) < sum(abs(actual[r.description] - r.recent_units) for r in got)
    assert sum(r.lower_units <= actual[r.description] <= r.upper_units for r in got) >= 0.85 * len(got)


def test_no_dated_lines_give_no_demand(spark):
    assert demand.product_demand_forecast(_lines(spark, [_line(1, "P0", None)]))[0].collect() == []


# ---------------------------------------------------------------- churn

def test_later_purchases_tell_the_label_but_not_the_features(spark):
    rows = [_line(1, "P", 0), _line(2, "P", 50), _line(3, "P", 120, customer="2")]
    date = (START + dt.timedelta(days=100)).date()
    one = churn.features_at(churn.customer_days(_lines(spark, rows)), [date], 90).collect()
    later = rows + [_line(4, "P", 150, 99)]
    two = churn.features_at(churn.customer_days(_lines(spark, later)), [date], 90).collect()
    assert [r.customer_id for r in one] == [r.customer_id for r in two] == ["1"]
    assert (one[0].label, two[0].label) == (1.0, 0.0)
    assert all(one[0][f] == two[0][f] for f in churn.FEATURES)


def test_customers_who_stopped_outscore_regular_ones(spark):
    rng = random.Random(2)
    rows = []
    for c in range(80):  # every other customer stops on some day
        end = rng.randint(60, 640) if c % 2 else 720
        rows += [_line(f"{c}-{d}", "P", d, customer=str(c)) for d in range(rng.randint(0, 20), end, rng.randint(15, 30))]
    tx = _lines(spark, rows + [_line("last", "P", 719, customer="0")])
    days, last = churn.customer_days(tx), (START + dt.timedelta(days=719)).date()
    run = churn.learn_churn(days, last)
    got = {int(r.customer_id): r.churn_probability for r in churn.predict_churn(customers.rfm_table(tx), days, last, run).collect()}
    assert run.scores["auc"] > 0.8 and len(got) == 80 and all(0 <= p <= 1 for p in got.values())
    assert min(sorted(got[c] for c in got if c % 2)[8:]) > max(sorted(got[c] for c in got if c % 2 == 0)[:-8])


def test_short_history_learns_nothing_but_answers(spark):
    tx = _lines(spark, [_line(1, "P", 0), _line(2, "P", None, customer="2")])
    run = churn.learn_churn(churn.customer_days(tx), START.date())
    got = churn.predict_churn(customers.rfm_table(tx), churn.customer_days(tx), START.date(), run).collect()
    assert {r.customer_id: r.churn_probability for r in got} == {"1": 0.5, "2": None}


# ---------------------------------------------------------------- backtest

def test_backtest_sees_only_the_past(spark):
    def series(change):
        rows = [(START.date() + dt.timedelta(days=d), 100.0 + d + 20 * (d % 7 == 0) + (change if d >= 60 else 0)) for d in range(75)]
        return spark.createDataFrame(rows, "ds date, y double")

    one, two = ({(r.cutoff, r.ds): r for r in forecasting.backtest(series(c), 15).collect()} for c in (0.0, 500.0))
    cutoffs = sorted({c for c, _ in one})
    assert [(c - START.date()).days for c in cutoffs] == [44, 59] and len(one) == 30
    assert all(one[k].yhat == two[k].yhat for k in one) and one[max(one)].y != two[max(one)].y
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in one.values())
    accuracy = forecasting.backtest_accuracy(forecasting.backtest(series(0.0), 15)).collect()
    assert len(accuracy) == 2 and all(0 <= r.share_inside <= 1 for r in accuracy)
    assert forecasting.backtest(series(0.0).limit(59), 15).collect() == []


# ---------------------------------------------------------------- segments over time

@pytest.fixture(scope="module")
def landed(spark):
    """Customers of three kinds: 90 known early, 30 more who came later."""
    rng, rows = random.Random(6), []
    for c in range(120):
        orders, price = ((12, 40), (4, 10), (1, 2))[c % 3]
        for i in range(orders):
            day = START + dt.timedelta(days=(300 if c >= 90 else 0) + rng.randint(0, 60) + (20 if c % 3 < 2 else 0))
            cells = (f"{c}-{i}", "1", "MUG", str(rng.randint(1, 3)), f"{day:%Y-%m-%d %H:%M:%S}", str(price), str(c), "France")
            rows.append((*cells, "day.xlsx", day + dt.timedelta(days=1)))
    folder = work_dir(spark, "segments-test")
    spark.createDataFrame(rows, RAW_LINES_SCHEMA).write.parquet(f"{folder}/invoice_lines.parquet")
    return folder


def test_later_customers_get_the_nearest_saved_segment(spark, landed):
    got = segment_history.new_customer_segments(spark, landed, model_names=["logistic_regression"]).collect()
    assert {int(r.customer_id) for r in got} == set(range(90, 120))
    cutoff = segment_history.days_before_last_load(spark, landed, 90)
    earlier = modelling.segmentation_run(spark, landed, loaded_by=cutoff)
    assert earlier.segments.count() == 90
    scale = spark.createDataFrame([tuple(earlier.scaling.values())], list(earlier.scaling))
    rfm = spark.createDataFrame([tuple(r)[:4] for r in got], "customer_id string, recency bigint, frequency bigint, monetary double")
    z = {r.customer_id: [r[f] for f in Z_FEATURES] for r in customers.rfm_scaled_features(customers.rfm_log_features(rfm), scale).collect()}
    nearest = {c: min(range(3), key=lambda k: sum((a - b) ** 2 for a, b in zip(x, earlier.centres[k]))) for c, x in z.items()}
    assert sum(r.cluster == nearest[r.customer_id] for r in got) >= 27
    assert all(r.segment and r.action for r in got)


def test_migration_names_who_is_new_and_who_stayed(spark, landed):
    status = {int(r.customer_id): r.status for r in segment_history.segment_migration(spark, landed).collect()}
    assert {c for c, s in status.items() if s == "new"} == set(range(90, 120)) and len(status) == 120
    assert set(segment_history.segment_migration(spark, landed, days=0).toPandas().status) == {"stayed"}
    assert set(segment_history.segment_migration(spark, landed, days=4000).toPandas().status) == {"new"}
