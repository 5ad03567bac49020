"""Demand of single products over the days ahead.

Most products sell irregularly, so one product's own history says little about the shape
of its demand. All products are therefore forecast by one rule, and what the rule needs is
learned from all of them together: how far back to average, and how far off such averages
have been.

Time is cut into periods as long as the horizon, counted back from the last day. The
forecast is a product's mean over its last periods, with or without the best of them (one
bulk order or typing error can outweigh a year), times a season factor: how the shop's number
of sales lines moved over the same days a year ago. Standing at each past period in turn,
every candidate rule is tried on the period that followed, and the one with the lowest
absolute error over all products wins.

The interval is calibrated on those same past errors. A product that sells in large lots
varies more than one that sells singly, so errors are measured in units of
sqrt(forecast * lot size) before their quantiles are taken.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .cleaning import positive_sales_lines

YEAR = 364  # whole weeks, so that weekdays match
HISTORY_DAYS = 3 * YEAR
#: Periods to average over that are tried; the shortest is the last period alone.
WINDOWS = (1, 3, 6, 12)
MAX_ORIGINS = 12


@dataclass(frozen=True)
class DemandRule:
    """What is learned from all products: the averaging window, the season, and the bounds."""

    window: int
    trimmed: bool
    seasonal: bool
    error: float
    low: float = 0.0
    high: float = 0.0


def product_periods(tx: DataFrame, last_day: dt.date, horizon: int) -> DataFrame:
    """One row per product: ``units`` per period, the latest first, ``first`` sold period, ``lot`` size and ``recent``."""
    age = F.datediff(F.lit(last_day), F.to_date("invoice_date"))
    periods = -(-HISTORY_DAYS // horizon)
    units = (
        positive_sales_lines(tx).where("invoice_date is not null")
        .select("description", F.least(F.floor(age / horizon), F.lit(periods)).cast("int").alias("period"), F.col("quantity").cast("double").alias("q"))
        .groupBy("description", "period").agg(F.sum("q").alias("units"), F.sum(F.col("q") * F.col("q")).alias("squares"))
    )
    # at most `periods` + 1 rows per product; the last one holds everything older
    found = units.groupBy("description").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "units"))).alias("by_period"),
        F.max("period").alias("first"), (F.sum("squares") / F.sum("units")).alias("lot"),
    )
    each = F.transform(F.sequence(F.lit(0), F.lit(periods - 1)), lambda p: F.coalesce(F.try_element_at("by_period", p), F.lit(0.0)))
    return found.select("description", each.alias("units"), "first", "lot")


def season_factors(daily_lines: dict[int, int], origins: int, horizon: int) -> dict[tuple[int, int], float]:
    """How sales moved a year before each (origin, window): next period against the window's mean.

    ``daily_lines`` maps days before the last day to the sales lines of all products. Without
    a full year-ago period and at least one period before it, the factor is 1.
    """
    oldest = max(daily_lines, default=-1)

    def total(newest: int, days: int) -> float:
        return sum(daily_lines.get(a, 0) for a in range(newest, newest + days))

    factors = {}
    for origin in range(origins + 1):
        ahead = origin * horizon - horizon + YEAR  # age of the newest day of the next period, a year ago
        known = oldest - (ahead + horizon) + 1
        for window in WINDOWS:
            days = min(window * horizon, known)
            before = total(ahead + horizon, days) / days if days >= horizon else 0.0
            factors[origin, window] = total(ahead, horizon) / horizon / before if before > 0 else 1.0
    return factors


def _mean_of_last(origin: int, window: int, trimmed: bool) -> Column:
    """Mean units over the ``window`` periods before ``origin``, or over those since the first sale.

    A trimmed mean leaves out the best period where there are three or more.
    """
    known = F.greatest(F.least(F.lit(window), F.col("first") - origin + 1), F.lit(1))
    last = F.slice("units", F.lit(origin + 1), known)
    total = F.aggregate(last, F.lit(0.0), lambda a, b: a + b)
    if not trimmed:
        return total / known
    return F.when(known >= 3, (total - F.array_max(last)) / (known - 1)).otherwise(total / known)


def expected_units(origin: int, window: int, trimmed: bool, seasonal: bool, factors: dict) -> Column:
    """A rule's forecast for the period after ``origin`` (0 for the one ahead)."""
    return _mean_of_last(origin, window, trimmed) * F.lit(factors[origin, window] if seasonal else 1.0)


def _spread(expected: Column) -> Column:
    """Standard deviation of sales in lots that arrive at random, at least that of one lot."""
    return F.sqrt(F.greatest(expected, F.lit(1.0)) * F.greatest("lot", F.lit(1.0)))


def learn_rule(products: DataFrame, factors: dict, origins: int, coverage: float = 0.95) -> DemandRule:
    """The rule with the lowest absolute error over all products and past origins, and its error quantiles."""
    rules = [(w, t, s) for w in WINDOWS for t in (False, True) if w >= 3 or not t for s in (False, True)]
    untested = DemandRule(WINDOWS[-1], False, False, 0.0, -2.0, 2.0)
    if origins < 1:
        return untested

    def misses(origin: int) -> Column:
        actual = F.col("units")[origin - 1]
        tried = [expected_units(origin, *rule, factors) for rule in rules]
        return F.struct((F.col("first") >= origin).alias("known"), actual.alias("actual"), "lot", F.array(*tried).alias("tried"))

    past = cut_lineage(products.select(F.explode(F.array(*map(misses, range(1, origins + 1)))).alias("m")).where("m.known").select("m.*"))
    errors = past.agg(*[F.sum(F.abs(F.col("actual") - F.col("tried")[i])) for i in range(len(rules))]).first()
    if errors[0] is None:
        return untested
    best = errors.index(min(errors))
    expected, tail = F.col("tried")[best], (1 - coverage) / 2
    bounds = past.agg(F.percentile_approx((F.col("actual") - expected) / _spread(expected), [tail, 1 - tail], 10_000)).first()[0]
    return DemandRule(*rules[best], errors[best], min(bounds[0], 0.0), max(bounds[1], 0.0))


def product_demand_forecast(tx: DataFrame, horizon: int = 30, coverage: float = 0.95) -> tuple[DataFrame, DemandRule | None]:
    """Units each product is expected to sell in the ``horizon`` days after the last invoice date, and the rule used.

    ``recent_units`` are those of the last ``horizon`` days. Lines without a date, returns
    and free items don't count. Without any dated line there is no forecast and no rule.
    """
    if not 7 <= horizon <= 365:
        raise ValueError("horizon must be between 7 and 365 days")
    last_day = tx.agg(F.to_date(F.max("invoice_date"))).first()[0]
    schema = "description string, recent_units double, expected_units double, lower_units double, upper_units double"
    if last_day is None:
        return tx.sparkSession.createDataFrame([], schema), None
    age = F.datediff(F.lit(last_day), F.to_date("invoice_date")).alias("age")
    daily = positive_sales_lines(tx).where(age < HISTORY_DAYS).groupBy(age).agg(F.count("*").alias("lines")).collect()
    daily_lines = {r.age: r.lines for r in daily}
    origins = min(MAX_ORIGINS, (max(daily_lines, default=0) + 1) // horizon - 1)
    factors = season_factors(daily_lines, max(origins, 0), horizon)
    products = cut_lineage(product_periods(tx, last_day, horizon))
    rule = learn_rule(products, factors, origins, coverage)
    expected = expected_units(0, rule.window, rule.trimmed, rule.seasonal, factors)
    forecast = products.select("description", F.col("units")[0].alias("recent_units"), expected.alias("expected_units"), "lot")
    spread = _spread(F.col("expected_units"))
    return forecast.select(
        "description", "recent_units", "expected_units",
        F.greatest(F.col("expected_units") + rule.low * spread, F.lit(0.0)).alias("lower_units"),
        (F.col("expected_units") + rule.high * spread).alias("upper_units"),
    ), rule
