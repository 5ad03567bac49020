"""Daily sales forecasting with an additive trend + seasonality model.

The model is the additive form published by Taylor and Letham ("Forecasting
at Scale", 2018):

    y(t) = trend(t) + weekly(t) + yearly(t) + noise

* trend: piecewise linear, with potential changepoints spread evenly over
  the first 80% of the history (25 by default); slope changes are shrunk
  towards zero so that few of them are used.
* weekly: Fourier series of order 3 with period 7 days, when the history
  spans at least two weeks.
* yearly: Fourier series of order 10 with period 365.25 days, when the
  history spans at least two years.

It is fitted as the maximum a-posteriori estimate under Laplace priors, which
is a lasso regression and leaves most slope changes at zero: MLlib
``LinearRegression`` with the normal solver. Time is scaled to [0, 1] over the history and y by its largest
absolute value. The prior scale of the slope changes (0.05) is much tighter
than that of the seasonal terms (10); a single penalty expresses both
by shrinking the changepoint columns by the ratio of the two scales. The
penalty itself follows from the residual variance of a first, lightly
penalised fit.

Intervals are yhat +- z * sqrt(sigma^2 + trend variance). Within the history the
trend variance is 0. At h (scaled) past its end, two terms add up, so the interval
always widens with the horizon:

* the trend goes on changing slope at the historical rate: (2/3) * S * b^2 * h^3 for S
  changepoints per unit of time and a mean absolute change b. A history without any
  change still leaves b at a tenth of the prior scale.
* the last slope is itself an estimate, from the days after the last potential
  changepoint: sigma^2 * 12 / (n * L^2) * (h^2 + h * L), for n days over a scaled
  length L. This is how far a line fitted to those days can be off.

Only the model parameters (about 50 numbers) reach the driver; the series
itself is one row per day and stays in Spark.
"""

from __future__ import annotations

import datetime as dt
import math
import statistics
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01"
WEEKLY_PERIOD, WEEKLY_ORDER = 7.0, 3
YEARLY_PERIOD, YEARLY_ORDER = 365.25, 10
CHANGEPOINT_PRIOR, SEASONAL_PRIOR = 0.05, 10.0
CONCURRENT_FITS = 8


@dataclass
class ForecastModel:
    """A fitted trend + seasonality model (all coefficients on the scaled y)."""

    first_day: object
    last_day: object
    span_days: int
    y_scale: float
    changepoints: list  # scaled times of the potential changepoints
    weekly: bool
    yearly: bool
    intercept: float
    slope: float
    deltas: list  # slope change at each changepoint
    seasonal: dict = field(default_factory=dict)  # feature name -> coefficient
    sigma: float = 0.0  # residual sd, scaled y

    @property
    def mean_abs_delta(self) -> float:
        used = sum(abs(d) for d in self.deltas) / len(self.deltas) if self.deltas else 0.0
        return max(used, CHANGEPOINT_PRIOR / 10)

    def trend_variance(self, h: F.Column) -> F.Column:
        """Variance of the trend at scaled time ``h`` past the end of history; 0 within it."""
        changes = 2.0 / 3.0 * max(len(self.deltas), 1) * self.mean_abs_delta**2
        length = 1.0 - max(self.changepoints, default=0.0)
        slope = 12.0 * self.sigma**2 / (length * self.span_days * length**2)
        return F.lit(changes) * h * h * h + F.lit(slope) * (h * h + h * F.lit(length))


def _fourier_terms(prefix: str, period: float, order: int):
    day = F.datediff(F.col("ds"), F.lit(EPOCH).cast("date")).cast("double")
    terms = {}
    for n in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * n / period) * day
        terms[f"{prefix}_sin{n}"] = F.sin(angle)
        terms[f"{prefix}_cos{n}"] = F.cos(angle)
    return terms


def _design(series: DataFrame, model: ForecastModel, hinge_scale: float) -> DataFrame:
    """Add the scaled time, changepoint hinges and Fourier columns to (ds, ...)."""
    t = F.datediff(F.col("ds"), F.lit(model.first_day)).cast("double") / F.lit(float(model.span_days))
    cols = {"t": t}
    for j, cp in enumerate(model.changepoints):
        cols[f"cp{j}"] = F.greatest(t - F.lit(cp), F.lit(0.0)) * F.lit(hinge_scale)
    if model.weekly:
        cols.update(_fourier_terms("weekly", WEEKLY_PERIOD, WEEKLY_ORDER))
    if model.yearly:
        cols.update(_fourier_terms("yearly", YEARLY_PERIOD, YEARLY_ORDER))
    return series.select("*", *[c.alias(n) for n, c in cols.items()])


def _changepoint_days(n_days: int, n_changepoints: int, changepoint_range: float):
    """Day offsets of the potential changepoints: evenly spaced over the first part of history."""
    hist = int(math.floor(n_days * changepoint_range))
    count = min(n_changepoints, max(hist - 1, 0))
    if count <= 0:
        return []
    step = (hist - 1) / count
    return [int(round(step * (i + 1))) for i in range(count)]


def fit_forecast(
    daily: DataFrame,
    n_changepoints: int = 25,
    changepoint_range: float = 0.8,
    changepoint_prior: float = CHANGEPOINT_PRIOR,
    seasonal_prior: float = SEASONAL_PRIOR,
) -> ForecastModel:
    """Fit the additive model to a dense daily series (ds DATE, y)."""
    stats = daily.agg(
        F.min("ds").alias("first"),
        F.max("ds").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.abs(F.col("y").cast("double"))).alias("ymax"),
    ).first()
    if stats["n"] is None or stats["n"] < 2 or stats["first"] == stats["last"]:
        raise ValueError("forecasting needs a daily series with at least two dates")
    span = (stats["last"] - stats["first"]).days
    y_scale = float(stats["ymax"]) or 1.0
    cp_days = _changepoint_days(span + 1, n_changepoints, changepoint_range)
    model = ForecastModel(
        first_day=stats["first"],
        last_day=stats["last"],
        span_days=span,
        y_scale=y_scale,
        changepoints=[d / span for d in cp_days],
        weekly=span >= 14,
        yearly=span >= 730,
        intercept=0.0,
        slope=0.0,
        deltas=[],
    )
    hinge_scale = changepoint_prior / seasonal_prior
    design = _design(
        daily.select("ds", (F.col("y").cast("double") / F.lit(y_scale)).alias("label")),
        model,
        hinge_scale,
    )
    names = [c for c in design.columns if c not in ("ds", "label")]
    data = VectorAssembler(inputCols=names, outputCol="features").transform(design).select(
        "features", "label"
    ).coalesce(1).cache()
    n = data.count()

    def fit(reg, l1):
        return LinearRegression(
            solver="normal", regParam=reg, elasticNetParam=l1, standardization=False, maxIter=2000, tol=1e-10
        ).fit(data)

    first = fit(1e-9, 0.0)
    noise_var = max(first.summary.meanSquaredError, 1e-12)
    final = fit(noise_var / (n * seasonal_prior), 1.0)
    coef = dict(zip(names, final.coefficients.toArray().tolist()))
    model.intercept = float(final.intercept)
    model.slope = float(coef["t"])
    model.deltas = [float(coef[f"cp{j}"]) * hinge_scale for j in range(len(model.changepoints))]
    model.seasonal = {k: float(v) for k, v in coef.items() if k.startswith(("weekly", "yearly"))}
    model.sigma = math.sqrt(max(final.summary.meanSquaredError, 0.0))
    data.unpersist()
    return model


def future_calendar(daily: DataFrame, horizon: int = 30) -> DataFrame:
    """Every date from the first history date to the last plus ``horizon`` days."""
    if not 7 <= horizon <= 365:
        raise ValueError("horizon must be between 7 and 365 days")
    bounds = daily.agg(F.min("ds").alias("first"), F.max("ds").alias("last"))
    return bounds.select(
        F.explode(
            F.sequence("first", F.date_add("last", horizon), F.expr("INTERVAL 1 DAY"))
        ).alias("ds")
    )


def _components(calendar: DataFrame, model: ForecastModel) -> DataFrame:
    """ds, trend, weekly, yearly, yhat (original units) and the scaled horizon past history."""
    design = _design(calendar.select("ds"), model, 1.0)
    trend = F.lit(model.intercept) + F.lit(model.slope) * F.col("t")
    for j, delta in enumerate(model.deltas):
        trend = trend + F.lit(delta) * F.col(f"cp{j}")
    weekly = F.lit(0.0)
    yearly = F.lit(0.0)
    for name, c in model.seasonal.items():
        if name.startswith("weekly"):
            weekly = weekly + F.lit(c) * F.col(name)
        else:
            yearly = yearly + F.lit(c) * F.col(name)
    scale = F.lit(model.y_scale)
    return design.select(
        "ds",
        (trend * scale).alias("trend"),
        (weekly * scale).alias("weekly"),
        (yearly * scale).alias("yearly"),
        F.greatest(F.col("t") - F.lit(1.0), F.lit(0.0)).alias("h"),
    ).withColumn("yhat", F.col("trend") + F.col("weekly") + F.col("yearly"))


def forecast_components(model: ForecastModel, calendar: DataFrame) -> DataFrame:
    """Per date: trend, weekly and yearly parts (0 when disabled) and their sum yhat."""
    return _components(calendar, model).select("ds", "trend", "weekly", "yearly", "yhat")


def forecast(model: ForecastModel, calendar: DataFrame, interval_width: float = 0.95) -> DataFrame:
    """yhat with lower and upper bounds for each calendar date; not clipped at 0."""
    z = statistics.NormalDist().inv_cdf(0.5 + interval_width / 2.0)
    half = F.lit(z * model.y_scale) * F.sqrt(F.lit(model.sigma**2) + model.trend_variance(F.col("h")))
    return _components(calendar, model).select(
        "ds",
        "yhat",
        (F.col("yhat") - half).alias("yhat_lower"),
        (F.col("yhat") + half).alias("yhat_upper"),
    )


def forecast_tail(fc: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` latest forecast rows, ascending by date."""
    return fc.orderBy(F.col("ds").desc()).limit(n).orderBy("ds")


def backtest_cutoffs(first, last, horizon: int) -> list:
    """Dates ``horizon`` days apart, back from the last day, that have three horizons of history."""
    n_days = (last - first).days + 1
    return [last - dt.timedelta(days=horizon * k) for k in range(1, n_days // horizon - 2)]


def backtest(daily: DataFrame, horizon: int = 30, interval_width: float = 0.95) -> DataFrame:
    """What the forecast would have said of past periods: ``cutoff``, ``ds``, ``y``, ``yhat`` and its bounds.

    The model is refitted at every cutoff on the days up to it alone, and predicts the
    ``horizon`` days after it. The fits are independent and run side by side. A history
    under four horizons gives no rows.
    """
    if not 7 <= horizon <= 365:
        raise ValueError("horizon must be between 7 and 365 days")
    first, last = daily.agg(F.min("ds"), F.max("ds")).first()

    def period(cutoff) -> DataFrame:
        model = fit_forecast(daily.where(F.col("ds") <= cutoff))
        ahead = daily.where((F.col("ds") > cutoff) & (F.col("ds") <= F.date_add(F.lit(cutoff), horizon)))
        return forecast(model, ahead, interval_width).select(F.lit(cutoff).alias("cutoff"), "*")

    cutoffs = backtest_cutoffs(first, last, horizon) if first else []
    if not cutoffs:
        return daily.sparkSession.createDataFrame([], "cutoff date, ds date, y double, yhat double, yhat_lower double, yhat_upper double")
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        periods = reduce(DataFrame.unionAll, pool.map(period, cutoffs))
    return periods.join(daily, "ds").select("cutoff", "ds", F.col("y").cast("double"), "yhat", "yhat_lower", "yhat_upper")


def backtest_accuracy(tested: DataFrame) -> DataFrame:
    """Per cutoff: mean absolute error and the share of days within the bounds."""
    inside = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))
    return tested.groupBy("cutoff").agg(
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mean_abs_error"), F.avg(inside.cast("double")).alias("share_inside")
    )


def model_parameters(model: ForecastModel, spark) -> DataFrame:
    """The fitted parameters as (term, value) rows, with changepoint dates."""
    rows = [
        ("first_day", str(model.first_day), None),
        ("last_day", str(model.last_day), None),
        ("y_scale", None, model.y_scale),
        ("intercept", None, model.intercept * model.y_scale),
        ("slope_per_history", None, model.slope * model.y_scale),
        ("sigma", None, model.sigma * model.y_scale),
        ("weekly_enabled", str(model.weekly).lower(), None),
        ("yearly_enabled", str(model.yearly).lower(), None),
    ]
    for cp, delta in zip(model.changepoints, model.deltas):
        day = model.first_day + dt.timedelta(days=round(cp * model.span_days))
        rows.append((f"changepoint {day}", str(day), delta * model.y_scale))
    rows += [(name, None, value * model.y_scale) for name, value in model.seasonal.items()]
    return spark.createDataFrame(rows, "term string, detail string, value double")
