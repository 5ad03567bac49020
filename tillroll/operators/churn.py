"""Which customers will buy nothing in the days ahead.

The model learns from past dates. At each of them it sees what was known of every
customer then, and whether they bought in the period that followed. Lines are first
summed per customer and day, so a customer with very many lines costs one row a day, and
only those rows are compared with the dates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

FEATURES = ["idle", "orders", "tenure", "gap", "idle_gaps", "orders_90", "orders_180", "spend"]
MAX_DATES = 8


@dataclass
class ChurnRun:
    """A fitted churn model and how it did on the latest past date, which it hadn't seen when measured."""

    model: PipelineModel | None
    base_rate: float
    scores: dict


def customer_days(tx: DataFrame) -> DataFrame:
    """Per customer and day with purchases: ``orders`` and ``spend``. Returns and free items are no purchases."""
    bought = tx.where("invoice_date is not null and quantity > 0 and unit_price > 0")
    return bought.groupBy("customer_id", F.to_date("invoice_date").alias("day")).agg(
        F.count_distinct("invoice_no").alias("orders"), F.sum("total_sales").cast("double").alias("spend")
    )


def features_at(days: DataFrame, dates: list[dt.date], ahead: int) -> DataFrame:
    """What was known of each customer at each date, and ``churned``: no purchase in the ``ahead`` days after it.

    Only days up to a date inform its features. Customers who had not bought by then are absent.
    """
    age = F.datediff("date", "day")
    seen = days.withColumn("date", F.explode(F.array(*[F.lit(d) for d in dates]))).withColumn("age", age)
    past = F.col("age") >= 0

    def orders(within: int | None = None):
        return F.coalesce(F.sum(F.when(past if within is None else past & (F.col("age") < within), F.col("orders"))), F.lit(0))

    known = (
        seen.where(F.col("age") >= -ahead).groupBy("customer_id", "date")
        .agg(
            F.min(F.when(past, F.col("age"))).alias("idle_days"), F.max(F.when(past, F.col("age"))).alias("tenure_days"),
            orders().alias("n"), orders(90).alias("n_90"), orders(180).alias("n_180"),
            F.sum(F.when(past, F.col("spend"))).alias("spent"), (~F.bool_or(~past)).alias("churned"),
        )
        .where("idle_days is not null")
    )
    gap = F.col("tenure_days") / F.col("n") + 1
    return known.select(
        "customer_id", "date", F.col("churned").cast("double").alias("label"),
        F.log1p("idle_days").alias("idle"), F.log1p("n").alias("orders"), F.log1p("tenure_days").alias("tenure"),
        F.log(gap).alias("gap"), F.log1p(F.col("idle_days") / gap).alias("idle_gaps"),
        F.log1p("n_90").alias("orders_90"), F.log1p("n_180").alias("orders_180"), F.log1p("spent").alias("spend"),
    )


def past_dates(first: dt.date, last: dt.date, ahead: int) -> list[dt.date]:
    """Dates to learn from, the latest first, whose ``ahead`` days are over and that have as many days before them."""
    n = min(MAX_DATES, (last - first).days // ahead - 1)
    return [last - dt.timedelta(days=ahead * (i + 1)) for i in range(n)]


def _fit(examples: DataFrame) -> PipelineModel | None:
    """A logistic model of ``label``; none if all examples end alike."""
    ends = examples.agg(F.min("label").alias("lo"), F.max("label").alias("hi")).first()
    if ends.lo == ends.hi:
        return None
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(examples)


def churn_share(model: PipelineModel | None, customers: DataFrame, base_rate: float) -> DataFrame:
    """``customers`` with the estimated ``churn_probability``."""
    if model is None:
        return customers.withColumn("churn_probability", F.lit(base_rate))
    return model.transform(customers).withColumn("churn_probability", vector_to_array("probability")[1])


def learn_churn(days: DataFrame, last: dt.date, ahead: int = 90) -> ChurnRun:
    """Fit on all past dates, after measuring a fit on the earlier ones against the latest.

    Scores: ``auc``, the mean forecast and the share who did churn. With a single past date
    every fifth customer is held out instead.
    """
    first = days.agg(F.min("day")).first()[0]
    dates = past_dates(first, last, ahead) if first else []
    if not dates:
        return ChurnRun(None, 0.5, {"examples": 0})
    examples = cut_lineage(features_at(days, dates, ahead))
    held = F.col("date") == dates[0] if len(dates) > 1 else F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0
    n, share = examples.agg(F.count("*"), F.avg("label")).first()
    share = 0.5 if share is None else share
    scored = churn_share(_fit(examples.where(~held)), examples.where(held), share)
    mean, actual = scored.agg(F.avg("churn_probability"), F.avg("label")).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(scored) if actual else None
    return ChurnRun(_fit(examples), share, {"examples": n, "auc": auc, "mean_forecast": mean, "share_churned": actual})


def predict_churn(rfm: DataFrame, days: DataFrame, last: dt.date | None, run: ChurnRun, ahead: int = 90) -> DataFrame:
    """Chance of every customer of ``rfm`` to buy nothing in the ``ahead`` days after ``last``.

    Null where recency is 0, which means no valid date. Customers who have only dated
    returns get the share of all customers who churned.
    """
    if last is None:
        return rfm.select("customer_id", "recency", F.lit(None).cast("double").alias("churn_probability"))
    now = churn_share(run.model, features_at(days, [last], ahead), run.base_rate).select("customer_id", "churn_probability")
    return rfm.join(now, "customer_id", "left").select(
        "customer_id", "recency",
        F.when(F.col("recency") > 0, F.coalesce("churn_probability", F.lit(run.base_rate))).alias("churn_probability"),
    )
