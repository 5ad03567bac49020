"""Segment classifiers: an exact-size seeded split and five MLlib models.

The features are the three z columns and the label is the k-means cluster, so
these models learn the segment boundaries. Each model is an MLlib estimator;
gradient boosting in MLlib is binary, so the boosted presets are wrapped in
``OneVsRest`` (one booster per class, highest margin wins), with the class
models trained in parallel.
"""

from __future__ import annotations

import math
import traceback
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    OneVsRest,
    OneVsRestModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import FEATURE_NAMES, Z_FEATURES, require_columns
from .stats import order_statistics

MODEL_NAMES = [
    "logistic_regression",
    "random_forest",
    "boosted_trees_fast",
    "boosted_trees_slow",
    "gradient_boosting",
]


#: The models of boosted trees.
BOOSTED = MODEL_NAMES[2:]

#: Quantiles of each feature that tell customers apart for boosted trees, as many as their finest splits.
QUANTILES = 256


def split_side(customers: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> F.Column:
    """A 'test' / 'train' column for ``customers``: exactly ceil(test_fraction * n) test rows.

    Each customer gets a 64-bit hash of (seed, customer_id); the test side is
    the customers with the smallest hashes (ties by id). The cut-off hash is
    found with distributed order statistics, so the split needs no global sort
    and is the same for any partitioning. The result is a column expression
    over ``customer_id`` alone, so any table of the same customers can carry
    its side without a join.
    """
    if not 0.1 <= test_fraction <= 0.5:
        raise ValueError("test_fraction must be between 0.1 and 0.5")
    h = F.xxhash64(F.lit(seed), F.col("customer_id"))
    keyed = customers.select("customer_id", h.alias("h"))
    n = keyed.count()
    n_test = math.ceil(test_fraction * n - 1e-9)
    if n_test == 0:
        return F.lit("train")
    cut = order_statistics(keyed, "h", [n_test - 1])[n_test - 1]
    below = keyed.where(F.col("h") < F.lit(cut)).count()
    # Customers sharing the cut-off hash: take the smallest ids (practically one row).
    tied = [
        r.customer_id
        for r in keyed.where(F.col("h") == F.lit(cut))
        .orderBy("customer_id")
        .limit(n_test - below)
        .collect()
    ]
    last_id = tied[-1]
    is_test = (h < F.lit(cut)) | ((h == F.lit(cut)) & (F.col("customer_id") <= F.lit(last_id)))
    return F.when(is_test, "test").otherwise("train")


def train_test_split(customers: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded, unstratified split with exactly ceil(test_fraction * n) test customers.

    Returns (customer_id, side); see ``split_side`` for the rule.
    """
    return customers.select("customer_id", split_side(customers, test_fraction, seed).alias("side"))


def model_inputs(segments: DataFrame, keep=()) -> DataFrame:
    """(customer_id, features vector, label double) from the labelled customer table.

    ``keep`` columns of ``segments`` (such as the split side) ride along.
    """
    require_columns(segments, ["customer_id", "cluster", *Z_FEATURES, *keep], "classifier input")
    return VectorAssembler(inputCols=Z_FEATURES, outputCol="features").transform(
        segments.select("customer_id", *keep, *Z_FEATURES, F.col("cluster").cast("double").alias("label"))
    ).select("customer_id", *keep, "features", "label")


def alike_customers(train: DataFrame) -> DataFrame:
    """Training customers with the same label and the same quantile of every feature as one row.

    Rows hold the mean ``features`` and the number of customers as ``weight``. Trees split
    between quantiles, so they learn the same from these rows, of which there are far
    fewer than customers once there are many of those.
    """
    bins = [f"{z}_bin" for z in Z_FEATURES]
    values = vector_to_array("features")
    flat = train.select("label", *[values[i].alias(z) for i, z in enumerate(Z_FEATURES)])
    cut = QuantileDiscretizer(numBucketsArray=[QUANTILES] * len(bins), inputCols=Z_FEATURES, outputCols=bins).fit(flat)
    alike = cut.transform(flat).groupBy("label", *bins).agg(F.count("*").cast("double").alias("weight"), *[F.avg(z).alias(z) for z in Z_FEATURES])
    return VectorAssembler(inputCols=Z_FEATURES, outputCol="features").transform(alike).select("features", "label", "weight")


def logistic_regression(n_train: int, max_iter: int = 1000, c: float = 1.0):
    """Multinomial logistic regression minimising 1/2 |w|^2 + C * summed log-loss.

    MLlib minimises mean log-loss + regParam/2 |w|^2, so regParam = 1 / (C n).
    Intercepts are not penalised and the features are not re-standardised.
    """
    return LogisticRegression(
        family="multinomial",
        maxIter=max_iter,
        regParam=1.0 / (c * max(n_train, 1)),
        elasticNetParam=0.0,
        standardization=False,
    )


def random_forest(seed: int = 42, num_trees: int = 100):
    """100 bootstrap trees, depth up to 30 (MLlib's limit), one random feature per split."""
    return RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=30,
        featureSubsetStrategy="1",
        bootstrap=True,
        seed=seed,
    )


def _one_vs_rest(booster, parallelism: int = 4):
    return OneVsRest(classifier=booster, parallelism=parallelism)


def boosted_trees_fast(seed: int = 42, rounds: int = 100):
    """Boosted trees, fast preset: 100 rounds, depth 6, learning rate 0.3, per class."""
    return _one_vs_rest(
        GBTClassifier(maxIter=rounds, maxDepth=6, stepSize=0.3, maxBins=256, seed=seed)
    )


def boosted_trees_slow(seed: int = 42, rounds: int = 200):
    """Boosted trees, slow preset: depth 6, 200 rounds at 0.05 with 0.8 row subsampling."""
    return _one_vs_rest(
        GBTClassifier(
            maxIter=rounds, maxDepth=6, stepSize=0.05, maxBins=254, subsamplingRate=0.8, seed=seed
        )
    )


def gradient_boosting(seed: int = 42, rounds: int = 100):
    """Classic gradient boosting: 100 stages, depth 3, learning rate 0.1, per class."""
    return _one_vs_rest(GBTClassifier(maxIter=rounds, maxDepth=3, stepSize=0.1, seed=seed))


def default_estimators(n_train: int, seed: int = 42) -> dict:
    return {
        "logistic_regression": logistic_regression(n_train),
        "random_forest": random_forest(seed),
        "boosted_trees_fast": boosted_trees_fast(seed),
        "boosted_trees_slow": boosted_trees_slow(seed),
        "gradient_boosting": gradient_boosting(seed),
    }


@dataclass
class TrainingRun:
    """Predictions of every model that trained, the fitted models and the failures."""

    predictions: DataFrame
    models: dict = field(default_factory=dict)
    failures: dict = field(default_factory=dict)


def predict(model, name: str, test: DataFrame) -> DataFrame:
    return model.transform(test).select(
        F.lit(name).alias("model"),
        "customer_id",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def train_and_predict(
    train: DataFrame,
    test: DataFrame,
    estimators: dict,
    require_one: bool = True,
    parallelism: int = 5,
    alike: DataFrame | None = None,
) -> TrainingRun:
    """Fit each estimator on ``train`` and predict ``test``.

    The fits are independent, so they run as concurrent Spark jobs (up to
    ``parallelism`` at a time). A model that fails is reported in
    ``failures`` (name -> error) and skipped. If every model fails, one
    error lists all failures (or, with ``require_one=False``, the run comes
    back without predictions). Boosted trees learn from ``alike`` instead, the
    weighted rows of ``alike_customers``, if it is given.
    """

    def fit(item):
        name, estimator = item
        try:
            if alike is not None and isinstance(estimator, OneVsRest):
                return name, estimator.setWeightCol("weight").fit(alike), None
            return name, estimator.fit(train), None
        except Exception as exc:
            traceback.print_exc()
            return name, None, f"{type(exc).__name__}: {exc}"

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(estimators)))) as pool:
        fitted = list(pool.map(fit, estimators.items()))
    models, failures, parts = {}, {}, []
    for name, model, error in fitted:
        if error is not None:
            failures[name] = error
            continue
        try:
            parts.append(predict(model, name, test))
            models[name] = model
        except Exception as exc:
            failures[name] = f"{type(exc).__name__}: {exc}"
    if not parts and not require_one:
        return TrainingRun(predictions=None, models=models, failures=failures)
    if not parts:
        listing = "; ".join(f"{k}: {v}" for k, v in failures.items()) or "no models given"
        raise RuntimeError(f"every classifier failed: {listing}")
    predictions = parts[0]
    for part in parts[1:]:
        predictions = predictions.unionByName(part)
    return TrainingRun(predictions=predictions, models=models, failures=failures)


def _split_gains(forest) -> np.ndarray:
    return forest.featureImportances.toArray()


def _mean_split_gains(one_vs_rest) -> np.ndarray:
    return np.mean([_split_gains(booster) for booster in one_vs_rest.models], axis=0)


def _coefficient_sizes(regression) -> np.ndarray:
    return np.abs(regression.coefficientMatrix.toArray()).mean(axis=0)


#: How each model tells what a feature is worth to it.
IMPORTANCE = {
    "logistic_regression": _coefficient_sizes,
    "random_forest": _split_gains,
    "boosted_trees_fast": _mean_split_gains,
    "boosted_trees_slow": _mean_split_gains,
    "gradient_boosting": _mean_split_gains,
}


#: What reads each kind of saved model.
SAVED_MODELS = {
    "logistic_regression": LogisticRegressionModel,
    "random_forest": RandomForestClassificationModel,
    "boosted_trees_fast": OneVsRestModel,
    "boosted_trees_slow": OneVsRestModel,
    "gradient_boosting": OneVsRestModel,
}


def feature_importances(models: dict, spark) -> DataFrame:
    """(model, feature, importance) of the fitted models, by name.

    Trees give their split gains, which add up to 1, and ensembles the mean over their
    class models; logistic regression gives mean coefficient sizes. A model that uses no
    feature at all has no rows.
    """
    values = {name: IMPORTANCE[name](model) for name, model in models.items()}
    rows = [(name, f, float(v)) for name, own in values.items() if own.any() for f, v in zip(FEATURE_NAMES, own)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")
