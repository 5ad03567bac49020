"""Segmentation and classifier jobs over the landed invoice lines.

The segmentation job computes RFM, the log and standard scaling and the
k-means clusters, and writes one labelled customer table with the fitted
scaler and cluster centres beside it. The classifier job splits those
customers, fits the segment classifiers and keeps the fitted models with
the run. Both write under the shared checkpoint folder, so every later
step reads materialised tables instead of re-running upstream work.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classification, customers, segmentation
from ..schema import Z_FEATURES
from ..session import cut_lineage, work_dir
from ..sources.tables import write_table
from .inputs import clean_tx

ROWS_PER_TRAINING_PARTITION = 200_000

#: Rows of alike customers in one task. Boosted trees compute far longer on each row than other models.
ROWS_PER_BOOSTING_TASK = 50_000

SEGMENT_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", *Z_FEATURES, "cluster",
]


@dataclass
class SegmentationRun:
    """The labelled customer table and what was fitted to make it."""

    segments: DataFrame
    scaling: dict
    centres: list
    cost: float
    folder: str


def segment_features(spark: SparkSession, tables_dir: str):
    """RFM with its z-scores per customer, checkpointed; and the fitted scaler row."""
    return features_from_lines(clean_tx(spark, tables_dir))


def features_from_lines(tx: DataFrame):
    """RFM of clean lines with its z-scores, checkpointed; and the fitted scaler row."""
    spark = tx.sparkSession
    # every clean line has a customer, so the totals also tell the latest invoice time
    rfm = customers.rfm_from_totals(cut_lineage(customers.customer_totals(tx)))
    keep = customers.RFM_COLUMNS
    logs = customers.rfm_log_features(rfm, keep)
    scaling = customers.rfm_scaling(logs).first().asDict()
    scaling_df = spark.createDataFrame([tuple(scaling.values())], list(scaling.keys()))
    features = cut_lineage(customers.rfm_scaled_features(logs, scaling_df, keep))
    return features, scaling


def customer_segmentation(
    spark: SparkSession,
    tables_dir: str,
    k: int = 3,
    n_init: int = 10,
    seed: int = 42,
    output: str | None = None,
) -> SegmentationRun:
    """RFM -> log -> standard scaling -> k-means; writes the labelled customer table."""
    return segment_customers(clean_tx(spark, tables_dir), k, n_init, seed, output)


def segment_customers(
    tx: DataFrame, k: int = 3, n_init: int = 10, seed: int = 42, output: str | None = None
) -> SegmentationRun:
    """Segment the customers of clean lines ``tx``; writes the labelled customer table.

    The fitted scaler (means and population sds of the log features) and the
    cluster centres are written as JSON next to the table.
    """
    spark = tx.sparkSession
    folder = output or work_dir(spark, "customer_segmentation")
    features, scaling = features_from_lines(tx)
    labelled, centres, cost = segmentation.kmeans_segments(features, k=k, n_init=n_init, seed=seed)
    segments = write_table(labelled.select(*SEGMENT_COLUMNS), f"{folder}/segments")
    fitted = {"k": k, "n_init": n_init, "seed": seed, "scaling": scaling, "centres": centres, "cost": cost}
    spark.createDataFrame([(json.dumps(fitted),)], "fitted string").coalesce(1).write.text(
        f"{folder}/fitted"
    )
    return SegmentationRun(segments, scaling, centres, cost, folder)


@dataclass
class ClassifierRun:
    """Split, predictions, fitted models and failures of one classifier run."""

    split: DataFrame
    predictions: DataFrame
    models: dict = field(default_factory=dict)
    failures: dict = field(default_factory=dict)
    folder: str = ""


def split_customers(segments: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return classification.train_test_split(segments, test_fraction, seed)


def drawn_for_training(customers: DataFrame, n: int, limit: int, seed: int) -> DataFrame:
    """All ``n`` customers, or about ``limit`` of them, drawn by a hash of their id, if there are more."""
    if n <= limit:
        return customers
    place = F.pmod(F.xxhash64(F.lit(seed + 1), "customer_id"), F.lit(1 << 30))
    return customers.where(place < int((1 << 30) * limit / n))


def classify_segments(
    spark: SparkSession,
    segments: DataFrame,
    model_names=None,
    test_fraction: float = 0.2,
    seed: int = 42,
    output: str | None = None,
    keep_models: bool = True,
    require_one: bool = True,
    max_train_customers: int = 1_000_000,
) -> ClassifierRun:
    """Split the segmented customers, fit the named classifiers and predict the test side.

    Predictions are written as a table; fitted models are saved under the
    run folder when ``keep_models``. A failing model is reported and skipped.
    Boosted trees learn from all customers on the training side; where there are many,
    those alike enter as one weighted row. Of more than ``max_train_customers``, the other
    models learn from about that many, drawn by a hash of the customer id. All test
    customers are predicted.
    """
    folder = output or work_dir(spark, "segment_classifiers")
    sided = segments.withColumn("side", classification.split_side(segments, test_fraction, seed))
    split = write_table(sided.select("customer_id", "side"), f"{folder}/split")
    inputs = classification.model_inputs(sided, ["side"])
    n_customers = segments.count()
    # Tree learners run several jobs per tree level; size the partitions to the
    # data (about 200k customers each) so small inputs do not pay for idle tasks.
    parts = max(1, -(-n_customers // ROWS_PER_TRAINING_PARTITION))
    n_side = round(n_customers * (1 - test_fraction))
    training_side = inputs.where(F.col("side") == "train")
    learned = drawn_for_training(training_side, n_side, max_train_customers, seed)
    train = cut_lineage(learned.drop("side").repartition(parts))
    test = cut_lineage(inputs.where(F.col("side") == "test").drop("side").repartition(parts))
    n_train = train.count()
    estimators = classification.default_estimators(n_train, seed)
    names = model_names or classification.MODEL_NAMES
    alike = None
    if n_side > ROWS_PER_TRAINING_PARTITION and any(n in classification.BOOSTED for n in names):
        alike = cut_lineage(classification.alike_customers(training_side))
        alike = cut_lineage(alike.repartition(-(-alike.count() // ROWS_PER_BOOSTING_TASK)))
    run = classification.train_and_predict(
        train, test, {n: estimators[n] for n in names}, require_one=require_one, alike=alike
    )
    predictions = None
    if run.predictions is not None:
        predictions = write_table(run.predictions, f"{folder}/predictions")
    if keep_models:
        for name, model in run.models.items():
            model.write().overwrite().save(f"{folder}/models/{name}")
    for name, error in run.failures.items():
        print(f"classifier {name} failed and was skipped: {error}")
    return ClassifierRun(split, predictions, run.models, run.failures, folder)


# ------------------------------------------------------------ run reuse
#
# A dashboard session asks for many views of the same fitted run (sizes,
# profiles, predictions, reports). Runs are keyed by the session, the input
# files' identity (paths, sizes, modification times) and the parameters, so a
# changed input or parameter always refits, and the same request in the same
# session reuses the tables the first run wrote.

_RUNS: dict = {}


def forget_runs() -> None:
    """Drop every remembered run, so the next request refits from the tables."""
    _RUNS.clear()


def _input_identity(spark: SparkSession, tables_dir: str):
    """Changes whenever a file of the invoice lines is added, removed or written anew."""
    from ..session import table_path

    path = table_path(tables_dir, "invoice_lines")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = files.agg(
        F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    ).first()
    return spark.sparkContext.applicationId, path, *state


def _remember(key, build):
    if key not in _RUNS:
        _RUNS[key] = build()
    return _RUNS[key]


def segmentation_run(
    spark: SparkSession, tables_dir: str, k: int = 3, n_init: int = 10, seed: int = 42, loaded_by: dt.datetime | None = None,
    tx: DataFrame | None = None,
):
    """The segmentation of all customers, or of those that rows loaded up to ``loaded_by`` tell of.

    ``tx`` are the clean lines of those rows, if the caller has them.
    """
    key = ("segmentation", _input_identity(spark, tables_dir), k, n_init, seed, loaded_by)
    return _remember(key, lambda: segment_customers(tx or clean_tx(spark, tables_dir, loaded_by), k, n_init, seed))


def classifier_run(
    spark: SparkSession,
    tables_dir: str,
    model_names=None,
    test_fraction: float = 0.2,
    seed: int = 42,
    k: int = 3,
) -> ClassifierRun:
    """Predictions of the named classifiers (default: all five), reusing fitted ones.

    Each model's fit is remembered separately, so asking for one model and
    later for all five fits each model once.
    """
    names = list(model_names or classification.MODEL_NAMES)
    seg = segmentation_run(spark, tables_dir, k=k, seed=seed)
    base = ("classifier", _input_identity(spark, tables_dir), test_fraction, seed, k)
    missing = [n for n in names if base + (n,) not in _RUNS]
    if missing:
        # Fit every model not yet remembered in one concurrent run, then remember each.
        fresh = classify_segments(spark, seg.segments, missing, test_fraction, seed, require_one=False)
        for name in missing:
            ok = name in fresh.models
            _RUNS[base + (name,)] = ClassifierRun(
                fresh.split,
                fresh.predictions.where(F.col("model") == name) if ok else None,
                {name: fresh.models[name]} if ok else {},
                {} if ok else {name: fresh.failures.get(name, "not fitted")},
                fresh.folder,
            )
    runs = {name: _RUNS[base + (name,)] for name in names}
    present = [r for r in runs.values() if r.models]
    failures = {n: e for r in runs.values() for n, e in r.failures.items()}
    if not present:
        listing = "; ".join(f"{n}: {e}" for n, e in failures.items())
        raise RuntimeError(f"every classifier failed: {listing}")
    predictions = present[0].predictions
    for r in present[1:]:
        predictions = predictions.unionByName(r.predictions)
    models = {n: m for r in present for n, m in r.models.items()}
    split = next(iter(runs.values())).split
    return ClassifierRun(split, predictions, models, failures, "")
