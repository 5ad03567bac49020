"""Segments kept from an earlier time: applied to later customers, and compared with newer ones.

What an earlier segmentation fitted is saved in one folder: the feature scaling, the
segment names and actions, and the classifier that learned its boundaries best.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classification, customers, evaluation, insights
from ..schema import Z_FEATURES
from ..session import work_dir
from ..sources.tables import write_table
from .inputs import clean_tx, days_before_last_load
from .modelling import SegmentationRun, classify_segments, segmentation_run

MIGRATION_COLUMNS = "customer_id string, old_segment string, new_segment string, status string"


def save_segment_model(run: SegmentationRun, folder: str, model_names=None) -> str:
    """Save what assigns customers to the segments of ``run``; returns ``folder``.

    Of the classifiers (all by default) the one with the best weighted F1 is kept.
    """
    spark = run.segments.sparkSession
    fitted = classify_segments(spark, run.segments, model_names, output=f"{folder}/classifiers", keep_models=False)
    best = evaluation.best_model(evaluation.model_leaderboard(fitted.predictions), fitted.failures).first().model
    fitted.models[best].write().save(f"{folder}/best")
    insights.segment_actions(run.segments).write.parquet(f"{folder}/actions")
    kept = json.dumps({"model": best, "scaling": run.scaling})
    spark.createDataFrame([(kept,)], "kept string").coalesce(1).write.text(f"{folder}/kept")
    return folder


def assign_saved_segments(rfm: DataFrame, folder: str) -> DataFrame:
    """``rfm`` with the ``cluster``, ``segment`` and ``action`` that the saved model gives each customer.

    Nothing is fitted: a customer's cluster depends on their own values and what was saved.
    """
    spark = rfm.sparkSession
    kept = json.loads(spark.read.text(f"{folder}/kept").first()[0])
    scaling = spark.createDataFrame([tuple(kept["scaling"].values())], list(kept["scaling"]))
    model = classification.SAVED_MODELS[kept["model"]].load(f"{folder}/best")
    columns = customers.RFM_COLUMNS
    scaled = customers.rfm_scaled_features(customers.rfm_log_features(rfm, columns), scaling, columns)
    inputs = classification.VectorAssembler(inputCols=Z_FEATURES, outputCol="features").transform(scaled)
    predicted = model.transform(inputs).select("customer_id", *columns, F.col("prediction").cast("int").alias("cluster"))
    actions = spark.read.parquet(f"{folder}/actions").select("cluster", "segment", "action")
    return predicted.join(actions, "cluster", "left").select("customer_id", *columns, "cluster", "segment", "action")


def new_customer_segments(
    spark: SparkSession, tables_dir: str, days: int = 90, output: str | None = None, model_names=None
) -> DataFrame:
    """Segments of the customers who arrived since the segmentation of ``days`` days before the latest load."""
    cutoff = days_before_last_load(spark, tables_dir, days)
    earlier = segmentation_run(spark, tables_dir, loaded_by=cutoff)
    folder = save_segment_model(earlier, output or work_dir(spark, "segment_model"), model_names)
    arrived = customers.rfm_table(clean_tx(spark, tables_dir)).join(earlier.segments, "customer_id", "left_anti")
    return assign_saved_segments(arrived, folder)


def compare_segments(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Per customer of either segmentation: both segment names and whether they stayed, moved, are new or gone.

    Both are labelled customer tables. Without an ``old`` one everyone is new.
    """
    def named(segments: DataFrame, name: str) -> DataFrame:
        names = insights.segment_actions(segments).select("cluster", F.col("segment").alias(name))
        return segments.select("customer_id", "cluster").join(F.broadcast(names), "cluster").drop("cluster")  # at most 8 names

    later = named(new, "new_segment")
    both = named(old, "old_segment").join(later, "customer_id", "full") if old else later.withColumn("old_segment", F.lit(None).cast("string"))
    status = (
        F.when(F.col("old_segment").isNull(), "new").when(F.col("new_segment").isNull(), "gone")
        .when(F.col("old_segment") == F.col("new_segment"), "stayed").otherwise("moved")
    )
    return both.select("customer_id", "old_segment", "new_segment", status.alias("status"))


def segment_migration(spark: SparkSession, tables_dir: str, days: int = 90, output: str | None = None) -> DataFrame:
    """Who changed segment since ``days`` days before the latest load, each time as the data stood then.

    The number of customers per old and new segment is written beside the result.
    """
    cutoff = days_before_last_load(spark, tables_dir, days)
    if cutoff is None:
        return spark.createDataFrame([], MIGRATION_COLUMNS)
    known = customers.rfm_table(clean_tx(spark, tables_dir, cutoff))
    old = None if known.isEmpty() else segmentation_run(spark, tables_dir, loaded_by=cutoff).segments
    folder = output or work_dir(spark, "segment_migration")
    moves = write_table(compare_segments(old, segmentation_run(spark, tables_dir).segments), f"{folder}/customers")
    moves.groupBy("old_segment", "new_segment").agg(F.count("*").alias("customers")).write.parquet(f"{folder}/counts")
    return moves
