"""Test-side evaluation of classifier predictions.

Everything derives from one small aggregate, the confusion counts
``(model, label, prediction, n)``: the predictions are scanned once, and the
report, accuracy, weighted F1 and leaderboard are computed over at most
models x classes^2 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import require_columns


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Per model, the count of every (label, prediction) pair over that model's classes.

    Classes are those seen in the model's labels or predictions; pairs with no
    customers have n = 0.
    """
    require_columns(preds, ["model", "label", "prediction"], "confusion_matrix")
    counts = preds.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    classes = (
        counts.select("model", F.col("label").alias("c"))
        .union(counts.select("model", F.col("prediction").alias("c")))
        .distinct()
    )
    grid = classes.select("model", F.col("c").alias("label")).join(
        classes.select("model", F.col("c").alias("prediction")), "model"
    )
    return grid.join(counts, ["model", "label", "prediction"], "left").select(
        "model",
        F.col("label").cast("int"),
        F.col("prediction").cast("int"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def per_class_scores(cm: DataFrame) -> DataFrame:
    """Per model and class: precision, recall, F1 (0/0 -> 0) and support."""
    truth = cm.groupBy("model", F.col("label").alias("cls")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"),
    )
    predicted = cm.groupBy("model", F.col("prediction").alias("cls")).agg(
        F.sum("n").alias("predicted")
    )
    joined = truth.join(predicted, ["model", "cls"])
    precision = _ratio(F.col("tp"), F.col("predicted"))
    recall = _ratio(F.col("tp"), F.col("support"))
    return joined.select(
        "model",
        "cls",
        precision.alias("precision"),
        recall.alias("recall"),
        F.col("support").cast("bigint").alias("support"),
    ).withColumn(
        "f1",
        _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
    )


def classification_report(preds: DataFrame) -> DataFrame:
    """Per model: class rows, then 'accuracy', 'macro avg' and 'weighted avg' rows."""
    scores = per_class_scores(confusion_matrix(preds))
    class_rows = scores.select(
        "model",
        F.col("cls").cast("string").alias("class_name"),
        "precision",
        "recall",
        "f1",
        "support",
    )
    totals = scores.groupBy("model").agg(
        F.sum("support").alias("total"),
        F.avg("precision").alias("macro_p"),
        F.avg("recall").alias("macro_r"),
        F.avg("f1").alias("macro_f1"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf1"),
    )
    acc = accuracy(preds)
    summary = totals.join(acc, "model")
    total = F.col("total").cast("bigint")
    accuracy_rows = summary.select(
        "model", F.lit("accuracy").alias("class_name"),
        F.col("accuracy").alias("precision"), F.col("accuracy").alias("recall"),
        F.col("accuracy").alias("f1"), total.alias("support"),
    )
    macro_rows = summary.select(
        "model", F.lit("macro avg").alias("class_name"),
        F.col("macro_p").alias("precision"), F.col("macro_r").alias("recall"),
        F.col("macro_f1").alias("f1"), total.alias("support"),
    )
    weighted_rows = summary.select(
        "model", F.lit("weighted avg").alias("class_name"),
        _ratio(F.col("wp"), F.col("total")).alias("precision"),
        _ratio(F.col("wr"), F.col("total")).alias("recall"),
        _ratio(F.col("wf1"), F.col("total")).alias("f1"),
        total.alias("support"),
    )
    return class_rows.unionByName(accuracy_rows).unionByName(macro_rows).unionByName(weighted_rows)


def accuracy(preds: DataFrame) -> DataFrame:
    """Share of correct predictions per model."""
    return preds.groupBy("model").agg(
        (F.sum(F.when(F.col("label") == F.col("prediction"), 1).otherwise(0)) / F.count(F.lit(1)))
        .cast("double")
        .alias("accuracy")
    )


def weighted_f1(preds: DataFrame) -> DataFrame:
    """Per model: sum over classes of F1 x support divided by the total support."""
    scores = per_class_scores(confusion_matrix(preds))
    return scores.groupBy("model").agg(
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1")
    )


def model_leaderboard(preds: DataFrame) -> DataFrame:
    """Accuracy and weighted F1 per model, best weighted F1 first, then by name."""
    return (
        accuracy(preds)
        .join(weighted_f1(preds), "model")
        .orderBy(F.col("weighted_f1").desc(), F.col("model").asc())
        .select("model", "accuracy", "weighted_f1")
    )


def best_model(leaderboard: DataFrame, failures: dict | None = None) -> DataFrame:
    """The top leaderboard row; fails naming every failure when no model trained."""
    top = leaderboard.orderBy(F.col("weighted_f1").desc(), F.col("model").asc()).limit(1)
    if top.count() == 0:
        listing = "; ".join(f"{k}: {v}" for k, v in (failures or {}).items()) or "no model trained"
        raise RuntimeError(f"no classifier to choose from: {listing}")
    return top


def comparison_table(leaderboard: DataFrame) -> DataFrame:
    """Leaderboard rows with ``is_best`` true on exactly the top row."""
    # At most one row per model, so an unpartitioned window is fine here.
    order = Window.orderBy(F.col("weighted_f1").desc(), F.col("model").asc())
    ranked = leaderboard.withColumn("is_best", F.row_number().over(order) == 1)
    return ranked.select("model", "accuracy", "weighted_f1", "is_best")
