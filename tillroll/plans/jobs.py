"""Whole jobs: each reads the landed tables in a folder and returns its result.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame over the full
tables. Jobs that the team runs as landing or maintenance steps write their
table under the shared checkpoint folder (``spark.checkpoint.dir``) and
return the table as written.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    baskets,
    churn,
    classification,
    cleaning,
    customers,
    demand,
    evaluation,
    forecasting,
    insights,
    pricing,
    sales,
    segmentation,
    suspects,
)
from ..schema import LINE_COLUMNS, RAW_LINES_SCHEMA
from ..session import cut_lineage, work_dir
from ..sources import csv_drops, landing, workbooks
from ..sources.tables import read_csv_files, read_invoice_lines, read_workbook_files, write_table
from . import modelling
from .inputs import clean_tx, stored_tx


# ---------------------------------------------------------------- cleaning

def clean_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean the landed invoice lines and write them as a Parquet table."""
    return write_table(clean_tx(spark, tables_dir), output or work_dir(spark, "clean_lines"))


def positive_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.positive_sales_lines(clean_tx(spark, tables_dir))


def raw_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.raw_preview(read_invoice_lines(spark, tables_dir))


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.line_quality_report(read_invoice_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Quarantine the raw lines cleaning drops or must coerce, written as a table."""
    rejected = cleaning.rejected_lines(read_invoice_lines(spark, tables_dir))
    return write_table(rejected, output or work_dir(spark, "rejected_lines"))


def suspicious_sales_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Sales lines whose price or quantity is probably a typing error, written as a table for review."""
    return write_table(suspects.suspicious_sales_lines(clean_tx(spark, tables_dir)), output or work_dir(spark, "suspicious_sales_lines"))


# ---------------------------------------------------------------- sales

def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.kpi_summary(clean_tx(spark, tables_dir))


def approx_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.approx_kpi_summary(clean_tx(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_sales(clean_tx(spark, tables_dir))


def monthly_sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_sales_by_country(clean_tx(spark, tables_dir))


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_sales(clean_tx(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_countries(clean_tx(spark, tables_dir), 10)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_products(clean_tx(spark, tables_dir), 10)


def price_demand_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.price_demand_points(clean_tx(spark, tables_dir))


def sales_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_overview(clean_tx(spark, tables_dir), 10)


# ---------------------------------------------------------------- customers

def rfm_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_table(clean_tx(spark, tables_dir))


def rfm_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_preview(rfm_table(spark, tables_dir))


def clv_proxy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.clv_proxy(rfm_table(spark, tables_dir))


def clv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.clv_summary(clv_proxy(spark, tables_dir))


def approx_clv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.approx_clv_summary(clv_proxy(spark, tables_dir))


def rfm_log_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_log_features(rfm_table(spark, tables_dir))


def rfm_scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_scaled_features(cut_lineage(rfm_log_features(spark, tables_dir)))


def churn_flags(spark: SparkSession, tables_dir: str, inactive_days: int = 90) -> DataFrame:
    return customers.churn_flags(rfm_table(spark, tables_dir), inactive_days)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.cohort_retention(clean_tx(spark, tables_dir))


def churn_prediction(spark: SparkSession, tables_dir: str, days: int = 90, output: str | None = None) -> DataFrame:
    """Chance of each valued customer to buy nothing in the next ``days`` days.

    The fitted model and its scores on a past date that it had not seen are kept with the run.
    """
    folder = output or work_dir(spark, "churn_prediction")
    tx = stored_tx(spark, tables_dir)
    per_day = write_table(churn.customer_days(tx), f"{folder}/customer_days")
    last = tx.agg(F.to_date(F.max("invoice_date"))).first()[0]
    run = churn.learn_churn(per_day, last, days)
    if run.model:
        run.model.write().save(f"{folder}/model")
    spark.createDataFrame([(json.dumps(run.scores),)], "scores string").coalesce(1).write.text(f"{folder}/scores")
    return write_table(churn.predict_churn(customers.rfm_table(tx), per_day, last, run, days), f"{folder}/customers")


# ---------------------------------------------------------------- segmentation

def customer_segmentation(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The labelled customer table: RFM, z features and one of ``k`` k-means clusters."""
    return modelling.segmentation_run(spark, tables_dir, k=k).segments


def kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_segmentation(spark, tables_dir).select("customer_id", "cluster")


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.cluster_sizes(customer_segmentation(spark, tables_dir))


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.cluster_profiles(customer_segmentation(spark, tables_dir))


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.pca_projection(customer_segmentation(spark, tables_dir))


def kmeans_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, _ = modelling.segment_features(spark, tables_dir)
    return segmentation.kmeans_k_sweep(features, range(2, 9), n_init=10, seed=42)


def segment_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.segment_actions(customer_segmentation(spark, tables_dir))


def customer_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    segments = customer_segmentation(spark, tables_dir)
    return insights.customer_value_report(segments, insights.segment_actions(segments), 90)


# ---------------------------------------------------------------- classifiers

def customer_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification.train_test_split(customer_segmentation(spark, tables_dir), 0.2, 42)


def _predictions(spark: SparkSession, tables_dir: str, names=None) -> DataFrame:
    return modelling.classifier_run(spark, tables_dir, names).predictions


def logistic_regression_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predictions(spark, tables_dir, ["logistic_regression"])


def random_forest_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predictions(spark, tables_dir, ["random_forest"])


def boosted_trees_fast_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predictions(spark, tables_dir, ["boosted_trees_fast"])


def boosted_trees_slow_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predictions(spark, tables_dir, ["boosted_trees_slow"])


def gradient_boosting_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predictions(spark, tables_dir, ["gradient_boosting"])


def segment_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five classifiers' test-side predictions; failing models are reported and absent."""
    return _predictions(spark, tables_dir)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(segment_predictions(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.classification_report(segment_predictions(spark, tables_dir))


def model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.accuracy(segment_predictions(spark, tables_dir))


def model_weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.weighted_f1(segment_predictions(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.model_leaderboard(segment_predictions(spark, tables_dir))


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = modelling.classifier_run(spark, tables_dir)
    return evaluation.best_model(evaluation.model_leaderboard(run.predictions), run.failures)


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = modelling.classifier_run(spark, tables_dir)
    return classification.feature_importances(run.models, spark)


def segment_classifier_comparison(
    spark: SparkSession, tables_dir: str, k: int = 3, test_fraction: float = 0.2
) -> DataFrame:
    """The modelling job: split, five classifiers, scores, the best model.

    Confusion matrices, class reports and feature importances are written
    next to the run, and failing models are reported and skipped.
    """
    run = modelling.classifier_run(spark, tables_dir, test_fraction=test_fraction, k=k)
    folder = work_dir(spark, "segment_classifier_comparison")
    evaluation.confusion_matrix(run.predictions).write.parquet(f"{folder}/confusion_matrix")
    evaluation.classification_report(run.predictions).write.parquet(f"{folder}/classification_report")
    classification.feature_importances(run.models, spark).write.parquet(f"{folder}/feature_importances")
    if run.failures:
        spark.createDataFrame(list(run.failures.items()), "model string, error string").write.parquet(
            f"{folder}/failures"
        )
    board = evaluation.model_leaderboard(run.predictions)
    evaluation.best_model(board, run.failures)
    return evaluation.comparison_table(board)


# ---------------------------------------------------------------- insights

def price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.price_elasticity(price_demand_points(spark, tables_dir), 3)


def price_recommendations(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Whether each product's price should go up, down or stay, and what that does to revenue; written as a table."""
    return write_table(pricing.price_recommendations(clean_tx(spark, tables_dir)), output or work_dir(spark, "price_recommendations"))


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.seasonal_profile(monthly_sales(spark, tables_dir))


def business_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = stored_tx(spark, tables_dir)
    return insights.business_recommendations(
        insights.segment_actions(modelling.segmentation_run(spark, tables_dir, tx=tx).segments),
        insights.price_elasticity(sales.price_demand_points(tx), 3),
        insights.seasonal_profile(sales.monthly_sales(tx)),
    )


def cross_sell_pairs(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Products often bought on the same invoice, in both directions, with confidence and lift."""
    return baskets.cross_sell_pairs(clean_tx(spark, tables_dir), min_share)


# ---------------------------------------------------------------- forecasting

def product_demand_forecast(
    spark: SparkSession, tables_dir: str, output: str | None = None, horizon: int = 30
) -> DataFrame:
    """Units each product is expected to sell in the next ``horizon`` days, with a 95% interval; written as a table."""
    tx = cut_lineage(clean_tx(spark, tables_dir).select("description", "quantity", "unit_price", "invoice_date"))
    expected, _ = demand.product_demand_forecast(tx, horizon)
    return write_table(expected, output or work_dir(spark, "product_demand_forecast"))


def forecast_backtest(spark: SparkSession, tables_dir: str, output: str | None = None, horizon: int = 30) -> DataFrame:
    """The daily sales forecast of past periods, each from only the days before it; accuracy is written beside it."""
    folder = output or work_dir(spark, "forecast_backtest")
    tested = forecasting.backtest(cut_lineage(daily_sales(spark, tables_dir)), horizon)
    tested = write_table(tested, f"{folder}/days")
    forecasting.backtest_accuracy(tested).write.parquet(f"{folder}/accuracy")
    return tested


def _daily_and_model(spark: SparkSession, tables_dir: str):
    # One row per day: checkpoint it so fitting and predicting do not re-clean the lines.
    daily = cut_lineage(daily_sales(spark, tables_dir))
    return daily, forecasting.fit_forecast(daily)


def forecast_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted trend and seasonality parameters of the daily revenue series."""
    _, model = _daily_and_model(spark, tables_dir)
    return forecasting.model_parameters(model, spark)


def future_calendar(spark: SparkSession, tables_dir: str, horizon: int = 30) -> DataFrame:
    return forecasting.future_calendar(daily_sales(spark, tables_dir), horizon)


def daily_sales_forecast(
    spark: SparkSession, tables_dir: str, output: str | None = None, horizon: int = 30
) -> DataFrame:
    """The forecasting job: fit on the dense daily series, write history + ``horizon`` days with bounds."""
    daily, model = _daily_and_model(spark, tables_dir)
    fc = forecasting.forecast(model, forecasting.future_calendar(daily, horizon), 0.95)
    return write_table(fc, output or work_dir(spark, "daily_sales_forecast"))


def forecast_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily, model = _daily_and_model(spark, tables_dir)
    return forecasting.forecast_components(model, forecasting.future_calendar(daily, 30))


def forecast_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily, model = _daily_and_model(spark, tables_dir)
    fc = forecasting.forecast(model, forecasting.future_calendar(daily, 30), 0.95)
    return forecasting.forecast_tail(fc, 30)


# ---------------------------------------------------------------- landing and export

def _land_workbooks(spark: SparkSession, tables_dir: str, folder: str) -> None:
    files = landing.not_landed(read_workbook_files(spark, tables_dir), folder, "workbook_files")
    parsed = write_table(workbooks.parse_workbooks(files), work_dir(spark, "parsed_workbooks"))
    report = work_dir(spark, "unreadable_workbooks")
    unreadable = write_table(workbooks.unreadable_files(parsed), report).count()
    if unreadable:
        print(f"{unreadable} workbook(s) could not be read; they are listed in {report}")
    landing.add_lines(landing.file_lines(workbooks.landed_rows(parsed), files, "sheet_row"), folder, "workbook_files")


def _land_csv_drops(spark: SparkSession, tables_dir: str, folder: str) -> None:
    files = landing.not_landed(read_csv_files(spark, tables_dir), folder, "csv_files")
    parsed = write_table(csv_drops.parse_csv_files(files), work_dir(spark, "parsed_csv_drops"))
    report = work_dir(spark, "malformed_csv_records")
    malformed = write_table(csv_drops.malformed_records(parsed), report).count()
    if malformed:
        print(f"{malformed} CSV record(s) were malformed; they are listed in {report}")
    landing.add_lines(landing.file_lines(csv_drops.landed_records(parsed), files, "record_no"), folder, "csv_files")


def _file_rows(spark: SparkSession, folder: str, origin: str, row_no: str) -> DataFrame:
    landed = landing.landed_from(spark, folder, origin)
    return landed.select(F.col("source_file").alias("path"), F.col("row_no").alias(row_no), *LINE_COLUMNS)


def workbook_ingest(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Land the workbooks that are new in the raw lines table of ``output``; returns all rows it has from workbooks.

    Unreadable files are listed in a table of their own and tried again next time.
    """
    folder = output or work_dir(spark, "workbook_ingest")
    _land_workbooks(spark, tables_dir, folder)
    return _file_rows(spark, folder, "workbook_files", "sheet_row")


def csv_ingest(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Land the CSV drops that are new in the raw lines table of ``output``; returns all rows it has from CSV drops."""
    folder = output or work_dir(spark, "csv_ingest")
    _land_csv_drops(spark, tables_dir, folder)
    return _file_rows(spark, folder, "csv_files", "record_no")


def land_uploads(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Add every uploaded workbook and CSV drop, once, to the raw lines table in ``output``.

    The table starts as the invoice lines of ``tables_dir``. Landing again adds only files
    that are new. Any report can then run on ``output`` in place of ``tables_dir``.
    """
    folder = output or work_dir(spark, "landed")
    if not landing.has_landed(spark, folder, "invoice_lines"):
        landing.add_lines(read_invoice_lines(spark, tables_dir), folder, "invoice_lines")
    _land_workbooks(spark, tables_dir, folder)
    _land_csv_drops(spark, tables_dir, folder)
    return read_invoice_lines(spark, folder) if landing.has_rows(spark, folder) else spark.createDataFrame([], RAW_LINES_SCHEMA)


def upload_reconciliation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """What each upload landed, what cleaning could not use and the revenue it was first to bring."""
    lines = land_uploads(spark, tables_dir, output)
    files = read_workbook_files(spark, tables_dir).select("path", "modification_time").union(
        read_csv_files(spark, tables_dir).select("path", "modification_time")
    )
    return cleaning.upload_reconciliation(lines, files)


def clean_csv_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Export the clean lines as a CSV folder and return the rows as read back."""
    from ..sources.export import export_clean_lines

    return export_clean_lines(clean_tx(spark, tables_dir), output or work_dir(spark, "clean_csv_export"))


# ---------------------------------------------------------------- refresh

def dashboard_refresh(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rerun every analysis over the current data and write each result.

    The clean lines are written once and every analysis reads that table:
    sales overview, KPIs, segmentation, classifier comparison, forecast,
    price points and CLV summary. Returns one row per written result with
    its row count and location.
    """
    folder = output or work_dir(spark, "dashboard_refresh")
    tx = write_table(clean_tx(spark, tables_dir), f"{folder}/clean_lines")
    results = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        written = write_table(df, f"{folder}/{name}")
        results[name] = (written, f"{folder}/{name}")
        return written

    keep("kpi_summary", sales.kpi_summary(tx))
    keep("sales_overview", sales.sales_overview(tx, 10))
    monthly = keep("monthly_sales", sales.monthly_sales(tx))
    points = keep("price_demand_points", sales.price_demand_points(tx))
    seg = modelling.segment_customers(tx, output=f"{folder}/segmentation")
    results["customer_segmentation"] = (seg.segments, f"{seg.folder}/segments")
    keep("cluster_profiles", segmentation.cluster_profiles(seg.segments))
    actions = keep("segment_actions", insights.segment_actions(seg.segments))
    rfm = seg.segments.select("customer_id", "recency", "frequency", "monetary")
    keep("clv_summary", customers.clv_summary(customers.clv_proxy(rfm)))
    run = modelling.classify_segments(spark, seg.segments, output=f"{folder}/classifiers")
    keep("model_comparison", evaluation.comparison_table(evaluation.model_leaderboard(run.predictions)))
    daily = keep("daily_sales", sales.daily_sales(tx))
    model = forecasting.fit_forecast(daily)
    keep("daily_sales_forecast", forecasting.forecast(model, forecasting.future_calendar(daily, 30), 0.95))
    elasticity = keep("price_elasticity", insights.price_elasticity(points, 3))
    keep(
        "business_recommendations",
        insights.business_recommendations(actions, elasticity, insights.seasonal_profile(monthly)),
    )
    summary = [(name, df.count(), path) for name, (df, path) in results.items()]
    return spark.createDataFrame(summary, "analysis string, rows bigint, path string")


def unreadable_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded workbooks that could not be opened, with path and reason."""
    return workbooks.unreadable_files(workbooks.parse_workbooks(read_workbook_files(spark, tables_dir)))


def malformed_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV drop records whose field count is not eight, with path and record number."""
    return csv_drops.malformed_records(csv_drops.parse_csv_files(read_csv_files(spark, tables_dir)))
