"""Streaming jobs over a tables folder: landed invoice lines -> clean lines -> running reports.

Each job keeps its checkpoints and tables in one state folder. Called with a
new folder (the default) it processes everything that has landed; called
again with the same folder it resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path, work_dir
from ..streaming import incremental


def _clean(spark: SparkSession, tables_dir: str, state: str) -> str:
    """Bring the clean lines table in ``state`` up to date with the landed lines."""
    raw = incremental.landed_lines_stream(spark, table_path(tables_dir, "invoice_lines"))
    table = f"{state}/clean_lines"
    incremental.clean_lines_stream(spark, raw, table, f"{state}/checkpoints/clean_lines")
    return table


def clean_lines_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Maintain the clean lines table incrementally; returns the table."""
    state = state or work_dir(spark, "clean_lines_stream")
    table = _clean(spark, tables_dir, state)
    return spark.read.schema(incremental.CLEAN_LINES_SCHEMA).parquet(table)


def daily_sales_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    state = state or work_dir(spark, "daily_sales_stream")
    clean = incremental.clean_lines_as_stream(spark, _clean(spark, tables_dir, state))
    return incremental.daily_sales_stream(spark, clean, f"{state}/daily_sales", f"{state}/checkpoints/daily_sales")


def country_revenue_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    state = state or work_dir(spark, "country_revenue_stream")
    clean = incremental.clean_lines_as_stream(spark, _clean(spark, tables_dir, state))
    return incremental.country_revenue_stream(
        spark, clean, f"{state}/country_revenue", f"{state}/checkpoints/country_revenue"
    )


def kpi_summary_stream(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    state = state or work_dir(spark, "kpi_summary_stream")
    clean = incremental.clean_lines_as_stream(spark, _clean(spark, tables_dir, state))
    return incremental.kpi_summary_stream(spark, clean, f"{state}/kpi_summary", f"{state}/checkpoints/kpi_summary")


def rfm_upsert(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    state = state or work_dir(spark, "rfm_upsert")
    clean = incremental.clean_lines_as_stream(spark, _clean(spark, tables_dir, state))
    return incremental.rfm_upsert(spark, clean, f"{state}/rfm", f"{state}/checkpoints/rfm")
