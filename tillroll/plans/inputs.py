"""Inputs shared by the jobs: the clean lines of a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning
from ..session import work_dir
from ..sources.tables import read_invoice_lines, write_table


def clean_tx(spark: SparkSession, tables_dir: str, loaded_by: dt.datetime | None = None) -> DataFrame:
    """Clean lines of the landed invoice lines (lazy; no table written).

    With ``loaded_by``, as they were then: from only the rows loaded up to that time.
    """
    raw = read_invoice_lines(spark, tables_dir)
    n_lines = raw.count()  # Parquet keeps it beside the rows
    if loaded_by is not None:
        raw = raw.where(F.col("loaded_at") <= F.lit(loaded_by).cast("timestamp_ntz"))
    return cleaning.clean_lines(raw, n_lines)


def stored_tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean lines as a table in the work folder, for jobs that read them several times."""
    return write_table(clean_tx(spark, tables_dir).drop("stock_code", "country"), work_dir(spark, "lines"))


def days_before_last_load(spark: SparkSession, tables_dir: str, days: int) -> dt.datetime | None:
    """The time ``days`` days before the latest load; none if nothing was loaded."""
    last = read_invoice_lines(spark, tables_dir).agg(F.max("loaded_at")).first()[0]
    return last and last - dt.timedelta(days=days)
