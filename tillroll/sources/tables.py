"""Readers for landed Parquet tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import CSV_FILES_SCHEMA, RAW_LINES_SCHEMA, WORKBOOK_FILES_SCHEMA, require_columns
from ..session import table_path


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoice lines: worksheet text columns plus upload name and load time."""
    path = table_path(tables_dir, "invoice_lines")
    # a declared schema would fill a column that the files lack with nulls
    require_columns(spark.read.parquet(path), RAW_LINES_SCHEMA.names, "invoice_lines")
    return spark.read.schema(RAW_LINES_SCHEMA).parquet(path).select(*RAW_LINES_SCHEMA.names)


def read_workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded workbooks, one row per file, shaped like a binary-file listing."""
    return spark.read.schema(WORKBOOK_FILES_SCHEMA).parquet(
        table_path(tables_dir, "workbook_files")
    )


def read_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV drops, one row per file, with the whole file text."""
    return spark.read.schema(CSV_FILES_SCHEMA).parquet(table_path(tables_dir, "csv_files"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    Reading back cuts the lineage: later consumers scan the written files, so a
    lost executor never recomputes the upstream job.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
