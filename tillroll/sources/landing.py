"""The stored raw lines table: every upload is added to it once, and all reports can read it.

The table is ``invoice_lines.parquet`` in a landing folder, so a job that is given that
folder covers all landed rows. Its parts are named by the table that their rows came from
and by batch. A batch is written beside the table and moved in whole, so a stop leaves no
half of a file behind. Two landings into one folder must not run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import LINE_COLUMNS, RAW_LINES_SCHEMA
from ..session import file_system, table_path

STORED_SCHEMA = f"{', '.join(f'{c} string' for c in LINE_COLUMNS)}, source_file string, loaded_at timestamp_ntz, row_no bigint"


def _origin(folder: str, origin: str) -> str:
    return f"{table_path(folder, 'invoice_lines')}/came_from={origin}"


def has_landed(spark, folder: str, origin: str) -> bool:
    """Whether the table in ``folder`` has rows that came from the table ``origin``."""
    fs, path = file_system(spark, _origin(folder, origin))
    return fs.exists(path)


def has_rows(spark, folder: str) -> bool:
    """Whether anything was ever added to the table in ``folder``."""
    fs, path = file_system(spark, table_path(folder, "invoice_lines"))
    return fs.exists(path)


def landed_from(spark, folder: str, origin: str) -> DataFrame:
    """The stored rows that came from the table ``origin``, with their place in the file (``row_no``)."""
    if not has_landed(spark, folder, origin):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(_origin(folder, origin)).drop("batch")


def not_landed(files: DataFrame, folder: str, origin: str) -> DataFrame:
    """The files whose path has no rows from ``origin`` in the table yet."""
    if not has_landed(files.sparkSession, folder, origin):
        return files
    known = landed_from(files.sparkSession, folder, origin).select(F.col("source_file").alias("path")).distinct()
    return files.join(known, "path", "left_anti")


def file_lines(rows: DataFrame, files: DataFrame, row_no: str) -> DataFrame:
    """Parsed rows in the form of the table: named by their file's path and upload time."""
    times = files.select("path", F.col("modification_time").alias("loaded_at"))
    return rows.join(times, "path").select(*LINE_COLUMNS, F.col("path").alias("source_file"), "loaded_at", F.col(row_no).alias("row_no"))


def add_lines(lines: DataFrame, folder: str, origin: str) -> None:
    """Add ``lines`` to the table as one batch, all or none."""
    spark, batch = lines.sparkSession, str(uuid.uuid4())
    if "row_no" not in lines.columns:
        lines = lines.select(*RAW_LINES_SCHEMA.names, F.lit(None).cast("bigint").alias("row_no"))
    written = f"{folder}/landing/{batch}"
    lines.write.parquet(written)
    if spark.read.schema(STORED_SCHEMA).parquet(written).isEmpty():
        return
    fs, source = file_system(spark, written)
    _, target = file_system(spark, f"{_origin(folder, origin)}/batch={batch}")
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {written} into the raw lines table")
