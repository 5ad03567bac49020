"""CSV export of clean lines: a folder of CSV files that reads back unchanged.

Format: a header line in every file, comma separator, fields holding a comma, quote,
line break or edge space in double quotes with quotes doubled, text never trimmed,
timestamps as 'yyyy-MM-dd HH:mm:ss', null as an empty field and empty text as "",
decimals in plain notation. Spark's CSV writer has no such rule for edge spaces, so the
lines are built as a column and written as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import CLEAN_LINES_SCHEMA

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "multiLine": "true",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

NEEDS_QUOTES = r'^$|^\s|\s\z|[,"\r\n]'


def _field(column: T.StructField) -> Column:
    value = F.col(column.name)
    if isinstance(column.dataType, T.TimestampNTZType):
        value = F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(NEEDS_QUOTES), quoted).otherwise(text), F.lit(""))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files at ``path`` (the folder must not exist)."""
    line = F.concat_ws(",", *[_field(f) for f in df.schema.fields])
    # the low 33 bits number the rows of a partition, and each partition becomes one file
    first_row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    header = F.when(first_row, F.lit(",".join(df.columns) + "\n")).otherwise("")
    df.select(F.concat(header, line).alias("value")).write.option("lineSep", "\n").text(path)


# What a quoted empty field ("") reads as, before it is mapped back to ''. An
# unquoted empty field is null; without the marker both would read as null.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType = CLEAN_LINES_SCHEMA) -> DataFrame:
    """Read a folder written by ``write_csv`` back with its schema."""
    reader = spark.read.schema(schema)
    df = reader.options(**READ_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def export_clean_lines(tx: DataFrame, path: str) -> DataFrame:
    """Write the clean lines as CSV at ``path`` and return the rows read back."""
    write_csv(tx, path)
    return read_csv(tx.sparkSession, path, CLEAN_LINES_SCHEMA)
