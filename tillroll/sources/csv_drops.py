"""Landing of CSV drops (one row per file with its whole text) as raw text rows.

Each file's text is parsed inside ``mapInArrow`` with the standard ``csv``
module, which handles quoted fields holding commas, line breaks and doubled
quotes. Files are spread over tasks by path. Records whose field count is
not eight go to a side output in the same pass.
"""

from __future__ import annotations

import itertools
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import LINE_COLUMNS, WORKSHEET_HEADERS, require_columns

PARSED_SCHEMA = (
    "path string, record_no bigint, "
    + ", ".join(f"{c} string" for c in LINE_COLUMNS)
    + ", error string"
)

BYTES_PER_TASK = 64 * 1024 * 1024

#: Rows that a task holds before it hands them on.
ROWS_AT_ONCE = 10_000

# The parse functions run in Python workers, which may not have this package
# on their path: ship them (and the constants they use) by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parse_text(text: str):
    """Yield (record_no, {column: text} or None, error) for each non-empty record after the header."""
    import csv
    import io

    if text.startswith("\ufeff"):
        text = text[1:]
    # a field may be as long as the whole text; the module's own limit would end the file there
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    reader = csv.reader(io.StringIO(text, newline=""), strict=False)
    header = None
    record_no = 0
    for record in reader:
        if header is None:
            header = [WORKSHEET_HEADERS.get(name) for name in record]
            continue
        if not record:
            continue
        record_no += 1
        if len(record) != len(LINE_COLUMNS):
            yield record_no, None, f"expected {len(LINE_COLUMNS)} fields, found {len(record)}"
            continue
        out = dict.fromkeys(LINE_COLUMNS)
        for name, value in zip(header, record):
            if name is not None:
                out[name] = value if value != "" else None
        yield record_no, out, None


def _file_records(path: str, text: str):
    """A row for each record of a file; one that ends the parser is the last, with its error."""
    record_no = 0
    try:
        for record_no, cells, error in _parse_text(text):
            yield {"path": path, "record_no": record_no, **(cells or {}), "error": error}
    except Exception as exc:
        # records before the fault are good; the one it is in is reported
        yield {"path": path, "record_no": record_no + 1, "error": f"{type(exc).__name__}: {exc}"}


def _parse_batches(batches):
    """Parses file by file and hands rows on as they come: a batch can hold all files of a task."""
    import pyarrow as pa

    text = [(c, pa.string()) for c in (*LINE_COLUMNS, "error")]
    schema = pa.schema([("path", pa.string()), ("record_no", pa.int64()), *text])
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            records = _file_records(path.as_py(), content.as_py() or "")
            while rows := list(itertools.islice(records, ROWS_AT_ONCE)):
                yield pa.RecordBatch.from_pylist(rows, schema)


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse every CSV text in a file table (path, content); one pass for rows and rejects."""
    require_columns(files, ["path", "content"], "csv_ingest")
    from .workbooks import spread_files

    sized = files.select("path", "content", F.length("content").alias("chars"))
    return spread_files(sized, "chars").drop("chars").mapInArrow(_parse_batches, PARSED_SCHEMA)


def landed_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).drop("error")


def malformed_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select(
        "path", "record_no", F.col("error").alias("reason")
    )
