"""Landing of uploaded ``.xlsx`` workbooks as raw text rows.

A workbook is a zip of XML parts and cannot be split, so parallelism is
across files: the file table is spread over tasks by path and each task
parses its files inside ``mapInArrow`` (standard-library ``zipfile`` and
``xml.etree``), streaming the sheet with ``iterparse``. A file that does not
open yields no rows and one error row; it never stops the job. Parsed rows
and error rows come out of the same pass and are written once, so the parse
is not repeated for the two outputs.

Cell text rules: text cells as stored; numbers in shortest round-trip
decimal form without a fraction when integral; date-formatted numbers as
'YYYY-MM-DD HH:MM:SS' under the workbook's own date system (1900 or 1904),
rounded to the nearest second; missing cells null.
"""

from __future__ import annotations

import itertools
import math
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import LINE_COLUMNS, WORKSHEET_HEADERS, require_columns

PARSED_SCHEMA = (
    "path string, sheet_row bigint, "
    + ", ".join(f"{c} string" for c in LINE_COLUMNS)
    + ", error string"
)

# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36,
                   45, 46, 47, 50, 51, 52, 53, 54, 55, 56, 57, 58}

BYTES_PER_TASK = 64 * 1024 * 1024

#: Parsed rows that a task holds as Python objects.
ROWS_AT_ONCE = 2_000

# The parse functions run in Python workers, which may not have this package
# on their path: ship them (and the constants they use) by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parse_workbook(content: bytes):
    """Yield (sheet_row, {column: text}) for each data row of the first sheet."""
    import datetime as dt
    import io
    import posixpath
    import re
    import xml.etree.ElementTree as ET
    import zipfile
    from decimal import Decimal

    main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
    pkg_rel = "{http://schemas.openxmlformats.org/package/2006/relationships}"

    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = book.find(f"{main}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    first_sheet = book.find(f"{main}sheets/{main}sheet")
    if first_sheet is None:
        raise ValueError("workbook has no sheets")
    rid = first_sheet.get(f"{rel_ns}id")
    target = None
    if "xl/_rels/workbook.xml.rels" in names:
        for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).iter(f"{pkg_rel}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
    if target is None:
        target = "worksheets/sheet1.xml"
    sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))

    def text_of(node):
        return "".join(t.text or "" for t in node.iter(f"{main}t"))

    shared = []
    if "xl/sharedStrings.xml" in names:
        for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{main}si"):
            shared.append("".join(t.text or "" for t in si.iter(f"{main}t") if t is not None))

    date_styles = set()
    if "xl/styles.xml" in names:
        styles = ET.fromstring(zf.read("xl/styles.xml"))
        custom = {}
        fmts = styles.find(f"{main}numFmts")
        if fmts is not None:
            for f in fmts.iter(f"{main}numFmt"):
                code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", f.get("formatCode", ""))
                custom[int(f.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code, re.I))
        xfs = styles.find(f"{main}cellXfs")
        if xfs is not None:
            for i, xf in enumerate(xfs.iter(f"{main}xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in DATE_FORMAT_IDS or custom.get(fid, False):
                    date_styles.add(i)

    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)

    def date_text(serial: float) -> str:
        if not date1904 and serial < 61:
            serial += 1  # the 1900 system counts a 29 February 1900 that never was
        seconds = math.floor(serial * 86400.0 + 0.5)
        return (base + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")

    def number_text(raw: str) -> str:
        x = float(raw)
        if x.is_integer():
            return str(int(x))
        r = repr(x)
        return format(Decimal(r), "f") if ("e" in r or "E" in r) else r

    def column_number(ref: str) -> int:
        number = 0
        for ch in ref:
            if ch.isalpha():
                number = number * 26 + ord(ch.upper()) - 64
        return number

    def cell_text(c):
        kind, v = c.get("t", "n"), c.find(f"{main}v")
        if kind == "inlineStr":
            node = c.find(f"{main}is")
            return text_of(node) if node is not None else None
        if v is None or v.text is None:
            return None
        try:
            if kind == "s":
                return shared[int(v.text)]
            if kind == "b":
                return "TRUE" if v.text.strip() == "1" else "FALSE"
            if kind == "d":
                return v.text.replace("T", " ")[:19]
            if kind == "n":
                return date_text(float(v.text)) if int(c.get("s", "0")) in date_styles else number_text(v.text)
        except (ValueError, OverflowError, IndexError):
            pass  # no such date, number or text: the cell stays as it is written
        return v.text

    header, r = None, 0
    with zf.open(sheet_path) as stream:
        for _, row in ET.iterparse(stream):
            if row.tag != f"{main}row":
                continue
            r = int(row.get("r", r + 1))  # rows and cells may leave out where they are
            cells, at = {}, 0
            for c in row.iter(f"{main}c"):
                at = column_number(c.get("r", "")) or at + 1
                value = cell_text(c)
                if value is not None:
                    cells[at] = value
            row.clear()
            if header is None:
                header = {place: WORKSHEET_HEADERS.get(name) for place, name in cells.items()}
                continue
            if not cells:
                continue
            out = dict.fromkeys(LINE_COLUMNS)
            for place, value in cells.items():
                name = header.get(place)
                if name is not None:
                    out[name] = value
            yield r, out


def _parse_batches(batches):
    """Parses file by file; rows wait as Arrow columns until their file has ended without a fault."""
    import pyarrow as pa

    text = [(c, pa.string()) for c in (*LINE_COLUMNS, "error")]
    schema = pa.schema([("path", pa.string()), ("sheet_row", pa.int64()), *text])
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            path, parsed = path.as_py(), []
            try:
                rows = ({"path": path, "sheet_row": r, **cells} for r, cells in _parse_workbook(content.as_py()))
                while some := list(itertools.islice(rows, ROWS_AT_ONCE)):
                    parsed.append(pa.RecordBatch.from_pylist(some, schema))
            except Exception as exc:
                parsed = [pa.RecordBatch.from_pylist([{"path": path, "error": f"{type(exc).__name__}: {exc}"}], schema)]
            yield from parsed


def spread_files(files: DataFrame, size_column: str = "length") -> DataFrame:
    """Spread a file table over tasks by path, about 64 MB of content per task.

    Only the path and size columns are read to plan this. When the input
    already has at least that many partitions it is left as it is, so large
    inputs are not shuffled just to be parsed.
    """
    stats = files.agg(F.count(F.lit(1)).alias("n"), F.sum(size_column).alias("bytes")).first()
    n_files = int(stats["n"] or 0)
    by_size = -(-int(stats["bytes"] or 0) // BYTES_PER_TASK)
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(n_files, max(by_size, parallelism)))
    if files.rdd.getNumPartitions() >= tasks:
        return files
    return files.repartition(tasks, "path")


def read_upload_folder(spark, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """A folder of uploaded workbooks as a binary-file listing (path, modification_time, length, content)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Parse every workbook in a binary-file listing (path, content, length).

    Returns data rows (``error`` null) and one row per unreadable file
    (``error`` set, ``sheet_row`` null) from a single pass.
    """
    require_columns(files, ["path", "content"], "workbook_ingest")
    if "length" not in files.columns:
        files = files.withColumn("length", F.length("content"))
    return spread_files(files.select("path", "content", "length")).mapInArrow(
        _parse_batches, PARSED_SCHEMA
    )


def landed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).drop("error")


def unreadable_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
