"""Workbook and CSV landing, and the CSV export round trip, on files built here.

All file contents are made up for these tests; one workbook is deliberately
truncated so that it cannot be opened.
"""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile
from decimal import Decimal

import pyarrow as pa

from tillroll.schema import CLEAN_LINES_SCHEMA
from tillroll.sources import csv_drops, export, workbooks
from tillroll.session import work_dir

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
HEADERS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def _xlsx(rows, date1904=False) -> bytes:
    """A minimal workbook: headers and descriptions as shared strings, stock codes inline."""
    shared = list(HEADERS)

    def sst(text):
        if text not in shared:
            shared.append(text)
        return shared.index(text)

    def cell(ref, value, kind):
        if value is None:
            return ""
        if kind == "s":
            return f'<c r="{ref}" t="s"><v>{sst(value)}</v></c>'
        if kind == "inline":
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        if kind == "date" and not value[0].isdigit():
            return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        if kind == "date":
            return f'<c r="{ref}" s="1"><v>{value}</v></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'

    sheet_rows = ["<row r=\"1\">" + "".join(cell(f"{chr(65 + i)}1", h, "s") for i, h in enumerate(HEADERS)) + "</row>"]
    kinds = ["num", "inline", "s", "num", "date", "num", "num", "s"]
    for n, values in enumerate(rows, start=2):
        cells = "".join(cell(f"{chr(65 + i)}{n}", v, kinds[i]) for i, v in enumerate(values))
        sheet_rows.append(f'<row r="{n}">{cells}</row>')
    sheet = f'<?xml version="1.0"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>'
    sst_xml = f'<?xml version="1.0"?><sst xmlns="{MAIN}">' + "".join(
        f"<si><t>{s}</t></si>" for s in shared
    ) + "</sst>"
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    book = (
        f'<?xml version="1.0"?><workbook xmlns="{MAIN}" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'{pr}<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    )
    styles = (
        f'<?xml version="1.0"?><styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
        '<xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", sst_xml)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_workbook_ingest(spark):
    # 2011-01-30 10:00:00 is serial 40573.41666... in the 1900 system and 39111.41666... in 1904.
    rows_1900 = [
        ("1001", "A", "MUG", "2", "40573.416666666664", "3.80", "12164.0", "UK"),
        ("1002", "B", None, "-1", "not a date", "5", None, "UK"),
    ]
    rows_1904 = [("1003", "C", "PEN", "4", "39111.416666666664", "0.5", "7", None)]
    good_1900 = _xlsx(rows_1900)
    files = spark.createDataFrame(
        [
            ("up/a.xlsx", dt.datetime(2024, 1, 1), len(good_1900), bytearray(good_1900)),
            ("up/b.xlsx", dt.datetime(2024, 1, 2), 0, bytearray(_xlsx(rows_1904, date1904=True))),
            ("up/broken.xlsx", dt.datetime(2024, 1, 3), 10, bytearray(good_1900[: len(good_1900) // 2])),
        ],
        "path string, modification_time timestamp_ntz, length bigint, content binary",
    )
    parsed = workbooks.parse_workbooks(files).cache()
    rows = {(r.path, r.sheet_row): r for r in workbooks.landed_rows(parsed).collect()}
    assert set(rows) == {("up/a.xlsx", 2), ("up/a.xlsx", 3), ("up/b.xlsx", 2)}
    first = rows[("up/a.xlsx", 2)]
    assert (first.invoice_no, first.stock_code, first.description, first.quantity) == ("1001", "A", "MUG", "2")
    assert (first.invoice_date, first.unit_price, first.customer_id) == ("2011-01-30 10:00:00", "3.8", "12164")
    second = rows[("up/a.xlsx", 3)]
    assert second.description is None and second.customer_id is None
    assert second.invoice_date == "not a date"
    assert rows[("up/b.xlsx", 2)].invoice_date == "2011-01-30 10:00:00"
    assert rows[("up/b.xlsx", 2)].country is None
    bad = workbooks.unreadable_files(parsed).collect()
    assert [r.path for r in bad] == ["up/broken.xlsx"] and bad[0].reason


def test_csv_ingest(spark):
    text = (
        "\ufeffInvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n"
        '1,A,"BAG, ""RED"" ",2,2011-01-30 10:00:00,1.50,12,UK\r\n'
        '2,B,"TWO\nLINES",,2011-01-30 10:00:00,1.50,,UK\r\n'
        "3,C,SHORT,1\r\n"
        "4,D, PAD ,1,2011-01-30 10:00:00,1.50,12,UK\r\n"
    )
    files = spark.createDataFrame([("d/x.csv", dt.datetime(2024, 1, 1), text)],
                                  "path string, modification_time timestamp_ntz, content string")
    parsed = csv_drops.parse_csv_files(files).cache()
    rows = {r.record_no: r for r in csv_drops.landed_records(parsed).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1].description == 'BAG, "RED" '
    assert rows[2].description == "TWO\nLINES" and rows[2].quantity is None and rows[2].customer_id is None
    assert rows[4].description == " PAD "
    bad = csv_drops.malformed_records(parsed).collect()
    assert [(r.path, r.record_no) for r in bad] == [("d/x.csv", 3)]


def test_csv_export_round_trip(spark):
    rows = [
        ("1", "A", 'BAG, "RED" ', Decimal("0.000"), dt.datetime(2011, 1, 30, 10), Decimal("0.0000"), "1", " UK", Decimal("0E-7")),
        ("nan", "B", "TWO\nLINES", Decimal("-3.500"), None, Decimal("2.1250"), "GUEST", None, Decimal("-7.4375000")),
        ("2", "C", "", Decimal("12000.000"), dt.datetime(2011, 2, 1), Decimal("1.0000"), "2", "FR ", Decimal("12000.0000000")),
    ]
    tx = spark.createDataFrame(rows, CLEAN_LINES_SCHEMA)
    path = work_dir(spark, "export-test")
    back = export.export_clean_lines(tx, path)
    assert sorted(back.collect(), key=str) == sorted(tx.collect(), key=str)
    written = "".join(r.value for r in spark.read.text(path).collect())
    assert "E-7" not in written and '"BAG, ""RED"" "' in written and ',"",' in written


def test_very_long_csv_field_keeps_every_row(spark):
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    text = header + "1,A,x,1,,1,7,Spain\n2,A," + "y" * 200_000 + ",1,,1,7,Spain\n3,A,z,1,,1,7,Spain\n"
    parsed = csv_drops.parse_csv_files(spark.createDataFrame([("f", text)], "path string, content string"))
    assert sorted(r.invoice_no for r in csv_drops.landed_records(parsed).collect()) == ["1", "2", "3"]


def test_long_workbook_is_not_held_as_python_rows():
    # invoice lines made up for this test
    lines = [(str(i), f"S{i}", "MUG", "2", "40573.5", "3.80", f"{i}.0", "UK") for i in range(10_000)]
    files = pa.RecordBatch.from_pydict({"path": ["long.xlsx"], "content": [_xlsx(lines)]})
    tracemalloc.start()
    try:
        n = sum(len(rows) for rows in workbooks._parse_batches([files]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 10_000 and peak < 9e6
