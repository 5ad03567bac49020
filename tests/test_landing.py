"""Uploads that land in several runs reach the reports; workbooks and exports keep odd cells.

All rows and files are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, customers
from tillroll.plans import jobs, streams
from tillroll.schema import CSV_FILES_SCHEMA, RAW_LINES_SCHEMA, WORKBOOK_FILES_SCHEMA
from tillroll.session import work_dir
from tillroll.sources import export, workbooks

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
DAY = dt.datetime(2024, 5, 1)


def _line(invoice, customer, quantity="2", day="2024-05-01 10:00:00", price="1.5"):
    return (invoice, "10001", "MUG", quantity, day, price, customer, "France")


def _drop(path, day, *lines):
    return path, DAY + dt.timedelta(days=day), HEADER + "".join(",".join(x) + "\n" for x in lines)


@pytest.fixture
def tables(spark):
    """A tables folder with one invoice line, one unreadable workbook and no CSV drops yet."""
    folder = work_dir(spark, "landing-test")
    spark.createDataFrame([(*_line("1", "7"), "first.xlsx", DAY)], RAW_LINES_SCHEMA).write.parquet(f"{folder}/invoice_lines.parquet")
    spark.createDataFrame([("bad.xlsx", DAY, 3, b"bad")], WORKBOOK_FILES_SCHEMA).write.parquet(f"{folder}/workbook_files.parquet")
    spark.createDataFrame([], CSV_FILES_SCHEMA).write.parquet(f"{folder}/csv_files.parquet")
    return folder


def _upload(spark, tables, *drops):
    spark.createDataFrame(list(drops), CSV_FILES_SCHEMA).write.mode("append").parquet(f"{tables}/csv_files.parquet")


def test_nothing_to_land_gives_an_empty_table(spark):
    folder = work_dir(spark, "empty-landing")
    for name, schema in (("invoice_lines", RAW_LINES_SCHEMA), ("workbook_files", WORKBOOK_FILES_SCHEMA), ("csv_files", CSV_FILES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert jobs.land_uploads(spark, folder).collect() == []


def test_reports_count_uploads_of_every_run_once(spark, tables):
    landed = f"{tables}/landed"
    assert jobs.land_uploads(spark, tables, landed).count() == 1
    _upload(spark, tables, _drop("a.csv", 1, _line("2", "8"), _line("2", "8")))
    assert jobs.land_uploads(spark, tables, landed).count() == 3
    _upload(spark, tables, _drop("b.csv", 2, _line("2", "8"), _line("3", "9"), ("short",)))
    assert jobs.land_uploads(spark, tables, landed).count() == 5
    assert jobs.land_uploads(spark, tables, landed).count() == 5
    kpis = jobs.kpi_summary(spark, landed).first()
    assert (kpis.total_revenue, kpis.unique_customers, kpis.total_orders) == (9.0, 3, 3)
    rows = {r.source_file: tuple(r)[2:] for r in jobs.upload_reconciliation(spark, tables, landed).collect()}
    assert rows == {
        "first.xlsx": (1, 0, 1, 3.0), "bad.xlsx": (0, 0, 0, 0.0), "a.csv": (2, 0, 1, 3.0), "b.csv": (2, 0, 1, 3.0),
    }


def test_rfm_is_right_after_every_upload(spark):
    base = work_dir(spark, "upload-by-upload")
    uploads = [
        [_line("1", "7"), _line("2", "8")],
        [_line("1", "7"), _line("3", "7", day="2024-05-04 09:00:00")],
        [_line("C4", "8", quantity="-5"), _line("5", "9", day="2024-05-03 09:00:00")],
    ]
    for n, lines in enumerate(uploads):
        rows = [(*x, f"{n}.xlsx", DAY + dt.timedelta(days=n)) for x in lines]
        spark.createDataFrame(rows, RAW_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/invoice_lines.parquet")
        kept = streams.rfm_upsert(spark, base, f"{base}/state")
        expected = customers.rfm_table(cleaning.clean_lines(spark.read.parquet(f"{base}/invoice_lines.parquet")))
        assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, expected.collect()))


def test_cohorts_have_a_row_for_every_later_month(spark):
    lines = [_line("1", "7", day="2024-01-05 10:00:00"), _line("2", "8", day="2024-01-09 10:00:00"),
             _line("3", "7", day="2024-03-01 10:00:00"), _line("4", "9", day="2024-03-02 10:00:00"),
             _line("C5", "8", quantity="-1", day="2024-02-02 10:00:00"), _line("6", "8", day="junk")]
    raw = spark.createDataFrame([(*x, "f", DAY) for x in lines], RAW_LINES_SCHEMA)
    found = sorted(tuple(r) for r in customers.cohort_retention(cleaning.clean_lines(raw)).collect())
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert found == [(january, 0, 2, 2, 1.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 0.5), (march, 0, 1, 1, 1.0)]
    assert customers.cohort_retention(cleaning.clean_lines(raw.limit(0))).count() == 0


def test_a_bad_cell_and_missing_places_keep_the_row(spark):
    import io
    import zipfile

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    text = lambda t: f'<c t="inlineStr"><is><t>{t}</t></is></c>'
    rows = ["".join(map(text, ["InvoiceNo", "Quantity", "InvoiceDate"])), text("A1") + "<c><v>6</v></c>" + '<c s="1"><v>99999999999</v></c>']
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{main}"><sheets><sheet name="S" sheetId="1"/></sheets></workbook>')
        book.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>' + "".join(f"<row>{r}</row>" for r in rows) + "</sheetData></worksheet>")
    files = spark.createDataFrame([("x.xlsx", content.getvalue())], "path string, content binary")
    row = workbooks.parse_workbooks(files).first()
    assert (row.error, row.sheet_row, row.invoice_no, row.quantity, row.invoice_date) == (None, 2, "A1", "6", "99999999999")


def test_export_quotes_edge_spaces_and_reads_back(spark):
    texts = [" EDGE ", "", 'a "b", c', "two\r\nlines", "plain", "back\\slash", "end\n", None]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    path = work_dir(spark, "export-test")
    export.write_csv(df.repartition(3), path)
    assert {r.n: r.text for r in export.read_csv(spark, path, df.schema).collect()} == dict(enumerate(texts))
    written = spark.read.text(path, wholetext=True).select(F.col("value")).collect()
    assert all(f.value.startswith("text,n\n") for f in written) and any('" EDGE ",0\n' in f.value for f in written)


def test_training_takes_no_more_customers_than_allowed(spark):
    from tillroll.plans import modelling

    rows = [(str(i), i % 7, 1, float(i), float(i % 2) + i / 1000, 0.5, float(i % 2), i % 2) for i in range(400)]
    segments = spark.createDataFrame(rows, modelling.SEGMENT_COLUMNS)
    folder = work_dir(spark, "bounded-training")
    run = modelling.classify_segments(spark, segments, ["logistic_regression"], 0.25, output=folder, max_train_customers=60)
    assert run.predictions.count() == 100
    assert run.predictions.where("label = prediction").count() > 90
    drawn = modelling.drawn_for_training(segments, 300, 60, 42).count()
    assert 30 < drawn < 110 and modelling.drawn_for_training(segments, 300, 300, 42).count() == 400
