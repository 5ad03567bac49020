"""Hand-worked expectations on a 12-line table built here.

The rows are made up for this test. They pin the rules that give plausible
wrong numbers when broken: cleaning order, typed de-duplication, recency in
whole 24-hour periods, sparse months against dense days, interpolated
quartiles and code-point tie order.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import cleaning, customers, sales
from tillroll.plans import jobs
from tillroll.schema import RAW_LINES_SCHEMA

LOADED = dt.datetime(2011, 5, 1, 6, 0)
ROWS = [
    ("1001", "A", "MUG", "2", "2011-01-30 10:00:00", "5.00", "1.0", "UK"),
    ("1001", "A", "MUG", "2.0", "2011-01-30 10:00:00", "5", "1", "UK"),
    ("1001", "B", None, "1", "2011-01-30 10:00:00", "3.00", "1", "UK"),
    ("1001", "B", "Unknown Description", "1", "2011-01-30 10:00:00", "3.00", "1", "UK"),
    ("C1002", "A", "MUG", "-1", "2011-02-01 18:00:00", "5.00", "1", "UK"),
    ("1003", "A", "MUG", "10", "4/2/2011 9:00", "4.00", "2", "FR"),
    ("1003", "C", 'BAG, "RED" ', "x", "2011-04-02 09:00:00", "7.00", "2", "FR"),
    ("1003", "C", 'BAG, "RED" ', "y", "2011-04-02 09:00:00", "7.00", "2", "FR"),
    ("1004", "A", "MUG", "100", "2011-05-01 09:00:00", "5.00", None, "UK"),
    ("C1005", "A", "MUG", "-3", "2011-01-31 12:00:00", "5.00", "3", "DE"),
    (None, "D", "PEN", "4", "garbage", "2.00", "4", None),
    ("1006", "D", "PEN", "5", "2011-01-31 08:00:00", None, "GUEST", "DE"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([r + ("upload_1.xlsx", LOADED) for r in ROWS], RAW_LINES_SCHEMA)


@pytest.fixture(scope="module")
def tx(raw):
    return cleaning.clean_lines(raw).cache()


def test_cleaning_keeps_nine_lines(tx):
    rows = tx.collect()
    assert len(rows) == 9
    # The typed duplicate (2 vs 2.0, 1.0 vs 1) and the filled description collapse.
    assert sum(1 for r in rows if r.invoice_no == "1001") == 2
    # Lines differing only in junk quantity both survive, with quantity 0.
    bags = [r for r in rows if r.stock_code == "C"]
    assert len(bags) == 2 and all(r.quantity == Decimal("0.000") for r in bags)
    assert bags[0].description == 'BAG, "RED" '
    # Null invoice number becomes 'nan'; a bad date stays as a null time.
    pen = [r for r in rows if r.invoice_no == "nan"]
    assert len(pen) == 1 and pen[0].invoice_date is None and pen[0].country is None
    guest = [r for r in rows if r.customer_id == "GUEST"]
    assert guest[0].unit_price == Decimal("0.0000") and guest[0].total_sales == 0
    # Month-first text is parsed.
    assert dt.datetime(2011, 4, 2, 9, 0) in {r.invoice_date for r in rows}


def test_kpis(tx):
    k = sales.kpi_summary(tx).first()
    assert k.total_revenue == 41.0
    assert k.unique_customers == 5
    assert k.total_orders == 6
    assert (k.first_date, k.last_date) == (dt.date(2011, 1, 30), dt.date(2011, 4, 2))


def test_monthly_is_sparse(tx):
    got = {r.invoice_month: r.total_sales for r in sales.monthly_sales(tx).collect()}
    assert got == {dt.date(2011, 1, 1): -2.0, dt.date(2011, 2, 1): -5.0, dt.date(2011, 4, 1): 40.0}


def test_daily_is_dense(tx):
    rows = sales.daily_sales(tx).collect()
    assert len(rows) == 63
    assert sum(r.y for r in rows) == 33.0
    assert sum(1 for r in rows if r.y == 0) == 59


def test_price_demand(tx):
    got = {
        (r.description, float(r.unit_price), float(r.quantity))
        for r in sales.price_demand_points(tx).collect()
    }
    assert got == {("MUG", 4.0, 10.0), ("MUG", 5.0, 2.0), ("PEN", 2.0, 4.0), ("Unknown Description", 3.0, 1.0)}


def test_rfm(tx):
    got = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in customers.rfm_table(tx).collect()}
    # Customer 1: 60 whole days (a calendar-boundary count would give 61).
    assert got == {"1": (60, 2, 8.0), "2": (1, 1, 40.0), "4": (0, 1, 8.0)}


def test_clv_summary(tx):
    s = customers.clv_summary(customers.clv_proxy(customers.rfm_table(tx))).first()
    assert s["count"] == 3
    assert s["mean"] == pytest.approx(18.666667, abs=1e-6)
    assert s["std"] == pytest.approx(18.475209, abs=1e-6)
    assert (s["min"], s["q25"], s["q50"], s["q75"], s["max"]) == (8.0, 8.0, 8.0, 24.0, 40.0)


def test_top_countries_and_products(tx):
    countries = [(r.country, r.total_sales) for r in sales.top_countries(tx).collect()]
    assert countries == [("FR", 40.0), ("UK", 8.0), ("DE", -15.0)]
    products = [(r.description, r.total_sales) for r in sales.top_products(tx).collect()]
    assert products == [("MUG", 30.0), ("PEN", 8.0), ("Unknown Description", 3.0), ('BAG, "RED" ', 0.0)]


def test_quality_report_and_quarantine(raw):
    report = {r.column_name: (r.null_rows, r.invalid_rows) for r in cleaning.line_quality_report(raw).collect()}
    assert report["quantity"] == (0, 2)
    assert report["invoice_date"] == (0, 1)
    assert report["unit_price"] == (1, 0)
    assert report["customer_id"] == (1, 1)
    assert report["duplicate_rows"] == (0, 0)
    reasons = sorted(r.reason for r in cleaning.rejected_lines(raw).collect())
    assert reasons == ["bad_date", "bad_price", "bad_quantity", "bad_quantity", "no_customer"]


def _line(price="1", quantity="1", date="2024-01-01 00:00:00", customer="7"):
    return ("A1", "10001", "LAMP", quantity, date, price, customer, "Spain", "f", None)


def test_numbers_compare_without_rounding(spark):
    rows = [_line("1.00001"), _line("1.00002"), _line("2.50"), _line("+02.5"), _line("0"), _line("-0.0"), _line("100"), _line("1")]
    raw = spark.createDataFrame(rows, RAW_LINES_SCHEMA)
    assert cleaning.clean_lines(raw).count() == 6


def test_text_with_a_line_break_at_its_end_is_no_value(spark):
    raw = spark.createDataFrame([_line(quantity="12\n", date="2024-01-01 00:00:00\n", customer="7.0\n")], RAW_LINES_SCHEMA)
    line = cleaning.clean_lines(raw).first()
    assert (line.quantity, line.invoice_date, line.customer_id) == (0, None, "7.0\n")


def test_missing_column_fails_the_report(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/invoice_lines.parquet")
    lines.drop("unit_price").write.parquet(f"{tmp_path}/invoice_lines.parquet")
    with pytest.raises(ValueError, match="unit_price"):
        jobs.line_quality_report(spark, str(tmp_path))
