"""Typing errors planted in sales lines that are made up for this test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tillroll.operators.suspects import suspicious_sales_lines
from tillroll.schema import CLEAN_LINES_SCHEMA


def _line(invoice, product, customer, units, price):
    units, price = Decimal(str(round(units, 3))), Decimal(str(round(price, 2)))
    return (str(invoice), "10001", product, units, dt.datetime(2024, 1, 1), price, customer, "France", units * price)


def test_planted_errors_are_named_and_habits_are_left_alone(spark):
    rng, rows, planted = random.Random(5), [], {}
    for i in range(6000):
        product, customer = rng.randrange(20), rng.randrange(30)
        price = 900.0 if product == 0 else 2.0 + product  # one product is always dear
        units = (200 if customer == 0 else 1) * rng.choice([2, 3, 4, 6])  # one customer always buys in bulk
        if i % 500 == 0:
            column, factor = [("unit_price", 100), ("unit_price", 0.01), ("quantity", 100)][i // 500 % 3]
            planted[str(i)] = (column, price if column == "unit_price" else units)
            price, units = (price * factor, units) if column == "unit_price" else (price, units * factor)
        rows.append(_line(i, f"P{product}", f"C{customer}", units, price))
    rows += [_line("return", "P1", "C1", -5000, 3), _line("free", "P1", "C1", 5000, 0)]
    got = {r.invoice_no: r for r in suspicious_sales_lines(spark.createDataFrame(rows, CLEAN_LINES_SCHEMA)).collect()}
    assert {i: r.suspect for i, r in got.items()} == {i: column for i, (column, _) in planted.items()}
    assert all(1 / 3 < got[i].usual_value / usual < 3 for i, (_, usual) in planted.items())
    given = {r[0]: r for r in rows}
    assert all(tuple(r)[:9] == given[i] for i, r in got.items())


def test_no_lines_give_no_suspects(spark):
    assert suspicious_sales_lines(spark.createDataFrame([], CLEAN_LINES_SCHEMA)).collect() == []
