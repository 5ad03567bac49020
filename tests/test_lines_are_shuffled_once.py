"""Jobs over many lines: what they shuffle, hold and clean, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, sales
from tillroll.plans import inputs, jobs, modelling
from tillroll.schema import RAW_LINES_SCHEMA
from tillroll.sources import csv_drops


@pytest.fixture(scope="module")
def raw(spark):
    loaded = dt.datetime(2024, 3, 1)
    rows = [
        (str(i), "10001", f"P{i % 3}", str(1 + i % 4), f"2024-0{1 + i % 2}-03 10:00:00", f"{1 + i % 5}.5", f"{i % 7}.0", "France", "a", loaded)
        for i in range(60)
    ]
    return spark.createDataFrame(rows + rows[:5], RAW_LINES_SCHEMA)


def _below_first_shuffle(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.rindex("Exchange hashpartitioning"):]


@pytest.mark.parametrize("step", [cleaning.clean_lines, cleaning.line_quality_report])
def test_lines_are_not_collected_before_they_are_shuffled(raw, step):
    assert "Aggregate" not in _below_first_shuffle(step(raw))


def test_overview_reads_stored_totals(raw):
    found = sales.sales_overview(cleaning.clean_lines(raw))
    assert "invoice_no" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.section, r.label) for r in found.collect()} == {
        ("month", "2024-01"), ("month", "2024-02"), ("country", "France"), ("product", "P0"), ("product", "P1"), ("product", "P2"),
    }


@pytest.mark.parametrize("job", [jobs.business_recommendations, jobs.churn_prediction])
def test_lines_are_cleaned_once(spark, sf001, monkeypatch, job):
    cleaned = []

    def clean_tx(*args):
        cleaned.append(args)
        return cleaning.clean_lines(inputs.read_invoice_lines(spark, sf001))

    for module in (inputs, jobs, modelling):
        monkeypatch.setattr(module, "clean_tx", clean_tx)
    modelling.forget_runs()
    assert job(spark, sf001).count() and len(cleaned) == 1


def test_rows_of_a_csv_file_are_handed_on_as_they_are_parsed(monkeypatch):
    monkeypatch.setattr(csv_drops, "ROWS_AT_ONCE", 2)
    text = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n" + "1,2,3,4,5,6,7,\n" * 4 + "1,2\n"
    files = pa.RecordBatch.from_pydict({"path": ["a", "b"], "content": [text, None]})
    found = [b.to_pylist() for b in csv_drops._parse_batches([files])]
    assert [len(b) for b in found] == [2, 2, 1]
    assert (found[0][0]["invoice_no"], found[0][0]["country"], found[2][0]["error"]) == ("1", None, "expected 8 fields, found 2")


def test_tasks_that_compare_lines_grow_in_number_not_in_size(raw, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 3)
    many = cleaning.clean_lines(raw, raw.count())
    assert many.rdd.getNumPartitions() == 22
    assert sorted(map(str, many.collect())) == sorted(map(str, cleaning.clean_lines(raw).collect()))


def test_lines_of_an_invoice_stay_together(spark, raw):
    lines = raw.withColumn("invoice_no", F.lit("7")).withColumn("invoice_date", F.lit("2024-01-03 10:00:00"))
    clean = cleaning.clean_lines(lines, 4_000_000)
    assert clean.select(F.spark_partition_id()).distinct().count() == 1 < clean.count()


def test_features_need_one_pass_over_the_lines(spark, raw, monkeypatch):
    cut, passes = modelling.cut_lineage, []
    monkeypatch.setattr(modelling, "cut_lineage", lambda df: passes.append(df._jdf.queryExecution().optimizedPlan().toString()) or cut(df))
    lines = raw.withColumn("customer_id", F.concat(F.lit("1"), "invoice_no"))
    features, _ = modelling.features_from_lines(cleaning.clean_lines(lines))
    assert features.count() and sum(p.count("RepartitionByExpression") for p in passes) == 1
