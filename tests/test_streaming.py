"""Incremental jobs: uploads landing over time, a stop and a restart, against batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, customers, sales
from tillroll.session import table_path, work_dir
from tillroll.sources.tables import read_invoice_lines
from tillroll.streaming import incremental


@pytest.fixture(scope="module")
def uploads(spark, sf001):
    """The sf0.001 lines split by load time into two waves of upload files."""
    raw = read_invoice_lines(spark, sf001).cache()
    cut = raw.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    return raw, raw.where(F.col("loaded_at") <= cut), raw.where(F.col("loaded_at") > cut)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stop_and_restart_without_loss_or_repeats(spark, uploads):
    raw, first, second = uploads
    base = work_dir(spark, "stream-test")
    landing = f"{base}/landing"
    first.repartition(4).write.parquet(f"{landing}/wave1")
    clean_table, ckpt = f"{base}/clean", f"{base}/ck/clean"

    def run_clean():
        stream = incremental.landed_lines_stream(spark, landing + "/*", max_files_per_trigger=2)
        return incremental.clean_lines_stream(spark, stream, clean_table, ckpt)

    part = run_clean()
    assert _rows(part) == _rows(cleaning.clean_lines(first))
    rfm_first = incremental.rfm_upsert(spark, incremental.clean_lines_as_stream(spark, clean_table),
                                       f"{base}/rfm", f"{base}/ck/rfm")
    assert _rows(rfm_first) == _rows(customers.rfm_table(cleaning.clean_lines(first)))

    # The second wave lands (including re-sent rows), then the jobs restart.
    second.repartition(3).write.parquet(f"{landing}/wave2")
    everything = run_clean()
    assert _rows(everything) == _rows(cleaning.clean_lines(raw))
    rfm_all = incremental.rfm_upsert(spark, incremental.clean_lines_as_stream(spark, clean_table),
                                     f"{base}/rfm", f"{base}/ck/rfm")
    assert _rows(rfm_all) == _rows(customers.rfm_table(cleaning.clean_lines(raw)))

    # A restart with nothing new changes nothing.
    assert _rows(run_clean()) == _rows(everything)

    daily = incremental.daily_sales_stream(spark, incremental.clean_lines_as_stream(spark, clean_table),
                                           f"{base}/daily", f"{base}/ck/daily")
    batch_daily = sales.daily_sales(cleaning.clean_lines(raw)).join(daily.select("ds"), "ds", "semi")
    assert daily.count() == batch_daily.count() and daily.exceptAll(batch_daily).count() == 0
    kpi = incremental.kpi_summary_stream(spark, incremental.clean_lines_as_stream(spark, clean_table),
                                         f"{base}/kpi", f"{base}/ck/kpi")
    assert _rows(kpi) == _rows(sales.kpi_summary(cleaning.clean_lines(raw)))


def test_single_landed_file_is_a_stream_source(spark, sf001):
    stream = incremental.landed_lines_stream(spark, table_path(sf001, "invoice_lines"))
    assert stream.isStreaming


def test_kpi_state_grows_with_invoices_not_lines(spark, uploads):
    clean = cleaning.clean_lines(uploads[0])
    base = work_dir(spark, "kpi-state")
    clean.write.parquet(f"{base}/clean")
    kpi = incremental.kpi_summary_stream(spark, incremental.clean_lines_as_stream(spark, f"{base}/clean"), f"{base}/kpi", f"{base}/ck").first()
    operators = [r.operatorId for r in spark.read.format("state-metadata").load(f"{base}/ck").select("operatorId").distinct().collect()]
    kept = sum(spark.read.format("statestore").option("operatorId", i).load(f"{base}/ck").count() for i in operators)
    pairs = clean.select("customer_id", "invoice_no").distinct().count()
    assert kept == pairs + kpi.unique_customers + kpi.total_orders + 1
