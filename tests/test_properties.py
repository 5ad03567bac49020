"""Property tests: random dirty lines (made up here) against the reference SQL.

Cleaning, KPIs and RFM must equal the DuckDB statements on any input, and
must not change with partitioning or with the session time zone.
"""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same_rows
from tillroll.operators import cleaning, customers, sales
from tillroll.operators import reference_sql as ref
from tillroll.schema import RAW_LINES_SCHEMA
from tillroll.session import work_dir

numbers = st.one_of(
    st.none(),
    st.sampled_from(["2", "2.0", "+2", "-1", "0", "0.00", "10.500", "x", "NaN", " 3", "1e3", "007"]),
)
times = st.one_of(
    st.none(),
    st.sampled_from([
        "2024-03-10 02:30:00", "2024-03-10 23:59:59", "2024-02-30 10:00:00", "0000-00-00 00:00:00",
        "3/10/2024 2:30", "12/31/2024 23:59", "2/29/2023 1:00", "not a date", "2024-3-1 1:00:00",
        "2024-11-03 01:30:00", "1/1/2025 0:05",
    ]),
)
ids = st.one_of(st.none(), st.sampled_from(["12345.0", "12345", "012345", "-7", "-0.5", "GUEST", "9.99", "12346"]))
texts = st.one_of(st.none(), st.sampled_from(["MUG", "mug", "MUG ", "Unknown Description", "BAG, \"RED\""]))
codes = st.one_of(st.none(), st.sampled_from(["10001", "A1", "C10001", "SHIP"]))
countries = st.one_of(st.none(), st.sampled_from(["Germany", "germany", "Germany ", "France"]))
line = st.tuples(codes, codes, texts, numbers, times, numbers, ids, countries)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_random_lines_match_reference(spark, rows):
    loaded = dt.datetime(2025, 1, 1, 6, 0)
    raw = spark.createDataFrame([r + ("u.xlsx", loaded) for r in rows], RAW_LINES_SCHEMA)
    folder = work_dir(spark, "property")
    raw.coalesce(1).write.parquet(f"{folder}/invoice_lines.parquet")
    landed = spark.read.schema(RAW_LINES_SCHEMA).parquet(f"{folder}/invoice_lines.parquet")
    tx = cleaning.clean_lines(landed)
    assert_same_rows(tx, folder, ref.CLEAN_LINES_SQL)
    assert_same_rows(sales.kpi_summary(tx), folder, ref.KPI_SUMMARY_SQL)
    assert_same_rows(customers.rfm_table(tx), folder, ref.RFM_TABLE_SQL)
    assert_same_rows(cleaning.line_quality_report(landed), folder, ref.LINE_QUALITY_REPORT_SQL)
    assert_same_rows(cleaning.rejected_lines(landed), folder, ref.REJECTED_LINES_SQL)


def test_partitioning_and_time_zone_do_not_matter(spark, sf001):
    from tillroll.sources.tables import read_invoice_lines

    raw = read_invoice_lines(spark, sf001)

    def results(df):
        tx = cleaning.clean_lines(df)
        return (
            sorted(map(tuple, sales.kpi_summary(tx).collect())),
            sorted(map(tuple, customers.rfm_table(tx).collect())),
            sorted(map(tuple, sales.daily_sales(tx).collect())),
            sorted(map(tuple, sales.monthly_sales(tx).collect())),
        )

    base = results(raw)
    assert results(raw.repartition(7)) == base
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert results(raw) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert os.path.isdir(sf001)
