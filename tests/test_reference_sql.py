"""Every query with reference SQL matches DuckDB on the shared tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from tillroll.operators import reference_sql as ref
from tillroll.plans import jobs, streams

CASES = {
    "clean_lines": (jobs.clean_lines, ref.CLEAN_LINES_SQL),
    "positive_sales_lines": (jobs.positive_sales_lines, ref.POSITIVE_SALES_LINES_SQL),
    "raw_preview": (jobs.raw_preview, ref.RAW_PREVIEW_SQL),
    "line_quality_report": (jobs.line_quality_report, ref.LINE_QUALITY_REPORT_SQL),
    "rejected_lines": (jobs.rejected_lines, ref.REJECTED_LINES_SQL),
    "kpi_summary": (jobs.kpi_summary, ref.KPI_SUMMARY_SQL),
    "monthly_sales": (jobs.monthly_sales, ref.MONTHLY_SALES_SQL),
    "monthly_sales_by_country": (jobs.monthly_sales_by_country, ref.MONTHLY_SALES_BY_COUNTRY_SQL),
    "daily_sales": (jobs.daily_sales, ref.DAILY_SALES_SQL),
    "top_countries": (jobs.top_countries, ref.TOP_COUNTRIES_SQL),
    "top_products": (jobs.top_products, ref.TOP_PRODUCTS_SQL),
    "price_demand_points": (jobs.price_demand_points, ref.PRICE_DEMAND_POINTS_SQL),
    "sales_overview": (jobs.sales_overview, ref.SALES_OVERVIEW_SQL),
    "rfm_table": (jobs.rfm_table, ref.RFM_TABLE_SQL),
    "rfm_preview": (jobs.rfm_preview, ref.RFM_PREVIEW_SQL),
    "clv_proxy": (jobs.clv_proxy, ref.CLV_PROXY_SQL),
    "clv_summary": (jobs.clv_summary, ref.CLV_SUMMARY_SQL),
    "rfm_log_features": (jobs.rfm_log_features, ref.RFM_LOG_FEATURES_SQL),
    "rfm_scaled_features": (jobs.rfm_scaled_features, ref.RFM_SCALED_FEATURES_SQL),
    "churn_flags": (jobs.churn_flags, ref.CHURN_FLAGS_SQL),
    "price_elasticity": (jobs.price_elasticity, ref.PRICE_ELASTICITY_SQL),
    "price_recommendations": (jobs.price_recommendations, ref.PRICE_RECOMMENDATIONS_SQL),
    "seasonal_profile": (jobs.seasonal_profile, ref.SEASONAL_PROFILE_SQL),
    "cross_sell_pairs": (jobs.cross_sell_pairs, ref.CROSS_SELL_PAIRS_SQL),
    "clean_csv_export": (jobs.clean_csv_export, ref.CLEAN_LINES_SQL),
    "clean_lines_stream": (streams.clean_lines_stream, ref.CLEAN_LINES_SQL),
    "kpi_summary_stream": (streams.kpi_summary_stream, ref.KPI_SUMMARY_SQL),
    "country_revenue_stream": (streams.country_revenue_stream, ref.COUNTRY_REVENUE_SQL),
    "daily_sales_stream": (streams.daily_sales_stream, ref.DATED_DAILY_SALES_SQL),
    "rfm_upsert": (streams.rfm_upsert, ref.RFM_TABLE_SQL),
}

ORDERED = {"raw_preview"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf01, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf01), sf01, sql, ordered=name in ORDERED, rel=1e-9)


@pytest.mark.parametrize("name", ["clean_lines", "kpi_summary", "rfm_table", "line_quality_report", "sales_overview"])
def test_matches_reference_on_dirty_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables next to the scale folders")
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), odd, sql, ordered=name in ORDERED, rel=1e-9)
