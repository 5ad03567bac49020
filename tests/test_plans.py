"""Plan shape of the cleaning path, and jobs that only need a sanity check."""

from __future__ import annotations

import re

import pytest

from tillroll.plans import jobs


def test_filters_on_clean_lines_do_not_reparse_numbers(spark, sf001, capsys):
    # A filter on quantity and price is pushed below the de-duplication; it must
    # reuse the parsed value instead of turning decimals back into text to parse again.
    jobs.price_demand_points(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"RLIKE\(quantity#", plan)) <= 4
    assert not re.findall(r"RLIKE\(coalesce\(cast", plan)
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_sketches_are_close_to_exact_reports(spark, sf001):
    exact, near = jobs.kpi_summary(spark, sf001).first(), jobs.approx_kpi_summary(spark, sf001).first()
    assert near.total_revenue == exact.total_revenue and near.first_date == exact.first_date and near.last_date == exact.last_date
    assert near.unique_customers == pytest.approx(exact.unique_customers, rel=0.03)
    assert near.total_orders == pytest.approx(exact.total_orders, rel=0.03)
    exact, near = jobs.clv_summary(spark, sf001).first(), jobs.approx_clv_summary(spark, sf001).first()
    assert (near["count"], near.min, near.max) == (exact["count"], exact.min, exact.max)
    assert near.q25 <= near.q50 <= near.q75 and near["mean"] == pytest.approx(exact["mean"])


def test_recommendations_and_model_terms(spark, sf001):
    advice = jobs.business_recommendations(spark, sf001)
    assert advice.count() > 3 and advice.where("recommendation IS NULL").isEmpty()
    terms = {r.term for r in jobs.forecast_model_fit(spark, sf001).collect()}
    assert {"intercept", "sigma", "slope_per_history", "weekly_sin1"} <= terms
