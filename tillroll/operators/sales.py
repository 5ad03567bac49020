"""Revenue reports over clean lines.

Money stays decimal through every sum, so totals do not depend on partition
order, and is cast to DOUBLE only in the result. Every report is a single
aggregation with map-side partial aggregation, so a dominant country or
customer is absorbed before the shuffle; top-k reports sort only the
aggregated groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import require_columns
from ..session import cut_lineage
from .cleaning import positive_sales_lines


def _month() -> F.Column:
    """First day of the invoice month, as a DATE (``trunc`` keeps it zone-free)."""
    return F.trunc(F.col("invoice_date"), "MM")


def _money(c) -> F.Column:
    return c.cast("double")


def kpi_summary(tx: DataFrame) -> DataFrame:
    """One row: net revenue, distinct customers, distinct invoices, first and last date.

    Revenue includes undated lines and returns. 'nan' counts as one invoice.
    """
    require_columns(tx, ["total_sales", "customer_id", "invoice_no", "invoice_date"], "kpi_summary")
    return tx.agg(
        _money(F.sum("total_sales")).alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.to_date(F.min("invoice_date")).alias("first_date"),
        F.to_date(F.max("invoice_date")).alias("last_date"),
    )


def approx_kpi_summary(tx: DataFrame, precision: int = 16) -> DataFrame:
    """``kpi_summary`` with approximate distinct counts for very large inputs.

    The counts use HyperLogLog sketches of fixed size, merged map-side, so no key is
    shuffled. 2^16 registers give a standard error of about 0.4%, a fifth of 2%.
    Revenue and dates stay exact.
    """
    require_columns(tx, ["total_sales", "customer_id", "invoice_no", "invoice_date"], "approx_kpi_summary")
    return tx.agg(
        _money(F.sum("total_sales")).alias("total_revenue"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)).alias("unique_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("invoice_no", precision)).alias("total_orders"),
        F.to_date(F.min("invoice_date")).alias("first_date"),
        F.to_date(F.max("invoice_date")).alias("last_date"),
    )


def monthly_sales(tx: DataFrame) -> DataFrame:
    """Net revenue per calendar month that has dated lines; empty months are absent."""
    return (
        tx.where(F.col("invoice_date").isNotNull())
        .groupBy(_month().alias("invoice_month"))
        .agg(_money(F.sum("total_sales")).alias("total_sales"))
    )


def monthly_sales_by_country(tx: DataFrame) -> DataFrame:
    """Net revenue per (country as stored, calendar month); dated lines with a country."""
    return (
        tx.where(F.col("invoice_date").isNotNull() & F.col("country").isNotNull())
        .groupBy(F.col("country"), _month().alias("invoice_month"))
        .agg(_money(F.sum("total_sales")).alias("total_sales"))
    )


def daily_sales(tx: DataFrame) -> DataFrame:
    """Dense daily net revenue from the first to the last invoice date; gaps are 0.

    The lines are read once and summed per day. The gaps are then filled from those sums
    alone: each day stands for itself and the days up to the next one that has lines. The
    window runs over one row per day, so it is bounded by the date span.
    """
    per_day = (
        tx.where(F.col("invoice_date").isNotNull())
        .groupBy(F.to_date("invoice_date").alias("first"))
        .agg(F.sum("total_sales").alias("y"))
    )
    following = F.lead("first").over(Window.orderBy("first"))
    spans = per_day.withColumn("last", F.coalesce(F.date_sub(following, 1), "first"))
    days = spans.select("y", F.posexplode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("gap", "ds"))
    return days.select("ds", _money(F.when(F.col("gap") == 0, F.col("y")).otherwise(0)).alias("y"))


def _top(tx: DataFrame, key: str, n: int) -> DataFrame:
    grouped = tx.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("total_sales").alias("s"))
    return (
        grouped.orderBy(F.col("s").desc(), F.col(key).asc())
        .limit(n)
        .select(key, _money(F.col("s")).alias("total_sales"))
    )


def top_countries(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries (exactly as stored) with the highest net revenue; ties by name."""
    return _top(tx, "country", n)


def top_products(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` descriptions with the highest net revenue; 'Unknown Description' is one product."""
    return _top(tx, "description", n)


def price_demand_points(tx: DataFrame) -> DataFrame:
    """Units sold per (description, unit price) over real sales (quantity and price > 0)."""
    return (
        positive_sales_lines(tx)
        .groupBy("description", "unit_price")
        .agg(F.sum("quantity").alias("quantity"))
    )


def sales_overview(tx: DataFrame, n: int = 10) -> DataFrame:
    """Revenue by month, top ``n`` countries and top ``n`` products as one long table.

    Each line counts for its month, country and product in one aggregate, so the lines are
    cleaned once; the stored totals have one row per label. The ranked sections keep their
    top ``n`` rows with a per-partition top-k (``orderBy().limit()``), so no task ever holds
    every country or product; ranks are numbered over those rows only.
    """
    labels = {"month": F.date_format(_month(), "yyyy-MM"), "country": F.col("country"), "product": F.col("description")}
    label = F.explode(F.array(*[F.struct(F.lit(name).alias("section"), c.alias("label")) for name, c in labels.items()]))
    labelled = tx.select("total_sales", label.alias("of")).where("of.label is not null")
    totals = cut_lineage(labelled.groupBy("of.section", "of.label").agg(F.sum("total_sales").alias("s")))

    def ranked(name: str) -> DataFrame:
        best_first = [F.col("s").desc(), F.col("label").asc()]
        top = totals.where(F.col("section") == name).orderBy(*best_first).limit(n)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*best_first)))

    months = totals.where("section = 'month'").withColumn("rank", F.lit(None).cast("int"))
    countries, products = ranked("country"), ranked("product")
    return months.unionByName(countries).unionByName(products).select(
        "section", "label", _money(F.col("s")).alias("total_sales"), F.col("rank").cast("int")
    )
