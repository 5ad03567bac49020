"""Customer features: RFM, customer value and churn flags.

RFM is one aggregation per customer. ``count_distinct`` of invoices is planned
as a two-level aggregate keyed first by (customer, invoice), so a customer
holding a large share of all lines (a wholesaler account) is split across many
tasks before its per-customer total is formed. The anchor date is a one-row
global aggregate that enters as a scalar subquery: computed once, then a
constant in every task, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import require_columns
from .cleaning import positive_sales_lines
from .stats import interpolated_quantiles

RFM_COLUMNS = ["recency", "frequency", "monetary"]


def customer_totals(tx: DataFrame) -> DataFrame:
    """Per customer: latest invoice time, distinct invoices and net spend (decimal)."""
    require_columns(tx, ["customer_id", "invoice_date", "invoice_no", "total_sales"], "rfm")
    return tx.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_date"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_sales").alias("net_spend"),
    )


def rfm_anchor(tx: DataFrame) -> DataFrame:
    """One row: the latest invoice time over all clean lines plus one day.

    A global max: Catalyst prunes the scan to the columns it needs and
    aggregates map-side, with no shuffle of lines.
    """
    return tx.agg((F.max("invoice_date") + F.expr("INTERVAL 1 DAY")).alias("anchor"))


def rfm_from_totals(totals: DataFrame, anchor: DataFrame | None = None) -> DataFrame:
    """RFM rows from per-customer totals covering all clean lines.

    Anchor = latest invoice time overall + 1 day (from the totals when not
    given). Recency counts whole 24-hour periods from the customer's latest
    dated line to the anchor (0 when the customer has no dated line). Only
    customers with positive net spend are kept. The anchor enters as a scalar
    subquery: computed once, then a constant in every task.
    """
    if anchor is None:
        anchor = totals.agg((F.max("last_date") + F.expr("INTERVAL 1 DAY")).alias("anchor"))
    recency = F.extract(F.lit("DAY"), anchor.scalar() - F.col("last_date"))
    return (
        totals.where(F.col("net_spend") > 0)
        .select(
            "customer_id",
            F.coalesce(recency, F.lit(0)).cast("bigint").alias("recency"),
            F.col("frequency").cast("bigint").alias("frequency"),
            F.col("net_spend").cast("double").alias("monetary"),
        )
    )


def rfm_table(tx: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer with positive net spend."""
    return rfm_from_totals(customer_totals(tx), rfm_anchor(tx))


def rfm_preview(rfm: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the smallest ids in text (code point) order."""
    return rfm.orderBy(F.col("customer_id").asc()).limit(n)


def clv_proxy(rfm: DataFrame) -> DataFrame:
    """Customer lifetime value proxy: net spend, with no projection or discounting."""
    return rfm.select("customer_id", F.col("monetary").alias("clv"))


_SUMMARY_SCHEMA = (
    "count bigint, mean double, std double, min double, "
    "q25 double, q50 double, q75 double, max double"
)


def _moments(clv: DataFrame):
    return clv.agg(
        F.count("clv").alias("count"),
        F.avg("clv").alias("mean"),
        F.stddev_samp("clv").alias("std"),
        F.min("clv").alias("min"),
        F.max("clv").alias("max"),
    ).first()


def clv_summary(clv: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of the CLV proxy.

    Quartiles interpolate linearly at position p*(count-1). They are exact,
    found by distributed narrowing rather than by buffering every value in
    one task.
    """
    # The statistics take a few passes over one column: keep it in memory for them.
    values = clv.select("clv").persist()
    try:
        m = _moments(values)
        q = interpolated_quantiles(values, "clv", [0.25, 0.5, 0.75], m["count"])
    finally:
        values.unpersist()
    row = (m["count"], m["mean"], m["std"], m["min"], q[0], q[1], q[2], m["max"])
    return clv.sparkSession.createDataFrame([row], _SUMMARY_SCHEMA)


def approx_clv_summary(clv: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``clv_summary`` with sketch quartiles for very large customer counts.

    One aggregate pass: count, mean, std, min and max are exact; q25, q50 and
    q75 come from ``percentile_approx`` (rank error at most count/accuracy).
    """
    return clv.agg(
        F.count("clv").alias("count"),
        F.avg("clv").alias("mean"),
        F.stddev_samp("clv").alias("std"),
        F.min("clv").alias("min"),
        F.percentile_approx("clv", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.max("clv").alias("max"),
    ).select(
        F.col("count").cast("bigint"),
        "mean",
        "std",
        "min",
        F.col("q")[0].cast("double").alias("q25"),
        F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"),
        "max",
    )


def rfm_log_features(rfm: DataFrame, keep=()) -> DataFrame:
    """ln(1 + x) of recency, frequency and monetary value; ``keep`` columns ride along."""
    return rfm.select(
        "customer_id",
        *keep,
        *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in RFM_COLUMNS],
    )


def rfm_scaling(log_rfm: DataFrame) -> DataFrame:
    """The fitted scaler: one row of means and population standard deviations."""
    aggs = []
    for c in RFM_COLUMNS:
        aggs += [F.avg(f"log_{c}").alias(f"mean_{c}"), F.stddev_pop(f"log_{c}").alias(f"sd_{c}")]
    return log_rfm.agg(*aggs)


def rfm_scaled_features(log_rfm: DataFrame, scaling: DataFrame | None = None, keep=()) -> DataFrame:
    """Z-scores of the log features with the population sd; a constant column gives 0.

    ``scaling`` is the one-row output of ``rfm_scaling``; it is fitted on
    ``log_rfm`` when not given. Its values enter as scalar subqueries, which
    Spark merges into one aggregate computed once. ``keep`` columns of
    ``log_rfm`` ride along, so callers that need RFM next to its z-scores
    get them without a join.
    """
    scaling = rfm_scaling(log_rfm) if scaling is None else scaling
    z = []
    for c in RFM_COLUMNS:
        mean = scaling.select(f"mean_{c}").scalar()
        sd = scaling.select(f"sd_{c}").scalar()
        z.append(
            F.when(sd > 0, (F.col(f"log_{c}") - mean) / sd)
            .otherwise(F.lit(0.0))
            .alias(f"z_{c}")
        )
    return log_rfm.select("customer_id", *keep, *z)


def churned(inactive_days: int = 90) -> F.Column:
    """True when ``recency`` exceeds ``inactive_days``; null when recency is 0 (unknown)."""
    return F.when(F.col("recency") > 0, F.col("recency") > F.lit(inactive_days))


def churn_flags(rfm: DataFrame, inactive_days: int = 90) -> DataFrame:
    """Churned when recency exceeds ``inactive_days``; null when recency is 0 (unknown)."""
    return rfm.select("customer_id", "recency", churned(inactive_days).alias("churned"))


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Per first-purchase month and later month: how many of its customers bought, and their share.

    Purchases are dated lines with positive quantity and price. Each cohort has a row
    for every month up to the latest purchase by anyone, also where nobody bought.
    """
    month = F.trunc("invoice_date", "month")
    active = positive_sales_lines(tx).where("invoice_date is not null").select("customer_id", month.alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = first.select("cohort_month", F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", "month").agg(F.count("*").alias("active"))
    last = counts.agg(F.max("month")).scalar()
    cohorts = counts.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("by_month"))
    months = F.sequence("cohort_month", last, F.expr("interval 1 month"))
    size = F.col("by_month")[F.col("cohort_month")]
    return cohorts.select("cohort_month", "by_month", F.posexplode(months).alias("months_since", "month")).select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0)).cast("bigint").alias("active_customers"),
        (F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0)) / size).alias("retention"),
    )
