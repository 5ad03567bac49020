"""Business insights: segment names and actions, price sensitivity, seasonality.

These definitions are this library's own reading of the advertised
analyses: segments are ranked by a simple RFM score, price sensitivity is
the log-log slope of units on price, and seasonality is the mean revenue
of each month of the year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import require_columns
from .customers import churned

# English month names, January first (used for the peak-month recommendation).
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Segment names and the action recommended for each.
CHAMPIONS = ("Champions", "Retain & Reward")
LOYAL = ("Loyal Customers", "Upsell & Cross-sell")
AT_RISK = ("At Risk", "Re-activate")

# Recommendations per price sensitivity and for the peak month.
ELASTIC_ADVICE = "Best for discounts/promotions"
INELASTIC_ADVICE = "Maintain premium pricing"
PEAK_MONTH_ADVICE = "Prepare stock before this month"


def segment_actions(segments: DataFrame) -> DataFrame:
    """Name each cluster by its mean score z_frequency + z_monetary - z_recency.

    Highest score: Champions; lowest: At Risk; the rest: Loyal Customers.
    Equal scores rank the lower cluster number higher. The window runs over
    one row per cluster (k <= 8).
    """
    require_columns(segments, ["cluster", "z_recency", "z_frequency", "z_monetary"], "segment_actions")
    scores = segments.groupBy("cluster").agg(
        F.avg(F.col("z_frequency") + F.col("z_monetary") - F.col("z_recency")).alias("score")
    )
    order = Window.orderBy(F.col("score").desc(), F.col("cluster").asc())
    ranked = scores.withColumn("pos", F.row_number().over(order)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    )
    segment = (
        F.when(F.col("pos") == 1, CHAMPIONS[0])
        .when(F.col("pos") == F.col("n"), AT_RISK[0])
        .otherwise(LOYAL[0])
    )
    action = (
        F.when(F.col("pos") == 1, CHAMPIONS[1])
        .when(F.col("pos") == F.col("n"), AT_RISK[1])
        .otherwise(LOYAL[1])
    )
    return ranked.select(
        F.col("cluster").cast("int"), "score", segment.alias("segment"), action.alias("action")
    )


def price_elasticity(points: DataFrame, min_points: int = 3) -> DataFrame:
    """Per description: least-squares slope of ln(units) on ln(price), r^2 and a label.

    ``points`` is the price/demand table (description, unit_price, quantity).
    With fewer than ``min_points`` prices slope and r2 are null. Labels:
    'elastic' (slope < -1), 'inelastic' (-1 <= slope <= 0), 'undetermined'
    (slope > 0 or null). Descriptive, not causal.
    """
    require_columns(points, ["description", "unit_price", "quantity"], "price_elasticity")
    x = F.ln(F.col("unit_price").cast("double"))
    y = F.ln(F.col("quantity").cast("double"))
    fitted = points.groupBy("description").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2"),
    )
    enough = F.col("n_prices") >= min_points
    slope = F.when(enough, F.col("slope"))
    r2 = F.when(enough, F.col("r2"))
    return fitted.select(
        "description",
        F.col("n_prices").cast("bigint"),
        slope.alias("slope"),
        r2.alias("r2"),
        F.when(slope < -1, "elastic")
        .when(slope <= 0, "inelastic")
        .otherwise("undetermined")
        .alias("sensitivity"),
    )


def seasonal_profile(monthly: DataFrame) -> DataFrame:
    """Mean monthly revenue per month of year, its ratio to the overall monthly mean, its rank.

    ``monthly`` is the monthly sales table. Ranks: 1 for the highest mean,
    equal means share a rank. Works over at most 12 rows.
    """
    require_columns(monthly, ["invoice_month", "total_sales"], "seasonal_profile")
    overall = monthly.agg(F.avg("total_sales")).scalar()
    by_month = monthly.groupBy(F.month("invoice_month").alias("month_of_year")).agg(
        F.avg("total_sales").alias("mean_revenue")
    )
    order = Window.orderBy(F.col("mean_revenue").desc())
    return by_month.select(
        F.col("month_of_year").cast("int"),
        "mean_revenue",
        (F.col("mean_revenue") / overall).alias("ratio"),
        F.rank().over(order).cast("int").alias("rank"),
    )


def business_recommendations(actions: DataFrame, elasticity: DataFrame, seasons: DataFrame) -> DataFrame:
    """Recommendations per segment, per price-sensitive product and for the peak month."""
    segment_rows = actions.select(
        F.lit("segment").alias("kind"), F.col("segment").alias("subject"),
        F.col("action").alias("recommendation"),
    ).distinct()
    product_rows = elasticity.where(F.col("sensitivity").isin("elastic", "inelastic")).select(
        F.lit("product").alias("kind"),
        F.col("description").alias("subject"),
        F.when(F.col("sensitivity") == "elastic", ELASTIC_ADVICE)
        .otherwise(INELASTIC_ADVICE)
        .alias("recommendation"),
    )
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    peak = (
        seasons.where(F.col("rank") == 1)
        .orderBy("month_of_year")
        .limit(1)
        .select(
            F.lit("month").alias("kind"),
            F.element_at(names, F.col("month_of_year")).alias("subject"),
            F.lit(PEAK_MONTH_ADVICE).alias("recommendation"),
        )
    )
    return segment_rows.unionByName(product_rows).unionByName(peak)


def customer_value_report(segments: DataFrame, actions: DataFrame, inactive_days: int = 90) -> DataFrame:
    """One row per valued customer: RFM, CLV, churn flag, cluster, segment name and action.

    ``segments`` is the labelled customer table (RFM and cluster per
    customer), so CLV and the churn flag are per-row columns and need no
    join. The per-cluster action table has at most 8 rows and joins as a
    broadcast: the customers are never shuffled.
    """
    require_columns(segments, ["customer_id", "recency", "frequency", "monetary", "cluster"], "customer_value_report")
    return segments.join(F.broadcast(actions.select("cluster", "segment", "action")), "cluster").select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        F.col("monetary").alias("clv"),
        churned(inactive_days).alias("churned"),
        F.col("cluster").cast("int"),
        "segment",
        "action",
    )
