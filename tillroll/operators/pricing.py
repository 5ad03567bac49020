"""Which prices to raise or lower, from how the same customers respond to different prices."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import MISSING_KEY_TEXT
from ..session import cut_lineage
from .cleaning import positive_sales_lines

#: Stock codes that are charged but are no goods: postage, adjustments and discounts.
NOT_GOODS = ("SHIP", "ADJ", "DISC")

#: Size of the price change that advice weighs.
PRICE_STEP = 0.1


#: The scatter of all products counts in each product's interval like this many lines of its own.
SHARED_LINES = 3


def t_quantile(df):
    """The 97.5% point of Student's t, as a series around the normal one: within 1% from 3 degrees of freedom on."""
    z, df = 1.959963984540054, df.cast("double")  # the cube of a few million is no longer a long
    return z + (z**3 + z) / (4 * df) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * df * df) + (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / (384 * df * df * df)


def price_recommendations(tx: DataFrame, not_goods: Collection[str] = NOT_GOODS) -> DataFrame:
    """Per product (description): price elasticity with a 95% interval, advice and its effect on revenue.

    Customers who buy in bulk often pay less, so a line fitted through all sales of a
    product would take their habits for an effect of the price. Here each line is compared
    only with other lines of the same customer and product, on logarithms: the slope within
    these groups is free of whatever sets customers apart. A product without a customer who
    paid two prices has no elasticity. Intervals of products with few lines lean on the
    scatter of all products, as three lines can fit a curve perfectly by chance.

    A customer's lines of a product collapse into six sums before they are shuffled, so
    neither a large account nor a popular product makes a task slow.
    """
    price, units = F.ln(F.col("unit_price").cast("double")), F.ln(F.col("quantity").cast("double"))
    goods = positive_sales_lines(tx).where(~F.col("stock_code").isin(MISSING_KEY_TEXT, *not_goods))
    n = F.count("*")
    same_customer = goods.groupBy("description", "customer_id").agg(
        n.alias("n"), (n * F.var_pop(price)).alias("xx"), (n * F.covar_pop(price, units)).alias("xy"), (n * F.var_pop(units)).alias("yy")
    )
    sums = same_customer.groupBy("description").agg((F.sum(F.col("n") - 1) - 1).alias("df"), *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")])
    slope = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx"))
    fitted = cut_lineage(sums.select("description", "df", "xx", slope.alias("slope"), F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0)).alias("unexplained")))
    scatter = fitted.where("xx > 0").agg(F.try_divide(F.sum("unexplained"), F.sum("df"))).first()[0]
    df = F.col("df") + SHARED_LINES
    variance = (F.col("unexplained") + SHARED_LINES * F.lit(scatter).cast("double")) / df
    margin = F.when(F.col("xx") > 0, t_quantile(df) * F.sqrt(variance / F.col("xx")))
    slope = F.when(margin.isNotNull(), F.col("slope"))
    estimated = fitted.select("description", slope.alias("elasticity"), (slope - margin).alias("elasticity_lower"), (slope + margin).alias("elasticity_upper"))
    advice = F.when(F.col("elasticity_lower") > -1, "raise").when(F.col("elasticity_upper") < -1, "lower").otherwise("keep")
    effect = (
        F.when(F.col("advice") == "raise", F.pow(F.lit(1 + PRICE_STEP), 1 + F.col("elasticity")) - 1)
        .when(F.col("advice") == "lower", F.pow(F.lit(1 - PRICE_STEP), 1 + F.col("elasticity")) - 1)
        .otherwise(0.0)
    )
    return estimated.withColumn("advice", advice).withColumn("revenue_effect", effect)
