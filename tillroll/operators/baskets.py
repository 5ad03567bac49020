"""What is bought together on one invoice."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import MISSING_KEY_TEXT, UNKNOWN_DESCRIPTION
from ..session import cut_lineage
from .cleaning import positive_sales_lines


def known_baskets(tx: DataFrame) -> DataFrame:
    """Distinct (``invoice_no``, ``product``) of real sales whose invoice and product are known."""
    return (
        positive_sales_lines(tx)
        .where((F.col("invoice_no") != MISSING_KEY_TEXT) & (F.col("description") != UNKNOWN_DESCRIPTION))
        .select("invoice_no", F.col("description").alias("product")).distinct()
    )


def cross_sell_pairs(tx: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Ordered pairs of products that share at least ``min_share`` of all baskets.

    A pair is never in more baskets than either of its products, so products below the
    limit are dropped before anything is paired. What is left are at most
    1 / ``min_share`` times the mean basket size different products, however large the
    data, and that also bounds the pairs of one huge invoice. Products travel as small
    numbers until the pairs are counted.
    """
    lines = cut_lineage(known_baskets(tx))
    baskets = lines.select("invoice_no").distinct().count()
    limit = F.lit(Decimal(str(min_share)) * baskets)
    frequent = cut_lineage(
        lines.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= limit)
        .withColumn("id", F.row_number().over(Window.orderBy("product")))
    )
    together = (
        lines.join(frequent.select("product", "id"), "product")
        .groupBy("invoice_no").agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .select("ids", F.posexplode("ids").alias("place", "a"))
        .select("a", F.explode(F.slice("ids", F.col("place") + 2, F.size("ids"))).alias("b"))
        .groupBy("a", "b").agg(F.count("*").alias("pair_baskets")).where(F.col("pair_baskets") >= limit)
    )
    both = together.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "pair_baskets")
    product = frequent.select(F.col("id").alias("a"), "product", F.col("n").alias("n_product"))
    partner = frequent.select(F.col("id").alias("b"), F.col("product").alias("partner"), F.col("n").alias("n_partner"))
    return both.select("p.*", "pair_baskets").join(product, "a").join(partner, "b").select(
        "product", "partner", "pair_baskets",
        (F.col("pair_baskets") / F.col("n_product")).alias("confidence"),
        (F.col("pair_baskets").cast("double") * baskets / (F.col("n_product") * F.col("n_partner"))).alias("lift"),
    )
