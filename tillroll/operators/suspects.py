"""Sales lines whose price or quantity is probably a typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CLEAN_COLUMNS
from ..session import work_dir
from ..sources.tables import write_table
from .cleaning import positive_sales_lines

#: A customer's habit counts in full only with many more lines than this.
HABIT_LINES = 3

#: No value within this factor of the usual one is reported.
PLAUSIBLE_FACTOR = 4.0


def suspicious_sales_lines(tx: DataFrame, report_share: float = 0.008) -> DataFrame:
    """Sales lines with an implausible ``unit_price`` or ``quantity``, named in ``suspect``.

    ``usual_value`` is the median of the product, times the factor by which the customer
    usually departs from the medians of what they buy. So neither bulk buyers nor dear
    products stand out. How far a value may stray is learned from all lines: each of the two
    columns may report half of ``report_share`` of them at most, and nothing within
    ``PLAUSIBLE_FACTOR``. If both columns stray, the one further beyond its limit is named.

    Medians are sketches that merge before the shuffle, so a large account or a popular
    product costs its tasks no more memory than others. Lines that are read several times
    are written as tables, which take far less room than checkpoints.
    """
    columns, spark = ("unit_price", "quantity"), tx.sparkSession
    stored = write_table(positive_sales_lines(tx).select(*CLEAN_COLUMNS), work_dir(spark, "sales_lines"))
    sales = stored.select("*", *[F.ln(F.col(c).cast("double")).alias(f"log_{c}") for c in columns])
    products = sales.groupBy("description").agg(*[F.percentile_approx(f"log_{c}", 0.5).alias(f"usual_{c}") for c in columns])
    compared = sales.join(products, "description")
    weight = F.count("*") / (F.count("*") + HABIT_LINES)
    habits = compared.groupBy("customer_id").agg(
        *[(weight * F.percentile_approx(F.col(f"log_{c}") - F.col(f"usual_{c}"), 0.5)).alias(f"habit_{c}") for c in columns]
    )
    judged = write_table(compared.join(habits, "customer_id").select(
        *CLEAN_COLUMNS,
        *[(F.col(f"usual_{c}") + F.col(f"habit_{c}")).alias(f"usual_{c}") for c in columns],
        *[F.abs(F.col(f"log_{c}") - F.col(f"usual_{c}") - F.col(f"habit_{c}")).alias(f"off_{c}") for c in columns],
    ), work_dir(spark, "judged_lines"))
    limits = judged.agg(*[F.percentile_approx(f"off_{c}", 1 - report_share / 2, 100_000).alias(c) for c in columns]).first()
    price, quantity = (F.col(f"off_{c}") / F.greatest(F.lit(limits[c]), F.ln(F.lit(PLAUSIBLE_FACTOR))) for c in columns)
    is_price = price >= quantity
    return judged.where(F.greatest(price, quantity) > 1).select(
        *CLEAN_COLUMNS,
        F.when(is_price, "unit_price").otherwise("quantity").alias("suspect"),
        F.exp(F.when(is_price, F.col("usual_unit_price")).otherwise(F.col("usual_quantity"))).alias("usual_value"),
    )
