"""Cleaning of raw invoice lines and the checks around it.

``clean_lines`` applies the cleaning rules in a fixed order, because the order
changes the result: the description fill and the customer-id normalisation
run before de-duplication (so a null description and a literal
'Unknown Description' collapse into one line), and numeric coercion runs after
it (so two lines that differ only in junk quantity text both survive, with
quantity 0).

Each rule is its own DataFrame step; ``clean_lines`` chains them with
``DataFrame.transform``. Catalyst fuses the chain into one narrow projection,
one shuffle with a hash aggregate behind it for the de-duplication, and a final
projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import fill_description as fill_description_text
from ..functions.parsing import (
    fill_key_text,
    is_decimal_text,
    number_key,
    parse_invoice_time,
    parse_quantity,
    parse_unit_price,
)
from ..functions.parsing import normalize_customer_id as normalize_customer_id_text
from ..schema import (
    CLEAN_COLUMNS,
    LINE_COLUMNS,
    PRICE_TYPE,
    QUANTITY_TYPE,
    RAW_LINES_SCHEMA,
    SALES_TYPE,
    require_columns,
)

RAW_COLUMNS = [f.name for f in RAW_LINES_SCHEMA.fields]

#: What the lines of one invoice share.
INVOICE = ["invoice_no", "customer_id", "invoice_date"]

#: Lines that a task compares at once, about 250 MB of them.
LINES_PER_TASK = 500_000


def parse_invoice_date(df: DataFrame) -> DataFrame:
    """Invoice time text -> TIMESTAMP_NTZ; text that names no real time becomes null, the row stays."""
    return df.withColumn("invoice_date", parse_invoice_time("invoice_date"))


def fill_description(df: DataFrame) -> DataFrame:
    """A null description becomes 'Unknown Description'."""
    return df.withColumn("description", fill_description_text("description"))


def drop_anonymous(df: DataFrame) -> DataFrame:
    """Drop lines without a customer id."""
    return df.where(F.col("customer_id").isNotNull())


def normalize_customer_id(df: DataFrame) -> DataFrame:
    """A numeric customer id becomes the text of its integer part ('12345.0' -> '12345')."""
    return df.withColumn("customer_id", normalize_customer_id_text("customer_id"))


def split_numbers(df: DataFrame) -> DataFrame:
    """Quantity and unit price become (value, key) pairs.

    ``*_value`` is the parsed decimal, null for other text. ``*_key`` holds what else tells
    two cells apart: the raw text if that is no number, the number without rounding if it has
    more decimals than the value, and null for all others.
    """
    quantity, price = parse_quantity("quantity"), parse_unit_price("unit_price")
    return df.select(
        *[c for c in df.columns if c not in ("quantity", "unit_price")],
        quantity.alias("quantity_value"),
        number_key("quantity", quantity, QUANTITY_TYPE.scale).alias("quantity_key"),
        price.alias("unit_price_value"),
        number_key("unit_price", price, PRICE_TYPE.scale).alias("unit_price_key"),
    )


def by_invoice(keys: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Shuffle lines so that equal ones meet, the lines of one invoice side by side.

    Neighbours that share most cells compress well, and reports per invoice or customer
    then add up most lines where they are. Customer and time keep lines without an invoice
    number apart. With ``n_lines``, the number of lines, tasks get ``LINES_PER_TASK`` of
    them at most on average, so what a task holds doesn't grow with the input.
    """
    if n_lines is None:
        return keys.repartition(*INVOICE)
    tasks = max(keys.sparkSession.sparkContext.defaultParallelism, -(-n_lines // LINES_PER_TASK))
    return keys.repartition(tasks, *INVOICE)


def drop_duplicate_rows(keys: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Keep one of each set of equal lines, comparing every column, nulls equal.

    Runs on the comparison form (``split_numbers``), so numbers compare as
    numbers and junk as text. Few lines repeat, so they are shuffled before any
    are compared: collecting nearly all lines of a task first would only spill them.
    """
    return by_invoice(keys, n_lines).distinct()


def stringify_keys(df: DataFrame) -> DataFrame:
    """Null invoice numbers and stock codes become the text 'nan'."""
    return df.withColumn("invoice_no", fill_key_text("invoice_no")).withColumn(
        "stock_code", fill_key_text("stock_code")
    )


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Quantity and unit price become decimals; null, NaN or junk text becomes 0."""
    return df.withColumn(
        "quantity", F.coalesce(F.col("quantity_value"), F.lit(0).cast(QUANTITY_TYPE))
    ).withColumn(
        "unit_price", F.coalesce(F.col("unit_price_value"), F.lit(0).cast(PRICE_TYPE))
    )


def add_total_sales(df: DataFrame) -> DataFrame:
    """total_sales = quantity x unit_price, signed (returns are negative)."""
    return df.withColumn("total_sales", (F.col("quantity") * F.col("unit_price")).cast(SALES_TYPE))


def comparison_keys(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Identified lines reduced to the values that decide whether two are equal.

    The cleaning rules up to de-duplication, as plain columns: parse the
    invoice time, fill the description, drop anonymous lines, normalise
    customer ids, split the numbers into comparison pairs. Batch cleaning
    takes their ``distinct``; streaming cleaning their ``dropDuplicates``.
    Columns named in ``keep`` ride along.
    """
    require_columns(raw, LINE_COLUMNS, "clean_lines")
    return (
        raw.select(*LINE_COLUMNS, *keep)
        .transform(parse_invoice_date)
        .transform(fill_description)
        .transform(drop_anonymous)
        .transform(normalize_customer_id)
        .transform(split_numbers)
    )


def finish_lines(keys: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct comparison keys -> clean lines with their signed sales amount, and the columns in ``keep``."""
    return (
        keys.transform(stringify_keys)
        .transform(coerce_numeric)
        .transform(add_total_sales)
        .select(*CLEAN_COLUMNS, *keep)
    )


def clean_lines(raw: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Raw worksheet lines -> typed, de-duplicated clean lines; returns stay.

    The steps run in this order, because the order changes the result:
    parse the invoice time, fill the description, drop anonymous lines,
    normalise customer ids, drop duplicate lines, fill missing keys with
    'nan', coerce the numbers, add the sales amount. Every cell is parsed
    once, before the shuffle; the de-duplication groups on typed values, so
    nothing is turned back into text and parsed again. Catalyst collapses the
    chain into one projection, one hash aggregate (one shuffle) and one
    final projection; filters on the result (such as positive quantities)
    are pushed below the aggregate, next to the parse. ``n_lines``, the number of
    raw lines if it is known, sizes the tasks that compare them.
    """
    return finish_lines(drop_duplicate_rows(comparison_keys(raw), n_lines))


def upload_reconciliation(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per upload (``source_file``, ``loaded_at``): rows landed, rows without a customer, and what was new.

    A clean line counts for the upload that brought it first, by load time and then file
    name, so lines and revenue add up to those of the reports. ``files`` (path,
    modification_time) adds uploads that landed no rows.
    """
    upload = ["source_file", "loaded_at"]
    landed = raw.groupBy(*upload).agg(
        F.count("*").alias("landed_rows"), F.count_if(F.col("customer_id").isNull()).alias("anonymous_rows")
    )
    keys = comparison_keys(raw, keep=upload)
    compared = [c for c in keys.columns if c not in upload]
    first = by_invoice(keys, raw.count()).groupBy(*compared).agg(F.min(F.struct("loaded_at", "source_file")).alias("first"))
    new = (
        finish_lines(first, keep=["first"])
        .groupBy("first.source_file", "first.loaded_at")
        .agg(F.count("*").alias("new_lines"), F.sum("total_sales").alias("new_revenue"))
    )
    without_rows = files.toDF(*upload).select(*upload, *[F.lit(0).cast("bigint").alias(c) for c in ("landed_rows", "anonymous_rows", "new_lines")],
                                              F.lit(0).cast("decimal(38,7)").alias("new_revenue"))
    return (
        landed.unionByName(new, allowMissingColumns=True)
        .unionByName(without_rows)
        .groupBy(*upload)
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("landed_rows", "anonymous_rows", "new_lines")],
             F.coalesce(F.sum("new_revenue"), F.lit(0)).cast("double").alias("new_revenue"))
    )


def positive_sales_lines(tx: DataFrame) -> DataFrame:
    """Clean lines that are real sales: quantity > 0 and unit price > 0."""
    return tx.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def raw_preview(raw: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` raw lines in landing order (load time, file, then every cell).

    Text sorts by code point with nulls first, so the result is fully
    determined. Spark plans this as a per-partition top-k merged on one task,
    holding at most ``n`` rows per partition.
    """
    require_columns(raw, RAW_COLUMNS, "raw_preview")
    order = ["loaded_at", "source_file"] + LINE_COLUMNS
    return raw.select(*RAW_COLUMNS).orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def _problem_flags(raw: DataFrame):
    """Per-column 'unusable value' tests shared by the quality report and the quarantine."""
    bad_date = F.col("invoice_date").isNotNull() & parse_invoice_time("invoice_date").isNull()
    return {
        "quantity": F.col("quantity").isNotNull() & ~is_decimal_text("quantity"),
        "unit_price": F.col("unit_price").isNotNull() & ~is_decimal_text("unit_price"),
        "invoice_date": bad_date,
        "customer_id": F.col("customer_id").isNotNull() & ~is_decimal_text("customer_id"),
    }


def line_quality_report(raw: DataFrame) -> DataFrame:
    """Nulls and unusable values per worksheet column, plus exact repeats.

    One scan and one shuffle: rows are grouped on all ten columns (which
    yields the repeat count per distinct row), and the per-column tallies
    are taken over those groups weighted by their size. As few rows repeat,
    they are shuffled before they are grouped.
    """
    require_columns(raw, RAW_COLUMNS, "line_quality_report")
    flags = _problem_flags(raw)
    grouped = raw.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    tallies = []
    for c in LINE_COLUMNS:
        invalid = flags.get(c)
        tallies.append(
            F.sum(F.when(F.col(c).isNull(), n).otherwise(0)).cast("bigint").alias(f"{c}__null")
        )
        tallies.append(
            (F.sum(F.when(invalid, n).otherwise(0)) if invalid is not None else F.lit(0))
            .cast("bigint")
            .alias(f"{c}__invalid")
        )
    tallies.append(F.sum(n - 1).cast("bigint").alias("duplicate_rows__invalid"))
    wide = grouped.agg(*tallies)
    stack_args = ", ".join(
        f"'{c}', coalesce(`{c}__null`, 0L), coalesce(`{c}__invalid`, 0L)" for c in LINE_COLUMNS
    )
    return wide.selectExpr(
        f"stack({len(LINE_COLUMNS) + 1}, {stack_args}, "
        "'duplicate_rows', 0L, coalesce(duplicate_rows__invalid, 0L))"
        " AS (column_name, null_rows, invalid_rows)"
    ).select(
        F.col("column_name"),
        F.col("null_rows").cast("bigint"),
        F.col("invalid_rows").cast("bigint"),
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning drops or must coerce, each with its first reason.

    Reasons in order: 'no_customer', 'bad_date', 'bad_quantity', 'bad_price'.
    Repeats are kept; lines without a problem are absent. A pure filter and
    projection: no shuffle.
    """
    require_columns(raw, RAW_COLUMNS, "rejected_lines")
    reason = (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(parse_invoice_time("invoice_date").isNull(), "bad_date")
        .when(F.coalesce(~is_decimal_text("quantity"), F.lit(True)), "bad_quantity")
        .when(F.coalesce(~is_decimal_text("unit_price"), F.lit(True)), "bad_price")
    )
    return (
        raw.select(*RAW_COLUMNS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


__all__ = [
    "CLEAN_COLUMNS",
    "add_total_sales",
    "clean_lines",
    "coerce_numeric",
    "drop_anonymous",
    "drop_duplicate_rows",
    "fill_description",
    "normalize_customer_id",
    "parse_invoice_date",
    "stringify_keys",
    "comparison_keys",
    "finish_lines",
    "line_quality_report",
    "positive_sales_lines",
    "raw_preview",
    "rejected_lines",
    "split_numbers",
]
