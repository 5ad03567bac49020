"""Column expressions that turn worksheet text into typed values.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation and never raise on dirty input (ANSI mode on or
off): bad text becomes null through the ``try_`` forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import PRICE_TYPE, QUANTITY_TYPE

# A decimal number: optional sign, digits, optional fraction. 'NaN', exponents
# and padded text are not numbers here. Patterns end in \z, as $ also matches before
# a last line break.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# The two invoice time layouts accepted: 'YYYY-MM-DD HH:MM:SS' and 'M/D/YYYY H:MM'.
ISO_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MONTH_FIRST_TIME_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"

# A decimal number in parts that tell its value: minus sign, digits, fraction without zeros at its end.
NUMBER_PARTS = r"^\+?(-?)0*([0-9]+?)(?:\.0*|(\.[0-9]*[1-9])0*)?\z"

# A decimal number as minus sign, integer digits without leading zeros, and the rest.
INTEGER_PART = r"^\+?(-?)0*([0-9]+)(?:\.[0-9]*)?\z"

# A customer number as nearly all of them are written, once a final '.0' is gone.
PLAIN_ID = r"^[1-9][0-9]*\z"

UNKNOWN_DESCRIPTION = "Unknown Description"
MISSING_KEY_TEXT = "nan"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c) -> Column:
    """True when the text is a decimal number; null for null input."""
    return _col(c).rlike(DECIMAL_TEXT)


def parse_invoice_time(c) -> Column:
    """Worksheet invoice time text -> TIMESTAMP_NTZ, or null.

    Only the two accepted layouts are read, and only when they name a real
    calendar time ('2024-02-30 10:00:00' and '0000-00-00 00:00:00' give null).
    Month-first text is rewritten into ISO order and both go through
    ``try_cast``, which is zone-free for TIMESTAMP_NTZ.
    """
    c = _col(c)

    def part(i, width):
        return F.lpad(F.regexp_extract(c, MONTH_FIRST_TIME_TEXT, i), width, "0")

    month_first_as_iso = F.concat(
        part(3, 4), F.lit("-"), part(1, 2), F.lit("-"), part(2, 2),
        F.lit(" "), part(4, 2), F.lit(":"), part(5, 2), F.lit(":00"),
    )
    iso = (
        F.when(c.rlike(ISO_TIME_TEXT), c)
        .when(c.rlike(MONTH_FIRST_TIME_TEXT), month_first_as_iso)
    )
    return iso.try_cast("timestamp_ntz")


def parse_number(c, dtype, what: str) -> Column:
    """Decimal text -> ``dtype``; null when the text is not a decimal number.

    A valid number too large for ``dtype`` stops the job instead of silently
    turning into null (and later into 0).
    """
    c = _col(c)
    out_of_range = F.raise_error(F.concat(F.lit(f"{what} out of range: "), c)).cast(dtype)
    return F.when(is_decimal_text(c), F.coalesce(c.try_cast(dtype), out_of_range))


def parse_quantity(c) -> Column:
    return parse_number(c, QUANTITY_TYPE, "quantity").cast(QUANTITY_TYPE)


def parse_unit_price(c) -> Column:
    return parse_number(c, PRICE_TYPE, "unit_price").cast(PRICE_TYPE)


def number_key(c, value, scale: int) -> Column:
    """What tells two cells apart beside ``value``, their parsed number of ``scale`` decimals.

    Null where the value says it all, which is nearly always. Text that is no number
    stands for itself. A number with more decimals than ``value`` holds is written in its
    shortest form, so '1.00001' and '1.00002' stay different while '1.000010' equals the first.
    """
    c, value = _col(c), _col(value)
    # a cheap test first: the pattern is only tried on text that is long behind its last point
    rounded = (F.length(F.substring_index(c, ".", -1)) > scale) & c.rlike(rf"\.[0-9]{{{scale}}}[0-9]*[1-9]")
    return F.when(value.isNull(), c).when(rounded, F.regexp_replace(c, NUMBER_PARTS, "$1$2$3"))


def normalize_customer_id(c) -> Column:
    """A numeric customer id becomes the text of its integer part.

    '12345.0' and '12345' both give '12345'; '-0.5' gives '0'; any other
    text ('GUEST') is kept as it is. Works on digit strings of any length.
    """
    c = _col(c)
    whole = F.when(c.endswith(".0"), F.substring(c, F.lit(1), F.length(c) - 2)).otherwise(c)
    signed = F.regexp_replace(c, INTEGER_PART, "$1$2")
    return (
        F.when(whole.rlike(PLAIN_ID), whole)
        .when(is_decimal_text(c), F.when(signed == "-0", "0").otherwise(signed))
        .otherwise(c)
    )


def fill_description(c) -> Column:
    return F.coalesce(_col(c), F.lit(UNKNOWN_DESCRIPTION))


def fill_key_text(c) -> Column:
    """Null invoice numbers and stock codes become the text 'nan'."""
    return F.coalesce(_col(c), F.lit(MISSING_KEY_TEXT))
