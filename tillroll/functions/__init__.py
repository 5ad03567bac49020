"""Column expressions for parsing worksheet text."""

from .parsing import (
    DECIMAL_TEXT,
    ISO_TIME_TEXT,
    MONTH_FIRST_TIME_TEXT,
    UNKNOWN_DESCRIPTION,
    fill_description,
    fill_key_text,
    is_decimal_text,
    normalize_customer_id,
    number_key,
    parse_invoice_time,
    parse_quantity,
    parse_unit_price,
)

__all__ = [
    "DECIMAL_TEXT",
    "ISO_TIME_TEXT",
    "MONTH_FIRST_TIME_TEXT",
    "UNKNOWN_DESCRIPTION",
    "fill_description",
    "fill_key_text",
    "is_decimal_text",
    "normalize_customer_id",
    "number_key",
    "parse_invoice_time",
    "parse_quantity",
    "parse_unit_price",
]
