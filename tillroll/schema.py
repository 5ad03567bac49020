"""Column names and schemas shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight worksheet columns, in worksheet order, under their landed names.
LINE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

# Worksheet header text of each landed column, in the same order.
WORKSHEET_HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Raw invoice lines as landed: worksheet cells as text plus upload metadata.
RAW_LINES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LINE_COLUMNS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)

QUANTITY_TYPE = T.DecimalType(12, 3)
PRICE_TYPE = T.DecimalType(14, 4)
# quantity x unit_price keeps every digit: precision 12 + 14 + 1, scale 3 + 4.
SALES_TYPE = T.DecimalType(27, 7)

CLEAN_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType(), False),
        T.StructField("stock_code", T.StringType(), False),
        T.StructField("description", T.StringType(), False),
        T.StructField("quantity", QUANTITY_TYPE, False),
        T.StructField("invoice_date", T.TimestampNTZType(), True),
        T.StructField("unit_price", PRICE_TYPE, False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("country", T.StringType(), True),
        T.StructField("total_sales", SALES_TYPE, False),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_LINES_SCHEMA.fields]

WORKBOOK_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampNTZType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

CSV_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampNTZType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)

# The three scaled RFM features, in model-input order, and their display names.
Z_FEATURES = ["z_recency", "z_frequency", "z_monetary"]
FEATURE_NAMES = ["recency", "frequency", "monetary"]


def require_columns(df, columns, what):
    """Fail early, naming the job, when an input lacks a required column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: input is missing required column(s) {missing}")
