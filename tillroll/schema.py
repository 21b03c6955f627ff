"""Declared schemas of the raw feed, the uploaded CSV files and the four stored shop tables.

Every reader in the package applies these schemas instead of inferring types, so a file
whose columns drift fails at the scan rather than deep inside a join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eight columns a till export carries; two raw rows are "the same line" when these agree.
RAW_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

RAW_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_date", StringType()),
        StructField("unit_price", DoubleType()),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
        StructField("file_name", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

CSV_TEXT_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# Header names of the uploaded CSV files and the snake_case column each one feeds.
CSV_HEADER_TO_COLUMN = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Field texts read as missing values in uploaded CSV files (the usual spreadsheet and pandas
# null markers); the empty field is missing as well. Matching is exact: case counts, no trimming.
CSV_NULL_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Parsed CSV rows: the raw columns plus where each line came from.
CSV_ROW_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_date", StringType()),
        StructField("unit_price", DoubleType()),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)

CLEAN_COLUMNS = [
    "row_id",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]

PRICE_TYPE = DecimalType(10, 2)
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
# Largest magnitude a NUMERIC(10,2) column holds.
PRICE_MAX = "99999999.99"


@dataclass(frozen=True)
class StoredTable:
    """One stored table: its columns in order, its key, its references and its text limits."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    # column -> (parent table, parent column)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    # column -> maximum length in characters
    max_length: dict[str, int] = field(default_factory=dict)
    # columns that must fit a 32-bit signed integer
    int32_columns: tuple[str, ...] = ()
    # columns that must fit NUMERIC(10,2) after rounding to cents
    price_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


CUSTOMER = StoredTable(
    "customer",
    StructType([StructField("customer_id", LongType()), StructField("country", StringType())]),
    key=("customer_id",),
    max_length={"country": 50},
    int32_columns=("customer_id",),
)
INVOICE = StoredTable(
    "invoice",
    StructType(
        [
            StructField("invoice_no", StringType()),
            StructField("customer_id", LongType()),
            StructField("invoice_ts", TimestampNTZType()),
        ]
    ),
    key=("invoice_no",),
    references={"customer_id": ("customer", "customer_id")},
    max_length={"invoice_no": 7},
    int32_columns=("customer_id",),
)
PRODUCT = StoredTable(
    "product",
    StructType(
        [
            StructField("stock_code", StringType()),
            StructField("unit_price", PRICE_TYPE),
            StructField("description", StringType()),
        ]
    ),
    key=("stock_code",),
    max_length={"stock_code": 50},
    price_columns=("unit_price",),
)
INVOICE_DETAILS = StoredTable(
    "invoice_details",
    StructType(
        [
            StructField("invoice_no", StringType()),
            StructField("stock_code", StringType()),
            StructField("quantity", IntegerType()),
        ]
    ),
    key=("invoice_no", "stock_code"),
    references={
        "invoice_no": ("invoice", "invoice_no"),
        "stock_code": ("product", "stock_code"),
    },
    max_length={"invoice_no": 7, "stock_code": 50},
    int32_columns=("quantity",),
)

# Parents come before children: the order tables are written and checked in.
STORED_TABLES = [CUSTOMER, INVOICE, PRODUCT, INVOICE_DETAILS]
STORED_BY_NAME = {t.name: t for t in STORED_TABLES}

# The loaded shop tables name the invoice time invoice_date; the normalised batch names it
# invoice_ts. Everything else matches by name.
SHOP_TABLE_FOR = {
    "customer": "shop_customer",
    "invoice": "shop_invoice",
    "product": "shop_product",
    "invoice_details": "shop_invoice_line",
}

QUARANTINE_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("reason", StringType())])

RECOMMENDATION_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("rec_rank", IntegerType()),
        StructField("stock_code", StringType()),
        StructField("score", DoubleType()),
    ]
)

ITEM_VECTOR_SCHEMA = StructType(
    [
        StructField("stock_code", StringType()),
        StructField("buyers", ArrayType(LongType())),
        StructField("n_buyers", LongType()),
    ]
)

VALIDATION_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rule", StringType()),
        StructField("violations", LongType()),
        StructField("ok", BooleanType()),
    ]
)
