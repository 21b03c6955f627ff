"""Readers for the input tables, each with its declared schema.

A table lives at ``<tables_dir>/<name>.parquet``. Declaring the schema keeps the scan from
sampling files to infer types, and a file whose types drift fails at the read. Filters and
column selections applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.schema import CSV_TEXT_SCHEMA, RAW_SCHEMA

SHOP_CUSTOMER_SCHEMA = StructType(
    [StructField("customer_id", LongType()), StructField("country", StringType())]
)
SHOP_INVOICE_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("customer_id", LongType()),
        StructField("invoice_date", TimestampNTZType()),
    ]
)
SHOP_PRODUCT_SCHEMA = StructType(
    [
        StructField("stock_code", StringType()),
        StructField("unit_price", DecimalType(10, 2)),
        StructField("description", StringType()),
    ]
)
SHOP_INVOICE_LINE_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("quantity", IntegerType()),
    ]
)
REC_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("top_n", IntegerType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)
DELETE_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("entity", StringType()),
        StructField("entity_key", StringType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "retail_lines": RAW_SCHEMA,
    "retail_csv_text": CSV_TEXT_SCHEMA,
    "retail_csv_multiline": CSV_TEXT_SCHEMA,
    "shop_customer": SHOP_CUSTOMER_SCHEMA,
    "shop_invoice": SHOP_INVOICE_SCHEMA,
    "shop_product": SHOP_PRODUCT_SCHEMA,
    "shop_invoice_line": SHOP_INVOICE_LINE_SCHEMA,
    "rec_requests": REC_REQUESTS_SCHEMA,
    "delete_requests": DELETE_REQUESTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_lines")


def read_shop_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four loaded shop tables, keyed by the stored table they hold (customer, invoice,
    product, invoice_details), with columns named as the normalised batch names them."""
    return {
        "customer": read_table(spark, tables_dir, "shop_customer"),
        "invoice": read_table(spark, tables_dir, "shop_invoice").withColumnRenamed(
            "invoice_date", "invoice_ts"
        ),
        "product": read_table(spark, tables_dir, "shop_product"),
        "invoice_details": read_table(spark, tables_dir, "shop_invoice_line"),
    }
