"""Splitting cleaned transactions into the four stored tables, the casts they are stored with,
the raw rows that cannot be stored at all, and the keys whose rows disagree.

Each table is deduplicated on its own key, keeping the whole cleaned row with the smallest order
value. A line whose invoice's first row names another customer therefore still belongs to that
invoice, and a customer may end with no invoice: the stored data keeps what the first row said.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    key_text,
    outside_int32,
    with_invoice_time,
    plain_text,
    price_out_of_range,
)
from tillroll.operators.cleaning import first_by, stack_tables
from tillroll.schema import PRICE_TYPE, STORED_BY_NAME

# Columns each stored table takes from a cleaned row; the first column(s) form the key.
TABLE_COLUMNS = {
    "customer": ["customer_id", "country"],
    "invoice": ["invoice_no", "customer_id", "invoice_ts"],
    "product": ["stock_code", "unit_price", "description"],
    "invoice_details": ["invoice_no", "stock_code", "quantity"],
}
TABLE_KEYS = {name: list(STORED_BY_NAME[name].key) for name in TABLE_COLUMNS}

NORMALIZED_COLUMNS = [
    ("customer_id", "bigint"),
    ("country", "string"),
    ("invoice_no", "string"),
    ("invoice_ts", "timestamp_ntz"),
    ("stock_code", "string"),
    ("unit_price", "double"),
    ("description", "string"),
    ("quantity", "int"),
]

# Reasons a raw row is set aside before cleaning, in the order they are tested.
QUARANTINE_REASONS = ["null_customer", "null_price", "bad_date", "long_text", "out_of_range"]


def normalize(cleaned: DataFrame, order: str = "row_id") -> dict[str, DataFrame]:
    """customer, invoice, product and invoice_details from cleaned rows, each keeping per key the
    row with the smallest order value. Values are unchanged: no rounding, nulls kept. Repeated
    invoice lines are dropped, not summed."""
    tables = {}
    for name, columns in TABLE_COLUMNS.items():
        keys = TABLE_KEYS[name]
        picked = first_by(cleaned.select(order, *columns), keys, order)
        tables[name] = picked.select(*columns)
    return tables


def stack_normalized(tables: dict[str, DataFrame]) -> DataFrame:
    """The four tables stacked: table_name, then every table's columns, null where absent."""
    return stack_tables(tables, NORMALIZED_COLUMNS)


def fill_text(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Normalised tables with a missing product description or customer country as empty text.
    Prices are as they came, so the stored-table rules can still tell an oversized one from none."""
    out = dict(tables)
    for name, column in (("product", "description"), ("customer", "country")):
        filled = F.coalesce(F.col(column), F.lit(""))
        out[name] = tables[name].withColumn(column, filled)
    return out


def store_casts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored form of normalised tables: product prices rounded half away from zero to cents
    as DECIMAL(10,2), a missing product description or customer country stored as empty text.
    Other values pass unchanged. A null price stays null, and one too large for the type becomes
    null: check prices on the result of ``fill_text``."""
    out = fill_text(tables)
    price = F.col("unit_price").try_cast(PRICE_TYPE)
    out["product"] = out["product"].withColumn("unit_price", price)
    return out


def quarantine_reason(
    customer_id: Column,
    unit_price: Column,
    invoice_date: Column,
    invoice_no: Column,
    stock_code: Column,
    country: Column,
) -> Column:
    """The first rule a raw row breaks that would stop it being stored, or null:
    null_customer, null_price, bad_date (neither accepted date form, or no real time),
    long_text (invoice_no over 7, stock_code or country over 50 characters), out_of_range
    (customer_id outside 32-bit integers, or a price beyond NUMERIC(10,2) after rounding)."""
    too_long = (
        (F.char_length(invoice_no) > 7)
        | (F.char_length(stock_code) > 50)
        | (F.char_length(country) > 50)
    )
    return (
        F.when(customer_id.isNull(), F.lit("null_customer"))
        .when(unit_price.isNull(), F.lit("null_price"))
        .when(F.col("_parsed_ts").isNull(), F.lit("bad_date"))
        .when(F.coalesce(too_long, F.lit(False)), F.lit("long_text"))
        .when(outside_int32(customer_id) | price_out_of_range(unit_price), F.lit("out_of_range"))
    )


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Add the quarantine reason column; the invoice date is parsed once per row."""
    parsed = with_invoice_time(raw, "invoice_date", "_parsed_ts")
    return parsed.withColumn(
        "reason",
        quarantine_reason(
            F.col("customer_id"),
            F.col("unit_price"),
            F.col("invoice_date"),
            F.col("invoice_no"),
            F.col("stock_code"),
            F.col("country"),
        ),
    ).drop("_parsed_ts")


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows fit to store, rows set aside with their reason). Every raw row lands in exactly one
    of the two, so set-aside rows take no part in later dedup or first-wins choices."""
    tagged = with_quarantine_reason(raw)
    kept = tagged.where(F.col("reason").isNull()).drop("reason")
    held = tagged.where(F.col("reason").isNotNull())
    return kept, held


# Per entity: key columns and the (attribute, kind) pairs checked for disagreeing values.
CONFLICT_ATTRIBUTES = {
    "customer": (["customer_id"], [("country", "string")]),
    "invoice": (["invoice_no"], [("customer_id", "long"), ("invoice_ts", "timestamp")]),
    "product": (["stock_code"], [("unit_price", "double"), ("description", "string")]),
    "invoice_details": (["invoice_no", "stock_code"], [("quantity", "int")]),
}


def key_conflicts(cleaned: DataFrame, order: str = "row_id") -> DataFrame:
    """Keys whose cleaned rows disagree on an attribute, where first-wins silently drops values.

    One row per (entity, key, attribute) with more than one distinct value, null counting as a
    value: kept_value (the value of the first row, as text), distinct_values and row_count.
    One aggregation per entity covers all its attributes; per key it is combined map-side, so a
    hot key costs no more than others."""
    parts = []
    for entity, (keys, attributes) in CONFLICT_ATTRIBUTES.items():
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for attribute, _ in attributes:
            a = F.col(attribute)
            aggs.append(
                (F.count_distinct(a) + F.max(a.isNull().cast("int"))).alias(f"_n_{attribute}")
            )
        aggs.append(F.min(F.struct(order, *[a for a, _ in attributes])).alias("_first"))
        grouped = cleaned.groupBy(*keys).agg(*aggs)
        kt = (
            F.when(F.col(keys[0]).isNull(), F.lit(None).cast("string")).otherwise(
                key_text(*[F.col(k) for k in keys])
            )
            if len(keys) == 1
            else key_text(*[F.col(k) for k in keys])
        )
        for attribute, kind in attributes:
            parts.append(
                grouped.where(F.col(f"_n_{attribute}") > 1).select(
                    F.lit(entity).alias("entity"),
                    kt.alias("key_text"),
                    F.lit(attribute).alias("attribute"),
                    plain_text(F.col(f"_first.{attribute}"), kind).alias("kept_value"),
                    F.col(f"_n_{attribute}").cast("long").alias("distinct_values"),
                    F.col("row_count").cast("long").alias("row_count"),
                )
            )
    return reduce(DataFrame.unionByName, parts)
