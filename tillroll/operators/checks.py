"""Stored-table rules checked before anything is written.

Parquet tables do not enforce keys, references or NOT NULL, so each rule is a query returning
the rows that break it. A load writes only when every rule returns nothing. ``batch`` is a dict
of the four normalised tables (customer, invoice, product, invoice_details); ``stored`` the same
four tables as already loaded, or None for empty targets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import key_text, outside_int32, plain_text, price_out_of_range
from tillroll.schema import STORED_TABLES

TABLE_NAMES = [t.name for t in STORED_TABLES]
RULES = ["not_null", "primary_key", "foreign_key", "domain"]


def _key_text(table: str) -> F.Column:
    spec = next(t for t in STORED_TABLES if t.name == table)
    return key_text(*[F.col(k) for k in spec.key])


def check_not_null(batch: dict[str, DataFrame]) -> DataFrame:
    """One row per table row and column that is null: (table_name, key_text, column_name).
    Apply after the stored-form casts, which turn missing descriptions and countries into text."""
    parts = []
    for spec in STORED_TABLES:
        df = batch[spec.name]
        for column in spec.columns:
            parts.append(
                df.where(F.col(column).isNull()).select(
                    F.lit(spec.name).alias("table_name"),
                    _key_text(spec.name).alias("key_text"),
                    F.lit(column).alias("column_name"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def check_primary_key(batch: dict[str, DataFrame], stored: dict[str, DataFrame] | None) -> DataFrame:
    """Keys that repeat within the batch or already exist in the stored table:
    (table_name, key_text, batch_count, in_stored). Null keys are left to check_not_null.

    One aggregation counts both sides of each key. It combines map-side, and no join has to sort the keys."""
    parts = []
    for spec in STORED_TABLES:
        keys = list(spec.key)
        not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        rows = batch[spec.name].select(*keys, F.lit(1).alias("_new"), F.lit(0).alias("_old"))
        if stored and spec.name in stored:
            rows = rows.unionByName(stored[spec.name].select(*keys, F.lit(0).alias("_new"), F.lit(1).alias("_old")))
        counted = rows.where(not_null).groupBy(*keys).agg(
            F.sum("_new").alias("batch_count"), F.max("_old").alias("_old")
        )
        counted = counted.where("batch_count > 0")
        in_stored = F.col("_old") > 0
        parts.append(
            counted.where((F.col("batch_count") > 1) | in_stored).select(
                F.lit(spec.name).alias("table_name"),
                _key_text(spec.name).alias("key_text"),
                F.col("batch_count").cast("long").alias("batch_count"),
                in_stored.alias("in_stored"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def check_foreign_key(batch: dict[str, DataFrame], stored: dict[str, DataFrame] | None) -> DataFrame:
    """Child rows whose non-null reference matches no parent in the batch or the stored table:
    (table_name, key_text, column_name, missing_value). Anti-joins against the distinct parent
    keys, which are far fewer than child rows."""
    parts = []
    for spec in STORED_TABLES:
        for column, (parent, parent_column) in spec.references.items():
            parent_keys = batch[parent].select(F.col(parent_column).alias("_ref"))
            if stored and parent in stored:
                parent_keys = parent_keys.unionByName(
                    stored[parent].select(F.col(parent_column).alias("_ref"))
                )
            parent_keys = parent_keys.where(F.col("_ref").isNotNull()).distinct()
            child = batch[spec.name].where(F.col(column).isNotNull())
            missing = child.join(parent_keys, child[column] == parent_keys["_ref"], "left_anti")
            parts.append(
                missing.select(
                    F.lit(spec.name).alias("table_name"),
                    _key_text(spec.name).alias("key_text"),
                    F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("missing_value"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def _domain_tests(spec) -> list[tuple[str, F.Column, F.Column]]:
    """(column, whether its value does not fit, the value as text) for each limited column."""
    tests = []
    for column, limit in spec.max_length.items():
        tests.append((column, F.char_length(F.col(column)) > limit, F.col(column)))
    for column in spec.int32_columns:
        tests.append((column, outside_int32(F.col(column)), F.col(column).cast("string")))
    for column in spec.price_columns:
        price = F.col(column).cast("double")
        tests.append((column, price_out_of_range(price), plain_text(price, "double")))
    return tests


def _value_violations(batch: dict[str, DataFrame]) -> DataFrame:
    """(table_name, violations, rule) for the rules not_null and domain, from one scan of each
    table."""
    parts = []
    for spec in STORED_TABLES:
        nulls = [F.count_if(F.col(c).isNull()) for c in spec.columns]
        misfits = [F.count_if(failing) for _, failing, _ in _domain_tests(spec)]
        counts = batch[spec.name].agg(
            sum(nulls, F.lit(0)).cast("long").alias("not_null"),
            sum(misfits, F.lit(0)).cast("long").alias("domain"),
        )
        long = counts.unpivot([], ["not_null", "domain"], "rule", "violations")
        parts.append(long.select(F.lit(spec.name).alias("table_name"), "violations", "rule"))
    return reduce(DataFrame.unionByName, parts)


def check_domain(batch: dict[str, DataFrame]) -> DataFrame:
    """Values that do not fit the stored column types: (table_name, key_text, column_name,
    bad_value). Text longer than its limit in characters, integers outside 32 bits, prices beyond
    NUMERIC(10,2) after rounding to cents. Nulls are left to check_not_null. Apply before the
    price cast, which turns prices that do not fit into nulls."""
    parts = []
    for spec in STORED_TABLES:
        for column, failing, shown in _domain_tests(spec):
            parts.append(
                batch[spec.name].where(F.coalesce(failing, F.lit(False))).select(
                    F.lit(spec.name).alias("table_name"),
                    _key_text(spec.name).alias("key_text"),
                    F.lit(column).alias("column_name"),
                    shown.cast("string").alias("bad_value"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def validate_batch(
    batch: dict[str, DataFrame], stored: dict[str, DataFrame] | None = None
) -> DataFrame:
    """All four rules over a normalised batch: one row per table and rule (always 16):
    (table_name, rule, violations, ok). The batch passes only when every row is ok. ``stored`` may
    hold only some of the tables. Prices are to be given as they are before the stored-form cast."""
    spark = batch["customer"].sparkSession
    reports = {
        "primary_key": check_primary_key(batch, stored),
        "foreign_key": check_foreign_key(batch, stored),
    }
    counted = reduce(
        DataFrame.unionByName,
        [
            report.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations")).withColumn(
                "rule", F.lit(rule)
            )
            for rule, report in reports.items()
        ]
        + [_value_violations(batch)],
    )
    grid = spark.createDataFrame(
        [(t, r) for t in TABLE_NAMES for r in RULES], "table_name string, rule string"
    )
    out = grid.join(counted, ["table_name", "rule"], "left").select(
        "table_name",
        "rule",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )
    return out.withColumn("ok", F.col("violations") == 0)
