"""Profiling and cleaning of the raw transaction feed.

Cleaning runs in a fixed order: drop corrupt lines, drop exact repeats keeping the earliest copy,
parse the invoice time, make quantities positive. Repeats are removed *before* the absolute value
is taken, so a sale and its mirrored return both survive.

"Earliest" always means the smallest value of an order column (``row_id`` for the raw feed).
First-wins picks are written as ``min(struct(order, ...))`` aggregations: Spark combines them on
the map side before the shuffle, so a key holding a third of all rows (a wholesale account, a
best-selling product) is collapsed per partition instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import is_corrupt, with_invoice_time
from tillroll.schema import CLEAN_COLUMNS, RAW_COLUMNS
from tillroll.session import materialize


def null_profile(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls per raw column, one row per column: (column_name, null_count).

    One pass over the feed; only true nulls count (empty text and zero do not)."""
    columns = columns or RAW_COLUMNS
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("long")
    )


def corrupt_count(raw: DataFrame) -> DataFrame:
    """One row: corrupt_rows (no description and price exactly 0) and total_rows."""
    return raw.agg(
        F.count_if(is_corrupt(F.col("description"), F.col("unit_price"))).alias("corrupt_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def drop_corrupt(raw: DataFrame) -> DataFrame:
    """All rows except corrupt ones; columns and values unchanged. The filter is a plain
    predicate, so it runs inside the scan's code-generated stage."""
    return raw.where(~is_corrupt(F.col("description"), F.col("unit_price")))


def duplicate_count(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: distinct_rows (groups of equal rows, null matching null) and duplicate_rows
    (surplus copies: three equal rows count 2)."""
    columns = columns or RAW_COLUMNS
    groups = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def first_by(rows: DataFrame, keys: list[str], order: str = "row_id") -> DataFrame:
    """Per distinct value of ``keys`` (null being one value) the whole row with the smallest
    ``order``. Later rows never fill in values of the first. Output keeps the input's columns.
    Without columns besides these, only ``order`` is aggregated, which Spark does by hashing."""
    rest = [c for c in rows.columns if c not in keys and c != order]
    if not rest and order not in keys:
        return rows.groupBy(*keys).agg(F.min(order).alias(order)).select(*rows.columns)
    picked = rows.groupBy(*keys).agg(F.min(F.struct(order, *rest)).alias("_first"))
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in rows.columns]
    )


def dedup_rows(rows: DataFrame, columns: list[str] | None = None, order: str = "row_id") -> DataFrame:
    """Remove exact repeats of the raw columns, keeping the copy with the smallest order value
    with all of its own columns (file name and load time included)."""
    return first_by(rows, columns or RAW_COLUMNS, order)


def split_copies(rows: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows that surely have no copy, rows that may have one), copies being equal in ``columns``.

    Equal rows have equal hashes, so whole rows need to be grouped only where a hash occurs more than once. Counting
    hashes takes a task a small part of the memory that grouping whole rows does."""
    hashed = rows.withColumn("_hash", F.xxhash64(*(columns or RAW_COLUMNS)))
    counts = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = materialize(counts.where("_rows > 1").select("_hash"))
    single, several = (hashed.join(repeated, "_hash", how).select(*rows.columns) for how in ("left_anti", "left_semi"))
    return single, several


def dedup_large(rows: DataFrame, columns: list[str] | None = None, order: str = "row_id") -> DataFrame:
    """What ``dedup_rows`` gives, for tables too large to group whole. Hashes are counted when it is called."""
    single, several = split_copies(rows, columns)
    return single.unionByName(dedup_rows(several, columns, order))


def with_invoice_ts(rows: DataFrame, fail_on_bad: bool = True) -> DataFrame:
    """Replace invoice_date text by invoice_ts, keeping the column position. With
    ``fail_on_bad`` the job fails on text that names no real time, quoting it; otherwise such
    rows get a null timestamp."""
    parsed = with_invoice_time(rows, "invoice_date", "invoice_ts", fail_on_bad)
    return parsed.select(*["invoice_ts" if c == "invoice_date" else c for c in rows.columns])


def parse_invoice_dates(raw: DataFrame) -> DataFrame:
    """(row_id, invoice_ts) for every raw row; fails on text that names no real time."""
    return with_invoice_ts(raw.select("row_id", "invoice_date")).select("row_id", "invoice_ts")


def clean_transactions(raw: DataFrame, order: str = "row_id") -> DataFrame:
    """Drop corrupt rows, drop exact repeats keeping the first, parse dates, take the absolute
    quantity. One row per kept row, other values unchanged."""
    kept = dedup_rows(drop_corrupt(raw).select(order, *RAW_COLUMNS), order=order)
    cleaned = with_invoice_ts(kept).withColumn("quantity", F.abs(F.col("quantity")))
    columns = [order] + [c for c in CLEAN_COLUMNS if c != "row_id"]
    return cleaned.select(*columns)


def cleaning_audit(
    raw: DataFrame, tables: dict[str, DataFrame], cleaned: DataFrame | None = None
) -> DataFrame:
    """The counts logged while cleaning and normalising, one row per measure: raw size, nulls per
    column, corrupt rows, the size after each step and the size of each normalised table.

    ``tables`` are the normalised tables built from ``raw``. All profile counts come from one
    aggregation over the feed. The size after dedup is the row count of ``cleaned`` (the
    cleaned rows, one per kept row) when given, else one grouping of the corrupt-free rows.
    Each part is turned long and the parts are stacked, so no part waits on another."""
    profile_measures = ["raw_rows"] + [f"null_{c}" for c in RAW_COLUMNS] + ["corrupt_rows"]
    profile = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in RAW_COLUMNS],
        F.count_if(is_corrupt(F.col("description"), F.col("unit_price"))).alias("corrupt_rows"),
    )
    if cleaned is None:
        dups = duplicate_count(drop_corrupt(raw)).select(
            (F.col("distinct_rows") + F.col("duplicate_rows")).alias("after_corrupt"),
            "duplicate_rows",
            F.col("distinct_rows").alias("after_dedup"),
        )
    else:
        kept = drop_corrupt(raw).agg(F.count(F.lit(1)).alias("after_corrupt"))
        deduped = cleaned.agg(F.count(F.lit(1)).alias("after_dedup"))
        dups = _long(kept, ["after_corrupt"]).unionByName(_long(deduped, ["after_dedup"]))
        dups = dups.groupBy().pivot("measure", ["after_corrupt", "after_dedup"]).agg(F.first("amount"))
        dups = dups.select(
            "after_corrupt",
            (F.col("after_corrupt") - F.col("after_dedup")).alias("duplicate_rows"),
            "after_dedup",
        )
    parts = [
        _long(profile, profile_measures),
        _long(dups, ["after_corrupt", "duplicate_rows", "after_dedup"]),
    ]
    for name in ("customer", "invoice", "product", "invoice_details"):
        size = tables[name].agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        parts.append(_long(size, [f"{name}_rows"]))
    return reduce(DataFrame.unionByName, parts)


def _long(one_row: DataFrame, measures: list[str]) -> DataFrame:
    return one_row.select(*[F.col(m).cast("long") for m in measures]).unpivot(
        [], measures, "measure", "amount"
    )


def stack_tables(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """Stack differently shaped tables into one frame with a table_name column; columns a table
    lacks are null. ``columns`` lists (name, type) of the stacked frame."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                *[
                    (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                    for c, t in columns
                ],
            )
        )
    return reduce(DataFrame.unionByName, parts)
