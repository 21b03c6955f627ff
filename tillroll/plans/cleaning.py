"""Cleaning, normalising and checking jobs over the raw transaction feed (retail_lines).

Each job takes a session and the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import checks, cleaning
from tillroll.operators import normalize as norm
from tillroll.session import materialize
from tillroll.sources.tables import read_raw_lines, read_shop_tables


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per raw column of the feed, as logged before cleaning."""
    return cleaning.null_profile(read_raw_lines(spark, tables_dir))


def corrupt_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with no description and a zero price, and all rows."""
    return cleaning.corrupt_count(read_raw_lines(spark, tables_dir))


def drop_corrupt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed without its corrupt rows."""
    return cleaning.drop_corrupt(read_raw_lines(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows and surplus copies, after corrupt rows are dropped."""
    return cleaning.duplicate_count(cleaning.drop_corrupt(read_raw_lines(spark, tables_dir)))


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrupt-free feed with exact repeats removed, earliest copy kept."""
    return cleaning.dedup_rows(cleaning.drop_corrupt(read_raw_lines(spark, tables_dir)))


def parse_invoice_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's invoice time as a zoneless timestamp; fails on unreadable text."""
    return cleaning.parse_invoice_dates(read_raw_lines(spark, tables_dir))


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned feed: corrupt rows and repeats dropped, dates parsed, quantities positive."""
    return cleaning.clean_transactions(read_raw_lines(spark, tables_dir))


def cleaned_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned feed, computed once and checkpointed: the jobs below derive several tables
    or checks from it, and each would otherwise repeat the dedup shuffle."""
    return materialize(cleaning.clean_transactions(read_raw_lines(spark, tables_dir)))


def normalized_tables(spark: SparkSession, tables_dir: str, keep: bool = False) -> dict[str, DataFrame]:
    """The four normalised tables; with ``keep`` each is checkpointed for repeated use."""
    tables = norm.normalize(cleaned_rows(spark, tables_dir))
    return {n: materialize(t) for n, t in tables.items()} if keep else tables


def stored_form(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return norm.store_casts(normalized_tables(spark, tables_dir))


def normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four normalised tables of the cleaned feed, stacked with a table_name column."""
    return norm.stack_normalized(normalized_tables(spark, tables_dir))


def store_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised products in stored form: prices in cents, missing descriptions empty."""
    return stored_form(spark, tables_dir)["product"]


def dedup_first_by_key(
    spark: SparkSession, tables_dir: str, keys: list[str] | None = None
) -> DataFrame:
    """The first whole cleaned row per key (default customer_id)."""
    cleaned = cleaning.clean_transactions(read_raw_lines(spark, tables_dir))
    return cleaning.first_by(cleaned, keys or ["customer_id"])


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile counts and the row count after each cleaning and normalising step."""
    raw = read_raw_lines(spark, tables_dir)
    cleaned = cleaned_rows(spark, tables_dir)
    return cleaning.cleaning_audit(raw, norm.normalize(cleaned), cleaned)


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose cleaned rows disagree, with the value first-wins keeps."""
    return norm.key_conflicts(cleaned_rows(spark, tables_dir))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cannot be stored, each with the first rule it breaks."""
    _, held = norm.split_quarantine(read_raw_lines(spark, tables_dir))
    return held


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised rows breaking the stored not-null rules."""
    return checks.check_not_null(norm.fill_text(normalized_tables(spark, tables_dir)))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised keys repeated in the batch or already stored in the shop tables."""
    return checks.check_primary_key(
        normalized_tables(spark, tables_dir), read_shop_tables(spark, tables_dir)
    )


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised rows whose reference has no parent in the batch or the shop tables."""
    return checks.check_foreign_key(
        normalized_tables(spark, tables_dir), read_shop_tables(spark, tables_dir)
    )


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised values that do not fit the stored column types."""
    return checks.check_domain(normalized_tables(spark, tables_dir))


def validate_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four stored-table rules over the normalised feed against the shop tables."""
    return checks.validate_batch(
        norm.fill_text(normalized_tables(spark, tables_dir, keep=True)),
        read_shop_tables(spark, tables_dir),
    )
