"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay inside
whole-stage code generation and never ship rows to Python."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import INT32_MAX, INT32_MIN, PRICE_MAX

# Invoice time as the tills write it: M/d/yyyy H:mm with optional :ss (one or two digits for
# month, day and hour), or yyyy-MM-dd HH:mm:ss.
US_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:(\d{2}))?$"
ISO_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def parse_invoice_ts(c: Column) -> Column:
    """Invoice date text to a zoneless timestamp, or null when the text fits neither format or
    names no real date or time. No time zone applies, so every local time exists.

    The patterns decide which texts are accepted; Spark's own cast then reads the numbers."""
    month, day = F.substring_index(c, "/", 1), F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    year_and_time = F.substring_index(c, "/", -1)
    year, time = F.substring_index(year_and_time, " ", 1), F.substring_index(year_and_time, " ", -1)
    year_first = F.when(c.contains("/"), F.concat(F.concat_ws("-", year, month, day), F.lit(" "), time)).otherwise(c)
    accepted = c.rlike(f"{US_DATE_PATTERN}|{ISO_DATE_PATTERN}")
    return F.when(accepted, year_first.try_cast("timestamp_ntz"))


def with_invoice_time(df: DataFrame, source: str, target: str, fail_on_bad: bool = False) -> DataFrame:
    """Add ``target``, the timestamp read from the text column ``source``. With ``fail_on_bad``
    the job fails with an error quoting any non-null text that names no real time."""
    out = df.withColumn(target, parse_invoice_ts(F.col(source)))
    if fail_on_bad:
        bad = F.col(source).isNotNull() & F.col(target).isNull()
        message = F.concat(F.lit("invoice date is not a real time: '"), F.col(source), F.lit("'"))
        out = out.withColumn(target, F.when(bad, F.raise_error(message)).otherwise(F.col(target)))
    return out


def is_corrupt(description: Column, unit_price: Column) -> Column:
    """A raw line with no description and a price of exactly zero. A null price is not zero and a
    blank description is not missing. Never null, so it can be negated safely."""
    return description.isNull() & unit_price.eqNullSafe(F.lit(0.0))


def price_cents(unit_price: Column) -> Column:
    """The double rounded half away from zero to cents, from its shortest decimal text
    (1.005 -> 1.01). Wide enough that only absurd magnitudes give null."""
    return unit_price.try_cast("decimal(38,2)")


def price_out_of_range(unit_price: Column) -> Column:
    """True when a non-null price does not fit NUMERIC(10,2) after rounding to cents. Only prices near
    the limit or above it need the rounding."""
    cents = price_cents(unit_price)
    too_large = unit_price.isNotNull() & (
        cents.isNull() | (F.abs(cents) > F.lit(PRICE_MAX).cast("decimal(38,2)"))
    )
    return F.when(F.abs(unit_price) < F.floor(F.lit(float(PRICE_MAX))), F.lit(False)).otherwise(too_large)


def outside_int32(c: Column) -> Column:
    return c.isNotNull() & ((c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX)))


def plain_text(c: Column, kind: str) -> Column:
    """A value as text for reports: numbers in plain decimal without exponent, timestamps as
    yyyy-MM-dd HH:mm:ss, text unchanged, null staying null."""
    if kind == "double":
        fixed = c.try_cast("decimal(38,12)").cast("string")
        trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
        return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
            F.coalesce(trimmed, c.cast("string"))
        )
    if kind == "timestamp":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def key_text(*parts: Column) -> Column:
    """Key parts joined by '|', a null part written as empty text."""
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def score_units(sim: Column) -> Column:
    """Similarity in integer units of 1e-12, so sums do not depend on the order of addition."""
    return F.floor(sim * F.lit(1e12) + F.lit(0.5)).cast("long")
