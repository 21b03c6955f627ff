"""Equi-joins that stay balanced when a few keys hold a large share of the rows.

A key such as a wholesale account or a best-selling product can hold a third of all rows. A
plain sort-merge join sends every row of that key to one task. Here each key's number of parts
follows from its row count: the left side's rows get a salt from a hash of another column, and the
right side's rows are copied once per salt. The numbers are joined on as a column, so any number of
keys can be split and none passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(counts: DataFrame, key: str, count_col: str, rows_per_task: int) -> DataFrame:
    """(key, _salts) for every key that needs more than one part of ``rows_per_task`` rows.
    ``counts`` holds one row per key (already aggregated)."""
    salts = F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int")
    return counts.select(key, salts.alias("_salts")).where(F.col(key).isNotNull() & (salts > 1))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    hot: DataFrame,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``left`` and ``right`` on the columns ``on`` (the first of them is the possibly hot
    key). Rows on the left are spread over their key's salts by a hash of ``spread_by``; right rows
    are copied once per salt. Inner and left joins keep their meaning, since each left row meets
    every right row of its key in exactly one salt. Keys that ``hot`` does not list have one."""
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    salt = F.pmod(F.xxhash64(F.col(spread_by)), salts).cast("int")
    left_salted = left.join(hot, on[0], "left").withColumn("_salt", salt).drop("_salts")
    copies = F.explode(F.sequence(F.lit(0), salts - 1))
    right_salted = right.join(hot, on[0], "left").withColumn("_salt", copies).drop("_salts")
    return left_salted.join(right_salted, on + ["_salt"], how).drop("_salt")
