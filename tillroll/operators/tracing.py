"""What a load did with every raw row, so that missing or odd stored values can be traced to the feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import is_corrupt
from tillroll.operators.cleaning import first_by, split_copies
from tillroll.operators.normalize import TABLE_KEYS, with_quarantine_reason
from tillroll.schema import RAW_COLUMNS
from tillroll.session import materialize

# The flag that tells whether a table's new row comes from the raw row.
FLAGS = {"customer": "new_customer", "invoice": "new_invoice", "product": "new_product", "invoice_details": "new_line"}


def _same(a: list[str], b: list[str]) -> list:
    return [F.col(x).eqNullSafe(F.col(y)) for x, y in zip(a, b, strict=True)]


def trace_rows(raw: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """One row per raw row, telling what merging the feed into the ``stored`` tables does with it.

    ``outcome`` is set_aside (with its ``reason``), corrupt, repeat (``repeat_of`` is the row_id of the
    copy that is kept), used (a new stored row takes its values from this row) or unused (its keys
    were stored already or came from an earlier row). The flags of ``FLAGS`` tell which tables took it.

    Copies and first rows are found by aggregations that combine map-side, so neither a line repeated
    many times nor a key with many rows gathers in one task."""
    tagged = materialize(
        with_quarantine_reason(raw)
        .withColumn("_corrupt", is_corrupt(F.col("description"), F.col("unit_price")))
        .select("row_id", "file_name", *RAW_COLUMNS, "reason", "_corrupt")
    )
    fit = tagged.where("reason is null and not _corrupt").select("row_id", *RAW_COLUMNS)
    copies = [f"_{c}" for c in RAW_COLUMNS]
    _, several = split_copies(fit)
    groups = several.groupBy(*[F.col(c).alias(f"_{c}") for c in RAW_COLUMNS]).agg(
        F.min("row_id").alias("repeat_of"), F.count(F.lit(1)).alias("_copies")
    )
    repeats = materialize(
        several.join(groups.where("_copies > 1"), _same(RAW_COLUMNS, copies))
        .where("row_id > repeat_of")
        .select("row_id", "repeat_of")
    )

    taken = []
    for table, key in TABLE_KEYS.items():
        # The first row of a key is never a repeat, as its first copy would come before it.
        firsts = first_by(fit.select("row_id", *key), key)
        known = stored[table].select(*[F.col(k).alias(f"_{k}") for k in key])
        new = firsts.join(known, _same(key, [f"_{k}" for k in key]), "left_anti")
        taken.append(new.select("row_id", *[F.lit(t == table).alias(flag) for t, flag in FLAGS.items()]))
    used = reduce(DataFrame.unionByName, taken).groupBy("row_id").agg(*[F.bool_or(f).alias(f) for f in FLAGS.values()])

    outcome = (
        F.when(F.col("reason").isNotNull(), "set_aside")
        .when(F.col("_corrupt"), "corrupt")
        .when(F.col("repeat_of").isNotNull(), "repeat")
        .when(F.col("new_line").isNotNull(), "used")
        .otherwise("unused")
    )
    rows = tagged.select("row_id", "file_name", "reason", "_corrupt")
    return rows.join(repeats, "row_id", "left").join(used, "row_id", "left").select(
        "row_id",
        "file_name",
        outcome.alias("outcome"),
        "reason",
        "repeat_of",
        *[F.coalesce(flag, F.lit(False)).alias(flag) for flag in FLAGS.values()],
    )
