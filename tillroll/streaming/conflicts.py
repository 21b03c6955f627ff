"""Keys whose rows disagree, kept current as export files land.

Spark's state store remembers every distinct feed row, so an exact repeat counts once even if it arrives weeks later
or after a restart. The table ``key_values`` is a log: each micro-batch appends, for its keys and attributes, the
values seen with their number of rows and first row. These merge by sums and minimums, in any order, so a micro-batch
costs what its own rows cost, however much arrived before. ``current_key_conflicts`` merges the log;
``write_key_conflicts`` stores the result as table ``key_conflicts``, for instance whenever the stream has caught up.

The state grows with the distinct rows of the feed; within ``state_on_disk`` a stream keeps it in Spark's RocksDB state
store, so that it needs no executor's memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import key_text, plain_text
from tillroll.operators import cleaning
from tillroll.operators.normalize import CONFLICT_ATTRIBUTES
from tillroll.schema import RAW_COLUMNS
from tillroll.sources.versioned import VersionedTables
from tillroll.streaming.incremental import COMPACT_EVERY, BatchHandler, commit_tag, compact_due

# The key's parts come first: they differ early, which makes sorting by these columns cheap.
_OF_KEY = ["first_key", "second_key", "entity", "attribute"]

# Kinds of values whose text in reports is not that of a cast, with the type to read them back.
_FORMATTED = {"double": "double", "timestamp": "timestamp_ntz"}

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams first started within this context keep their state in RocksDB. Those that are restarted stay with
    the store of their checkpoint."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def counted_row_stream(feed: DataFrame) -> DataFrame:
    """The feed's rows without corrupt ones, with ``rows`` 0, and once more with ``rows`` 1 for those whose
    content arrives for the first time. Summing ``rows`` counts distinct rows, while the smallest
    row_id covers late repeats too."""
    rows = cleaning.drop_corrupt(feed).select("row_id", *RAW_COLUMNS)
    new = rows.dropDuplicates(RAW_COLUMNS)
    return rows.withColumn("rows", F.lit(0)).unionByName(new.withColumn("rows", F.lit(1)))


def _key_values(counted: DataFrame) -> DataFrame:
    """(first_key, second_key, entity, attribute, value, first_row, rows) of counted rows: one row per value."""
    cleaned = cleaning.with_invoice_ts(counted).withColumn("quantity", F.abs("quantity"))
    seen = [
        F.struct(
            F.col(keys[0]).cast("string").alias("first_key"),
            (F.col(keys[1]) if len(keys) > 1 else F.lit(None)).cast("string").alias("second_key"),
            F.lit(entity).alias("entity"),
            F.lit(attribute).alias("attribute"),
            F.col(attribute).cast("string").alias("value"),
        )
        for entity, (keys, attributes) in CONFLICT_ATTRIBUTES.items()
        for attribute, _ in attributes
    ]
    return _merged(cleaned.select(F.col("row_id").alias("first_row"), "rows", F.inline(F.array(*seen))))


def _merged(values: DataFrame) -> DataFrame:
    by_value = values.groupBy(*_OF_KEY, "value")
    return by_value.agg(F.min("first_row").alias("first_row"), F.sum("rows").cast("long").alias("rows"))


def key_conflicts_handler(
    store: VersionedTables, name: str = "key_conflicts", compact_every: int = COMPACT_EVERY
) -> BatchHandler:
    """Handles micro-batches of ``counted_row_stream``. A micro-batch replayed after a failure is not
    counted again."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        txn = commit_tag(name, batch_id, batch)
        if store.has_txn(txn):
            # Its rows must still pass through the state store, which otherwise lacks this micro-batch.
            batch.write.format("noop").mode("overwrite").save()
        else:
            store.publish({"key_values": _key_values(batch)}, txn=txn)
        if compact_due(batch_id, compact_every):
            merged = _merged(store.read("key_values"))
            store.publish({"key_values": merged}, "replace", txn=commit_tag(name + "-compact", batch_id, batch))

    return handle


def current_key_conflicts(store: VersionedTables) -> DataFrame:
    """The conflicts among all rows that arrived, as ``operators.normalize.key_conflicts`` reports them."""
    # Dealt by key once, the values are merged and then compared without another shuffle.
    values = _merged(store.read("key_values").repartition(*_OF_KEY))
    found = values.groupBy(*_OF_KEY).agg(
        F.min(F.struct("first_row", "value")).alias("_first"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("rows").alias("row_count"),
    )
    return found.where("distinct_values > 1").select(
        "entity",
        _key_text().alias("key_text"),
        "attribute",
        _value_text(F.col("_first.value")).alias("kept_value"),
        "distinct_values",
        "row_count",
    )


def _key_text() -> Column:
    pairs = [entity for entity, (keys, _) in CONFLICT_ATTRIBUTES.items() if len(keys) > 1]
    both = key_text(F.col("first_key"), F.col("second_key"))
    return F.when(F.col("entity").isin(pairs), both).otherwise(F.col("first_key"))


def _value_text(value: Column) -> Column:
    """A logged value as reports show it."""
    text = value
    for entity, (_, attributes) in CONFLICT_ATTRIBUTES.items():
        for attribute, kind in attributes:
            if kind in _FORMATTED:
                here = (F.col("entity") == entity) & (F.col("attribute") == attribute)
                text = F.when(here, plain_text(value.try_cast(_FORMATTED[kind]), kind)).otherwise(text)
    return text


def write_key_conflicts(store: VersionedTables) -> DataFrame:
    """Write the conflicts as they stand after the last micro-batch as table ``key_conflicts``, and read it."""
    store.publish({"key_conflicts": current_key_conflicts(store)}, mode="replace")
    return store.read("key_conflicts")
