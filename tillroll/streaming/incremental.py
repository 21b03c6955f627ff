"""Structured Streaming jobs that keep the cleaned tables, purchases and recommendations current
as daily export files (or uploaded CSV files) land in a folder.

Design. Each job is a file-source stream with a declared schema; Spark's checkpoint records
which files each micro-batch took, so a stopped job restarts where it left off and never reads
a file twice. Every micro-batch is turned into a *partial* result whose merge is associative
and commutative (the first row per key by row_id, or counts), and appended to a change log
kept as a versioned table. Each append is tagged with the query's id and micro-batch id, so a
batch replayed after a failure is not appended twice. The current table is the merge of its
log: taking the first row per key again over all logged rows gives exactly what one batch run
over all input gives, however late a row with a smaller row_id arrives. ``compact`` replaces a
log by its merged form so reads stay cheap.

No rows are held in Spark's state store, and nothing is kept on the driver: a micro-batch is an
ordinary DataFrame handled by the batch operators.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.operators import normalize as norm
from tillroll.operators.recommend import recommend_all_customers
from tillroll.operators.similarity import BASKET_CHUNK, item_cooccurrence
from tillroll.operators.skew import hot_keys, salted_join
from tillroll.schema import RAW_COLUMNS, RAW_SCHEMA
from tillroll.session import materialize
from tillroll.sources.csv_text import number_lines, parse_csv_lines
from tillroll.sources.versioned import VersionedTables

BatchHandler = Callable[[DataFrame, int], None]


def raw_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The raw feed as a stream of Parquet export files landing in ``landing_dir``."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def csv_upload_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The lines of uploaded CSV files landing in ``landing_dir``: (file_name, line_no, line, arrival).
    Each file is read as one text, so its header arrives in the same micro-batch as its lines."""
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
        .select("value", F.col("_metadata"))
    )
    return number_lines(files).withColumn("arrival", F.col("file_name"))


def csv_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Uploads that land as Parquet files of numbered text lines, as ``csv_upload_stream`` gives them. A file
    may hold several uploads, each of them whole; no task needs an upload's text in one piece."""
    return (
        spark.readStream.schema("file_name string, line_no int, line string")
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .select("*", F.col("_metadata.file_path").alias("arrival"))
    )


def run_until_caught_up(stream: DataFrame, handler: BatchHandler, checkpoint_dir: str, name: str) -> None:
    """Process every file available now in micro-batches, then stop. Run it again later (same
    checkpoint) to pick up files that arrived since; a stopped run resumes from its last
    committed micro-batch."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


def commit_tag(name: str, batch_id: int, batch: DataFrame) -> str:
    """The tag of a micro-batch's commit. It holds the streaming query's id, which a restart takes over
    from the checkpoint; with a new checkpoint the batches count from 0 again under a new id, so
    they are not taken for batches already stored."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{name}:{query}:{batch_id}" if query else f"{name}:{batch_id}"


# Every this many micro-batches a handler replaces its logs by their merged content, so a
# long-running stream keeps a bounded number of folders per table.
COMPACT_EVERY = 50


def compact_due(batch_id: int, every: int) -> bool:
    return every > 0 and batch_id % every == every - 1


# ---------------------------------------------------------------------------------------------
# Running null counts.
# ---------------------------------------------------------------------------------------------


def null_profile_handler(
    store: VersionedTables, name: str = "null_profile", compact_every: int = COMPACT_EVERY
) -> BatchHandler:
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.publish({"null_counts": cleaning.null_profile(batch)}, txn=commit_tag(name, batch_id, batch))
        if compact_due(batch_id, compact_every):
            merged = current_null_profile(store)
            store.publish({"null_counts": merged}, "replace", txn=commit_tag(name + "-compact", batch_id, batch))

    return handle


def current_null_profile(store: VersionedTables) -> DataFrame:
    """Running null counts per raw column: the sum of every micro-batch's counts."""
    log = store.read("null_counts")
    return log.groupBy("column_name").agg(F.sum("null_count").cast("long").alias("null_count"))


# ---------------------------------------------------------------------------------------------
# Deduplicated raw rows.
# ---------------------------------------------------------------------------------------------


def dedup_handler(
    store: VersionedTables, name: str = "dedup_rows", compact_every: int = COMPACT_EVERY
) -> BatchHandler:
    def handle(batch: DataFrame, batch_id: int) -> None:
        txn = commit_tag(name, batch_id, batch)
        if not store.has_txn(txn):
            store.publish({"dedup_log": cleaning.dedup_large(cleaning.drop_corrupt(batch))}, txn=txn)
        if compact_due(batch_id, compact_every):
            merged = current_dedup_rows(store)
            store.publish({"dedup_log": merged}, "replace", txn=commit_tag(name + "-compact", batch_id, batch))

    return handle


def current_dedup_rows(store: VersionedTables) -> DataFrame:
    """Per group of equal raw rows the copy with the smallest row_id seen so far: the first-wins
    pick over the logged per-batch picks."""
    return cleaning.dedup_large(store.read("dedup_log"))


def write_dedup_rows(store: VersionedTables) -> DataFrame:
    """Write the rows as they stand after the last micro-batch as table ``dedup_rows``, and read it."""
    store.publish({"dedup_rows": current_dedup_rows(store)}, mode="replace")
    return store.read("dedup_rows")


# ---------------------------------------------------------------------------------------------
# Cleaned and normalised tables, with quarantine.
# ---------------------------------------------------------------------------------------------

TABLES = list(norm.TABLE_COLUMNS)


def clean_load_handler(
    store: VersionedTables, name: str = "clean_load", compact_every: int = COMPACT_EVERY
) -> BatchHandler:
    """Per micro-batch: set aside unstorable rows (appended to quarantine), clean the rest, and
    log each table's first row per key within the batch, with its row_id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.publish(clean_load_parts(batch), txn=commit_tag(name, batch_id, batch))
        if compact_due(batch_id, compact_every):
            compact_clean_load(store, txn=commit_tag(name + "-compact", batch_id, batch))

    return handle


def clean_load_parts(batch: DataFrame) -> dict[str, DataFrame]:
    """One micro-batch's log rows: its set-aside rows, and per table the first row per key
    within the batch (with its row_id). The batch is cleaned once for all of them."""
    kept, held = norm.split_quarantine(batch)
    cleaned = materialize(cleaning.clean_transactions(kept))
    parts = {"quarantine": held}
    for table, columns in norm.TABLE_COLUMNS.items():
        parts[f"{table}_log"] = cleaning.first_by(
            cleaned.select("row_id", *columns), norm.TABLE_KEYS[table]
        )
    return parts


def current_tables(
    store: VersionedTables, extra: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """customer, invoice, product and invoice_details in stored form, merged from the logs,
    plus quarantine. ``extra`` adds not yet published log rows (a micro-batch's parts)."""
    logs = _logs(store, extra, [*[f"{t}_log" for t in TABLES], "quarantine"])
    tables = {}
    for table, columns in norm.TABLE_COLUMNS.items():
        merged = cleaning.first_by(logs[f"{table}_log"], norm.TABLE_KEYS[table])
        tables[table] = merged.select(*columns)
    out = norm.store_casts(tables)
    out["quarantine"] = logs["quarantine"]
    return out


def write_clean_tables(store: VersionedTables) -> dict[str, DataFrame]:
    """Write the four tables as they stand after the last micro-batch, in stored form and as one version,
    and read them together with ``quarantine``, to which each micro-batch appends."""
    current = current_tables(store)
    store.publish({name: current[name] for name in TABLES}, mode="replace")
    return {name: store.read(name) for name in [*TABLES, "quarantine"]}


def _logs(store: VersionedTables, extra: dict[str, DataFrame] | None, names: list[str]) -> dict[str, DataFrame]:
    present = set(store.tables())
    logs = {}
    for name in names:
        parts = []
        if name in present:
            parts.append(store.read(name))
        if extra and name in extra:
            parts.append(extra[name])
        logs[name] = reduce(DataFrame.unionByName, parts)
    return logs


def compact_clean_load(store: VersionedTables, txn: str | None = None) -> None:
    """Replace the table logs by their merged content in one version, so later reads stay
    cheap. The merged rows are written to new folders before the switch, so readers never see a
    partly compacted state."""
    merged = {}
    for table in TABLES:
        merged[f"{table}_log"] = cleaning.first_by(
            store.read(f"{table}_log"), norm.TABLE_KEYS[table]
        )
    store.publish(merged, mode="replace", txn=txn)


def current_purchases(
    store: VersionedTables, extra: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Distinct (customer_id, stock_code) of the current invoice and invoice_details tables: a
    line belongs to the customer of its invoice's first row, so a late row with a smaller row_id
    can move an invoice's lines to another customer. Which of a line's logged rows came first makes no
    difference here, so only the invoices are merged."""
    logs = _logs(store, extra, ["invoice_log", "invoice_details_log"])
    invoices = cleaning.first_by(logs["invoice_log"].select("row_id", "invoice_no", "customer_id"), ["invoice_no"])
    lines = logs["invoice_details_log"].select("invoice_no", "stock_code")
    return (
        lines.join(invoices, "invoice_no")
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", "stock_code")
        .distinct()
    )


def cooccurrence_handler(
    store: VersionedTables, name: str = "cooccurrence", compact_every: int = COMPACT_EVERY
) -> BatchHandler:
    """Clean-load handling plus exact, incremental shared-buyer counts.

    Each micro-batch's new purchases (and those it takes away, as a late first row can move an invoice to
    another customer) are logged as +1/-1, and so is every pair that such a purchase forms with its
    customer's others. A pair of purchases is thus counted when the later of them arrives and not again.
    Both logs are committed with the batch's rows, so a replayed batch adds nothing twice."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        txn = commit_tag(name, batch_id, batch)
        if store.has_txn(txn):
            return
        parts = {table: materialize(rows) for table, rows in clean_load_parts(batch).items()}
        present = set(store.tables())
        after = current_purchases(store, parts)
        if "purchase_log" in present:
            before = _logged_purchases(store)
        else:
            before = current_purchases(store) if "invoice_log" in present else after.limit(0)
        sides = after.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
        held = sides.groupBy("customer_id", "stock_code").agg(F.sum("change").alias("change"))
        held = materialize(held)
        parts["purchase_log"] = held.where("change <> 0")
        if "purchase_log" not in present:
            parts["purchase_log"] = held.where("change >= 0").withColumn("change", F.lit(1).cast("long"))
        parts["co_log"] = _pair_changes(held)
        store.publish(parts, txn=txn)
        if compact_due(batch_id, compact_every):
            merged = {f"{t}_log": cleaning.first_by(store.read(f"{t}_log"), norm.TABLE_KEYS[t]) for t in TABLES}
            merged["purchase_log"] = _logged_purchases(store).withColumn("change", F.lit(1).cast("long"))
            merged["co_log"] = _logged_pairs(store)
            store.publish(merged, mode="replace", txn=commit_tag(name + "-compact", batch_id, batch))

    return handle


def _logged_purchases(store: VersionedTables) -> DataFrame:
    log = store.read("purchase_log").groupBy("customer_id", "stock_code").agg(F.sum("change").alias("change"))
    return log.where("change > 0").drop("change")


def _pair_changes(held: DataFrame) -> DataFrame:
    """(seed, cand, co): by how much the shared buyers of two items change, the smaller code being the seed.
    ``held`` has the purchases (customer_id, stock_code) with ``change`` 1 for new ones, -1 for those taken
    away and 0 for those that stay."""
    changed = held.where("change <> 0").select("customer_id", F.col("stock_code").alias("_item"), "change")
    others = held.join(changed.select("customer_id").distinct(), "customer_id", "left_semi").select(
        "customer_id", F.col("stock_code").alias("_other"), F.col("change").alias("_also")
    )
    sizes = others.groupBy("customer_id").agg(F.count(F.lit(1)).alias("basket"))
    hot = hot_keys(sizes, "customer_id", "basket", BASKET_CHUNK)
    # Two purchases that change alike meet twice and count once; a new one never met one taken away.
    pairs = salted_join(changed, others, ["customer_id"], hot, spread_by="_item").where(
        "_also = 0 and _item <> _other or _also = change and _item < _other"
    )
    counted = pairs.groupBy(F.least("_item", "_other").alias("seed"), F.greatest("_item", "_other").alias("cand"))
    return counted.agg(F.sum("change").alias("co")).where("co <> 0")


def _logged_pairs(store: VersionedTables) -> DataFrame:
    log = store.read("co_log").where("seed < cand")
    return log.groupBy("seed", "cand").agg(F.sum("co").cast("long").alias("co")).where("co > 0")


def current_cooccurrence(store: VersionedTables) -> DataFrame:
    """Shared-buyer counts of item pairs, in both orders: the sum of the logged changes, pairs at 0 absent."""
    if "co_log" not in set(store.tables()):
        return item_cooccurrence(current_purchases(store))
    mirrored = F.struct(F.col("cand").alias("seed"), F.col("seed").alias("cand"), "co")
    return _logged_pairs(store).select(F.inline(F.array(F.struct("seed", "cand", "co"), mirrored)))


def recommendations_handler(
    store: VersionedTables, top_n: int = 5, name: str = "recommendations"
) -> BatchHandler:
    """Clean-load handling plus, after each micro-batch, a new version of the recommendations table from all
    purchases so far. Neighbour lists are made from the baskets, which is less work than keeping the
    counts of all item pairs."""
    update_tables = clean_load_handler(store, name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_tables(batch, batch_id)
        txn = commit_tag(name + "-recs", batch_id, batch)
        if store.has_txn(txn):
            return
        recs = recommend_all_customers(materialize(current_purchases(store)), top_n)
        store.publish({"recommendations": recs}, mode="replace", txn=txn)

    return handle


# ---------------------------------------------------------------------------------------------
# Uploaded CSV files.
# ---------------------------------------------------------------------------------------------


def csv_scan_handler(store: VersionedTables, name: str = "csv_scan") -> BatchHandler:
    """Handles micro-batches of CSV lines. An upload is taken once, whole: if its name arrives again, even
    with other content, the later one is left out."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        uploads = batch.groupBy("file_name").agg(F.min("arrival").alias("arrival"))
        if "csv_files" in store.tables():
            uploads = uploads.join(store.read("csv_files"), "file_name", "left_anti")
        uploads = materialize(uploads)
        lines = batch.join(uploads, ["file_name", "arrival"], "left_semi").drop("arrival")
        parts = {"csv_rows": parse_csv_lines(lines), "csv_files": uploads.select("file_name")}
        store.publish(parts, txn=commit_tag(name, batch_id, batch))

    return handle


def current_csv_rows(store: VersionedTables) -> DataFrame:
    """Parsed CSV rows of all uploads that arrived, one per (file_name, line_no)."""
    return store.read("csv_rows")


def stacked_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for a set of tables."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


__all__ = [
    "RAW_COLUMNS",
    "clean_load_handler",
    "clean_load_parts",
    "compact_clean_load",
    "cooccurrence_handler",
    "csv_line_stream",
    "csv_scan_handler",
    "csv_upload_stream",
    "current_cooccurrence",
    "current_csv_rows",
    "current_dedup_rows",
    "current_null_profile",
    "current_purchases",
    "current_tables",
    "dedup_handler",
    "null_profile_handler",
    "raw_feed_stream",
    "recommendations_handler",
    "run_until_caught_up",
    "stacked_counts",
    "write_clean_tables",
    "write_dedup_rows",
]
