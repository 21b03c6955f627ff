"""Loading jobs: the raw feed or uploaded CSV text into the four shop tables, all or nothing.

Targets are versioned table sets (see ``sources.versioned``). A load normalises its input,
stages the new rows in folders no reader sees, checks keys, references, nulls and domains on
the staged rows (so the batch is computed once and checked from Parquet, not recomputed), and
only then commits them as one new version. Append is the default; replace is asked for.

Each ``*_job`` function below takes (spark, tables_dir) for running against a folder of input
tables; target folders are created fresh under the cluster's shared folder.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import checks, cleaning
from tillroll.operators import normalize as norm
from tillroll.schema import QUARANTINE_SCHEMA, STORED_TABLES
from tillroll.session import materialize, new_work_dir, shared_dir
from tillroll.sources.csv_text import join_broken_records, parse_csv_lines, read_delimited, write_delimited
from tillroll.sources.tables import read_raw_lines, read_shop_tables, read_table
from tillroll.sources.versioned import LoadInterrupted, VersionedTables

SHOP_NAMES = [t.name for t in STORED_TABLES]
KEYS = {t.name: list(t.key) for t in STORED_TABLES}


class LoadRejected(RuntimeError):
    """A batch broke a stored-table rule; nothing was written."""

    def __init__(self, report: list):
        self.report = report
        failing = [f"{r['table_name']}.{r['rule']}={r['violations']}" for r in report if not r["ok"]]
        super().__init__("load rejected: " + ", ".join(failing))


def _stored(store: VersionedTables) -> dict[str, DataFrame]:
    """Those of the four tables that the target holds."""
    present = store.tables()
    return {name: store.read(name) for name in SHOP_NAMES if name in present}


def batch_tables(cleaned: DataFrame, order: str = "row_id") -> dict[str, DataFrame]:
    """The four tables in stored form from cleaned rows."""
    return norm.store_casts(norm.normalize(cleaned, order))


def load_strict(raw: DataFrame, store: VersionedTables, mode: str = "append") -> DataFrame:
    """Clean, normalise and validate the whole feed, then write the four tables together, or
    nothing if any rule finds a violation (a null customer in the feed fails the load).

    Returns one row per table and rule: violations and rows_written (0 everywhere when
    anything is violated)."""
    normalized = norm.normalize(materialize(cleaning.clean_transactions(raw)))
    normalized["product"] = materialize(normalized["product"])
    staged = store.stage(norm.store_casts(normalized))
    stored = _stored(store) if mode == "append" else None
    # Products are checked with their prices as read: the stored type has no room for some.
    batch = {n: staged.read(n) for n in SHOP_NAMES}
    batch["product"] = norm.fill_text(normalized)["product"]
    report = checks.validate_batch(batch, stored).collect()
    ok = all(r["ok"] for r in report)
    if ok:
        written = store.commit(staged, mode)
    else:
        staged.discard()
        written = {}
    rows = [
        (r["table_name"], r["rule"], int(r["violations"]), int(written.get(r["table_name"], 0)))
        for r in report
    ]
    return raw.sparkSession.createDataFrame(
        rows, "table_name string, rule string, violations bigint, rows_written bigint"
    )


def quarantine_batch(raw: DataFrame, order: str = "row_id") -> dict[str, DataFrame]:
    """The four stored-form tables from the rows fit to store, plus the set-aside rows with
    their reason as a fifth table, quarantine."""
    kept, held = norm.split_quarantine(raw)
    tables = batch_tables(materialize(cleaning.clean_transactions(kept, order)), order)
    tables["quarantine"] = held
    return tables


def load_with_quarantine(
    raw: DataFrame,
    store: VersionedTables,
    mode: str = "append",
    interrupt_after: int | None = None,
) -> tuple[dict[str, int], list]:
    """Set aside raw rows that cannot be stored, load the rest, and write the set-aside rows as
    the quarantine table, all five in one version. In append mode the batch is checked against
    what the targets already hold; any violation raises LoadRejected and writes nothing.
    Returns (rows written per table, validation report)."""
    tables = quarantine_batch(raw)
    staged = store.stage(tables, interrupt_after)
    stored = _stored(store) if mode == "append" else None
    report = checks.validate_batch({n: staged.read(n) for n in SHOP_NAMES}, stored).collect()
    if not all(r["ok"] for r in report):
        staged.discard()
        raise LoadRejected(report)
    return store.commit(staged, mode), report


def seed_from_shop(spark: SparkSession, tables_dir: str, store: VersionedTables, names=None) -> None:
    """Import the loaded shop tables into a versioned target as its first version."""
    shop = read_shop_tables(spark, tables_dir)
    names = names or SHOP_NAMES
    store.publish({n: shop[n] for n in names}, mode="replace")


def merge_new_keys(
    batch: dict[str, DataFrame], store: VersionedTables, keys: dict[str, list[str]]
) -> DataFrame:
    """Insert the batch rows whose key the target does not hold; stored rows never change, so a
    rerun inserts nothing. Returns (table_name, rows_before, rows_inserted, rows_skipped,
    rows_after) per table. New keys are found with an anti-join keyed by the table key; the
    batch is counted by an observation on the same pass that writes the inserts."""
    before = store.row_counts()
    present = set(store.tables())
    inserts = {}
    seen = {}
    for name, df in batch.items():
        seen[name] = Observation(f"batch_{name}")
        observed = df.observe(seen[name], F.count(F.lit(1)).alias("rows"))
        inserts[name] = unstored(observed, store.read(name), keys[name]) if name in present else observed
    staged = store.stage(inserts)
    added = store.commit(staged, "append")
    rows = []
    for name in batch:
        b = int(before.get(name, 0))
        a = int(added.get(name, 0))
        rows.append((name, b, a, int(seen[name].get["rows"]) - a, b + a))
    return store.spark.createDataFrame(
        rows,
        "table_name string, rows_before bigint, rows_inserted bigint, rows_skipped bigint, "
        "rows_after bigint",
    )


def _by_key(rows: DataFrame, others: DataFrame, key: list[str], how: str) -> DataFrame:
    """The rows whose key the others have (``left_semi``) or lack (``left_anti``); a null key part matches
    a null one."""
    others = others.select(*[F.col(k).alias(f"_{k}") for k in key])
    return rows.join(others, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key], how)


def unstored(batch: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """The batch rows whose key the stored table lacks."""
    return _by_key(batch, stored, key, "left_anti")


def withdraw_file(raw: DataFrame, file_name: str, store: VersionedTables) -> DataFrame:
    """Take one export file back out of tables that ``load_with_quarantine`` filled from ``raw``, as if it
    had never been loaded, and publish the corrected tables together.

    Only the keys that occur in the file can change. For these each table's first row is picked again
    from the rows of the other files; all other stored rows stay as they are. Returns one row per
    table: rows_before, rows_removed (keys gone), rows_changed (keys with another value) and
    rows_after."""
    withdrawn, _ = norm.split_quarantine(raw.where(F.col("file_name") == file_name))
    others, _ = norm.split_quarantine(raw.where(F.col("file_name") != file_name))
    before = store.row_counts()
    tables, rows = {}, []
    for name in SHOP_NAMES:
        key, stored = KEYS[name], store.read(name)
        touched = materialize(withdrawn.select(*key).distinct())
        again = cleaning.clean_transactions(_by_key(others, touched, key, "left_semi"))
        picked = materialize(batch_tables(again)[name])
        tables[name] = _by_key(stored, touched, key, "left_anti").unionByName(picked)

        new = picked.select(F.struct(*stored.columns).alias("_new"))
        same_key = [F.col(k).eqNullSafe(F.col(f"_new.{k}")) for k in key]
        same_row = F.struct(*stored.columns).eqNullSafe(F.col("_new"))
        removed, changed = (
            _by_key(stored, touched, key, "left_semi")
            .join(new, same_key, "left")
            .agg(F.count_if(F.col("_new").isNull()), F.count_if(F.col("_new").isNotNull() & ~same_row))
            .first()
        )
        rows.append((name, before[name], removed, changed, before[name] - removed))
    tables["quarantine"] = store.read("quarantine").where(F.col("file_name") != file_name)
    left = store.publish(tables, mode="replace")["quarantine"]
    rows.append(("quarantine", before["quarantine"], before["quarantine"] - left, 0, left))
    return store.spark.createDataFrame(
        rows,
        "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint, rows_after bigint",
    )


def expected_counts(batch: dict[str, DataFrame], store: VersionedTables) -> dict[str, int]:
    """Rows each table should hold once the batch is merged: those stored now plus the new keys."""
    return {
        name: store.read(name).count() + unstored(df, store.read(name), KEYS[name]).count()
        for name, df in batch.items()
    }


def compare_counts(expected: dict[str, int], store: VersionedTables) -> list[tuple[str, int, int, bool]]:
    """Count each published table afresh and set it against the rows expected. A difference gives a
    warning and leaves the load as it is."""
    store.refresh()
    rows = []
    for name, wanted in expected.items():
        found = store.read(name).count()
        if found != wanted:
            warnings.warn(f"table {name} should hold {wanted} rows after the load but holds {found}", stacklevel=2)
        rows.append((name, wanted, found, found == wanted))
    return rows


def cascade_delete(requests: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four tables after applying erasure requests (entity customer, invoice or product;
    entity_key the key as text). Deleting a customer removes its invoices and their lines;
    an invoice its lines; a product every line naming it. Keys match exactly; repeats act once
    and order does not matter. Each step is an anti- or semi-join on a key."""
    wanted = requests.select("entity", "entity_key").distinct()

    def keys_of(entity: str) -> DataFrame:
        return wanted.where(F.col("entity") == entity).select(F.col("entity_key").alias("_k"))

    customer = tables["customer"].withColumn("_k", F.col("customer_id").cast("string"))
    customer_left = customer.join(keys_of("customer"), "_k", "left_anti").drop("_k")
    invoice = tables["invoice"]
    gone_customers = customer.join(keys_of("customer"), "_k", "left_semi").select("customer_id")
    invoice_left = invoice.join(gone_customers, "customer_id", "left_anti").join(
        keys_of("invoice").withColumnRenamed("_k", "invoice_no"), "invoice_no", "left_anti"
    )
    gone_invoices = invoice.join(invoice_left.select("invoice_no"), "invoice_no", "left_anti").select(
        "invoice_no"
    )
    product_left = tables["product"].join(
        keys_of("product").withColumnRenamed("_k", "stock_code"), "stock_code", "left_anti"
    )
    lines_left = (
        tables["invoice_details"]
        .join(gone_invoices, "invoice_no", "left_anti")
        .join(keys_of("product").withColumnRenamed("_k", "stock_code"), "stock_code", "left_anti")
    )
    return {
        "customer": customer_left.select(*tables["customer"].columns),
        "invoice": invoice_left.select(*tables["invoice"].columns),
        "product": product_left.select(*tables["product"].columns),
        "invoice_details": lines_left.select(*tables["invoice_details"].columns),
    }


def _counts_frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """Whether both hold the same rows equally often, from one aggregation over the two."""
    sides = a.withColumn("_side", F.lit(1)).union(b.withColumn("_side", F.lit(-1)))
    return sides.groupBy(*a.columns).agg(F.sum("_side").alias("_side")).where("_side <> 0").isEmpty()


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of input tables.
# ---------------------------------------------------------------------------------------------


def etl_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict all-or-nothing load of the raw feed into empty targets."""
    store = VersionedTables(spark, new_work_dir(spark, "etl-load"))
    return load_strict(read_raw_lines(spark, tables_dir), store)


def etl_load_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load of the raw feed into empty targets with unstorable rows set aside."""
    store = VersionedTables(spark, new_work_dir(spark, "etl-quarantine"))
    written, _ = load_with_quarantine(read_raw_lines(spark, tables_dir), store)
    rows = [(name, int(n)) for name, n in written.items()]
    return _counts_frame(spark, rows, "table_name string, rows_written bigint")


def etl_load_twice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed, then load it again in append mode: the second load is rejected on
    repeated keys and the targets keep the first load's rows."""
    store = VersionedTables(spark, new_work_dir(spark, "etl-twice"))
    raw = read_raw_lines(spark, tables_dir)
    load_with_quarantine(raw, store)
    first = store.row_counts()
    try:
        load_with_quarantine(raw, store)
        report = []
    except LoadRejected as rejected:
        report = rejected.report
    second = store.row_counts()
    key_violations = {
        r["table_name"]: int(r["violations"]) for r in report if r["rule"] == "primary_key"
    }
    rows = [
        (name, int(first[name]), int(second[name]), key_violations.get(name, 0))
        for name in SHOP_NAMES
    ]
    return _counts_frame(
        spark,
        rows,
        "table_name string, rows_after_first bigint, rows_after_second bigint, key_violations bigint",
    )


def etl_restart_after_stop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a load after two of its five tables are written, check readers still see no new
    version, start it again, and compare every table with an uninterrupted load."""
    raw = read_raw_lines(spark, tables_dir)
    store = VersionedTables(spark, new_work_dir(spark, "etl-restart"))
    version_before = store.version()
    try:
        load_with_quarantine(raw, store, interrupt_after=2)
    except LoadInterrupted:
        pass
    if store.version() != version_before:
        raise RuntimeError("a stopped load became visible")
    load_with_quarantine(raw, store)
    reference = VersionedTables(spark, new_work_dir(spark, "etl-uninterrupted"))
    load_with_quarantine(raw, reference)
    rows = []
    for name in SHOP_NAMES + ["quarantine"]:
        got = store.read(name)
        rows.append((name, int(got.count()), _multiset_equal(got, reference.read(name))))
    return _counts_frame(
        spark, rows, "table_name string, row_count bigint, same_as_uninterrupted boolean"
    )


def load_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the four normalised tables of the quarantine load as one checked version."""
    store = VersionedTables(spark, new_work_dir(spark, "load-tables"))
    tables = quarantine_batch(read_raw_lines(spark, tables_dir))
    staged = store.stage({n: tables[n] for n in SHOP_NAMES})
    report = checks.validate_batch({n: staged.read(n) for n in SHOP_NAMES}, None).collect()
    if all(r["ok"] for r in report):
        store.commit(staged, "replace")
    else:
        staged.discard()
    visible = store.row_counts()
    rows = [(name, int(visible.get(name, 0))) for name in SHOP_NAMES]
    return _counts_frame(spark, rows, "table_name string, visible_rows bigint")


def etl_load_replace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets holding the shop tables are reloaded from the feed in explicit replace mode."""
    store = VersionedTables(spark, new_work_dir(spark, "etl-replace"))
    seed_from_shop(spark, tables_dir, store)
    empty_quarantine = spark.createDataFrame([], QUARANTINE_SCHEMA)
    store.publish({"quarantine": empty_quarantine}, mode="replace")
    before = store.row_counts()
    written, _ = load_with_quarantine(read_raw_lines(spark, tables_dir), store, mode="replace")
    after = store.row_counts()
    rows = [(name, int(before.get(name, 0)), int(after.get(name, 0))) for name in written]
    return _counts_frame(spark, rows, "table_name string, rows_before bigint, rows_after bigint")


def merge_into_shop_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Insert the feed's new keys into targets holding the shop tables; stored rows win."""
    store = VersionedTables(spark, store_dir or new_work_dir(spark, "merge-shop"))
    seed_from_shop(spark, tables_dir, store)
    kept, _ = norm.split_quarantine(read_raw_lines(spark, tables_dir))
    batch = batch_tables(materialize(cleaning.clean_transactions(kept)))
    return merge_new_keys(batch, store, KEYS)


def csv_batch_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the uploaded CSV text, set aside bad lines, and merge new keys into targets holding
    the shop tables. Feed order is file name, then line number."""
    store = VersionedTables(spark, new_work_dir(spark, "csv-load"))
    seed_from_shop(spark, tables_dir, store)
    result = csv_batch_load(read_table(spark, tables_dir, "retail_csv_text"), store)
    return result.select("table_name", "rows_before", F.col("rows_inserted").alias("rows_added"), "rows_after")


def csv_batch_load(lines: DataFrame, store: VersionedTables) -> DataFrame:
    """Merge one batch of uploaded CSV lines into a versioned target; rerunning it adds nothing,
    because every table, quarantine included, only takes keys it does not hold yet."""
    return merge_new_keys(csv_batch(parse_csv_lines(lines)), store, {**KEYS, "quarantine": ["file_name", "line_no"]})


def csv_batch(parsed: DataFrame) -> dict[str, DataFrame]:
    """The four tables and the quarantine table of parsed uploads, in feed order by file name, then line."""
    # Parsed rows feed two branches (kept and set aside); a reliable checkpoint in the shared
    # folder parses the text once and cuts the lineage back to it.
    shared_dir(parsed.sparkSession)
    rows = parsed.checkpoint(eager=True).withColumn("row_id", F.struct("file_name", "line_no"))
    kept, held = norm.split_quarantine(rows)
    tables = batch_tables(materialize(cleaning.clean_transactions(kept.drop("file_name", "line_no"))))
    tables["quarantine"] = held.select(
        "file_name", "line_no", *[c for c in held.columns if c not in ("file_name", "line_no", "row_id")]
    )
    return tables


def bulk_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the feed's new customers to a copy of the stored customer table by position."""
    store = VersionedTables(spark, new_work_dir(spark, "bulk-append"))
    seed_from_shop(spark, tables_dir, store, names=["customer"])
    target = store.read("customer")
    # Computing whole rows makes the job fail on an unreal date, which the customer columns alone
    # would leave unread.
    cleaned = materialize(cleaning.clean_transactions(read_raw_lines(spark, tables_dir)))
    customers = norm.store_casts(norm.normalize(cleaned))["customer"]
    new = customers.where(F.col("customer_id").isNotNull()).join(
        target.select("customer_id"), "customer_id", "left_anti"
    )
    added = bulk_append(new, store, "customer")
    total = store.row_counts()["customer"]
    return _counts_frame(
        spark, [(int(added), int(total))], "rows_appended bigint, total_rows bigint"
    )


def bulk_append(rows: DataFrame, store: VersionedTables, table: str) -> int:
    """Append ``rows`` to a stored table matching columns by position; returns rows added."""
    target_columns = store.read(table).columns
    return store.publish({table: rows.toDF(*target_columns)}, mode="append")[table]


def export_delimited_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each shop table as pipe-delimited text and check it reads back to the same rows."""
    out_dir = new_work_dir(spark, "export")
    rows = []
    for name in ("shop_customer", "shop_invoice", "shop_product", "shop_invoice_line"):
        table = read_table(spark, tables_dir, name)
        path = f"{out_dir}/{name}"
        write_delimited(table, path)
        back = read_delimited(spark, path, table.schema)
        written = back.count()
        rows.append((name, int(written), _multiset_equal(table, back)))
    return _counts_frame(
        spark, rows, "table_name string, rows_written bigint, round_trip_equal boolean"
    )


def cascade_delete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the erasure requests to the shop tables and write the reduced tables."""
    shop = read_shop_tables(spark, tables_dir)
    reduced = cascade_delete(read_table(spark, tables_dir, "delete_requests"), shop)
    store = VersionedTables(spark, new_work_dir(spark, "cascade-delete"))
    written = store.publish(reduced, mode="replace")
    rows = []
    for name in SHOP_NAMES:
        before = shop[name].count()
        rows.append((name, int(before), int(before - written[name]), int(written[name])))
    return _counts_frame(
        spark,
        rows,
        "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint",
    )


def load_then_recommend_job(spark: SparkSession, tables_dir: str, top_n: int = 5) -> DataFrame:
    """Merge the feed into targets holding the shop tables, then recommend for every customer
    from the merged invoices and lines."""
    from tillroll.operators.recommend import recommend_all_customers
    from tillroll.operators.similarity import purchases

    store_dir = new_work_dir(spark, "load-then-recommend")
    merge_into_shop_job(spark, tables_dir, store_dir)
    store = VersionedTables(spark, store_dir)
    purchased = materialize(purchases(store.read("invoice"), store.read("invoice_details")))
    return recommend_all_customers(purchased, top_n)


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uploaded CSV text parsed into typed rows, one per data line."""
    return parse_csv_lines(read_table(spark, tables_dir, "retail_csv_text"))


def csv_multiline_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded CSV text whose quoted fields hold line breaks, parsed into typed rows, one per record."""
    return parse_csv_lines(join_broken_records(read_table(spark, tables_dir, "retail_csv_multiline")))


def load_count_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into targets holding the shop tables, then compare the rows that each table should
    hold with those it really holds."""
    store = VersionedTables(spark, new_work_dir(spark, "count-check"))
    seed_from_shop(spark, tables_dir, store)
    kept, _ = norm.split_quarantine(read_raw_lines(spark, tables_dir))
    batch = batch_tables(materialize(cleaning.clean_transactions(kept)))
    batch = {name: materialize(table) for name, table in batch.items()}
    expected = expected_counts(batch, store)
    merge_new_keys(batch, store, KEYS)
    schema = "table_name string, expected_rows bigint, actual_rows bigint, ok boolean"
    return _counts_frame(spark, compare_counts(expected, store), schema)


def csv_batch_load_twice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the same uploads twice into targets holding the shop tables: the second load adds nothing and
    reports every key of the batch as skipped."""
    store = VersionedTables(spark, new_work_dir(spark, "csv-twice"))
    seed_from_shop(spark, tables_dir, store)
    lines = read_table(spark, tables_dir, "retail_csv_text")
    first, second = ({row.table_name: row for row in csv_batch_load(lines, store).collect()} for _ in range(2))
    rows = [
        (name, a.rows_before, a.rows_after, second[name].rows_after, a.rows_skipped, second[name].rows_skipped)
        for name, a in first.items()
    ]
    return _counts_frame(
        spark,
        rows,
        "table_name string, rows_before bigint, rows_after_first bigint, rows_after_second bigint, "
        "skipped_first bigint, skipped_second bigint",
    )


def withdraw_file_job(spark: SparkSession, tables_dir: str, file_name: str | None = None) -> DataFrame:
    """Load the whole feed, then take one export file back out (default: the first by name)."""
    raw = read_raw_lines(spark, tables_dir)
    store = VersionedTables(spark, new_work_dir(spark, "withdraw-file"))
    load_with_quarantine(raw, store)
    if file_name is None:
        file_name = raw.agg(F.min("file_name")).first()[0]
    return withdraw_file(raw, file_name, store)
