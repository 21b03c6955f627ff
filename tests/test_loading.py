"""Loads write all tables or none, keep earlier versions readable, and refuse bad batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import GOLDEN_RAW, raw_frame
from tillroll.operators import checks
from tillroll.plans import loading
from tillroll.sources.csv_text import read_delimited, write_delimited
from tillroll.sources.versioned import LoadInterrupted, VersionedTables


@pytest.fixture()
def store(spark, tmp_path):
    return VersionedTables(spark, str(tmp_path / "tables"))


def counts(store):
    return {k: v for k, v in store.row_counts().items()}


def test_strict_load_writes_four_tables(spark, store):
    report = loading.load_strict(raw_frame(spark), store).collect()
    assert all(r["violations"] == 0 for r in report)
    assert counts(store) == {"customer": 3, "invoice": 3, "product": 4, "invoice_details": 6}


def test_null_customer_fails_the_whole_load(spark, store):
    rows = list(GOLDEN_RAW) + [("100004", "10A", "RED MUG", 1, "12/4/2010 9:00", 2.55, None, "UK")]
    report = loading.load_strict(raw_frame(spark, rows), store).collect()
    failing = {(r["table_name"], r["rule"]) for r in report if r["violations"] > 0}
    assert ("customer", "not_null") in failing and ("invoice", "not_null") in failing
    assert all(r["rows_written"] == 0 for r in report)
    assert store.version() == 0


def test_second_load_is_rejected_and_changes_nothing(spark, store):
    raw = raw_frame(spark)
    loading.load_with_quarantine(raw, store)
    first = counts(store)
    with pytest.raises(loading.LoadRejected) as rejected:
        loading.load_with_quarantine(raw, store)
    assert counts(store) == first
    keys = {r["table_name"]: r["violations"] for r in rejected.value.report if r["rule"] == "primary_key"}
    assert keys == {"customer": 3, "invoice": 3, "product": 4, "invoice_details": 6}


def test_missing_product_and_long_keys_are_reported(spark):
    from tillroll.operators import cleaning
    from tillroll.operators import normalize as norm

    tables = norm.store_casts(norm.normalize(cleaning.clean_transactions(raw_frame(spark))))
    orphan = spark.createDataFrame([("100001", "ZZ", 1)], tables["invoice_details"].schema)
    tables["invoice_details"] = tables["invoice_details"].unionByName(orphan)
    fk = checks.check_foreign_key(tables, None).collect()
    assert [(r["table_name"], r["column_name"], r["missing_value"]) for r in fk] == [
        ("invoice_details", "stock_code", "ZZ")
    ]
    long_invoice = spark.createDataFrame(
        [("C1000030", 1, dt.datetime(2010, 12, 3))], tables["invoice"].schema
    )
    tables["invoice"] = tables["invoice"].unionByName(long_invoice)
    dom = checks.check_domain(tables).collect()
    assert [(r["table_name"], r["bad_value"]) for r in dom] == [("invoice", "C1000030")]


def test_stopped_load_stays_invisible_and_restart_matches(spark, tmp_path):
    raw = raw_frame(spark)
    store = VersionedTables(spark, str(tmp_path / "a"))
    with pytest.raises(LoadInterrupted):
        loading.load_with_quarantine(raw, store, interrupt_after=2)
    assert store.version() == 0 and store.tables() == []
    loading.load_with_quarantine(raw, store)
    reference = VersionedTables(spark, str(tmp_path / "b"))
    loading.load_with_quarantine(raw, reference)
    for name in ["customer", "invoice", "product", "invoice_details", "quarantine"]:
        a, b = store.read(name), reference.read(name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_replace_mode_drops_earlier_rows(spark, store):
    loading.load_with_quarantine(raw_frame(spark), store)
    other = [("200001", "20A", "BLUE MUG", 2, "1/5/2011 10:00", 1.5, 9, "Spain")]
    loading.load_with_quarantine(raw_frame(spark, other), store, mode="replace")
    assert counts(store) == {
        "customer": 1, "invoice": 1, "product": 1, "invoice_details": 1, "quarantine": 0
    }


def test_merge_skips_stored_keys_and_rerun_inserts_nothing(spark, store):
    tables = loading.quarantine_batch(raw_frame(spark))
    batch = {n: tables[n] for n in loading.SHOP_NAMES}
    first = {r["table_name"]: r for r in loading.merge_new_keys(batch, store, loading.KEYS).collect()}
    assert first["invoice_details"]["rows_inserted"] == 6
    again = loading.merge_new_keys(batch, store, loading.KEYS).collect()
    assert all(r["rows_inserted"] == 0 and r["rows_skipped"] == r["rows_before"] for r in again)


def test_cascade_delete(spark):
    from tillroll.operators import cleaning
    from tillroll.operators import normalize as norm

    tables = norm.store_casts(norm.normalize(cleaning.clean_transactions(raw_frame(spark))))

    def after(entity, key):
        requests = spark.createDataFrame(
            [(1, entity, key), (2, entity, key), (3, "customer", "nobody")],
            "request_id bigint, entity string, entity_key string",
        )
        reduced = loading.cascade_delete(requests, tables)
        return {n: reduced[n].count() for n in loading.SHOP_NAMES}

    assert after("customer", "1") == {"customer": 2, "invoice": 1, "product": 4, "invoice_details": 3}
    assert after("product", "10B") == {"customer": 3, "invoice": 3, "product": 3, "invoice_details": 4}


def test_delimited_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up rows with separators, quotes, blanks and line breaks inside text.
    rows = [
        ("A|1", 1.0, ' lead and trail '),
        ('B"2', 2.5, 'say "hi"'),
        ("C3", 0.0, "two\nlines"),
        ("D4", 3.25, ""),
        ("E5", 4.0, "back\\slash, comma"),
    ]
    df = spark.createDataFrame(rows, "stock_code string, unit_price double, description string")
    df = df.withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)"))
    path = str(tmp_path / "export")
    write_delimited(df, path)
    back = read_delimited(spark, path, df.schema)
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()


def test_export_job_round_trips_the_shop_tables(spark):
    result = loading.export_delimited_job(spark, data_dir("odd")).collect()
    assert len(result) == 4 and all(r["round_trip_equal"] for r in result)


def test_csv_batch_load_twice_adds_nothing(spark, tmp_path):
    from tillroll.sources.tables import read_table

    d = data_dir("sf0.001")
    store = VersionedTables(spark, str(tmp_path / "shop"))
    loading.seed_from_shop(spark, d, store)
    lines = read_table(spark, d, "retail_csv_text")
    first = {r["table_name"]: r for r in loading.csv_batch_load(lines, store).collect()}
    assert first["invoice"]["rows_inserted"] > 0 and first["quarantine"]["rows_inserted"] > 0
    again = loading.csv_batch_load(lines, store).collect()
    assert all(r["rows_inserted"] == 0 for r in again)
    for name in loading.SHOP_NAMES:
        keys = loading.KEYS[name]
        table = store.read(name)
        assert table.count() == table.select(*keys).distinct().count()
    invoices = store.read("invoice").select("invoice_no")
    assert store.read("invoice_details").join(invoices, "invoice_no", "left_anti").isEmpty()


def test_oversized_price_is_a_domain_violation_not_a_null(spark, store):
    rows = [("100001", "10A", "RED MUG", 1, "12/4/2010 9:00", 200_000_000.0, 1, "France")]
    report = loading.load_strict(raw_frame(spark, rows), store).collect()
    failing = {(r["table_name"], r["rule"]): r["violations"] for r in report if r["violations"]}
    assert failing == {("product", "domain"): 1}
    assert store.version() == 0


def test_append_checks_the_keys_of_a_partly_filled_target(spark, store):
    customers = spark.createDataFrame([(1, "France")], "customer_id bigint, country string")
    store.publish({"customer": customers}, mode="replace")
    report = loading.load_strict(raw_frame(spark), store).collect()
    failing = {(r["table_name"], r["rule"]): r["violations"] for r in report if r["violations"]}
    assert failing == {("customer", "primary_key"): 1}
    assert counts(store) == {"customer": 1}


def test_appending_customers_fails_on_an_unreal_date(spark, tmp_path):
    rows = list(GOLDEN_RAW) + [("100009", "10A", "RED MUG", 1, "2/30/2010 9:00", 2.55, 9, "France")]
    raw_frame(spark, rows).write.parquet(str(tmp_path / "retail_lines.parquet"))
    for name in ("shop_customer", "shop_invoice", "shop_product", "shop_invoice_line"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir('sf0.001')}/{name}.parquet")
    with pytest.raises(Exception, match="2/30/2010"):
        loading.bulk_append_job(spark, str(tmp_path))
