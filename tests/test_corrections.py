"""Checking and correcting loads: counts after a load, loading twice, and taking a file back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import GOLDEN_RAW, raw_frame
from tillroll.plans import loading
from tillroll.sources.tables import read_raw_lines
from tillroll.sources.versioned import VersionedTables


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_missing_row_is_noticed_in_its_table_only(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    loading.load_with_quarantine(raw_frame(spark), store)
    expected = {name: store.read(name).count() for name in loading.SHOP_NAMES}
    assert all(ok for *_, ok in loading.compare_counts(expected, store))
    store.publish({"product": store.read("product").where("stock_code <> '10A'")}, mode="replace")
    with pytest.warns(UserWarning, match="table product should hold"):
        rows = loading.compare_counts(expected, store)
    assert {name for name, *_, ok in rows if not ok} == {"product"}


def test_counts_after_merging_the_feed(spark):
    assert all(row.ok for row in loading.load_count_check_job(spark, data_dir("odd")).collect())


def test_the_second_load_skips_what_the_first_stored(spark):
    for row in loading.csv_batch_load_twice_job(spark, data_dir("sf0.001")).collect():
        assert row.rows_after_second == row.rows_after_first
        assert row.skipped_second == row.skipped_first + row.rows_after_first - row.rows_before
        assert row.table_name != "quarantine" or row.skipped_first == 0


def test_withdrawing_hand_worked_rows(spark, tmp_path):
    # The first file holds the first price of 10A and all of invoice 100001's first lines.
    late = [("100001", "10A", "RED MUG", 7, "12/1/2010 8:26", 9.99, 1, "United Kingdom")]
    raw = raw_frame(spark, GOLDEN_RAW[:4], "a.csv").union(
        raw_frame(spark, late, "b.csv").withColumn("row_id", F.col("row_id") + 100)
    )
    store = VersionedTables(spark, str(tmp_path))
    loading.load_with_quarantine(raw, store)
    found = {r.table_name: tuple(r)[1:] for r in loading.withdraw_file(raw, "a.csv", store).collect()}
    assert found == {
        "customer": (1, 0, 0, 1),
        "invoice": (1, 0, 0, 1),
        "product": (2, 1, 1, 1),
        "invoice_details": (2, 1, 1, 1),
        "quarantine": (0, 0, 0, 0),
    }
    assert float(store.read("product").first().unit_price) == 9.99


def test_withdrawing_equals_a_load_without_the_file(spark, tmp_path):
    raw = read_raw_lines(spark, data_dir("odd"))
    name = raw.agg(F.min("file_name")).first()[0]
    store, want = (VersionedTables(spark, str(tmp_path / d)) for d in ("a", "b"))
    loading.load_with_quarantine(raw, store)
    loading.withdraw_file(raw, name, store)
    loading.load_with_quarantine(raw.where(F.col("file_name") != name), want)
    for table in [*loading.SHOP_NAMES, "quarantine"]:
        assert _same(store.read(table), want.read(table)), table
