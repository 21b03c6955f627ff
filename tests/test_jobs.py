"""Laws the loading and matrix jobs promise, checked on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import checks
from tillroll.plans import cleaning, loading, recommending


def test_second_load_keeps_first_and_reports_every_key(spark):
    rows = loading.etl_load_twice_job(spark, data_dir("sf0.001")).collect()
    assert sorted(r["table_name"] for r in rows) == sorted(loading.SHOP_NAMES)
    for r in rows:
        assert r["rows_after_first"] > 0
        assert r["rows_after_second"] == r["rows_after_first"] == r["key_violations"]


def test_restart_after_stop_equals_uninterrupted(spark):
    rows = loading.etl_restart_after_stop_job(spark, data_dir("odd")).collect()
    assert len(rows) == 5 and all(r["same_as_uninterrupted"] for r in rows)


def test_replace_ends_like_a_first_load(spark):
    d = data_dir("sf0.001")
    replaced = {r["table_name"]: r for r in loading.etl_load_replace_job(spark, d).collect()}
    first = {r["table_name"]: r["rows_written"] for r in loading.etl_load_quarantine_job(spark, d).collect()}
    assert {n: r["rows_after"] for n, r in replaced.items()} == first
    assert replaced["quarantine"]["rows_before"] == 0
    assert replaced["customer"]["rows_before"] > 0


def test_strict_load_counts_match_the_checks(spark):
    d = data_dir("sf0.001")
    report = {(r["table_name"], r["rule"]): r for r in loading.etl_load_job(spark, d).collect()}
    stored = cleaning.stored_form(spark, d)
    nulls = checks.check_not_null(stored).groupBy("table_name").count().collect()
    for r in nulls:
        assert report[(r["table_name"], "not_null")]["violations"] == r["count"]
    any_violation = any(r["violations"] > 0 for r in report.values())
    assert all((r["rows_written"] == 0) == any_violation for r in report.values())


def test_wide_matrix_agrees_with_long_form(spark):
    d = data_dir("odd")
    long = recommending.user_item_matrix(spark, d)
    items = [r["stock_code"] for r in long.select("stock_code").distinct().orderBy("stock_code").limit(7).collect()]
    wide = recommending.user_item_wide(spark, d, items)
    assert wide.count() == long.select("customer_id").distinct().count()
    cells = wide.select(
        "customer_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("stock_code"), F.col(f"`{c}`").alias("v")) for c in items])).alias("cell"),
    ).where("cell.v = 1").select("customer_id", "cell.stock_code")
    expected = long.where(F.col("stock_code").isin(items))
    assert cells.exceptAll(expected).isEmpty() and expected.exceptAll(cells).isEmpty()
