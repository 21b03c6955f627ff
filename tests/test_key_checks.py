"""Repeated and stored keys are found by one aggregation, and tables are compared row for row."""

from __future__ import annotations

from tillroll.operators.checks import check_primary_key
from tillroll.plans.loading import _multiset_equal


def tables(spark, customers):
    return {
        "customer": spark.createDataFrame(customers, "customer_id long, country string"),
        "invoice": spark.createDataFrame([("1", 1, None)], "invoice_no string, customer_id long, invoice_ts timestamp_ntz"),
        "product": spark.createDataFrame([], "stock_code string, unit_price double, description string"),
        "invoice_details": spark.createDataFrame([("1", "A", 2)], "invoice_no string, stock_code string, quantity int"),
    }


def test_keys_are_counted_without_a_join(spark):
    batch = tables(spark, [(1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a"), (None, "b")])
    stored = {"customer": tables(spark, [(2, "x"), (2, "y"), (4, "x"), (None, "x")])["customer"]}
    found = check_primary_key(batch, stored)
    assert sorted(map(tuple, found.collect())) == [("customer", "1", 2, False), ("customer", "2", 1, True)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_tables_are_equal_only_with_the_same_copies(spark):
    once, twice = (spark.createDataFrame([(1, None), (2, "x"), *more], "a int, b string") for more in ([], [(1, None)]))
    assert _multiset_equal(twice, twice.orderBy("b"))
    assert not _multiset_equal(once, twice)
    assert not _multiset_equal(twice, once)
