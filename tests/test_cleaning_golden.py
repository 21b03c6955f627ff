"""Cleaning and normalising a small feed whose edge cases are known row by row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import GOLDEN_RAW, raw_frame
from tillroll.operators import checks, cleaning
from tillroll.operators import normalize as norm


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_profile_counts(spark):
    raw = raw_frame(spark)
    profile = {r["column_name"]: r["null_count"] for r in cleaning.null_profile(raw).collect()}
    assert profile["description"] == 2 and sum(profile.values()) == 2
    assert cleaning.corrupt_count(raw).first().asDict() == {"corrupt_rows": 1, "total_rows": 10}
    dups = cleaning.duplicate_count(cleaning.drop_corrupt(raw)).first().asDict()
    assert dups == {"distinct_rows": 8, "duplicate_rows": 1}


def test_clean_keeps_sign_twins_and_takes_abs(spark):
    cleaned = cleaning.clean_transactions(raw_frame(spark))
    assert cleaned.count() == 8
    # Row 2 repeats row 0 and goes; row 2 differs only in sign and stays, as quantity 6.
    kept = {r["row_id"] for r in cleaned.select("row_id").collect()}
    assert kept == {0, 2, 3, 5, 6, 7, 8, 9}
    assert cleaned.where(F.col("quantity") < 0).isEmpty()
    assert cleaned.where("row_id = 7").first()["quantity"] == 3


def test_normalized_tables(spark):
    tables = norm.store_casts(norm.normalize(cleaning.clean_transactions(raw_frame(spark))))
    assert rows(tables["customer"], "customer_id", "country") == [
        (1, "United Kingdom"),
        (2, "France"),
        (3, "Italy"),
    ]
    assert rows(tables["invoice"], "invoice_no", "customer_id", "invoice_ts") == [
        ("100001", 1, dt.datetime(2010, 12, 1, 8, 26)),
        ("100002", 2, dt.datetime(2010, 12, 2, 9, 5)),
        ("C100003", 1, dt.datetime(2010, 12, 3, 10, 0)),
    ]
    assert rows(tables["product"], "stock_code", "unit_price", "description") == [
        ("10A", Decimal("2.55"), "RED MUG"),
        ("10B", Decimal("1.01"), '7" FRAME, OAK'),
        ("10D", Decimal("3.00"), ""),
        ("10E", Decimal("0.00"), "FREE GIFT"),
    ]
    assert rows(tables["invoice_details"], "invoice_no", "stock_code", "quantity") == [
        ("100001", "10A", 6),
        ("100001", "10B", 2),
        ("100002", "10B", 5),
        ("100002", "10D", 1),
        ("100002", "10E", 1),
        ("C100003", "10A", 3),
    ]
    report = checks.validate_batch(tables).collect()
    assert len(report) == 16 and all(r["ok"] for r in report)


def test_audit_counts(spark):
    raw = raw_frame(spark)
    audit = {
        r["measure"]: r["amount"]
        for r in cleaning.cleaning_audit(raw, norm.normalize(cleaning.clean_transactions(raw))).collect()
    }
    assert len(audit) == 17
    assert audit["raw_rows"] == 10 and audit["null_description"] == 2
    assert audit["corrupt_rows"] == 1 and audit["after_corrupt"] == 9
    assert audit["duplicate_rows"] == 1 and audit["after_dedup"] == 8
    assert (audit["customer_rows"], audit["invoice_rows"]) == (3, 3)
    assert (audit["product_rows"], audit["invoice_details_rows"]) == (4, 6)


def test_key_conflicts_report_first_value(spark):
    conflicts = norm.key_conflicts(cleaning.clean_transactions(raw_frame(spark)))
    got = {(r["entity"], r["key_text"], r["attribute"]): r for r in conflicts.collect()}
    country = got[("customer", "1", "country")]
    assert country["kept_value"] == "United Kingdom" and country["distinct_values"] == 2
    price = got[("product", "10A", "unit_price")]
    assert price["kept_value"] == "2.55" and price["row_count"] == 3
    lamp = got[("product", "10D", "description")]
    assert lamp["kept_value"] is None and lamp["distinct_values"] == 2
    assert got[("invoice_details", "100002|10D", "quantity")]["kept_value"] == "1"


def test_bad_invoice_date_fails_the_clean(spark):
    bad = list(GOLDEN_RAW) + [("100009", "10A", "RED MUG", 1, "9/31/2025 11:40", 2.55, 1, "UK")]
    with pytest.raises(Exception, match="9/31/2025 11:40"):
        cleaning.clean_transactions(raw_frame(spark, bad)).collect()


def test_quarantine_reasons_in_order(spark):
    odd = [
        ("1", "A", "x", 1, "1/1/2025 10:00", 1.0, None, "UK"),
        ("2", "A", "x", 1, "1/1/2025 10:00", None, 5, "UK"),
        ("3", "A", "x", 1, "31/9/2025 9:15", 1.0, 5, "UK"),
        ("12345678", "A", "x", 1, "1/1/2025 10:00", 1.0, 5, "UK"),
        ("5", "A", "x", 1, "1/1/2025 10:00", 1.0, 3_000_000_000, "UK"),
        ("6", "A", "x", 1, "1/1/2025 10:00", 100_000_000.0, 5, "UK"),
        ("7", "A", "x", 1, "2025-01-01 10:00:00", 99_999_999.99, 5, "UK"),
    ]
    kept, held = norm.split_quarantine(raw_frame(spark, odd))
    reasons = dict(rows(held, "invoice_no", "reason"))
    assert reasons == {
        "1": "null_customer",
        "2": "null_price",
        "3": "bad_date",
        "12345678": "long_text",
        "5": "out_of_range",
        "6": "out_of_range",
    }
    assert rows(kept, "invoice_no") == [("7",)]
