"""Which invoice dates are read, and how. All texts are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions import parse_invoice_ts


def test_invoice_dates_are_read_without_a_function_per_row(spark):
    day = dt.datetime(2025, 3, 1, 5, 41)
    expected = {
        "3/1/2025 5:41": day,
        "03/01/2025 05:41:07": day.replace(second=7),
        "2025-03-01 05:41:07": day.replace(second=7),
        "2025-3-01 05:41:07": None,
        "2025-03-01 05:41": None,
        "2025-03-01T05:41:07": None,
        "2/30/2025 5:41": None,
        "3/1/2025 24:00": None,
        "3/1/2025 5:41:60": None,
        " 3/1/2025 5:41": None,
        "now": None,
        "": None,
    }
    texts = spark.createDataFrame([(t,) for t in expected], "text string")
    parsed = texts.select("text", parse_invoice_ts(F.col("text")).alias("ts"))
    assert {r.text: r.ts for r in parsed.collect()} == expected
    assert "lambda" not in parsed._jdf.queryExecution().executedPlan().toString()
