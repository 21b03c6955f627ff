"""Small tables built in the tests: a raw feed with the edge cases of cleaning and loading, and
purchase baskets with the edge cases of recommending. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tillroll.schema import RAW_SCHEMA

LOADED = dt.datetime(2025, 3, 2, 5, 0, 0)

# (invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country)
GOLDEN_RAW = [
    ("100001", "10A", "RED MUG", 6, "12/1/2010 8:26", 2.55, 1, "United Kingdom"),
    ("100001", "10A", "RED MUG", 6, "12/1/2010 8:26", 2.55, 1, "United Kingdom"),
    ("100001", "10A", "RED MUG", -6, "12/1/2010 8:26", 2.55, 1, "United Kingdom"),
    ("100001", "10B", '7" FRAME, OAK', 2, "12/1/2010 8:27", 1.005, 1, "United Kingdom"),
    ("100002", "10C", None, 4, "12/2/2010 9:00", 0.0, 2, "France"),
    ("100002", "10D", None, 1, "12/2/2010 9:05", 3.00, 2, "France"),
    ("100002", "10E", "FREE GIFT", 1, "12/2/2010 9:05", 0.0, 2, "France"),
    ("C100003", "10A", "MUG RED", -3, "12/3/2010 10:00", 2.95, 1, "Spain"),
    ("100002", "10B", '7" FRAME, OAK', 5, "12/2/2010 9:05", 1.25, 3, "Italy"),
    ("100002", "10D", "LAMP", 9, "12/2/2010 9:05", 3.50, 2, "France"),
]


def raw_frame(spark, rows=GOLDEN_RAW, file_name="pos_export_20101201_000.csv"):
    """A raw feed frame with row_id in list order."""
    data = [
        (i, *r, file_name, LOADED + dt.timedelta(seconds=i)) for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)


# Customer baskets of the recommender golden.
BASKETS = {1: "AB", 2: "ABC", 3: "AC", 4: "CD", 5: "E", 6: "FG"}


def purchases_frame(spark, baskets=BASKETS):
    rows = [(c, item) for c, items in baskets.items() for item in items]
    return spark.createDataFrame(rows, "customer_id bigint, stock_code string")
