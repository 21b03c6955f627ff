"""Joins spread every key with many rows, however many such keys there are."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.skew import hot_keys, salted_join


def test_every_heavy_key_is_split_and_no_row_is_lost(spark):
    left = spark.range(12_000).select((F.col("id") % 1500).alias("k"), F.col("id").alias("x"))
    right = spark.range(1600).select(F.col("id").alias("k"), (F.col("id") * 2).alias("y"))
    counts = left.groupBy("k").agg(F.count("*").alias("n"))
    hot = hot_keys(counts, "k", "n", 3)
    assert hot.agg(F.count("*"), F.min("_salts"), F.max("_salts")).first() == (1500, 3, 3)
    joined = salted_join(left, right, ["k"], hot, spread_by="x")
    assert joined.count() == 12_000
    assert joined.exceptAll(left.join(right, "k")).isEmpty()


def test_null_keys_stay_in_a_left_join(spark):
    left = spark.createDataFrame([(None, 1), (1, 2), (1, 3)], "k int, x int")
    right = spark.createDataFrame([(1, "a"), (None, "b")], "k int, y string")
    hot = hot_keys(left.groupBy("k").agg(F.count("*").alias("n")), "k", "n", 1)
    joined = salted_join(left, right, ["k"], hot, spread_by="x", how="left")
    assert sorted((r.x, r.y) for r in joined.collect()) == [(1, None), (2, "a"), (3, "a")]
