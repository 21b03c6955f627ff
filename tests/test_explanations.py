"""Reasons for recommendations, suggestions for walk-in sales, and baskets that repeat."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import BASKETS, purchases_frame, raw_frame
from tillroll.operators import recommend, similarity
from tillroll.plans import recommending


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_reasons_add_up_to_the_score(spark, dataset):
    d = data_dir(dataset)
    reasons = recommending.explain_recommendations(spark, d)
    summed = reasons.groupBy("customer_id", "rec_rank", "stock_code").agg(
        F.sum("sim").alias("total"), F.max("reason_rank").alias("last"), F.count("*").alias("n")
    )
    both = recommending.recommend_all_customers(spark, d).join(summed, ["customer_id", "rec_rank", "stock_code"], "full")
    assert both.where("score is null or total is null or abs(score - total) > 1e-9 or last <> n").isEmpty()
    owned = recommending.shop_purchases(spark, d)
    bought = owned.withColumnRenamed("stock_code", "because_of")
    assert reasons.join(bought, ["customer_id", "because_of"], "left_anti").isEmpty()
    assert reasons.join(owned, ["customer_id", "stock_code"], "left_semi").isEmpty()


def test_reasons_come_strongest_first(spark):
    product = spark.createDataFrame([("A", "mug"), ("C", "")], "stock_code string, description string")
    rows = recommend.explain_recommendations(purchases_frame(spark), product, 2).where("customer_id = 1").collect()
    first = [r for r in rows if r.rec_rank == 1]
    # A and C share two of three buyers each; B and C share one of two and three.
    assert [(r.stock_code, r.description, r.reason_rank, r.because_of, r.because_description) for r in first] == [
        ("C", "", 1, "A", "mug"),
        ("C", "", 2, "B", None),
    ]
    assert [round(r.sim, 6) for r in first] == [0.666667, 0.408248]


def test_walk_in_sales_get_what_a_customer_with_their_items_gets(spark):
    purchased = purchases_frame(spark)

    def line(invoice: str, item: str, customer: int | None, price: float = 1.0):
        return (invoice, item, None if price == 0 else "x", 1, "12/1/2010 8:26", price, customer, None)

    raw = [line(f"w{c}", item, None) for c, items in BASKETS.items() for item in items * 2]
    # One named line makes a sale no walk-in; corrupt lines don't count; nobody has bought "new".
    raw += [line("n", "A", None), line("n", "B", 5), line("w1", "C", None, 0.0), line("w2", "new", None), line("u", "new", None)]
    found = recommend.recommend_walk_ins(raw_frame(spark, raw), purchased, 2).collect()
    wanted = recommend.recommend_all_customers(purchased, 2).collect()
    assert sorted(map(tuple, found)) == sorted((f"w{c}", *rest) for c, *rest in wanted)


@pytest.mark.parametrize("all_alike", [False, True])
def test_repeated_baskets_are_counted_even_if_their_prints_collide(spark, monkeypatch, all_alike):
    if all_alike:
        same = [F.lit(0).alias(c) for c in ("_n", "_xor", "_sum")]
        monkeypatch.setattr(similarity, "basket_prints", lambda p: p.select("customer_id").distinct().select("customer_id", *same))
    baskets = BASKETS | {11: "BA", 12: "AB", 13: "GF", 14: "ABCD"}
    assert tuple(similarity.duplicate_baskets(purchases_frame(spark, baskets)).first()) == (10, 7, 3)
    assert tuple(similarity.duplicate_baskets(purchases_frame(spark, BASKETS).where("false")).first()) == (0, 0, 0)


def test_lists_are_as_long_as_their_items_are_asked_for(spark):
    purchased = purchases_frame(spark)
    seeds = spark.createDataFrame([("A", 1), ("E", 3), ("E", 2), ("F", 0)], "stock_code string, top_n int")
    found = similarity.item_neighbours(purchased, 3, seeds).collect()
    wanted = similarity.item_neighbours(purchased, 3).where("seed = 'E' or seed = 'A' and nb_rank = 1").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, wanted)) and len(found) == 4
