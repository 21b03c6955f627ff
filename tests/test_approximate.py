"""The approximate item statistics against exact counts: the stated error and recall bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import purchases_frame
from tillroll.operators import approximate
from tillroll.operators.recommend import recommend_all_customers
from tillroll.plans import recommending


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_buyer_estimates_within_bounds(spark, dataset):
    d = data_dir(dataset)
    exact = recommending.shop_purchases(spark, d).groupBy("stock_code").agg(F.count("*").alias("n"))
    est = recommending.approx_item_buyers(spark, d)
    joined = exact.join(est, "stock_code", "full").collect()
    assert all(r["n"] is not None and r["n_buyers_est"] is not None for r in joined)
    errors = sorted(abs(r["n_buyers_est"] - r["n"]) / r["n"] for r in joined)
    assert errors[-1] <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_top_items_within_bounds(spark, dataset):
    d = data_dir(dataset)
    exact = {
        r["stock_code"]: r["n"]
        for r in recommending.shop_purchases(spark, d).groupBy("stock_code").agg(F.count("*").alias("n")).collect()
    }
    k = 50
    top = recommending.approx_top_items(spark, d, k).orderBy("top_rank").collect()
    assert len(top) == min(k, len(exact))
    kth = sorted(exact.values(), reverse=True)[len(top) - 1]
    assert [r["top_rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert exact[r["stock_code"]] >= 0.99 * kth
        assert abs(r["buyers_est"] - exact[r["stock_code"]]) <= 0.01 * exact[r["stock_code"]]


@pytest.mark.parametrize("threshold", [0.1, 0.3])
def test_similar_pairs_precision_and_recall(spark, threshold):
    d = data_dir("sf0.01")
    exact = recommending.item_similarity(spark, d)
    found = recommending.approx_item_similarity(spark, d, threshold)
    assert found.count() == found.select("seed", "cand").distinct().count()
    joined = found.join(exact, ["seed", "cand"], "left")
    bad = joined.where(
        F.col("sim").isNull()
        | (F.col("sim") < 0.8 * threshold)
        | (F.abs(F.col("sim_est") - F.col("sim")) > 0.1 * F.col("sim"))
    )
    assert bad.isEmpty()
    wanted = exact.where(F.col("sim") >= threshold)
    kept = wanted.join(found, ["seed", "cand"], "left_semi").count()
    assert kept >= 0.95 * wanted.count()


def test_approximate_recommendations_keep_the_shape(spark):
    d = data_dir("sf0.001")
    recs = recommending.approx_recommendations(spark, d)
    assert recs.columns == ["customer_id", "rec_rank", "stock_code", "score"]
    owned = recommending.shop_purchases(spark, d)
    assert recs.join(owned, ["customer_id", "stock_code"], "left_semi").isEmpty()
    assert recs.groupBy("customer_id").agg(F.max("rec_rank").alias("m")).where("m > 5").isEmpty()


def test_buyers_are_counted_exactly_whatever_their_ids(spark):
    # Made-up purchases: ids around the borders of the bitmaps, zero and negative ones, repeats and nulls.
    ids = [-40_000, -1, 0, 1, 32_767, 32_768, 32_769, 2**40]
    rows = [(c, item) for item, n in (("A", 8), ("B", 3), ("C", 1)) for c in ids[:n]]
    linked = spark.createDataFrame([*rows, *rows[:5], (None, "A"), (1, None)], "customer_id long, stock_code string")
    found = {r.stock_code: r.n_buyers_est for r in approximate.approx_item_buyers(linked).collect()}
    assert found == {"A": 8.0, "B": 3.0, "C": 1.0}
    top = approximate.approx_top_items(linked, 2).collect()
    assert [tuple(r) for r in top] == [(1, "A", 8.0), (2, "B", 3.0)]
    assert approximate.approx_top_items(linked, 0).count() == 0


def test_recommendations_reach_partners_with_far_more_buyers(spark):
    # "rare" is bought only along with "best", which has 150 times as many buyers: their similarity is
    # below the bound, and still the best that "rare" has.
    baskets = {c: ["best"] + ["common"] * (c % 2) for c in range(300)} | {0: ["best", "rare"], 1: ["best", "rare"]}
    baskets |= {1000: ["rare"], 1001: ["common", "also"], 1002: ["also"]}
    purchased = purchases_frame(spark, {c: sorted(set(items)) for c, items in baskets.items()})
    wanted = sorted(map(tuple, recommend_all_customers(purchased, 1).collect()))
    assert (1000, "best") in [(c, item) for c, _, item, _ in wanted]
    assert sorted(map(tuple, approximate.approx_recommendations(purchased, 1, 0.3).collect())) == wanted


def test_recommendations_equal_the_exact_ones_from_fewer_pairs(spark):
    d = data_dir("sf0.01")
    assert same_rows(recommending.approx_recommendations(spark, d), recommending.recommend_all_customers(spark, d))
    purchased = recommending.shop_purchases(spark, d)
    assert approximate.pruned_pairs(purchased, 0.3).count() < recommending.item_cooccurrence(spark, d).count()


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
