"""The recommender on small baskets with known answers, and its laws on the sample tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import purchases_frame
from tillroll.operators import recommend as rec
from tillroll.operators import similarity as sim
from tillroll.plans import recommending

CASES = [
    (1, 1, []),
    (3, 1, [("B", 0.816497)]),
    (1, 2, [("C", 1.074915)]),
    (2, 2, [("D", 0.577350)]),
    (3, 2, [("B", 0.816497), ("D", 0.577350)]),
    (4, 2, [("A", 0.666667)]),
    (5, 2, [("A", 0.0), ("B", 0.0)]),
    (6, 2, [("A", 0.0)]),
    (1, 0, []),
]


@pytest.mark.parametrize("customer, top_n, expected", CASES)
def test_one_customer(spark, customer, top_n, expected):
    recs = rec.recommend_customer(purchases_frame(spark), customer, top_n).orderBy("rec_rank")
    got = [(r["stock_code"], round(r["score"], 6)) for r in recs.collect()]
    assert got == expected
    assert [r["rec_rank"] for r in recs.collect()] == list(range(1, len(expected) + 1))


def test_unknown_customer_and_bad_size_are_errors(spark):
    with pytest.raises(LookupError):
        rec.recommend_customer(purchases_frame(spark), 99, 5)
    with pytest.raises(ValueError):
        rec.recommend_customer(purchases_frame(spark), 1, -1)


def test_requests_answer_like_single_customers(spark):
    requests = spark.createDataFrame(
        [(i, c, n) for i, (c, n, _) in enumerate(CASES)]
        + [(100, 99, 5), (101, None, 5), (102, 1, -1), (103, 1, 2)],
        "request_id bigint, customer_id bigint, top_n int",
    )
    answers = rec.recommend_requests(requests, purchases_frame(spark)).collect()
    by_request: dict[int, list] = {}
    for r in answers:
        by_request.setdefault(r["request_id"], []).append(r)
    for i, (_, _, expected) in enumerate(CASES):
        got = sorted(by_request.get(i, []), key=lambda r: r["rec_rank"])
        assert [(r["stock_code"], round(r["score"], 6)) for r in got] == expected
    assert [r["error"] for r in by_request[100]] == ["unknown_customer"]
    assert [r["error"] for r in by_request[101]] == ["null_customer"]
    assert [r["error"] for r in by_request[102]] == ["bad_top_n"]
    assert len(by_request[103]) == 1 and by_request[103][0]["stock_code"] == "C"


def test_similarity_matches_dense_cosine(spark):
    purchased = recommending.shop_purchases(spark, data_dir("sf0.001"))
    pairs = purchased.collect()
    customers = sorted({r["customer_id"] for r in pairs})
    items = sorted({r["stock_code"] for r in pairs})
    ci = {c: i for i, c in enumerate(customers)}
    ii = {s: i for i, s in enumerate(items)}
    m = np.zeros((len(customers), len(items)))
    for r in pairs:
        m[ci[r["customer_id"]], ii[r["stock_code"]]] = 1.0
    norms = np.sqrt(m.sum(axis=0))
    dense = (m.T @ m) / np.outer(norms, norms)
    got = sim.item_similarity(purchased).collect()
    nonzero = {(a, b) for a in range(len(items)) for b in range(len(items)) if a != b and dense[a, b] > 0}
    assert len(got) == len(nonzero)
    for r in got:
        a, b = ii[r["seed"]], ii[r["cand"]]
        assert abs(r["sim"] - dense[a, b]) < 1e-12
        assert 0 < r["sim"] <= 1


def test_split_baskets_give_the_same_pairs(spark):
    purchased = recommending.shop_purchases(spark, data_dir("odd"))
    plain = sim.item_cooccurrence(purchased)
    split = sim.item_cooccurrence(purchased, basket_chunk=3)
    assert plain.exceptAll(split).isEmpty() and split.exceptAll(plain).isEmpty()


def test_hot_seeds_split_gives_the_same_scores(spark):
    purchased = recommending.shop_purchases(spark, data_dir("sf0.001"))
    targets = purchased.select("customer_id").distinct().withColumn("top_n", F.lit(5))
    neighbours = sim.item_neighbours(purchased, 5)
    plain = rec.candidate_scores(purchased, neighbours, targets)
    split = rec.candidate_scores(purchased, neighbours, targets, seed_chunk=2)
    assert plain.exceptAll(split).isEmpty() and split.exceptAll(plain).isEmpty()


def test_results_do_not_depend_on_partitioning(spark):
    purchased = recommending.shop_purchases(spark, data_dir("sf0.001"))
    one = rec.recommend_all_customers(purchased.coalesce(1), 5)
    many = rec.recommend_all_customers(purchased.repartition(13), 5)
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_one_customer_agrees_with_all_customers(spark):
    purchased = recommending.shop_purchases(spark, data_dir("sf0.001"))
    every = rec.recommend_all_customers(purchased, 5)
    for customer in [r["customer_id"] for r in purchased.select("customer_id").distinct().limit(3).collect()]:
        single = rec.recommend_customer(purchased, customer, 5)
        part = every.where(F.col("customer_id") == customer)
        assert single.exceptAll(part).isEmpty() and part.exceptAll(single).isEmpty()


def test_no_recommendation_is_owned_and_neighbours_are_prefixes(spark):
    purchased = recommending.shop_purchases(spark, data_dir("odd"))
    recs = rec.recommend_all_customers(purchased, 5)
    assert recs.join(purchased, ["customer_id", "stock_code"], "left_semi").isEmpty()
    five = sim.item_neighbours(purchased, 5).where("nb_rank <= 3").select("seed", "nb_rank", "cand")
    three = sim.item_neighbours(purchased, 3).select("seed", "nb_rank", "cand")
    assert five.exceptAll(three).isEmpty() and three.exceptAll(five).isEmpty()


def test_model_tables_reproduce_recommendations(spark, tmp_path):
    d = data_dir("sf0.001")
    model = str(tmp_path / "model")
    recommending.build_recommender_model(spark, d, 5, model_dir=model)
    from_model = recommending.recommend_from_model(spark, model, 5)
    direct = recommending.recommend_all_customers(spark, d, 5)
    assert from_model.exceptAll(direct).isEmpty() and direct.exceptAll(from_model).isEmpty()
