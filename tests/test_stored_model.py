"""Serving from a stored recommender model."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.fixtures import purchases_frame
from tillroll.operators import recommend
from tillroll.operators.stored_model import StoredModel, store_model
from tillroll.plans import recommending
from tillroll.sources.tables import read_table
from tillroll.sources.versioned import VersionedTables


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    store = VersionedTables(spark, str(tmp_path_factory.mktemp("model")))
    store_model(purchases_frame(spark), 3, store)
    return StoredModel(VersionedTables(spark, store.root))


def test_requests_get_the_answers_of_a_fresh_computation(spark):
    tables = data_dir("sf0.001")
    served = recommending.serve_requests_from_model(spark, tables)
    assert _same(served, recommending.recommend_requests(spark, tables))


def test_one_customer(spark, model):
    purchased = purchases_frame(spark)
    for top_n in (0, 1, 3):
        found = model.recommend_customer(2, top_n)
        assert _same(found, recommend.recommend_customer(purchased, 2, top_n))


def test_what_the_model_does_not_hold_is_refused(spark, model):
    requests = [(1, None, 1), (2, 99, -1), (3, 1, -1), (4, 1, 4), (5, 1, 0)]
    table = spark.createDataFrame(requests, "request_id long, customer_id long, top_n int")
    errors = {row.request_id: row.error for row in model.answer_requests(table).collect()}
    assert errors == {1: "null_customer", 2: "unknown_customer", 3: "bad_top_n", 4: "model_too_small"}
    for customer, top_n, error in ((None, 1, ValueError), (99, 1, LookupError), (1, -1, ValueError), (1, 4, ValueError)):
        with pytest.raises(error):
            model.recommend_customer(customer, top_n)
    with pytest.raises(ValueError, match="model_too_small"):
        model.recommend_all_customers(4)


def test_a_request_opens_only_its_folders(spark, model):
    asked = spark.createDataFrame([(6,)], "customer_id long")
    plan = model._holding("purchases", "customer_id", asked)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan or "PartitionFilters: [folder" in plan
