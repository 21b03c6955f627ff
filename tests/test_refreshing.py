"""Recommendations after a merge or an erasure."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import BASKETS, purchases_frame
from tillroll.operators import recommendation_changes as changes
from tillroll.operators.recommend import recommend_all_customers
from tillroll.operators.similarity import item_neighbours
from tillroll.plans import loading, recommending, refreshing
from tillroll.sources.tables import read_table
from tillroll.sources.versioned import VersionedTables


def _ranks(recs) -> dict:
    return {(r.customer_id, r.stock_code): r.rec_rank for r in recs.collect()}


def _apply(old: dict, changed) -> dict:
    """The old list with the changes made to it."""
    new = dict(old)
    for row in changed:
        key = row.customer_id, row.stock_code
        assert old.get(key) == row.old_rank and row.old_rank != row.new_rank
        kind = "added" if row.old_rank is None else "dropped" if row.new_rank is None else "moved"
        assert row.change == kind and (not row.bought or kind == "dropped")
        new[key] = row.new_rank
    return {key: rank for key, rank in new.items() if rank is not None}


def test_changes_lead_from_the_old_lists_to_the_new(spark):
    before = purchases_frame(spark)
    for baskets in (BASKETS | {1: "ABC", 7: "AC"}, {c: b for c, b in BASKETS.items() if c != 3}, BASKETS):
        after = purchases_frame(spark, baskets)
        rows = changes.recommendation_changes(before, after, 2).collect()
        assert _apply(_ranks(recommend_all_customers(before, 2)), rows) == _ranks(recommend_all_customers(after, 2))
    assert rows == []


def test_customers_out_of_reach_of_a_change_are_not_scored(spark):
    # Two groups of items that no customer links, each with enough partners to need no padding.
    baskets = {1: "ABC", 2: "ABC", 3: "AB", 11: "XYZ", 12: "XYZ", 13: "XY"}
    before, after = purchases_frame(spark, baskets), purchases_frame(spark, baskets | {13: "XYZ"})
    lists = [item_neighbours(purchased, 2) for purchased in (before, after)]
    found = changes.affected_customers(before, after, *lists).collect()
    assert sorted(row.customer_id for row in found) == [11, 12, 13]


def test_changes_after_a_merged_feed(spark):
    for tables in (data_dir("odd"), data_dir("sf0.001")):
        old = _ranks(recommending.recommend_all_customers(spark, tables))
        new = _ranks(loading.load_then_recommend_job(spark, tables))
        assert _apply(old, refreshing.recommendation_changes(spark, tables).collect()) == new


def test_no_file_holds_an_erased_key(spark, tmp_path):
    tables = data_dir("sf0.001")
    store, model = (VersionedTables(spark, str(tmp_path / name)) for name in ("tables", "model"))
    loading.seed_from_shop(spark, tables, store)
    refreshing.store_model(refreshing.stored_purchases(store), 5, model)
    requests = read_table(spark, tables, "delete_requests")
    for _ in range(2):  # the second time changes nothing
        assert refreshing.erase_and_rebuild(requests, store, model) == []
        recs = refreshing.StoredModel(model).recommend_all_customers(5)
        assert _ranks(recs) == _ranks(refreshing.erase_then_recommend(spark, tables))

    def erased(entity: str):
        return requests.where(F.col("entity") == entity).select(F.col("entity_key").alias("_key"))

    columns = {
        "tables/customer": {"customer_id": "customer"},
        "tables/invoice": {"invoice_no": "invoice", "customer_id": "customer"},
        "tables/product": {"stock_code": "product"},
        "tables/invoice_details": {"invoice_no": "invoice", "stock_code": "product"},
        "model/purchases": {"customer_id": "customer", "stock_code": "product"},
        "model/neighbours": {"seed": "product", "cand": "product"},
    }
    for path, keys in columns.items():
        folder, table = path.split("/")
        rows = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / folder / "data" / table))
        assert not rows.isEmpty()
        for column, entity in keys.items():
            assert rows.join(erased(entity), F.col(column).cast("string") == F.col("_key")).isEmpty(), (path, column)


def test_folders_of_earlier_runs_are_reported_not_deleted(spark, tmp_path, monkeypatch):
    store = VersionedTables(spark, str(tmp_path / "store"))
    store.publish({"t": spark.range(3)})
    monkeypatch.setattr("tillroll.sources.versioned._written", set())
    store.publish({"t": spark.range(2)}, "replace")
    (old,) = store.remove_old_versions()
    assert spark.read.parquet(old).count() == 3 and store.read("t").count() == 2
