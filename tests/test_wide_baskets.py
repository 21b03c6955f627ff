"""Neighbour lists come out the same however customers' baskets are handled, and no item pairs are shuffled."""

from __future__ import annotations

import random
import re
from math import sqrt

import pyarrow as pa
import pytest

from tillroll.operators import partner_counts, similarity
from tillroll.operators.similarity import item_neighbours
from tillroll.streaming.incremental import _pair_changes


def made_up_purchases():
    """Random baskets made up for the test; some customers bought nearly everything."""
    rng = random.Random(5)
    codes = [f"{i:03}" for i in range(60)]
    sizes = [57, 55, 50, 48, 45, 40, 39, 38] + [rng.randint(1, 6) for _ in range(60)]
    return [(c, code) for c, size in enumerate(sizes) for code in rng.sample(codes, size)]


def brute_force(rows, top_n):
    buyers = {}
    for customer, code in rows:
        buyers.setdefault(code, set()).add(customer)
    lists = []
    for seed, mine in buyers.items():
        sims = []
        for cand, others in buyers.items():
            co = len(mine & others)
            if cand != seed:
                sims.append((-sqrt(co * co / (len(mine) * len(others))), cand, co))
        lists += [(seed, rank, cand, co) for rank, (_, cand, co) in enumerate(sorted(sims)[:top_n], 1)]
    return sorted(lists)


@pytest.mark.parametrize("chunk", [2, 42, 56, 2000])
def test_lists_equal_brute_force(spark, chunk):
    rows = made_up_purchases()
    purchased = spark.createDataFrame(rows, "customer_id long, stock_code string")
    found = item_neighbours(purchased, 4, basket_chunk=chunk).select("seed", "nb_rank", "cand", "co").collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 4)


def test_lists_are_the_same_from_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PARTNERS_PER_TASK", 3000)
    rows = made_up_purchases()
    purchased = spark.createDataFrame(rows, "customer_id long, stock_code string")
    found = item_neighbours(purchased, 4).select("seed", "nb_rank", "cand", "co").collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 4)


def test_baskets_are_sent_to_blocks_of_items_not_to_each_item(spark):
    purchased = spark.createDataFrame(made_up_purchases(), "customer_id long, stock_code string")
    plan = item_neighbours(purchased, 4)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(tile#", plan)
    assert not re.search(r"hashpartitioning\(_seed#\d+, \d+\), REPARTITION", plan)


def test_common_buyers_are_counted_in_strips(monkeypatch):
    monkeypatch.setattr(partner_counts, "CELLS", 7)
    monkeypatch.setattr(partner_counts, "PARTNERS", 2)
    baskets = pa.table({"seeds": pa.array([[0, 2], [2], [4]], pa.list_(pa.int32())),
                        "basket": pa.array([[0, 1, 2], [1, 2], [0]], pa.list_(pa.int32()))})
    strips = list(partner_counts._common_buyers(baskets, 3))
    pairs = [tuple(map(int, pair)) for strip in strips for pair in zip(*strip, strict=True)]
    assert pairs == [(0, 0, 1), (0, 1, 1), (0, 2, 1), (2, 0, 1), (2, 1, 2), (2, 2, 2), (4, 0, 1)]


def test_pairs_are_counted_where_they_are_made(spark):
    purchased = spark.createDataFrame(made_up_purchases(), "customer_id long, stock_code string")
    plan = item_neighbours(purchased, 4)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(_?seed#\d+L?, _?cand#", plan)


def test_only_pairs_with_a_changed_purchase_are_counted(spark):
    # A stays, B and C are new for customer 1; customer 2 loses D and keeps A; customer 3 doesn't change.
    held = [(1, "A", 0), (1, "B", 1), (1, "C", 1), (2, "A", 0), (2, "D", -1), (3, "A", 0), (3, "B", 0)]
    changes = _pair_changes(spark.createDataFrame(held, "customer_id long, stock_code string, change long"))
    assert sorted(map(tuple, changes.collect())) == [("A", "B", 1), ("A", "C", 1), ("A", "D", -1), ("B", "C", 1)]
