"""Physical plans of the main jobs: no Python in the row path, no cross joins, filters and
column pruning reaching the Parquet scans, and no window without a partition key."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from tillroll.plans import cleaning, loading, recommending

JOBS = {
    "clean_transactions": cleaning.clean_transactions,
    "key_conflicts": cleaning.key_conflicts,
    "validate_batch": cleaning.validate_batch,
    "csv_scan": loading.csv_scan_job,
    "recommend_all_customers": recommending.recommend_all_customers,
    "recommend_requests": recommending.recommend_requests,
    "similar_items": recommending.similar_items,
    "holdout_hit_rate": recommending.holdout_hit_rate,
    "approx_item_similarity": recommending.approx_item_similarity,
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    plan = physical_plan(JOBS[name](spark, data_dir("sf0.001")))
    for banned in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert banned not in plan, banned
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "window without a partition key"


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = physical_plan(cleaning.drop_corrupt(spark, data_dir("sf0.001")))
    assert "PushedFilters: [Or(IsNotNull(description),Not(EqualNullSafe(unit_price,0.0)))]" in plan
    plan = physical_plan(recommending.user_item_matrix(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<invoice_no:string,stock_code:string>" in plan
