"""Steps that keep large feeds cheap give the plain steps' results. All rows are made up for the tests."""

from __future__ import annotations

from tests.fixtures import GOLDEN_RAW, raw_frame
from tillroll.operators import cleaning
from tillroll.operators.tracing import trace_rows
from tillroll.plans.loading import batch_tables

GIFT = ("100004", "10E", "FREE GIFT", 1, "12/2/2010 9:05", 0.0, None, None)
ROWS = [*GOLDEN_RAW, GIFT, GOLDEN_RAW[4], GIFT[:5] + (-0.0,) + GIFT[6:], GOLDEN_RAW[0]]


def _ids(rows):
    return sorted(r["row_id"] for r in rows.select("row_id").collect())


def test_only_rows_with_copies_are_grouped_whole(spark):
    raw = raw_frame(spark, ROWS)
    single, several = cleaning.split_copies(raw)
    assert _ids(several) == [0, 1, 4, 10, 11, 12, 13]
    assert _ids(single) == [2, 3, 5, 6, 7, 8, 9]
    # Rows without copies pass through without being aggregated.
    assert "Aggregate" not in single._jdf.queryExecution().executedPlan().toString()


def test_large_dedup_keeps_the_first_copies(spark):
    raw = raw_frame(spark, ROWS)
    found = cleaning.dedup_large(raw)
    assert found.columns == cleaning.dedup_rows(raw).columns
    assert _ids(found) == [0, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert sorted(map(str, found.collect())) == sorted(map(str, cleaning.dedup_rows(raw).collect()))


def test_trace_names_the_first_copy(spark):
    raw = raw_frame(spark, GOLDEN_RAW + GOLDEN_RAW[:1])
    stored = batch_tables(cleaning.clean_transactions(raw.limit(0)))
    traced = trace_rows(raw, stored).where("outcome = 'repeat'").select("row_id", "repeat_of")
    assert sorted(map(tuple, traced.collect())) == [(1, 0), (10, 0)]
