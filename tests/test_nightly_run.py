"""The nightly run over all sources, and the trace of what a load did with each raw row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import GOLDEN_RAW, raw_frame
from tillroll.plans import cleaning, loading, refreshing
from tillroll.plans.loading import SHOP_NAMES, LoadRejected
from tillroll.operators import tracing
from tillroll.operators.recommend import recommend_requests
from tillroll.sources.csv_text import join_broken_records
from tillroll.sources.tables import read_table
from tillroll.sources.versioned import VersionedTables


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_nightly_run_equals_its_steps_done_one_by_one(spark, tmp_path):
    d = data_dir("sf0.001")
    answers = refreshing.refresh_shop(spark, d, str(tmp_path / "run"))
    steps = VersionedTables(spark, str(tmp_path / "steps"))
    loading.merge_into_shop_job(spark, d, str(tmp_path / "steps"))
    steps.refresh()
    loading.csv_batch_load(read_table(spark, d, "retail_csv_text"), steps)
    loading.csv_batch_load(join_broken_records(read_table(spark, d, "retail_csv_multiline")), steps)
    requests = read_table(spark, d, "delete_requests")
    wanted = loading.cascade_delete(requests, {name: steps.read(name) for name in SHOP_NAMES})
    run = VersionedTables(spark, str(tmp_path / "run"))
    assert all(same_rows(run.read(name), wanted[name]) for name in SHOP_NAMES)
    held = run.read("quarantine")
    assert held.where("reason is null or file_name is null").isEmpty()
    n_feed = cleaning.quarantine_bad_rows(spark, d).count()
    assert held.count() == n_feed + steps.read("quarantine").count()
    bought = refreshing.stored_purchases(run)
    assert same_rows(answers, recommend_requests(read_table(spark, d, "rec_requests"), bought))

    # A batch whose lines name an invoice that nobody has (made up for the test) publishes nothing.
    version = run.version()
    orphan = {name: run.read(name).where("false") for name in [*SHOP_NAMES, "quarantine"]}
    orphan["invoice_details"] = run.read("invoice_details").limit(1).withColumn("invoice_no", F.lit("none"))
    with pytest.raises(LoadRejected):
        refreshing.refresh([orphan], requests.where("false"), run)
    assert VersionedTables(spark, str(tmp_path / "run")).version() == version


def test_trace_of_hand_worked_rows(spark):
    raw = raw_frame(spark, [*GOLDEN_RAW, ("100009", "10A", "MUG", 1, "12/1/2010 8:26", 2.0, None, None)])
    kinds = {"customer": "customer_id long", "invoice": "invoice_no string", "product": "stock_code string"}
    stored = {name: spark.createDataFrame([], kind) for name, kind in kinds.items()}
    stored["product"] = spark.createDataFrame([("10D",)], "stock_code string")
    stored["invoice_details"] = spark.createDataFrame([], "invoice_no string, stock_code string")
    rows = [tuple(r)[2:] for r in tracing.trace_rows(raw, stored).orderBy("row_id").collect()]
    assert rows == [
        ("used", None, None, True, True, True, True),
        ("repeat", None, 0, False, False, False, False),
        ("unused", None, None, False, False, False, False),
        ("used", None, None, False, False, True, True),
        ("corrupt", None, None, False, False, False, False),
        ("used", None, None, True, True, False, True),
        ("used", None, None, False, False, True, True),
        ("used", None, None, False, True, False, True),
        ("used", None, None, True, False, False, True),
        ("unused", None, None, False, False, False, False),
        ("set_aside", "null_customer", None, False, False, False, False),
    ]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_trace_agrees_with_the_load(spark, dataset):
    d = data_dir(dataset)
    trace = refreshing.trace_feed_rows(spark, d).cache()
    assert trace.count() == read_table(spark, d, "retail_lines").count()
    merged = {r.table_name: r.rows_inserted for r in loading.merge_into_shop_job(spark, d).collect()}
    flags = trace.agg(*[F.count_if(flag).alias(table) for table, flag in tracing.FLAGS.items()]).first()
    assert flags.asDict() == merged
    aside = trace.where("outcome = 'set_aside'").select("row_id", "reason")
    assert same_rows(aside, cleaning.quarantine_bad_rows(spark, d).select("row_id", "reason"))
    kept = trace.where("outcome in ('used', 'unused')").select(F.col("row_id").alias("repeat_of"))
    repeats = trace.where("outcome = 'repeat'")
    assert repeats.where("repeat_of >= row_id").isEmpty()
    assert repeats.join(kept, "repeat_of", "left_anti").isEmpty()
