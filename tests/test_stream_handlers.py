"""Micro-batch handlers fed file by file, with a replayed batch and frequent compaction, end
with the tables a single batch run builds."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import cleaning
from tillroll.plans import loading
from tillroll.sources.tables import read_raw_lines
from tillroll.sources.versioned import VersionedTables
from tillroll.streaming import incremental as inc


def batches(spark, dataset, groups=5):
    raw = read_raw_lines(spark, data_dir(dataset))
    names = sorted(r["file_name"] for r in raw.select("file_name").distinct().collect())
    size = -(-len(names) // groups)
    # Late files first: arrival order is the reverse of export order here.
    chunks = [names[i : i + size] for i in range(0, len(names), size)][::-1]
    return raw, [raw.where(F.col("file_name").isin(c)) for c in chunks]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_clean_load_handler_matches_batch_load(spark, tmp_path):
    raw, parts = batches(spark, "odd")
    store = VersionedTables(spark, str(tmp_path / "stream"))
    handle = inc.clean_load_handler(store, "t", compact_every=2)
    for i, part in enumerate(parts):
        handle(part, i)
        if i == 2:
            handle(part, i)
    reference = VersionedTables(spark, str(tmp_path / "batch"))
    loading.load_with_quarantine(raw, reference)
    current = inc.current_tables(store)
    for name in ["customer", "invoice", "product", "invoice_details", "quarantine"]:
        assert same(current[name], reference.read(name)), name
    for name, written in inc.write_clean_tables(store).items():
        assert same(written, reference.read(name)), name


def test_dedup_and_null_profile_handlers(spark, tmp_path):
    raw, parts = batches(spark, "odd")
    store = VersionedTables(spark, str(tmp_path / "s"))
    dedup = inc.dedup_handler(store, "d", compact_every=2)
    nulls = inc.null_profile_handler(store, "n", compact_every=3)
    for i, part in enumerate(parts):
        dedup(part, i)
        nulls(part, i)
        nulls(part, i)
    assert same(inc.write_dedup_rows(store), cleaning.dedup_rows(cleaning.drop_corrupt(raw)))
    assert same(inc.current_null_profile(store), cleaning.null_profile(raw))


def test_incremental_cooccurrence_matches_batch(spark, tmp_path):
    from tillroll.operators.similarity import item_cooccurrence, purchases

    raw, parts = batches(spark, "odd")
    store = VersionedTables(spark, str(tmp_path / "co"))
    handle = inc.cooccurrence_handler(store, "co", compact_every=3)
    for i, part in enumerate(parts):
        handle(part, i)
        if i == 1:
            handle(part, i)
    reference = VersionedTables(spark, str(tmp_path / "ref"))
    loading.load_with_quarantine(raw, reference)
    expected = item_cooccurrence(purchases(reference.read("invoice"), reference.read("invoice_details")))
    assert same(inc.current_cooccurrence(store), expected)


def test_stream_recommendations_match_batch(spark, tmp_path):
    from tillroll.operators.recommend import recommend_all_customers
    from tillroll.operators.similarity import purchases

    raw, parts = batches(spark, "sf0.001", groups=3)
    store = VersionedTables(spark, str(tmp_path / "recs"))
    handle = inc.recommendations_handler(store, 5, "recs")
    for i, part in enumerate(parts):
        handle(part, i)
    reference = VersionedTables(spark, str(tmp_path / "ref"))
    loading.load_with_quarantine(raw, reference)
    bought = purchases(reference.read("invoice"), reference.read("invoice_details"))
    assert same(store.read("recommendations"), recommend_all_customers(bought, 5))


def test_a_new_checkpoint_on_the_same_tables_adds_its_rows(spark, tmp_path):
    raw, parts = batches(spark, "odd", 2)
    store = VersionedTables(spark, str(tmp_path / "store"))
    for i, part in enumerate(parts):
        part.write.parquet(str(tmp_path / f"landed{i}"))
        for _ in range(2):  # the second run finds nothing new
            stream = inc.raw_feed_stream(spark, str(tmp_path / f"landed{i}"), 100)
            inc.run_until_caught_up(stream, inc.null_profile_handler(store), str(tmp_path / f"checkpoint{i}"), "nulls")
    assert same(inc.current_null_profile(store), cleaning.null_profile(raw))


def test_purchases_need_only_the_logs_of_invoices_and_lines(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path / "store"))
    # Made up for the test: a late first row moves invoice 1 to customer 11, and line (1, A) is logged twice.
    invoices = [(5, "1", 10, None), (2, "1", 11, None), (6, "2", None, None)]
    lines = [(5, "1", "A", 1), (2, "1", "A", 3), (7, "1", "B", 1), (6, "2", "A", 1)]
    store.publish({
        "invoice_log": spark.createDataFrame(invoices, "row_id long, invoice_no string, customer_id long, invoice_ts timestamp_ntz"),
        "invoice_details_log": spark.createDataFrame(lines, "row_id long, invoice_no string, stock_code string, quantity int"),
    })
    assert sorted(map(tuple, inc.current_purchases(store).collect())) == [(11, "A"), (11, "B")]
