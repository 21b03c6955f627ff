"""Streams that keep key conflicts and CSV uploads current, stopped and restarted."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import cleaning
from tillroll.operators.normalize import key_conflicts
from tillroll.sources.csv_text import parse_csv_lines
from tillroll.sources.tables import read_raw_lines, read_table
from tillroll.sources.versioned import VersionedTables
from tillroll.streaming import conflicts
from tillroll.streaming import incremental as inc


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_conflicts_after_each_restart_equal_those_of_all_rows_so_far(spark, tmp_path):
    raw = read_raw_lines(spark, data_dir("odd"))
    store = VersionedTables(spark, str(tmp_path / "store"))
    reported = None
    # Late rows come first, and the last part repeats rows of the others under larger and smaller ids.
    third = F.pmod(F.col("row_id"), F.lit(3))
    repeats = raw.where(third == 1).withColumn("row_id", -F.col("row_id"))
    parts = [raw.where(third == 2), raw.where(third == 0), raw.where(third == 1).unionByName(repeats)]
    arrived = raw.limit(0)
    for part in parts:
        part.repartition(2).write.mode("append").parquet(str(tmp_path / "landing"))
        arrived = arrived.unionByName(part)
        stream = conflicts.counted_row_stream(inc.raw_feed_stream(spark, str(tmp_path / "landing")))
        handler = conflicts.key_conflicts_handler(store, compact_every=3)
        inc.run_until_caught_up(stream, handler, str(tmp_path / "checkpoint"), "conflicts")
        found = conflicts.current_key_conflicts(store)
        assert _same(found, key_conflicts(cleaning.clean_transactions(arrived)))
        keys = {(r.entity, r.key_text, r.attribute) for r in found.collect()}
        assert keys >= (reported or set())
        reported = keys
    assert reported


def test_a_micro_batch_reads_nothing_of_earlier_ones(spark, tmp_path, monkeypatch):
    columns = "row_id bigint, invoice_no string, stock_code string, description string, quantity int, "
    columns += "invoice_date string, unit_price double, customer_id bigint, country string, rows int"
    # Made up for the test: the later micro-batch holds the first row, at another price and for another country.
    early = [(7, "1", "A", "CUP", 2, "3/1/2025 7:22", 1.5, 10, "Spain", 1), (8, "1", "B", None, 1, "3/1/2025 7:22", 2.0, 10, "Spain", 1)]
    late = [(3, "2", "A", "CUP", -2, "2025-02-01 08:00:00", 1e7, 10, None, 1)]
    store = VersionedTables(spark, str(tmp_path / "store"))
    handle = conflicts.key_conflicts_handler(store)
    handle(spark.createDataFrame(early, columns), 0)
    with monkeypatch.context() as patched:
        patched.setattr(store, "read", lambda table: 1 / 0)
        handle(spark.createDataFrame(late, columns), 1)
    handle(spark.createDataFrame(late, columns), 1)
    found = conflicts.write_key_conflicts(store)
    assert _same(found, key_conflicts(cleaning.clean_transactions(spark.createDataFrame(early + late, columns))))
    assert {(r.key_text, r.attribute, r.kept_value) for r in found.collect()} == {
        ("10", "country", None),
        ("A", "unit_price", "10000000"),
    }


def test_an_upload_is_taken_once_and_whole(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.001"), "retail_csv_text").select("file_name", "line_no", "line")
    name = lines.agg(F.min("file_name")).first()[0]
    # Made up for the test: the first upload arrives again with another line at its end.
    longer = spark.createDataFrame([(name, 1_000_000, "1,2,3,4,5,6,7,8")], lines.schema)
    again = lines.where(F.col("file_name") == name).unionByName(longer)
    store = VersionedTables(spark, str(tmp_path / "store"))
    for part in (lines, again):
        part.repartition("file_name").write.mode("append").parquet(str(tmp_path / "landing"))
        stream = inc.csv_line_stream(spark, str(tmp_path / "landing"), 4)
        inc.run_until_caught_up(stream, inc.csv_scan_handler(store), str(tmp_path / "checkpoint"), "uploads")
    assert _same(inc.current_csv_rows(store), parse_csv_lines(lines))


def test_uploads_landing_as_csv_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    # Made up for the test.
    (tmp_path / "landing" / "a.csv").write_text("InvoiceNo,Quantity\n1,2\n3,4\n")
    (tmp_path / "landing" / "b.csv").write_text("Quantity,InvoiceNo\r\n5,6\r\n")
    store = VersionedTables(spark, str(tmp_path / "store"))
    stream = inc.csv_upload_stream(spark, str(tmp_path / "landing"))
    inc.run_until_caught_up(stream, inc.csv_scan_handler(store), str(tmp_path / "checkpoint"), "files")
    found = {(r.file_name, r.line_no, r.invoice_no, r.quantity) for r in inc.current_csv_rows(store).collect()}
    assert found == {("a.csv", 2, "1", 2), ("a.csv", 3, "3", 4), ("b.csv", 2, "6", 5)}
