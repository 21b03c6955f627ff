"""CSV files whose quoted fields hold line breaks, against Python's csv module. All lines are made up."""

from __future__ import annotations

import csv
import random

import pytest

from tests.conftest import data_dir
from tillroll.sources.csv_text import join_broken_records, parse_csv_lines
from tillroll.sources.tables import read_table

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
SCHEMA = "line_id long, file_name string, line_no int, line string"


def _file(name: str, records: list[str]) -> list[tuple]:
    lines = "\n".join([HEADER, *records]).split("\n")
    return [(None, name, i, line) for i, line in enumerate(lines, 1)]


def _expected(lines: list[tuple]) -> dict[tuple, list[str]]:
    """The fields of each record by file and first line."""
    found = {}
    for name in {line[1] for line in lines}:
        reader = csv.reader([line[3] + "\n" for line in lines if line[1] == name])
        start = 1
        for fields in reader:
            if fields:
                found[name, start] = fields
            start = reader.line_num + 1
    return {at: fields for at, fields in found.items() if at[1] > 1}


@pytest.mark.parametrize("block_lines", [3, 10_000])
def test_records_match_python_csv(spark, block_lines):
    rng = random.Random(3)
    notes = ["plain", '"a, b"', '"two\nlines"', '"gap\n\n\nend"', '"say ""hi""\n1,2,3,4,5,6,7,8"', '"NA\nNA"', "NA", '""']
    lines = []
    for f in range(3):
        records = [f"{i},C{i},{rng.choice(notes)},{i},9/1/2025 10:00,1.5,{i}.0,France" for i in range(60)]
        for i in range(0, 60, 17):
            records.insert(i, "")
        lines += _file(f"f{f}.csv", records)
    rng.shuffle(lines)
    table = spark.createDataFrame(lines, SCHEMA).repartition(4)
    rows = parse_csv_lines(join_broken_records(table, block_lines)).collect()
    want = _expected(sorted(lines, key=lambda line: line[1:3]))
    assert {(r.file_name, r.line_no): r.description for r in rows} == {
        at: None if fields[2] in ("", "NA") else fields[2] for at, fields in want.items()
    }
    assert all((r.invoice_no, r.customer_id) == (want[r.file_name, r.line_no][0], r.quantity) for r in rows)


def test_a_quote_left_open_fails(spark):
    table = spark.createDataFrame(_file("bad.csv", ['1,C,"never closed,1,,,,', "2,D,x,1,,,,"]), SCHEMA)
    with pytest.raises(Exception, match="still open at the end of bad.csv"):
        parse_csv_lines(join_broken_records(table)).collect()


def test_files_without_breaks_parse_as_before(spark):
    lines = read_table(spark, data_dir("sf0.001"), "retail_csv_text")
    plain, joined = parse_csv_lines(lines), parse_csv_lines(join_broken_records(lines, 100))
    assert plain.count() == joined.count() and plain.exceptAll(joined).isEmpty()
