"""Parsing uploaded CSV text against Python's csv module, line by line."""

from __future__ import annotations

import csv

from tests.conftest import data_dir
from tillroll.schema import CSV_HEADER_TO_COLUMN, CSV_NULL_TOKENS
from tillroll.sources.csv_text import parse_csv_lines
from tillroll.sources.tables import read_table


def expected_rows(lines):
    """Brute-force parse: each file's header decides the column positions."""
    headers = {}
    for f, n, line in lines:
        if n == 1:
            headers[f] = next(csv.reader([line]))
    out = []
    for f, n, line in lines:
        if n == 1:
            continue
        fields = next(csv.reader([line]))
        values = {}
        for header, column in CSV_HEADER_TO_COLUMN.items():
            pos = headers[f].index(header)
            v = fields[pos] if pos < len(fields) else None
            values[column] = None if v is None or v == "" or v in CSV_NULL_TOKENS else v
        q, p, c = values["quantity"], values["unit_price"], values["customer_id"]
        values["quantity"] = int(q) if q is not None else None
        values["unit_price"] = float(p) if p is not None else None
        if c is not None:
            whole = c.split(".")[0] if c.replace(".", "", 1).lstrip("+-").isdigit() else None
            ok = whole is not None and (("." not in c) or set(c.split(".")[1]) <= {"0"})
            values["customer_id"] = int(whole) if ok else None
        out.append((f, n, *[values[c] for c in CSV_HEADER_TO_COLUMN.values()]))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_odd_lines(spark):
    # Made-up upload lines: reordered header, quoted commas and quotes, null tokens, 123.0 ids.
    lines = [
        ("a.csv", 1, "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"),
        ("a.csv", 2, '1,A,"7"" FRAME, OAK",2,9/1/2025 10:00,1.5,123.0,France'),
        ("a.csv", 3, "2,B,NA,3,9/1/2025 10:00,N/A,,null"),
        ("a.csv", 4, "3,C, padded ,1,9/1/2025 10:00,0.125,#N/A,None"),
        ("a.csv", 5, "3,C, padded ,1,9/1/2025 10:00,0.125,#N/A,None"),
        ("b.csv", 1, "Country,CustomerID,UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo"),
        ("b.csv", 2, "Spain,77,2.0,9/2/2025 8:00,4,na,D,4"),
        ("b.csv", 3, "Spain,77.5,2.0,9/31/2025 11:40,4,NaN,E,5"),
    ]
    frame = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = sorted(tuple(r) for r in parse_csv_lines(frame).collect())
    assert got == expected_rows(lines)


def test_upload_table(spark):
    table = read_table(spark, data_dir("sf0.001"), "retail_csv_text")
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in table.collect()]
    got = sorted((tuple(r) for r in parse_csv_lines(table).collect()), key=lambda r: (r[0], r[1]))
    assert got == expected_rows(lines)


def test_wide_uploads_keep_every_column(spark):
    extra = [f"Extra{i}" for i in range(8)]
    header = "Country,CustomerID,UnitPrice,InvoiceDate,Quantity,Description,StockCode,InvoiceNo"
    line = 'France,17.0,2.5,9/1/2025 8:00,3,"a, b",85123A,5000001'
    rows = [("f.csv", 1, ",".join(extra) + "," + header), ("f.csv", 2, "x," * 8 + line)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    row = parse_csv_lines(lines).first()
    assert (row.invoice_no, row.stock_code, row.description) == ("5000001", "85123A", "a, b")
    assert (row.quantity, row.unit_price, row.customer_id, row.country) == (3, 2.5, 17, "France")
