"""Uploaded CSV files: parsing with the declared schema, and writing/reading pipe-delimited text.

The uploads arrive as text lines (file_name, line_no, line). Line 1 of each file is its header
and columns are matched by header name, so files whose columns come in another order still
parse. Each line is split with Spark's own CSV parser (``from_csv``: commas, double quotes,
doubled quotes inside quotes); nothing is trimmed. A field is null when it is empty or exactly
one of the null tokens. CustomerID written as a whole number with a zero fraction (123.0) is
that integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillroll.schema import CSV_HEADER_TO_COLUMN, CSV_NULL_TOKENS, CSV_ROW_SCHEMA
from tillroll.session import materialize

# A text that never occurs in a field, handed to the CSV parser as its null marker so that it
# returns every field as text and the null rules below stay in one place.
_NO_NULL = "\u0000\u0001"

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": _NO_NULL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _split(line: Column, width: int) -> Column:
    """The first ``width`` fields of one CSV line as an array of text, exactly as written."""
    schema = ", ".join(f"f{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def _widest(headers: DataFrame) -> int:
    """The most fields that any header line can hold: one more than its commas."""
    commas = F.length("line") - F.length(F.replace("line", F.lit(",")))
    return (headers.agg(F.max(commas)).first()[0] or 0) + 1


def _present(value: Column) -> Column:
    """The field, or null when it is empty or a null token (exact match, nothing trimmed)."""
    return F.when(~value.isin(CSV_NULL_TOKENS + [""]), value)


def _whole_number(text: Column) -> Column:
    return F.when(
        text.rlike(r"^[+-]?\d+(\.0+)?$"),
        F.regexp_replace(text, r"\.0+$", "").try_cast("bigint"),
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Typed rows from CSV text lines (file_name, line_no, line): one row per data line,
    repeated lines included, with the CSV_ROW_SCHEMA columns.

    Each file's header is reduced to the position of every known column, one small row per
    file, and joined to that file's data lines; a data line's values are then picked by
    position, so the per-line work is one CSV split and eight array lookups."""
    headers = lines.where(F.col("line_no") == 1)
    width = _widest(headers)
    headers = headers.select("file_name", _split(F.col("line"), width).alias("_header"))
    positions = headers.select(
        "file_name",
        *[
            F.array_position(F.col("_header"), F.lit(header)).cast("int").alias(f"_pos_{col}")
            for header, col in CSV_HEADER_TO_COLUMN.items()
        ],
    )
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", _split(F.col("line"), width).alias("_fields")
    )
    # One small row per file: adaptive execution broadcasts them if they are measured to be small
    # and splits the lines of a very large file otherwise.
    joined = data.join(positions, "file_name", "left")
    raw = {
        col: _present(F.get(F.col("_fields"), F.col(f"_pos_{col}") - 1))
        for col in CSV_HEADER_TO_COLUMN.values()
    }
    typed = {
        "invoice_no": raw["invoice_no"],
        "stock_code": raw["stock_code"],
        "description": raw["description"],
        "quantity": raw["quantity"].try_cast("int"),
        "invoice_date": raw["invoice_date"],
        "unit_price": raw["unit_price"].try_cast("double"),
        "customer_id": _whole_number(raw["customer_id"]),
        "country": raw["country"],
    }
    return joined.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *[typed[c].cast(CSV_ROW_SCHEMA[c].dataType).alias(c) for c in typed],
    )


# Lines of a file that one task walks through in order when records are put together.
BLOCK_LINES = 10_000


def join_broken_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(file_name, line_no, line) with one row per record, for files whose quoted fields hold line
    breaks. ``line`` is the whole record, each break in it as one line feed, and ``line_no`` the line
    on which it starts. Empty lines between records are left out; those inside quotes stay.

    A line starts a record when an even number of quotes stands before it in its file, since a
    quote inside a quoted field is doubled. Quotes are added up per block of lines, then over the
    blocks, and then line by line within each block, so a large file is spread over many tasks. A
    file whose last quote is still open makes the job fail."""
    numbered = lines.select(
        "file_name",
        "line_no",
        "line",
        (F.length("line") - F.length(F.replace("line", F.lit('"')))).alias("_quotes"),
        F.floor(F.col("line_no") / block_lines).alias("_block"),
    )
    of_file = Window.partitionBy("file_name")
    earlier_blocks = of_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = numbered.groupBy("file_name", "_block").agg(F.sum("_quotes").alias("_n"))
    borders = totals.select(
        "file_name",
        "_block",
        F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0)).alias("_before"),
        (F.sum("_n").over(of_file) % 2 == 1).alias("_unclosed"),
    )
    in_block = Window.partitionBy("file_name", "_block").orderBy("line_no")
    quotes = F.col("_before") + F.sum("_quotes").over(in_block) - F.col("_quotes")
    failure = F.raise_error(F.concat(F.lit("a quote is still open at the end of "), F.col("file_name")))
    starts = F.when(F.col("_unclosed"), failure.cast("int")).when(quotes % 2 == 0, F.col("line_no"))
    placed = materialize(
        numbered.join(borders, ["file_name", "_block"])
        .withColumn("_start", starts)
        .withColumn("_start", F.last("_start", ignorenulls=True).over(in_block))
        .select("file_name", "_block", "line_no", "line", "_start")
    )
    # The first lines of a block may go on with a record from an earlier one.
    last_starts = placed.groupBy("file_name", "_block").agg(F.max("_start").alias("_last"))
    carried = last_starts.select("file_name", "_block", F.max("_last").over(earlier_blocks).alias("_carried"))
    whole = (
        placed.join(carried, ["file_name", "_block"])
        .groupBy("file_name", F.coalesce("_start", "_carried").alias("line_no"))
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
        .select("file_name", "line_no", F.array_join("_lines.line", "\n").alias("line"))
    )
    return whole.where("line <> ''")


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV files from ``path`` and parse them like uploaded text lines."""
    files = spark.read.option("wholetext", "true").text(path)
    return parse_csv_lines(number_lines(files))


def number_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from whole-file text rows (value, plus the file metadata).

    Each upload file is read as one value and split at line breaks, which numbers lines exactly
    whatever the file splits would have been. One final line break ends the last line."""
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


# Options that write a table as pipe-delimited text and read it back to the same rows: no
# header, fields holding '|', a quote or a line break quoted with inner quotes doubled, text
# kept with its leading and trailing blanks, empty text as an empty field.
DELIMITED_OPTIONS = {
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "nullValue": _NO_NULL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "multiLine": "true",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a table as a folder of pipe-delimited text files, columns in table order."""
    df.write.options(**DELIMITED_OPTIONS).mode("errorifexists").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read pipe-delimited files written by write_delimited back with the table's schema. An
    empty field in a text column is empty text, as it was written."""
    df = spark.read.options(**DELIMITED_OPTIONS).schema(schema).csv(path)
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
