"""Find documents with equal texts by sorting all texts.

Spark samples splitters and deals the texts out by range, each partition sorts its own (spilling
to disk where needed), and equal texts come to lie next to each other. A pass over each sorted
partition then compares whole neighbouring texts. The sort key starts with the first characters
and a hash of the text, so that splitters stay small however long the texts are, and ends with
the document id, so that a text with very many copies spreads over several partitions. Only the
first and last run of a partition can go on in another; these few are added up at the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.text import whole
from tillroll.session import materialize

_RUN_FIELDS = [
    T.StructField("text_sha256", T.StringType()),
    T.StructField("_partition", T.IntegerType()),
    T.StructField("_first", T.BooleanType()),
    T.StructField("_open", T.BooleanType()),
    T.StructField("_keep", T.LongType()),
    T.StructField("_size", T.LongType()),
]


def mark_copies(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    keep: str = "largest",
    carry: list[str] | None = None,
    only_kept: bool = False,
) -> DataFrame:
    """Per row of ``docs``: ``doc`` (a struct of the columns ``carry``, by default all), ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical; null counts as the empty text. Of equal texts the row with the
    ``largest`` or ``smallest`` id stays; a null id loses to any other. Rows that repeat id and
    text count each, and exactly one of them is kept. With ``only_kept``, the other rows are left
    out. An empty table gives no rows."""
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    kept_columns = docs.columns if carry is None else carry
    rows = docs.select(
        F.struct(*[docs[c] for c in kept_columns]).alias("doc"),
        F.col(doc_id).cast("long").alias("_id"),
        whole(text).alias("_text"),
    ).withColumns({"_head": F.substring("_text", 1, 16), "_hash": F.xxhash64("_text")})
    by_id = F.col("_id").desc_nulls_last() if keep == "largest" else F.col("_id").asc_nulls_last()
    ordered = (
        rows.withColumn("text_sha256", F.sha2("_text", 256))
        .repartitionByRange("_head", "_hash", by_id)
        .sortWithinPartitions("_head", "_hash", "_text", by_id)
        .select("doc", "_id", "_text", "text_sha256")
    )
    schema = T.StructType([rows.schema["doc"], *_RUN_FIELDS])
    runs = materialize(ordered.mapInArrow(_runs(only_kept), schema))

    best = F.max if keep == "largest" else F.min
    split = (
        runs.where("_open and _first")
        .groupBy(F.col("text_sha256").alias("_sha"))
        .agg(
            best("_keep").alias("_split_keep"),
            F.sum("_size").alias("_split_size"),
            F.min(F.struct(F.col("_keep").isNull(), _rank(keep), "_partition")).alias("_starts"),
        )
        .select("_sha", "_split_keep", "_split_size", F.col("_starts._partition").alias("_home"))
    )
    # At most two rows per partition of the sort, so the table is small whatever the input.
    joined = runs.join(
        F.broadcast(split), F.col("_open") & (F.col("text_sha256") == F.col("_sha")), "left"
    )
    marked = joined.select(
        "doc",
        F.when(F.col("_open"), F.col("_split_keep")).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_split_size", "_size").alias("group_size"),
        (F.col("_first") & (~F.col("_open") | (F.col("_partition") == F.col("_home")))).alias("kept"),
        "text_sha256",
    )
    return marked.where("kept") if only_kept else marked


def _rank(keep: str):
    return (-F.col("_keep") if keep == "largest" else F.col("_keep")).alias("_rank")


def _runs(only_first: bool):
    """Compare each text of a sorted partition with the one before. A run's rows are told the id
    that stays (the run's first) and the run's size, so a run is held back until it ends: its rows
    without their texts, which is less than the partition's share of the sort."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        last, held, n_runs = None, [], 0

        def ended(is_last: bool) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            starts = np.flatnonzero(table["_new"].to_numpy())
            sizes = np.diff(np.append(starts, len(table)))
            of = np.repeat(np.arange(len(starts)), sizes)
            first = np.zeros(len(table), bool)
            first[starts] = True
            is_open = (of + n_runs == 0) | (is_last & (of == len(starts) - 1))
            columns = [
                table["doc"].combine_chunks(),
                table["text_sha256"].combine_chunks(),
                pa.array(np.full(len(table), partition, np.int32)),
                pa.array(first),
                pa.array(is_open),
                table["_id"].take(pa.array(starts[of])).combine_chunks(),
                pa.array(sizes[of].astype(np.int64)),
            ]
            columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
            out = pa.RecordBatch.from_arrays(columns, ["doc", *[f.name for f in _RUN_FIELDS]])
            return out.filter(pa.array(first)) if only_first else out

        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("_text")
            differs = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
            new = np.append(last is None or texts[0].as_py() != last, differs).astype(bool)
            last = texts[-1].as_py()
            rows = pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("_id"), batch.column("text_sha256"), pa.array(new)],
                ["doc", "_id", "text_sha256", "_new"],
            )
            starts = np.flatnonzero(new)
            if len(starts) and held:
                held.append(rows[: starts[0]])
                yield ended(False)
                n_runs += sum(int(pc.sum(h["_new"]).as_py() or 0) for h in held)
                held = []
                rows = rows[starts[0] :]
                starts = starts - starts[0]
            if len(starts) > 1:
                held = [rows[: starts[-1]]]
                yield ended(False)
                n_runs += len(starts) - 1
                rows = rows[starts[-1] :]
                held = []
            held.append(rows)
        if held:
            yield ended(True)

    return run
