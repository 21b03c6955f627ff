"""Delete later copies of runs of sentences that a collection repeats.

Spans of consecutive sentences slide over every text. A span's name is put together from the hashes of
its sentences, so each sentence is read once, however many spans it is in. Joining all names finds
those that stand in several places, and every sentence that a span other than the first covers is
deleted.

A run of any length goes if all of it stands at an earlier place and it is long enough. For this it is
enough to name, for each sentence, the shortest span from it on that is long enough, and the
shortest one that ends with it: together these cover every repeated run."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.text import whole

# The least number of sentences in a span, and of characters, with one space for each sentence.
SENTENCES = 3
LEAST_CHARS = 40

_SENTENCE = r"[^.!?,;:\n]*(?:[.!?,;:\n]+[ \t-\r]*|\Z)"
_IN_BYTES, _IN_TEXT = re.compile(_SENTENCE.encode()), re.compile(_SENTENCE)
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c in b"\t\x0b\x0c\r" else c for c in range(256))
# An odd number has an inverse among 64-bit numbers, so the place of a span can be taken out of its sum.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def span_names(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first and last sentence of the spans of a text."""
    data = text.encode().translate(_PLAIN)
    units = _IN_BYTES.findall(data)
    trimmed = [unit.strip() for unit in units]
    n = len(units)
    n_bytes = np.fromiter(map(len, units), np.int64, n)
    starts_char = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
    ends = np.append(0, np.cumsum(n_bytes))
    # Only white space, of one byte a character, is trimmed.
    chars = np.diff(starts_char[ends]) - n_bytes + np.fromiter(map(len, trimmed), np.int64, n) + 1
    upto = np.append(0, np.cumsum(chars))
    at = np.arange(n)
    last = np.maximum(at + SENTENCES - 1, np.searchsorted(upto, upto[:-1] + LEAST_CHARS) - 1)
    first = np.minimum(at - SENTENCES + 1, np.searchsorted(upto, upto[1:] - LEAST_CHARS, "right") - 1)
    ahead, back = last < n, first >= 0
    # A span that is also the shortest from its first sentence on has its name already.
    back[back] = last[first[back]] != at[back]
    first, last = np.append(at[ahead], first[back]), np.append(last[ahead], at[back])

    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, trimmed), np.uint64, n)
    sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(_STEP, n)))
    names = (sums[last + 1] - sums[first]) * _powers(_BACK, n)[first]
    names = (names ^ (names >> np.uint64(32))) * _MIX
    return (names ^ (names >> np.uint64(29))).view(np.int64), first, last


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [span_names(text.as_py()) for text in batch.column("_text")]
        of = pa.array(np.repeat(np.arange(len(found)), [len(names) for names, _, _ in found]))
        if not len(of):
            continue
        name, at, to = (np.concatenate(column) for column in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(name), batch.column("_id").take(of), batch.column("_print").take(of), pa.array(at, pa.int32()), pa.array(to, pa.int32())],
            ["_name", "_id", "_print", "_at", "_to"],
        )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("_text"), batch.column("_spans"), strict=True):
            units = _IN_TEXT.findall(text.as_py())
            if spans.is_valid:
                change = np.zeros(len(units) + 1, np.int64)
                np.add.at(change, spans.values.field(0).to_numpy(), 1)
                np.add.at(change, spans.values.field(1).to_numpy() + 1, -1)
                stays = np.cumsum(change[:-1]) == 0
                left = "".join(unit for unit, stay in zip(units, stays, strict=True) if stay)
                rows.append((left, len(units), int(len(units) - stays.sum())))
            else:
                rows.append((text.as_py(), len(units), 0))
        left, n, removed = zip(*rows, strict=True) if rows else ([], [], [])
        columns = [batch.column("doc"), pa.array(left, pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "text", "n_units", "n_removed"])


def drop_repeated_sentences(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc`` (a struct of the other columns), ``text`` without later copies of repeated sentence runs,
    ``n_units`` (sentences) and ``n_removed``.

    A sentence ends with ``.``, ``!``, ``?`` or a line break and the space after it; the parts of a
    sentence between ``,``, ``;`` and ``:`` count as sentences, so that long ones don't hide a copy.
    Space at its ends and the case of A-Z make no difference. The end of a text counts as a sentence.

    The first place is the one with the smallest id, then sentence; a null id comes first. Null texts
    count as empty and become empty. Rows that share id and text are one document. Documents without
    a repeated run keep their text as it is. An empty table gives no rows."""
    key = [F.col(doc_id).cast("long").alias("_id"), F.xxhash64(whole(text)).alias("_print")]
    texts = docs.select(*key, whole(text).alias("_text"))
    spans = texts.mapInArrow(_spans, "_name long, _id long, _print long, _at int, _to int")
    place = F.struct("_id", "_print", "_at")
    first = spans.groupBy("_name").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    later = spans.join(first.where("_first < _last").drop("_last"), "_name").where(place > F.col("_first"))
    gone = (
        later.groupBy("_id", "_print")
        .agg(F.collect_list(F.struct("_at", "_to")).alias("_spans"))
        .withColumnsRenamed({"_id": "_of", "_print": "_of_print"})
    )
    carried = F.struct(*[docs[c] for c in docs.columns if c != text]).alias("doc")
    rows = docs.select(carried, *key, whole(text).alias("_text")).join(
        gone, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_print") == F.col("_of_print")), "left"
    )
    rows = rows.select("doc", "_text", "_spans")
    counts = [T.StructField("n_units", T.LongType()), T.StructField("n_removed", T.LongType())]
    return rows.mapInArrow(_without, T.StructType([rows.schema["doc"], T.StructField("text", T.StringType()), *counts]))
