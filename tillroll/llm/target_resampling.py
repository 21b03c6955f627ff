"""Draw documents whose words resemble those of a target collection.

Every run of one to three consecutive words is hashed to one of ``BUCKETS`` buckets. A bucket's gain is
the rounded logarithm of how much more often the target uses it than the whole collection does, and
a document's weight is the sum of the gains of all its runs. Adding random noise to the weights and
taking the highest sums draws documents in proportion to their weights, without repeats.

The sum is taken bit by bit. The number of runs that a document has in each bucket is laid out in
planes of ``BUCKETS`` bits, one plane for each binary digit, and so are the positive and the
negative gains. Each pair of planes adds the number of bits that both have set, times a power of
two, so the weight is exact whatever the length of the text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
# Texts are cut into words in blocks of about this many bytes, so a very long one needs no more memory.
BLOCK_BYTES = 1 << 20

# Digits, letters and everything beyond ASCII make words; A-Z count as a-z.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def run_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of all word runs, for one block of the text after the other."""
    data = (text or "").encode().translate(_LETTERS)
    before: list[bytes] = []
    start = 0
    while start < len(data):
        end = data.find(b" ", start + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        found = before + data[start:end].split()
        spaced = [b" " + word for word in found]
        hashes = list(map(crc32, found))
        parts = [hashes[len(before) :]]
        for n in range(1, LONGEST_RUN):
            # Going on from the hash of the run without its last word.
            hashes = list(map(crc32, spaced[n:], hashes))
            parts.append(hashes[max(0, len(before) - n) :])
        buckets = [np.array(part, np.int64) % BUCKETS for part in parts]
        yield len(parts[0]), np.concatenate(buckets)
        before = found[-(LONGEST_RUN - 1) :]
        start = end


def _bucket_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            for _, buckets in run_buckets(text.as_py()):
                totals += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket. Only ``BUCKETS`` sums reach the driver."""
    found = docs.select(text).mapInArrow(_bucket_totals, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, rounded down. One run more is assumed in each."""
    share = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def _planes(values: np.ndarray) -> np.ndarray:
    """The binary digits of values of 0 and above: a row of packed bits for each digit."""
    n_digits = int(values.max(initial=0)).bit_length()
    digits = (values >> np.arange(n_digits)[:, None]) & 1
    packed = np.packbits(digits.astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


@dataclass(frozen=True)
class GainPlanes:
    """Gains as bit planes, and what a shared bit of each plane adds."""

    planes: np.ndarray
    adds: np.ndarray

    @staticmethod
    def of(gains: np.ndarray) -> GainPlanes:
        up, down = _planes(np.maximum(gains, 0)), _planes(np.maximum(-gains, 0))
        return GainPlanes(np.vstack([up, down]), np.append(1 << np.arange(len(up)), -(1 << np.arange(len(down)))))

    def weigh(self, counts: np.ndarray) -> int:
        """The sum of the gains of all runs, given the number of runs in each bucket."""
        weight = 0
        for digit, plane in enumerate(_planes(counts)):
            shared = np.bitwise_count(plane & self.planes).sum(axis=1, dtype=np.int64)
            weight += int(shared @ self.adds) << digit
        return weight


def _weigher(gains: GainPlanes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for i, text in enumerate(batch.column("_text")):
                counts = np.zeros(BUCKETS, np.int64)
                for n_words, buckets in run_buckets(text.as_py()):
                    counts += np.bincount(buckets, minlength=BUCKETS)
                    rows[i, :2] += n_words, len(buckets)
                rows[i, 2] = gains.weigh(counts)
            columns = [batch.column("doc"), batch.column("_id"), *map(pa.array, rows.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "_id", "n_words", "n_features", "weight"])

    return weigh


def _noise(doc_id: Column) -> Column:
    """Gumbel noise in thousandths, given by a hash of the id."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(draw)))


def rank_documents(
    docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id", carry: list[str] | None = None
) -> DataFrame:
    """Per row of ``docs``: ``doc`` (a struct of the columns ``carry``, by default all), ``n_words``,
    ``n_features`` (word runs), ``weight``, ``score`` (weight and noise) and ``rank``.

    Of the documents with at least ``MIN_WORDS`` words, the ``PERCENT`` % with the highest scores
    are drawn and ranked from 1; equal scores go by the smaller id. ``rank`` is null for all others.
    ``target`` holds the texts to resemble, in a column of the same name; without any, rare words
    weigh most. Null and empty texts have no runs, weigh 0 and are never drawn. Repeated rows are
    drawn one by one. An empty table gives no rows."""
    kept = docs.columns if carry is None else carry
    rows = docs.select(
        F.struct(*[docs[c] for c in kept]).alias("doc"), docs[doc_id].alias("_id"), docs[text].alias("_text")
    )
    gains = GainPlanes.of(bucket_gains(bucket_counts(docs, text), bucket_counts(target, text)))
    counts = [T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]
    schema = T.StructType([rows.schema["doc"], rows.schema["_id"], *counts])
    # Written once, as a sort over all partitions reads its rows twice.
    scored = materialize(rows.mapInArrow(_weigher(gains), schema))
    scored = scored.withColumn("score", F.col("weight") + _noise(F.col("_id")))

    # Documents that can be drawn come first. Each partition of the sort numbers its own rows.
    order = [F.col("n_words") < MIN_WORDS, F.col("score").desc(), F.col("_id").asc_nulls_last()]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(placed.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("n_words") >= MIN_WORDS).alias("_long")
    )
    # One row for each partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.floor(PERCENT * F.sum("_long").over(Window.partitionBy()) / 100).alias("_drawn"),
    )
    rank = F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .select("doc", "n_words", "n_features", "weight", "score", F.when(rank <= F.col("_drawn"), rank).alias("rank"))
    )


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents drawn, with their own columns. See ``rank_documents``."""
    return rank_documents(docs, target, **options).where("rank is not null").select("doc.*")
