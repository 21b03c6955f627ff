"""Score text quality by how well it compresses with the help of good and of bad examples.

Two zstandard dictionaries hold labelled text of either kind. Every document is compressed with
each, in pieces small enough that the dictionary matters for all of them; the difference of the
compressed sizes, as a share of their sum, is turned into a probability by a logistic fit on
labelled documents that are in neither dictionary. The fit also sees how far the text shrinks at
all, since endless repetition compresses alike with either."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import whole

# Bounds of the labelled sample: documents per label for the dictionaries and for the fit,
# characters taken of each, and bytes per dictionary.
DICTIONARY_DOCS = 400
FIT_DOCS = 600
EXCERPT_CHARS = 1200
DICTIONARY_BYTES = 110_000
PIECE_BYTES = 1024
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the log odds of good text: a weight for each of the
    two measures, and an offset."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]


class _Compressors:
    """Measures texts with one pair of dictionaries, loaded once."""

    def __init__(self, good: bytes, bad: bytes):
        self._by_kind = [self._compressor(data) for data in (good, bad)]

    @staticmethod
    def _compressor(data: bytes) -> zstandard.ZstdCompressor:
        words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False)

    def measure(self, text: str | None) -> tuple[float, float]:
        """The difference of the compressed sizes, above 0 if good text helps more, and their mean
        as a share of the text. Both are 0 for an empty text."""
        data = (text or "").encode()
        good, bad = (
            sum(len(c.compress(data[i : i + PIECE_BYTES])) for i in range(0, len(data), PIECE_BYTES))
            for c in self._by_kind
        )
        return (bad - good) / max(1, bad + good), (bad + good) / 2 / max(1, len(data))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality"
) -> QualityModel:
    """Fit on the rows of ``labels`` whose label is 1 (good) or 0. Per label at most
    ``DICTIONARY_DOCS`` + ``FIT_DOCS`` documents are used, chosen by a hash of the id, so the sample
    that reaches the driver is bounded. A repeated id counts once. With no labels of one kind, the
    model scores every text by the share of good labels."""
    marked = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    n_good, n_bad = marked.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    share = (n_good + 1) / (n_good + n_bad + 2)
    samples = [_excerpts(docs, marked.where(F.col(label) == kind), text, doc_id) for kind in (1, 0)]
    cuts = [len(found) * DICTIONARY_DOCS // (DICTIONARY_DOCS + FIT_DOCS) for found in samples]
    examples = [_dictionary(found[:cut]) for found, cut in zip(samples, cuts, strict=True)]
    size = min(map(len, examples))  # of the same size, so that neither helps more for its size
    if size < 8:
        return QualityModel(b"", b"", (0.0, 0.0, float(np.log(share / (1 - share)))))
    good, bad = (data[:size] for data in examples)
    compressors = _Compressors(good, bad)
    found = [[compressors.measure(t) for t in of[cut:]] for of, cut in zip(samples, cuts, strict=True)]
    return QualityModel(good, bad, _logistic(*map(np.array, found), share))


def _excerpts(docs: DataFrame, marked: DataFrame, text: str, doc_id: str) -> list[str]:
    """A stretch of each document of a bounded sample, from a place given by a hash of its id."""
    order = F.xxhash64(F.lit(5), "_id")
    ids = marked.select(F.col(doc_id).alias("_id")).distinct()
    ids = ids.orderBy(order, "_id").limit(DICTIONARY_DOCS + FIT_DOCS)
    found = docs.select(F.col(doc_id).alias("_id"), whole(text).alias("_text")).join(F.broadcast(ids), "_id")
    start = F.pmod(order, F.greatest(F.length("_text") - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    excerpt = F.substring(F.col("_text"), start, F.lit(EXCERPT_CHARS)).alias("excerpt")
    of_each = found.groupBy("_id").agg(F.min(excerpt).alias("excerpt"))
    return [row.excerpt for row in of_each.orderBy(order, "_id").collect()]


def _dictionary(excerpts: list[str]) -> bytes:
    each = DICTIONARY_BYTES // max(1, len(excerpts)) + 1
    return b"\n".join(text.encode()[:each] for text in excerpts)


def _logistic(good: np.ndarray, bad: np.ndarray, share: float) -> tuple[float, float, float]:
    """Weights of the log odds by Newton's method. The two samples weigh as their labels are shared
    out in the whole table; a small penalty keeps the weights finite."""
    x, y = np.vstack([good, bad]), np.repeat([1.0, 0.0], [len(good), len(bad)])
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    design = np.column_stack([x / scale, np.ones(len(x))])
    weight = np.where(y == 1, share / len(good), (1 - share) / len(bad)) * len(y)
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ w))
        gradient = design.T @ (weight * (p - y)) + 0.01 * w
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(3)
        w -= np.linalg.solve(hessian, gradient)
    return float(w[0] / scale[0]), float(w[1] / scale[1]), float(w[2])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good. Null and empty texts get the
    score of no evidence. Only the text is used; repeated rows get equal scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        compressors = _Compressors(fitted.good, fitted.bad) if fitted.good else None
        for texts in batches:
            found = [(*compressors.measure(t), 1.0) if compressors else (0.0, 0.0, 1.0) for t in texts]
            log_odds = np.array(found, float).reshape(-1, 3) @ np.array(fitted.weights)
            yield pd.Series(1 / (1 + np.exp(-log_odds)))

    return docs.withColumn("score", score(F.col(text)))
