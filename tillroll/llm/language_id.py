"""Tell the language of a text with a small convolutional network over its bytes.

A text is cut into windows of ``WINDOW`` bytes. Filters that are two to four bytes wide slide over each
window, every filter keeps its strongest response, and a softmax over these gives the window's
languages. All windows of the whole text count, each by its number of bytes. The filters hold one
weight for each byte value at each of their places, so they respond to letter sequences, and the
network is trained with numpy on a bounded sample of labelled texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
WINDOW = 96
WIDTHS = (2, 3, 4)
FILTERS = 16
# Bounds of the labelled sample: different texts per language, and characters taken of each.
SAMPLE_TEXTS = 1000
EXCERPT_CHARS = 480
PASSES = 4
BATCH = 128
STEP = 0.01
# Windows that go through the network at once, so that the responses stay in the processor's cache.
AT_ONCE = 256

# ASCII other than letters separates words; runs of it count as one space.
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def letter_bytes(text: str) -> bytes:
    """The text's lower-case letters, words parted by one space."""
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def windows(data: bytes) -> np.ndarray:
    """Consecutive windows over the whole of ``data``, the last one filled up with spaces."""
    padded = data + b" " * (-len(data) % WINDOW)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """``filters`` holds for each width an array (place, byte value, filter)."""

    languages: list[str]
    filters: list[np.ndarray]
    offsets: np.ndarray
    weights: np.ndarray
    priors: np.ndarray

    @staticmethod
    def new(languages: list[str], random: np.random.Generator) -> ByteNetwork:
        n_features = FILTERS * len(WIDTHS)
        return ByteNetwork(
            languages,
            [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
            np.zeros(n_features, np.float32),
            random.normal(0, 0.1, (n_features, len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.offsets, self.weights, self.priors]

    def responses(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each width the responses (place, window, filter)."""
        by_place = np.ascontiguousarray(x.T).astype(np.intp)
        for table in self.filters:
            n_places = len(by_place) - len(table) + 1
            # All indices are bytes; "clip" only spares numpy the test.
            parts = (t.take(by_place[k : k + n_places], axis=0, mode="clip") for k, t in enumerate(table))
            total = next(parts)
            for part in parts:
                total += part
            yield total

    def chances(self, features: np.ndarray) -> np.ndarray:
        scores = np.maximum(features + self.offsets, 0) @ self.weights + self.priors
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of each language for each window."""
        found = [np.empty((0, len(self.languages)), np.float32)]
        for start in range(0, len(x), AT_ONCE):
            strongest = [r.max(axis=0) for r in self.responses(x[start : start + AT_ONCE])]
            found.append(self.chances(np.hstack(strongest)))
        return np.concatenate(found)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """How the mean loss over the windows ``x`` of the languages ``y`` changes with each parameter."""
        places, strongest = [], []
        for responses in self.responses(x):
            places.append(responses.argmax(axis=0))
            strongest.append(responses.max(axis=0))
        features = np.hstack(strongest)
        error = self.chances(features)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        active = np.maximum(features + self.offsets, 0)
        back = (error @ self.weights.T) * (active > 0)
        of_filters = []
        # Only the place of the strongest response passes its error on.
        for table, at, part in zip(self.filters, places, np.split(back, len(WIDTHS), axis=1), strict=True):
            gradient = np.empty_like(table)
            for k in range(len(table)):
                seen = np.take_along_axis(x, at + k, axis=1).astype(np.int64) * FILTERS + np.arange(FILTERS)
                sums = np.bincount(seen.ravel(), part.ravel(), minlength=256 * FILTERS)
                gradient[k] = sums.reshape(256, FILTERS)
            of_filters.append(gradient)
        return [*of_filters, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def fit(samples: list[tuple[str, str]], seed: int = 3) -> ByteNetwork:
    """Train on (language, text) pairs by gradient steps of adaptive size. Each excerpt also gives
    one shorter window, so that the network learns to judge short texts."""
    random = np.random.default_rng(seed)
    languages = sorted({language for language, _ in samples})
    x, y = [np.empty((0, WINDOW), np.uint8)], []
    for language, text in samples:
        data = letter_bytes(text)
        for part in (data, data[: random.integers(4, WINDOW)]):
            x.append(windows(part))
            y += [languages.index(language)] * len(x[-1])
    x, y = np.concatenate(x), np.array(y, np.int64)
    network = ByteNetwork.new(languages, random)
    means = [np.zeros_like(p) for p in network.parameters()]
    squares = [np.zeros_like(p) for p in network.parameters()]
    n_steps = PASSES * -(-len(x) // BATCH)
    order = np.concatenate([random.permutation(len(x)) for _ in range(PASSES)])
    for step in range(n_steps):
        chosen = order[step * BATCH : (step + 1) * BATCH]
        if not len(chosen):
            break
        size = STEP * (1 - step / n_steps)
        for p, g, m, s in zip(network.parameters(), network.gradients(x[chosen], y[chosen]), means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= size * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(s / (1 - 0.99 ** (step + 1))) + 1e-6)
    return network


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> ByteNetwork:
    """Learn the languages named in ``lang`` from at most ``SAMPLE_TEXTS`` different texts of each, chosen
    by a hash of the text, so the sample that reaches the driver grows with the number of languages
    only. Rows without a text or a language are left out, and copies of a text count once. Without
    any labelled text the network knows no language."""
    place = F.xxhash64(F.lit(11), F.col(text))
    start = F.pmod(place, F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    excerpts = (
        docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
        .select(F.col(lang).alias("lang"), place.alias("place"), F.substring(F.col(text), start, F.lit(EXCERPT_CHARS)).alias("excerpt"))
        .groupBy("lang", "place")
        .agg(F.min("excerpt").alias("excerpt"))
    )
    # Spark keeps the first rows of each language in every partition before it shuffles them.
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = excerpts.withColumn("nth", nth).where(F.col("nth") <= SAMPLE_TEXTS)
    return fit([(row.lang, row.excerpt) for row in chosen.orderBy("lang", "place").collect()])


def judge(text: str | None, network: ByteNetwork) -> tuple[str, float]:
    """The likeliest language of a text and its probability."""
    if not network.languages or not any(map(str.isalpha, text or "")):
        return UNKNOWN, 0.0
    data = letter_bytes(text)
    if not data:
        return UNKNOWN, 0.0
    chances = network.predict(windows(data))
    sizes = np.full(len(chances), WINDOW)
    sizes[-1] = len(data) - WINDOW * (len(chances) - 1)
    overall = sizes @ chances / len(data)
    return network.languages[int(overall.argmax())], float(min(1.0, overall.max()))


def predict_languages(
    docs: DataFrame, network: ByteNetwork, text: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Per row of ``docs``: ``doc`` (a struct of the columns ``carry``, by default all), ``lang_pred``
    and ``score``, the probability of that language from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0. Only the text is used; repeated
    rows get equal results. An empty table gives no rows."""
    kept = docs.columns if carry is None else carry
    rows = docs.select(F.struct(*[docs[c] for c in kept]).alias("doc"), docs[text].alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    found = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return rows.mapInArrow(_judge_all(shared), T.StructType([rows.schema["doc"], *found]))


def _judge_all(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text.as_py(), shared.value) for text in batch.column("_text")]
            names, scores = zip(*found, strict=True) if found else ([], [])
            columns = [batch.column("doc"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "lang_pred", "score"])

    return judge_all
