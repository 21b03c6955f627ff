"""Score texts by prediction by partial matching (PPM) over bytes.

The model holds every context of up to five bytes in the training texts. A byte seen after a context
is predicted by its count there; the rest of the probability is the escape, which passes to the next
shorter context, where the bytes seen in the longer one are excluded. A text's score is the sum of its
bytes' logarithms.

Contexts that make up a given share of all places form a trie that every worker holds. The others stay
in a table, however many they are, and are looked up by a join on the texts' distinct byte runs.

A plain word model of the same texts gives a base to compare with. Words that make up a given share
of all are known to every worker; the others are looked up by a join."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import materialize

ORDER = 5
# What every worker holds: contexts that are at least this share of all places, byte runs after other
# contexts that are this share, and words that are this share of all words. That bounds a worker's
# memory; everything else is looked up in the model's tables.
CONTEXT_SHARE = 2.0**-18
RUN_SHARE = 2.0**-22
WORD_SHARE = 2.0**-20
_LEAST_LOG = -30.0
# Bytes that stand before and after every text; words hold neither.
_BEFORE, _END = b"\n", b"\r"
_BLOCK = 1 << 20
_NO_RUN = np.uint64(2**64 - 1)


def _words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case."""
    return (text or "").encode().lower().split()


def _padded(words: list[bytes]) -> bytes:
    return _BEFORE * ORDER + b" ".join(words) + _END


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (the empty word is a text's end) and of byte runs of a context and the byte
    after it, packed into a number."""
    for batch in batches:
        words, padded = Counter(), []
        for text in batch.column("text"):
            found = _words(text.as_py())
            words.update(found)
            padded.append(_padded(found))
        words[b""] += len(padded)
        runs, n = _count_runs(np.frombuffer(b"".join(padded), np.uint8))
        nothing = [pa.nulls(len(runs), pa.binary()), pa.nulls(len(words), pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [nothing[0], pa.array(runs.view(np.int64)), pa.array(n)], ["word", "run", "n"]
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(words), pa.binary()), nothing[1], pa.array(list(words.values()), pa.int64())],
            ["word", "run", "n"],
        )


def _count_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte runs and their counts, block by block to bound the memory."""
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for start in range(0, len(data) - ORDER, _BLOCK):
        block = data[start : start + _BLOCK + ORDER]
        runs = np.zeros(len(block) - ORDER, np.uint64)
        for i in range(ORDER + 1):
            runs = (runs << np.uint64(8)) | block[i : len(runs) + i]
        found.append(np.unique(runs[block[ORDER:] != _BEFORE[0]], return_counts=True))
    runs, n = (np.concatenate(part) for part in zip(*found, strict=True))
    distinct, of = np.unique(runs, return_inverse=True)
    return distinct, np.bincount(of, n, len(distinct)).astype(np.int64)


def _last(run: Column, size: int) -> Column:
    """The last bytes of a run as a number with a 1 before them, which tells lengths apart."""
    return run.bitwiseAND(F.lit((1 << 8 * size) - 1)).bitwiseOR(F.lit(1 << 8 * size))


@dataclass(frozen=True)
class TextModel:
    """Counts of all training words, their totals, the logarithms of all contexts that not every
    worker holds, and what every worker holds: the byte runs of each length with their counts, the
    frequent words, and the frequent runs after other contexts."""

    words: DataFrame
    n_words: int
    n_distinct: int
    rare: DataFrame
    shared: Broadcast


def train(docs: DataFrame, text: str = "text") -> TextModel:
    """Count all whole texts. Null counts as empty. Repeated rows count each."""
    schema = "word binary, run long, n long"
    counted = docs.select(F.col(text).alias("text")).mapInArrow(_count, schema)
    counts = materialize(counted.groupBy("word", "run").agg(F.sum("n").alias("n")))
    words = counts.where("word is not null").select("word", "n")
    n_words, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = words.where(F.col("n") >= n_words * WORD_SHARE).toArrow()
    known = dict(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist(), strict=True))

    runs = counts.where("run is not null").select("run", "n")
    places = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    strings = materialize(_chances(runs))
    shared_context = F.col("all") >= places * CONTEXT_SHARE
    kept = strings.where(shared_context).select("string", "n").toArrow()
    string, n = kept["string"].to_numpy().astype(np.uint64), kept["n"].to_numpy().astype(float)
    by_order = []
    for order in range(ORDER + 1):
        bits = np.uint64(8 * (order + 1))
        own = string >> bits == 1
        by_order.append((string[own] ^ (np.uint64(1) << bits), n[own]))

    others = strings.where(~shared_context)
    often = others.where((F.col("n") >= places * RUN_SHARE) & (F.col("string") >= 1 << 8 * (ORDER + 1)))
    often = often.select("string", F.log10("chance").alias("log")).orderBy("string").toArrow()
    # The last entry is larger than any run, so that every search ends at an entry.
    often_runs = np.append(often["string"].to_numpy().astype(np.uint64) ^ np.uint64(1 << 8 * (ORDER + 1)), _NO_RUN)
    often_logs = np.append(often["log"].to_numpy(), 0).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((by_order, known, (often_runs, often_logs)))
    return TextModel(words, n_words, n_distinct, materialize(_rare_logs(others, strings)), shared)


def _chances(runs: DataFrame) -> DataFrame:
    """Every byte string of one to ``ORDER`` + 1 bytes with its count ``n``, its ``context`` (all but
    the last byte), the context's count ``all`` and number of different next bytes, and the
    ``chance`` of the last byte: seen n times of N, it has (2 n - 1) / 2 N."""
    ends = F.explode(F.array(*[_last(F.col("run"), size) for size in range(1, ORDER + 2)]))
    counted = runs.select(ends.alias("string"), "n").groupBy("string").agg(F.sum("n").alias("n"))
    # A context has at most 256 next bytes, so no window is large.
    next_bytes = Window.partitionBy("context")
    return (
        counted.withColumn("context", F.shiftright("string", 8))
        .withColumn("all", F.sum("n").over(next_bytes))
        .withColumn("different", F.count("n").over(next_bytes))
        .withColumn("chance", (2 * F.col("n") - 1) / (2 * F.col("all")))
    )


def _rare_logs(others: DataFrame, strings: DataFrame) -> DataFrame:
    """(key, log): for each byte string after one of the other contexts the logarithm of its last
    byte's chance, and under the negative of each such context the factor for bytes not seen after
    it, by which the shorter context's chance is multiplied."""
    shorter = F.coalesce(
        *[
            F.when(F.shiftright("string", 8 * size) == 1, _last(F.col("string"), size - 1))
            for size in range(2, ORDER + 2)
        ]
    )
    below = strings.select(F.col("string").alias("shorter"), F.col("chance").alias("below"))
    escape = F.first("different") / (2 * F.first("all")) / F.greatest(1 - F.sum("below"), F.lit(1e-12))
    escapes = others.withColumn("shorter", shorter).join(below, "shorter").groupBy("context")
    return others.select(F.col("string").alias("key"), F.log10("chance").alias("log")).union(
        escapes.agg(F.log10(escape).alias("log")).select(-F.col("context"), "log")
    )


class ContextTrie:
    """Logarithms of the probability of each byte after each kept context, and the trie's steps."""

    def __init__(self, runs_by_order: list[tuple[np.ndarray, np.ndarray]]):
        # The byte before texts is in contexts but never predicted; it must differ from unknown bytes.
        seen = np.append(runs_by_order[0][0] & np.uint64(255), np.uint64(_BEFORE[0])).astype(np.int64)
        width = len(seen) + 1  # the last column stands for any one byte never seen
        self._class_of = np.full(256, len(seen), np.int32)
        self._class_of[np.sort(seen)] = np.arange(len(seen))
        table = np.full((1, width), 1 / 256)
        contexts = np.zeros(1, np.uint64)
        logs, self._steps, self._width = [], [], width
        for order, (runs, n) in enumerate(runs_by_order):
            own = runs >> np.uint64(8)
            longer = np.unique(own)
            row, column = np.searchsorted(longer, own), self._class_of[(runs & np.uint64(255)).astype(int)]
            if order:
                suffix = longer & np.uint64((1 << 8 * (order - 1)) - 1)
                shorter = table[np.searchsorted(contexts, suffix)]
                self._steps.append(self._step(contexts, longer, width))
            else:
                shorter = np.repeat(table, max(1, len(longer)), axis=0)
            table = self._predict(shorter, row, column, n)
            contexts = longer if len(longer) else contexts
            logs.append(np.log10(table).astype(np.float32))
        self._logs = np.concatenate(logs).ravel()
        self._starts = np.cumsum([0, *map(len, logs)])

    def orders(self, found: np.ndarray) -> np.ndarray:
        """The lengths of the contexts that ``score`` found."""
        return np.searchsorted(self._starts[1:], found, side="right")

    def is_longest(self, found: np.ndarray) -> np.ndarray:
        """Whether the contexts that ``score`` found have the full length."""
        return found >= self._starts[ORDER]

    def _step(self, contexts: np.ndarray, longer: np.ndarray, width: int) -> np.ndarray:
        """The row of each context followed by each byte. What is not kept leads to the row after the
        last, and on from there."""
        step = np.full((len(contexts) + 1, width), len(longer), np.int32)
        at = np.searchsorted(contexts, longer >> np.uint64(8))
        step[at, self._class_of[(longer & np.uint64(255)).astype(int)]] = np.arange(len(longer))
        return step.ravel()

    @staticmethod
    def _predict(shorter: np.ndarray, row: np.ndarray, column: np.ndarray, n: np.ndarray) -> np.ndarray:
        """A byte seen n times of N has (2 n - 1) / 2 N; the escape shares out the rest among the
        other bytes as the shorter context does."""
        size = len(shorter)
        total, distinct = np.bincount(row, n, size), np.bincount(row, minlength=size)
        seen = np.bincount(row, shorter[row, column], size)
        others = np.maximum(1 - seen, 1e-12)
        escape = np.where(total > 0, distinct / np.maximum(2 * total, 1), 1.0)
        table = shorter * (escape / others)[:, None]
        table[row, column] = (2 * n - 1) / (2 * total[row])
        return np.maximum(table, 1e-30)

    def score(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logarithm of each byte of ``data`` after the first ``ORDER``, by its longest kept
        context, and the number of that context."""
        classes = self._class_of.take(data)
        n = len(data) - ORDER
        found = np.zeros(n, np.int32)
        rows = np.zeros(len(data), np.int32)
        for order, step in enumerate(self._steps, 1):
            # The row of the bytes from each place on, one byte longer than before.
            rows = step.take(rows[: len(data) - order + 1] * self._width + classes[order - 1 :])
            context = rows[ORDER - order : ORDER - order + n]
            start, end = self._starts[order : order + 2]
            np.copyto(found, context + start, where=context < end - start, casting="same_kind")
        return self._logs.take(found.astype(np.int64) * self._width + classes[ORDER:]), found


_tries: dict[int, ContextTrie] = {}


def _trie_of(shared: Broadcast) -> ContextTrie:
    """The model's trie, built once per worker process."""
    key = id(shared.value)
    if key not in _tries:
        _tries.clear()
        _tries[key] = ContextTrie(shared.value[0])
    return _tries[key]


def score(docs: DataFrame, model: TextModel, text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc`` (a struct of the other columns), ``n_tokens`` (its words and one
    end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (the word model's
    logarithm to base 10) and ``score`` (the byte model's, for the words with one space between
    them and A-Z in lower case, and the end).

    Null counts as the empty text, which is an end alone. Repeated rows are scored each. An
    untrained model gives every byte 1/256. An empty table gives no rows."""
    shared, n_words, n_distinct = model.shared, model.n_words, model.n_distinct
    scale = log10(n_words + 0.5 * (n_distinct + 1))
    carried = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*[docs[c] for c in carried]).alias("doc"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often, trie = *shared.value[1:], _trie_of(shared)
        for batch in batches:
            out = []
            for text in batch.column("text"):
                words = _words(text.as_py())
                out.append((*_base(words, known, scale), *_score_text(trie, often, _padded(words))))
            found = zip(*out, strict=True) if out else [[]] * 6
            types = pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.float64(), pa.list_(pa.int64())
            columns = [pa.array(x, t) for x, t in zip(found, types, strict=True)]
            names = ["doc", "n_tokens", "n_known", "base", "rare", "score", "runs"]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], names)

    schema = rows.select("doc").schema.add("n_tokens", "long").add("n_known", "long")
    schema = schema.add("base", "double").add("rare", T.ArrayType(T.BinaryType())).add("score", "double")
    schema = schema.add("runs", T.ArrayType(T.LongType()))
    measured = rows.mapInArrow(measure, schema).withColumn("_row", F.monotonically_increasing_id())
    measured = materialize(measured)
    rare = measured.select("_row", F.explode("rare").alias("word")).join(model.words, "word", "left")
    count = F.coalesce("n", F.lit(0))
    of_words = rare.select(
        "_row", (F.log10(count + 0.5) - scale).alias("base"), F.col("n").isNotNull().cast("long").alias("known"), F.lit(0.0).alias("gain")
    )
    runs = measured.select("_row", F.explode("runs").alias("run"))
    of_runs = runs.join(_gains(runs.select("run").distinct(), model), "run")
    of_rare = of_words.union(of_runs.select("_row", F.lit(0.0), F.lit(0), "gain")).groupBy("_row")
    of_rare = of_rare.agg(*[F.sum(c).alias(f"_{c}") for c in ("base", "known", "gain")])
    return measured.join(of_rare, "_row", "left").select(
        "doc",
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(n_words).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("_gain", F.lit(0.0))).alias("score"),
    )


def _gains(runs: DataFrame, model: TextModel) -> DataFrame:
    """(run, gain): what the contexts in the model's table add to the logarithm that the trie gives to
    a run's last byte. Runs without such a context are left out."""
    shared = model.shared

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each context length above the trie's, the keys of the context and of the run."""
        trie, one, size = _trie_of(shared), np.uint64(1), ORDER + 1
        for batch in batches:
            run = batch.column("run").to_numpy().astype(np.uint64)
            if not len(run):
                continue
            data = run.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - size :].ravel()
            logs, found = (x[::size] for x in trie.score(data))
            orders = trie.orders(found)
            for order in range(1, ORDER + 1):
                own = orders < order
                for step, part, length in ((2 * order, run >> np.uint64(8), order), (2 * order + 1, run, order + 1)):
                    mark = one << np.uint64(8 * length)
                    key = (part[own] & (mark - one) | mark).astype(np.int64)
                    columns = run[own].astype(np.int64), logs[own].astype(float), np.full(len(key), step, np.int32)
                    key = key if step % 2 else -key
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (*columns, key)], ["run", "short", "step", "key"]
                    )

    def longer(log: Column, step: Column) -> Column:
        return F.when(step["step"] % 2 == 1, step["log"]).otherwise(F.greatest(log + step["log"], F.lit(_LEAST_LOG)))

    found = runs.mapInArrow(steps, "run long, short double, step int, key long").join(model.rare, "key")
    by_run = found.groupBy("run", "short").agg(F.array_sort(F.collect_list(F.struct("step", "log"))).alias("steps"))
    return by_run.select("run", (F.aggregate("steps", F.col("short"), longer) - F.col("short")).alias("gain"))


def _base(words: list[bytes], known: dict[bytes, int], scale: float) -> tuple[int, int, float, list[bytes]]:
    """Number of tokens, and the number and logarithm of those known here; the other words."""
    total, found, rare = 0.0, 0, []
    for word, n in Counter([*words, b""]).items():
        count = known.get(word)
        if count is None:
            rare += [word] * n
        else:
            total += n * (log10(count + 0.5) - scale)
            found += n
    return len(words) + 1, found, total, rare


def _score_text(
    trie: ContextTrie, often: tuple[np.ndarray, np.ndarray], padded: bytes
) -> tuple[float, np.ndarray]:
    """The logarithm of a text by what is known here, and the byte runs that may have a longer context
    in the model's table."""
    data, total, rare = np.frombuffer(padded, np.uint8), 0.0, []
    for start in range(0, len(data) - ORDER, _BLOCK):
        block = data[start : start + _BLOCK + ORDER]
        logs, found = trie.score(block)
        at = np.flatnonzero(~trie.is_longest(found))
        runs = np.zeros(len(at), np.uint64)
        for i in range(ORDER + 1):
            runs = (runs << np.uint64(8)) | block[at + i]
        slot = np.searchsorted(often[0], runs)
        known = often[0][slot] == runs
        logs[at[known]] = often[1][slot[known]]
        total += float(logs.sum(dtype=np.float64))
        rare.append(runs[~known].view(np.int64))
    return total, np.concatenate(rare)
