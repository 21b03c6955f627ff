"""Link near copies by shared word shingles and group them.

Each document's set of shingles (runs of five words) is reduced to a signature: the minimum of
the set under each of 32 hash functions, cut to 16 bits. Documents with a Jaccard similarity of s
agree in each position with probability s. The signature is cut into 8 chunks of 4 positions; by
the pigeonhole principle two signatures that differ in at most 15 positions have a chunk with at
most one difference. Every chunk is therefore indexed four times, each time without one of its
positions, and documents that share an index key are candidates: all pairs within that distance,
and most beyond it. At a similarity of 0.75 one pair in 45,000 is missed, above it fewer.

Candidates are confirmed on the full sets. Groups of copies are joined up without comparing all of
their pairs: equal sets count as one, then each document is compared with one candidate at a time
outside its own group, the most similar of a few that each of its keys offers, and only candidates that
are still in different groups are compared pair by pair in the end. Most of these can be told apart
beforehand: a document whose shingles are too often found nowhere else can't reach the similarity with
any partner of a given size, and a second signature of 2,048 single bits shows how similar two documents
are. A pair whose bits differ as they
would at a similarity of 0.69 is not compared; one link in 40,000 at 0.75 is lost that way, above it
fewer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import materialize

WORDS = 5
CHUNKS, POSITIONS = 8, 4
PERCENT = 75
# Rounds with one candidate for each document end here, or earlier once fewer than one comparison in
# fifty links two groups. This only shifts work to the last round.
STAR_ROUNDS, FEWEST_LINKED = 6, 0.02
# After the first round the documents of a key are dealt anew each time into parts of about this many.
PART = 4
# Two documents of similarity s differ in (1 - s) / 2 of these bits, give or take.
BITS, MOST_APART = 2048, 317

_RANDOM = np.random.default_rng(20)
_FLIP = _RANDOM.integers(0, 2**63, CHUNKS * POSITIONS, dtype=np.uint64)[:, None]
_SPREAD = (_RANDOM.integers(0, 2**63, CHUNKS * POSITIONS, dtype=np.uint64) | np.uint64(1))[:, None]
_BIT_FLIP = _RANDOM.integers(0, 2**32, BITS, dtype=np.uint32)[:, None]
_BIT_SPREAD = (_RANDOM.integers(0, 2**32, BITS, dtype=np.uint32) | np.uint32(1))[:, None]
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles. A-Z count as a-z. A shorter
    text is one shingle; one without words has none."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(WORDS, len(each))
    runs = np.full(len(each) - width + 1, width, np.uint64)
    for i in range(width):
        runs = runs * _STEP + each[i : len(each) - width + 1 + i]
    return np.unique(_mixed(runs))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def index_keys(hashes: np.ndarray) -> np.ndarray:
    """The 32 index keys of a document's signature: chunk, position left out, the three others."""
    least = np.full((CHUNKS * POSITIONS, 1), 2**64 - 1, np.uint64)
    for start in range(0, len(hashes), 4096):
        part = (hashes[start : start + 4096] ^ _FLIP) * _SPREAD
        least = np.minimum(least, part.min(axis=1, keepdims=True))
    signature = (_mixed(least) >> np.uint64(48)).reshape(CHUNKS, POSITIONS).astype(np.int64)
    keys = []
    for out in range(POSITIONS):
        a, b, c = (signature[:, i] for i in range(POSITIONS) if i != out)
        label = np.arange(CHUNKS) * POSITIONS + out
        keys.append((label << 48) | (a << 32) | (b << 16) | c)
    return np.concatenate(keys)


def signature_bits(hashes: np.ndarray) -> np.ndarray:
    """One bit of the minimum of the set under each of ``BITS`` hash functions, packed."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BITS, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 256):
        part = short[start : start + 256] ^ _BIT_FLIP
        part *= _BIT_SPREAD
        np.minimum(least, part.min(axis=1), out=least)
    return np.packbits(_mixed(least.astype(np.uint64)) >> np.uint64(40) & np.uint64(1)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            hashes = shingle_hashes(text.as_py())
            # The sum and the exclusive or of well-mixed hashes name the set, in any order.
            name = int(hashes.sum()), int(np.bitwise_xor.reduce(hashes * _STEP))
            keys = index_keys(hashes) if len(hashes) else None
            rows.append((len(hashes), *np.array(name, np.uint64).view(np.int64).tolist(), keys))
        n, name_a, name_b, keys = zip(*rows, strict=True) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(n, pa.int64()),
                pa.array(name_a, pa.int64()),
                pa.array(name_b, pa.int64()),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "name_a", "name_b", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_hashes(text.as_py()).view(np.int64) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"]
        )


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [signature_bits(s.values.to_numpy().view(np.uint64)) for s in batch.column("shingles")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits, pa.list_(pa.int64()))], ["id", "bits"])


def group_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, itself included) and ``kept`` (whether that is its own id).

    Two documents are linked when they share at least 75% of the union of their shingles. Texts
    without words, null or empty, are linked with nothing. Rows that share an id count as one
    document. A row without an id takes the group of an equal text that has one; else its group is
    null and it is kept. An empty table gives no rows."""
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = materialize(
        texts.mapInArrow(
            _sketches, "doc_id long, n_shingles long, name_a long, name_b long, keys array<long>"
        )
    )
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = named.groupBy("name_a", "name_b").agg(
        F.min("doc_id").alias("id"), F.min_by("keys", "doc_id").alias("keys")
    )
    classes = materialize(classes, per_core=4)
    groups = _join_up(texts, classes.select("id", F.explode("keys").alias("key")))
    roots = (
        classes.select("name_a", "name_b", "id")
        .join(groups, "id", "left")
        .select("name_a", "name_b", F.coalesce("group", "id").alias("group"))
    )
    own = F.when(F.col("n_shingles") > 0, F.col("group"))
    return (
        sketches.drop("keys")
        .join(roots, ["name_a", "name_b"], "left")
        .withColumn("component_id", F.coalesce(own, "doc_id"))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.when(F.col("component_id").isNull(), True)
            .otherwise(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .alias("kept"),
        )
    )


def _join_up(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """(id, group) of the documents that share an index key with another."""
    shared = entries.groupBy("key").agg(F.min("id").alias("_a"), F.max("id").alias("_b"))
    entries = materialize(entries.join(shared.where("_a < _b").select("key"), "key"), per_core=4)
    groups = entries.select("id").distinct().withColumn("group", F.col("id"))
    wanted = texts.join(groups.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = materialize(wanted.mapInArrow(_sets, "id long, shingles array<long>"))
    bits = materialize(sets.mapInArrow(_bits, "id long, bits array<long>"), per_core=4)
    tested = None
    for turn in range(STAR_ROUNDS):
        entries = _between_groups(entries, groups)
        judged = materialize(_judge(_one_partner_each(entries, bits, turn), sets), per_core=4)
        n_pairs, n_linked = judged.agg(F.count(F.lit(1)), F.count_if("linked")).first()
        if not n_pairs:
            break
        tested = judged.select("a", "b") if tested is None else tested.union(judged.select("a", "b"))
        groups = _merged(groups, judged.where("linked"))
        if n_linked < FEWEST_LINKED * n_pairs:
            break
    entries = _between_groups(entries, groups)
    if entries.isEmpty():
        return groups
    pairs = _all_pairs(entries, sets, bits)
    if tested is not None:
        pairs = pairs.join(tested.distinct(), ["a", "b"], "left_anti")
    return _merged(groups, materialize(_judge(pairs, sets).where("linked"), per_core=4))


def _between_groups(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of keys that still hold several groups, with their groups and the key's number of ``docs``."""
    with_group = entries.select("key", "id").join(groups, "id")
    keys = with_group.groupBy("key").agg(
        F.min("group").alias("_first"), F.max("group").alias("_last"), F.count(F.lit(1)).alias("docs")
    )
    return materialize(with_group.join(keys.where("_first < _last").select("key", "docs"), "key"), per_core=4)


def _one_partner_each(entries: DataFrame, bits: DataFrame, turn: int) -> DataFrame:
    """For each document the most similar of its candidates, by their bits. Each key offers one outside the
    document's group: the first or last of the whole key in the first turn, later of a random part of it."""
    dealt = entries.withColumn("part", F.lit(0))
    if turn:
        part = F.pmod(F.xxhash64("id", "key", F.lit(turn)), F.ceil(F.col("docs") / PART))
        dealt = entries.where(F.col("docs") > PART).withColumn("part", part)
    ends = dealt.groupBy("key", "part").agg(
        F.min(F.struct("group", "id")).alias("first"), F.max(F.struct("group", "id")).alias("last")
    )
    partner = F.when(F.col("group") == F.col("first.group"), F.col("last.id")).otherwise(F.col("first.id"))
    met = dealt.join(ends.where("first.group < last.group"), ["key", "part"])
    options = met.select("id", partner.alias("other_id")).distinct()
    others = bits.select(F.col("id").alias("other_id"), F.col("bits").alias("other_bits"))
    near = options.join(bits, "id").join(others, "other_id").select("id", "other_id", _apart().alias("apart"))
    best = near.where(F.col("apart") <= MOST_APART).groupBy("id").agg(F.min(F.struct("apart", "other_id"))["other_id"].alias("other_id"))
    return best.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def _apart() -> Column:
    """In how many places ``bits`` and ``other_bits`` differ."""
    return sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("other_bits")[i])) for i in range(BITS // 64))


def _all_pairs(entries: DataFrame, sets: DataFrame, bits: DataFrame) -> DataFrame:
    """All candidates in different groups that may be similar enough. One side is always outside
    the key's largest group, so the work for a key is its size times the number of strays, not its
    size squared.

    Sets of n and m shingles with k in common reach 3/4 of their union only if 7 k >= 3 (n + m),
    and k is at most the number of the stray's shingles that any other document holds."""
    sizes = sets.groupBy("id").agg(F.min(F.size("shingles")).alias("n"))
    entries = materialize(entries.select("key", "id", "group").join(sizes, "id"), per_core=4)
    of_group = entries.groupBy("key", "group").agg(F.count(F.lit(1)).alias("docs"), F.min("n").alias("n"))
    of_key = of_group.groupBy("key").agg(
        F.max(F.struct("docs", "group"))["group"].alias("main"), F.min("n").alias("least_n")
    )
    strays = materialize(entries.join(of_key, "key").where("group <> main"), per_core=4)

    own = sets.join(strays.select("id").distinct(), "id").select("id", F.explode("shingles").alias("s"))
    own = materialize(own.distinct(), per_core=4)
    held = sets.select(F.explode("shingles").alias("s")).join(own.select("s").distinct(), "s", "left_semi")
    held = held.groupBy("s").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    found = own.join(held, "s").groupBy("id").agg(F.count(F.lit(1)).alias("found"))
    strays = strays.join(found, "id").where("7 * found >= 3 * (n + least_n)")

    strays = materialize(strays, per_core=4)

    others = entries.join(strays.select("key").distinct(), "key", "left_semi")
    involved = others.select("id").distinct()
    keys = others.join(involved, "id").groupBy("id").agg(F.collect_set("key").alias("keys"))
    marks = materialize(bits.join(keys, "id"), per_core=4)
    others = others.join(marks, "id").select(
        "key", *[F.col(c).alias(f"other_{c}") for c in ("id", "group", "n", "bits", "keys")]
    )
    # A pair comes out only under the first of its shared keys.
    met = strays.join(marks, "id").join(others, "key").where(
        F.expr("group <> other_group and (other_group = main or id < other_id) and 7 * found >= 3 * (n + other_n)")
        & (_apart() <= MOST_APART)
        & (F.col("key") == F.array_min(F.array_intersect("keys", "other_keys")))
    )
    return met.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def _judge(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, linked), by the full sets. Of rows that share an id, any may make the link."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - F.col("_common")
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", "_a", "_b", common.alias("_common"))
        .select("a", "b", (100 * F.col("_common") >= PERCENT * union).alias("linked"))
        .groupBy("a", "b")
        .agg(F.max("linked").alias("linked"))
    )


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after joining those that the links connect."""
    of_a = groups.select(F.col("id").alias("a"), F.col("group").alias("_a"))
    of_b = groups.select(F.col("id").alias("b"), F.col("group").alias("_b"))
    between = links.join(of_a, "a").join(of_b, "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    roots = connected_components(between).withColumnRenamed("node", "group")
    merged = groups.join(roots, "group", "left").select("id", F.coalesce("root", "group").alias("group"))
    return materialize(merged, per_core=4)
