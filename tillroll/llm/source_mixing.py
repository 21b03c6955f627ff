"""Mix document sources to target weights by weighted fair queueing.

Every source sends its documents in shuffled order. A document's virtual finish time is the
number of words its source has sent up to and with it, divided by the source's target. At time 1
each source has sent its target and the mix holds its budget; what finishes later is cut off. A
source whose target exceeds its size starts over, up to ``max_repeats`` times in all.

The running word count of a source needs no single task for the source: its documents fall into
as many slices of the shuffled order as the root of their number, the slices' sums are added up,
and each document adds the words before it in its slice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import whole, words

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
_DRAWS = 2**40


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``target`` words for each row (source, source_size) of ``sizes``.

    Sources in code point order, null last, take the weights in turn and share the total size by
    them. A target stops at ``max_repeats`` times the source's size and the rest is shared anew
    among the others, until no target is above. In order of the share of weight at which they
    stop, all sources before some point stop and the others share what is left evenly by weight;
    the level of that share is the largest that any point gives. One row per source is sorted in
    one task; documents never are."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    upto = Window.orderBy("_stops_at", "_turn").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turns = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("_turn", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.get(turns, F.col("_turn") % len(weights)))
        .withColumn("_most", F.col("source_size") * float(max_repeats))
        .withColumn("_stops_at", F.col("_most") / F.col("_weight"))
        .withColumn(
            "_left",
            F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(upto), F.lit(0.0)),
        )
        .withColumn(
            "_sharing",
            F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(upto), F.lit(0.0)),
        )
        .withColumn("_level", F.max(F.col("_left") / F.col("_sharing")).over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("_most"), F.col("_level") * F.col("_weight")).alias("target"),
        )
    )


def schedule(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    carry: list[str] | None = None,
    seed: int = 17,
) -> DataFrame:
    """One row per document: ``doc`` (a struct of the columns ``carry``, by default all, so that no
    name clashes), ``source``, ``size``, ``source_size``, ``target`` and ``finishes``, the virtual
    finish times of the copies that the mix takes (empty: none).

    A copy belongs to the mix if at least half of it is sent by time 1, so a source misses its
    target by half a document at most. Null texts and texts without a word have size 0 and are
    taken with whatever is sent at their place. Documents without a source form a source of their
    own. Equal rows are scheduled one by one. The shuffle is a hash of id and text, so a rerun
    gives the same mix. An empty table gives no rows."""
    kept = docs.columns if carry is None else carry
    rows = docs.select(
        F.struct(*[docs[c] for c in kept]).alias("doc"),
        F.col(source).alias("source"),
        F.size(words(text)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), doc_id, whole(text)), F.lit(_DRAWS)).alias("_draw"),
    )
    counts = docs.groupBy(F.col(source).alias("source")).agg(
        F.ceil(F.sqrt(F.count(F.lit(1)))).alias("_n_slices")
    )
    sliced = _with(rows, counts).withColumn(
        "_slice", F.floor(F.col("_draw") / _DRAWS * F.col("_n_slices"))
    )
    slices = sliced.groupBy("source", "_slice").agg(F.sum("size").alias("_slice_size"))
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("_start", F.coalesce(F.sum("_slice_size").over(before), F.lit(0)))
    targets = source_targets(
        slices.groupBy("source").agg(F.sum("_slice_size").alias("source_size")), weights, max_repeats
    )
    plan = _with(starts.drop("_slice_size"), targets)
    in_slice = Window.partitionBy("source", "_slice").orderBy("_draw", "size").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sent = F.col("_start") + F.sum("size").over(in_slice)
    return (
        _with(sliced, plan, "_slice")
        .withColumn("_sent", sent)
        .select("doc", "source", "size", "source_size", "target", _finishes(max_repeats).alias("finishes"))
    )


def _finishes(max_repeats: int) -> Column:
    sent = [F.col("_sent") + F.col("source_size") * n for n in range(max_repeats)]
    half_sent = [s - F.col("size") / 2 <= F.col("target") for s in sent]
    time = [F.when(F.col("target") > 0, s / F.col("target")).otherwise(F.lit(0.0)) for s in sent]
    return F.array_compact(F.array(*[F.when(h, t) for h, t in zip(half_sent, time, strict=True)]))


def _with(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
    """Join on source, null equal to null, and the columns ``more``."""
    right = right.withColumnsRenamed({c: f"_r_{c}" for c in ("source", *more)})
    on = left["source"].eqNullSafe(right["_r_source"])
    for c in more:
        on = on & (left[c] == right[f"_r_{c}"])
    return left.join(right, on, "left").drop("_r_source", *[f"_r_{c}" for c in more])


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` with their columns, once per copy taken, sorted over all
    partitions by virtual finish time, so that any part read from the start has the target
    weights. See ``schedule`` for the options and odd rows."""
    queue = schedule(docs, **options).select("doc", F.explode("finishes").alias("_finish"))
    return queue.orderBy("_finish").select("doc.*")
