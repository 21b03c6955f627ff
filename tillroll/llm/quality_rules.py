"""Reject documents whose traits stand out among documents of their language and source.

Fixed limits catch texts that are too short or mostly repetition. All other limits adapt: for each
trait a mergeable quantile sketch per language and source gives the quartiles, and a document far
above the upper one is rejected. Sources with few documents are judged by their language's
sketch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import whole, words
from tillroll.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A limit lies this many quartile distances above the upper quartile. The distance counts as at
# least the given one, so that a trait which most documents lack does not reject its every trace.
REACH = 6
LEAST_DISTANCE = {"symbols": 0.02, "repeated_lines": 0.08, "capitals": 0.03, "repeated_words": 0.05}
MIN_DOCS = 200
ACCURACY = 2000

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(rows: DataFrame, text: str = "_text") -> DataFrame:
    """``rows`` with the counts of each whole text (see ``judge_quality``) and ``n_capitals``.

    Words in repeated three-word windows are found by sorting: each window becomes one number, its
    hash with the low bits replaced by its place, so equal windows are neighbours. In very long texts
    few bits of the hash are left, so neighbours are confirmed by their words. The words that the
    repeated windows cover are then summed from place to place."""
    lines = F.filter(F.split(whole(text), "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    place_bits = F.length(F.bin(F.size("_words")))
    low = F.expr("shiftleft(1L, _bits) - 1")
    window = F.transform(
        F.when(F.size("_words") > 2, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(
            F.array().cast("array<int>")
        ),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(3)])
        .bitwiseAND(F.bitwise_not(F.col("_low")))
        .bitwiseOR(i.cast("long")),
    )

    def window_words(x: Column) -> Column:
        return F.slice("_words", (x.bitwiseAND(F.col("_low")) + 1).cast("int"), F.lit(3))

    def same(x: Column, y: Column) -> Column:
        differing = x.bitwiseXOR(y)
        return F.coalesce(differing.between(0, F.col("_low")), F.lit(False)) & (window_words(x) == window_words(y))

    repeated = F.filter(
        "_windows",
        lambda x, i: F.coalesce(same(x, F.get("_windows", i - 1)), F.lit(False))
        | F.coalesce(same(x, F.get("_windows", i + 1)), F.lit(False)),
    )
    places = F.sort_array(F.transform("_repeated", lambda x: x.bitwiseAND(F.col("_low"))))
    covered = F.aggregate(
        F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return (
        rows.withColumns({"_words": words(text), "_lines": lines})
        .withColumn("_bits", place_bits)
        .withColumn("_low", low)
        .withColumn("_windows", F.sort_array(window))
        .withColumn("_repeated", repeated)
        .withColumn("_places", places)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(whole(text), F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": covered,
                "n_lines": F.size("_lines").cast("long"),
                "n_capitals": F.regexp_count(whole(text), F.lit("\\p{Lu}")).cast("long"),
            }
        )
        .drop("_words", "_lines", "_bits", "_low", "_windows", "_repeated", "_places")
    )


def _traits() -> dict[str, Column]:
    words_at_least_one = F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / words_at_least_one,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words_at_least_one,
    }


def trait_limits(counted: DataFrame) -> DataFrame:
    """The limit of each trait per (lang, source), from the documents of ``counted`` that are long
    enough. Sketches are built per partition and merged, for all sources, languages and documents
    at once."""
    quartiles = [
        F.percentile_approx(trait, [0.25, 0.75], ACCURACY).alias(name) for name, trait in _traits().items()
    ]
    level = F.grouping_id().alias("_level")
    sketches = (
        counted.where(F.col("n_words") >= MIN_WORDS)
        .rollup("lang", "source")
        .agg(level, F.count(F.lit(1)).alias("_n"), *quartiles)
    )
    limits = [
        (F.col(t)[1] + REACH * F.greatest(F.col(t)[1] - F.col(t)[0], F.lit(least))).alias(t)
        for t, least in LEAST_DISTANCE.items()
    ]
    return sketches.select("lang", "source", "_level", "_n", F.struct(*limits).alias("_limits"))


def judge_quality(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", carry: list[str] | None = None
) -> DataFrame:
    """Per row of ``docs``: ``doc`` (a struct of the columns ``carry``, by default all), the counts,
    ``base_failed`` and ``kept``.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_dup_lines``, the lines with a word that equal an earlier one;
    ``n_repeat_words``, the words in three-word windows that the text holds at least twice.
    ``base_failed``: fewer than 50 words, or more than half of them in repeated windows.
    ``kept``: not failed, and no trait above its adaptive limit. Null and empty texts have no words
    and fail. Documents without a language or source form groups of their own. Every row is judged
    by itself, repeated ones too. An empty table gives no rows."""
    columns = docs.columns if carry is None else carry
    rows = docs.select(
        F.struct(*[docs[c] for c in columns]).alias("doc"),
        F.col(lang).alias("lang"),
        F.col(source).alias("source"),
        F.col(text).alias("_text"),
    )
    counted = materialize(text_counts(rows).drop("_text"))
    limits = materialize(trait_limits(counted))
    by_source = limits.where((F.col("_level") == 0) & (F.col("_n") >= MIN_DOCS))
    by_source = by_source.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("_limits").alias("_own")
    )
    by_lang = limits.where(F.col("_level") == 1)
    by_lang = by_lang.select(F.col("lang").alias("_of_lang"), F.col("_limits").alias("_general"))
    judged = counted.join(
        by_source,
        F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
        "left",
    ).join(by_lang, F.col("lang").eqNullSafe(F.col("_of_lang")), "left")
    limit = F.coalesce("_own", "_general")
    too_far = F.lit(False)
    for name, trait in _traits().items():
        too_far = too_far | F.coalesce(trait > limit[name], F.lit(False))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return judged.select(
        "doc", *_COUNTS, failed.alias("base_failed"), (~failed & ~too_far).alias("kept")
    )
