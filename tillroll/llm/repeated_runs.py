"""Delete later copies of runs of lines or sentences that a collection repeats.

A run of any number of units goes if all of it stands at an earlier place and it is long enough. To
find all such runs it is enough to name, for each unit, the shortest run from it on that is long
enough, and the shortest one that ends with it: every repeated run is covered by repeated runs of
these two kinds, and both depend only on their own text. One aggregation finds each name's first
place, and the units that any later place covers are deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import lower_ascii, whole

# The least number of sentences in a run.
SENTENCES = 3
# Runs with fewer characters in all, line breaks left out, are no copies of each other.
LEAST_CHARS = 40


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc`` (a struct of the other columns), ``text`` without later copies of repeated line runs,
    ``n_units`` (lines) and ``n_removed``.

    Empty lines make no difference and go with the line after them. The first place is the one with
    the smallest id, then line. See ``_drop`` for odd rows."""

    def lines(column: str) -> Column:
        return F.regexp_extract_all(whole(column), F.lit(r"\n*+[^\n]+|\n+"), F.lit(0))

    def n_lines(column: str) -> Column:
        return F.size(F.split(column, "\n"))

    dropped = _drop(docs, lines, lambda units: F.array_join(units, ""), 1, text, doc_id)
    # Without its first line a text starts with the next one, not with the break before it.
    left = F.when(F.array_contains("_gone", 0), F.regexp_replace("_left", r"^\n+", "")).otherwise(F.col("_left"))
    n_left = F.when(F.col("_left") == "", 0).otherwise(n_lines("_left"))
    return dropped.withColumn("_left", left).select(
        "doc",
        F.col("_left").alias("text"),
        n_lines("_text").cast("long").alias("n_units"),
        F.when(F.col("_gone").isNull(), 0).otherwise(n_lines("_text") - n_left).cast("long").alias("n_removed"),
    )


def _shortest_runs(lines: str, least: int) -> Column:
    """For each line that isn't empty, the shortest run from it on with at least ``least`` such lines
    and ``LEAST_CHARS`` characters. The last lines, which have none, are left out."""

    def runs(run: str) -> Column:
        return F.regexp_extract_all(lines, F.lit(rf"(?<!\n)\n*+(?=({run}))[^\n]+"), F.lit(1))

    by_chars = runs(rf"(?:\n*+[^\n]){{{LEAST_CHARS}}}[^\n]*")
    if least == 1:
        return by_chars
    by_lines = runs(rf"[^\n]+(?:\n++[^\n]+){{{least - 1}}}")

    def longer(a: Column, b: Column) -> Column:
        return F.when(F.length(a) >= F.length(b), a).when(F.length(a) < F.length(b), b)

    return F.filter(F.zip_with(by_chars, by_lines, longer), lambda run: run.isNotNull())


def _places(least: int) -> Column:
    """Name, first unit and last unit of the runs in ``_lines``, which has ``_n`` units."""

    def more(run: Column) -> Column:
        return F.when(F.instr(run, "\n") == 0, 0).otherwise(F.regexp_count(run, F.lit(r"\n+")))

    def ahead(run: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(run).alias("name"), i.alias("at"), (i + more(run)).alias("to"))

    def back(run: Column, i: Column) -> Column:
        # A run that is too short without its last unit is also the shortest from its first one on.
        rest = F.regexp_replace(F.regexp_replace(run, r"^[^\n]+", ""), r"\n+", "")
        last = F.col("_n") - 1 - i
        place = F.struct(F.xxhash64(run, F.lit(1)).alias("name"), (last - more(run)).alias("at"), last.alias("to"))
        return F.when((more(run) >= least) & (F.length(rest) >= LEAST_CHARS), place)

    return F.concat(
        F.transform(_shortest_runs("_lines", least), ahead),
        F.transform(_shortest_runs("_back", least), back),
    )


def _drop(docs: DataFrame, units, plain, least: int, text: str, doc_id: str) -> DataFrame:
    """``doc``, ``_text``, its ``_units``, the places of those ``_gone`` (null if none) and the text
    ``_left``. ``plain`` turns units into lines to compare.

    Null texts count as empty and become empty. Rows that share id and text are one document;
    a null id comes first. Documents without a repeated run keep their text as it is. An empty
    table gives no rows."""
    carried = F.struct(*[docs[c] for c in docs.columns if c != text]).alias("doc")
    key = [F.col(doc_id).cast("long").alias("_id"), F.xxhash64(whole(text)).alias("_print")]
    lines = docs.select(*key, plain(units(text)).alias("_lines"))
    lines = lines.withColumn("_back", F.reverse("_lines")).withColumn("_n", F.regexp_count("_lines", F.lit(r"[^\n]+")))
    # The outer form keeps Spark from testing the list for emptiness first, which would compute
    # the names again for every one of them.
    places = lines.select("_id", "_print", F.explode_outer(_places(least)).alias("_run")).where("_run is not null")
    places = places.select("_id", "_print", F.col("_run.name").alias("_name"), F.col("_run.at").alias("_at"), F.col("_run.to").alias("_to"))

    place = F.struct("_id", "_print", "_at")
    first = places.groupBy("_name").agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n"))
    later = places.join(first.where("_n > 1"), "_name").where(place > F.col("_first"))
    gone = (
        later.select("_id", "_print", F.explode(F.sequence("_at", "_to")).alias("_at"))
        .groupBy("_id", "_print")
        .agg(F.collect_set("_at").alias("_gone"))
        .select(F.col("_id").alias("_of"), F.col("_print").alias("_of_print"), "_gone")
    )
    all_rows = docs.select(carried, *key, whole(text).alias("_text"))
    joined = all_rows.join(
        gone, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_print") == F.col("_of_print")), "left"
    ).withColumn("_units", units("_text"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_units") - 1), "_gone")
    kept = F.array_join(F.transform(left, lambda i: F.get("_units", i)), "")
    return joined.withColumn("_left", F.when(F.col("_gone").isNull(), F.col("_text")).otherwise(kept))
