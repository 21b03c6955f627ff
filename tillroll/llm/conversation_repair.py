"""Repair damaged conversations with the cheapest edits.

A sound conversation has an optional system message, then pairs of a user and an assistant message.
Its messages are neither blank, nor repeated, nor cut off. Each message can be kept, given another
role or deleted, and empty messages can be inserted; the cheapest edits that give a sound
conversation are chosen, and of equally cheap ones those whose initials come first in ASCII order.

They are found by iterative deepening A*: a depth-first search in the order of the initials that
gives up wherever the cost so far and the least cost of the messages to come exceed a bound. It
remembers what failed, the bound rises until a path is found, and the first one is the answer.

The search sees one letter for each message. Long conversations are cut into pieces, which are
searched for every role that may precede and end them, and then linked; so no task holds more of a
conversation's messages than a piece, and of the whole only a few numbers for each piece."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from math import inf
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import materialize

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
# Messages searched at once, and messages of a conversation in one row of the plan (a power of two).
BLOCK = 12
PIECE_BITS = 10

# What the messages so far end with, and what each role's initial leads to from there.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
_WHOLE = (START, ASSISTANT)
_MADE = "uuau"  # the role that an inserted message or one with a new role takes

# A message's letter is the initial of its role, or "o" for any other. It is a capital if the text is
# cut off, and a digit if the message must go.
_MUST_GO = str.maketrans("1234", "xxxx")
_INITIALS = str.maketrans("1234SUAO", "suaosuao")


class Edits(NamedTuple):
    cost: int
    audit: str


@lru_cache(maxsize=1 << 16)
def search(letters: str, entry: int, end: int | None) -> Edits | None:
    """The cheapest edits of a few messages that lead from ``entry`` to ``end``, or with None to a whole
    conversation. Messages are inserted before others, and behind the last one only at the end of
    the conversation. None if there is no way."""
    if end == START != entry or end == SYSTEM != entry and (entry != START or not {"s", "S"} & set(letters)):
        return None
    n = len(letters)
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (0 if letters[i] in "sua" else REROLE if letters[i] == "o" else DELETE)
    bound = least[0]
    while True:
        failed: dict[tuple[int, int], int] = {}
        missing = inf

        def visit(i: int, state: int, left: int) -> str | None:
            nonlocal missing
            if least[i] > left:
                missing = min(missing, least[i] - left)
                return None
            if i == n and (state == end or end is None and state in _WHOLE):
                return ""
            if failed.get((i, state), -1) >= left or i == n and end is not None:
                return None
            for initial, cost, step, then in _edits(letters[i] if i < n else "", state):
                rest = visit(i + step, then, left - cost)
                if rest is not None:
                    return initial + rest
            failed[i, state] = left
            return None

        audit = visit(0, entry, bound)
        if audit is not None:
            return Edits(bound, audit)
        bound += missing


def _edits(letter: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Initial, cost, messages used and new state of each edit, in ASCII order."""
    made = _AFTER[state][_MADE[state]]
    if letter:
        yield "D", DELETE, 1, state
    yield "I", INSERT, 0, made
    if letter and letter != "x":
        more = TRUNCATED if letter.isupper() else 0
        if letter.lower() in _AFTER[state]:
            yield "K", more, 1, _AFTER[state][letter.lower()]
        yield "R", REROLE + more, 1, made


# For each entry and end, cost and place in ASCII order among the ends of that entry; None if there is no way.
Crossing = list[list[tuple[int, int] | None]]


def crossing(letters: str, find: Callable[[str, int, int], Edits | None]) -> Crossing:
    """What it costs to cross some messages from each state to each other."""
    table = []
    for entry in range(4):
        found = [find(letters, entry, end) for end in range(4)]
        order = sorted(edits.audit for edits in found if edits)
        table.append([edits and (edits.cost, order.index(edits.audit)) for edits in found])
    return table


@lru_cache(maxsize=1 << 14)
def _block_crossing(letters: str) -> Crossing:
    return crossing(letters, search)


def link(crossings: list[Crossing], entry: int, end: int | None) -> list[int] | None:
    """The states between consecutive parts on the best way from ``entry`` to ``end``, both included.

    For each state only the best way to it is kept, with its place in ASCII order among the others.
    That is enough: as every part ends with the edit of its last message, no way's initials start
    with all of another's."""
    best = {entry: (0, 0)}
    came_from = []
    for table in crossings:
        ways: dict[int, tuple[int, int, int, int]] = {}
        for state, (cost, place) in best.items():
            for then, step in enumerate(table[state]):
                if step:
                    way = (cost + step[0], place, step[1], state)
                    ways[then] = min(way, ways.get(then, way))
        order = sorted(way[1:3] for way in ways.values())
        best = {state: (way[0], order.index(way[1:3])) for state, way in ways.items()}
        came_from.append({state: way[3] for state, way in ways.items()})
    if end is None:
        # What is left to insert behind the last message.
        closing = {START: 0, SYSTEM: 2 * INSERT, USER: INSERT, ASSISTANT: 0}
        end = min(best, key=lambda state: (best[state][0] + closing[state], best[state][1]))
    if end not in best:
        return None
    states = [end]
    for back in reversed(came_from):
        states.append(back[states[-1]])
    return states[::-1]


def cheapest_edits(letters: str, entry: int = START, end: int | None = None) -> Edits | None:
    """As ``search``, for any number of messages."""
    if len(letters) <= BLOCK:
        return search(letters, entry, end)
    blocks = [letters[i : i + BLOCK] for i in range(0, len(letters), BLOCK)]
    states = link([_block_crossing(block) for block in blocks], entry, end)
    if states is None:
        return None
    ends = [*states[1:-1], end]
    parts = [search(*part) for part in zip(blocks, states, ends, strict=False)]
    return Edits(sum(part.cost for part in parts), "".join(part.audit for part in parts))


def _messages(letters: str, state: int, audit: str) -> tuple[list[int], str]:
    """For each message that the edits leave, its place (-1: inserted) and ``u`` or ``a`` for a new
    role, ``k`` for its own."""
    places, roles, i = [], "", 0
    for edit in audit:
        if edit != "D":
            places.append(-1 if edit == "I" else i)
            roles += "k" if edit == "K" else _MADE[state]
            state = _AFTER[state][letters[i].lower() if edit == "K" else _MADE[state]]
        i += edit != "I"
    return places, roles


_EDITED = (
    T.StructType()
    .add("cost", T.LongType())
    .add("audit", T.StringType())
    .add("illegal", T.LongType())
    .add("places", T.ArrayType(T.IntegerType()))
    .add("roles", T.StringType())
)


@F.pandas_udf(_EDITED)
def _edit_piece(letters: pd.Series, entry: pd.Series, end: pd.Series) -> pd.DataFrame:
    rows = []
    for text, first, last in zip(letters, entry, end, strict=True):
        plain, initials = text.translate(_MUST_GO), text.translate(_INITIALS)
        edits = cheapest_edits(plain, int(first), None if last < 0 else int(last))
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        rows.append((*edits, illegal, *_messages(plain, int(first), edits.audit)))
    return pd.DataFrame(rows, columns=_EDITED.names)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _cross_piece(letters: pd.Series) -> pd.Series:
    def numbers(text: str) -> list[int]:
        table = crossing(text.translate(_MUST_GO), cheapest_edits)
        return [number for row in table for step in row for number in step or (-1, -1)]

    return letters.map(numbers)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _link_pieces(crossings: pd.Series) -> pd.Series:
    def states(numbers) -> list[int]:
        steps = [None if cost < 0 else (int(cost), int(place)) for cost, place in numbers.reshape(-1, 2)]
        tables = [[steps[i + 4 * row : i + 4 * row + 4] for row in range(4)] for i in range(0, len(steps), 16)]
        return link(tables, START, None)

    return crossings.map(states)


class Repaired(NamedTuple):
    """``reports``: one row per conversation. ``messages``: one row per message of the repaired ones."""

    reports: DataFrame
    messages: DataFrame


def repair(
    conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Repaired:
    """Repair every conversation. Messages go by ``turn``, null first, then by role and text.

    ``reports`` has ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` messages (each counts for its first fault),
    ``illegal`` (neighbours whose roles can't follow each other), the ``cost`` of the edits and
    ``audit``, their initials. ``messages`` has ``conv_id``, ``position`` (rising), ``turn`` (null if
    inserted), ``role`` and ``text``; a conversation with nothing left has no rows there.

    A null role or text counts as one space, so such a message is blank or needs a new role. Messages
    without a conversation's id form one together. Of repeated rows the first stays. Other columns are
    left out. An empty table gives empty ones."""
    own_text, own_role = F.coalesce(text, F.lit(" ")), F.coalesce(role, F.lit(" "))
    named = conversations.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), own_role.alias("role"), own_text.alias("text")
    )
    # Messages with equal names are copies within a conversation, whatever their turns.
    name = F.xxhash64("conv_id", "role", "text"), F.xxhash64(F.lit(1), "text", "role", "conv_id")
    rows = _in_order(
        named.select("conv_id", "turn", "role", F.substring("text", 1, 16).alias("head"), *_named(name), _letter().alias("letter"))
    )
    first = rows.groupBy("name_a", "name_b").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(first.drop("n"), ["name_a", "name_b"], "left").withColumn(
        "fault",
        F.when(F.col("letter").rlike("[1-4]"), "blank")
        .when(F.col("id") > F.col("first"), "duplicate")
        .when(F.col("letter").rlike("[A-Z]"), "truncated"),
    )
    letter = F.when(F.col("fault") == "duplicate", F.translate(F.lower("letter"), "suao", "1234")).otherwise(F.col("letter"))
    rows = materialize(rows.withColumn("letter", letter))

    pieces = rows.groupBy("conv_id", F.shiftright("id", PIECE_BITS).alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("id", "letter", "turn", "role", "name_a", "name_b"))).alias("rows")
    )
    pieces = pieces.withColumn("letters", F.array_join("rows.letter", ""))
    edited = materialize(_edited(materialize(pieces)))
    return Repaired(_reports(rows, edited), _texts_back(edited, named.select(*_named(name), "text")))


def _named(name: tuple[Column, Column]) -> list[Column]:
    return [name[0].alias("name_a"), name[1].alias("name_b")]


def _letter() -> Column:
    """A message's letter, as far as it shows by itself."""
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    visible = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    return (
        F.when(visible == "", F.translate(initial, "suao", "1234"))
        .when(F.substring(visible, -1, 1).isin(".", "!", "?"), initial)
        .otherwise(F.upper(initial))
    )


def _in_order(rows: DataFrame) -> DataFrame:
    """``rows`` with an ``id`` that rises in the order of conversations and their messages. The sort goes
    over all partitions, so a long conversation lies in several, and so do copies of one message."""
    order = [
        F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("head"), F.col("name_a"), F.col("copy")
    ]
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy", "head")
    return materialize(ordered.withColumn("id", F.monotonically_increasing_id()))


def _edited(pieces: DataFrame) -> DataFrame:
    """``pieces`` with their edits. Most conversations are one piece. For the others, the crossings of
    their pieces are linked first, a few numbers for every 1,024 messages."""
    of_conversation = pieces.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    split = pieces.select(F.col("conv_id").alias("_conv"), "piece", "letters").join(
        of_conversation, F.col("_conv").eqNullSafe(F.col("conv_id")), "left_semi"
    )
    crossed = split.select("_conv", "piece", _cross_piece("letters").alias("crossing"))
    linked = crossed.groupBy("_conv").agg(F.sort_array(F.collect_list(F.struct("piece", "crossing"))).alias("parts"))
    linked = linked.withColumn("states", _link_pieces(F.flatten("parts.crossing")))
    borders = linked.select("_conv", "states", F.posexplode("parts.piece").alias("i", "_piece")).select(
        "_conv",
        "_piece",
        F.get("states", F.col("i")).alias("entry"),
        F.when(F.col("i") + 2 < F.size("states"), F.get("states", F.col("i") + 1)).alias("end"),
    )
    on = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("piece") == F.col("_piece"))
    edits = _edit_piece("letters", F.coalesce("entry", F.lit(START)), F.coalesce("end", F.lit(-1)))
    return pieces.join(borders, on, "left").select("conv_id", "piece", "rows", "letters", edits.alias("edits"))


def _reports(rows: DataFrame, edited: DataFrame) -> DataFrame:
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    part = F.struct("piece", "edits.audit", F.substring("letters", 1, 1).alias("first"), F.substring("letters", -1, 1).alias("last"))
    found = edited.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.sum("edits.cost").alias("cost"), F.sum("edits.illegal").alias("within"), F.sort_array(F.collect_list(part)).alias("parts")
    )
    # Neighbours in different pieces.
    met = F.zip_with(F.expr("slice(parts.last, 1, size(parts) - 1)"), F.expr("slice(parts.first, 2, size(parts))"), lambda a, b: F.concat(a, b))
    between = F.size(F.filter(met, lambda pair: ~F.translate(F.lower(pair), "1234", "suao").isin("su", "ua", "au")))
    return counts.join(found, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        *counts.columns, (F.col("within") + between).alias("illegal"), "cost", F.array_join("parts.audit", "").alias("audit")
    )


def _texts_back(edited: DataFrame, texts: DataFrame) -> DataFrame:
    """The messages that the edits leave, with their texts. These are fetched by name, so that sorting
    and searching never move them."""
    left = edited.select("conv_id", "piece", "rows", "edits.roles", F.posexplode("edits.places").alias("i", "place"))
    own = F.when(F.col("place") >= 0, F.get("rows", F.col("place")))
    new_role = F.substring("roles", F.col("i") + 1, F.lit(1))
    left = left.select(
        "conv_id",
        F.col("piece").alias("_piece"),
        (F.shiftleft("piece", PIECE_BITS + 2) + F.col("i")).alias("position"),
        own["turn"].alias("turn"),
        F.when(new_role == "u", "user").when(new_role == "a", "assistant").otherwise(own["role"]).alias("role"),
        own["name_a"].alias("name_a"),
        own["name_b"].alias("name_b"),
    )
    each = texts.groupBy("name_a", "name_b").agg(F.first("text").alias("text"))
    return left.join(each, ["name_a", "name_b"], "left").select(
        "conv_id", "position", "turn", "role", F.coalesce("text", F.lit("")).alias("text")
    )


def transcript_digests(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256``, the digest of each conversation's lines ``role:text``, in the order of
    ``position``. One message is in memory at a time, so a conversation may have any length."""
    lines = messages.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    placed = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    schema = f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, sha256 string"
    return placed.select("conv_id", "line").mapInArrow(_digest, schema)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, running = None, None
    for batch in batches:
        done = []
        for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if running is not None and conv_id == current:
                running.update(b"\n")
            else:
                if running is not None:
                    done.append((current, running.hexdigest()))
                current, running = conv_id, sha256()
            running.update(line.as_py().encode())
        yield _digest_rows(done, batch.schema.field(0).type)
        kind = batch.schema.field(0).type
    if running is not None:
        yield _digest_rows([(current, running.hexdigest())], kind)


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True) if rows else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], ["conv_id", "sha256"])
