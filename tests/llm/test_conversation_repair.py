"""Conversation repair against a version that tries the edits message by message. All messages are
made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from tests.llm import brute
from tillroll.llm import conversation_repair
from tillroll.llm.conversation_repair import cheapest_edits, repair, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def _rows(rng: random.Random, conv_id: int | None, n: int) -> list[tuple]:
    texts = ["Hello there.", "Cut off", "So it is!", " ", "", None, "Which one? ", "a b"]
    roles = ["user", "assistant"] * 6 + ["system", "tool", None]
    own = [f"Message {i}." for i in range(n)]
    return [
        (conv_id, rng.choice([i, i, i, i + 1, None]), rng.choice(roles), rng.choice([own[i], own[i], *texts]), "x")
        for i in range(n)
    ]


def _check(spark, rows: list[tuple]) -> None:
    by_conv: dict = {}
    for conv_id, *row, _ in rows:
        by_conv.setdefault(conv_id, []).append(tuple(row))
    want = {conv_id: brute.repaired(of) for conv_id, of in by_conv.items()}
    reports, messages = repair(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert found == {conv_id: w[:-1] for conv_id, w in want.items()}
    digests = {r.conv_id: r.sha256 for r in transcript_digests(messages).collect()}
    assert digests == {c: sha256(w[-1].encode()).hexdigest() for c, w in want.items() if w[-1]}


def test_edits_match_trying_all_of_them(spark):
    rng = random.Random(7)
    rows = [row for conv_id in range(300) for row in _rows(rng, conv_id, rng.randint(1, 10))]
    _check(spark, rows + _rows(rng, None, 5) + rows[:9])


def test_long_conversations_are_cut_into_pieces_without_a_trace(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", 5)
    rng = random.Random(3)
    _check(spark, [row for conv_id in range(6) for row in _rows(rng, conv_id, 40 * conv_id + 1)])


def test_blocks_give_what_one_search_gives():
    rng = random.Random(5)
    for _ in range(300):
        letters = "".join(rng.choices("uauauasoUAxx", k=rng.randint(13, 24)))
        assert cheapest_edits(letters) == conversation_repair.search(letters, 0, None)


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "Only this.", None)], [(1, None, None, None, None)]])
def test_few_rows(spark, rows):
    _check(spark, rows)
