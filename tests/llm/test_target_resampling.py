"""Importance resampling against adding up the gains one by one."""

from __future__ import annotations

import random

from tests.llm import brute
from tillroll.llm import target_resampling
from tillroll.llm.target_resampling import rank_documents, resample

SCHEMA = "doc_id long, text string, weight string"


def _texts(rng: random.Random, n: int) -> list[str | None]:
    some = ["the", "Sea", "ship", "É", "été", "x9", "42", "straße", "SHIP", "wave", "sand", "日本"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(some, k=rng.randint(1, 90))) for _ in range(n)]
    return [*texts, None, "", " .\t", texts[0], texts[0]]


def test_weights_and_ranks_match_plain_sums(spark):
    rng = random.Random(1)
    docs, target = list(enumerate(_texts(rng, 200))), _texts(rng, 8)
    want = brute.resampled(docs, target)
    table = spark.createDataFrame([(*d, "own") for d in docs], SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r.doc.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in rank_documents(table, wanted).collect()}
    assert found == want
    drawn = resample(table, wanted)
    assert drawn.columns == table.columns
    assert {r.doc_id for r in drawn.collect()} == {d for d, f in want.items() if f[3]}


def test_long_texts_are_counted_block_by_block(monkeypatch):
    text = " ".join(_texts(random.Random(2), 40)[:40])
    monkeypatch.setattr(target_resampling, "BLOCK_BYTES", 7)
    parts = list(target_resampling.run_buckets(text))
    assert len(parts) > 100
    counts = brute.run_counts(text)
    assert sorted(b for _, buckets in parts for b in buckets) == sorted(counts.elements())


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert rank_documents(none, none).count() == 0
    rows = spark.createDataFrame([(None, "a " * 30, "w")] * 40, SCHEMA)
    assert sorted(r.rank for r in rank_documents(rows, none).collect() if r.rank) == [1, 2]
