"""The stages of the corpus pipeline, one after the other, against plain versions. All texts are made
up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm import brute
from tillroll.session import work_tables


def _rows() -> list[tuple]:
    rng = random.Random(12)
    some = ["tea", "Milk", "été", "ship", "sand", "wave", "42", "grün", "door", "lamp", "rain", "leaf"]
    texts = [" ".join(rng.choices(some, k=rng.randint(90, 140))) + "." for _ in range(60)]
    near = [text + " One more." for text in texts[:6]]
    odd = [None, "", " \n", "too short", "again and " * 60, "$ # " * 90]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate([*texts, *near, *texts[3:9], *odd])]
    return [*rows, rows[10], (None, texts[11], None, None, None)]


def test_each_stage_does_its_work_on_what_the_one_before_kept(spark, tmp_path):
    table = str(tmp_path / "documents.parquet")
    spark.createDataFrame(_rows(), "doc_id long, text string, lang string, source string, n_chars long").write.parquet(table)
    docs, results = spark.read.parquet(table), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = work_tables()
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(i)))
        # The tables of the stage before are gone.
        assert i == 0 or not set(left) & set(work_tables())
        left = [t for t in work_tables() if t not in before]
        docs = spark.read.parquet(str(tmp_path / str(i)))
        results.append([tuple(row) for row in docs.collect()])
    good, single, distinct, mixed, tokens = results

    counts = [brute.quality_counts(row[1]) for row in _rows()]
    sound = [row for row, (n, *_, repeated) in zip(_rows(), counts, strict=True) if n >= 50 and 2 * repeated <= n]
    assert Counter(good) == Counter(sound)

    best: dict = {}
    for row in good:
        best[row[1]] = max(row, best.get(row[1], row), key=lambda r: (r[0] is not None, r[0]))
    assert Counter(single) == Counter(best.values())

    groups = brute.near_copy_groups({row[0]: row[1] for row in single})
    assert Counter(distinct) == Counter(row for row in single if groups[row[0]] == row[0])

    sizes, taken = Counter(), Counter()
    for rows, total in ((distinct, sizes), (mixed, taken)):
        for row in rows:
            total[row[3]] += len(brute.words(row[1]))
    for source, target in brute.mixing_targets(sizes).items():
        assert abs(taken[source] - target) <= 140
    assert set(mixed) <= set(distinct) and max(Counter(mixed).values()) <= 3

    assert Counter(row[:5] for row in tokens) == Counter(mixed)
    assert docs.where("decodes and n_tokens > 0 and n_tokens = size(token_ids)").count() == len(tokens)
