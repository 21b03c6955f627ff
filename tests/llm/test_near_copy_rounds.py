"""A large group of near copies is joined up by few comparisons, not by comparing all of its pairs."""

from __future__ import annotations

import random

from tillroll.llm import near_dedup


def test_few_pairs_of_a_large_group_are_left_for_the_end(spark, monkeypatch):
    # Variants of one text, made up for the test: only those with few changes are similar enough to link to all.
    rng = random.Random(3)
    text = [f"w{i}" for i in range(300)]
    rows = []
    for doc in range(300):
        words = list(text)
        for at in rng.sample(range(300), rng.randint(2, 6)):
            words[at] = f"x{doc}y{at}"
        rows.append((doc, " ".join(words)))
    left = []
    all_pairs = near_dedup._all_pairs

    def counted(*args):
        pairs = all_pairs(*args)
        left.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_dedup, "_all_pairs", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.group_near_copies(docs).collect()}

    sets = [set(near_dedup.shingle_hashes(words).tolist()) for _, words in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert found == dict(enumerate(root))
    assert sum(left) < 5 * len(rows), left
