"""Each text operator on small rows made up for the tests, odd ones included, against plain
versions of the same work."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from tests.llm import brute
from tillroll.llm import (
    byte_bpe,
    compression_classifier,
    exact_dedup,
    near_dedup,
    ppm_score,
    quality_rules,
    repeated_runs,
    repeated_sentences,
    source_mixing,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, size long, keep_id string"


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(n)) + "."


def _rows() -> list[tuple]:
    rng = random.Random(4)
    texts = ["\n".join(_sentence(rng, 12) for _ in range(rng.randint(1, 12))) for _ in range(40)]
    texts += [texts[0]] * 6 + [texts[1].upper().replace("É", "é")] + [t + " more words" for t in texts[2:8]]
    texts += [None, None, "", " \t\n", "one", "One", "a b c d", "x" * 3000, "$$$ a " * 80, "the same " * 60]
    rows = [(i, t, "en", f"s{i % 3}", 1, "x") for i, t in enumerate(texts)]
    # A repeated row, and rows without an id, language or source.
    return [*rows, rows[3], (None, texts[5], None, None, None, None), (None, "alone here", None, None, 1, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_grouping_by_text(docs):
    groups = {}
    for i, text, *_ in _rows():
        groups.setdefault(text or "", []).append(i)
    found = exact_dedup.mark_copies(docs).collect()
    assert len(found) == len(_rows())
    kept = {}
    for row in found:
        group = groups[row.doc.text or ""]
        assert row.group_size == len(group)
        assert row.keep_id == max((i for i in group if i is not None), default=None)
        assert row.text_sha256 == hashlib.sha256((row.doc.text or "").encode()).hexdigest()
        kept[row.text_sha256] = kept.get(row.text_sha256, 0) + row.kept
    assert set(kept.values()) == {1}
    assert exact_dedup.mark_copies(docs, only_kept=True).count() == len(groups)


def test_near_copies_match_all_pairs(docs):
    want = brute.near_copy_groups({i: t for i, t, *_ in _rows() if i is not None})
    for row in near_dedup.group_near_copies(docs).collect():
        if row.doc_id is not None:
            assert row.component_id == want[row.doc_id]
            assert row.kept == (row.doc_id == row.component_id)


def test_quality_counts_match_plain_counts(docs):
    for row in quality_rules.judge_quality(docs).collect():
        counts = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words
        assert counts == brute.quality_counts(row.doc.text)
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_mixing_reaches_targets_and_repeats_documents_at_most_three_times(docs):
    sizes = {}
    for _, text, _, source, *_ in _rows():
        sizes[source] = sizes.get(source, 0) + len(brute.words(text))
    want, taken = brute.mixing_targets(sizes), dict.fromkeys(sizes, 0)
    for row in source_mixing.schedule(docs).collect():
        assert row.target == pytest.approx(want[row.source])
        assert len(row.finishes) <= 3
        taken[row.source] += row.size * len(row.finishes)
    assert all(abs(taken[s] - want[s]) <= 120 for s in want)
    assert source_mixing.mix(docs).columns == docs.columns


def test_token_ids_match_the_public_encoder_and_decode_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path)
    for row in byte_bpe.decode_ids(encoded, path).collect():
        assert row.token_ids == public.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_repeated_windows_of_a_very_long_text_are_counted_exactly(spark, tmp_path):
    # A million different words, among which two windows agree in all bits of the hash that are left; and
    # the same text with its first four words once more at its end.
    words = list(map(str, range(27_000_000, 28_000_000)))
    (tmp_path / "texts").write_text(" ".join(words) + "\n" + " ".join(words + words[:4]) + "\n")
    texts = spark.read.text(str(tmp_path / "texts")).withColumnRenamed("value", "_text")
    found = quality_rules.text_counts(texts).select("n_words", "n_repeat_words").collect()
    assert sorted(map(tuple, found)) == [(1_000_000, 0), (1_000_004, 8)]


def test_later_copies_of_sentences_and_lines_go(spark):
    shared = "A passage that both texts hold, word for word. It goes on for a while.\nAnd it ends here, at last."
    rows = [(1, f"First own line\n{shared}\nMore"), (2, f"Second own line\n{shared}\nOther"), (3, None), (4, "Own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for drop in (repeated_runs.drop_repeated_lines, repeated_sentences.drop_repeated_sentences):
        texts = {row.doc.doc_id: row.text for row in drop(docs).collect()}
        assert texts == {1: rows[0][1], 2: "Second own line\nOther", 3: "", 4: "Own"}


def test_text_model_prefers_text_like_its_own(docs, spark):
    model = ppm_score.train(docs)
    pair = [(1, _sentence(random.Random(9), 40)), (2, "zqj " * 40), (3, None)]
    scored = ppm_score.score(spark.createDataFrame(pair, "doc_id long, text string"), model).collect()
    score = {row.doc.doc_id: row.score / row.n_tokens for row in scored}
    assert score[1] > score[2] and score[3] <= 0
    assert {row.doc.doc_id: row.n_tokens for row in scored} == {1: 41, 2: 41, 3: 1}


def test_repeated_runs_of_any_number_of_units_go(spark):
    rng = random.Random(8)
    some = ["soup", "bread and butter", "tea", "a slice of cake", "x", "one long line that stands alone in many a text"]
    lists = [[rng.choice(some) for _ in range(rng.randint(1, 14))] for _ in range(40)]
    menu = [f"dish {i}" for i in range(12)]
    lists += [["first", *menu, "end"], ["second", *menu, "other"]]
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(lists)], "doc_id long, text string")
    want = brute.without_repeated_runs(lists, 1)
    for row in repeated_runs.drop_repeated_lines(docs).collect():
        i = row.doc.doc_id
        assert (row.text, row.n_removed) == ("\n".join(want[i]), len(lists[i]) - len(want[i]))
    parts = [[f"{x}, " for x in units] + ["end."] for units in lists]
    docs = spark.createDataFrame([(i, "".join(x)) for i, x in enumerate(parts)], "doc_id long, text string")
    # The end of a text counts as a sentence.
    want = brute.without_repeated_runs([[x.strip() + " " for x in [*units, ""]] for units in parts], 3)
    for row in repeated_sentences.drop_repeated_sentences(docs).collect():
        assert row.text.split() == "".join(want[row.doc.doc_id]).split()


@pytest.mark.parametrize("run_share", [ppm_score.RUN_SHARE, 1.0])
def test_text_model_uses_contexts_seen_once_in_a_large_corpus(spark, monkeypatch, run_share):
    monkeypatch.setattr(ppm_score, "RUN_SHARE", run_share)
    rng = random.Random(6)
    texts = [_sentence(rng, 100) for _ in range(900)]
    want = brute.ppm_scorer(texts)
    asked = [texts[5], _sentence(rng, 80), "zqj abc " * 9, ""]
    model = ppm_score.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    for row in ppm_score.score(docs, model).collect():
        assert row.score == pytest.approx(want(asked[row.doc.doc_id]), rel=1e-5)


def test_classifier_tells_held_out_text_apart(spark):
    rng = random.Random(2)
    texts = [(i, _sentence(rng, 60) if i % 2 else "BUY!! NOW!! " * rng.randint(20, 40)) for i in range(120)]
    docs = spark.createDataFrame([*texts, (500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    model = compression_classifier.train_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in compression_classifier.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(80, 120))
    assert 0 <= scores[500] <= 1


def test_url_rules(spark):
    urls = {
        "https://A.Example.net/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://b.net/en": ("b.net", "/en", "net/", "block"),
        "http://net.org/de": ("net.org", "/de", None, "allow"),
        "http://b.net": ("b.net", "", None, "allow"),
        "http://casino-x.org/de/": ("casino-x.org", "/de/", None, "block"),
        "nonsense": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in [*urls, None]], "url string, host string")
    found = url_filter.judge_urls(pages).collect()
    assert len(found) == len(urls) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.page.url] for r in found)


def test_empty_tables_give_no_rows(empty):
    assert exact_dedup.mark_copies(empty).count() == 0
    assert near_dedup.group_near_copies(empty).count() == 0
    assert quality_rules.judge_quality(empty).count() == 0
    assert source_mixing.mix(empty).count() == 0
    assert repeated_runs.drop_repeated_lines(empty).count() == 0
    assert repeated_sentences.drop_repeated_sentences(empty).count() == 0
    assert ppm_score.score(empty, ppm_score.train(empty)).count() == 0


def test_no_link_is_lost_between_the_only_copies(spark):
    # The first document is not quite similar enough to the other two, which are.
    texts = [[f"w{i}" for i in range(200)] for _ in range(3)]
    for text, places in zip(texts, ([], range(3, 50, 5), range(3, 60, 5)), strict=True):
        for i in places:
            text[i] = f"new{i}"
    docs = {i + 1: " ".join(text) for i, text in enumerate(texts)}
    found = near_dedup.group_near_copies(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == brute.near_copy_groups(docs)
