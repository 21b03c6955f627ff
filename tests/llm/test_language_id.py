"""The language network on words made up for the tests from each language's letters."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm import language_id
from tillroll.llm.language_id import ByteNetwork, predict_languages, train

SYLLABLES = {"aa": ["ba", "dé", "lu"], "bb": ["sch", "ung", "ö"], "cc": ["ña", "ción", "os"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def _text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang, 60), lang, None) for i in range(60) for lang in SYLLABLES]
    return train(spark.createDataFrame([*rows, (1, None, "aa", None), (2, "x", None, None)], SCHEMA))


def test_new_texts_get_their_language(spark, network):
    rng = random.Random(2)
    rows = [(i, _text(rng, lang, rng.choice([6, 40, 900])), lang, "own") for i in range(30) for lang in SYLLABLES]
    odd = [(1000 + i, text, None, None) for i, text in enumerate([None, "", "12 :-) \n", "²"])]
    found = predict_languages(spark.createDataFrame(rows + odd, SCHEMA), network).collect()
    assert len(found) == len(rows) + len(odd)
    known = [r for r in found if r.doc.doc_id < 1000]
    assert sum(r.lang_pred == r.doc.lang for r in known) >= 0.97 * len(known)
    assert all(0 < r.score <= 1 for r in known)
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in found if r.doc.doc_id >= 1000)


def test_every_part_of_a_long_text_counts(network):
    rng = random.Random(3)
    text = _text(rng, "aa", 100) + " " + _text(rng, "bb", 9000)
    assert language_id.judge(text, network)[0] == "bb"


def test_empty_tables(spark, network):
    none = spark.createDataFrame([], SCHEMA)
    assert predict_languages(none, network).count() == 0
    texts = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert [r.lang_pred for r in predict_languages(texts, train(none)).collect()] == ["und"]


def test_gradients_match_small_changes():
    random_ = np.random.default_rng(4)
    small = ByteNetwork.new(["a", "b"], random_)
    small.filters = [f.astype(float) for f in small.filters]
    x, y = random_.integers(97, 101, (6, language_id.WINDOW)).astype(np.uint8), np.array([0, 1, 1, 0, 1, 0])

    def loss() -> float:
        return float(-np.log(small.predict(x)[np.arange(6), y]).mean())

    for parameter, gradient in zip(small.parameters(), small.gradients(x, y), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = parameter[at]
        parameter[at] = before + 1e-3
        above = loss()
        parameter[at] = before - 1e-3
        assert (above - loss()) / 2e-3 == pytest.approx(gradient[at], rel=0.03, abs=1e-4)
        parameter[at] = before
