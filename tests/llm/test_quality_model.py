"""Quality learnt from good and unlabelled texts, held against labels that it never saw."""

from __future__ import annotations

import random

import numpy as np
import pytest

from careatlas.llm import quality_model


def made_up(rng: random.Random, good: bool) -> str:
    """Plain sentences, or words with symbols behind them."""
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(rng.randint(15, 60))]
    return " ".join(words) + "." if good else " ".join(w + rng.choice(["%%", "$$", "!!"]) for w in words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    kinds = [rng.random() < 0.7 for _ in range(1500)]
    return [(i, made_up(rng, good), good) for i, good in enumerate(kinds)]


def test_learns_without_bad_examples(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, score boolean")
    good = spark.createDataFrame([(i,) for i, _, good in texts[:1000] if good and i % 3 == 0] * 2 + [(None,), (99999,)], "doc_id long")
    model = quality_model.train(docs.filter("doc_id < 1000").drop("score"), good)
    assert model.prior == pytest.approx(0.7, abs=0.06)
    scores = {r.doc_id: r.score for r in quality_model.quality_scores(docs, model).collect()}
    right = [(scores[i] >= 0.5) == good for i, _, good in texts[1000:]]
    assert sum(right) / len(right) > 0.97


def test_odd_documents_have_scores(spark, texts):
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "a" * 9_000_000), (2, "%% " * 50)], "doc_id long, text string")
    rows = np.array([quality_model.features(text) for _, text, _ in texts])
    good = np.array([good for *_, good in texts])
    model = quality_model.QualityModel(quality_model.fit(rows[good], rows, 0.7), 0.7)
    scores = [r.score for r in quality_model.quality_scores(odd, model).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = quality_model.train(docs, spark.createDataFrame([], "doc_id long"))
    assert [r.score for r in quality_model.quality_scores(docs, model).collect()] == [0.5]
    assert quality_model.quality_scores(docs.limit(0), model).count() == 0


def test_risk_equals_that_of_known_labels():
    """With all labels known, the unbiased risk is the ordinary logistic risk."""
    good, bad = np.array([2.0, 0.5, -1.0]), np.array([-3.0])
    called_bad, called_good = quality_model.risk(good, np.append(good, bad), 0.75)
    assert called_bad == pytest.approx(0.75 * np.log1p(np.exp(-good)).mean())
    assert called_good == pytest.approx(0.25 * np.log1p(np.exp(bad)).mean())


def test_features_do_not_depend_on_pieces(monkeypatch):
    text = "Some WORDS, 12 words words\n" * 20
    whole = quality_model.features(text)
    monkeypatch.setattr(quality_model, "_PIECE", 7)
    assert np.allclose(quality_model.features(text), whole)
    assert not quality_model.features("").any()
