"""The quality classifier: gradients, whole texts, and accuracy on documents that it hasn't seen."""

from __future__ import annotations

import random

import numpy as np
import pytest

from supplystar.llm.quality import FEATURES, fit_quality_model, gradients, new_model, passage_features, score_quality, score_text


def log_loss(model, texts, labels):
    scores = np.array([score_text(model, t) for t in texts])
    return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))


def test_gradients_agree_with_small_steps():
    texts = [b"one two " * 120, b"", b"SHOUT!! " * 230, b"a 1 | b"]
    labels = np.array([1, 0, 0, 1])
    model = {k: v.astype(float) for k, v in new_model().items()}
    model["score"] += np.linspace(-1, 1, len(model["score"]))
    bags = [np.concatenate(list(passage_features(t))) for t in texts]
    slopes = gradients(model, np.concatenate(bags), np.array([len(b) for b in bags]), labels)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for step in (1e-5, -1e-5):
            changed = {**model, name: model[name].copy()}
            changed[name][at] += step
            losses.append(log_loss(changed, texts, labels))
        assert slope[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3), name


def test_passages_cover_whole_texts():
    long = b"word and more " * 150_000
    blocks = list(passage_features(long))
    assert len(blocks) > 1 and 4500 <= sum(map(len, blocks)) <= 4500 + len(blocks)
    assert [f.shape for f in passage_features(b" \n ")] == [f.shape for f in passage_features(b"")] == [(1, FEATURES)]


def made_up(rnd, bad: bool) -> str:
    """Plain words; a bad text also holds one passage of symbols, anywhere."""
    words = ["".join(rnd.choice("aeinrst") for _ in range(rnd.randint(2, 8))) for _ in range(rnd.randint(150, 900))]
    if bad:
        at = rnd.randrange(len(words))
        words[at:at] = [w + "$$$" for w in words[:80]]
    return " ".join(words)


def test_one_bad_passage_gives_an_unseen_document_away(spark):
    rnd = random.Random(4)
    rows = [(i, made_up(rnd, i % 3 == 0), i) for i in range(500)] + [(500, None, 0), (501, "", 0), (501, "", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(5)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(350)] + [(1000, 1), (3, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    found = [(r.id, r.score) for r in score_quality(docs, model).collect()]
    assert len(found) == len(rows) and all(0 <= s <= 1 for _, s in found)
    unseen = [(i % 3 > 0) == (s >= 0.5) for i, s in found if i is not None and 350 <= i < 500]
    assert np.mean(unseen) > 0.95
    empties = {s for i, s in found if i in (500, 501)}
    assert len(empties) == 1
    again = fit_quality_model(docs.repartition(2), labels)
    assert all(np.allclose(model[k], again[k], atol=1e-3) for k in model)


def test_without_labels_every_text_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in score_quality(docs, model).collect()] == [0.5, 0.5]
    assert score_quality(docs.limit(0), model).collect() == []
