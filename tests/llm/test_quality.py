"""The quality ranking on made-up texts of two kinds."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.quality import FEATURES, fit_pairs, learn_ranking, score_quality

DRAW = random.Random(4)
DOCS, LABELS = "doc_id bigint, text string, quality string, features int", "doc_id bigint, quality int, text int"


def made_up_text(good):
    words = ["".join(DRAW.choices("abcdefghij", k=DRAW.randrange(2, 9))) for _ in range(DRAW.randrange(20, 200))]
    if good:
        return ". ".join(" ".join(words[i : i + 9]).capitalize() for i in range(0, len(words), 9)) + "."
    return " ".join(DRAW.choice([w, w.upper(), "$$$ >>>", "click click"]) for w in words)


@pytest.fixture(scope="module")
def labelled(spark):
    docs = [(i, made_up_text(i % 3 > 0), "x", 1) for i in range(600)]
    docs += [(600, None, "x", 1), (601, "", "x", 1), (602, "word " * 100_000, "x", 1), (None, "no id", "x", 1), (3, docs[3][1], "x", 1)]
    labels = [(i, int(i % 3 > 0), 0) for i in range(602)] + [(0, 0, 0), (5, None, 0), (6, 7, 0), (None, 1, 0), (9_999, 1, 0)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)


def test_held_out_texts_are_ranked(labelled):
    docs, labels = labelled
    rows = score_quality(docs, learn_ranking(docs, labels, F.col("doc_id") % 2 == 0)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 2]
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held_out) >= 0.95 * len(held_out)


def test_the_fit_is_the_least_of_its_loss():
    draw = np.random.default_rng(0)
    good, bad = draw.normal(0.4, 1, (300, 3)), draw.normal(0, 1, (200, 3))
    ranking = fit_pairs(good, bad, pairs=5_000)
    pairs = np.random.default_rng(7)
    z = [np.clip((x - ranking.mean) / ranking.scale, -6, 6) for x in (good, bad)]
    gap = z[0][pairs.integers(300, size=5_000)] - z[1][pairs.integers(200, size=5_000)]

    def loss(w):
        return np.log1p(np.exp(-gap @ w)).mean() + 5e-4 * w @ w

    assert all(loss(ranking.weights) < loss(ranking.weights + step) for step in 0.01 * np.vstack([np.eye(3), -np.eye(3)]))
    # As many rows fall above the cut as are good.
    assert sum((ranking.score(x) >= 0.5).sum() for x in (good, bad)) == pytest.approx(300, abs=2)


@pytest.mark.parametrize("known", ["false", "quality = 1", "quality = 0"])
def test_labels_of_one_kind_or_none(labelled, known):
    docs, labels = labelled
    rows = score_quality(docs, learn_ranking(docs, labels.where(known), F.lit(True))).collect()
    assert {r.predicted for r in rows} == {int(known != "quality = 0")}
    assert score_quality(docs.where("false"), learn_ranking(docs.where("false"), labels, F.lit(True))).collect() == []
    assert len(FEATURES) == 11
