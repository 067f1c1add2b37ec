"""Scoring with a supplied model: what reaches it and what comes back."""

from __future__ import annotations

import uuid
from pathlib import Path

import numpy as np

from postlake.operators.sentiment import apply_classifier, classify, train_classifier


def test_each_different_text_reaches_the_model_once(spark, scratch):
    long = "x" * 511
    texts = ["same"] * 1000 + [None, "", long + "é", long + "éy", long + "z", "a b"]

    def make_model():
        def predict(batch):
            Path(scratch, uuid.uuid4().hex).write_text("".join(f"{t}\n" for t in batch))
            return np.array([f"{len(t)}{t[-1:]}" for t in batch], dtype=object)
        return predict

    posts = spark.createDataFrame(list(enumerate(texts)), "id long, cleaned_text string").repartition(4)
    got = {r.id: r.sentiment for r in classify(posts, make_model, batch_size=2).collect()}
    cut = [(t or "")[:512] for t in texts]
    assert got == {i: f"{len(t)}{t[-1:]}" for i, t in enumerate(cut)}
    seen = [line for f in Path(scratch).iterdir() for line in f.read_text().split("\n")[:-1]]
    assert sorted(seen) == sorted(set(cut))


def test_training_sends_only_terms_that_can_get_a_weight(spark):
    # Made up for the test: ratings follow one word among many rare ones.
    mood = {"positive": "glad", "negative": "sad", "neutral": "plain"}
    rated = spark.createDataFrame(
        [(f"{mood[s]} both rare{k}a{s} rare{k}b{s}", s) for k in range(1000) for s in mood], "cleaned_text string, sentiment string")
    model = train_classifier(rated)
    assert model.stages[-1].numFeatures < 200
    posts = spark.createDataFrame([(1, "glad"), (2, "so sad"), (3, "plain new words"), (4, None)], "id long, cleaned_text string")
    labels = {r.id: r.sentiment for r in apply_classifier(model, posts).collect()}
    assert [labels[k] for k in (1, 2, 3)] == list(mood) and labels[4] in mood
    empty = train_classifier(spark.createDataFrame([("", "positive"), ("", "positive"), ("", "negative")], "cleaned_text string, sentiment string"))
    assert apply_classifier(empty, posts).where("sentiment = 'positive'").count() == 4
