"""Quality, toxicity and language models on made-up texts they have not seen."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
from made import ODD
from pyspark.sql import functions as F

from postlake.llm.labelled import held_out
from postlake.llm.language import declared_language, page_languages, visible
from postlake.llm.line_quality import LineModel, score_quality
from postlake.llm.toxicity import score_toxicity

SYLLABLES = {"aa": ["the", "an", "er", "on"], "bb": ["qui", "eau", "ou", "il"]}


def prose(r, lang="aa", lines=6):
    word = lambda: "".join(r.choices(SYLLABLES[lang], k=r.randrange(1, 4)))
    return "\n".join(" ".join(word() for _ in range(r.randrange(5, 15))).capitalize() + "." for _ in range(lines))


def accuracy(scored, labels, threshold):
    got = scored.where(held_out("doc_id")).join(labels, "doc_id").select(
        F.avg(((F.col("score") >= threshold) == (F.col("y") == 1)).cast("int"))).first()[0]
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    return got


def test_quality_on_held_out_texts(spark):
    r = random.Random(1)
    rows = [(d, prose(r) if d % 4 else f"{prose(r, lines=1)}\n" + "\n".join("$$$ | ### | AB" * 4 for _ in range(5)), int(d % 4 > 0)) for d in range(400)]
    labels = spark.createDataFrame([(d, y) for d, _, y in rows] + [(1, None), (None, 1)], "doc_id long, y int")
    docs = spark.createDataFrame([(d, t, "x") for d, t, _ in rows] + [(1000 + i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, score string")
    scored = score_quality(docs, labels, label="y")
    assert scored.count() == 400 + len(ODD)
    assert accuracy(scored, labels, 0.7) > 0.97
    assert score_quality(docs, labels.limit(0), label="y").where("score is null").count() == 0
    assert score_quality(docs.limit(0), labels, label="y").count() == 0


def test_marginals_equal_enumeration():
    """The chances of all labellings of a short text, added up one by one."""
    r = np.random.default_rng(2)
    model = LineModel(r.normal(size=4), r.normal(size=(2, 2)), np.array([1.0, 0.0]))
    features, counts = r.integers(0, 4, (7, 3)), np.array([4, 1, 2])
    got, _ = model.marginals(features, counts)
    begin = 0
    for n in counts:
        gain = model.weights[features[begin:begin + n]].sum(1)
        weights = {y: np.exp(sum(g for g, k in zip(gain, y) if k) + sum(model.moves[a, b] for a, b in itertools.pairwise(y)))
                   for y in itertools.product((0, 1), repeat=int(n))}
        for i in range(n):
            assert np.isclose(got[begin + i], sum(w for y, w in weights.items() if y[i]) / sum(weights.values()))
        begin += n


def test_toxicity_on_held_out_texts(spark):
    r = random.Random(3)
    def text(toxic):
        words = prose(r).split(" ")
        for _ in range(3 * toxic):
            words.insert(r.randrange(len(words)), r.choice(["blockhead", "dimwit", "numbskull"]))  # made up for the test
        return " ".join(words)
    rows = [(d, text(d % 5 == 0), int(d % 5 == 0)) for d in range(500)]
    labels = spark.createDataFrame([(d, y) for d, _, y in rows], "doc_id long, y int")
    docs = spark.createDataFrame([(d, t) for d, t, _ in rows] + [(1000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    assert accuracy(score_toxicity(docs, labels, label="y"), labels, 0.3) > 0.97
    assert score_toxicity(docs, labels.limit(0), label="y").where("score is null").count() == 0


def test_page_language_uses_every_kind_of_evidence(spark):
    r = random.Random(4)
    docs = spark.createDataFrame([(prose(r, k), k) for k in ("aa", "bb") for _ in range(50)] + [(None, None)], "text string, lang string")
    page = lambda lang, text: f'<html lang="{lang}"><body><p>{text}</p></body></html>'
    rows = [(i, f"https://site{i % 4}.{k}/x", page(k, prose(r, k))) for i, k in enumerate(["aa", "bb"] * 40)]
    rows += [(100, "http://site0.aa/empty", None), (101, "http://site1.bb:80/", "<p></p>"), (102, None, page("bb", "12 34")), (103, "no address", "")]
    rows.append((104, None, f"<!-- {'x' * 30_000} -->{page('bb', '12 34')}"))
    got = {x.page_id: x for x in page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs).collect()}
    assert all(got[i].lang == ("aa", "bb")[i % 2] for i in range(80))
    assert (got[100].lang, got[101].lang, got[102].lang) == ("aa", "bb", "bb")
    assert (got[104].declared, got[104].lang) == ("bb", "bb")
    assert len(got) == len(rows) and 0 <= got[103].score <= 1
    none = page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs.limit(0))
    assert none.where("lang is null").count() == len(rows)


def test_markup_is_read_in_one_pass():
    page = b'<!-- <html lang="xx"> --><HTML class=a\nlang = "FR">a<SCRIPT x>if (a<b) "</p>"</Script >b<style>c</style><!-- d > e -->f&amp;g<b>h</b> i < j'
    assert visible(page).split() == [b"a", b"b", b"f", b"g", b"h", b"i", b"<", b"j"]
    assert declared_language(page[25:]) == "fr" and declared_language(b"<html><p lang=de>") is None
    began = time.process_time()
    for broken in (b"<!-- ", b"<html ", b"<script>", b"<html lang=" + b" " * 99, b"&a", b"<"):
        page = broken * (5_000_000 // len(broken))
        visible(page), declared_language(page)
    assert time.process_time() - began < 12
