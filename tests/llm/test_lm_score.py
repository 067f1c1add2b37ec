"""Backoff scores against dictionaries of n-grams."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import pytest
from made import ODD, texts

from postlake.llm.lm_score import backoff_scores
from postlake.llm.queries import score_by_backoff
from postlake.llm.words import word_hashes


def plain(rows, order, alpha=0.4):
    words = [(t or "").replace(" ", "_").split() for _, t in rows]
    per = [Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    total, size = sum(per, Counter()), sum(map(len, words))
    out = []
    for (doc, _), w, own in zip(rows, words, per):
        left = lambda g: total[g] - own[g]
        score = 0.0
        for i in range(len(w)):
            back = min(order - 1, i)
            for h in range(back, -1, -1):
                if h and left(tuple(w[i - h:i + 1])):
                    score += math.log(left(tuple(w[i - h:i + 1])) / left(tuple(w[i - h:i]))) + (back - h) * math.log(alpha)
                    break
                if not h:
                    score += math.log(max(1, left((w[i],))) / max(1, size - len(w))) + back * math.log(alpha)
        out.append((doc, len(w), score))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_plain_counts(spark, order):
    made = texts(2, 80, 40, 30)
    rows = list(enumerate(made + ODD + [made[0]]))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in backoff_scores(df, order=order).collect()}
    for doc, n, score in plain(rows, order):
        assert got[doc].n_words == n
        assert got[doc].log_score == pytest.approx(score, rel=1e-5, abs=1e-9)
        assert (got[doc].mean_log_score is None) == (n == 0)
    assert backoff_scores(df.limit(0)).count() == 0


def test_usual_pairs_in_an_unusual_order_score_low(spark, scratch):
    rows = list(enumerate(["a b c"] * 20 + ["x b y"] * 20 + ["a b c", "a b y"]))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.log_score for r in score_by_backoff(spark, scratch).collect()}
    assert got[41] < got[40] - 1


def test_counting_leaves_little_on_disk(spark):
    made = texts(3, 4000, 200, 20_000)
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {f: f.stat().st_size for d in folders for f in Path(d.getPath()).rglob("shuffle_*.data")}
    before = files()
    scored = backoff_scores(df)
    assert scored.where("log_score < 0").toArrow().num_rows == len(made)
    assert sum(size for f, size in files().items() if f not in before) < 2 * sum(map(len, made))


def test_turns_do_not_change_the_scores(spark):
    df = spark.createDataFrame(list(enumerate(texts(4, 60, 40, 30) + ODD)), "doc_id long, text string")
    once, often = (sorted(backoff_scores(df, turns=n).collect()) for n in (1, 5))
    assert once == often


def test_equal_words_and_no_others_hash_alike():
    made = [t.encode() for t in [*filter(None, ODD), *texts(5, 50)]] + [b"", b"a\0 a", b"y" * 64 + b" " + b"y" * 65, b"abcdefgh\vabcdefghi"]
    hashes, starts = word_hashes(made)
    words = [t.split() for t in made]
    assert [b - a for a, b in zip(starts, starts[1:])] == [len(w) for w in words]
    flat = [w for split in words for w in split]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
