"""Passage removal against a plain count of all windows."""

from __future__ import annotations

import re
from collections import Counter

from made import ODD, texts

from postlake.llm.passages import remove_repeats

WIDTH = 5


def plain(rows):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i:i + WIDTH]) for w in words for i in range(len(w) - WIDTH + 1))
    out = []
    for (doc, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - WIDTH + 1) if seen[tuple(w[i:i + WIDTH])] > 1 for j in range(i, i + WIDTH)}
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def test_equals_plain_count_on_shared_passages_and_odd_rows(spark):
    made = texts(1, 120)
    shared = "a b c d e f g"
    made += [f"{made[3]}  {shared}\n{made[4]}", shared, f"x {shared} y", " ".join(["again"] * 12), made[5], made[5]]
    rows = list(enumerate(made + ODD)) + [(7, made[7]), (None, made[8])]
    df = spark.createDataFrame([(d, t, 1, "u") for d, t in rows], "doc_id long, text string, n_words int, unit string")
    out = remove_repeats(df.repartition(5), WIDTH)
    assert out.columns == ["doc_id", "text", "unit", "n_words", "n_removed", "removed"]
    got = sorted(((r.doc_id, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split()).decode()) for r in out.collect()), key=repr)
    assert got == plain(rows)
    assert [r.text for r in out.where("doc_id = 126").collect()] == [None]
    assert all(s.end > s.begin for r in out.collect() for s in r.removed)


def test_untouched_text_keeps_its_layout_and_empty_table_works(spark):
    df = spark.createDataFrame([(1, " a\n\nb  c "), (2, "a b\tc d")], "doc_id long, text string")
    assert {r.text for r in remove_repeats(df, 4).collect()} == {" a\n\nb  c ", "a b\tc d"}
    assert remove_repeats(df.limit(0), 4).count() == 0
