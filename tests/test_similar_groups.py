"""Groups of posts with nearly the same wording, against all pairs compared one by one."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postlake.operators import similarity
from postlake.operators.similarity import (
    BANDS,
    FIRST,
    ROWS,
    alike,
    group_links,
    in_buckets,
    near_duplicate_groups,
    near_duplicates,
    pairs_in_buckets,
    token_sets,
)


def _campaigns():
    """Made up for the test: varied copies of a few texts that share half of their words, exact copies and single posts."""
    draw = random.Random(5)
    shared = [f"s{i}" for i in range(12)]
    texts = []
    for c in range(4):
        base = shared + [f"c{c}w{i}" for i in range(12)]
        for i in range(150):
            words = list(base)
            for _ in range(draw.randint(0, 2)):
                words[draw.randrange(len(words))] = f"x{draw.randrange(40)}"
            texts.append(" ".join(words))
    texts += ["one two three four five"] * 50 + ["five four three two one one"] + ["too few words", "", None]
    texts += [" ".join(f"r{draw.randrange(10**6)}" for _ in range(8)) for _ in range(50)]
    draw.shuffle(texts)
    return texts


def test_groups_hold_nearly_all_similar_pairs_and_nothing_else(spark):
    texts = _campaigns()
    posts = spark.createDataFrame(list(enumerate(texts)), "id long, cleaned_text string")
    got = {r.id: (r.group_id, r.posts) for r in near_duplicate_groups(posts).collect()}
    sets = {i: frozenset((t or "").split()) for i, t in enumerate(texts)}
    sets = {i: s for i, s in sets.items() if len(s) >= 5}
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sets, 2)}

    found = {(r.id_a, r.id_b): r.similarity for r in near_duplicates(posts, 0.8).collect()}
    assert all(found[p] == pytest.approx(alike[p]) for p in found)
    assert len(found) >= 0.98 * sum(s >= 0.8 for s in alike.values())

    groups = defaultdict(set)
    for i, (group, size) in got.items():
        groups[group].add(i)
    assert all(min(g) == name and {got[i][1] for i in g} == {len(g)} and len(g) > 1 for name, g in groups.items())
    near = [p for p, s in alike.items() if s >= 0.8]
    together = [p for p in near if p[0] in got and got[p[0]] == got.get(p[1])]
    assert len(together) >= 0.98 * len(near) > 1000
    assert {p for p, s in alike.items() if s == 1} <= set(together)
    steps = defaultdict(set)
    for (a, b), s in alike.items():
        if s >= 0.8:
            steps[a].add(b), steps[b].add(a)
    for name, group in groups.items():
        reached, todo = {name}, [name]
        while todo:
            new = steps[todo.pop()] - reached
            reached |= new
            todo += new
        assert group <= reached


def test_links_grow_with_the_posts_and_not_with_their_pairs(spark, scratch):
    word = lambda i: F.concat(F.lit("w"), F.lit(i))
    own = F.concat(F.lit("own"), F.col("id"))
    posts = spark.range(2000).select("id", F.concat_ws(" ", *map(word, range(30)), own).alias("cleaned_text"))
    sets = token_sets(posts).withColumn("sig", F.xxhash64("tokens"))
    assert 1999 <= group_links(sets, 0.8, BANDS, ROWS).count() <= 2000 * BANDS * FIRST
    assert near_duplicate_groups(posts).select("group_id", "posts").distinct().collect() == [(0, 2000)]


def test_later_steps_read_only_the_sets_that_go_on(spark, scratch, monkeypatch):
    # Made up for the test: posts that share a bucket but are not alike, among many that meet no other.
    draw = random.Random(4)
    texts = [" ".join(draw.sample([f"w{i}" for i in range(12)], 5)) for _ in range(700)]
    texts += [" ".join(f"r{draw.randrange(10**9)}" for _ in range(8)) for _ in range(3000)]
    sets = token_sets(spark.createDataFrame(list(enumerate(texts)), "id long, cleaned_text string")).withColumn("sig", F.xxhash64("tokens"))
    read = []
    monkeypatch.setattr(similarity, "alike", lambda pairs, sets, t: read.append(sets.count()) or alike(pairs, sets, t))
    group_links(sets, 0.8, 4, 2)
    assert read[0] > 3000 and len(read) > 1 and max(read[1:]) < 700


def test_sets_that_meet_by_chance_are_dropped_where_they_meet(spark):
    # Made up for the test: posts of few different words, which often share a bucket but are seldom alike.
    draw = random.Random(3)
    texts = [" ".join(draw.sample([f"w{i}" for i in range(40)], 12)) for _ in range(1500)]
    sets = token_sets(spark.createDataFrame(list(enumerate(texts)), "id long, cleaned_text string")).withColumnRenamed("id", "sig")
    words = [frozenset(t.split()) for t in texts]
    banded = in_buckets(sets, BANDS, 2).persist()
    kept = {(r.sig_a, r.sig_b) for r in pairs_in_buckets(banded, 0.6).collect()}
    every = {(r.sig_a, r.sig_b) for r in pairs_in_buckets(banded, 0.0).collect()}
    assert len(every) > 100_000 and len(kept) < len(every) / 50
    assert {(a, b) for a, b in every if len(words[a] & words[b]) / len(words[a] | words[b]) >= 0.6} <= kept


def test_no_posts_give_no_groups(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "id long, cleaned_text string")).count() == 0
