"""Queries without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import diff, duck
from postlake.plans import queries
from postlake.plans.reference_sql import SERVING_CTE, UNIQUE_CTE


def _unique_posts(data_dir):
    return duck(data_dir).sql(f"WITH {UNIQUE_CTE} SELECT id, username, text FROM uniq").fetchall()


def test_mention_rank_matches_power_iteration(spark, sf0001):
    edges = Counter()
    for _id, user, text in _unique_posts(sf0001):
        if user is None or text is None:
            continue
        src = user.lower()
        for dst in {m.lower() for m in re.findall(r"@([A-Za-z0-9_]+)", text)}:
            if dst != src:
                edges[(src, dst)] += 1
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (s, _), w in edges.items():
        out[idx[s]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for (s, d), w in edges.items():
            new[idx[d]] += 0.85 * r[idx[s]] * w / out[idx[s]]
        done = np.abs(new - r).max() <= 1e-12
        r = new
        if done:
            break
    got = {row.user: row.rank for row in queries.mention_rank_query(spark, sf0001).collect()}
    assert set(got) == set(nodes)
    for name in nodes:
        assert got[name] == pytest.approx(r[idx[name]], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_retweet_communities_match_union_find(spark, sf0001):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for _id, user, text in _unique_posts(sf0001):
        if user is None or text is None:
            continue
        m = re.match(r"^[ \t\n\x0b\f\r]*RT @([A-Za-z0-9_]+)", text)
        if m and m.group(1).lower() != user.lower():
            a, b = find(user.lower()), find(m.group(1).lower())
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for x in list(parent):
        comps[find(x)].append(x)
    want = {u: (min(members), len(members)) for members in comps.values() for u in members}
    got = {r.user: (r.community, r.size) for r in queries.retweet_communities_query(spark, sf0001).collect()}
    assert got == want


def test_near_duplicates_meet_error_bounds(spark, sf0001):
    rows = duck(sf0001).sql(f"WITH {SERVING_CTE} SELECT id, cleaned_text FROM serving").fetchall()
    sets = {i: set(t for t in (c or "").split(" ") if t) for i, c in rows}
    sets = {i: s for i, s in sets.items() if len(s) >= 5}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        truth[(a, b)] = j
    got = {(r.id_a, r.id_b): r.similarity for r in queries.near_duplicate_posts_query(spark, sf0001).collect()}
    high = [p for p, j in truth.items() if j >= 0.8]
    assert len([p for p in high if p in got]) >= 0.9 * len(high)
    for p, est in got.items():
        assert p[0] < p[1]
        assert truth[p] >= 0.6
        assert abs(est - truth[p]) <= 0.1


def test_heavy_terms_meet_error_bounds(spark, sf0001):
    rows = duck(sf0001).sql(f"WITH {SERVING_CTE} SELECT cleaned_text FROM serving").fetchall()
    counts = Counter(t for (c,) in rows for t in (c or "").split(" ") if t)
    n = sum(counts.values())
    got = {r.term: r.count_estimate for r in queries.approx_heavy_terms_query(spark, sf0001).collect()}
    for term, c in counts.items():
        if c >= 0.01 * n:
            assert term in got
        if c < 0.005 * n:
            assert term not in got
    for term, est in got.items():
        assert abs(est - counts[term]) <= 0.001 * n


def test_sample_is_sized_distinct_and_reproducible(spark, sf0001):
    pairs = set(duck(sf0001).sql(
        "SELECT DISTINCT keyword, id FROM raw_posts WHERE id IS NOT NULL").fetchall())
    per_kw = Counter(k for k, _ in pairs)
    a = queries.sample_posts_per_keyword_query(spark, sf0001, n=5, seed=7).collect()
    b = queries.sample_posts_per_keyword_query(spark, sf0001, n=5, seed=7).collect()
    c = queries.sample_posts_per_keyword_query(spark, sf0001, n=5, seed=8).collect()
    got = [(r.keyword, r.id) for r in a]
    assert len(got) == len(set(got))
    assert set(got) <= pairs
    assert Counter(k for k, _ in got) == Counter({k: min(5, v) for k, v in per_kw.items()})
    assert sorted(got) == sorted((r.keyword, r.id) for r in b)
    assert sorted(got) != sorted((r.keyword, r.id) for r in c)


def test_trained_classifier_holds_out_well(spark, request):
    data_dir = request.getfixturevalue("sf0001").replace("sf0.001", "sf0.1")
    from pyspark.sql import functions as F
    from postlake.operators.sentiment import apply_classifier, train_classifier
    rated = queries.rated_training_rows(spark, data_dir)
    model = train_classifier(rated.where(F.col("id") % 5 != 0))
    held = rated.where(F.col("id") % 5 == 0)
    pred = apply_classifier(model, held).join(held.select("id", F.col("sentiment").alias("rated")), "id")
    n = pred.count()
    hits = pred.where(F.col("sentiment") == F.col("rated")).count()
    assert n >= 100
    assert hits / n >= 0.70


def test_few_words_share_a_slot_in_training(spark):
    from postlake.operators.sentiment import training_pipeline
    hashing = training_pipeline().getStages()[1]
    words = spark.createDataFrame([([f"word{i}" for i in range(12_000)],)], "tokens array<string>")
    assert hashing.transform(words).first().features.numNonzeros() > 0.95 * 12_000
