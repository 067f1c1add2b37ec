"""Host rules, passage search and source mixing against plain Python."""

from __future__ import annotations

import random
import re
import statistics
from collections import Counter, defaultdict

import pytest
from made import ODD, texts
from pyspark.sql import functions as F

from postlake.llm import contamination
from postlake.llm.contamination import find_passages
from postlake.llm.host_rules import host_verdicts
from postlake.llm.mixture import draw_counts, mix_sources, permuted

WORD = r"[^\x20\x09-\x0D]+"


def plain_rules(text):
    text = text or ""
    w = re.findall(WORD, text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    seen = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    repeat = len({j for i, x in enumerate(windows) if seen[x] > 1 for j in range(i, i + 3)})
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeat,
            len(w) < 50 or 100 * repeat > 50 * len(w))


def test_rules_equal_plain_counts(spark):
    made = texts(6, 60, 150, 12) + ["a b\na b\n \n\n c|d#\na b", "x y z " * 40, "\x0bq\x0c r\r\ns"] + ODD
    df = spark.createDataFrame([(d, t, f"h{d % 3}" if d % 5 else None) for d, t in enumerate(made)],
                               "doc_id long, text string, source string").repartition(4)
    got = {r.doc_id: tuple(r)[2:8] for r in host_verdicts(df).collect()}
    assert got == {d: plain_rules(t) for d, t in enumerate(made)}
    assert host_verdicts(df.limit(0)).count() == 0


def test_bad_host_loses_its_good_texts_and_small_hosts_get_the_benefit(spark):
    good, bad = " ".join(f"w{i}" for i in range(80)), "too short"
    rows = [("fine", good)] * 300 + [("fine", bad)] * 10 + [("spam", bad)] * 200 + [("spam", good)] * 5 + [("new", bad), ("new", good)]
    df = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    kept = Counter(r.source for r in host_verdicts(df).where("kept").collect())
    assert kept == {"fine": 300, "new": 1}


def plain_passages(text, items, width):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    w, hit, found = split(text), set(), set()
    for item, t in items:
        x = split(t)
        for i in range(max(1, len(x) - width + 1)) if x else []:
            p = x[i:i + width]
            for j in range(len(w) - len(p) + 1):
                if w[j:j + len(p)] == p:
                    hit.update(range(j, j + len(p)))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


def test_passages_equal_plain_search(spark):
    r = random.Random(8)
    items = list(enumerate(texts(7, 20, 30, 40))) + [(90, "w1"), (91, "w2 W2"), (92, None), (93, "..."), (94, "É-w3 w3"), (3, "w5 w6")]
    made = texts(9, 80, 80, 40) + ODD + ["W1, w2! w2", "É w3 w3 é w3 w3"]
    for i in range(30):
        w = items[i % 20][1].split()
        made[i] = f"{made[i]}\n{' - '.join(w[:r.randrange(1, len(w) + 1)]).upper()}! {made[i + 1]}"
    df = spark.createDataFrame([(d, t, 5) for d, t in enumerate(made)], "doc_id long, text string, near int").repartition(4)
    b = spark.createDataFrame(items, "item_id long, text string")
    out = find_passages(df, b, 4)
    got = {x.doc_id: (x.n_words, x.n_hit, x.hit_items) for x in out.collect()}
    assert got == {d: plain_passages(t, items, 4) for d, t in enumerate(made)}
    assert find_passages(df, b.limit(0), 4).where("n_hit > 0").count() == 0
    assert find_passages(df.limit(0), b, 4).count() == 0


def test_benchmarks_too_large_to_broadcast_give_the_same(spark, monkeypatch):
    items = list(enumerate(texts(7, 20, 30, 40)))
    made = texts(9, 40, 80, 40) + [f"x {t} y" for _, t in items]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", -1)
    out = find_passages(df, spark.createDataFrame(items, "item_id long, text string"), 4)
    assert {x.doc_id: (x.n_words, x.n_hit, x.hit_items) for x in out.collect()} == {
        d: plain_passages(t, items, 4) for d, t in enumerate(made)}


def test_near_matches_allow_a_moved_word(spark):
    df = spark.createDataFrame([(1, "alpha beta gamma delta"), (2, "alpha new beta gamma delta")], "doc_id long, text string")
    b = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    out = {r.doc_id: r for r in find_passages(df, b, 4, slack=1).collect()}
    assert out[1].n_hit == 4 and out[2].n_hit == 0
    assert len(out[2].near) > 0


def plain_near(text, items, width, slack):
    w, exact, near = (text or "").split(), set(), set()
    for item, t in items:
        x = t.split()
        for p in [x[i:i + width] for i in range(max(1, len(x) - width + 1))]:
            for b in range(-slack, len(w)):
                there = sum(t in w[max(0, b + i):max(0, b + i + slack + 1)] for i, t in enumerate(p))
                if b >= 0 and w[b:b + len(p)] == p:
                    exact.add(str(item))
                elif there >= len(p) - min(slack, len(p) // 5):
                    near.add(str(item))
    return sorted(near - exact)


@pytest.mark.parametrize("slack", [1, 2])
def test_near_items_equal_plain_search(spark, slack):
    r = random.Random(3)
    items = [(k, " ".join(f"w{r.randrange(60)}" for _ in range(n))) for k, n in enumerate([10, 10, 12, 14, 7, 3])]
    made = texts(5, 60, 60, 60) + [None, ""]
    for _, t in items:
        w = t.split()
        for i in range(len(w)):
            for edited in (w[:i] + ["new"] + w[i:], w[:i] + w[i + 1:], w[:i] + ["new"] + w[i + 1:]):
                made += [" ".join(edited), f"w1 {' '.join(edited)} w2"]
    items.append((9, "w1 w2 w3 unheard w4 w5 w6 w7 w8 w9"))
    made += ["w1 w2 w3 w4 w5 w6 w7 w8 w9", "w1 w2 w3 other w4 w5 w6 w7 w8 w9"]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(4)
    out = find_passages(df, spark.createDataFrame(items, "item_id long, text string"), 10, slack=slack)
    got = {x.doc_id: x.near_items for x in out.collect()}
    assert got == {d: plain_near(t, items, 10, slack) for d, t in enumerate(made)}
    assert got[len(made) - 1] == got[len(made) - 2] == ["9"]


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Share the total by weight; fix sources that pass their limit there and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, fixed = {s: weights[k % len(weights)] for k, s in enumerate(order)}, {}
    while True:
        free = [s for s in order if s not in fixed]
        rest, by = sum(sizes.values()) - sum(fixed.values()), sum(weight[s] for s in free)
        over = [s for s in free if rest * weight[s] / by > most * sizes[s]]
        if not over:
            return fixed | {s: rest * weight[s] / by for s in free}
        fixed |= {s: most * sizes[s] for s in over}


def test_mix_meets_targets_within_bounds(spark):
    r = random.Random(1)
    rows = [(d, " ".join(["w"] * r.randrange(1, 900)), s) for d, s in enumerate(
        r.choices(["a", "b", "c", "d", None], [60, 10, 10, 2, 3], k=1500))]
    rows += [(-1, None, "a"), (-1, None, "a"), (-2, "", None), (-3, " \n", "only empty")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    out = mix_sources(df).collect()
    assert sorted(x.doc_id for x in out) == sorted(x[0] for x in rows)
    size = {d: len((t or "").split()) for d, t, _ in rows}
    taken, source = Counter(), defaultdict(int)
    for x in out:
        assert x.size == size[x.doc_id] and 0 <= x.taken <= 3 * x.size
        assert sum(s.words for s in x.shards) == x.taken and all(s.words > 0 for s in x.shards)
        taken[x.source] += x.taken
        source[x.source] = (x.source_size, x.target)
    total = sum(s for s, _ in source.values())
    assert sum(t for _, t in source.values()) == pytest.approx(total)
    assert {s: t for s, (_, t) in source.items()} == pytest.approx(plain_targets({s: n for s, (n, _) in source.items()}), rel=1e-6)
    for s, (n, target) in source.items():
        assert target <= 3 * n + 1e-6
        assert abs(taken[s] - target) <= 3 * 256 + 0.02 * target
    again = mix_sources(df.repartition(3), shard_blocks=50).collect()
    assert sorted((x.doc_id, x.taken) for x in again) == sorted((x.doc_id, x.taken) for x in out)
    assert len({s.shard for x in again for s in x.shards}) > 5
    assert mix_sources(df.limit(0)).count() == 0


def test_small_sources_come_near_their_targets(spark):
    sizes = {f"s{n:03}": n for n in (20, 42, 43, 100, 199, 257, 300, 599, 600)} | {"t": 30_000}
    rows = [(f"{s}-{i}", " ".join(["w"] * min(37, n - i)), s) for s, n in sizes.items() for i in range(0, n, 37)]
    df = spark.createDataFrame(rows, "doc_id string, text string, source string")
    for weights in ((1, 2, 3), (90,) * 9 + (1,)):  # the second leaves the large source a small part of its words
        out = mix_sources(df, weights=weights).groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
        assert {x.source: x.source_size for x in out} == sizes
        for x in out:
            assert x.taken == pytest.approx(x.target, rel=0.015, abs=0.5)


def test_every_shard_draws_its_own_mix_of_sources(spark):
    sources = spark.createDataFrame([(0, 100.0), (1, 300.0), (2, 0.0), (3, 600.0)], "no int, target double")
    counts = defaultdict(dict)
    for x in draw_counts(sources, 200, 500, 7).collect():
        counts[x.shard][x.no] = x.drawn
    assert len(counts) == 200 and all(sum(c.values()) == 500 for c in counts.values())
    for no, share in ((0, 0.1), (1, 0.3), (3, 0.6)):
        drawn = [c.get(no, 0) for c in counts.values()]
        assert statistics.mean(drawn) == pytest.approx(500 * share, rel=0.03)
        assert statistics.variance(drawn) == pytest.approx(500 * share * (1 - share), rel=0.35)
    assert not any(2 in c for c in counts.values())


def test_shards_are_alike_in_size(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('w ', 300) as text", "concat('s', id % 2) as source")
    shards = mix_sources(docs, shard_blocks=50).select(F.explode("shards").alias("s")).groupBy("s.shard").agg(F.sum("s.words").alias("n"))
    sizes = [x.n for x in shards.collect()]
    assert len(sizes) == 94 and max(sizes) < 1.1 * 50 * 256 and min(sizes) > 0.9 * 50 * 256


def test_permutation_holds_for_small_and_very_large_sources(spark):
    for n in (1, 2, 257):
        out = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), F.lit(5).cast("long")).alias("to")).collect()
        assert sorted(r["to"] for r in out) == list(range(n))
    n = 60_000_000_000
    ends = spark.range(1000).union(spark.range(n - 1000, n)).select(permuted(F.col("id"), F.lit(n), F.lit(5).cast("long")).alias("to"))
    to = [r["to"] for r in ends.collect()]
    assert len(set(to)) == 2000 and 0 <= min(to) and max(to) < n
    steps = {(b - a) % n for k in (0, 1000) for a, b in zip(to[k:k + 1000], to[k + 1:k + 1000])} | {(to[0] - to[-1]) % n}
    assert len(steps) == 1  # from the last index to the first as well, so the cycle closes
