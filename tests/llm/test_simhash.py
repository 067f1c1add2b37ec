"""Fingerprints and links against brute force."""

from __future__ import annotations

import random

from made import ODD, texts
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postlake.llm.simhash import close_pairs, drop_near_copies, near_copies


def plain(text, shingle=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(fps, bits):
    low = {d: d for d, _ in fps}
    def root(x):
        while low[x] != x:
            x = low[x]
        return x
    for i, (a, x) in enumerate(fps):
        for b, y in fps[:i]:
            if (x ^ y).bit_count() <= bits:
                p, q = sorted((root(a), root(b)))
                low[q] = p
    return {d: root(d) for d, _ in fps}


def test_close_pairs_finds_every_pair(spark):
    r = random.Random(3)
    fps = {r.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for f in list(fps):
        for _ in range(4):
            g = f
            for k in r.sample(range(64), r.randrange(1, 6)):
                g ^= 1 << k
            fps.add(g)
    signed = [f - (f >> 63 << 64) for f in fps]
    df = spark.createDataFrame([(f,) for f in signed], "fp long")
    for bits in (0, 1, 3, 5):
        got = {tuple(sorted(p)) for p in close_pairs(df, bits).collect()}
        want = {tuple(sorted((a, b))) for a in signed for b in signed
                if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
        assert got == want


def test_groups_equal_brute_force_and_one_of_each_stays(spark):
    made = texts(4, 60, 200)
    r = random.Random(5)
    for t in made[:20]:
        words = t.split()
        words[r.randrange(len(words))] = "changed"
        made += [t, " ".join(words), t.upper()]
    rows = list(enumerate(made + ODD))
    df = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, fp int").repartition(4)
    fps = [(d, plain(t)) for d, t in rows]
    want = components(fps, 3)
    got = {x.doc_id: x for x in near_copies(df).collect()}
    assert {d: (x.fingerprint, x.component_id) for d, x in got.items()} == {d: (f"{f:016x}", want[d]) for d, f in fps}
    kept = drop_near_copies(df.union(df.where("doc_id = 0")))
    assert kept.columns == df.columns
    assert sorted(x.doc_id for x in kept.collect()) == sorted(set(want.values()))


def test_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c d"), (None, None), (4, "a b c d")], "doc_id long, text string")
    assert sorted(near_copies(df).select(F.coalesce("component_id", F.lit(-1))).collect()) == [(-1,), (4,), (4,)]
    assert drop_near_copies(df).count() == 2
    assert near_copies(df.limit(0)).count() == 0
