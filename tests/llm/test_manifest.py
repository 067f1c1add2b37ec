"""Merkle roots and proofs against a plain tree."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from made import ODD, texts
from pyspark.sql import functions as F

from postlake.llm.manifest import fold, leaf, manifest

COLUMNS = ["doc_id", "source", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root over ``nodes``, and the siblings that each of them meets on the way."""
    met, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = place // 16 * 16
            met[k] += [x for j, x in enumerate(nodes[run:run + 16], run) if j != place]
        nodes, at = [h(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)], [p // 16 for p in at]
    return nodes[0], met


def plain(rows):
    trees = defaultdict(list)
    for doc, source, text in rows:
        trees[source].append((doc is not None, doc or 0, plain_leaf(doc, source, text)))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: climb([x[2] for x in sorted(trees[s])]) for s in order}
    root, above = climb([below[s][0] for s in order])
    return sorted((doc or -1, s or "", node, below[s][0], root, h(*met, *above[k])) for k, s in enumerate(order)
                  for (_, doc, node), met in zip(sorted(trees[s]), below[s][1]))


@pytest.mark.parametrize("sizes", [{"one": 1}, {"a": 1, "b": 16, None: 17, "é": 257, "big": 5000}, {f"s{k}": 1 + k % 3 for k in range(300)}])
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes):
    made = texts(3, 50) + ODD
    rows = [(7 * k % 9973, s, made[k % len(made)]) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    if None in sizes:
        rows += [(None, "a", "x"), (None, "a", None), (rows[0][0], *rows[0][1:])]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(*r, "made up") for r in rows], "doc_id long, source string, text string, node string").repartition(7)
    out = manifest(df, COLUMNS, keep=("node",))
    got = out.withColumn("sides", F.sha2(F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), ""), 256)).collect()
    assert sorted((r.doc_id or -1, r.source or "", r.leaf, r.subroot, r.root, r.sides) for r in got) == plain(rows)
    assert {r.node for r in got} == {"made up"}
    changed = out.select((fold(F.col("leaf"), F.col("proof")) == F.col("root")).alias("same"),
                         (fold(leaf("doc_id"), F.col("proof")) == F.col("root")).alias("changed")).distinct().collect()
    assert [tuple(r) for r in changed] == [(True, False)]


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], "doc_id long, source string, text string"), COLUMNS).count() == 0
