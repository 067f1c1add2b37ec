"""Iterative graph jobs over account graphs, as DataFrame loops.

Each step is a join of the edge list with the current node values and an
aggregation by target node.  The edge list is partitioned by source once and
checkpointed.  Node values are checkpointed after every step into the shared
checkpoint folder: a step reads the previous values twice, so without the cut
the plan would double in size each step, and a lost executor would have to
replay every step.  Only scalars (a dangling-mass sum, a largest change, a
changed-label count) come back to the driver per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import checkpoint_root


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Weighted PageRank of ``edges(src, dst, weight)``; returns ``user, rank``.

    Every step gives each node (1 - d)/N, plus d times its in-neighbours' rank
    split in proportion to edge weight, plus d times the rank of nodes without
    out-edges spread evenly.  Iterates until no rank moves by more than ``tol``.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out_w = e.groupBy("src").agg(F.sum("weight").alias("out"))
    e = e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("share"))
    e = e.repartition("src").checkpoint()
    nodes = e.select(F.col("src").alias("user")).union(e.select(F.col("dst").alias("user"))).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("user"), F.lit(True).alias("has_out")), "user", "left")
    nodes = nodes.select("user", F.col("has_out").isNotNull().alias("has_out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("user", F.lit(0.0).alias("rank"))
    ranks = nodes.select("user", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        contrib = e.join(ranks.select(F.col("user").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("share")).alias("inflow")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.select("user", "has_out", F.col("rank").alias("old"))
            .join(contrib.withColumnRenamed("dst", "user"), "user", "left")
            .select("user", "has_out", "old",
                    (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"))
        )
        new = new.checkpoint()
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = new.drop("old")
        dangling = stats.dangling or 0.0
        if stats.delta is not None and stats.delta <= tol:
            break
    return ranks.select("user", "rank")


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph ``links(a, b)``: ``user, community, size``.

    Alternates two rewrites of the edge list until it stops changing: every node
    hands its larger neighbours to the smallest node it knows, then its smaller
    ones.  Paths at least halve per step, so a chain of a million nodes takes a
    few dozen steps, and both rewrites keep one row per edge however busy a node
    is.  The minimum per node is combined before its shuffle, and the joins leave
    a busy node to adaptive skew splitting.  The community is the smallest name.
    """
    checkpoint_root(links.sparkSession)
    a, b, low = F.col("a"), F.col("b"), F.col("low")
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least(a, low).alias("low"))
        up = both.where(b > a).join(lowest, "a").select(b.alias("a"), low.alias("b")).distinct()
        floor = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(floor, "a").where(b != low).select(b.alias("a"), low.alias("b"))
        edges = down.union(floor.select("a", low.alias("b"))).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    labels = edges.select(a.alias("user"), b.alias("community"))
    labels = labels.union(edges.select(b.alias("user"), b.alias("community")).distinct())
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "community").select("user", "community", "size")
