"""A Merkle tree over a table, with a proof for every row that it belongs to the whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.session import checkpoint_root

#: A node has up to ``2 ** BITS`` children, and a block holds the nodes below one another for so many levels.
BITS, LEVELS = 4, 2
STEPS = "array<struct<before:string,after:string>>"


def digest(*columns: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of texts set end to end."""
    return F.sha2(F.concat(*columns), 256)


def leaf(*columns: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, node, lambda up, step: digest(step["before"], up, step["after"]))


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``rank`` (from 0) and ``size`` within each group, nulls first.

    Rows are sorted in ranges over all tasks, and only the sizes of the ranges are
    summed up, so a group may hold any share of the rows.
    """
    keys = [group, *order]
    placed = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys, "_tie").sortWithinPartitions(
        *keys, "_tie").drop("_tie").withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    # The number of a row starts with that of its range, in the upper 31 bits.
    part = F.shiftright("_at", 33)
    runs = placed.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("_group", "_part", "_first", before.alias("_before"), F.sum("_n").over(whole).alias("size"))
    found = placed.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part")))
    return found.withColumn("rank", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_group", "_part", "_first", "_before")


def nest(nodes: DataFrame) -> DataFrame:
    """Roll up nodes ``tree, rank, size, node, row`` into one nested row for each block.

    A rank is written in digits of one level each.  Grouping them away from the last
    to the first puts nodes into an array below their parent.  ``size`` counts the
    nodes of a tree and so tells its height, above which a lone node stays as it is.
    """
    digits = [F.shiftright("rank", BITS * k).bitwiseAND(F.lit((1 << BITS) - 1)).alias(f"digit_{k}") for k in range(LEVELS)]
    rolled = nodes.select("tree", F.shiftright("rank", BITS * LEVELS).alias("block"), "size", *digits, "node", F.col("row").alias("below")
                          ).repartition("tree", "block")
    for k in range(LEVELS):
        keys = ["tree", "block", "size", *[f"digit_{j}" for j in range(k + 1, LEVELS)]]
        rolled = rolled.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(f"digit_{k}", "node", "below"))).alias("below"))
        parent = F.when(F.col("size") > 1 << BITS * k, digest(F.array_join("below.node", ""))).otherwise(F.col("below.node")[0])
        rolled = rolled.withColumn("node", parent)
    return rolled


def roll_up(nodes: DataFrame) -> list[DataFrame]:
    """The blocks over ``nodes``, those over these blocks' own nodes, and so on to one block for each tree."""
    tiers = []
    while not tiers or tiers[-1].where(F.col("size") > 1 << BITS * LEVELS).take(1):
        tiers.append(nest(nodes).checkpoint())
        size = F.shiftright(F.col("size") - 1, BITS * LEVELS) + 1
        nodes = tiers[-1].select("tree", F.col("block").alias("rank"), size.alias("size"), "node", F.col("block").alias("row"))
    return tiers


def unnest(blocks: DataFrame) -> DataFrame:
    """``tree, row, top, proof`` of every node in ``blocks``, whose own ``proof`` its nodes' proofs go on with."""
    for k in reversed(range(LEVELS)):
        each = blocks.select("tree", "size", "top", "proof", F.col("below.node").alias("all"), F.posexplode("below").alias("place", "one"))
        side = lambda first, count: F.array_join(F.slice("all", first, count), "")
        step = F.struct(side(F.lit(1), F.col("place")).alias("before"), side(F.col("place") + 2, F.lit(1 << BITS)).alias("after"))
        longer = F.when(F.col("size") > 1 << BITS * k, F.concat(F.array(step), "proof")).otherwise(F.col("proof"))
        blocks = each.select("tree", "size", "top", longer.alias("proof"), F.col("one.below").alias("below"))
    return blocks.select("tree", F.col("below").alias("row"), "top", "proof")


def prove(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Proofs ``tree, row, top, proof`` of the lowest nodes, from those ``tree, top, proof`` of their trees' roots.

    Inside a block, proofs come from its nested row.  A block's own proof joins it while it is still one row.
    """
    tops = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(tiers):
        found = unnest(blocks.join(tops, ["tree", "block"]))
        tops = found.withColumnRenamed("row", "block")
    return found


def manifest(table: DataFrame, columns: list[str], id_col: str = "doc_id", source: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """A digest of every row over ``columns``, and the proof that the whole table holds it.

    The rows of each source, in order of their id, are leaves of a tree whose nodes
    digest up to 16 children each; the sources' roots, in order of their names, are
    the leaves of one more.  Returns ``id_col, source``, the columns ``keep``,
    ``leaf``, ``subroot`` (of the source), ``root`` (of the table) and ``proof``: for each
    level the digests ``before`` and ``after`` the node, set end to end, which ``fold``
    leads back to the root.

    Nulls are digested as such; rows without a source form one, which comes first,
    and rows without an id come first in theirs.  Rows that share an id stand in
    order of their digests, so that equal tables give equal roots.  An empty table
    gives an empty result.
    """
    checkpoint_root(table.sparkSession)
    tree = F.coalesce(F.concat(F.lit("+"), F.col(source)), F.lit(""))
    kept = F.struct(F.col(id_col).alias("id"), F.col(source).alias("source"), *[F.col(c).alias(f"keep_{k}") for k, c in enumerate(keep)])
    leaves = table.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf(*columns).alias("node"), kept.alias("row")).checkpoint()
    trees = roll_up(ranked(leaves, "tree", "id", "node").select("tree", "rank", "size", "node", F.struct("row", F.col("node").alias("leaf")).alias("row")))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    whole = roll_up(ranked(subroots, "tree", "source").select("tree", "rank", "size", "node", F.struct("source", F.col("node").alias("subroot")).alias("row")))
    root = whole[-1].select("tree", F.col("node").alias("top"), F.array().cast(STEPS).alias("proof"))
    sources = prove(whole, root).select(F.col("row.source").alias("tree"), F.struct("row.subroot", F.col("top").alias("root")).alias("top"), "proof")
    return prove(trees, sources).select(
        F.col("row.row.id").alias(id_col), F.col("row.row.source").alias(source), *[F.col(f"row.row.keep_{k}").alias(c) for k, c in enumerate(keep)],
        "row.leaf", "top.subroot", "top.root", "proof")
