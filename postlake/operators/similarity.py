"""Near-duplicate posts by MinHash with banded locality-sensitive hashing.

Posts are token sets.  Identical sets are collapsed to one representative
first, so a copy-paste campaign costs one signature, not one per copy.  Each
representative gets ``bands * rows`` MinHash values computed in the JVM; two
sets become candidates when all ``rows`` values of some band agree, which for
Jaccard similarity ``s`` happens with probability ``1 - (1 - s**rows)**bands``
(about 0.99 at s = 0.8 with the defaults and about 0.02 at s = 0.3).  Chance
candidates grow with the square of the posts, so most are dropped where they
meet: a 64-bit map of each set's tokens bounds how alike two sets can be.  The
others are scored with their exact Jaccard similarity and kept above the
threshold, so returned similarities are exact.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.graph import connected_components
from postlake.session import checkpoint_root

BANDS = 16
ROWS = 6
MIN_TOKENS = 5
#: When groups are sought, all sets of a bucket are held against its first ``SEEN``, and scored with up to ``FIRST`` of these.
SEEN, FIRST = 64, 4


def token_sets(posts: DataFrame, text: str = "cleaned_text") -> DataFrame:
    """``id, tokens``: sorted distinct non-empty tokens, for posts with at least 5."""
    toks = F.array_sort(F.array_distinct(F.filter(F.split(F.col(text), " "), lambda t: t != "")))
    return posts.select("id", toks.alias("tokens")).where(F.size("tokens") >= MIN_TOKENS)


def _minhash(tokens: str, seed: int | Column) -> Column:
    return F.array_min(F.transform(tokens, lambda t: F.xxhash64(t, F.lit(seed))))


def different_sets(sets: DataFrame) -> DataFrame:
    """``sig, tokens``: each different token set of ``sig, tokens`` once."""
    return sets.groupBy("sig").agg(F.first("tokens").alias("tokens"))


def in_buckets(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """``sig, n, bits, band, bucket``: sets share a bucket if all MinHash values of the band are equal.

    ``n`` is the number of tokens, and ``bits`` has the bit of each token's hash set.
    """
    bit = lambda t: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(t), F.lit(64)).cast("int"))
    bits = F.aggregate("tokens", F.lit(0).cast("long"), lambda found, t: found.bitwiseOR(bit(t)))
    signed = sets.select("sig", F.size("tokens").alias("n"), bits.alias("bits"),
                         F.array(*[_minhash("tokens", seed) for seed in range(bands * rows)]).alias("mh"))
    buckets = F.array(*[F.xxhash64(F.slice("mh", b * rows + 1, rows)) for b in range(bands)])
    return signed.select("sig", "n", "bits", F.posexplode(buckets).alias("band", "bucket"))


def may_be_alike(a: Callable[[str], Column], b: Callable[[str], Column], threshold: float) -> Column:
    """False only for sets that are less alike than ``threshold``: each bit that differs stands for a token that one of them lacks."""
    n = a("n") + b("n")
    differ = F.greatest(F.bit_count(a("bits").bitwiseXOR(b("bits"))), F.abs(a("n") - b("n")))
    return (n - differ) / (n + differ) >= threshold


def pairs_in_buckets(banded: DataFrame, threshold: float) -> DataFrame:
    """``sig_a < sig_b``: the pairs that share a bucket and may be alike by ``threshold``."""
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    same = (x("band") == y("band")) & (x("bucket") == y("bucket")) & (x("sig") < y("sig"))
    return banded.alias("x").join(banded.alias("y"), same & may_be_alike(x, y, threshold)).select(
        x("sig").alias("sig_a"), y("sig").alias("sig_b"))


def alike(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``sig_a, sig_b, similarity`` of the pairs whose sets are alike by ``threshold``, each once."""
    toks = sets.select("sig", "tokens")
    return (
        pairs.select("sig_a", "sig_b").distinct()
        .join(toks.withColumnRenamed("sig", "sig_a").withColumnRenamed("tokens", "ta"), "sig_a")
        .join(toks.withColumnRenamed("sig", "sig_b").withColumnRenamed("tokens", "tb"), "sig_b")
        .select("sig_a", "sig_b",
                (F.size(F.array_intersect("ta", "tb")) / F.size(F.array_union("ta", "tb"))).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def similar_sets(sets: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """``sig_a < sig_b, similarity``: different token sets alike by ``threshold``, of ``sig, tokens``."""
    different = different_sets(sets)
    return alike(pairs_in_buckets(in_buckets(different, bands, rows), threshold), different, threshold)


def group_links(sets: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """``a, b``: links between similar token sets, enough to join each group but not all its pairs.

    Every set is held against the first ``SEEN`` sets of its buckets, in an order that
    differs by band, and scored with the first ``FIRST`` that it may be like.  Sets that
    have more to compare and are like none of those go on in smaller buckets, split by
    one more MinHash value each time, and only their tokens are read again.  So the
    comparisons grow with the sets, however many varied copies a text has.
    """
    different = different_sets(sets).checkpoint()
    left, links = in_buckets(different, bands, rows), []
    order = Window.partitionBy("band", "bucket").orderBy(F.xxhash64("sig", "band"), "sig")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.collect_list(F.when(F.col("place") <= SEEN, F.struct("sig", "n", "bits"))).over(whole)
    near = F.filter("first", lambda s: (s["sig"] != F.col("sig")) & may_be_alike(F.col, s.getItem, threshold))
    for step in range(bands * rows - rows):
        held = left.withColumn("place", F.row_number().over(order)).withColumn("first", first).withColumn("near", near["sig"])
        held = held.select("sig", "n", "bits", "band", "bucket", F.slice("near", 1, FIRST).alias("near"),
                           ((F.col("place") > SEEN) | (F.size("near") > FIRST)).alias("more")).where("more or size(near) > 0").checkpoint()
        pairs = held.select("sig", F.explode("near").alias("other")).select(
            F.least("sig", "other").alias("sig_a"), F.greatest("sig", "other").alias("sig_b"))
        found = alike(pairs, different, threshold).select("sig_a", "sig_b").checkpoint()
        links.append(found)
        linked = found.select(F.explode(F.array("sig_a", "sig_b")).alias("sig")).distinct()
        value = _minhash("tokens", (F.col("band") * rows + rows + step) % (bands * rows))
        more = held.where("more").join(linked, "sig", "left_anti")
        different = different.join(more, "sig", "left_semi").checkpoint()
        left = more.join(different, "sig").select("sig", "n", "bits", "band", F.xxhash64("bucket", value).alias("bucket")).checkpoint()
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, links).toDF("a", "b")


def near_duplicates(posts: DataFrame, threshold: float = 0.6, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``id_a < id_b`` pairs of posts whose token-set Jaccard similarity is at least ``threshold``.

    Copies of one text give every pair among them; :func:`near_duplicate_groups`
    gives one row per post instead.
    """
    sets = token_sets(posts).withColumn("sig", F.xxhash64("tokens")).persist()
    scored = similar_sets(sets, threshold, bands, rows)
    ids = sets.select("sig", "id")
    # Pairs across two similar sets, then pairs of copies of the same set.
    across = (
        scored.join(ids.withColumnRenamed("sig", "sig_a").withColumnRenamed("id", "ia"), "sig_a")
        .join(ids.withColumnRenamed("sig", "sig_b").withColumnRenamed("id", "ib"), "sig_b")
        .select(F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "similarity")
    )
    same = (
        ids.alias("x").join(ids.alias("y"), "sig").where(F.col("x.id") < F.col("y.id"))
        .select(F.col("x.id").alias("id_a"), F.col("y.id").alias("id_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(same)


def near_duplicate_groups(posts: DataFrame, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``id, group_id, posts`` of every post in a group of two or more with nearly the same wording.

    Equal token sets always share a group; others do when steps of at least
    ``threshold`` similarity lead from one to the other.  The search runs over
    different token sets and links each to a few others, so the rows grow with the
    posts and not with their pairs.
    """
    checkpoint_root(posts.sparkSession)
    sets = token_sets(posts).withColumn("sig", F.xxhash64("tokens")).checkpoint()
    of = connected_components(group_links(sets, threshold, bands, rows)).select(F.col("user").alias("sig"), "community")
    named = sets.join(of, "sig", "left").select("id", F.coalesce("community", "sig").alias("community"))
    groups = named.groupBy("community").agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("posts")).where("posts > 1")
    return named.join(groups, "community").select("id", "group_id", "posts")
