"""Find passages of benchmark items in training texts by a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.session import checkpoint_root, work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark tables above this size are joined by a shuffle instead of being sent to every task.
BROADCAST_BYTES = 100_000_000


def terms(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda x: x != "")


def phrases(items: DataFrame, width: int, id_col: str, text: str) -> DataFrame:
    """``phrase, terms, items``: every distinct window of the items, and the items that hold it."""
    split = items.select(F.col(id_col).cast("string").alias("item"), terms(F.coalesce(F.col(text), F.lit(""))).alias("t"))
    windows = split.where(F.size("t") > 0).select("item", F.explode(F.expr(
        f"if(size(t) <= {width}, array(t), transform(sequence(1, size(t) - {width - 1}), i -> slice(t, i, {width})))")).alias("terms"))
    return windows.groupBy("terms").agg(F.collect_set("item").alias("items")).select(
        F.monotonically_increasing_id().alias("phrase"), "terms", "items")


def known(small: DataFrame) -> DataFrame:
    """``small`` marked for broadcast if its rows take few bytes; a larger table is left to a shuffled join."""
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(small) if size <= BROADCAST_BYTES else small


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text: str = "text",
                  item_col: str = "item_id", anchors: int = 2, slack: int = 0) -> DataFrame:
    """Add to ``docs`` what each text shares with the benchmark ``items``.

    The index stores document and position of every benchmark term in the texts.
    For each window of ``width`` terms (a shorter item is one window), the
    ``anchors`` rarest terms' lists are shifted by their place in the window and
    intersected.  What remains is compared term by term: an equal run is a phrase
    match.  A proximity match has the window's terms up to ``slack`` places after
    where an equal run would have them, and may lack ``slack`` of them, but no more
    than a fifth: so it still holds after as many words were put in, left out or
    replaced.  One more rare term is looked up for each that may be lacking, so
    that enough of them remain to find it.

    New columns, which replace those of the same names: ``n_words``; ``passages``
    and ``near`` (arrays of ``begin``, ``length``, ``items``) for phrase and
    proximity matches; ``n_hit``, words in passages; ``hit_items``, sorted as
    strings; ``near_items``, those with proximity matches only.  Null and empty texts have no
    words, null item ids are left out of the items, rows that repeat get the
    same answer, and an empty table on either side gives no matches.
    """
    checkpoint_root(docs.sparkSession)
    sought = phrases(items, width, item_col, text).checkpoint()
    lost = f"least({slack}, size({{}}) div 5)"
    placed = sought.select("phrase", F.expr(lost.format("terms")).alias("lost"), F.posexplode("terms").alias("place", "term"))
    vocabulary = placed.groupBy("term").agg(F.min("phrase").alias("any")).select(
        "term", F.monotonically_increasing_id().alias("term_id")).checkpoint()
    of = F.xxhash64(F.col(id_col), F.col(text))

    store = f"{work_dir(docs.sparkSession, 'postings')}/terms"
    docs.select(of.alias("doc"), F.posexplode(terms(F.col(text))).alias("at", "term")).join(
        known(vocabulary), "term").select("term_id", "doc", "at").write.parquet(store)
    postings = docs.sparkSession.read.parquet(store)

    seen = vocabulary.join(postings.groupBy("term_id").count(), "term_id", "left")
    ranked = placed.groupBy("phrase", "lost", "term").agg(F.min("place").alias("place")).join(seen, "term").groupBy("phrase", "lost").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "term_id", "place"))).alias("all"))
    # Terms that no text holds are lacking everywhere; a window with too many of them cannot occur.
    spare = ranked.withColumn("spare", F.expr("lost - size(filter(all, x -> x.n = 0))")).where("spare >= 0")
    rarest = spare.select("phrase", "spare", F.expr(f"slice(filter(all, x -> x.n > 0), 1, int({anchors} + spare))").alias("rarest")).select(
        "phrase", F.expr("greatest(1, size(rarest) - spare)").alias("needed"), F.posexplode("rarest").alias("rank", "r")).select(
        "phrase", "needed", F.expr("shiftleft(1, rank)").alias("bit"), "r.term_id", "r.place").checkpoint()
    # Each posting travels once, to its document; the shifts are compared there.
    lists = postings.join(known(rarest), "term_id").select(
        "doc", "phrase", "needed", "bit", (F.col("at") - F.col("place")).alias("begin")).where(f"begin >= -{slack}").repartition("doc")
    shifted = lists.withColumn("begin", F.explode(F.sequence(F.col("begin") - slack, "begin"))).where(f"begin >= -{slack}") if slack else lists
    met = shifted.groupBy("doc", "phrase", "begin").agg(
        F.max("needed").alias("needed"), F.bit_or("bit").alias("bits")).where("bit_count(bits) >= needed")
    spots = met.join(known(sought), "phrase").groupBy("doc").agg(
        F.collect_list(F.struct("begin", "terms", "items")).alias("_spots"))

    new = ("n_words", "passages", "near", "n_hit", "hit_items", "near_items")
    old = [c for c in docs.columns if c not in new]
    joined = docs.select(*[docs[c] for c in old], of.alias("_doc")).join(
        spots.withColumnRenamed("doc", "_doc"), "_doc", "left")
    split = joined.withColumn("_terms", terms(F.coalesce(F.col(text), F.lit(""))))
    equal = "x.begin >= 0 and slice(_terms, greatest(x.begin, 0) + 1, size(x.terms)) = x.terms"
    # An equal run is also met from up to ``slack`` places before it, which makes no other match.
    beside = f"exists(sequence(0, {slack}), d -> slice(_terms, greatest(x.begin + d, 0) + 1, size(x.terms)) = x.terms)"
    there = (f"filter(x.terms, (t, i) -> array_contains(slice(_terms, greatest(x.begin + i, 0) + 1, "
             f"greatest(0, least(x.begin + i, 0) + {slack + 1})), t))")
    close = f"not {beside} and size({there}) >= size(x.terms) - {lost.format('x.terms')}"
    shape = "x -> struct(greatest(x.begin, 0) as begin, size(x.terms) as length, x.items as items)"
    checked = split.withColumns({
        "n_words": F.size("_terms").cast("long"),
        "passages": F.expr(f"coalesce(transform(filter(_spots, x -> {equal}), {shape}), array())"),
        "near": F.expr(f"coalesce(transform(filter(_spots, x -> {close}), {shape}), array())"),
    })
    return checked.select(
        *old, "n_words", "passages", "near",
        F.expr("size(array_distinct(flatten(transform(passages, x -> sequence(x.begin, x.begin + x.length - 1)))))")
        .cast("long").alias("n_hit"),
        F.expr("sort_array(array_distinct(flatten(transform(passages, x -> x.items))))").alias("hit_items"),
        F.expr("sort_array(array_except(flatten(transform(near, x -> x.items)), flatten(transform(passages, x -> x.items))))")
        .alias("near_items"))
