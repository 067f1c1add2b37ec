"""Mix sources to target weights in blocks of words, of one length in each source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.words import word_array
from postlake.session import checkpoint_root

#: Multipliers of the index permutations: primes above any block count here, so they share no factor with it.
PRIMES = (999999999999989, 999999999999947, 999999999999883, 999999999999877, 999999999999827)
#: Texts that are numbered together in one group, and slots that are listed together.
TEXTS, SLOTS = 2_000, 50_000


def targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """``source, no, source_size, target`` of every source in the table ``source, size``.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by weight.  No target passes ``most`` times its source's
    size; the rest is shared again by weight among the others.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("no") % len(weights) + 1).cast("int"))
    sources = by_source.withColumn("no", place).withColumn("weight", weight).checkpoint()
    full, share = F.col("source_size") * most, 0.0
    while True:
        capped = F.col("weight") * share >= full
        total, stuck, free = sources.agg(
            F.sum("source_size"), F.sum(F.when(capped, full).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        level = ((total or 0) - (stuck or 0)) / free if free else share
        if level <= share:
            break
        share = level
    return sources.select("source", "no", "source_size", F.least(full, F.col("weight") * share).alias("target"))


def permuted(index: Column, n: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of ``0 .. n - 1``, chosen by ``key``, sends ``index``.

    Products are taken as decimals, since those of large sources pass 64 bits.
    """
    whole = lambda c: c.cast("decimal(18,0)")
    pick = F.element_at(F.array(*[F.lit(p) for p in PRIMES]), (F.pmod(key, F.lit(len(PRIMES))) + 1).cast("int"))
    turned = (whole(index) * whole(pick % n) % whole(n)).cast("long")
    return (turned + F.pmod(F.xxhash64(key), n)) % n


def block_length(most: int) -> Column:
    """Words in a block of a source: a hundredth of its size or target, whichever is less, from 1 up to ``most``."""
    return F.greatest(F.lit(1), F.least(F.lit(most), F.floor(F.least("source_size", "target") / 100))).cast("long")


def draw_counts(sources: DataFrame, shards: int, draws: int, seed: int) -> DataFrame:
    """``no, shard, drawn``: how often each output shard draws each source of ``no, target``.

    Every shard makes ``draws`` draws, each of a source with a chance in proportion to its
    target, so that the counts in a shard are multinomial.
    """
    total, n = sources.agg(F.sum("target"), F.count(F.lit(1))).first()
    order = Window.orderBy("no")
    share = F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, 0)) / F.lit(total or 1.0)
    upto = F.when(F.lead("no").over(order).isNull(), 1.0).otherwise(F.least(share, F.lit(1.0)))
    spans = sources.where("target > 0").select("no", upto.alias("upto")).withColumn("above", F.lag("upto", 1, 0.0).over(order))
    # Draws meet only the sources in their part of the range from 0 to 1; there are as many parts as sources.
    part = lambda at: F.least(F.floor(at * n), F.lit(n - 1))
    spans = spans.select("no", "upto", "above", F.explode(F.sequence(part(F.col("above")), part(F.col("upto")))).alias("part"))
    at = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    drawn = sources.sparkSession.range(shards * draws if total else 0).select(F.floor(F.col("id") / draws).alias("shard"), at.alias("at"))
    return drawn.withColumn("part", part(F.col("at"))).join(spans, "part").where(
        "at >= above and at < upto").groupBy("no", "shard").agg(F.count(F.lit(1)).alias("drawn"))


def draw_blocks(sources: DataFrame, block: int, shard_blocks: int, seed: int) -> DataFrame:
    """``no, shard, slot, block``: the blocks that each output shard takes.

    A source has as many slots as blocks of its mean length fit its target; the
    last block may be short.  Each shard draws how much it takes of every source,
    and a source's slots are shared out in proportion to these counts, one shard
    after the other, which holds its total to the target.  A source that no shard
    draws goes to one of them whole.  Slots run through a permutation of the
    source's blocks, and through a new one when all have been taken.
    """
    blocks = F.ceil(F.col("source_size") / F.col("length")).cast("long")
    slots = F.coalesce(F.round(F.col("target") * blocks / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long")
    total = sources.agg(F.sum("target")).first()[0] or 0
    shards = math.ceil(total / (block * shard_blocks)) or 1
    counts = draw_counts(sources, shards, math.ceil(total / shards / block), seed)
    whole = Window.partitionBy("no")
    upto = F.sum("drawn").over(whole.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    slot = lambda drawn: F.floor(F.col("slots") * drawn / F.sum("drawn").over(whole)).cast("long")
    shares = sources.withColumns({"slots": slots, "blocks": blocks}).where("slots > 0").join(counts, "no", "left").withColumns({
        "shard": F.coalesce("shard", F.pmod(F.xxhash64(F.lit(seed), "no"), F.lit(shards))), "drawn": F.coalesce("drawn", F.lit(1))})
    shares = shares.select("no", "shard", "blocks", slot(upto - F.col("drawn")).alias("first"), slot(upto).alias("end")).where("first < end")
    parts = shares.withColumn("first", F.explode(F.sequence("first", F.col("end") - 1, F.lit(SLOTS))))
    every = parts.repartition("no", "first").select("no", "shard", "blocks", F.explode(
        F.sequence("first", F.least(F.col("first") + SLOTS, "end") - 1)).alias("slot"))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    return every.select(
        "no", "shard", "slot",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "no", turn)).alias("block"))


def lay_out(sized: DataFrame) -> DataFrame:
    """Add ``begin``: how many words of the same source come before each text.

    Texts are spread over chunks; running sums within a chunk and over the chunks'
    totals give the place in the source, so that no task sorts a whole source.
    """
    chunks = sized.count() // TEXTS + 1
    dealt = sized.withColumn("chunk", F.pmod(F.xxhash64("id", "size"), F.lit(chunks)))
    before = Window.partitionBy("no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("no", "chunk").agg(F.sum("size").alias("words")).select(
        "no", "chunk", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("no", "chunk").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return dealt.withColumn("begin", F.sum("size").over(within) - F.col("size")).join(offsets, ["no", "chunk"]).withColumn(
        "begin", F.col("begin") + F.col("offset")).drop("chunk", "offset")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, block: int = 256,
                shard_blocks: int = 4096, seed: int = 7) -> DataFrame:
    """How many words of each text a mix by source weight takes.

    The words of a source, text after text, are packed into blocks of up to
    ``block`` words, shorter in small sources so that these meet their targets
    too; ``draw_blocks`` fills the output shards with them, and the blocks drawn
    are joined to the texts that they span.

    Returns ``id_col, source, size`` (words), ``source_size, target`` (of the
    source), ``taken``, repeats counted, and ``shards``, how many words each output
    shard takes, for every row.  No text is taken more
    than ``most`` times, and equal input gives an equal mix.  Null and empty
    texts have size 0; texts without a source form one source.
    """
    checkpoint_root(docs.sparkSession)
    size = F.size(word_array(F.coalesce(F.col(text), F.lit("")))).cast("long")
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), size.alias("size")).checkpoint()
    sources = targets(sizes, weights, most).withColumn("length", block_length(block)).checkpoint()
    sized = sizes.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    texts = lay_out(sized.where("size > 0"))
    times = draw_blocks(sources, block, shard_blocks, seed).groupBy("no", "block", "shard").agg(F.count(F.lit(1)).alias("times"))
    end, length = F.col("begin") + F.col("size"), F.col("length")
    pieces = texts.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("begin") / length), F.floor((end - 1) / length)))).withColumn(
        "words", F.least(end, (F.col("block") + 1) * length) - F.greatest(F.col("begin"), F.col("block") * length))
    # Spark takes the drawn blocks for a few rows, since they come from one row a source; they grow with the texts.
    drawn = pieces.join(times.hint("merge"), ["no", "block"], "left").repartition("no", "begin")
    keys = ["no", "begin", "id", "source", "size", "source_size", "target"]
    share = F.when(F.col("shard").isNotNull(), F.struct("shard", "words"))
    taken = drawn.groupBy(*keys, "shard").agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).alias("words")).groupBy(*keys).agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(share)).alias("shards"))
    columns = [F.col("id").alias(id_col), F.col("source").alias(source), "size", "source_size", "target"]
    return taken.select(*columns, "taken", "shards").union(
        sized.where("size = 0").select(*columns, F.lit(0).cast("long"), F.array().cast("array<struct<shard:long,words:long>>")))
