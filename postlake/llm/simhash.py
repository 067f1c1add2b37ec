"""Find near copies by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.words import as_bytes
from postlake.operators.graph import connected_components
from postlake.session import checkpoint_root

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BLOCK = 50_000
EVEN, ODD = 0x5555555555555555, -0x5555555555555556


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text over its word shingles, repeats included, as a signed 64-bit number.

    A bit is set if more than half of the shingles' XXH64 hashes have it set.  A
    text of fewer words is one shingle; without words the fingerprint is zero.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for begin in range(0, n, BLOCK):
        part = words[begin:min(begin + BLOCK, n) + shingle - 1]
        runs = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in runs], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text: str, shingle: int) -> DataFrame:
    """``id, digest, fp``: a digest tells apart rows that share an id."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = pa.array([fingerprint(t, shingle) for t in as_bytes(b["text"])], pa.int64())
            yield pa.RecordBatch.from_arrays([b["id"], b["digest"], made], ["id", "digest", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    return rows.mapInArrow(each, f"id {rows.schema['id'].dataType.simpleString()}, digest long, fp long")


def segment_counts(fp: Column) -> Column:
    """Set bits of each two-bit segment, written in unary within the segment (00, 01, 11).

    The Manhattan distance of two such vectors is the number of bits in which
    they differ.  It never exceeds the distance of the fingerprints themselves.
    """
    some = (fp.bitwiseOR(F.shiftrightunsigned(fp, 1))).bitwiseAND(F.lit(EVEN))
    both = (fp.bitwiseAND(F.shiftleft(fp, 1))).bitwiseAND(F.lit(ODD))
    return some.bitwiseOR(both)


def close_pairs(fps: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a, b`` of the distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits.

    Fingerprints become points of segment counts.  The segments split into so
    many parts that close points are at most one step apart in one part.  Each
    part is a grid: a point sits in its own cell and visits that cell and those
    one step up, so an equi-join on cells finds every pair within range.  The
    Manhattan distance over all segments drops most candidates, and the bits
    themselves decide.
    """
    parts = max_bits // 2 + 1
    cuts = [32 * k // parts for k in range(parts + 1)]
    bit = lambda k: F.lit((1 << k) - (1 << 64) * (k == 63))
    points = fps.select("fp", segment_counts(F.col("fp")).alias("at"))
    homes, visits = [], []
    for k, (begin, end) in enumerate(zip(cuts, cuts[1:])):
        mask = sum(3 << 2 * s for s in range(begin, end))
        mask = F.lit(mask - (1 << 64) * (mask >> 63))
        at = F.col("at")
        up = [F.when(at.bitwiseAND(bit(2 * s)) == 0, at.bitwiseOR(bit(2 * s)))
              .when(at.bitwiseAND(bit(2 * s + 1)) == 0, at.bitwiseOR(bit(2 * s + 1))) for s in range(begin, end)]
        homes.append(F.struct(F.lit(k).alias("part"), at.bitwiseAND(mask).alias("cell")))
        visits += [F.struct(F.lit(k).alias("part"), x.bitwiseAND(mask).alias("cell")) for x in [at, *up]]
    home = points.select(F.col("fp").alias("b"), F.col("at").alias("b_at"), F.explode(F.array(*homes)).alias("c"))
    visit = points.select(F.col("fp").alias("a"), F.col("at").alias("a_at"), F.explode(F.array(*visits)).alias("c"))
    found = visit.where("c.cell is not null").select("a", "a_at", "c.*").join(
        home.select("b", "b_at", "c.*"), ["part", "cell"])
    return found.where(
        (F.col("a") != F.col("b"))
        & (F.bit_count(F.col("a_at").bitwiseXOR(F.col("b_at"))) <= max_bits)
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    ).select("a", "b")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``id_col, digest, fingerprint, component_id`` for every row of ``docs``.

    Texts link when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id reachable over links.  Equal fingerprints
    count once in the search, so a text copied a million times costs one point.
    ``fingerprint`` has 16 hexadecimal digits and ``digest`` is a hash of the text.
    Null and empty texts have fingerprint zero and link like any other.  Rows
    with a null id take part; a group of only such rows has a null id.
    """
    checkpoint_root(docs.sparkSession)
    marks = fingerprints(docs, id_col, text, shingle).checkpoint()
    distinct = marks.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    linked = connected_components(close_pairs(distinct, max_bits)).select(F.col("user").alias("fp"), "community")
    named = distinct.join(linked, "fp", "left").select("fp", "first", F.coalesce("community", "fp").alias("community"))
    smallest = named.groupBy("community").agg(F.min("first").alias("component_id"))
    group = named.join(smallest, "community").select("fp", "component_id")
    return marks.join(group, "fp").select(
        F.col("id").alias(id_col), "digest", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                     shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id."""
    groups = near_copies(docs, id_col, text, shingle, max_bits)
    alone = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    kept = groups.groupBy("component_id", alone).agg(F.min(F.struct(F.col(id_col).alias("_id"), F.col("digest").alias("_digest"))).alias("k")).select("k.*")
    same = docs[id_col].eqNullSafe(kept["_id"]) & (F.xxhash64(docs[text]) == kept["_digest"])
    # Rows that repeat in full all match; they are side by side after the join.
    return docs.join(kept, same).dropDuplicates(["_id", "_digest"]).select(*[docs[c] for c in docs.columns])
