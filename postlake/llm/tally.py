"""Corpus-wide totals of hashed items, handed back to the texts that hold them.

Texts are dealt to units of a few megabytes.  Each unit sends its distinct item
hashes, with how often each occurs in it, to hash buckets; a bucket adds up what
all units sent and answers every unit with the totals, in the order sent.  Hashes
travel packed in one binary value per unit and bucket: one row per item would
take several times the disk.  A frequent item leaves each unit once, so no
bucket grows with its frequency.  Where the items outweigh the texts, the buckets
can be added up in several turns, which hold only their part of the hashes on disk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.session import work_dir

#: Distinct item hashes of a unit in rising order, and the count of each.
Tally = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def in_units(docs: DataFrame, text: str, unit_bytes: int = 6_000_000) -> tuple[DataFrame, int]:
    """``docs`` with a column ``unit``, and the bits that number the hash buckets.

    The unit depends on the whole row's text and not on where the row was read,
    so a task that runs again sends the same unit.  Both the number of units and
    that of buckets follow the size of all texts.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    units = math.ceil(size / unit_bytes) + 1
    hashed = [f.name for f in docs.schema if "map<" not in f.dataType.simpleString()]
    return docs.withColumn("unit", F.pmod(F.xxhash64(*hashed), F.lit(units))), max(3, units.bit_length())


def pack(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte: all first bytes, then all second ones.

    Sorted hashes share their leading bytes with their neighbours, and small counts
    have none, which the shuffle's compression then drops.
    """
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(packed: list[bytes], dtype: type) -> np.ndarray:
    """Undo ``pack`` for several arrays and join them."""
    size = np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(np.frombuffer(p, np.uint8).reshape(size, -1).T.tobytes() for p in packed), dtype)


def totals(units: DataFrame, bits: int, tally: Tally, turn: int = 0, turns: int = 1) -> DataFrame:
    """``unit, bucket, totals``: for each unit, the totals of its items in hash order.

    Only every ``turns``-th bucket is added up, from number ``turn`` on.
    """

    def send(table: pa.Table) -> pa.Table:
        hashes, counts = tally(table)
        edges = (np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        cuts = np.append(np.searchsorted(hashes, edges), len(hashes))
        full = np.flatnonzero(np.diff(cuts))
        full = full[full % turns == turn]
        counts = counts.astype(np.uint32)
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "unit": pa.array(np.full(len(full), table["unit"][0].as_py()), pa.int64()),
            "hashes": pa.array([pack(hashes[cuts[b]:cuts[b + 1]]) for b in full], pa.binary()),
            "counts": pa.array([pack(counts[cuts[b]:cuts[b + 1]]) for b in full], pa.binary()),
        })

    def add(table: pa.Table) -> pa.Table:
        sent = table["hashes"].to_pylist()
        hashes, counts = unpack(sent, np.uint64), unpack(table["counts"].to_pylist(), np.uint32)
        _, item = np.unique(hashes, return_inverse=True)
        total = np.bincount(item, weights=counts).astype(np.int64)[item]
        ends = np.cumsum([len(x) // 8 for x in sent])
        return pa.table({
            "unit": table["unit"], "bucket": table["bucket"],
            "totals": pa.array([pack(total[e - len(x) // 8:e]) for e, x in zip(ends, sent)], pa.binary()),
        })

    sent = units.groupBy("unit").applyInArrow(send, "bucket int, unit long, hashes binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(add, "unit long, bucket int, totals binary")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that runs inside as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored_totals(units: DataFrame, bits: int, tally: Tally, turns: int) -> DataFrame:
    """What ``totals`` gives for all buckets, found in ``turns`` jobs and kept in files."""
    spark = units.sparkSession
    store = f"{work_dir(spark, 'totals')}/totals"
    with shuffles_removed(spark):
        for turn in range(turns):
            found = totals(units, bits, tally, turn, turns)
            found.write.mode("append").parquet(store)
    return spark.read.schema(found.schema).parquet(store)


def with_totals(units: DataFrame, bits: int, tally: Tally, use: Callable[[pa.Table, np.ndarray], pa.Table],
                schema: str | StructType, turns: int = 1) -> DataFrame:
    """Call ``use(rows of a unit, totals of its items in hash order)`` for every unit."""

    def answer(table: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.sort_by("bucket")
        return use(table, unpack(replies["totals"].to_pylist(), np.int64))

    replies = totals(units, bits, tally) if turns == 1 else stored_totals(units, bits, tally, turns)
    return units.groupBy("unit").cogroup(replies.groupBy("unit")).applyInArrow(answer, schema)
