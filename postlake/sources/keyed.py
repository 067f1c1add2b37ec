"""A table with one row per id, kept in hash buckets that are replaced one by one.

A merge reads and rewrites only the buckets that its ids fall in.  Changes go
through the log in :mod:`postlake.sources.commits`, so merges that overlap follow one
another and lose nothing.  A database with ``MERGE`` can stand in for such a
table; see :mod:`postlake.sources.jdbc`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.sources import commits

#: Buckets of a new table; a large one takes so many that each holds about a gigabyte.
BUCKETS = 16
PARTS = ["buckets", "bucket"]


def _bucketed(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumns({"buckets": F.lit(buckets), "bucket": F.pmod(F.xxhash64("id"), F.lit(buckets))})


def _put(rows: DataFrame, root: str, buckets: int) -> list[str]:
    return commits.put(_bucketed(rows, buckets).hint("rebalance", "bucket"), root, PARTS)


def exists(spark: SparkSession, root: str) -> bool:
    return commits.snapshot(spark, root).number >= 0


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` after the last change."""
    now = commits.snapshot(spark, root)
    if now.number < 0:
        raise FileNotFoundError(f"no keyed table below {root}")
    return commits.read_folders(spark, root, now.live, schema).select(*schema.names)


def replace_table(rows: DataFrame, root: str, buckets: int = BUCKETS, writer: str | None = None, batch: int = 0) -> None:
    """Put ``rows`` in place of all that the table holds, or create it."""
    added = _put(rows, root, buckets)
    commits.commit(rows.sparkSession, root, lambda now: (added, now.live), writer, batch)


def merge_table(changes: DataFrame, root: str, merge: Callable[[DataFrame, DataFrame], DataFrame], schema: StructType,
                writer: str | None = None, batch: int = 0) -> None:
    """Replace each bucket that ids of ``changes`` fall in by ``merge(its rows, changes)``; a missing table is created.

    ``schema`` is that of the stored rows.
    """
    spark = changes.sparkSession
    if commits.snapshot(spark, root).has(writer, batch):
        return
    changes = changes.persist()

    def change(now: commits.Snapshot) -> tuple[list[str], list[str]]:
        buckets = max((int(commits.value(f, "buckets")) for f in now.live), default=BUCKETS)
        hit = {str(r.bucket) for r in _bucketed(changes.select("id"), buckets).select("bucket").distinct().collect()}
        old = [f for f in now.live if commits.value(f, "bucket") in hit]
        current = commits.read_folders(spark, root, old, schema).select(*schema.names)
        return _put(merge(current, changes), root, buckets) if hit else [], old

    try:
        commits.commit(spark, root, change, writer, batch)
    finally:
        changes.unpersist()


def remove_rows(spark: SparkSession, root: str, ids: DataFrame, schema: StructType) -> None:
    """Remove the rows of ``ids``; buckets without one stay as they are."""
    gone = ids.select("id").distinct()
    held = read_latest(spark, root, schema).join(gone, "id", "left_semi").select("id")
    merge_table(held, root, lambda rows, found: rows.join(found, "id", "left_anti"), schema)
