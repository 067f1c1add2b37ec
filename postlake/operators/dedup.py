"""One row per key with an explicit, total preference order.

Implemented as a grouped ``min`` over a struct of sort keys and payload rather
than a ``row_number`` window: the aggregate runs a partial (map-side) step
before the shuffle, so a key delivered millions of times leaves each input
partition as a single row instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.schemas import INGEST_PARTS


def first_per_key(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """Keep, per ``key``, the row that sorts first by ``order`` (ascending, nulls first).

    Struct comparison is field by field with nulls first, which matches an
    ascending ``ORDER BY ... NULLS FIRST``; strings compare by code point.
    To prefer larger values, pass a negated numeric key.
    """
    payload = [F.col(c).alias(c) for c in columns if c != key]
    keys = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*keys, *payload)).alias("__best")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(best).select(
        key, *[F.col(f"__best.{c}").alias(c) for c in columns if c != key]
    ).select(*columns)


def unique_posts_by_id(raw: DataFrame) -> DataFrame:
    """One delivery per post id: latest ingest hour, then smallest keyword,
    username, text and date (nulls first)."""
    order = [-F.col(c) for c in INGEST_PARTS] + [F.col(c) for c in ("keyword", "username", "text", "date")]
    return first_per_key(raw, "id", order, raw.columns)
