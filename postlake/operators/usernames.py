"""Refill usernames that raw rows lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.schemas import INGEST_PARTS


def refilled_hours(raw: DataFrame, source_posts: DataFrame) -> DataFrame:
    """All rows of those landed hours in which a null username can be refilled, with it refilled.

    ``raw`` has a column ``write`` beside the raw columns, which tells apart what landed
    in one hour.  The name comes from the
    delivery of the same post with the latest ingest hour (ties: the smallest
    name), or else from the source post.  Rows whose post has no known name keep
    their null.
    """
    latest = F.min(F.struct(*[(-F.col(p)).alias(p) for p in INGEST_PARTS], "username"))["username"]
    lost = raw.where(F.col("username").isNull() & F.col("id").isNotNull())
    seen = raw.where(F.col("username").isNotNull()).groupBy("id").agg(latest.alias("seen"))
    source = source_posts.groupBy("id").agg(F.min("user.username").alias("posted"))
    names = lost.select("id").distinct().join(seen, "id", "left").join(source, "id", "left").select(
        "id", F.coalesce("seen", "posted").alias("name")).where("name is not null")
    place = [*INGEST_PARTS, "write"]
    touched = lost.join(names, "id", "left_semi").select(*place).distinct()
    return raw.join(touched, place, "left_semi").join(names, "id", "left").withColumn(
        "username", F.coalesce("username", "name")).select(*raw.columns)
