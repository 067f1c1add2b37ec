"""Derived forms of the raw lake: cleaned rows, serving rows and per-post summaries.

Per-post questions ("each post counted once per keyword that found it") are
answered from one aggregation keyed by id that yields, per post, its chosen
delivery and the set of keywords that found it.  A post's keyword set is
bounded by the configured keyword list, and the aggregate runs a partial step
before the shuffle, so hot ids and hot keywords stay cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import clean_text, remove_stopwords
from postlake.functions.times import date_parts, ingest_date, ingest_hour_start, parse_event_time
from postlake.schemas import CLEANED_POST, POST_RECORD, SERVING_POST

CLEANED_COLUMNS = [f.name for f in CLEANED_POST.fields]
SERVING_COLUMNS = [f.name for f in SERVING_POST.fields]


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """Equal deliveries of a post as one raw row, under their latest ingest hour.

    A post is delivered again each hour that a search finds it, so this leaves far
    fewer rows to clean.  Per-post choices prefer the latest delivery and lose nothing.
    """
    landed = raw.groupBy(*[f.name for f in POST_RECORD.fields]).agg(F.max(ingest_hour_start()).alias("landed"))
    return landed.withColumns(date_parts("landed")).drop("landed")


def clean_rows(raw: DataFrame, stop_words: list[str], keep_raw: bool = False) -> DataFrame:
    """One cleaned row per raw row, repeats kept (map-only, JVM expressions only).

    ``text`` is cleaned in place, ``cleaned_text`` drops stop words (never
    null), ``date`` is parsed (null if it does not parse, row kept), event
    parts are its UTC parts, ``ingest_date`` comes from the ingest partition.
    With ``keep_raw`` the raw text and date string and the ingest hour start
    are kept as ``raw_text``, ``raw_date`` and ``ingest_hour``.
    """
    base = raw.select(
        "id", "username", "keyword",
        F.col("text").alias("raw_text"),
        F.col("date").alias("raw_date"),
        clean_text("text").alias("text"),
        parse_event_time("date").alias("date"),
        ingest_date().alias("ingest_date"),
        *([ingest_hour_start().alias("ingest_hour")] if keep_raw else []),
    )
    out = base.withColumn("cleaned_text", remove_stopwords("text", stop_words)).withColumns(
        date_parts("date")
    )
    extra = ["raw_text", "raw_date", "ingest_hour"] if keep_raw else []
    return out.select(*CLEANED_COLUMNS, *extra)


def clean_some_days(raw: DataFrame, stop_words: list[str]) -> DataFrame:
    """Clean raw rows that are only some ingest days of a larger input.

    Files in order of arrival hold such days side by side, so that few tasks would read
    and clean them.  Moving the rows costs far less than cleaning them, so they are dealt
    to all tasks first.
    """
    return clean_rows(raw.repartition(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))), stop_words)


def serving_order(prefix: str = "") -> list[Column]:
    """Latest ingest day first, then smallest keyword, username, cleaned text, date."""
    p = prefix
    return [
        -F.datediff(F.col(f"{p}ingest_date"), F.lit("1970-01-01").cast("date")),
        F.col(f"{p}keyword"), F.col(f"{p}username"), F.col(f"{p}cleaned_text"), F.col(f"{p}date"),
    ]


def unique_order() -> list[Column]:
    """Latest ingest hour first, then smallest keyword, username, raw text, raw date."""
    return [-F.unix_micros(F.col("ingest_hour")), F.col("keyword"), F.col("username"),
            F.col("raw_text"), F.col("raw_date")]


def serving_rows(cleaned: DataFrame) -> DataFrame:
    """The keyed serving table: one conformed row per post id.

    Eight columns in the serving order and types; null ids are dropped.
    """
    payload = ["username", "cleaned_text", "date", "keyword", "year", "month", "day"]
    best = F.min(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(serving_order())], *payload)).alias("b")
    return (
        cleaned.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(best)
        .select("id", *[F.col(f"b.{c}").alias(c) for c in payload])
        .select(*[F.col(f.name).cast(f.dataType) for f in SERVING_POST.fields])
    )


def post_summary(cleaned_with_raw: DataFrame, serving: bool = True, unique: bool = True,
                 keywords: bool = True) -> DataFrame:
    """Per post id: its serving row (``s``), its chosen raw delivery (``u``) and keyword set.

    Input is :func:`clean_rows` with ``keep_raw=True``.  ``s`` has the serving
    columns; ``u`` has the raw ``username, text, date, keyword`` of the
    delivery :func:`postlake.operators.dedup.unique_posts_by_id` keeps, plus its
    parsed event time as ``ts``.
    """
    aggs = []
    if serving:
        payload = ["username", "cleaned_text", "date", "keyword", "year", "month", "day"]
        aggs.append(F.min(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(serving_order())],
                                   *payload)).alias("s"))
    if unique:
        aggs.append(F.min(F.struct(
            *[o.alias(f"o{i}") for i, o in enumerate(unique_order())],
            F.col("username").alias("username"), F.col("raw_text").alias("text"),
            F.col("raw_date").alias("date"), F.col("keyword").alias("keyword"),
            F.col("date").alias("ts"),
        )).alias("u"))
    if keywords:
        aggs.append(F.collect_set("keyword").alias("keywords"))
    return cleaned_with_raw.where(F.col("id").isNotNull()).groupBy("id").agg(*aggs)


def keyword_pairs(summary: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per distinct (keyword, post) with the chosen per-post columns."""
    return summary.select(F.explode("keywords").alias("keyword"), "id", *cols)
