"""Streams equal their batch form, and a restart over new files adds only the new rows."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from postlake.functions.text import stop_word_list
from postlake.operators.merge import apply_updates
from postlake.operators.posts import clean_rows
from postlake.schemas import SENTIMENT
from postlake.sources import keyed, lake
from postlake.streaming import state
from postlake.tables import read_table


def _split(df, path, parts):
    """Write a table as several files in a landing folder, one file per part."""
    for i in range(parts):
        df.where(F.pmod(F.hash(*df.columns[:1]), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(path)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_label_upserts_stream_equals_batch(spark, sf0001, scratch):
    cur = read_table(spark, sf0001, "sentiment_current")
    ups = read_table(spark, sf0001, "sentiment_updates")
    _split(ups, f"{scratch}/updates", 3)
    state.seed_label_table(cur, f"{scratch}/table")
    q = state.start_label_upserts(spark, f"{scratch}/updates", f"{scratch}/table", f"{scratch}/ck",
                                  max_files_per_trigger=1)
    q.awaitTermination()
    got = keyed.read_latest(spark, f"{scratch}/table", SENTIMENT)
    want = apply_updates(cur, ups).select("id", "sentiment")
    assert _rows(got) == _rows(want)


def test_clean_stream_equals_backfill(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "raw_posts")
    words = stop_word_list(read_table(spark, sf0001, "stop_words"))
    _split(raw, f"{scratch}/landing", 2)
    q = state.start_clean_raw_lake(spark, f"{scratch}/landing", words, f"{scratch}/cleaned", f"{scratch}/ck")
    q.awaitTermination()
    q = state.start_clean_raw_lake(spark, f"{scratch}/landing", words, f"{scratch}/cleaned", f"{scratch}/ck")
    q.awaitTermination()
    got = lake.read_cleaned_lake(spark, f"{scratch}/cleaned")
    assert _rows(got) == _rows(clean_rows(raw, words))
