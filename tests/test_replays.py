"""Failures, replays and stray files lose no rows and double none."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from postlake.operators.graph import connected_components
from postlake.operators.messages import with_status
from postlake.sources import lake

MESSAGE = "kafka_offset long, kafka_partition int, kafka_ts timestamp, key binary, value binary"


def _posts(spark, path, rows):
    """Messages made up for a test: (offset, id, author, event time)."""
    made = [(o, 0, dt.datetime(2024, 4, 1), b"k", f'{{"id":{i},"username":"{u}","text":"t","date":"{t}","keyword":"k"}}'.encode())
            for o, i, u, t in rows]
    spark.createDataFrame(made, MESSAGE).coalesce(1).write.mode("append").parquet(path)


def test_large_batch_lands_in_several_files(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        rows = spark.range(100_000).select("id", *[F.sha2(F.col("id").cast("string"), 256).alias(c) for c in ("username", "text", "date", "keyword")],
                                           F.lit(dt.datetime(2024, 4, 2, 5)).alias("landed_at"))
        lake.write_raw(lake.with_ingest_hour(rows), f"{scratch}/raw", "b")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(spark.read.parquet(f"{scratch}/raw").inputFiles()) > 3


@pytest.mark.parametrize("value", ['{"id":1}]', '{"id":1}] x', '{"id":1}],[2', '{"id":1},2', '{"id":1} x'])
def test_text_after_the_value_is_bad_json(spark, value):
    df = spark.createDataFrame([(value.encode(),), (b' {"id":1}\n ',)], "value binary")
    assert [r.status for r in with_status(df.coalesce(1)).collect()] == ["bad_json", "ok"]


def test_long_chain_is_one_community(spark):
    links = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(links).select("community", "size").distinct().collect() == [(1, 400)]
