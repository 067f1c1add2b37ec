"""Compaction, purging, refreshing and recovery leave every table as a full rebuild would."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlake.operators.merge import as_stored
from postlake.plans.queries import in_small_files
from postlake.schemas import RAW_POST
from postlake.sources import commits, lake

SOURCE = "id long, user struct<username:string>, rawContent string, date timestamp"


def raw_row(i, day=10, hour=1, keyword="k", text="Some text", date="2024-03-09 10:00:00+00:00", name="a"):
    return i, name, text, date, keyword, 2024, 3, day, hour


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def sources(spark, ids):
    return spark.createDataFrame([(i, ("a",), "t", dt.datetime(2024, 3, 9)) for i in ids], SOURCE)


def test_hours_of_many_small_files_are_spread_over_the_tasks(spark):
    raw = spark.createDataFrame([raw_row(k, day=1 + k % 20, hour=k // 20 % 10) for k in range(6000)], RAW_POST)
    dealt = in_small_files(raw).withColumn("task", F.spark_partition_id())
    assert rows(dealt.drop("task")) == rows(raw)
    assert {r.n for r in dealt.groupBy("day", "hour").agg(F.count_distinct("task").alias("n")).collect()} == {3}
    assert max(r["count"] for r in dealt.groupBy("task").count().collect()) < 6000 / 8


@pytest.mark.parametrize("few", [0, 10])
def test_few_deleted_posts_are_found_without_a_shuffle_of_the_lake(spark, scratch, monkeypatch, capsys, few):
    made = [raw_row(k % 9, hour=k % 3) for k in range(90)] + [raw_row(None)]
    lake.write_raw(spark.createDataFrame(made, RAW_POST), scratch, "landed")
    real = lake.put_raw
    monkeypatch.setattr(commits, "FEW_IDS", few)
    monkeypatch.setattr(lake, "put_raw", lambda rows, root: rows.explain() or real(rows, root))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lake.remove_raw(spark, scratch, spark.createDataFrame([(1,), (4,), (4,), (None,)], "id long"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ("SortMergeJoin" in capsys.readouterr().out) == (few == 0)
    assert rows(lake.read_raw_lake(spark, scratch)) == Counter(r for r in made if r[0] not in (1, 4))
