"""Physical plans: pruning and pushdown reach the scan, text work stays in the JVM."""

from __future__ import annotations

from postlake.plans import queries
from postlake.sources import lake
from postlake.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_day_scan_prunes_partitions(spark, sf0001, scratch):
    lake.write_raw(read_table(spark, sf0001, "raw_posts"), scratch, "all")
    plan = _plan(lake.ingest_day(lake.read_raw_lake(spark, scratch), "2024-03-20"))
    line = next(l for l in plan.splitlines() if "FileScan" in l)
    assert "PartitionFilters: [" in line and "year" in line.split("PartitionFilters:")[1]
    assert "PartitionFilters: []" not in line


def test_per_post_summary_aggregates_before_shuffle(spark, sf0001):
    plan = _plan(queries.sentiment_by_keyword_query(spark, sf0001))
    assert "partial_min(struct" in plan
