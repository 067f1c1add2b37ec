"""The raw lake (by UTC ingest hour) and the cleaned lake (by ingest day, then event hour).

Raw layout:      ``<root>/write=<name>/year=YYYY/month=MM/day=DD/hour=HH/*.parquet``
Cleaned layout:  ``<root>/write=<name>/ingest_date=YYYY-MM-DD/year=Y/month=M/day=D/hour=H/*.parquet``

The log in :mod:`postlake.sources.commits` names the folders that count, so streams
and scheduled jobs can write one lake together.  Schemas are declared, never
inferred per file, so a batch whose first record lacks a field cannot change the
lake's columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postlake.schemas import CLEANED_POST, INGEST_PARTS, POST_RECORD, RAW_POST
from postlake.sources import commits

RECORD_COLUMNS = [f.name for f in POST_RECORD.fields]
EVENT_PARTS = ["year", "month", "day", "hour"]


def _padded_parts(df: DataFrame) -> DataFrame:
    """Zero-padded partition values (``month=03``); they read back as integers."""
    return df.withColumns({
        "year": F.lpad(F.col("year").cast("string"), 4, "0"),
        "month": F.lpad(F.col("month").cast("string"), 2, "0"),
        "day": F.lpad(F.col("day").cast("string"), 2, "0"),
        "hour": F.lpad(F.col("hour").cast("string"), 2, "0"),
    })


def with_ingest_hour(records: DataFrame, landed_at: str = "landed_at") -> DataFrame:
    """Raw rows: the record columns and the UTC hour of the batch's landing time."""
    return records.select(*RECORD_COLUMNS, *[getattr(F, part)(landed_at).alias(part) for part in ("year", "month")],
                          F.dayofmonth(landed_at).alias("day"), F.hour(landed_at).alias("hour"))


def remove_raw(spark: SparkSession, root: str, ids: DataFrame) -> None:
    """Remove the posts in ``ids`` from the raw lake."""
    commits.without_ids(spark, root, ids, RAW_POST, INGEST_PARTS, lambda rows: put_raw(rows, root))


def remove_cleaned(spark: SparkSession, root: str, ids: DataFrame) -> None:
    """Remove the posts in ``ids`` from the cleaned lake."""
    commits.without_ids(spark, root, ids, CLEANED_POST, ["ingest_date", *EVENT_PARTS], lambda rows: put_cleaned(rows.select(*CLEANED_POST.names), root))


def put_raw(rows: DataFrame, root: str) -> list[str]:
    """Write raw rows by ingest hour and return their folders, which a commit makes part of the lake.

    Rows of one hour gather in few files, but a large hour is split over tasks.
    """
    return commits.put(_padded_parts(rows.select(*RAW_POST.names)).hint("rebalance", *INGEST_PARTS), root, INGEST_PARTS)


def put_merged(rows: DataFrame, root: str, mark: str) -> list[str]:
    """Write raw rows as they are dealt to tasks: one file for each hour in a task."""
    return commits.put(_padded_parts(rows.select(*RAW_POST.names)), root, INGEST_PARTS, mark=mark)


def write_raw(rows: DataFrame, root: str, writer: str, batch: int = 0) -> bool:
    """Land raw rows under their ingest hour; false, and nothing written, if the writer's batch has landed before."""
    spark = rows.sparkSession
    if commits.snapshot(spark, root).has(writer, batch):
        return False
    added = put_raw(rows, root)
    return commits.commit(spark, root, lambda now: (added, ()), writer, batch)


def read_raw_folders(spark: SparkSession, root: str, folders: Iterable[str]) -> DataFrame:
    """The rows in some folders of the raw lake, with the name ``write`` that each was written under."""
    schema = StructType([*RAW_POST.fields, StructField("write", StringType())])
    return commits.read_folders(spark, root, folders, schema).select(*schema.names)


def read_raw_lake(spark: SparkSession, root: str) -> DataFrame:
    """The whole raw lake with its ingest partition columns."""
    return read_raw_folders(spark, root, commits.snapshot(spark, root).live).drop("write")


def ingest_day(raw: DataFrame, day: dt.date | str) -> DataFrame:
    """The rows of one ingest day; on a lake only that day's folders are listed and read."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return raw.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))


def scan_flat(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file below ``root`` as post records, without partition columns."""
    return (
        spark.read.schema(POST_RECORD)
        .option("recursiveFileLookup", "true")
        .parquet(root)
    )


def put_cleaned(cleaned: DataFrame, root: str) -> list[str]:
    """Write cleaned rows by ingest day and event hour and return their folders, which a commit makes part of the lake.

    There are thousands of such hours, each with a small part of the rows, so they are
    spread over a fixed number of tasks and not gathered by size.
    """
    parts = ["ingest_date", *EVENT_PARTS]
    tasks = int(cleaned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return commits.put(cleaned.repartition(tasks, *parts), root, parts)


def replace_cleaned_days(cleaned: DataFrame, root: str, days: Iterable[dt.date] | None = None) -> None:
    """Put cleaned rows in place of all that the lake holds of ``days``, in one step; other days stay untouched.

    By default every day is replaced, so that none is left of a lake cleaned anew.
    """
    added = put_cleaned(cleaned, root)
    names = None if days is None else {d.isoformat() for d in days}
    commits.commit(cleaned.sparkSession, root, lambda now: (
        added, [f for f in now.live if names is None or commits.value(f, "ingest_date") in names]))


def append_cleaned(cleaned: DataFrame, root: str, writer: str, batch: int) -> None:
    """Add cleaned rows to their days, unless the writer's batch has been added before."""
    if not commits.snapshot(cleaned.sparkSession, root).has(writer, batch):
        added = put_cleaned(cleaned, root)
        commits.commit(cleaned.sparkSession, root, lambda now: (added, ()), writer, batch)


def read_cleaned_lake(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned lake with ingest_date and event parts from its directories."""
    return commits.read_folders(spark, root, commits.snapshot(spark, root).live, CLEANED_POST).select(*CLEANED_POST.names)
