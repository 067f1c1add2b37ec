"""Keyed serving and sentiment tables in a JDBC database.

* :func:`replace_rows` replaces a table's rows with ``TRUNCATE`` semantics, so
  the table keeps its definition and primary key.
* :func:`read_by_id_ranges` reads chosen columns in parallel ranges of ``id``,
  one connection per range.
* :func:`merge_labels` applies a batch of labels the same way the Parquet
  keyed table does, then replaces the rows in one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators.merge import replace_labels

BATCH_SIZE = 10_000


def replace_rows(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = BATCH_SIZE) -> None:
    (
        df.write.format("jdbc").mode("overwrite")
        .option("url", url).option("dbtable", table)
        .option("truncate", "true").option("batchsize", batch_size)
        .options(**(properties or {}))
        .save()
    )


def read_by_id_ranges(spark: SparkSession, url: str, table: str, columns: list[str], partitions: int,
                      properties: dict | None = None) -> DataFrame:
    """Columns of a table read as ``partitions`` parallel id ranges.

    The id bounds come from one small query; rows outside them cannot exist,
    so the ranges cover the table.
    """
    props = properties or {}
    bounds = (
        spark.read.format("jdbc").option("url", url)
        .option("query", f'SELECT MIN("id") AS lo, MAX("id") AS hi FROM {table}')
        .options(**props).load().first()
    )
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is None or bounds[0] is None:
        return reader.load().select(*columns)
    return (
        reader.option("partitionColumn", "id").option("lowerBound", int(bounds[0]))
        .option("upperBound", int(bounds[1]) + 1).option("numPartitions", partitions)
        .load().select(*columns)
    )


def merge_labels(spark: SparkSession, labels: DataFrame, url: str, table: str,
                 properties: dict | None = None) -> DataFrame:
    """Upsert ``id, sentiment`` labels into a JDBC table and return the merged rows.

    The merged table is computed and checkpointed before the target is
    truncated, so the write never reads the table it replaces.
    """
    props = properties or {}
    current = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props).load()
    merged = replace_labels(current.select("id", "sentiment"), labels).select("id", "sentiment").checkpoint()
    replace_rows(merged, url, table, props)
    return merged
