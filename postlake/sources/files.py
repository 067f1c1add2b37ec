"""What exists in the store that Spark reads, whatever file system it is on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob; none if its folder is missing.  Other failures raise."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return [str(f.getPath()) for f in found or []]
