"""Landing of the topic in the raw lake, with counts per batch.

Every micro-batch is decoded, its usable records land under the batch's UTC
ingest hour and the rest are quarantined with their reason.  The lake's log keeps
the batches that have landed and Spark keeps their times in the checkpoint, so a
batch replayed after a failure adds only what is missing: no message lands twice
and none is skipped.  A bad message is just a quarantined row: it never stops the stream.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.functions.messages import STATUS_OK
from postlake.functions.times import parse_event_time
from postlake.operators.messages import quarantined, with_status
from postlake.session import use_utc
from postlake.sources import lake

FLUSH_INTERVAL = {"processingTime": "10 seconds"}
LATE_AFTER = "7 days"
COUNTS = "batch_id long, landed long, rejected long, late long"


def land_messages(messages: DataFrame, lake_root: str, quarantine_root: str, checkpoint: str,
                  trigger: dict | None = None, counts_root: str | None = None,
                  ingest_time: dt.datetime | None = None) -> StreamingQuery:
    """Start landing a stream of messages, by default one flush every ten seconds.

    The ingest hour is that of the batch, or of ``ingest_time`` if given.
    """
    use_utc(messages.sparkSession)
    landed_at = F.lit(ingest_time) if ingest_time else F.current_timestamp()
    decoded = with_status(messages).withColumn("landed_at", landed_at)
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    late = F.col("kafka_ts") > parse_event_time("date") + F.expr(f"INTERVAL {LATE_AFTER}")

    def write(batch: DataFrame, batch_id: int) -> None:
        name, ok = f"{stream}-{batch_id}", F.col("status") == STATUS_OK
        counts = [F.count_if(ok).alias("landed"), F.count_if(~ok).alias("rejected"), F.count_if(ok & late).alias("late")]
        batch, seen = batch.persist(), Observation()
        try:
            # The counts are taken while the rows are written.
            landed = lake.write_raw(lake.with_ingest_hour(batch.observe(seen, *counts).where(ok)), lake_root, stream, batch_id)
            quarantined(batch).write.mode("overwrite").parquet(f"{quarantine_root}/batch={name}")
            if counts_root:
                row = seen.get if landed else batch.agg(*counts).first().asDict()
                if row["landed"] + row["rejected"]:
                    made = batch.sparkSession.createDataFrame([(batch_id, row["landed"], row["rejected"], row["late"])], COUNTS)
                    made.coalesce(1).write.mode("overwrite").parquet(f"{counts_root}/batch={name}")
        finally:
            batch.unpersist()

    return (decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or FLUSH_INTERVAL)).start())


def read_ingest_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """``batch_id, landed, rejected, late`` of every batch; late messages came over a week after the event."""
    return spark.read.parquet(counts_root).select("batch_id", "landed", "rejected", "late")
