"""Stateful streams over the topic: counts, deduplication, sessions, label upserts, cleaning.

State lives in each query's checkpoint, so a restart resumes where it stopped
and no message is counted twice.  It grows with the posts, so executors keep it on
disk and not in memory.  Running counts are published as a log of changed
keys, of which readers keep the newest version; see :func:`add_changes`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.functions.text import clean_text, lexicon_score, model_text, remove_stopwords, score_label
from postlake.functions.times import parse_event_time
from postlake.operators.merge import apply_updates, as_stored
from postlake.operators.messages import with_status
from postlake.operators.posts import CLEANED_COLUMNS, clean_rows
from postlake.schemas import RAW_POST, SENTIMENT_UPDATE, STORED_SENTIMENT
from postlake.sources import commits, keyed, lake, topic

# Posts arrive up to about a week after they were written.
# Spark drops rows at the watermark itself, so it lies beyond the eight days that must be kept.
LATE_POSTS = "9 days"
# session_window joins posts exactly one gap apart; half an hour of silence ends a session.
SESSION_GAP = "29 minutes 59 seconds 999 milliseconds 999 microseconds"


def usable_messages(messages: DataFrame) -> DataFrame:
    """Decoded 'ok' messages of a stream with their parsed event time ``ts``."""
    decoded = with_status(messages)
    return decoded.where(F.col("status") == "ok").withColumn("ts", parse_event_time("date"))


def _state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB, unless the session names another store."""
    store = "spark.sql.streaming.stateStore"
    if spark.conf.get(f"{store}.providerClass").endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        spark.conf.set(f"{store}.rocksdb.changelogCheckpointing.enabled", "true")


def latest_per_key(changes: DataFrame, keys: list[str], keep_batch: bool = False) -> DataFrame:
    """Newest version of every key in a per-batch changelog (largest batch id wins)."""
    best = F.max(F.struct("batch_id", *[c for c in changes.columns if c not in keys and c != "batch_id"]))
    out = changes.groupBy(*keys).agg(best.alias("b")).select(*keys, "b.*")
    return out if keep_batch else out.drop("batch_id")


def add_changes(batch: DataFrame, batch_id: int, root: str, keys: list[str], schema: str, writer: str) -> None:
    """Add a batch of changed keys to the log of changes below ``root``.

    Every tenth batch also takes in the nine before it, every hundredth the ninety-nine
    before it and so on, and keeps each key's newest version.  So readers open few
    folders, and a row is written again only once per power of ten.  A replayed
    batch runs again, as its state needs, but joins the log once.
    """
    span = 1
    while (batch_id + 1) % (span * 10) == 0:
        span *= 10
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))

    def change(now: commits.Snapshot) -> tuple[list[str], list[str]]:
        old = [f for f in now.live if batch_id - span < int(commits.value(f, "write").partition("-")[0]) < batch_id]
        merged = latest_per_key(rows.unionByName(read_changes(rows.sparkSession, root, old, schema)), keys, keep_batch=True) if old else rows
        return commits.put(merged, root, [], mark=f"{batch_id}-"), old

    if not commits.commit(batch.sparkSession, root, change, writer, batch_id):
        commits.put(rows, root, [], mark="replayed-")


def read_changes(spark: SparkSession, root: str, folders: Iterable[str], schema: str) -> DataFrame:
    """The rows in some folders of a log of changes."""
    whole = StructType.fromDDL(f"{schema}, batch_id long")
    return commits.read_folders(spark, root, folders, whole).select(*whole.names)


# ------------------------------------------------------------------ keyword-hour counts

HOUR_KEYS = ["keyword", "window_start", "id"]
HOUR_COUNTS = "keyword string, window_start timestamp, id long, deliveries long"


def start_keyword_hour_counts(messages: DataFrame, changes_root: str, checkpoint: str,
                              trigger: dict | None = None):
    """Per (keyword, event hour, post) delivery counts, published as updated rows each trigger.

    Keying the state by post as well makes the distinct-post count exact.  No
    watermark: a post weeks late still counts.
    """
    _state_on_disk(messages.sparkSession)
    msgs = usable_messages(messages).where(
        F.col("id").isNotNull() & F.col("keyword").isNotNull() & F.col("ts").isNotNull()
    )
    counts = msgs.groupBy("keyword", F.date_trunc("hour", "ts").alias("window_start"), "id").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    return (
        counts.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: add_changes(
            batch, batch_id, changes_root, HOUR_KEYS, HOUR_COUNTS, f"counts {checkpoint}"))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )


def keyword_hour_counts(spark: SparkSession, changes_root: str) -> DataFrame:
    changes = read_changes(spark, changes_root, commits.snapshot(spark, changes_root).live, HOUR_COUNTS)
    latest = latest_per_key(changes, HOUR_KEYS)
    return latest.groupBy("keyword", "window_start").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"), F.count(F.lit(1)).alias("posts")
    )


# ------------------------------------------------------------------ sentiment counts

def start_sentiment_counts(messages: DataFrame, stop_words: list[str], sink: str,
                           checkpoint: str, trigger: dict | None = None):
    """First sighting of every (keyword, label, post), appended exactly once to a file sink."""
    _state_on_disk(messages.sparkSession)
    msgs = usable_messages(messages).where(
        F.col("id").isNotNull() & F.col("keyword").isNotNull()
    )
    labelled = msgs.select(
        "keyword", "id",
        score_label(lexicon_score(model_text(remove_stopwords(clean_text("text"), stop_words)))).alias("sentiment"),
    ).dropDuplicates(["keyword", "sentiment", "id"])
    return (
        labelled.writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )


def sentiment_counts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).groupBy("keyword", "sentiment").agg(F.count(F.lit(1)).alias("posts"))


# ------------------------------------------------------------------ dedup

def start_dedup_posts(messages: DataFrame, sink: str, checkpoint: str,
                      trigger: dict | None = None):
    """Emit each post once; dedup state is bounded by a nine-day event-time watermark."""
    _state_on_disk(messages.sparkSession)
    msgs = usable_messages(messages).where(
        F.col("id").isNotNull() & F.col("ts").isNotNull()
    )
    first = msgs.withWatermark("ts", LATE_POSTS).dropDuplicatesWithinWatermark(["id"])
    return (
        first.select("id", "username", "text", "date").writeStream.format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def dedup_posts(spark: SparkSession, sink: str) -> DataFrame:
    """The deduplicated posts; one delivered with dates far apart is in the sink twice and comes out once."""
    row = F.min(F.struct("date", "username", "text")).alias("p")
    return spark.read.parquet(sink).groupBy("id").agg(row).select("id", "p.username", "p.text", "p.date")


# ------------------------------------------------------------------ author sessions

def start_author_sessions(messages: DataFrame, posts_root: str, checkpoint: str, trigger: dict | None = None):
    """Record each post's first delivery; :func:`author_sessions` joins them into sessions.

    A batch writes the first delivery of its own posts, under its own id.  No post
    is too late to join two sessions, and no state grows in memory.
    """
    posts = usable_messages(messages).where(
        F.col("id").isNotNull() & F.col("username").isNotNull() & F.col("ts").isNotNull())

    def record(batch: DataFrame, batch_id: int) -> None:
        first_deliveries(batch).write.mode("overwrite").parquet(f"{posts_root}/batch={batch_id}")

    return (posts.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def first_deliveries(posts: DataFrame) -> DataFrame:
    """``id, kafka_offset, username, ts`` of each post's delivery with the smallest offset."""
    first = F.min(F.struct("kafka_offset", "username", "ts")).alias("first")
    return posts.groupBy("id").agg(first).select("id", "first.*")


def author_sessions(spark: SparkSession, posts_root: str) -> DataFrame:
    """Sessions per author: posts less than half an hour apart share one."""
    posts = first_deliveries(spark.read.parquet(posts_root))
    sessions = posts.groupBy("username", F.session_window("ts", SESSION_GAP).alias("s")).agg(F.count(F.lit(1)).alias("posts"))
    return sessions.select("username", F.col("s.start").alias("session_start"),
                           (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"), "posts")


# ------------------------------------------------------------------ label upserts

def start_label_upserts(spark: SparkSession, updates_path: str, table_root: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Merge each micro-batch of score updates into the keyed sentiment table.

    The table keeps each id's winning ``update_seq``, so an older update changes
    nothing.  A replayed batch is in the table's log already and is skipped.
    """
    updates = topic.stream_files(spark, updates_path, SENTIMENT_UPDATE, max_files_per_trigger)
    return (
        updates.writeStream.foreachBatch(lambda batch, batch_id: keyed.merge_table(
            batch, table_root, apply_updates, STORED_SENTIMENT, f"updates {checkpoint}", batch_id))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )


def seed_label_table(current: DataFrame, table_root: str) -> None:
    keyed.replace_table(as_stored(current), table_root)


# ------------------------------------------------------------------ cleaning as files land

def start_clean_raw_lake(spark: SparkSession, raw_path: str, stop_words: list[str], cleaned_root: str,
                         checkpoint: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None):
    """Clean raw files as they land and add them to the cleaned lake, each batch once.

    Scheduled cleaning may replace days of the same lake at any time.
    """
    raw = topic.stream_files(spark, raw_path, RAW_POST, max_files_per_trigger)
    cleaned = clean_rows(raw, stop_words).select(*CLEANED_COLUMNS)
    return (
        cleaned.writeStream.foreachBatch(lambda batch, batch_id: lake.append_cleaned(batch, cleaned_root, f"cleaning {checkpoint}", batch_id))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )
