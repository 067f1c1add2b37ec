"""Named queries over a data folder of input tables (``<folder>/<table>.parquet``).

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Queries
that exercise a sink (topic, lake, keyed table) write below a fresh folder of
the shared checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake import session
from postlake.functions.text import (
    clean_text,
    lexicon_score,
    model_text,
    remove_stopwords,
    score_label,
    stop_word_list,
)
from postlake.functions.times import date_parts, format_event_time, ingest_date, parse_event_time
from postlake.operators import dedup, merge, reports
from postlake.operators.messages import decode_messages as decode_op
from postlake.operators.messages import encode_messages as encode_op
from postlake.operators.messages import quarantined, status_counts, with_status
from postlake.operators.posts import clean_rows, clean_some_days, latest_deliveries, post_summary, serving_rows
from postlake.operators.sentiment import classify, lexicon_model_factory, lexicon_sentiment as lexicon_op
from postlake.schemas import INGEST_PARTS, SENTIMENT, SERVING_POST, STORED_SENTIMENT
from postlake.sources import commits, keyed, lake
from postlake.streaming.landing import land_messages, read_ingest_counts
from postlake.tables import read_table, table_path

DEFAULT_AS_OF = dt.date(2024, 3, 25)
DEFAULT_DAY = dt.date(2024, 3, 20)
DEFAULT_DRAIN_TIME = dt.datetime(2024, 4, 2, 0, 30, tzinfo=dt.timezone.utc)
DEFAULT_LAST_EXPORT = dt.date(2024, 3, 30)
DEFAULT_RECOVERY_TIME = dt.datetime(2024, 4, 1, 0, 30, tzinfo=dt.timezone.utc)
DEFAULT_RUN_TIME = dt.datetime(2024, 3, 25, 0, 30, tzinfo=dt.timezone.utc)


# ------------------------------------------------------------------ inputs

def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    session.use_utc(spark)
    return read_table(spark, d, name)


def _stop_words(spark: SparkSession, d: str) -> list[str]:
    return stop_word_list(_t(spark, d, "stop_words"))


def _cleaned(spark: SparkSession, d: str, keep_raw: bool = False) -> DataFrame:
    return clean_rows(latest_deliveries(_t(spark, d, "raw_posts")), _stop_words(spark, d), keep_raw=keep_raw)


def _serving(spark: SparkSession, d: str) -> DataFrame:
    return serving_rows(_cleaned(spark, d))


def _summary(spark: SparkSession, d: str, serving: bool = True, unique: bool = True) -> DataFrame:
    return post_summary(_cleaned(spark, d, keep_raw=True), serving=serving, unique=unique)


# ------------------------------------------------------------------ text and time

def clean_text_query(spark: SparkSession, d: str) -> DataFrame:
    posts = _t(spark, d, "source_posts")
    return posts.select("id", clean_text("rawContent").alias("text"))


def remove_stopwords_query(spark: SparkSession, d: str) -> DataFrame:
    words = _stop_words(spark, d)
    return _t(spark, d, "source_posts").select(
        "id", remove_stopwords(clean_text("rawContent"), words).alias("cleaned_text")
    )


def parse_event_time_query(spark: SparkSession, d: str) -> DataFrame:
    dates = _t(spark, d, "raw_posts").select("date").where(F.col("date").isNotNull()).distinct()
    parsed = dates.withColumn("ts", parse_event_time("date"))
    return parsed.withColumns(date_parts("ts")).select("date", "ts", "year", "month", "day", "hour")


def format_event_time_query(spark: SparkSession, d: str) -> DataFrame:
    return _t(spark, d, "source_posts").select("id", format_event_time("date").alias("date"))


# ------------------------------------------------------------------ search and collect


# ------------------------------------------------------------------ messages


def decode_messages_query(spark: SparkSession, d: str) -> DataFrame:
    return decode_op(_t(spark, d, "post_messages"))


def message_status_counts_query(spark: SparkSession, d: str) -> DataFrame:
    return status_counts(with_status(_t(spark, d, "post_messages")))


def quarantine_bad_messages_query(spark: SparkSession, d: str) -> DataFrame:
    path = session.work_dir(spark, "quarantine")
    quarantined(with_status(_t(spark, d, "post_messages"))).write.parquet(path)
    return spark.read.parquet(path)


def quarantine_reasons_by_key_query(spark: SparkSession, d: str) -> DataFrame:
    """Unusable messages per key and reason, to find the producer that sends them."""
    bad = quarantined(with_status(_t(spark, d, "producer_messages")))
    return bad.groupBy("key", "status").agg(F.count(F.lit(1)).alias("messages"))


def topic_partition_summary_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.topic_partition_summary(with_status(_t(spark, d, "post_messages")))


# ------------------------------------------------------------------ lakes

def ingest_hour_counts_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.ingest_hour_counts(_t(spark, d, "raw_posts"))


def scan_ingest_day_query(spark: SparkSession, d: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    return lake.ingest_day(_t(spark, d, "raw_posts"), day)


def scan_lake_flat_query(spark: SparkSession, d: str) -> DataFrame:
    return lake.scan_flat(spark, table_path(d, "raw_posts"))


def unique_posts_by_id_query(spark: SparkSession, d: str) -> DataFrame:
    return dedup.unique_posts_by_id(_t(spark, d, "raw_posts"))


def in_small_files(raw: DataFrame, files: int = 3) -> DataFrame:
    """Raw rows dealt so that a write leaves several files for each ingest hour, as a landing stream does.

    Hours are spread over the tasks, so that none sorts a large part of the rows.
    """
    tasks = files * int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    file = F.monotonically_increasing_id() % files
    return raw.repartitionById(tasks, F.pmod(F.xxhash64(*INGEST_PARTS) % tasks + file * (tasks // files), F.lit(tasks)).cast("int"))


def export_serving_table_query(spark: SparkSession, d: str) -> DataFrame:
    root = session.work_dir(spark, "serving")
    keyed.replace_table(_serving(spark, d), root)
    return keyed.read_latest(spark, root, SERVING_POST)


def model_input_query(spark: SparkSession, d: str) -> DataFrame:
    return export_serving_table_query(spark, d).repartitionByRange("id").select("id", model_text("cleaned_text").alias("model_text"))


def preview_rows_query(spark: SparkSession, d: str) -> DataFrame:
    raw = _t(spark, d, "raw_posts")
    first = raw.select("id").where(F.col("id").isNotNull()).distinct().orderBy("id").limit(5)
    # Only the rows of these few posts are cleaned.
    return serving_rows(clean_rows(raw.join(F.broadcast(first), "id"), _stop_words(spark, d))).orderBy("id")


# ------------------------------------------------------------------ sentiment

def lexicon_sentiment_query(spark: SparkSession, d: str) -> DataFrame:
    return lexicon_op(_serving(spark, d))


def classify_sentiment_query(spark: SparkSession, d: str) -> DataFrame:
    return classify(_serving(spark, d), lexicon_model_factory)


def upsert_sentiment_query(spark: SparkSession, d: str) -> DataFrame:
    root = session.work_dir(spark, "sentiment")
    keyed.replace_table(merge.as_stored(_t(spark, d, "sentiment_current")), root)
    keyed.merge_table(_t(spark, d, "sentiment_updates"), root, merge.apply_updates, STORED_SENTIMENT)
    return keyed.read_latest(spark, root, SENTIMENT)


def sentiment_by_keyword_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.sentiment_by_keyword(_summary(spark, d, unique=False))


def daily_sentiment_by_keyword_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.daily_sentiment_by_keyword(_summary(spark, d, unique=False))


def author_sentiment_profile_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.author_sentiment_profile(_serving(spark, d))


def unscored_posts_query(spark: SparkSession, d: str) -> DataFrame:
    ids = _t(spark, d, "raw_posts").where(F.col("id").isNotNull()).select("id").distinct()
    cur = _t(spark, d, "sentiment_current").select("id", "sentiment")
    return (
        ids.join(cur.withColumn("present", F.lit(True)), "id", "left")
        .where(F.col("sentiment").isNull())
        .select("id", F.when(F.col("present"), "null_label").otherwise("missing").alias("reason"))
    )


def orphan_sentiment_rows_query(spark: SparkSession, d: str) -> DataFrame:
    ids = _t(spark, d, "raw_posts").where(F.col("id").isNotNull()).select("id")
    return _t(spark, d, "sentiment_current").join(ids, "id", "left_anti").select("id", "sentiment")


def sentiment_label_changes_query(spark: SparkSession, d: str) -> DataFrame:
    return merge.label_changes(_t(spark, d, "sentiment_current"), _t(spark, d, "sentiment_updates"))


def evaluate_sentiment_labels_query(spark: SparkSession, d: str) -> DataFrame:
    words = _stop_words(spark, d)
    rated = _t(spark, d, "rated_posts")
    posts = _t(spark, d, "source_posts").select("id", "rawContent")
    text = model_text(remove_stopwords(clean_text("rawContent"), words))
    predicted = rated.join(posts, "id", "left").select(
        F.col("sentiment").alias("rated"), score_label(lexicon_score(text)).alias("predicted")
    )
    return predicted.groupBy("rated", "predicted").agg(F.count(F.lit(1)).alias("posts"))


# ------------------------------------------------------------------ reports

def ingest_lag_by_keyword_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.ingest_lag_by_keyword(_t(spark, d, "raw_posts"))


def late_deliveries_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.late_deliveries(_t(spark, d, "raw_posts"))


def approx_lag_quantiles_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_lag_quantiles(_t(spark, d, "raw_posts"))


def raw_quality_by_ingest_hour_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.raw_quality_by_ingest_hour(_t(spark, d, "raw_posts"))


def unparseable_dates_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.unparseable_dates(_t(spark, d, "raw_posts"))


def hourly_volume_by_keyword_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.hourly_volume_by_keyword(_t(spark, d, "raw_posts"))


def approx_distinct_authors_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_distinct_authors(_t(spark, d, "raw_posts"))


def new_posts_by_ingest_day_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.new_posts_by_ingest_day(_t(spark, d, "raw_posts"))


def deliveries_per_post_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.deliveries_per_post(_t(spark, d, "raw_posts"))


def empty_after_cleaning_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.empty_after_cleaning(_summary(spark, d, unique=False))


def retweet_share_by_keyword_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.retweet_share_by_keyword(_summary(spark, d, serving=False))


def text_length_profile_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.text_length_profile(_summary(spark, d))


def trending_keywords_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.trending_keywords(_summary(spark, d, serving=False))


def top_authors_by_keyword_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_authors_by_keyword(_summary(spark, d, serving=False))


def top_hashtags_by_keyword_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_hashtags_by_keyword(_summary(spark, d, serving=False))


def top_terms_by_keyword_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_terms_by_keyword(_summary(spark, d, unique=False))


def top_mentioned_users_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_mentioned_users(_summary(spark, d, serving=False))


def keyword_overlap_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.keyword_overlap(_summary(spark, d, serving=False, unique=False))


def author_activity_query(spark: SparkSession, d: str) -> DataFrame:
    return reports.author_activity(_summary(spark, d, serving=False))


# ------------------------------------------------------------------ streams

def _await(query) -> None:
    query.awaitTermination()


def stream_label_upserts_query(spark: SparkSession, d: str) -> DataFrame:
    from postlake.streaming import state
    session.use_utc(spark)
    w = session.work_dir(spark, "label-upserts")
    state.seed_label_table(_t(spark, d, "sentiment_current"), f"{w}/table")
    _await(state.start_label_upserts(spark, table_path(d, "sentiment_updates"), f"{w}/table",
                                     f"{w}/checkpoint"))
    return keyed.read_latest(spark, f"{w}/table", SENTIMENT)


def stream_clean_raw_lake_query(spark: SparkSession, d: str) -> DataFrame:
    from postlake.streaming import state
    session.use_utc(spark)
    w = session.work_dir(spark, "stream-clean")
    _await(state.start_clean_raw_lake(spark, table_path(d, "raw_posts"), _stop_words(spark, d),
                                      f"{w}/cleaned", f"{w}/checkpoint"))
    return lake.read_cleaned_lake(spark, f"{w}/cleaned")


# ------------------------------------------------------------------ graphs, similarity, sketches

def mention_rank_query(spark: SparkSession, d: str) -> DataFrame:
    from postlake.operators.graph import pagerank
    return pagerank(reports.mention_edges(_summary(spark, d, serving=False)))


def retweet_communities_query(spark: SparkSession, d: str) -> DataFrame:
    from postlake.operators.graph import connected_components
    return connected_components(reports.retweet_links(_summary(spark, d, serving=False)))


def near_duplicate_posts_query(spark: SparkSession, d: str) -> DataFrame:
    from postlake.operators.similarity import near_duplicates
    return near_duplicates(_serving(spark, d))


def near_duplicate_groups_query(spark: SparkSession, d: str) -> DataFrame:
    """Groups of posts with nearly the same wording, one row per post, to see campaigns of copies."""
    from postlake.operators.similarity import near_duplicate_groups
    return near_duplicate_groups(_serving(spark, d))


def approx_heavy_terms_query(spark: SparkSession, d: str) -> DataFrame:
    from postlake.operators.sketches import heavy_terms
    return heavy_terms(_serving(spark, d))


def sample_posts_per_keyword_query(spark: SparkSession, d: str, n: int = 100, seed: int = 42) -> DataFrame:
    return reports.sample_per_keyword(_summary(spark, d, serving=False, unique=False), n, seed)


# ------------------------------------------------------------------ training and the hourly run

def rated_training_rows(spark: SparkSession, d: str) -> DataFrame:
    """Rated posts with the cleaned, stop-word-free text of their source post."""
    words = _stop_words(spark, d)
    posts = _t(spark, d, "source_posts").select(
        "id", remove_stopwords(clean_text("rawContent"), words).alias("cleaned_text")
    )
    return _t(spark, d, "rated_posts").join(posts, "id")


def train_sentiment_classifier_query(spark: SparkSession, d: str) -> DataFrame:
    from pyspark.ml import PipelineModel
    from postlake.operators.sentiment import apply_classifier, train_classifier
    rated = rated_training_rows(spark, d)
    model = train_classifier(rated.where(F.col("id") % 5 != 0))
    path = session.work_dir(spark, "sentiment-model")
    model.write().overwrite().save(path)
    return apply_classifier(PipelineModel.load(path), _serving(spark, d))
