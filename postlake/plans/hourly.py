"""One scheduled run: collect, drain and land, clean the day, export, score and upsert.

Stages run in order inside one Spark application; a stage starts only after
the previous one succeeded, and one that fails is tried again after a pause.
Finished stages are on record, so an application that was stopped goes on where it was.
Every store is left updated: topic, raw lake, cleaned lake, serving table and
sentiment table.  Rerunning with the same run time yields the same sentiment
table: draining is checkpointed, cleaning replaces the day, export replaces
the serving rows and the upsert rewrites labels from the same inputs.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlake.operators.merge import as_stored
from postlake.operators.sentiment import lexicon_model_factory
from postlake.plans import jobs
from postlake.functions.text import stop_word_list
from postlake.schemas import SENTIMENT, SERVING_POST
from postlake.sources import commits, keyed, lake, topic
from postlake.sources.files import matching
from postlake.tables import read_table

RETRY_DELAY_SECONDS = 300
CAP = 1000


@dataclass(frozen=True)
class Stores:
    topic: str
    raw_lake: str
    quarantine: str
    drain_checkpoint: str
    cleaned_lake: str
    serving: str
    sentiment: str
    runs: str

    @classmethod
    def under(cls, root: str) -> "Stores":
        r = root.rstrip("/")
        return cls(f"{r}/topic", f"{r}/raw", f"{r}/quarantine", f"{r}/drain-checkpoint",
                   f"{r}/cleaned", f"{r}/serving", f"{r}/sentiment", f"{r}/runs")

    def seed(self, spark: SparkSession, data_dir: str) -> None:
        """Load the stores' starting contents from a folder of tables."""
        read_table(spark, data_dir, "post_messages").write.parquet(self.topic)
        raw = read_table(spark, data_dir, "raw_posts")
        lake.write_raw(raw, self.raw_lake, "seed")
        words = stop_word_list(read_table(spark, data_dir, "stop_words"))
        jobs.backfill_cleaned_lake(raw, self.cleaned_lake, words)
        keyed.replace_table(as_stored(read_table(spark, data_dir, "sentiment_current")), self.sentiment)


def hourly_run(spark: SparkSession, stores: Stores, run_time: dt.datetime, keywords: list[str],
               stop_words: list[str], source_posts: DataFrame, make_model=lexicon_model_factory,
               retries: int = 1, retry_delay: float = RETRY_DELAY_SECONDS) -> DataFrame:
    """Run the stages in order and return the sentiment table.

    A stage that fails is tried again after ``retry_delay`` seconds, up to
    ``retries`` times.  ``stores.runs`` keeps a record of each stage that is done, and
    a later call with the same run time skips those.  A run that dies after its last
    write of a stage but before the record repeats that stage: the topic then holds
    some messages twice, which leave one serving row as any repeated delivery does.
    """
    at = run_time.astimezone(dt.timezone.utc)
    as_of = at.date()
    stages = {
        "collect": lambda: jobs.collect_posts(source_posts, keywords, stores.topic, as_of, CAP),
        "drain": lambda: jobs.drain_topic_to_raw_lake(topic.stream_messages(spark, stores.topic), stores.raw_lake,
                                                      stores.quarantine, stores.drain_checkpoint, run_time),
        "clean": lambda: jobs.clean_ingest_day(lake.read_raw_lake(spark, stores.raw_lake), stores.cleaned_lake, as_of, stop_words),
        "export": lambda: jobs.export_serving_table(spark, stores.cleaned_lake, stores.serving),
        "score": lambda: jobs.score_sentiment_upsert(spark, keyed.read_latest(spark, stores.serving, SERVING_POST), stores.sentiment, make_model),
    }
    for name, stage in stages.items():
        record = f"{stores.runs}/{at:%Y%m%dT%H%M%S}/{name}"
        if matching(spark, record):
            continue
        for attempt in range(retries + 1):
            try:
                stage()
                commits.create(spark, record, dt.datetime.now(dt.timezone.utc).isoformat())
                break
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(retry_delay)
    return keyed.read_latest(spark, stores.sentiment, SENTIMENT)
