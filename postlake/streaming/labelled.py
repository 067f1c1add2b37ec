"""Posts with their sentiment scores, joined from two streams that arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlake.operators.messages import with_status
from postlake.sources.files import matching

POSTS = "id long, kafka_offset long, username string, text string, keyword string"
SCORES = "id long, update_seq long, sentiment string, scored_at timestamp"
PAIRS = f"{POSTS}, {SCORES.removeprefix('id long, ')}"


def recorded(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What all batches wrote below ``path`` so far; nothing before the first one."""
    return spark.read.schema(schema).parquet(path) if matching(spark, path) else spark.createDataFrame([], schema)


def first_posts(posts: DataFrame) -> DataFrame:
    """Each post as its message with the smallest offset has it."""
    return posts.groupBy("id").agg(F.min(F.struct("kafka_offset", "username", "text", "keyword")).alias("p")).select("id", "p.*")


def last_scores(scores: DataFrame) -> DataFrame:
    """Each id's score with the largest ``update_seq``, a null label included."""
    return scores.groupBy("id").agg(F.max(F.struct("update_seq", "sentiment", "scored_at")).alias("s")).select("id", "s.*")


def start_labelled_posts(messages: DataFrame, updates: DataFrame, root: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start both streams; stores, checkpoints and results lie below ``root``.

    A batch records its own side first and then publishes the pairs that its ids
    form with all that both sides have recorded.  The side that comes last sees
    both, so no pair is missed, and a replayed batch replaces what it wrote.
    """
    posts = with_status(messages).where("status = 'ok' and id is not null")
    sides = {"posts": first_posts, "scores": last_scores}

    def start(side: str, rows: DataFrame) -> StreamingQuery:
        def write(batch: DataFrame, batch_id: int) -> None:
            spark, own = batch.sparkSession, f"{root}/{side}/batch={batch_id}"
            sides[side](batch).write.mode("overwrite").parquet(own)
            ids = spark.read.parquet(own).select("id")
            known = [reduce(recorded(spark, f"{root}/{name}", schema).join(ids, "id", "left_semi"))
                     for (name, reduce), schema in zip(sides.items(), (POSTS, SCORES))]
            known[0].join(known[1], "id").write.mode("overwrite").parquet(f"{root}/pairs/batch={side}-{batch_id}")

        return (rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoints/{side}")
                .trigger(**(trigger or {"availableNow": True})).start())

    return [start("posts", posts), start("scores", updates)]


def labelled_posts(spark: SparkSession, root: str) -> DataFrame:
    """``id, username, text, keyword, sentiment, scored_at`` of every post that has a score."""
    newest = F.max(F.struct("update_seq", -F.col("kafka_offset"), "username", "text", "keyword", "sentiment", "scored_at")).alias("p")
    return recorded(spark, f"{root}/pairs", PAIRS).groupBy("id").agg(newest).select(
        "id", "p.username", "p.text", "p.keyword", "p.sentiment", "p.scored_at")
