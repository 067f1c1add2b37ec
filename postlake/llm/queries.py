"""The operators applied to a folder of tables, ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import contamination, host_rules, language, line_quality, lm_score, mixture, passages, simhash, toxicity, whitening
from postlake.llm.chat import read_back
from postlake.llm.labelled import held_out
from postlake.tables import read_table


def score_by_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document against all others, to find unusual text."""
    return lm_score.backoff_scores(read_table(spark, data_dir, "documents"))


def chat_digest(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Digests of rendered conversations, to compare a rendering with its source.

    ``turns_sha256`` covers each turn's role and text, a line feed after either;
    ``loss_sha256`` and ``loss_chars`` cover what the loss mask selects.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(chats, id_col).select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its text, markup and address."""
    return language.page_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))


def judge_by_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-rule counts of every document, and whether it and its host pass."""
    return host_rules.host_verdicts(read_table(spark, data_dir, "documents")).drop("source", "failed")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of near copies it belongs to."""
    return simhash.near_copies(read_table(spark, data_dir, "documents")).drop("digest")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document come from which benchmark items, and which others it holds with a word changed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_table(spark, data_dir, "benchmark"), slack=1)
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"),
                        F.sha2(F.array_join("near_items", ","), 256).alias("near_items_sha256"))


def score_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality, judged line by line."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = line_quality.score_quality(docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and a digest of the rest."""
    cut = passages.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def score_toxic_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mix_by_source_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weight takes, and for how many output shards."""
    mixed = mixture.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.withColumn("n_shards", F.size("shards")).drop("source", "shards")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every embedding on its table's eight main components, each with variance 1, to compare them fairly."""
    fixed = read_table(spark, data_dir, "embeddings").select("vec_id", whitening.fixed_point("embedding").alias("embedding"))
    return whitening.whiten(fixed).select(
        "vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
