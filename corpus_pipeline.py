"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and the tables that the
stages need.  Each stage's result is written to the shared folder and read again,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.contamination import find_passages
from postlake.llm.line_quality import score_quality
from postlake.llm.mixture import mix_sources
from postlake.llm.passages import remove_repeats
from postlake.llm.simhash import drop_near_copies
from postlake.llm.words import word_array
from postlake.session import work_dir
from postlake.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """Id and text, and the other columns in one, so that these may have any name."""
    return docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines read well."""
    return unpacked(score_quality(packed(docs), read_table(spark, sf_dir, "labels")).where("score >= 0.7"), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return unpacked(drop_near_copies(packed(docs)), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; one made of such passages alone stays, empty."""
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpacked(remove_repeats(packed(docs)), docs.columns).withColumn("n_chars", size)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item, not even one with a word changed."""
    found = find_passages(packed(docs), read_table(spark, sf_dir, "benchmark"), slack=1)
    return unpacked(found.where("n_hit = 0 and size(near_items) = 0"), docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with ``taken``, how many of its words the training mix takes, and ``shards``, where they go.

    These replace columns of the same names.
    """
    # Documents that share an id and a length are told apart by a number.
    alike = Window.partitionBy("doc_id", "size").orderBy("order")
    numbered = lambda rows: rows.withColumn("number", F.row_number().over(alike)).drop("order")
    mixed = mix_sources(docs).select("doc_id", "size", "taken", "shards", F.col("taken").alias("order"))
    words = F.size(word_array(F.coalesce("text", F.lit("")))).cast("long")
    whole = packed(docs).withColumns({"size": words, "order": F.xxhash64("text")})
    found, docs_of = numbered(mixed).alias("m"), numbered(whole).alias("d")
    same = F.col("m.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("m.size") == F.col("d.size")) & (F.col("m.number") == F.col("d.number"))
    columns = [F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns if c not in ("taken", "shards")]
    return docs_of.join(found, same).select(*columns, "taken", "shards")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", keep_uncontaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
