"""Frequent terms from a sketch of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_terms(posts: DataFrame, share: float = 0.01, tracked: int = 10_000, text: str = "cleaned_text") -> DataFrame:
    """Terms making up at least ``share`` of all tokens, with estimated counts.

    Every task keeps a sketch of ``tracked`` terms and only sketches are merged.
    Estimates never fall below the true count and exceed it by at most
    ``3.5 / tracked`` of all tokens, so no frequent term is missed.
    """
    terms = posts.select(F.explode(F.split(text, " ")).alias("term")).where("term != ''")
    sketch = F.expr(f"approx_top_k(term, {int(2 / share)}, {tracked})")
    top = terms.agg(F.count(F.lit(1)).alias("n"), sketch.alias("top")).select("n", F.explode("top").alias("t"))
    return top.where(F.col("t.count") >= share * F.col("n")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("count_estimate"))
