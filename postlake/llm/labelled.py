"""Labelled texts for fitting, and helpers that the text classifiers share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.words import as_bytes


def held_out(id_col: str) -> Column:
    """True for the quarter of the ids that is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, id_col: str, text: str, label: str, most: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``most`` labelled texts that are not held out, and their labels (0 or 1).

    Ids are taken in the order of their hash, so equal tables give an equal
    sample.  Labels that are null or that contradict each other are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col)).groupBy(id_col).agg(
        F.min(label).alias("y"), F.max(label).alias("z")).where("y = z")
    chosen = known.orderBy(F.xxhash64(id_col), id_col).limit(most).select(F.col(id_col).alias("of"), "y")
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("of")).select("of", F.col(text).alias("text"), "y")
    table = rows.toArrow().sort_by([("of", "ascending"), ("text", "ascending")])
    return as_bytes(table["text"]), np.array(table["y"].to_pylist(), np.float64)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the last one the intercept."""
    x = np.column_stack([x, np.ones(len(y))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = sigmoid(x @ w)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def with_scores(docs: DataFrame, text: str, score: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """``docs`` with a column ``score`` from whole texts; it replaces a column of that name.

    Texts are scored a few megabytes at a time.
    """

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for b in batches:
            step = max(1, int(len(b) * 8e6 / max(1, b.nbytes)))
            yield pa.array(np.concatenate([score(as_bytes(b.slice(k, step))) for k in range(0, len(b), step)] or [np.empty(0)]), pa.float64())

    return docs.withColumn("score", scored(F.col(text)))
