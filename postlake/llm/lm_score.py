"""Score texts by how usual their word sequences are in the rest of the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.tally import in_units, with_totals
from postlake.llm.words import as_bytes, window_hashes, word_hashes


def grams(table: pa.Table, order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hashes and first-word positions of the n-grams of each length, and where texts start."""
    words, starts = word_hashes(as_bytes(table["text"]))
    found = [window_hashes(words, starts, n) for n in range(1, order + 1)]
    return [np.maximum(h, 1) for h, _ in found], [at for _, at in found], starts


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                   order: int = 3, alpha: float = 0.4, turns: int = 3) -> DataFrame:
    """Stupid-backoff score of every text against the counts of all other texts.

    A word after a known history of up to ``order - 1`` words scores the count of
    both over the count of the history; an unseen sequence backs off to the shorter
    history at ``alpha`` times the score, down to the word's share of all words, and
    a word that no other text holds counts as one occurrence.  The text's own n-grams are taken off
    the totals first, so rare text scores low even though the corpus holds it.

    N-grams take several times the disk of their texts, so they are counted in
    ``turns`` jobs, each for its part of all n-grams, which run when this is called.
    More turns take less disk and more time; the result is the same.  Hashes of
    n-grams collide with probability 2**-64.

    Returns ``id_col, n_words, log_score`` (sum of natural logarithms) and
    ``mean_log_score`` (per word; null without words) for every row.  Null and
    empty texts have no words and a sum of zero; copies, repeated rows included, raise
    each other's score; an empty table gives an empty result.
    """
    units, bits = in_units(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")), "text")

    def tally(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, _, starts = grams(table, order)
        items, counts = np.unique(np.concatenate(hashes), return_counts=True)
        # Hash zero, which no n-gram has, stands for all words.
        return np.append(np.uint64(0), items), np.append(starts[-1], counts)

    def score_texts(table: pa.Table, total: np.ndarray) -> pa.Table:
        hashes, at, starts = grams(table, order)
        n = np.diff(starts)
        text_of = np.repeat(np.arange(len(n)), n)
        everything = float(total[0])
        # In this order equal n-grams stand together, and those of one text next to each other.
        items, holder = np.concatenate(hashes), text_of[np.concatenate(at)]
        by = np.argsort(items, kind="stable")
        items, holder = items[by], holder[by]
        new = np.append(True, items[1:] != items[:-1])[:len(by)]
        first = np.flatnonzero(new | np.append(True, holder[1:] != holder[:-1])[:len(by)])
        own = np.diff(np.append(first, len(by)))
        elsewhere = np.empty(len(by))
        elsewhere[by] = total[np.cumsum(new)] - np.repeat(own, own)
        others, begin = [], 0
        for p in at:
            left = np.zeros(len(text_of))
            left[p] = elsewhere[begin:begin + len(p)]
            begin += len(p)
            others.append(left)
        outside = np.maximum(everything - n[text_of], 1.0)
        score = np.log(np.maximum(others[0], 1.0) / outside) + (order - 1) * np.log(alpha)
        for k in range(1, order):
            p = at[k][others[k][at[k]] > 0]
            score[p + k] = np.log(others[k][p] / np.maximum(others[k - 1][p], 1.0)) + (order - 1 - k) * np.log(alpha)
        # The first words of a text have a shorter history to back off from.
        for k in range(order - 1):
            first = starts[:-1][n > k] + k
            score[first] -= (order - 1 - k) * np.log(alpha)
        sums = np.bincount(text_of, weights=score, minlength=len(n))
        return pa.table({"id": table["id"], "n_words": pa.array(n, pa.int64()), "log_score": pa.array(sums, pa.float64()),
                         "mean_log_score": pa.array([s / k if k else None for s, k in zip(sums, n)], pa.float64())})

    id_type = units.schema["id"].dataType.simpleString()
    out = with_totals(units, bits, tally, score_texts,
                      f"id {id_type}, n_words long, log_score double, mean_log_score double", turns)
    return out.withColumnRenamed("id", id_col)
