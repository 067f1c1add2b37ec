"""Remove passages that occur more than once in a corpus."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.llm.tally import in_units, with_totals
from postlake.llm.words import as_bytes, window_hashes, word_hashes

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words numbered in ``spans``; what is kept stays as written."""
    at = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, begin = [], 0
    for first, end in spans:
        kept.append(text[begin:at[first]])
        begin = at[end]
    return b"".join([*kept, text[begin:]])


def remove_repeats(docs: DataFrame, width: int = 35, text: str = "text") -> DataFrame:
    """Cut every word that lies in a window of ``width`` words found elsewhere too.

    A Rabin-Karp hash is taken of every window, and counted over the corpus; every
    occurrence of a repeated window goes, the first included.  Windows are judged
    on the texts as given.  Overlapping windows merge into maximal intervals.

    Returns the columns of ``docs`` with the cut text, and ``n_words``,
    ``n_removed`` and ``removed`` (intervals of word numbers, end excluded), which
    replace columns of those names.  A null text stays null and has no words, an
    empty table gives an empty result, rows that repeat count as copies, and
    texts shorter than a window stay whole.  Two different windows are taken for
    one with probability 2**-64.
    """
    rest = [c for c in docs.columns if c != text]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest] or [F.lit(0)]).alias("row"), F.col(text).alias("text"))
    units, bits = in_units(packed, "text")

    def tally(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = window_hashes(*word_hashes(as_bytes(table["text"])), width)
        return np.unique(hashes, return_counts=True)

    def use(table: pa.Table, total: np.ndarray) -> pa.Table:
        texts = as_bytes(table["text"])
        words, starts = word_hashes(texts)
        hashes, at = window_hashes(words, starts, width)
        if len(hashes):
            _, item = np.unique(hashes, return_inverse=True)
            at = at[total[item] > 1]
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + width, -1)
        gone = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
        turns = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
        # Neighbouring texts may both lose the words where they meet.
        of = np.searchsorted(starts, turns[:, 0], "right") - 1
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for k, (begin, end) in zip(of, turns):
            while begin < end:
                stop = min(end, starts[k + 1])
                if stop > begin:
                    spans[k].append((int(begin - starts[k]), int(stop - starts[k])))
                begin, k = stop, k + 1
        kept = [t if not s else cut(t, s) for t, s in zip(texts, spans)]
        none = table["text"].is_null().to_pylist()
        return pa.table({
            "row": table["row"],
            "text": pa.array([None if z else t for t, z in zip(kept, none)], pa.binary()).cast(pa.string()),
            "n_words": pa.array(np.diff(starts), pa.int64()),
            "n_removed": pa.array([sum(e - b for b, e in s) for s in spans], pa.int64()),
            "removed": pa.array([[{"begin": b, "end": e} for b, e in s] for s in spans],
                                pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
        })

    # The row keeps its exact type, down to fields that are never null.
    added = StructType.fromDDL("text string, n_words long, n_removed long, removed array<struct<begin:long,end:long>>")
    out = with_totals(units, bits, tally, use, StructType([units.schema["row"], *added]))
    new = ("n_words", "n_removed", "removed")
    return out.select(*[(F.col("text") if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c not in new], *new)
