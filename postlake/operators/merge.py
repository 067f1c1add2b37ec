"""Keyed upserts of sentiment labels, as one grouped aggregation.

The table and a batch of labels are stacked and reduced per id to the row with
the highest precedence.  Compared with a full outer join this plans as a single
aggregation with a map-side partial step, so ids repeated many times in a batch
collapse before the shuffle.

A stored table row carries the ``update_seq`` of the update that set it (null
for labels that predate any update).  Precedence, highest first:

* an update beats a label with no sequence;
* among updates the larger ``update_seq`` wins, so an older update arriving
  late never overrides a newer one;
* an equal sequence is the same update replayed, so either copy is correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORED = ["id", "sentiment", "update_seq"]


def as_stored(table: DataFrame) -> DataFrame:
    """A plain ``(id, sentiment)`` table in stored form (no update sequence yet)."""
    if "update_seq" in table.columns:
        return table.select(*STORED)
    return table.select("id", "sentiment", F.lit(None).cast("bigint").alias("update_seq"))


def winning_updates(updates: DataFrame) -> DataFrame:
    """Per id, the update with the largest ``update_seq`` (its label may be null)."""
    best = F.max(F.struct("update_seq", "sentiment")).alias("w")
    return updates.groupBy("id").agg(best).select("id", "w.sentiment", "w.update_seq")


def apply_updates(table: DataFrame, updates: DataFrame) -> DataFrame:
    """The stored table after merging ``updates`` (``update_seq, id, sentiment``).

    An update wins only if it is newer than what the row has seen, so merging the
    same updates again changes nothing, even after a scoring run in between.
    """
    t = as_stored(table).select(
        "id", F.struct(F.col("update_seq").isNotNull().alias("has"), "update_seq", F.lit(True).alias("stored"), "sentiment").alias("p")
    )
    u = updates.select(
        "id", F.struct(F.lit(True).alias("has"), "update_seq", F.lit(False).alias("stored"), "sentiment").alias("p")
    )
    return (
        t.unionByName(u)
        .groupBy("id")
        .agg(F.max("p").alias("p"))
        .select("id", F.col("p.sentiment").alias("sentiment"), F.col("p.update_seq").alias("update_seq"))
    )


def replace_labels(table: DataFrame, labels: DataFrame) -> DataFrame:
    """Upsert a full scoring run: ids in ``labels`` take its label, others keep theirs.

    ``labels`` holds one row per id (``id, sentiment``).  A row keeps the
    ``update_seq`` it has seen, so updates from before the run stay beaten.
    """
    t = as_stored(table).select("id", "update_seq", F.struct(F.lit(0).alias("src"), "sentiment").alias("p"))
    n = labels.select("id", F.lit(None).cast("bigint").alias("update_seq"), F.struct(F.lit(1).alias("src"), "sentiment").alias("p"))
    return t.unionByName(n).groupBy("id").agg(F.max("p").alias("p"), F.max("update_seq").alias("update_seq")).select(
        "id", "p.sentiment", "update_seq")


def label_changes(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Ids of ``current`` whose winning update carries a different label (null-safe)."""
    w = winning_updates(updates).select("id", F.col("sentiment").alias("new_sentiment"))
    c = current.select("id", F.col("sentiment").alias("old_sentiment"))
    return (
        c.join(w, "id")
        .where(~F.col("old_sentiment").eqNullSafe(F.col("new_sentiment")))
        .select("id", "old_sentiment", "new_sentiment")
    )
