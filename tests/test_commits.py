"""Jobs that write one table at the same time lose nothing of each other."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from postlake.operators.merge import apply_updates, as_stored
from postlake.schemas import SENTIMENT, STORED_SENTIMENT
from postlake.sources import commits, keyed

UPDATE = "update_seq long, id long, sentiment string"


def seeded(spark, root, n=400):
    keyed.replace_table(as_stored(spark.range(n).selectExpr("id", "'neutral' as sentiment")), root, buckets=32)


def test_one_of_several_writers_gets_a_number(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda k: commits.create(spark, f"{scratch}/log/0.json", str(k)), range(8)))
    assert sum(won) == 1
    assert commits.read_text(spark, f"{scratch}/log/0.json") == str(won.index(True))


def test_merges_that_overlap_lose_no_label(spark, scratch):
    seeded(spark, scratch)
    late = spark.createDataFrame([(9, 7, "negative")], UPDATE)

    def slow(rows, changes):
        # Another job merges while this one is under way.
        if commits.snapshot(spark, scratch).number == 0:
            keyed.merge_table(late, scratch, apply_updates, STORED_SENTIMENT)
        return apply_updates(rows, changes)

    keyed.merge_table(spark.createDataFrame([(8, k, "positive") for k in range(5, 9)], UPDATE), scratch, slow, STORED_SENTIMENT)
    got = {r.id: r.sentiment for r in keyed.read_latest(spark, scratch, SENTIMENT).collect()}
    assert got == {k: "neutral" for k in range(400)} | {5: "positive", 6: "positive", 7: "negative", 8: "positive"}


def test_merge_rewrites_only_the_buckets_of_its_ids_and_a_batch_once(spark, scratch):
    seeded(spark, scratch)
    before = commits.snapshot(spark, scratch)
    updates = spark.createDataFrame([(k, 31 * k, "positive") for k in range(10)], UPDATE)
    keyed.merge_table(updates, scratch, apply_updates, STORED_SENTIMENT, "job", 3)
    after = commits.snapshot(spark, scratch)
    assert len(before.live) == len(after.live) == 32
    assert 1 <= len(before.live - after.live) <= 10
    for batch in (3, 2):
        keyed.merge_table(updates, scratch, apply_updates, STORED_SENTIMENT, "job", batch)
    assert commits.snapshot(spark, scratch) == after
    assert keyed.read_latest(spark, scratch, SENTIMENT).where("sentiment = 'positive'").count() == 10


def test_log_with_many_entries_reads_the_same(spark, scratch, monkeypatch):
    monkeypatch.setattr(commits, "FULL_EVERY", 3)
    for k in range(8):
        assert commits.commit(spark, scratch, lambda now: ([f"f{k}"], [f"f{k - 2}"]), f"w{k % 2}", k)
    assert not commits.commit(spark, scratch, lambda now: (["again"], []), "w1", 7)
    now = commits.snapshot(spark, scratch)
    assert (now.number, now.live, now.batches) == (7, {"f6", "f7"}, {"w0": 6, "w1": 7})
    assert commits.snapshot(spark, scratch, 4).live == {"f3", "f4"}
