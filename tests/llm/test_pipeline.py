"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, id int, digest int, n_words int, taken int, near int"


def prose(seed, n=90):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en", f"s{k % 2}", len(t or ""), 1, 2, 3, 4, 5, 6) for k, t in texts], SCHEMA)


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(1, prose(1, 12))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    junk = [(k, "### $$$ click here\n" * 9) for k in range(0, 80, 2)]
    good = [(k, prose(k)) for k in range(1, 80, 2)]
    table(spark, junk + good).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_keep_clean_documents_and_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = pipeline.keep_good_quality(spark, docs, folder)
    assert good.schema == docs.schema
    assert [tuple(r)[5:] for r in good.distinct().limit(1).collect()] == [(1, 2, 3, 4, 5, 6)]
    assert {r.doc_id for r in good.collect()} == set(range(1, 80, 2))

    near = table(spark, [(1, prose(1)), (2, prose(1)), (3, prose(3)), (4, None), (4, None)])
    assert sorted(r.doc_id for r in pipeline.keep_one_of_near_copies(spark, near, folder).collect()) == [1, 3, 4]

    shared = prose(9, 40)
    cut = {r.doc_id: r for r in pipeline.cut_repeated_passages(
        spark, table(spark, [(1, f"a b {shared}"), (2, f"{shared} c"), (3, "d e"), (4, None)]), folder).collect()}
    assert {k: (r.text or "").split() for k, r in cut.items()} == {1: ["a", "b"], 2: ["c"], 3: ["d", "e"], 4: []}
    assert cut[3].n_chars == 3 and cut[3].n_words == 4

    words = prose(1, 12).split()
    edited = " ".join([*words[:5], "other", *words[6:]])
    leaks = table(spark, [(1, f"x {' '.join(words)} y"), (2, f"x {edited} y"), (3, prose(3)), (4, None)])
    assert sorted(r.doc_id for r in pipeline.keep_uncontaminated(spark, leaks, folder).collect()) == [3, 4]

    mixed = pipeline.mix(spark, table(spark, [(1, "a b"), (2, "c d e"), (2, "c d e"), (2, "f g h"), (5, None)]), folder)
    got = mixed.collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == [(1, "a b"), (2, "c d e"), (2, "c d e"), (2, "f g h"), (5, "")]
    assert all(sum(s.words for s in r.shards) == r.taken for r in got) and sum(r.taken for r in got) > 0


def test_run_ends_in_a_mix_of_whole_texts_and_works_on_no_rows(spark, folder, scratch):
    out = pipeline.run(spark, folder)
    assert {"doc_id", "text", "taken", "shards"} <= set(out.columns)
    assert out.where("text is null or text = ''").count() == 0 and out.count() > 30
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
