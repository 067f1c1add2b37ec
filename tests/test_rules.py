"""Hand-built rows, odd cases included, for the column rules."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from postlake.functions.messages import STATUSES
from postlake.functions.text import MENTION_PATTERN, NON_LETTER_PATTERN, clean_text, model_text, normalise_stop_words, remove_stopwords
from postlake.functions.times import format_event_time, parse_event_time
from postlake.operators.merge import apply_updates, label_changes
from postlake.operators.messages import encode_messages, with_status
from postlake.operators.posts import latest_deliveries
from postlake.schemas import RAW_POST


def test_clean_text_cases(spark):
    cases = [
        ("RT @Budi_99: Harga BBM naik!!! https://example.com/a #Demo2025", "rt harga bbm naik"),
        ("mail a@b.com now", "mail acom now"),
        ("anak-anak don't", "anakanak dont"),
        ("Café naïve 😀 123", "caf nave"),
        ("http xhttpy www.example.com", "http x wwwexamplecom"),
        ("@http://x.y z", "z"),
        ("#caféx ok", "x ok"),
        ("  a\t\nb  ", "a b"),
        ("a b", "ab"),
        ("a\u000bb", "a b"),
        ("@a #b 123 !!!", ""),
        ("", ""),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "t string, want string")
    got = df.select(clean_text("t").alias("got"), "want").collect()
    for r in got:
        assert r.got == r.want


def test_only_ascii_letters_and_white_space_stay(spark):
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kept = spark.createDataFrame([(every,)], "t string").select(F.regexp_replace("t", NON_LETTER_PATTERN, "")).first()[0]
    assert kept == "".join(c for c in map(chr, range(128)) if c.isalpha() or c in " \t\n\x0b\f\r")


def test_dropping_other_characters_takes_about_as_long_as_dropping_mentions(spark):
    texts = spark.range(0, 40_000, 1, 4).select(F.concat(F.repeat(F.lit("harga bbm naik di kota "), 20), "id").alias("t"))

    def seconds(pattern):
        took = []
        for _ in range(3):
            start = time.perf_counter()
            texts.select(F.regexp_replace("t", pattern, "")).write.format("noop").mode("overwrite").save()
            took.append(time.perf_counter() - start)
        return min(took)

    assert seconds(NON_LETTER_PATTERN) < 6 * seconds(MENTION_PATTERN)


def test_remove_stopwords_whole_tokens(spark):
    words = normalise_stop_words(["yang", "dan ", "Di", "di", "", None])
    assert words == ["dan", "di", "yang"]
    cases = [(None, ""), ("yang dan", ""), ("di di rumah", "rumah"), ("bagus dan bagus", "bagus bagus"),
             ("dia dinding", "dia dinding"), ("", "")]
    df = spark.createDataFrame(cases, "t string, want string")
    for r in df.select(remove_stopwords("t", words).alias("got"), "want").collect():
        assert r.got == r.want


def test_model_text_cuts_code_points(spark):
    df = spark.createDataFrame([("é" * 511,), ("😀" * 512,), ("a" * 513,), (None,)], "t string")
    lens = [len(r.m) for r in df.select(model_text("t").alias("m")).collect()]
    assert lens == [511, 512, 512, 0]


def test_parse_and_format_event_time(spark):
    df = spark.createDataFrame([
        ("2024-01-01 03:00:00+07:00",), ("2024-03-05T10:22:13Z",), ("2024-03-05 10:22:13.12",),
        ("nope",), ("",), ("2024-02-30 00:00:00+00:00",), ("03/05/2024 10:00",), (None,),
        ("2024-03-05 10:22:13\n",), ("2024-03-05",), ("2024-03-05 24:00:00",), ("2024-03-05 10:22:13+19:00",),
    ], "s string")
    got = [r.ts for r in df.select(F.date_format(parse_event_time("s"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("ts")).collect()]
    assert got == ["2023-12-31 20:00:00.000000", "2024-03-05 10:22:13.000000", "2024-03-05 10:22:13.120000",
                   *[None] * 9]
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 5, 10, 22, 13, 120000),), (dt.datetime(2024, 3, 5, 10, 22, 13),)],
                               "t timestamp")
    wire = [r.w for r in ts.select(format_event_time("t").alias("w")).collect()]
    assert wire == ["2024-03-05 10:22:13.120000+00:00", "2024-03-05 10:22:13+00:00"]
    back = ts.select(F.col("t"), parse_event_time(format_event_time("t")).alias("b")).collect()
    assert all(r.t == r.b for r in back)


def test_equal_deliveries_become_the_latest_one(spark):
    rows = [(1, "u", "t", "d", "k", 2023, 12, 31, 23), (1, "u", "t", "d", "k", 2024, 1, 1, 0), (1, "u", "t", "d", "k", 2024, 1, 1, 0),
            (1, "u", "other", "d", "k", 2023, 5, 2, 7), (2, None, None, None, None, 2024, 2, 29, 5), (2, None, None, None, None, 2024, 2, 28, 6)]
    raw = spark.createDataFrame(rows, RAW_POST)
    got = latest_deliveries(raw).select(raw.columns).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [rows[1], rows[3], rows[4]]))


def test_decode_statuses_and_round_trip(spark):
    # Made-up message values covering every status.
    values = [
        '{"id": 9007199254740993, "username": "u", "text": "é😀", "date": "d", "keyword": "k"}',
        '{"id":1}', '{"z":1}', None, "", "   ", b"\xff", "{bad", "{'id':1}", '{"id":1} x',
        "{}", "[]", "null", "0", "false", '""', "5", '"x"', "[1]", '{"id":"x","text":"k"}',
    ]
    rows = [(i, 0, None, None, v.encode() if isinstance(v, str) else v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "kafka_offset long, kafka_partition int, kafka_ts timestamp, key binary, value binary")
    got = {r.kafka_offset: (r.status, r.id) for r in with_status(df).collect()}
    want = ["ok", "ok", "ok", "empty", "empty", "empty", "bad_utf8", "bad_json", "bad_json", "bad_json",
            "not_a_record", "not_a_record", "not_a_record", "not_a_record", "not_a_record", "not_a_record",
            "not_a_record", "not_a_record", "not_a_record", "bad_type"]
    assert [got[i][0] for i in range(len(values))] == want
    assert got[0][1] == 9007199254740993 and got[1][1] == 1 and got[2][1] is None
    assert set(want) <= set(STATUSES)

    recs = spark.createDataFrame([(2**62 + 1, None, "é 😀 \"q\"", "2024-01-01 00:00:00+00:00", None)],
                                 "id long, username string, text string, date string, keyword string")
    enc = encode_messages(recs).select(F.lit(0).cast("long").alias("kafka_offset"), "key", "value")
    back = with_status(enc).collect()[0]
    assert back.key == b"default"
    assert (back.status, back.id, back.username, back.text, back.keyword) == ("ok", 2**62 + 1, None, "é 😀 \"q\"", None)


def test_upsert_latest_wins_and_replay_is_noop(spark):
    table = spark.createDataFrame([(1, "positive"), (2, "negative")], "id long, sentiment string")
    ups = spark.createDataFrame([(1, 2, "neutral"), (2, 3, "positive"), (3, 3, "negative")],
                                "update_seq long, id long, sentiment string")
    once = apply_updates(table, ups)
    assert sorted((r.id, r.sentiment) for r in once.collect()) == [(1, "positive"), (2, "neutral"), (3, "negative")]
    twice = apply_updates(once, ups)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
    older = spark.createDataFrame([(0, 2, "negative")], "update_seq long, id long, sentiment string")
    assert dict((r.id, r.sentiment) for r in apply_updates(once, older).collect())[2] == "neutral"
    changes = label_changes(table, ups).collect()
    assert [(r.id, r.old_sentiment, r.new_sentiment) for r in changes] == [(2, "negative", "neutral")]
