"""Address verdicts against plain Python."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from postlake.llm import url_filter
from postlake.llm.url_filter import canonical, filter_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def split(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def plain(url, listed):
    host, path = split(url)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES[rule] if rule else "block" if listed else "allow"


ODD = [None, "", "no address", "://", "http://", "HTTP://NET", "http://net/", "https://a.NET/x?y#z", "http://example.net/en/", "http://example.net/en",
       "http://sub.example.com/de/1", "http://badexample.com/de/1", "http://a.org/fr/", "http://a.org?x=/fr/", "x://http://b.net/1", "http://É.org/fr/\nq"]


@pytest.mark.parametrize("blocks", [1, 1 << 20])
def test_verdicts_equal_plain_rules_and_list(spark, monkeypatch, blocks):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", blocks)
    r = random.Random(2)
    urls = [f"http{r.choice(['', 's'])}://{r.choice(['www.a', 'b', 'C'])}.example.{r.choice(['com', 'net', 'org'])}/{r.choice(['en', 'de', 'fr'])}/{r.randrange(900)}"
            for _ in range(3000)]
    listed = {split(u) for u in urls[:500]}
    rows = list(enumerate(urls + ODD + urls[:3]))
    pages = spark.createDataFrame([(k, u, "x", True) for k, u in rows], "page_id long, url string, host string, listed boolean").repartition(4)
    known = spark.createDataFrame([(u + "/?utm_source=feed",) for u in urls[:500]] + [(None,), ("junk",)], "url string")
    out = {x.page_id: tuple(x)[1:5] for x in filter_urls(pages, known, RULES).collect()}
    assert out == {k: plain(u, split(u) in listed and split(u)[0]) for k, u in rows}
    assert filter_urls(pages.limit(0), known, RULES).count() == 0
    assert filter_urls(pages, known.limit(0), {}).where("verdict = 'allow' and rule is null").count() == len(rows)


def test_filter_clears_most_addresses(spark):
    known = spark.range(5000).select(F.concat(F.lit("listed.example/"), "id").alias("page"))
    table, blocks = url_filter.bloom_filter(known, "page")

    def passed(prefix):
        keys = spark.range(5000).select(F.concat(F.lit(prefix), "id").alias("page"))
        block, words = url_filter.bits(F.col("page"), blocks)
        hit = " and ".join(f"(word_{k} & w_{k}) != 0" for k in range(url_filter.WORDS))
        return keys.select(block.alias("block"), *[w.alias(f"w_{k}") for k, w in enumerate(words)]).join(table, "block").where(hit).count()

    assert passed("listed.example/") == 5000
    assert passed("other.example/") < 250


def test_canonical_form(spark):
    forms = {
        "a.example/x?b=1&c=2": ["http://A.example:80/x/?c=2&utm_source=q&b=1#top", "https://a.example./x?b=1&c=2", "http://a.example/x?&b=1&c=2"],
        "a.example": ["http://a.example", "http://a.example/", "https://a.example:443/#x?y"],
        "a.example:8080/X": ["http://a.example:8080/X"],
        None: [None, "a.example", "http:///x"],
    }
    rows = [(want, url) for want, urls in forms.items() for url in urls]
    got = spark.createDataFrame(rows, "want string, url string").select("want", canonical(F.col("url")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_rules_are_limited():
    with pytest.raises(ValueError):
        url_filter.best_rule(None, None, {f"{k}/": "block" for k in range(1001)})
