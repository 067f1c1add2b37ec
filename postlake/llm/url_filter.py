"""Filter web addresses by a large list of pages and a short list of site rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.contamination import LOWER, UPPER
from postlake.session import checkpoint_root

#: Words of 64 bits in a block of the Bloom filter; an address sets one bit in each.
WORDS = 4
#: Blocks of the largest filter, some 50 MB: the size that is sent to every task, whatever the list's.
MAX_BLOCKS = 1 << 20
#: Site rules are written into the query, so their number is limited.
MAX_RULES = 1_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case, and then up to ``?`` or ``#``.

    Both are empty for a null address and for one without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def canonical(url: Column) -> Column:
    """One form for the addresses of a page: without scheme, default port, fragment, closing slash and campaign parameters.

    Null if no host is named.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(F.regexp_replace(url, r"(?s)#.*$", ""), r"(?s)\?(.*)$", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_|gclid=|fbclid=)"))), "&")
    site = F.regexp_replace(host, r"\.?(:(80|443)?)?$", "")
    return F.when(site != "", F.concat(site, F.regexp_replace(path, "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def best_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``rules`` that fits, as ``struct<rule, verdict>``; null if none does.

    A rule such as ``example.com/de/`` fits its host and all subdomains, if the path starts
    as the rule's does.  Of equally long ones the first in alphabetical order holds.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} site rules; list single pages instead")
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def bits(key: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The block of the filter that ``key`` falls in, and the bit that it sets in each of the block's words."""
    spread = F.xxhash64(key, F.lit(1))
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
    return F.pmod(F.xxhash64(key), F.lit(blocks)), [bit(k) for k in range(WORDS)]


def bloom_filter(listed: DataFrame, page: str) -> tuple[DataFrame, int]:
    """A blocked Bloom filter of the distinct addresses ``page``: a row for each block in use, and the number of blocks."""
    blocks = min(MAX_BLOCKS, max(1, listed.count() // 12))
    block, words = bits(F.col(page), blocks)
    return listed.groupBy(block.alias("block")).agg(*[F.bit_or(w).alias(f"word_{k}") for k, w in enumerate(words)]), blocks


def filter_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str], id_col: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every address: ``block`` if its page is in ``listed``, else ``allow``, unless a site rule says otherwise.

    ``listed`` is a table of any size with a column ``url``; ``rules`` maps hosts with the
    start of a path to ``allow`` or ``block``.  A blocked Bloom filter of the listed
    pages, whose size is bounded, goes to every task and clears most addresses where
    they are read.  Only possible hits are joined with the list itself, which
    removes false ones; a list too long for the filter makes more possible hits, not
    other verdicts.

    Returns ``id_col, host, path, rule, verdict``, and ``listed``, true where the
    list names the page.  Addresses that are null or name no host are never
    listed, rows that repeat get the same verdict, and an empty table on either side
    is allowed.
    """
    checkpoint_root(pages.sparkSession)
    known = listed.select(canonical(F.col("url")).alias("page")).where("page is not null").distinct().checkpoint()
    table, blocks = bloom_filter(known, "page")
    host, path = host_and_path(F.col("address"))
    source = pages.select(F.col(id_col).alias("id"), F.col(url).alias("address")).select(
        "id", host.alias("host"), path.alias("path"), canonical(F.col("address")).alias("address"))
    block, words = bits(F.col("address"), blocks)
    marked = source.withColumn("at", block).join(F.broadcast(table), F.col("at") == F.col("block"), "left")
    possible = F.col("address").isNotNull()
    for k, w in enumerate(words):
        possible = possible & (F.col(f"word_{k}").bitwiseAND(w) != 0)
    marked = marked.select("id", "host", "path", "address", F.coalesce(possible, F.lit(False)).alias("possible"))
    hits = marked.where("possible").join(known, F.col("address") == F.col("page"), "left").select(
        "id", "host", "path", F.col("page").isNotNull().alias("listed"))
    judged = hits.union(marked.where("not possible").select("id", "host", "path", F.lit(False)))
    ruled = judged.withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
    return ruled.select(F.col("id").alias(id_col), "host", "path", "best.rule", F.coalesce(
        "best.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")
