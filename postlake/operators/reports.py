"""Operational and analytical reports over the lakes, the topic and the label tables.

Reports keyed by post take a per-post summary (see
:func:`postlake.operators.posts.post_summary`) so the deduplication by id is a
single aggregation shared by every column the report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import lexicon_score, model_text, score_label
from postlake.functions.times import ingest_date, ingest_hour_start, lag_hours, parse_event_time
from postlake.functions.tokens import hashtags, is_retweet, mentions
from postlake.operators.posts import keyword_pairs


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def top_k(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """Rank rows within each group and keep ranks 1..k (``rank`` column, 1 is best)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# ------------------------------------------------------------------ raw lake health

def with_text_digest(raw: DataFrame) -> DataFrame:
    """``raw`` with a 256-bit digest in place of the text, to compare rows without shuffling texts."""
    return raw.withColumn("text", F.unhex(F.sha2("text", 256)))


def ingest_hour_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("year", "month", "day", "hour").agg(F.count(F.lit(1)).alias("rows"))


def raw_quality_by_ingest_hour(raw: DataFrame) -> DataFrame:
    """Per ingest hour: rows, nulls per column, bad dates, exact repeats.

    Exact repeats come from a distinct over whole rows within the hour, the text
    taken by its digest.
    """
    parts = ["year", "month", "day", "hour"]
    base = raw.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("id").isNull()).alias("null_ids"),
        _count_if(F.col("username").isNull()).alias("null_usernames"),
        _count_if(F.col("text").isNull()).alias("null_texts"),
        _count_if(parse_event_time("date").isNull()).alias("bad_dates"),
    )
    distinct_rows = with_text_digest(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n")).groupBy(*parts).agg(
        F.sum(F.col("n") - 1).cast("bigint").alias("exact_repeats")
    )
    return base.join(distinct_rows, parts, "left").select(
        *parts, "rows", "null_ids", "null_usernames", "null_texts", "bad_dates",
        F.coalesce("exact_repeats", F.lit(0)).cast("bigint").alias("exact_repeats"),
    )


def unparseable_dates(raw: DataFrame) -> DataFrame:
    bad = raw.where(parse_event_time("date").isNull())
    return bad.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("posts")
    )


def with_lag(raw: DataFrame) -> DataFrame:
    """Rows with a parseable date, with event time, ingest hour start and lag in hours."""
    return (
        raw.select("id", "keyword", parse_event_time("date").alias("event_time"),
                   ingest_hour_start().alias("ingest_hour"))
        .where(F.col("event_time").isNotNull())
        .withColumn("lag_hours", lag_hours("event_time", "ingest_hour"))
    )


def ingest_lag_by_keyword(raw: DataFrame) -> DataFrame:
    return with_lag(raw).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("lag_hours").alias("min_lag_hours"),
        F.avg("lag_hours").alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        _count_if(F.col("lag_hours") > 168).alias("over_7_days"),
    )


def late_deliveries(raw: DataFrame) -> DataFrame:
    lagged = with_lag(raw).where((F.col("lag_hours") > 168) | (F.col("lag_hours") < 0))
    return lagged.select(
        "id", "keyword", "event_time", "ingest_hour", "lag_hours",
        F.when(F.col("lag_hours") > 168, "late").otherwise("early").alias("kind"),
    )


def approx_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 of lag per keyword with a bounded-memory quantile sketch.

    ``percentile_approx`` keeps a mergeable sketch per keyword; relative rank
    error is at most 1/accuracy, whatever the keyword's row count.
    """
    q = F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy)
    return with_lag(raw).groupBy("keyword").agg(q.alias("q")).select(
        "keyword", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def hourly_volume_by_keyword(raw: DataFrame) -> DataFrame:
    rows = raw.where(F.col("id").isNotNull()).select(
        "keyword", "id", F.date_trunc("hour", parse_event_time("date")).alias("event_hour")
    ).where(F.col("event_hour").isNotNull())
    return rows.groupBy("keyword", "event_hour").agg(
        F.count(F.lit(1)).alias("deliveries"), F.countDistinct("id").alias("posts")
    )


def approx_distinct_authors(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per keyword (relative std. error ``rsd``)."""
    return raw.where(F.col("username").isNotNull()).groupBy("keyword").agg(
        F.approx_count_distinct("username", rsd).cast("double").alias("authors_estimate")
    )


def new_posts_by_ingest_day(raw: DataFrame) -> DataFrame:
    """Per ingest day: rows, distinct posts, and posts first seen that day.

    One shuffle reduces to distinct (id, day) with row counts; a window over
    each id's few days marks the first one.
    """
    per = raw.where(F.col("id").isNotNull()).groupBy("id", ingest_date().alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    first = F.min("ingest_date").over(Window.partitionBy("id"))
    marked = per.withColumn("is_new", F.col("ingest_date") == first)
    return marked.groupBy("ingest_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("posts"),
        _count_if(F.col("is_new")).alias("new_posts"),
    )


def deliveries_per_post(raw: DataFrame) -> DataFrame:
    """Per post id: deliveries, distinct keywords and ingest hours, first/last ingest, repeats."""
    rows = with_text_digest(raw.where(F.col("id").isNotNull()))
    whole = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    return whole.withColumn("ingest_hour", ingest_hour_start()).groupBy("id").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.size(F.collect_set("keyword")).cast("bigint").alias("keywords"),
        F.size(F.collect_set("ingest_hour")).cast("bigint").alias("ingest_hours"),
        F.min("ingest_hour").alias("first_ingest"),
        F.max("ingest_hour").alias("last_ingest"),
        F.sum(F.col("n") - 1).cast("bigint").alias("exact_repeats"),
    )


def reconcile_stages(found: DataFrame, raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Per keyword and event day, how many found posts landed in the lake and got a label.

    ``found`` has one row per ``keyword, id, date``.  A post counts as landed when
    the lake holds it under the same keyword; repeats count once.
    """
    landed = raw.select("keyword", "id").distinct().withColumn("landed", F.lit(True))
    scored = labels.where(F.col("sentiment").isNotNull()).select("id").distinct().withColumn("scored", F.lit(True))
    posts = found.select("keyword", "id", F.to_date("date").alias("event_day")).distinct()
    return posts.join(landed, ["keyword", "id"], "left").join(scored, "id", "left").groupBy("keyword", "event_day").agg(
        F.count(F.lit(1)).alias("found"),
        _count_if(F.col("landed")).alias("landed"),
        _count_if(F.col("landed") & F.col("scored")).alias("scored"),
    )


# ------------------------------------------------------------------ topic

def topic_partition_summary(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"),
        _count_if(F.col("status") != "ok").alias("bad"),
        F.countDistinct("key").alias("keys"),
    )


# ------------------------------------------------------------------ per keyword, per post

def labelled_summary(summary: DataFrame) -> DataFrame:
    """Add the stand-in model's label of each post's serving row as ``label``."""
    return summary.withColumn("label", score_label(lexicon_score(model_text("s.cleaned_text"))))


def sentiment_by_keyword(summary: DataFrame) -> DataFrame:
    pairs = keyword_pairs(labelled_summary(summary), "label")
    return pairs.groupBy("keyword", F.col("label").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def daily_sentiment_by_keyword(summary: DataFrame) -> DataFrame:
    pairs = keyword_pairs(labelled_summary(summary), "label", F.to_date("s.date").alias("event_day"))
    counts = pairs.where(F.col("event_day").isNotNull()).groupBy(
        "keyword", "event_day", F.col("label").alias("sentiment")
    ).agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("keyword", "event_day"))
    return counts.withColumn("share", F.col("posts") / total)


def author_sentiment_profile(serving: DataFrame) -> DataFrame:
    labelled = serving.where(F.col("username").isNotNull()).select(
        "username", score_label(lexicon_score(model_text("cleaned_text"))).alias("label")
    )
    return labelled.groupBy("username").agg(
        F.count(F.lit(1)).alias("posts"),
        _count_if(F.col("label") == "positive").alias("positive"),
        _count_if(F.col("label") == "negative").alias("negative"),
        _count_if(F.col("label") == "neutral").alias("neutral"),
    )


def empty_after_cleaning(summary: DataFrame) -> DataFrame:
    pairs = keyword_pairs(summary, (F.col("s.cleaned_text") == "").alias("empty"))
    return pairs.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("posts"), _count_if(F.col("empty")).alias("empty_posts")
    )


def retweet_share_by_keyword(summary: DataFrame) -> DataFrame:
    pairs = keyword_pairs(summary, is_retweet("u.text").alias("rt"))
    return pairs.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("posts"), _count_if(F.col("rt")).alias("retweets")
    ).withColumn("share", F.col("retweets") / F.col("posts"))


def text_length_profile(summary: DataFrame) -> DataFrame:
    pairs = keyword_pairs(
        summary,
        F.length("u.text").alias("raw_len"),
        (F.length("s.cleaned_text") > 512).alias("over"),
    )
    return pairs.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("posts"),
        _count_if(F.col("raw_len").isNull()).alias("null_texts"),
        F.avg("raw_len").alias("avg_raw_length"),
        F.max("raw_len").cast("bigint").alias("max_raw_length"),
        _count_if(F.col("over")).alias("over_512"),
    )


def trending_keywords(summary: DataFrame) -> DataFrame:
    pairs = keyword_pairs(summary, F.to_date("u.ts").alias("event_day"))
    daily = pairs.where(F.col("event_day").isNotNull()).groupBy("keyword", "event_day").agg(
        F.count(F.lit(1)).alias("posts")
    )
    prev = daily.select(
        "keyword", F.date_add("event_day", 1).alias("event_day"), F.col("posts").alias("prev_posts")
    )
    return daily.join(prev, ["keyword", "event_day"], "left").select(
        "keyword", "event_day", "posts",
        F.coalesce("prev_posts", F.lit(0)).cast("bigint").alias("prev_posts"),
        F.when(F.col("prev_posts") > 0, F.col("posts") / F.col("prev_posts")).alias("growth"),
    )


def top_authors_by_keyword(summary: DataFrame, k: int = 10) -> DataFrame:
    pairs = keyword_pairs(summary, F.col("u.username").alias("username")).where(
        F.col("username").isNotNull()
    )
    counts = pairs.groupBy("keyword", "username").agg(F.count(F.lit(1)).alias("posts"))
    return top_k(counts, ["keyword"], [F.col("posts").desc(), F.col("username")], k)


def top_hashtags_by_keyword(summary: DataFrame, k: int = 10) -> DataFrame:
    pairs = keyword_pairs(summary, F.explode(hashtags("u.text")).alias("hashtag"))
    counts = pairs.groupBy("keyword", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    return top_k(counts, ["keyword"], [F.col("posts").desc(), F.col("hashtag")], k)


def top_terms_by_keyword(summary: DataFrame, k: int = 20) -> DataFrame:
    terms = F.filter(F.array_distinct(F.split("s.cleaned_text", " ")), lambda t: t != "")
    pairs = keyword_pairs(summary, F.explode(terms).alias("term"))
    counts = pairs.groupBy("keyword", "term").agg(F.count(F.lit(1)).alias("posts"))
    return top_k(counts, ["keyword"], [F.col("posts").desc(), F.col("term")], k)


def top_mentioned_users(summary: DataFrame, k: int = 50) -> DataFrame:
    names = summary.select("id", F.explode(mentions("u.text")).alias("mentioned"))
    counts = names.groupBy("mentioned").agg(F.count(F.lit(1)).alias("posts"))
    # orderBy + limit plans a per-partition top-k, so at most k rows per partition
    # reach the final merge; ranks are then numbered over those k rows only.
    top = counts.orderBy(F.col("posts").desc(), F.col("mentioned")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("posts").desc(), F.col("mentioned"))))


def keyword_overlap(summary: DataFrame) -> DataFrame:
    """Shared posts per unordered keyword pair.

    Pairs are formed inside each post's keyword set, which is bounded by the
    configured keyword list, never across posts.
    """
    firsts = summary.select(F.explode("keywords").alias("keyword_a"), "keywords")
    pairs = firsts.select(
        "keyword_a", F.explode(F.filter("keywords", lambda x: x > F.col("keyword_a"))).alias("keyword_b")
    )
    return pairs.groupBy("keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("shared"))


def author_activity(summary: DataFrame) -> DataFrame:
    """Per author: posts, first and last parseable event time, distinct keywords.

    Keyword sets are exploded before the aggregation, so no author's history is
    ever gathered into a single value.
    """
    by_author = summary.where(F.col("u.username").isNotNull()).select(
        F.col("u.username").alias("username"), "id", F.col("u.ts").alias("ts"),
        F.explode_outer("keywords").alias("kw"),
    )
    return by_author.groupBy("username").agg(
        F.countDistinct("id").alias("posts"),
        F.min("ts").alias("first_post"),
        F.max("ts").alias("last_post"),
        F.countDistinct("kw").alias("keywords"),
    )


def sample_per_keyword(summary: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``n`` distinct posts per keyword, each equally likely; the seed fixes the draw.

    A seeded 64-bit hash of (keyword, id) orders each keyword's posts as a
    random permutation; the first ``n`` are kept, so every n-subset is equally
    likely.  The rank filter lets Spark cut each keyword to ``n`` rows per
    partition before the shuffle, so a hot keyword ships little.
    """
    pairs = keyword_pairs(summary).withColumn("r", F.xxhash64(F.lit(seed), "keyword", "id"))
    return top_k(pairs, ["keyword"], [F.col("r"), F.col("id")], n).select("keyword", "id")


def mention_edges(summary: DataFrame) -> DataFrame:
    """Author-to-mentioned edges, one per distinct pair per post, weighted by posts."""
    pairs = summary.where(F.col("u.username").isNotNull()).select(
        "id", F.lower("u.username").alias("src"), F.explode(mentions("u.text")).alias("dst")
    ).where(F.col("src") != F.col("dst"))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def retweet_links(summary: DataFrame) -> DataFrame:
    from postlake.functions.tokens import retweeted_name
    return summary.where(F.col("u.username").isNotNull()).select(
        F.lower("u.username").alias("a"), retweeted_name("u.text").alias("b")
    ).where(F.col("b").isNotNull() & (F.col("a") != F.col("b")))
