"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a complete query over the input tables registered as views
under their own names.  They are independent statements of the rules, used by
the tests to check the Spark plans, and are built from the shared fragments
below when the module is imported.
"""

from __future__ import annotations

WS = r"[ \t\n\x0B\f\r]"
WORD = r"[\p{L}\p{N}_]"


def clean_sql(x: str) -> str:
    """Lower-case; drop links, mentions, tags, non-letters; collapse whitespace; trim."""
    s = f"lower({x})"
    s = f"regexp_replace({s}, 'http[^ \\t\\n\\x0B\\f\\r]+', '', 'g')"
    s = f"regexp_replace({s}, '@[A-Za-z0-9_]+', '', 'g')"
    s = f"regexp_replace({s}, '#[A-Za-z0-9_]+', '', 'g')"
    s = f"regexp_replace({s}, '[^a-zA-Z \\t\\n\\x0B\\f\\r]', '', 'g')"
    s = f"regexp_replace({s}, '{WS}+', ' ', 'g')"
    return f"trim({s})"


def unstop_sql(x: str, words: str = "sw.l") -> str:
    """Drop whole-token stop words; null gives ''."""
    return (f"coalesce(array_to_string(list_filter(string_split({x}, ' '), "
            f"lambda w: NOT list_contains({words}, w)), ' '), '')")


def parse_sql(x: str) -> str:
    """Event-time string to a UTC timestamp, null when it does not parse."""
    shape = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
    base = f"try_strptime(substr({x}, 1, 10) || ' ' || substr({x}, 12, 8), '%Y-%m-%d %H:%M:%S')"
    frac = f"coalesce(nullif(rpad(regexp_extract({x}, '\\.(\\d{{1,6}})', 1), 6, '0'), '000000'), '0')::BIGINT"
    off = (f"CASE WHEN regexp_matches({x}, '[+-]\\d{{2}}:\\d{{2}}$') THEN "
           f"(CASE WHEN substr({x}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
           f"(substr({x}, -5, 2)::INT * 60 + substr({x}, -2, 2)::INT) ELSE 0 END")
    return (f"(CASE WHEN regexp_full_match({x}, '{shape}') THEN "
            f"CAST({base} AS TIMESTAMP) + to_microseconds({frac}) - to_minutes(({off})::BIGINT) END)")


def lexicon_sql(x: str) -> str:
    """Stand-in lexicon score of a space-separated text."""
    return (f"(len(list_filter(string_split({x}, ' '), lambda w: w IN ('bagus', 'senang'))) - "
            f"len(list_filter(string_split({x}, ' '), lambda w: w IN ('buruk', 'kecewa'))))")


def label_sql(score: str) -> str:
    return f"(CASE WHEN {score} > 0 THEN 'positive' WHEN {score} < 0 THEN 'negative' ELSE 'neutral' END)"


def model_text_sql(x: str) -> str:
    return f"coalesce(substr({x}, 1, 512), '')"


def match_sql(text: str, phrase: str) -> str:
    """Literal phrase with no word character of any script on either side."""
    return (f"regexp_matches(lower({text}), '(^|[^\\p{{L}}\\p{{N}}_])\\Q' || {phrase} || "
            f"'\\E($|[^\\p{{L}}\\p{{N}}_])')")


STOP_WORDS_CTE = (
    "sw AS (SELECT coalesce(list(DISTINCT lower(trim(word))) FILTER (WHERE trim(word) <> ''), "
    "[]::VARCHAR[]) AS l FROM stop_words)"
)

CLEANED_CTE = f"""{STOP_WORDS_CTE},
cleaned0 AS (
  SELECT id, username, keyword, text AS raw_text, date AS raw_date,
         {clean_sql('text')} AS text, {parse_sql('date')} AS date,
         make_date(year, month, day) AS ingest_date,
         make_timestamp(year, month, day, hour, 0, 0) AS ingest_hour,
         year AS iy, month AS im, day AS id_, hour AS ih
  FROM raw_posts),
cleaned AS (
  SELECT c.*, {unstop_sql('c.text')} AS cleaned_text,
         year(c.date) AS year, month(c.date) AS month, day(c.date) AS day, hour(c.date) AS hour
  FROM cleaned0 c, sw)"""

SERVING_CTE = f"""{CLEANED_CTE},
serving AS (
  SELECT id, username, cleaned_text, date, keyword, year, month, day FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, keyword ASC NULLS FIRST,
           username ASC NULLS FIRST, cleaned_text ASC NULLS FIRST, date ASC NULLS FIRST) AS rn
    FROM cleaned WHERE id IS NOT NULL) WHERE rn = 1),
labelled AS (
  SELECT *, {label_sql(lexicon_sql(model_text_sql('cleaned_text')))} AS label FROM serving)"""

UNIQUE_CTE = """uniq AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY year DESC, month DESC, day DESC, hour DESC,
           keyword ASC NULLS FIRST, username ASC NULLS FIRST, text ASC NULLS FIRST, date ASC NULLS FIRST) AS rn
    FROM raw_posts WHERE id IS NOT NULL) WHERE rn = 1),
pairs AS (SELECT DISTINCT keyword, id FROM raw_posts WHERE id IS NOT NULL)"""

SEARCH_CTE = f"""terms AS (SELECT DISTINCT keyword FROM search_terms WHERE keyword IS NOT NULL),
found AS (
  SELECT t.keyword, p.id, p.date, p.rawContent, p."user" AS u FROM source_posts p, terms t
  WHERE lower(trim(t.keyword)) <> '' AND p.rawContent IS NOT NULL
    AND contains(lower(p.rawContent), lower(trim(t.keyword)))
    AND {match_sql('p.rawContent', 'lower(trim(t.keyword))')})"""

# ------------------------------------------------------------------ text and time

CLEAN_TEXT_SQL = f"SELECT id, {clean_sql('rawContent')} AS text FROM source_posts"

REMOVE_STOPWORDS_SQL = f"""WITH {STOP_WORDS_CTE}
SELECT id, {unstop_sql(clean_sql('rawContent'))} AS cleaned_text FROM source_posts, sw"""

PARSE_EVENT_TIME_SQL = f"""WITH d AS (SELECT DISTINCT date FROM raw_posts WHERE date IS NOT NULL),
p AS (SELECT date, {parse_sql('date')} AS ts FROM d)
SELECT date, ts, year(ts) AS year, month(ts) AS month, day(ts) AS day, hour(ts) AS hour FROM p"""

FORMAT_EVENT_TIME_SQL = """SELECT id,
  strftime(date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
  || CASE WHEN microsecond(date AT TIME ZONE 'UTC') % 1000000 <> 0
          THEN '.' || lpad(CAST(microsecond(date AT TIME ZONE 'UTC') % 1000000 AS VARCHAR), 6, '0') ELSE '' END
  || '+00:00' AS date
FROM source_posts"""

# ------------------------------------------------------------------ search

KEYWORD_SEARCH_SQL = f"WITH {SEARCH_CTE} SELECT keyword, id FROM found"

POSTS_IN_TRAILING_WEEK_SQL = """SELECT id, "user".username AS username, rawContent AS text, date
FROM source_posts
WHERE date >= TIMESTAMPTZ '2024-03-18 00:00:00+00' AND date < TIMESTAMPTZ '2024-03-25 00:00:00+00'"""

CAP_POSTS_PER_KEYWORD_SQL = f"""WITH {SEARCH_CTE}
SELECT keyword, id, rank FROM (
  SELECT keyword, id, CAST(row_number() OVER (PARTITION BY keyword ORDER BY date DESC, id DESC) AS INT) AS rank
  FROM found) WHERE rank <= 1000"""

FLATTEN_SOURCE_POSTS_SQL = f"""WITH {SEARCH_CTE}
SELECT id, u.username AS username, rawContent AS text, date, keyword FROM found"""

COLLECT_POSTS_SQL = f"""WITH {SEARCH_CTE},
week AS (SELECT * FROM found
         WHERE date >= TIMESTAMPTZ '2024-03-18 00:00:00+00' AND date < TIMESTAMPTZ '2024-03-25 00:00:00+00'),
capped AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY date DESC, id DESC) AS rank FROM week) WHERE rank <= 1000)
SELECT id, u.username AS username, rawContent AS text,
  strftime(date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
  || CASE WHEN microsecond(date AT TIME ZONE 'UTC') % 1000000 <> 0
          THEN '.' || lpad(CAST(microsecond(date AT TIME ZONE 'UTC') % 1000000 AS VARCHAR), 6, '0') ELSE '' END
  || '+00:00' AS date,
  keyword
FROM capped"""

# ------------------------------------------------------------------ lakes

INGEST_HOUR_COUNTS_SQL = "SELECT year, month, day, hour, count(*) AS rows FROM raw_posts GROUP BY ALL"

SCAN_INGEST_DAY_SQL = "SELECT * FROM raw_posts WHERE year = 2024 AND month = 3 AND day = 20"

SCAN_LAKE_FLAT_SQL = "SELECT id, username, text, date, keyword FROM raw_posts"

UNIQUE_POSTS_BY_ID_SQL = f"WITH {UNIQUE_CTE} SELECT id, username, text, date, keyword, year, month, day, hour FROM uniq"

CLEANED_COLUMNS = "id, username, text, date, keyword, cleaned_text, year, month, day, hour, ingest_date"

BACKFILL_CLEANED_LAKE_SQL = f"WITH {CLEANED_CTE} SELECT {CLEANED_COLUMNS} FROM cleaned"

CLEAN_INGEST_DAY_SQL = (f"WITH {CLEANED_CTE} SELECT {CLEANED_COLUMNS} FROM cleaned "
                        "WHERE ingest_date = DATE '2024-03-20'")

EXPORT_SERVING_TABLE_SQL = f"WITH {SERVING_CTE} SELECT * FROM serving"

MODEL_INPUT_SQL = f"WITH {SERVING_CTE} SELECT id, {model_text_sql('cleaned_text')} AS model_text FROM serving"

PREVIEW_ROWS_SQL = f"WITH {SERVING_CTE} SELECT * FROM serving ORDER BY id LIMIT 5"

# ------------------------------------------------------------------ sentiment

LEXICON_SENTIMENT_SQL = f"""WITH {SERVING_CTE}
SELECT id, CAST({lexicon_sql(model_text_sql('cleaned_text'))} AS INT) AS score, label AS sentiment FROM labelled"""

CLASSIFY_SENTIMENT_SQL = f"WITH {SERVING_CTE} SELECT id, label AS sentiment FROM labelled"

WINNERS_CTE = """winners AS (
  SELECT id, sentiment FROM (
    SELECT id, sentiment, row_number() OVER (PARTITION BY id ORDER BY update_seq DESC) AS rn
    FROM sentiment_updates) WHERE rn = 1)"""

UPSERT_SENTIMENT_SQL = f"""WITH {WINNERS_CTE}
SELECT coalesce(c.id, w.id) AS id, CASE WHEN w.id IS NOT NULL THEN w.sentiment ELSE c.sentiment END AS sentiment
FROM sentiment_current c FULL OUTER JOIN winners w ON c.id = w.id"""

SCORE_SENTIMENT_UPSERT_SQL = f"""WITH {SERVING_CTE}
SELECT coalesce(c.id, l.id) AS id, CASE WHEN l.id IS NOT NULL THEN l.label ELSE c.sentiment END AS sentiment
FROM sentiment_current c FULL OUTER JOIN labelled l ON c.id = l.id"""

SENTIMENT_LABEL_CHANGES_SQL = f"""WITH {WINNERS_CTE}
SELECT c.id, c.sentiment AS old_sentiment, w.sentiment AS new_sentiment
FROM sentiment_current c JOIN winners w ON c.id = w.id
WHERE c.sentiment IS DISTINCT FROM w.sentiment"""

SENTIMENT_BY_KEYWORD_SQL = f"""WITH {SERVING_CTE},
pairs AS (SELECT DISTINCT keyword, id FROM raw_posts WHERE id IS NOT NULL)
SELECT p.keyword, l.label AS sentiment, count(*) AS posts FROM pairs p JOIN labelled l USING (id) GROUP BY ALL"""

DAILY_SENTIMENT_BY_KEYWORD_SQL = f"""WITH {SERVING_CTE},
pairs AS (SELECT DISTINCT keyword, id FROM raw_posts WHERE id IS NOT NULL),
c AS (SELECT p.keyword, CAST(l.date AS DATE) AS event_day, l.label AS sentiment, count(*) AS posts
      FROM pairs p JOIN labelled l USING (id) WHERE l.date IS NOT NULL GROUP BY ALL)
SELECT *, posts / sum(posts) OVER (PARTITION BY keyword, event_day) AS share FROM c"""

AUTHOR_SENTIMENT_PROFILE_SQL = f"""WITH {SERVING_CTE}
SELECT username, count(*) AS posts, count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'negative') AS negative, count(*) FILTER (WHERE label = 'neutral') AS neutral
FROM labelled WHERE username IS NOT NULL GROUP BY username"""

UNSCORED_POSTS_SQL = """SELECT r.id, CASE WHEN c.id IS NULL THEN 'missing' ELSE 'null_label' END AS reason
FROM (SELECT DISTINCT id FROM raw_posts WHERE id IS NOT NULL) r LEFT JOIN sentiment_current c ON r.id = c.id
WHERE c.id IS NULL OR c.sentiment IS NULL"""

ORPHAN_SENTIMENT_ROWS_SQL = """SELECT id, sentiment FROM sentiment_current
WHERE id NOT IN (SELECT id FROM raw_posts WHERE id IS NOT NULL)"""

EVALUATE_SENTIMENT_LABELS_SQL = f"""WITH {STOP_WORDS_CTE}
SELECT r.sentiment AS rated,
       {label_sql(lexicon_sql(model_text_sql(unstop_sql(clean_sql('p.rawContent')))))} AS predicted, count(*) AS posts
FROM rated_posts r LEFT JOIN source_posts p ON r.id = p.id, sw GROUP BY ALL"""

EMPTY_AFTER_CLEANING_SQL = f"""WITH {SERVING_CTE},
pairs AS (SELECT DISTINCT keyword, id FROM raw_posts WHERE id IS NOT NULL)
SELECT p.keyword, count(*) AS posts, count(*) FILTER (WHERE s.cleaned_text = '') AS empty_posts
FROM pairs p JOIN serving s USING (id) GROUP BY p.keyword"""

# ------------------------------------------------------------------ lag and health

LAG_CTE = f"""lagged AS (
  SELECT id, keyword, {parse_sql('date')} AS event_time, make_timestamp(year, month, day, hour, 0, 0) AS ingest_hour
  FROM raw_posts),
lag AS (SELECT *, epoch_us(ingest_hour - event_time) / 3600000000.0 AS lag_hours
        FROM lagged WHERE event_time IS NOT NULL)"""

INGEST_LAG_BY_KEYWORD_SQL = f"""WITH {LAG_CTE}
SELECT keyword, count(*) AS deliveries, min(lag_hours) AS min_lag_hours, avg(lag_hours) AS avg_lag_hours,
       max(lag_hours) AS max_lag_hours, count(*) FILTER (WHERE lag_hours > 168) AS over_7_days
FROM lag GROUP BY keyword"""

LATE_DELIVERIES_SQL = f"""WITH {LAG_CTE}
SELECT id, keyword, event_time, ingest_hour, lag_hours, CASE WHEN lag_hours > 168 THEN 'late' ELSE 'early' END AS kind
FROM lag WHERE lag_hours > 168 OR lag_hours < 0"""

RAW_QUALITY_BY_INGEST_HOUR_SQL = f"""WITH base AS (
  SELECT year, month, day, hour, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
    count(*) FILTER (WHERE username IS NULL) AS null_usernames, count(*) FILTER (WHERE text IS NULL) AS null_texts,
    count(*) FILTER (WHERE {parse_sql('date')} IS NULL) AS bad_dates
  FROM raw_posts GROUP BY ALL),
d AS (SELECT year, month, day, hour, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw_posts) GROUP BY ALL)
SELECT b.*, b.rows - d.distinct_rows AS exact_repeats FROM base b JOIN d USING (year, month, day, hour)"""

UNPARSEABLE_DATES_SQL = f"""SELECT date, count(*) AS rows, count(DISTINCT id) AS posts FROM raw_posts
WHERE {parse_sql('date')} IS NULL GROUP BY date"""

HOURLY_VOLUME_BY_KEYWORD_SQL = f"""SELECT keyword, date_trunc('hour', {parse_sql('date')}) AS event_hour,
  count(*) AS deliveries, count(DISTINCT id) AS posts
FROM raw_posts WHERE id IS NOT NULL AND {parse_sql('date')} IS NOT NULL GROUP BY ALL"""

NEW_POSTS_BY_INGEST_DAY_SQL = """WITH r AS (SELECT id, make_date(year, month, day) AS d FROM raw_posts WHERE id IS NOT NULL),
f AS (SELECT id, min(d) AS first_day FROM r GROUP BY id)
SELECT d AS ingest_date, count(*) AS rows, count(DISTINCT id) AS posts,
       count(DISTINCT CASE WHEN d = first_day THEN id END) AS new_posts
FROM r JOIN f USING (id) GROUP BY d"""

DELIVERIES_PER_POST_SQL = """WITH r AS (SELECT *, make_timestamp(year, month, day, hour, 0, 0) AS ih FROM raw_posts WHERE id IS NOT NULL),
d AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (ih) FROM r) GROUP BY id)
SELECT id, count(*) AS deliveries, count(DISTINCT keyword) AS keywords, count(DISTINCT ih) AS ingest_hours,
       min(ih) AS first_ingest, max(ih) AS last_ingest, count(*) - any_value(d.n) AS exact_repeats
FROM r JOIN d USING (id) GROUP BY id"""

TOPIC_PARTITION_SUMMARY_COUNTS_SQL = """SELECT kafka_partition, count(*) AS messages, min(kafka_offset) AS first_offset,
  max(kafka_offset) AS last_offset, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts,
  count(DISTINCT key) AS keys FROM post_messages GROUP BY kafka_partition"""

# ------------------------------------------------------------------ per keyword, per post

RETWEET_SHARE_BY_KEYWORD_SQL = f"""WITH {UNIQUE_CTE}
SELECT p.keyword, count(*) AS posts,
  count(*) FILTER (WHERE regexp_matches(u.text, '^{WS}*RT @')) AS retweets,
  count(*) FILTER (WHERE regexp_matches(u.text, '^{WS}*RT @')) / count(*) AS share
FROM pairs p JOIN uniq u USING (id) GROUP BY p.keyword"""

TEXT_LENGTH_PROFILE_SQL = f"""WITH {SERVING_CTE}, {UNIQUE_CTE}
SELECT p.keyword, count(*) AS posts, count(*) FILTER (WHERE u.text IS NULL) AS null_texts,
  avg(length(u.text)) AS avg_raw_length, max(length(u.text)) AS max_raw_length,
  count(*) FILTER (WHERE length(s.cleaned_text) > 512) AS over_512
FROM pairs p JOIN uniq u USING (id) JOIN serving s USING (id) GROUP BY p.keyword"""

TRENDING_KEYWORDS_SQL = f"""WITH {UNIQUE_CTE},
daily AS (SELECT p.keyword, CAST({parse_sql('u.date')} AS DATE) AS event_day, count(*) AS posts
  FROM pairs p JOIN uniq u USING (id) WHERE {parse_sql('u.date')} IS NOT NULL GROUP BY ALL)
SELECT a.keyword, a.event_day, a.posts, coalesce(b.posts, 0) AS prev_posts,
  CASE WHEN coalesce(b.posts, 0) > 0 THEN a.posts / b.posts END AS growth
FROM daily a LEFT JOIN daily b ON a.keyword = b.keyword AND b.event_day = a.event_day - INTERVAL 1 DAY"""

TOP_AUTHORS_BY_KEYWORD_SQL = f"""WITH {UNIQUE_CTE},
c AS (SELECT p.keyword, u.username, count(*) AS posts FROM pairs p JOIN uniq u USING (id)
      WHERE u.username IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY keyword ORDER BY posts DESC, username) AS INT) AS rank
FROM c) WHERE rank <= 10"""

TOP_HASHTAGS_BY_KEYWORD_SQL = f"""WITH {UNIQUE_CTE},
t AS (SELECT p.keyword, p.id, unnest(list_distinct(list_transform(
        regexp_extract_all(u.text, '#({WORD}+)', 1), lambda x: lower(x)))) AS hashtag
      FROM pairs p JOIN uniq u USING (id) WHERE u.text IS NOT NULL),
c AS (SELECT keyword, hashtag, count(*) AS posts FROM t GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY keyword ORDER BY posts DESC, hashtag) AS INT) AS rank
FROM c) WHERE rank <= 10"""

TOP_TERMS_BY_KEYWORD_SQL = f"""WITH {SERVING_CTE},
pairs AS (SELECT DISTINCT keyword, id FROM raw_posts WHERE id IS NOT NULL),
t AS (SELECT p.keyword, p.id, unnest(list_distinct(list_filter(string_split(s.cleaned_text, ' '), lambda x: x <> ''))) AS term
      FROM pairs p JOIN serving s USING (id)),
c AS (SELECT keyword, term, count(*) AS posts FROM t GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY keyword ORDER BY posts DESC, term) AS INT) AS rank
FROM c) WHERE rank <= 20"""

TOP_MENTIONED_USERS_SQL = f"""WITH {UNIQUE_CTE},
t AS (SELECT id, unnest(list_distinct(list_transform(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1),
        lambda x: lower(x)))) AS mentioned FROM uniq WHERE text IS NOT NULL),
c AS (SELECT mentioned, count(*) AS posts FROM t GROUP BY mentioned)
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY posts DESC, mentioned) AS INT) AS rank FROM c)
WHERE rank <= 50"""

KEYWORD_OVERLAP_SQL = """WITH pairs AS (SELECT DISTINCT keyword, id FROM raw_posts WHERE id IS NOT NULL)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared
FROM pairs a JOIN pairs b ON a.id = b.id AND a.keyword < b.keyword GROUP BY ALL"""

AUTHOR_ACTIVITY_SQL = f"""WITH {UNIQUE_CTE},
a AS (SELECT username, count(*) AS posts, min({parse_sql('date')}) AS first_post,
             max({parse_sql('date')}) AS last_post
      FROM uniq WHERE username IS NOT NULL GROUP BY username),
k AS (SELECT u.username, count(DISTINCT r.keyword) AS keywords FROM uniq u JOIN raw_posts r USING (id)
      WHERE u.username IS NOT NULL GROUP BY u.username)
SELECT a.*, k.keywords FROM a JOIN k USING (username)"""


RECONCILE_STAGES_SQL = f"""WITH found AS MATERIALIZED ({KEYWORD_SEARCH_SQL}),
posts AS (SELECT DISTINCT f.keyword, f.id, CAST(s.date AS DATE) AS event_day FROM found f JOIN source_posts s USING (id)),
landed AS (SELECT DISTINCT keyword, id, 1 AS landed FROM raw_posts),
scored AS (SELECT DISTINCT id, 1 AS scored FROM sentiment_current WHERE sentiment IS NOT NULL)
SELECT p.keyword, p.event_day, count(*) AS found, count(l.landed) AS landed, count(l.landed * s.scored) AS scored
FROM posts p LEFT JOIN landed l ON l.keyword = p.keyword AND l.id = p.id LEFT JOIN scored s ON s.id = p.id
GROUP BY p.keyword, p.event_day"""

REPAIR_LOST_USERNAMES_SQL = """WITH seen AS (
  SELECT id, username, row_number() OVER (PARTITION BY id ORDER BY year DESC, month DESC, day DESC, hour DESC, username) AS n
  FROM raw_posts WHERE username IS NOT NULL),
posted AS (SELECT id, min("user".username) AS username FROM source_posts GROUP BY id)
SELECT r.id, coalesce(r.username, s.username, p.username) AS username, r.text, r.date, r.keyword, r.year, r.month, r.day, r.hour
FROM raw_posts r LEFT JOIN seen s ON s.id = r.id AND s.n = 1 LEFT JOIN posted p ON p.id = r.id"""


# ------------------------------------------------------------------ upkeep

COMPACT_RAW_LAKE_SQL = "SELECT * FROM raw_posts"

PURGE_DELETED_POSTS_SQL = """WITH r AS (SELECT id, count(*) AS n FROM raw_posts WHERE id IS NOT NULL GROUP BY id),
s AS (SELECT id, count(*) AS n FROM sentiment_current GROUP BY id)
SELECT id, coalesce(r.n, 0) AS raw_rows, coalesce(s.n, 0) AS sentiment_rows
FROM r FULL JOIN s USING (id) WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM source_posts)"""

RECOVER_MISSED_POSTS_SQL = f"""WITH {SEARCH_CTE}
SELECT id, u.username AS username, rawContent AS text,
  strftime(date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
  || CASE WHEN microsecond(date AT TIME ZONE 'UTC') % 1000000 <> 0
          THEN '.' || lpad(CAST(microsecond(date AT TIME ZONE 'UTC') % 1000000 AS VARCHAR), 6, '0') ELSE '' END
  || '+00:00' AS date,
  keyword, 2024 AS year, 4 AS month, 1 AS day, 0 AS hour
FROM found f WHERE date < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM raw_posts r WHERE r.id = f.id AND r.keyword = f.keyword)"""


def serving_of(table: str) -> str:
    """The serving rows made from another table of raw rows."""
    return f"(WITH {SERVING_CTE.replace('FROM raw_posts', f'FROM {table}')} SELECT * FROM serving)"


REFRESH_SERVING_TABLE_SQL = f"""WITH earlier AS (SELECT * FROM raw_posts WHERE make_date(year, month, day) <= DATE '2024-03-30'),
kept AS (SELECT * FROM raw_posts WHERE id IS NULL OR id IN (SELECT id FROM source_posts)),
o AS {serving_of("earlier")}, n AS {serving_of("kept")}
SELECT coalesce(n.id, o.id) AS id, CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  n.username, n.cleaned_text, n.date, n.keyword, n.year, n.month, n.day
FROM n FULL JOIN o ON n.id = o.id
WHERE n.id IS NULL OR o.id IS NULL OR (n.username, n.cleaned_text, n.date, n.keyword) IS DISTINCT FROM (o.username, o.cleaned_text, o.date, o.keyword)"""


def all_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "clean_text": CLEAN_TEXT_SQL,
        "remove_stopwords": REMOVE_STOPWORDS_SQL,
        "parse_event_time": PARSE_EVENT_TIME_SQL,
        "format_event_time": FORMAT_EVENT_TIME_SQL,
        "ingest_hour_counts": INGEST_HOUR_COUNTS_SQL,
        "scan_ingest_day": SCAN_INGEST_DAY_SQL,
        "scan_lake_flat": SCAN_LAKE_FLAT_SQL,
        "unique_posts_by_id": UNIQUE_POSTS_BY_ID_SQL,
        "export_serving_table": EXPORT_SERVING_TABLE_SQL,
        "model_input": MODEL_INPUT_SQL,
        "preview_rows": PREVIEW_ROWS_SQL,
        "lexicon_sentiment": LEXICON_SENTIMENT_SQL,
        "classify_sentiment": CLASSIFY_SENTIMENT_SQL,
        "upsert_sentiment": UPSERT_SENTIMENT_SQL,
        "sentiment_label_changes": SENTIMENT_LABEL_CHANGES_SQL,
        "sentiment_by_keyword": SENTIMENT_BY_KEYWORD_SQL,
        "daily_sentiment_by_keyword": DAILY_SENTIMENT_BY_KEYWORD_SQL,
        "author_sentiment_profile": AUTHOR_SENTIMENT_PROFILE_SQL,
        "unscored_posts": UNSCORED_POSTS_SQL,
        "orphan_sentiment_rows": ORPHAN_SENTIMENT_ROWS_SQL,
        "evaluate_sentiment_labels": EVALUATE_SENTIMENT_LABELS_SQL,
        "empty_after_cleaning": EMPTY_AFTER_CLEANING_SQL,
        "ingest_lag_by_keyword": INGEST_LAG_BY_KEYWORD_SQL,
        "late_deliveries": LATE_DELIVERIES_SQL,
        "raw_quality_by_ingest_hour": RAW_QUALITY_BY_INGEST_HOUR_SQL,
        "unparseable_dates": UNPARSEABLE_DATES_SQL,
        "hourly_volume_by_keyword": HOURLY_VOLUME_BY_KEYWORD_SQL,
        "new_posts_by_ingest_day": NEW_POSTS_BY_INGEST_DAY_SQL,
        "deliveries_per_post": DELIVERIES_PER_POST_SQL,
        "retweet_share_by_keyword": RETWEET_SHARE_BY_KEYWORD_SQL,
        "text_length_profile": TEXT_LENGTH_PROFILE_SQL,
        "trending_keywords": TRENDING_KEYWORDS_SQL,
        "top_authors_by_keyword": TOP_AUTHORS_BY_KEYWORD_SQL,
        "top_hashtags_by_keyword": TOP_HASHTAGS_BY_KEYWORD_SQL,
        "top_terms_by_keyword": TOP_TERMS_BY_KEYWORD_SQL,
        "top_mentioned_users": TOP_MENTIONED_USERS_SQL,
        "keyword_overlap": KEYWORD_OVERLAP_SQL,
        "author_activity": AUTHOR_ACTIVITY_SQL,
    }
