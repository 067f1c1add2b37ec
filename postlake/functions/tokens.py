"""Entity extraction from raw post text: hashtags, mentions, retweet prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '#' then the longest run of letters or digits of any script or '_'.
HASHTAG = r"#([\p{L}\p{N}_]+)"
# '@' then the longest run of ASCII letters, digits or '_'.
MENTION = r"@([A-Za-z0-9_]+)"
# A retweet: after leading ASCII whitespace, 'RT @' and an ASCII name.
RETWEET = r"^[ \t\n\x0B\f\r]*RT @([A-Za-z0-9_]+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hashtags(text: str | Column) -> Column:
    """Distinct lower-cased hashtags of a text (empty for null text)."""
    return F.array_distinct(F.transform(
        F.coalesce(F.regexp_extract_all(_col(text), F.lit(HASHTAG), 1), F.array().cast("array<string>")),
        lambda t: F.lower(t),
    ))


def mentions(text: str | Column) -> Column:
    """Distinct lower-cased mentioned names of a text (empty for null text)."""
    return F.array_distinct(F.transform(
        F.coalesce(F.regexp_extract_all(_col(text), F.lit(MENTION), 1), F.array().cast("array<string>")),
        lambda t: F.lower(t),
    ))


def is_retweet(text: str | Column) -> Column:
    """True when the text starts (after ASCII whitespace) with 'RT @' in that case."""
    return F.coalesce(_col(text).rlike(r"^[ \t\n\x0B\f\r]*RT @"), F.lit(False))


def retweeted_name(text: str | Column) -> Column:
    """The lower-cased name after a leading 'RT @', or null."""
    name = F.regexp_extract(_col(text), RETWEET, 1)
    return F.when(name != "", F.lower(name))
