"""Text normalisation as single JVM-side column expressions.

Cleaning is a fixed chain of regular-expression rewrites applied in order; each
rule is lossy on purpose and defines the output, so the rules are kept exact:

1. lower-case (Unicode rules);
2. drop ``http`` and the run of non-whitespace after it, even inside a word;
3. drop ``@`` and the ASCII word after it (also inside an e-mail address);
4. drop ``#`` and the ASCII word after it (the whole tag, not just the sign);
5. drop everything but ASCII letters and ASCII whitespace, fusing neighbours;
6. turn each ASCII whitespace run into one space;
7. trim.

"ASCII whitespace" is space, tab, newline, vertical tab, form feed and carriage
return.  A no-break space is not whitespace, so it is deleted by rule 5.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ASCII whitespace set, spelled out so every regex engine agrees on it.
WS = r" \t\n\x0B\f\r"

URL_PATTERN = rf"http[^{WS}]+"
MENTION_PATTERN = r"@[A-Za-z0-9_]+"
HASHTAG_PATTERN = r"#[A-Za-z0-9_]+"
# All but ASCII letters and white space.  Java finds a class of plain ranges ten times faster than the negated one.
NON_LETTER_PATTERN = r"[\x00-\x08\x0E-\x1F\x21-\x40\x5B-\x60\x7B-\x{10FFFF}]+"
WS_RUN_PATTERN = rf"[{WS}]+"

# Characters the classifier sees: the first 512 code points of the cleaned text.
MODEL_TEXT_CHARS = 512

# Largest stop-word list accepted; the list is inlined into the plan as a set.
MAX_STOP_WORDS = 100_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: str | Column) -> Column:
    """Normalise post text (rules 1 to 7 above). Null stays null; '' may result."""
    c = F.lower(_col(text))
    c = F.regexp_replace(c, URL_PATTERN, "")
    c = F.regexp_replace(c, MENTION_PATTERN, "")
    c = F.regexp_replace(c, HASHTAG_PATTERN, "")
    c = F.regexp_replace(c, NON_LETTER_PATTERN, "")
    c = F.regexp_replace(c, WS_RUN_PATTERN, " ")
    # After rule 6 every whitespace run is a single space, so trimming spaces is rule 7.
    return F.trim(c)


def normalise_stop_words(words: Iterable[str | None]) -> list[str]:
    """Trim and lower-case stop words; drop empty entries and repeats."""
    out = set()
    for w in words:
        if w is None:
            continue
        w = w.strip(" \t\n\x0b\f\r").lower()
        if w:
            out.add(w)
    return sorted(out)


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """Load a stop-word table as a normalised list, refusing unbounded input.

    The list is configuration, not data: it is inlined into the plan as a hash
    set, so its size is checked before it is brought to the driver.
    """
    words = (
        stop_words.select(F.lower(F.btrim(F.col(column), F.lit(" \t\n\x0b\f\r"))).alias("w"))
        .where("w is not null and w != ''")
        .distinct()
        .limit(MAX_STOP_WORDS + 1)
        .collect()
    )
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"stop-word list exceeds {MAX_STOP_WORDS} entries")
    return normalise_stop_words(r.w for r in words)


def remove_stopwords(text: str | Column, stop_words: Iterable[str]) -> Column:
    """Drop stop words as whole space-separated tokens; keep order and repeats.

    A null text gives ''.  ``stop_words`` must already be normalised (see
    :func:`normalise_stop_words`).  The filter runs as a higher-order function
    inside the JVM; with more than a handful of words Catalyst turns the
    ``isin`` into a hash-set lookup.
    """
    words = list(stop_words)
    tokens = F.split(_col(text), " ")
    if words:
        kept = F.filter(tokens, lambda w: ~w.isin(words))
    else:
        kept = tokens
    return F.coalesce(F.array_join(kept, " "), F.lit(""))


def model_text(cleaned: str | Column, chars: int = MODEL_TEXT_CHARS) -> Column:
    """The classifier's input: the first ``chars`` code points; null gives ''."""
    return F.coalesce(F.substring(_col(cleaned), 1, chars), F.lit(""))


# Stand-in lexicon model used to test the scoring flow: whole tokens only.
POSITIVE_WORDS = ["bagus", "senang"]
NEGATIVE_WORDS = ["buruk", "kecewa"]


def lexicon_score(text: str | Column) -> Column:
    """Positive minus negative lexicon tokens of a space-separated text."""
    return F.aggregate(
        F.split(_col(text), " "),
        F.lit(0),
        lambda acc, w: acc
        + F.when(w.isin(POSITIVE_WORDS), 1).when(w.isin(NEGATIVE_WORDS), -1).otherwise(0),
    )


def score_label(score: str | Column) -> Column:
    s = _col(score)
    return F.when(s > 0, "positive").when(s < 0, "negative").otherwise("neutral")
