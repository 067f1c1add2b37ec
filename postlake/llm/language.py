"""Tell the language of web pages from text, markup and address together."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.words import as_bytes
from postlake.session import checkpoint_root

ENTITY = re.compile(rb"&#?\w+;")
CODE = re.compile(rb"<(script|style)\b", re.I)
CODE_END = {name: re.compile(rb"</" + name + rb"\s*>", re.I) for name in (b"script", b"style")}
HTML = re.compile(rb"<html\b[^>]*", re.I)
LANG = re.compile(rb"\blang\s*+=\s*+[\"']?\s*+([a-z]{2,3})", re.I)
KINDS = 1 << 15
#: Letters tell the same story many times over; so many count as one independent piece of evidence.
LETTERS_PER_CLUE = 12


def visible(page: bytes) -> bytes:
    """The text of a page without tags, comments, scripts, styles and entities, in one pass from left to right.

    What is opened but never closed is not sought again, so broken pages take no longer than others.
    """
    kept, at, never = [], 0, set()

    def end(mark: bytes, begin: int) -> int:
        """Where the next ``mark`` ends, or 0 if there is none."""
        if mark in never:
            return 0
        if mark in CODE_END:
            m = CODE_END[mark].search(page, begin)
            stop = m.end() if m else 0
        else:
            stop = page.find(mark, begin) + len(mark) if page.find(mark, begin) >= 0 else 0
        if not stop:
            never.add(mark)
        return stop

    while (k := page.find(b"<", at)) >= 0:
        code = CODE.match(page, k)
        stop = (code and end(code[1].lower(), k)) or (page.startswith(b"<!--", k) and end(b"-->", k + 4)) or end(b">", k)
        if not stop:
            break
        kept += [page[at:k], b" "]
        at = stop
    return ENTITY.sub(b" ", b"".join([*kept, page[at:]]))


def declared_language(page: bytes) -> str | None:
    """The language that the page's html tag names."""
    found = (LANG.search(tag[0]) for tag in HTML.finditer(page))
    return next((m[1].lower().decode() for m in found if m), None)


def trigrams(text: bytes) -> np.ndarray:
    """Hash slots of the byte trigrams of a text, without digits, marks and letter case."""
    letters = np.frombuffer(b" " + b" ".join(re.findall(rb"[a-z\x80-\xff]+", text.lower())) + b" ", np.uint8).astype(np.uint32)
    return ((letters[:-2] * 961 + letters[1:-1] * 31 + letters[2:]) * 2654435761 >> 7) % KINDS


def fit(docs: DataFrame, text: str, lang: str, most: int) -> tuple[list[str], np.ndarray]:
    """Languages, and the log chance of each trigram slot in each of them.

    At most ``most`` texts of every language are read, in the order of their hash.
    """
    named = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = {r["lang"]: r["count"] for r in named.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, most / n))).otherwise(share)
    chosen = named.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names = b["lang"].to_pylist()
            texts = as_bytes(b["text"])
            for name in set(names):
                slots, n = np.unique(np.concatenate([trigrams(t) for t, k in zip(texts, names) if k == name]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(slots)), pa.array(slots, pa.int64()), pa.array(n, pa.int64())],
                                                 ["lang", "slot", "n"])

    found = chosen.mapInArrow(tally, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(counts)
    table = np.full((len(names), KINDS), 0.5)
    where = np.array([names.index(x) for x in found["lang"].to_pylist()], int)
    np.add.at(table, (where, np.array(found["slot"], int)), np.array(found["n"], float))
    return names, np.log(table / table.sum(1, keepdims=True))


def shares(level: list[str], parent: list[Column], names: list[str], strength: float, own: bool) -> list[Column]:
    """Smoothed share of each language at one level, the page's own part taken off if ``own``."""
    mine = [F.col(f"p_{k}") if own else F.lit(0.0) for k in range(len(names))]
    left = [F.greatest(F.col(c) - m, F.lit(0.0)) for c, m in zip(level, mine)]
    total = sum(left, F.lit(strength))
    return [(x + strength * up) / total for x, up in zip(left, parent)]


def page_languages(pages: DataFrame, docs: DataFrame, id_col: str = "page_id", url: str = "url", html: str = "html",
                   text: str = "text", lang: str = "lang", most: int = 1000, strength: float = 5.0) -> DataFrame:
    """The likeliest language of every page, by Bayes' rule over three kinds of evidence.

    Text: byte trigrams under a model of each language, fitted to at most ``most``
    of the labelled ``docs`` a language.  Markup: how often pages that declare a
    language are in each.  Address: the mix of languages on the page's host, drawn
    towards that of its suffix, and this towards that of all pages, with the
    weight of ``strength`` pages at each step.  The last two are sums of what the
    texts alone say, without the page itself.

    Returns ``id_col, host, suffix, declared, text_lang, lang, score`` for every
    page.  A page without text, address or declaration is judged by the rest;
    without labelled docs the language is null.
    """
    checkpoint_root(pages.sparkSession)
    names, chances = fit(docs, text, lang, most)
    slots = [f"p_{k}" for k in range(len(names))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            declared, rows = [], []
            for page in as_bytes(b["html"]):
                declared.append(declared_language(page))
                found = trigrams(visible(page))
                fit_of = chances[:, found].sum(1) / LETTERS_PER_CLUE if len(found) else np.zeros(len(names))
                likely = np.exp(fit_of - fit_of.max()) if names else fit_of
                rows.append(np.maximum(likely / likely.sum(), 1e-9) if names else likely)
            parts = np.array(rows).reshape(len(rows), len(names)).T
            yield pa.RecordBatch.from_arrays(
                [b["id"], b["host"], b["suffix"], pa.array(declared, pa.string()), *map(pa.array, parts)],
                ["id", "host", "suffix", "declared", *slots])

    host = F.lower(F.regexp_extract(F.col(url), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    source = pages.select(F.col(id_col).alias("id"), F.nullif(host, F.lit("")).alias("host"), F.col(html).alias("html")).select(
        "id", "host", F.substring_index("host", ".", -1).alias("suffix"), "html")
    kinds = source.schema["id"].dataType.simpleString()
    seen = source.mapInArrow(read, ", ".join([f"id {kinds}", "host string", "suffix string", "declared string", *(f"{s} double" for s in slots)])).checkpoint()
    if not names:
        return seen.select(F.col("id").alias(id_col), "host", "suffix", "declared", F.lit(None).cast("string").alias("text_lang"),
                           F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("score"))

    def level(name: str) -> DataFrame:
        return seen.groupBy(F.col(name).alias(f"{name}_of")).agg(*[F.sum(s).alias(f"{name}_{s}") for s in slots])

    total = seen.agg(*[F.sum(s) for s in slots]).first()
    every = [((x or 0.0) + 1) / (sum(y or 0.0 for y in total) + len(names)) for x in total]
    joined = seen
    for name in ("suffix", "host", "declared"):
        side = level(name)
        joined = joined.join(side, F.col(name).eqNullSafe(F.col(f"{name}_of")), "left")
    of = lambda name: [f"{name}_{s}" for s in slots]
    prior = shares(of("host"), shares(of("suffix"), [F.lit(x) for x in every], names, strength, True), names, strength, True)
    # The chance of the declaration given the language, up to a factor that all languages share.
    markup = [x / F.lit(y) for x, y in zip(shares(of("declared"), [F.lit(x) for x in every], names, strength, True), every)]
    weight = [F.col(s) * a * F.when(F.col("declared").isNull(), 1.0).otherwise(b) for s, a, b in zip(slots, prior, markup)]
    best = lambda xs: F.array_max(F.array(*[F.struct(x.alias("w"), F.lit(n).alias("lang")) for x, n in zip(xs, names)]))
    return joined.select("id", "host", "suffix", "declared", best([F.col(s) for s in slots])["lang"].alias("text_lang"),
                         best(weight).alias("best"), sum(weight, F.lit(0.0)).alias("all")).select(
        F.col("id").alias(id_col), "host", "suffix", "declared", "text_lang", "best.lang", (F.col("best.w") / F.col("all")).alias("score"))
