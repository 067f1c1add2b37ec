"""Splitting texts into words, as column expressions and inside Python tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII white space that separates words.
SPACE = " \t\n\x0b\f\r"

#: Odd multiplier of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Words of more bytes than this are hashed one by one.
LONG_WORD = 64


def word_array(text: Column) -> Column:
    """The words of a text: what stands between runs of ASCII white space."""
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(inner) > 0, F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def as_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null becomes an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each hash over all of its bits, without merging any two."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and where each text starts (with the end last).

    Words are runs of characters other than ASCII white space.  They are hashed
    together, eight bytes of each at a time; the few long ones one by one.
    """
    joined = b"".join([b" ", b" ".join(texts), b" ", bytes(8)])
    data = np.frombuffer(joined, np.uint8)[:-8]
    space = (data == 32) | ((data >= 9) & (data <= 13))
    turns = np.flatnonzero(space[1:] != space[:-1]) + 1
    begin, size = turns[::2], turns[1::2] - turns[::2]
    eight = np.ndarray(len(data), "<u8", joined, strides=(1,))
    found = mix(size.astype(np.uint64))
    for done in range(0, LONG_WORD, 8):
        left = np.flatnonzero(size > done) if done else slice(None)
        unused = np.maximum(8 - (size[left] - done), 0).astype(np.uint64) * np.uint64(8)
        found[left] = mix(found[left] ^ (eight[begin[left] + done] << unused))
    for i in np.flatnonzero(size > LONG_WORD):
        found[i] = xxhash.xxh64_intdigest(joined[begin[i]:begin[i] + size[i]])
    ends = np.cumsum([0] + [len(t) + 1 for t in texts])
    return found, np.searchsorted(begin, ends + 1)


def window_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every window of ``width`` words inside one text.

    Returns the hashes and the position of each window's first word.  The hash is
    a polynomial in ``BASE`` modulo 2**64; prefix sums give all windows at once.
    """
    n = len(words)
    if n < width:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    power = np.full(n, BASE, np.uint64)
    back = np.full(n - width + 1, INVERSE, np.uint64)
    power[0] = back[0] = 1
    power, back = np.cumprod(power, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power, dtype=np.uint64)])
    rolled = (prefix[width:] - prefix[:-width]) * back
    inside = np.ones(n - width + 1, bool)
    for end in starts[1:-1]:
        inside[max(0, end - width + 1):end] = False
    at = np.flatnonzero(inside)
    return mix(rolled[at]), at
