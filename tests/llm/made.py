"""Small made-up texts for the tests, with the odd rows that real tables hold."""

from __future__ import annotations

import random


def texts(seed: int, n: int, words: int = 60, vocabulary: int = 400) -> list[str]:
    """Random texts over a small invented vocabulary."""
    r = random.Random(seed)
    known = [f"w{i}" for i in range(vocabulary)]
    return [" ".join(r.choice(known) for _ in range(r.randrange(1, words))) for _ in range(n)]


ODD = [None, "", " \t\n ", "one", "same same same", "é ü ß", "x" * 5000]
