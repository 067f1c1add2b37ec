"""Score texts for toxicity by two language models, one of toxic and one of ordinary texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from postlake.llm.labelled import logistic, sample, sigmoid, with_scores

#: Lower-case letters; ASCII punctuation and control characters become spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
PLAIN_LINES = PLAIN[:10] + b"\n" + PLAIN[11:]
DISCOUNT = 0.75
MARGIN = 2.5


class Vocabulary(dict):
    """Numbers of known words; all others share number 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


def numbered(texts: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all words, of the words before them (1 at the start of a text), and words per text."""
    parts = [np.fromiter(map(vocabulary.__getitem__, w), np.int64, len(w)) for w in (t.translate(PLAIN).split() for t in texts)]
    n = np.array([len(p) for p in parts], np.int64)
    word = np.concatenate(parts) if parts else np.empty(0, np.int64)
    before = np.concatenate([[1], word[:-1]]) if len(word) else word
    before[(np.cumsum(n) - n)[n > 0]] = 1
    return word, before, n


def distinct_lines(texts: list[bytes]) -> list[bytes]:
    """Every line once: copied passages are no new evidence of how a class speaks."""
    return list(dict.fromkeys(line for t in texts for line in t.translate(PLAIN_LINES).split(b"\n")))


@dataclass
class PairModel:
    """Interpolated Kneser-Ney bigrams of one class over a distribution shared by the classes."""

    pairs: np.ndarray  # sorted, word before * size + word
    chances: np.ndarray  # discounted share of each pair among all that follow its first word
    rest: np.ndarray  # by first word: the share left to single words
    single: np.ndarray  # by word: smoothed share of the different words it follows

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, firm: np.ndarray, shared: np.ndarray, judged: np.ndarray) -> PairModel:
        """``firm`` marks the pairs, and ``judged`` the words, with enough evidence in both classes together.

        Other words keep their shared chance, so that they speak for neither class.
        """
        size = len(shared)
        follows = np.bincount(keys % size, minlength=size) * judged
        total = max(1, follows.sum())
        mass = shared[judged].sum()
        smooth = DISCOUNT * (follows > 0).sum() / total if follows.any() else 1.0
        single = np.where(judged, np.maximum(follows - DISCOUNT, 0) / total * mass + smooth * shared, shared)
        before = keys // size
        after = np.bincount(before, counts, size)
        chances = (counts[firm] - DISCOUNT) / after[before[firm]]
        return cls(keys[firm], chances, 1 - np.bincount(before[firm], chances, size), single)

    def log_chance(self, word: np.ndarray, before: np.ndarray) -> np.ndarray:
        pair = np.zeros(len(word))
        if len(self.pairs):
            key = before * len(self.single) + word
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            pair = np.where(self.pairs[at] == key, self.chances[at], 0.0)
        return np.log(pair + self.rest[before] * self.single[word])


@dataclass
class ToxicModel:
    vocabulary: Vocabulary
    toxic: PairModel
    ordinary: PairModel
    weights: np.ndarray

    def surplus(self, texts: list[bytes]) -> np.ndarray:
        """How much likelier, per word, the toxic model finds each text.

        The first column takes all words.  The second takes only those that the
        toxic model finds ``MARGIN`` likelier, on a log scale: a few insults in a
        long text would drown in the first.
        """
        word, before, n = numbered(texts, self.vocabulary)
        gain = self.toxic.log_chance(word, before) - self.ordinary.log_chance(word, before)
        of = np.repeat(np.arange(len(n)), n)
        per_word = [np.bincount(of, g, len(n)) / np.maximum(n, 1) for g in (gain, np.where(gain > MARGIN, gain, 0.0))]
        return np.column_stack([per_word[0], np.log1p(1000 * per_word[1])])

    def score(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.surplus(texts) @ self.weights[:-1] + self.weights[-1])


def count(texts: list[bytes], labels: np.ndarray, least: int, least_toxic: int) -> ToxicModel:
    """The two language models, without the step to a chance.

    They share one distribution of single words, from the different words that
    each follows in either class.  A word or pair counts for a class of its own
    only when seen ``least`` times in all, or a word ``least_toxic`` times in toxic
    texts; rarer expressions are left to the shared counts.
    """
    classes = [distinct_lines([t for t, y in zip(texts, labels) if y == c]) for c in (0, 1)]
    words, seen = np.unique([w for c in classes for t in c for w in t.split()] or [b""], return_counts=True)
    vocabulary = Vocabulary({w: i for i, w in enumerate(words[seen > 1].tolist(), 2)})
    size = len(vocabulary) + 2
    found = []
    for lines in classes:
        word, before, _ = numbered(lines, vocabulary)
        found.append(np.unique(before * size + word, return_counts=True))
    follows = [np.bincount(keys % size, minlength=size) for keys, _ in found]
    shared = (follows[0] + follows[1] + 0.5) / (follows[0] + follows[1] + 0.5).sum()
    judged = (follows[0] + follows[1] >= least) | (follows[1] >= least_toxic)
    judged[0] = False
    keys, item = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    enough = keys[np.bincount(item, np.concatenate([n for _, n in found]), len(keys)) >= least]
    ordinary, toxic = (PairModel.of(k, n, np.isin(k, enough), shared, judged) for k, n in found)
    return ToxicModel(vocabulary, toxic, ordinary, np.zeros(3))


def fit(texts: list[bytes], labels: np.ndarray, folds: int = 4, least: int = 20, least_toxic: int = 3) -> ToxicModel:
    """Count over all texts; learn the step to a chance from texts that a count left out."""
    model = count(texts, labels, least, least_toxic)
    if len(texts) < folds or len(set(labels)) < 2:
        model.weights[-1] = 4 * (labels.mean() - 0.5) if len(texts) else 0.0
        return model
    fold, surplus = np.arange(len(texts)) % folds, np.zeros((len(texts), 2))
    for k in range(folds):
        other = count([t for t, f in zip(texts, fold) if f != k], labels[fold != k], least, least_toxic)
        surplus[fold == k] = other.surplus([t for t, f in zip(texts, fold) if f == k])
    model.weights = logistic(surplus, labels, 0.01)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
                   label: str = "toxic", most: int = 4000) -> DataFrame:
    """``docs`` with ``score``: the chance, from 0 to 1, that a text is labelled toxic.

    Two Kneser-Ney models, of toxic and of ordinary texts, give each text a
    log-likelihood per word; their difference makes the score.  They are counted
    over at most ``most`` labelled texts outside the held-out quarter.  Null and
    empty texts show no difference and score as such a text.
    """
    model = fit(*sample(docs, labels, id_col, text, label, most))
    return with_scores(docs, text, model.score)
