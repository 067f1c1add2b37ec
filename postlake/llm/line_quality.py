"""Judge texts by labelling each of their lines good or bad."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame

from postlake.llm.labelled import logistic, sample, sigmoid, with_scores

MARKS, CAPITALS, DIGITS = b"#*$%&|<>{}[]=_~^\\/@+", bytes(range(65, 91)), bytes(range(48, 58))
#: Upper edges of the bins that each measure of a line falls into.
BINS = {
    "words": (0, 1, 3, 6, 12, 25, 50, 100),
    "marks": (0, 0.01, 0.03, 0.08, 0.15, 0.3),
    "capitals": (0, 0.02, 0.05, 0.15, 0.5),
    "digits": (0, 0.02, 0.1, 0.3),
    "exclaimed": (0, 0.01, 0.05, 0.15),
    "distinct": (0.1, 0.3, 0.5, 0.7, 0.85, 0.95),
    "doubled": (0, 0.05, 0.2, 0.6),
    "length": (2, 3.5, 4.5, 6, 8, 12),
    "seen": (0,),
}
EDGES = [np.array(e, float) for e in BINS.values()]
STARTS = np.cumsum([0] + [len(e) + 1 for e in EDGES])
WIDTH = int(STARTS[-1])


def measures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin numbers of each line, the characters in it (one at least), and the lines of each text."""
    rows, sizes, counts = [], [], []
    for text in texts:
        seen: set[bytes] = set()
        lines = text.split(b"\n")
        counts.append(len(lines))
        for line in lines:
            w, n = line.split(), len(line) or 1
            k = len(w) or 1
            rows.append((len(w), (n - len(line.translate(None, MARKS))) / n, (n - len(line.translate(None, CAPITALS))) / n,
                         (n - len(line.translate(None, DIGITS))) / n, line.count(b"!") / n, len(set(w)) / k,
                         sum(map(eq, w, w[1:])) / k, n / k, bool(w) and line in seen))
            seen.add(line)
            sizes.append(n)
    values = np.array(rows, float)
    for c in (1, 2, 3):
        values[:, c] -= (np.array(sizes) == 1) & (values[:, 0] == 0)  # an empty line has none of these
    bins = np.column_stack([s + np.searchsorted(e, v, "left") for s, e, v in zip(STARTS, EDGES, values.T)])
    return bins, np.array(sizes, float), np.array(counts)


def neighbours(bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Feature numbers of each line: its own bins and, under other numbers, those of the lines beside it."""
    none = np.full((1, bins.shape[1]), 3 * WIDTH)
    before, after = np.concatenate([none, bins[:-1] + WIDTH]), np.concatenate([bins[1:] + 2 * WIDTH, none])
    ends = np.cumsum(counts)
    before[np.concatenate([[0], ends[:-1]])], after[ends - 1] = none, none
    return np.concatenate([bins, before, after], axis=1)


@dataclass
class LineModel:
    """A linear-chain conditional random field over two labels, and the step from lines to texts."""

    weights: np.ndarray  # for the label "good", by feature
    moves: np.ndarray  # log potentials from label to label
    text_weights: np.ndarray  # from the log odds of the good share of a text

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance that each line is good, and the expected moves between labels.

        Forward and backward passes run over all texts at once, longest first,
        one line number at a time.
        """
        node = np.ones((len(features), 2))
        node[:, 1] = np.exp(np.clip(self.weights[features].sum(1), -30, 30))
        node /= node.sum(1, keepdims=True)
        order = np.argsort(-counts, kind="stable")
        first, n = (np.cumsum(counts) - counts)[order], counts[order]
        active = [int(np.searchsorted(-n, -t, "left")) for t in range(int(n[0]) + 1)]  # texts with over t lines
        move = np.exp(self.moves)
        ahead, back = node.copy(), np.ones_like(node)
        for t in range(1, int(n[0])):
            at = first[:active[t]] + t
            a = (ahead[at - 1] @ move) * node[at]
            ahead[at] = a / a.sum(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(int(n[0]) - 1, 0, -1):
            at = first[:active[t]] + t
            after = node[at] * back[at]
            b = after @ move.T
            joint = ahead[at - 1][:, :, None] * move * after[:, None, :]
            pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            back[at - 1] = b / b.sum(1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(1), pairs

    def good_share(self, texts: list[bytes]) -> np.ndarray:
        """Log odds of the share of each text that lies in good lines, by characters."""
        bins, sizes, counts = measures(texts)
        good, _ = self.marginals(neighbours(bins, counts), counts)
        starts = np.cumsum(counts) - counts
        share = np.clip(np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts), 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def score(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.good_share(texts) * self.text_weights[0] + self.text_weights[1]) if texts else np.empty(0)


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 120, rate: float = 0.1, decay: float = 1e-4) -> LineModel:
    """Fit the field by gradient ascent; every line starts from the label of its text.

    Texts weigh alike, whatever their number of lines.  Without texts of both
    labels the model gives every text the same score.
    """
    model = LineModel(np.zeros(3 * WIDTH + 1), np.zeros((2, 2)), np.array([1.0, 0.0]))
    if len(set(labels)) < 2:
        return LineModel(model.weights, model.moves, np.array([0.0, 4.0 * (labels.mean() - 0.5) if len(labels) else 0.0]))
    bins, _, counts = measures(texts)
    features = neighbours(bins, counts)
    line_labels, weight = np.repeat(labels, counts), np.repeat(1 / counts, counts)
    seen = np.array([[((1 - labels) * (counts - 1)).sum(), 0], [0, (labels * (counts - 1)).sum()]])
    scale = len(texts)
    flat, m, v = features.ravel(), 0.0, 0.0
    for step in range(1, steps + 1):
        good, pairs = model.marginals(features, counts)
        slope = np.bincount(flat, np.repeat((line_labels - good) * weight, features.shape[1]), len(model.weights)) / scale
        grad = np.concatenate([slope - decay * model.weights, ((seen - pairs) / counts.sum() - 0.01 * model.moves).ravel()])
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        change = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        model.weights += change[:-4]
        model.moves += change[-4:].reshape(2, 2)
    model.text_weights = logistic(model.good_share(texts)[:, None], labels)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
                  label: str = "quality", most: int = 4000) -> DataFrame:
    """``docs`` with ``score``: the chance, from 0 to 1, that a text is labelled good.

    A conditional random field labels every line from its own measures and those
    of the lines beside it; the lines' chances, weighted by their length, make the
    text's score.  It is fitted to at most ``most`` labelled texts outside the
    held-out quarter.  Null and empty texts count as one empty line.
    """
    model = fit(*sample(docs, labels, id_col, text, label, most))
    return with_scores(docs, text, model.score)
