"""Judge document quality with a linear-chain conditional random field over lines.

Every line is good or bad. A line's weights see its own character and word statistics
and those of the lines before and after it, and a transition weight ties
neighbouring lines together. The forward-backward pass gives each line's probability of
being good; their mean, weighted by line length, is the document's quality. A logistic
curve, fitted to the same labels, turns it into the probability of a good label.

The field is fitted on a bounded sample of labelled documents, whose lines all carry
their document's label. Scoring then runs over every document. NULL and empty texts are one
empty line and get its score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most this many labelled documents are used for fitting; their lines are fitted in stretches of TRAIN_LINES.
SAMPLE_DOCS = 4000
TRAIN_LINES = 64
STEPS = 200

#: Byte classes whose share in a line is a feature.
CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
]
#: Shares are also cut into steps, since junk often shows in a narrow range of a share.
STEPS_OF_SHARE = np.array([0.02, 0.05, 0.1, 0.2, 0.4, 0.7])


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(features, byte lengths) of a text's lines."""
    rows, sizes = [], []
    for line in (text or "").encode(errors="replace").split(b"\n"):
        n, parts = len(line), line.split()
        row = [(n - len(line.translate(None, c))) / max(n, 1) for c in CLASSES]
        row.append(1 - len(set(parts)) / max(len(parts), 1))  # repeated words
        row.append(max(map(len, parts), default=0) / max(n, 1))
        rows.append(row)
        sizes.append(n)
    shares, size = np.array(rows), np.array(sizes, dtype=float)
    steps = (shares[:, :, None] > STEPS_OF_SHARE).reshape(len(shares), -1)
    lengths = np.log1p(size)[:, None] > np.arange(1, 10)
    return np.hstack([steps, lengths, shares]).astype(float), size


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after it, then a constant."""
    none = np.zeros((1, own.shape[1]))
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none]), np.ones((len(own), 1))])


def marginals(energy: np.ndarray, stay: float) -> np.ndarray:
    """P(good) of each position: ``energy`` (chains x lines) is the log odds of good, ``stay`` the bonus for no change.

    Forward and backward messages are kept as log odds, so one number per line suffices.
    """
    def passed(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)

    ahead, behind = np.zeros_like(energy), np.zeros_like(energy)
    for i in range(1, energy.shape[1]):
        ahead[:, i] = passed(ahead[:, i - 1] + energy[:, i - 1])
        behind[:, -1 - i] = passed(behind[:, -i] + energy[:, -i])
    return 1 / (1 + np.exp(-np.clip(energy + ahead + behind, -500, 500)))


def log_odds(share: float) -> float:
    return float(np.log((share + 1e-4) / (1 - share + 1e-4)))


@dataclass
class LineField:
    """Fitted weights: one per feature for "good", the bonus for neighbours that agree, and the final curve."""

    weights: np.ndarray
    stay: float
    slope: float = 1.0
    shift: float = 0.0

    def good_share(self, text: str | None) -> float:
        """The length-weighted mean of the lines' probabilities of being good."""
        own, size = line_features(text)
        good = marginals((with_neighbours(own) @ self.weights)[None, :], self.stay)[0]
        return float(np.average(good, weights=size + 1))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.slope * log_odds(self.good_share(text)) + self.shift))))


def fit_field(texts: list[str | None], labels: list[int], steps: int = STEPS) -> LineField:
    """Maximum likelihood with a small penalty, by Adam, over all lines; a long text gives several chains of TRAIN_LINES lines."""
    chains, y = [], []
    for text, label in zip(texts, labels):
        lines = with_neighbours(line_features(text)[0]).astype(np.float32)
        stretches = [lines[i:i + TRAIN_LINES] for i in range(0, len(lines), TRAIN_LINES)]
        chains += stretches
        y += [label] * len(stretches)
    if not chains:
        return LineField(np.zeros(with_neighbours(line_features("")[0]).shape[1]), 0.0)
    longest = max(map(len, chains))
    mask = np.arange(longest) < np.array([[len(chain)] for chain in chains])
    x = np.vstack(chains)  # the lines of all chains, as ``mask`` lists them
    y, pairs = np.array(y, dtype=float)[:, None], mask[:, 1:] * mask[:, :-1]
    w, m, v = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for t in range(1, steps + 1):
        energy, stay = np.zeros(mask.shape), w[-1]
        energy[mask] = x @ w[:-1].astype(np.float32)
        good = marginals(energy, stay)
        slope = (y - good)[mask].astype(np.float32) @ x
        # The share of agreeing neighbours that the field expects, from the marginals of both ends.
        a, b = good[:, :-1], good[:, 1:]
        both = np.exp(stay) * (a * b + (1 - a) * (1 - b))
        agree = both / (both + a * (1 - b) + b * (1 - a) + 1e-12)
        grad = np.append(slope, ((1 - agree) * pairs).sum()) / len(x) - 1e-4 * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w = w + 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    field = LineField(w[:-1], float(w[-1]))
    field.slope, field.shift = logistic_curve(np.array([log_odds(field.good_share(t)) for t in texts]), np.array(labels))
    return field


def logistic_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> tuple[float, float]:
    """Slope and shift of P(y = 1 | x), by Newton's method with a small penalty on both."""
    a, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ beta))
        curve = (a * (p * (1 - p))[:, None]).T @ a / len(x) + penalty * np.eye(2)
        beta = beta + np.linalg.solve(curve, a.T @ (y - p) / len(x) - penalty * beta)
    return float(beta[0]), float(beta[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCS) -> tuple[list[str | None], list[int]]:
    """Whole texts and labels of at most ``limit`` labelled documents, spread evenly by a hash of their id."""
    picked = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality").collect()
    return [r.text for r in rows], [r.quality for r in rows]


def scorer(field: LineField) -> Callable[[str], Column]:
    """A column function that gives the quality of a text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(field.score)

    return score


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) of every whole text."""
    return docs.select("doc_id", scorer(field)("text").alias("score"))
