"""Document quality from a linear-chain conditional random field over lines.

Each line gets features of its own and those of its neighbours, and the field
labels it good or bad, knowing that neighbours tend to share a label.
Forward-backward gives every line a probability of being good; their mean,
weighted by length, is the quality of the document.  Labels are given for
documents, so a document's lines learn its label.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 6000
SAMPLE_LINES = 64
ROUNDS = 150
LETTERS = bytes(b for b in range(256) if chr(b).isascii() and chr(b).isalpha() or b >= 0x80)
CAPITALS = bytes(range(0x41, 0x5B))
DIGITS = bytes(range(0x30, 0x3A))
BLANKS = b" \t\r"


def line_features(line: str) -> list[float]:
    """What a line looks like: shares of kinds of characters, repetition, word and line length, ending."""
    data = line.encode()
    size, words = max(len(data), 1), data.split()
    n_words = max(len(words), 1)
    letters = size - len(data.translate(None, LETTERS)) if data else 0
    capitals = len(data) - len(data.translate(None, CAPITALS))
    digits = len(data) - len(data.translate(None, DIGITS))
    blanks = len(data) - len(data.translate(None, BLANKS))
    marks = len(data) - letters - digits - blanks
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return [capitals / max(letters, 1), digits / size, marks / size, marks / n_words, len(set(words)) / n_words,
            repeats / n_words, min(size / n_words, 40.0), np.log1p(len(data)), float(data[-1:] in (b".", b"!", b"?"))]


def document_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of all lines of a text, with those of the lines before and after, and the lines' lengths."""
    lines = (text or "").split("\n")
    own = np.array([line_features(line) for line in lines])
    edge = np.zeros((1, own.shape[1]))
    around = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])
    return around, np.array([max(len(line), 1) for line in lines], float)


def _steps(sizes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rows of each document's first line, second line and so on, for documents that lie one after another."""
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    left = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    return begins, [begins[order[:n]] + step for step, n in enumerate(left)]


def forward_backward(evidence: np.ndarray, steps: list[np.ndarray], moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of both labels for every line, and the expected number of each pair of neighbouring labels.

    ``evidence`` is the log odds of good (label 1) for each line by itself,
    ``moves`` the log weights of label pairs.
    """
    good = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    own, weights = np.column_stack([1 - good, good]), np.exp(moves)
    ahead, back, pairs = own.copy(), np.ones_like(own), np.zeros((2, 2))
    for rows in steps[1:]:
        ahead[rows] *= ahead[rows - 1] @ weights
        ahead[rows] /= ahead[rows].sum(axis=1, keepdims=True)
    for rows in reversed(steps[1:]):
        after = own[rows] * back[rows]
        back[rows - 1] = after @ weights.T
        both = ahead[rows - 1][:, :, None] * weights * after[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[rows - 1] /= back[rows - 1].sum(axis=1, keepdims=True)
    chance = ahead * back
    return chance / chance.sum(axis=1, keepdims=True), pairs


@dataclass(frozen=True)
class LineModel:
    """Weights of the standardised features, a bias, and the log weights of label pairs."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights[1:] + self.weights[0]

    def score(self, texts: pd.Series) -> np.ndarray:
        """The quality of each text, 0 to 1; a null text counts as an empty one."""
        found = [document_lines(text) for text in texts]
        if not found:
            return np.empty(0)
        features, lengths = (np.concatenate(part) for part in zip(*found))
        sizes = np.array([len(part[1]) for part in found])
        begins, steps = _steps(sizes)
        chance, _ = forward_backward(self.evidence(features), steps, self.moves)
        return np.add.reduceat(chance[:, 1] * lengths, begins) / np.add.reduceat(lengths, begins)


def fit(features: np.ndarray, sizes: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> LineModel:
    """Maximise the likelihood of the documents' labels on all their lines, by gradient steps of adapted size."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    rows = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    labels, (_, steps) = np.repeat(good, sizes).astype(float), _steps(sizes)
    followed = np.diag([((sizes - 1) * (1 - good)).sum(), ((sizes - 1) * good).sum()])
    values, speed, power = np.zeros(rows.shape[1] + 4), 0, 0
    for number in range(1, ROUNDS + 1):
        weights, moves = values[:-4], values[-4:].reshape(2, 2)
        chance, pairs = forward_backward(rows @ weights, steps, moves)
        slope = np.r_[rows.T @ (labels - chance[:, 1]), (followed - pairs).ravel()] / len(rows) - penalty * values
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope ** 2
        values = values + 0.1 * speed / (1 - 0.9 ** number) / (np.sqrt(power / (1 - 0.99 ** number)) + 1e-8)
    return LineModel(mean, scale, values[:-4], values[-4:].reshape(2, 2))


def _passage(text: str | None, lines: int) -> str:
    """So many neighbouring lines of a text, from a place that depends on the text alone."""
    parts = (text or "").split("\n")
    first = crc32(text.encode()) % (len(parts) - lines + 1) if len(parts) > lines else 0
    return "\n".join(parts[first:first + lines])


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS,
                  sample_lines: int = SAMPLE_LINES) -> LineModel:
    """Fit the field on ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    At most ``sample_docs`` labels are used, picked by a hash of their doc_id, and of
    each document at most ``sample_lines`` neighbouring lines, from a place that its
    checksum picks; so what reaches the driver is bounded.  The lines' features are
    computed where the texts are.  Null labels are left out.  Without any label every document scores one half.
    """
    picked = (labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))

    @F.pandas_udf("features binary, lines long")
    def lines(texts: pd.Series) -> pd.DataFrame:
        found = [document_lines(_passage(text, sample_lines))[0] for text in texts]
        return pd.DataFrame({"features": [part.tobytes() for part in found], "lines": [len(part) for part in found]})

    width = document_lines("")[0].shape[1]
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("quality", lines("text").alias("x")).toPandas()
    if not len(rows):
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)))
    features = np.frombuffer(b"".join(x["features"] for x in rows["x"]), float).reshape(-1, width)
    return fit(features, np.array([x["lines"] for x in rows["x"]]), rows["quality"].to_numpy(int))


def quality(text: Column, model: LineModel) -> Column:
    """The quality of a text by ``model``, 0 to 1.

    Texts are read whole.  A null or empty text is one empty line and gets that line's score."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(text)
