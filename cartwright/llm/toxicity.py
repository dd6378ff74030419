"""Score texts for toxicity after undoing what hides words from a word list.

Writers disguise words by digits and signs that look like letters, by letters said
over and over, by signs between letters and by blanks between letters.  Each such
word is a noisy copy of a plain one.  Its characters span a lattice of the letters
that each may stand for; the Viterbi path, the likeliest reading under a character
model of the corpus, is the restored word.

Restored words and their beginnings are weighed by how much more often they occur in
texts labelled toxic than in others, so new forms of a known word count as well.  A
logistic regression turns the heaviest words of a text into its score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import nlargest
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.session import work_folder

SAMPLE_DOCS = 12_000
FOLDS = 4
STEMS = (4, 5, 6)
HEAVIEST = 8

# Letters that digits and signs are written for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
MASK = "*"  # stands for any letter
ALPHABET = "abcdefghijklmnopqrstuvwxyz"

# What departing from the plain letters costs, in nats; a letter costs about 2.5 by itself.
LOOKALIKE_COST, MASK_COST, NOISE_COST, REPEAT_COST = 0.5, 3.5, 4.5, 2.0

PIECE = 64  # longer strings without blanks are read in pieces
MAX_CACHED = 400_000

SIGNS = ".,;:?\"'()[]{}<>#%&-_~=/\\"
SPACED = re.compile(r"(?<!\S)(?:\S[ \t]){3,}\S(?!\S)")
THRICE = re.compile(r"(.)\1\1")


def _letter_numbers() -> bytes:
    """For each Latin-1 character the number of its letter without accents, 0 for all others."""
    plain = [normalize("NFD", chr(code).lower())[0] for code in range(256)]
    return bytes(ALPHABET.find(char) + 1 for char in plain)


NUMBERS = _letter_numbers()
SIZE = len(ALPHABET) + 1


def _number(char: str) -> int:
    return NUMBERS[ord(char)] if ord(char) < 256 else 0


def _readings(char: str, previous: str) -> list[tuple[str, float]]:
    """The letters that a character may stand for, and what each costs; an empty one drops it."""
    if char.isalpha():
        return [(char, 0.0)] + [("", REPEAT_COST)] * (char == previous)
    found = [(letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(char, "")]
    if char == MASK:
        found = [(letter, MASK_COST) for letter in ALPHABET]
    return [*found, ("", NOISE_COST if found else 0.0)]


class Restorer(dict):
    """Maps a string without blanks, in lower case, to the plain word it stands for ('' if it has no letters).

    ``costs`` is the negative log probability of a letter after two others, by their numbers.
    """

    def __init__(self, costs: np.ndarray):
        super().__init__()
        self.costs = costs.tolist()

    def __reduce__(self):
        return Restorer, (np.array(self.costs),)

    def __missing__(self, token: str) -> str:
        core = token.lstrip(SIGNS).rstrip(SIGNS + "!$@+|*")  # words often end in signs, but begin with one in place of a letter
        if len(core) < min(STEMS):
            core = token
        if core.isalpha() and not THRICE.search(core):
            word = core
        elif any(map(str.isalpha, core)):
            word = "".join(self.likeliest(core[at:at + PIECE]) for at in range(0, len(core), PIECE))
        else:
            word = ""
        if len(self) >= MAX_CACHED:
            self.clear()
        self[token] = word
        return word

    def likeliest(self, token: str) -> str:
        """The cheapest path through the lattice of a token's readings."""
        paths, previous = {(0, 0): (0.0, "")}, ""
        for char in token:
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for (first, second), (cost, word) in paths.items():
                for letter, extra in _readings(char, previous):
                    if letter:
                        number = _number(letter)
                        state, total = (second, number), cost + extra + self.costs[first][second][number]
                    else:
                        state, total = (first, second), cost + extra
                    if state not in ahead or total < ahead[state][0]:
                        ahead[state] = total, word + letter
            paths, previous = ahead, char
        return min((cost + self.costs[first][second][0], word) for (first, second), (cost, word) in paths.items())[1]

    def words(self, text: str | None) -> set[str]:
        """The distinct restored words of a text that are long enough to weigh."""
        text = (text or "").lower()
        found = set(map(self.__getitem__, set(text.split())))
        for spaced in SPACED.findall(text):
            joined = self["".join(spaced.split())]
            found.update(joined[at:at + PIECE // 4] for at in range(len(joined) - min(STEMS) + 1))
        return {word for word in found if len(word) >= min(STEMS)}


def _count_letters(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(SIZE ** 3, np.int64)
    for frame in frames:
        for text in frame["text"]:
            data = np.frombuffer(f"  {text.lower()} ".encode("latin-1", "replace").translate(NUMBERS), np.uint8).astype(np.int32)
            counts += np.bincount((data[:-2] * SIZE + data[1:-1]) * SIZE + data[2:], minlength=SIZE ** 3)
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"letters": seen, "n": counts[seen]})


def learn_letters(docs: DataFrame) -> Restorer:
    """Count which letter follows which two in all ``docs`` (text); the table has a fixed size."""
    counts = (docs.select("text").dropna().mapInPandas(_count_letters, "letters long, n long")
              .groupBy("letters").agg(F.sum("n").alias("n")).toPandas())
    table = np.full(SIZE ** 3, 0.5)
    table[counts["letters"].to_numpy(int)] += counts["n"].to_numpy(float)
    table = table.reshape(SIZE, SIZE, SIZE)
    return Restorer(-np.log(table / table.sum(axis=2, keepdims=True)))


def _forms(word: str) -> list[str]:
    """A word with a mark at its end, and its beginnings."""
    return [word + " ", *(word[:length] for length in STEMS if len(word) > length)]


def _weight(weights: dict[str, float], word: str) -> float:
    return max(weights.get(form, 0.0) for form in _forms(word))


def _heaviest(weighed: Iterator[float], words: int) -> list[float]:
    """What the regression sees of a text: its heaviest words, also against its length.  Without heavy words all is 0."""
    top = nlargest(HEAVIEST, weighed)
    top += [0.0] * (HEAVIEST - len(top))
    return [*top[:3], sum(top[3:5]) / 2, sum(top[5:]) / (HEAVIEST - 5), sum(top[:3]) / (1 + float(np.log1p(words)))]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and beginnings, and of the regression on a text's heaviest words."""

    restorer: Restorer
    weights: dict[str, float]
    mean: np.ndarray
    scale: np.ndarray
    slopes: np.ndarray

    def score(self, texts: pd.Series) -> np.ndarray:
        """The probability that each text is toxic; a null text counts as an empty one."""
        rows = []
        for text in texts:
            words = self.restorer.words(text)
            rows.append(_heaviest((_weight(self.weights, word) for word in words), len(words)))
        seen = (np.array(rows).reshape(-1, len(self.mean)) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.slopes[0] + seen @ self.slopes[1:], -30, 30)))


def _regression(seen: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean and scale of the columns and the slopes of a logistic regression, by Newton's steps."""
    mean, scale = seen.mean(axis=0), seen.std(axis=0) + 1e-6
    rows = np.column_stack([np.ones(len(seen)), (seen - mean) / scale])
    penalty, slopes = np.diag([1e-6, *np.ones(seen.shape[1])]), np.zeros(rows.shape[1])
    for _ in range(40):
        chance = 1 / (1 + np.exp(-np.clip(rows @ slopes, -30, 30)))
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty
        slopes = slopes + np.linalg.solve(bend, rows.T @ (toxic - chance) - penalty @ slopes)
    return mean, scale, slopes


def _log_odds(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How much more likely toxic a text is for holding a form, drawn towards nothing for rare forms."""
    return np.log((toxic + share) / (clean + 1 - share)) - np.log(share / (1 - share))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    The character model counts all ``docs``.  At most ``sample_docs`` labels are used, picked
    by a hash of their doc_id; null labels are left out.  The regression learns from words
    weighed without the fold that a text is in, so words of one text alone don't mislead it.
    Without labels of both kinds all texts get the share of toxic ones (one half without any).
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "toxicity")
    restorer = learn_letters(docs)
    picked = (labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
              .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")))

    def restored(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(restorer.words(text)) for text in texts])

    (docs.select("doc_id", "text").join(picked, "doc_id")
     .select("toxic", "fold", F.pandas_udf(restored, "array<string>")("text").alias("words")).write.parquet(folder))
    sample = spark.read.parquet(folder)

    sizes = np.zeros((FOLDS, 2))
    for row in sample.groupBy("fold", "toxic").count().collect():
        sizes[row["fold"], int(row["toxic"])] = row["count"]
    share = sizes[:, 1].sum() / max(sizes.sum(), 1)
    if not 0 < share < 1:
        start = np.log((share + 1e-3) / (1 - share + 1e-3)) if sizes.sum() else 0.0
        return ToxicityModel(restorer, {}, np.zeros(6), np.ones(6), np.r_[start, np.zeros(6)])

    beginnings = [F.transform(F.filter("words", lambda word, n=length: F.length(word) > n),
                              lambda word, n=length: F.substring(word, 1, n)) for length in STEMS]
    forms = F.array_distinct(F.concat(F.transform("words", lambda word: F.concat(word, F.lit(" "))), *beginnings))
    kinds = [(fold, toxic) for fold in range(FOLDS) for toxic in (0, 1)]
    counts = (sample.select("toxic", "fold", F.explode(forms).alias("form")).groupBy("form")
              .agg(F.count_if(F.col("toxic") == 1).alias("n"), *[
                  F.count_if((F.col("fold") == fold) & (F.col("toxic") == toxic)).alias(f"n{fold}{toxic}")
                  for fold, toxic in kinds]).where("n >= 2").toPandas())
    by_fold = counts[[f"n{fold}{toxic}" for fold, toxic in kinds]].to_numpy(float).reshape(-1, FOLDS, 2)

    def weigh(without: int | None) -> dict[str, float]:
        kept = [fold for fold in range(FOLDS) if fold != without]
        seen = by_fold[:, kept].sum(axis=1)
        weights = _log_odds(seen[:, 1], seen[:, 0], share)
        use = (seen[:, 1] >= 2) & (weights > 0)
        return dict(zip(counts["form"][use], weights[use].tolist()))

    by_others = [weigh(fold) for fold in range(FOLDS)]

    def heaviest(words: pd.Series, folds: pd.Series) -> pd.Series:
        return pd.Series([_heaviest((_weight(by_others[fold], word) for word in own), len(own))
                          for own, fold in zip(words, folds)])

    seen = sample.select("toxic", F.pandas_udf(heaviest, "array<double>")("words", "fold").alias("seen")).toPandas()
    return ToxicityModel(restorer, weigh(None), *_regression(np.array(seen["seen"].tolist()), seen["toxic"].to_numpy(float)))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, 0 to 1.  Texts are read whole; null and empty ones have no words,
    which speaks for a clean text.  Equal texts get equal scores."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    scorer: Callable[[Column], Column] = F.pandas_udf(score, "double")
    return scorer(text)
