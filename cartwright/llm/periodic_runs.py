"""Find passages that repeat the same words over and over, and take the repeats out.

A run is a stretch of words in which every word equals the one ``period`` words
before it, at least four periods and six words long, that no neighbouring word
extends.  Runs are found in a grammar of the text instead of in the text itself:

1. Re-Pair: in each round every pair of neighbouring symbols that is more frequent
   than the pairs it overlaps becomes a new symbol, until one symbol is left.
2. A run lies across the middle of the smallest symbol that contains it.  So the
   runs across the middle of each symbol are computed once, where it first occurs.
3. They are carried over to all other places of the symbol.  Of the stretches with
   one period those that lie inside others go; what remains are the runs.

A word that occurs fewer than four times between two cuts can't be part of a run
there, so texts are cut at such words first, again and again.  Most natural text
ends there, and one grammar serves all texts of a batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_PERIODS = 4
LEAST_WORDS = 6
BATCH_BYTES = 2_000_000

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def _stretches(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of words that may be part of a run, and the stretch that each lies in."""
    at, stretch = np.arange(len(words)), owner
    while len(at):
        _, which, counts = np.unique(stretch * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        often = counts[which] >= LEAST_PERIODS
        at, stretch = at[often], stretch[often]
        first = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (np.diff(stretch) != 0)][:len(at)])
        sizes = np.diff(np.r_[first, len(at)])
        long = np.repeat(sizes >= LEAST_WORDS, sizes)
        at, stretch = at[long], np.repeat(np.arange(len(sizes)), sizes)[long]
        if often.all() and long.all():
            break
    return at, stretch


def _new_symbols(words: np.ndarray, stretch: np.ndarray) -> Iterator[tuple[Spans, np.ndarray, np.ndarray]]:
    """Re-Pair in rounds.  Yields each round's new symbols where they first occur, as (low, middle, high),
    then all places where they begin and the number of the symbol at each."""
    symbols, low, high, fresh = words, np.arange(len(words)), np.arange(1, len(words) + 1), int(words.max(initial=0)) + 1
    while len(symbols) > 1:
        inside = stretch[1:] == stretch[:-1]
        if not inside.any():
            return
        pairs = np.where(inside, symbols[:-1] << 32 | symbols[1:], -1)
        names, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        mixed = names.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # equally frequent pairs go in random order
        rank = np.empty(len(names), np.int64)
        rank[np.lexsort((mixed ^ mixed >> np.uint64(32), counts))] = np.arange(len(names))
        rank = np.where(inside, rank[which], -1)
        first = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]])  # a word said three times is the same pair twice
        repeats = np.diff(np.r_[first, len(rank)])
        edged = np.r_[-1, rank[first], -1]
        top = (edged[1:-1] > edged[:-2]) & (edged[1:-1] > edged[2:])
        offset = np.arange(len(rank)) - np.repeat(first, repeats)
        chosen = np.flatnonzero(np.repeat(top, repeats) & (offset % 2 == 0))
        _, example, symbol = np.unique(pairs[chosen], return_index=True, return_inverse=True)
        shown = chosen[example]
        yield (low[shown], high[shown], high[shown + 1]), low[chosen], symbol
        symbols, high = symbols.copy(), high.copy()
        symbols[chosen], high[chosen] = fresh + symbol, high[chosen + 1]
        fresh += len(example)
        symbols, low, high, stretch = (np.delete(part, chosen + 1) for part in (symbols, low, high, stretch))


def _reach(text: np.ndarray, low: int, high: int, period: int, at: int) -> tuple[int, int]:
    """The longest stretch from ``low`` to ``high`` with this period around the equal words ``at`` and a period on."""
    before = text[low:at][::-1] != text[low + period:at + period][::-1]
    after = text[at:high - period] != text[at + period:high]
    start = at - (int(before.argmax()) if before.any() else len(before))
    end = at + (int(after.argmax()) if after.any() else len(after))
    return start, end + period


def _runs_across(text: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Runs across the middles of symbols: the number of the symbol, start and end from its begin on, period."""
    most = np.where(high - low >= LEAST_WORDS, (high - low) // LEAST_PERIODS, 0)
    symbol = np.repeat(np.arange(len(low)), most)
    period = 1 + np.arange(len(symbol)) - np.repeat(np.cumsum(most) - most, most)
    found, last = [], len(text) - 1

    def equal(at: np.ndarray) -> np.ndarray:
        return text[np.clip(at, 0, last)] == text[np.clip(at + period, 0, last)]

    # at least half of a run, two periods, lies on one side of the middle
    mid = middle[symbol]
    right = (mid + 2 * period <= high[symbol]) & equal(mid - 1) & equal(mid) & equal(mid + period - 1)
    left = (mid - 2 * period >= low[symbol]) & equal(mid - period) & equal(mid - period - 1) & equal(mid - 2 * period)
    own: list[tuple[int, int, int]] = []
    current = -1
    for number in np.flatnonzero(right | left).tolist():
        s, q = int(symbol[number]), int(period[number])
        if s != current:
            own, current = [], s
        lo, m, hi = int(low[s]), int(middle[s]), int(high[s])
        for fits, at, side in ((right[number], m - 1, 1), (left[number], m - q, 0)):
            shorter = [run for run in own if q % run[2] == 0]
            if not fits or any((run[1] - m if side else m - run[0]) >= q for run in shorter):
                continue  # a whole period of it repeats a shorter one, so all of it does
            start, end = _reach(text, lo, hi, q, at)
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q) and not any(
                    run[0] <= start and end <= run[1] for run in shorter):
                own.append((start, end, q))
                found.append((s, start - lo, end - lo, q))
    return found


def runs_of(words: np.ndarray, owner: np.ndarray) -> Spans:
    """Start, end and period of all runs in texts that lie one after another.

    ``words`` are numbers of words, ``owner`` the ascending number of each one's text.
    """
    at, stretch = _stretches(words, owner)
    text, parts = words[at], [np.empty((3, 0), np.int64)]
    for spans, places, symbol in _new_symbols(text, stretch):
        order = np.argsort(symbol, kind="stable")
        begins = np.searchsorted(symbol[order], np.arange(len(spans[0]) + 1))
        for number, start, end, period in _runs_across(text, *spans):
            own = places[order[begins[number]:begins[number + 1]]]
            parts.append(np.stack([own + start, own + end, np.full(len(own), period)]))
    start, end, period = np.concatenate(parts, axis=1)
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + period * (len(text) + 1)  # periods ascend, so the highest reach so far is one of the same period
    outer = np.r_[True, reach[1:] > np.maximum.accumulate(reach)[:-1]][:len(reach)]
    start, end = at[start[outer]], at[end[outer] - 1] + 1
    return start, end, period[outer]


def find_runs(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """The words of each text and its runs as (start, length, period), by start and then period."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__  # a new word gets the next number
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
    start, end, period = runs_of(words, np.repeat(np.arange(len(sizes)), sizes))
    order = np.lexsort((period, start))
    begins = np.cumsum(sizes) - sizes
    owner = np.searchsorted(np.cumsum(sizes), start[order], side="right")
    bounds = np.searchsorted(owner, np.arange(len(sizes) + 1))
    runs = np.stack([start[order] - begins[owner], (end - start)[order], period[order]], axis=1).tolist()
    for number, own in enumerate(split):
        yield own, [tuple(run) for run in runs[bounds[number]:bounds[number + 1]]]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that stay when each run keeps its first period only."""
    if not runs:
        return words
    stays = np.ones(len(words), bool)
    for start, length, period in runs:
        stays[start + period:start + length] = False
    return [words[at] for at in np.flatnonzero(stays).tolist()]


def _batches(texts: pd.Series) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append((text or "").encode())
        size += len(part[-1])
        if size > BATCH_BYTES:
            yield part
            part, size = [], 0
    yield part


def _repeats(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for part in _batches(texts):
        for words, runs in find_runs(part):
            kept = b" ".join(without_repeats(words, runs)).decode()
            rows.append((*([run[place] for run in runs] for place in range(3)), kept))
    return pd.DataFrame(rows, columns=["start", "length", "period", "kept"])


def collapse_repeats(text: Column) -> Column:
    """The runs of a text and the text without their repeats, as a struct of ``runs`` and ``kept``.

    Words are what ASCII white space separates.  ``runs`` is an array of structs
    (start, length, period) counted in words from 0, by start and then period;
    ``kept`` joins the words that stay with one blank.  A null, empty or blank text
    has no runs and keeps an empty text.  Texts are taken whole, however long; each
    row stands for itself, so repeated rows get the same result.
    """
    found = F.pandas_udf(_repeats, "start array<long>, length array<long>, period array<long>, kept string")(text)
    return F.struct(F.arrays_zip(found["start"].alias("start"), found["length"].alias("length"),
                                 found["period"].alias("period")).alias("runs"), found["kept"].alias("kept"))


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often, ties to the first; null without runs."""
    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.when(F.lit(False), F.element_at(runs, 1)), stronger)
