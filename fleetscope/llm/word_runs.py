"""Periodic runs of words: stretches of a text that repeat a few words over and over.

The words of many texts are joined into one row of numbers. Suffixes are sorted only where a
difference cover samples them: any two positions reach a sampled pair after the same few steps, so
the longest common extension of two positions takes a few direct comparisons and one range minimum
over the sorted samples. Every run of period p covers neighbours on the grid 0, p, 2p, ..., so the
extensions of all neighbours on all such grids give every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetscope.llm.text_batches import map_texts

# Every difference modulo 21 is one between two of these residues.
MODULUS, COVER = 21, (0, 1, 4, 14, 16)
LEAST_WORDS, LEAST_PERIODS = 6, 4
WORDS_AT_ONCE = 1 << 20
PAIRS_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 4000


class CommonExtensions:
    """How far two positions of ``ids`` read alike. The last number must occur only once."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        residues = np.isin(np.arange(MODULUS), COVER)
        sampled = np.flatnonzero(np.resize(residues, len(ids)))
        self.place = np.full(len(ids), -1, dtype=np.int32)
        self.place[sampled] = np.arange(len(sampled))
        # For each difference, the residue at which both positions are sampled.
        self.meeting = np.array([next(a for a in COVER if (a + r) % MODULUS in COVER) for r in range(MODULUS)])
        levels = self._ranks(sampled)
        self.rank = levels[-1]
        order = np.empty_like(sampled)
        order[self.rank] = sampled
        self.minima = [self._neighbours(order, levels)]
        while len(self.minima[-1]) > 1 << (len(self.minima) - 1):
            low, width = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(low[:-width], low[width:]))

    def _ranks(self, sampled: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 21 words, then 42, 84, ... until all differ."""
        bits = int(self.ids.max() + 1).bit_length()
        padded = np.concatenate([self.ids + 1, np.zeros(MODULUS, dtype=np.int64)])
        keys = []
        for start in range(0, MODULUS, 63 // bits):
            key = np.zeros(len(sampled), dtype=np.int64)
            for step in range(start, min(start + 63 // bits, MODULUS)):
                key = key << bits | padded[sampled + step]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(sampled), dtype=bool)
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        levels = [np.empty(len(sampled), dtype=np.int64)]
        levels[0][order] = np.cumsum(new)
        width = MODULUS
        while len(sampled) and levels[-1].max() + 1 < len(sampled):
            after = np.zeros(len(sampled), dtype=np.int64)
            inside = sampled + width < len(self.ids)
            after[inside] = levels[-1][self.place[sampled[inside] + width]] + 1
            levels.append(np.unique(levels[-1] * (len(sampled) + 1) + after, return_inverse=True)[1])
            width *= 2
        return levels

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of each sampled suffix and the next one in sorted order."""
        a, b = order[:-1].copy(), order[1:].copy()
        for k in range(len(levels) - 1, -1, -1):
            step = np.where(levels[k][self.place[a]] == levels[k][self.place[b]], MODULUS << k, 0)
            a, b = a + step, b + step
        alike = np.ones(len(a), dtype=bool)
        for _ in range(MODULUS):
            alike &= self.ids[a] == self.ids[b]
            a, b = a + alike, b + alike
        return a - order[:-1]

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from ``i[k]`` and ``j[k]`` on, for all k; each pair differs."""
        steps = (self.meeting[(j - i) % MODULUS] - i) % MODULUS
        found, met = np.zeros(len(i), dtype=np.int64), []
        walking = np.arange(len(i))
        for step in range(MODULUS):
            there = steps[walking] == step
            met.append(walking[there])
            walking = walking[~there]
            walking = walking[self.ids[i[walking] + step] == self.ids[j[walking] + step]]
            found[walking] += 1
        met = np.concatenate(met)
        a, b = (self.rank[self.place[x[met] + steps[met]]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            table = self.minima[k]
            found[met[at]] += np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return found


def _grid_pairs(ids: np.ndarray, ends: np.ndarray, sizes: np.ndarray):
    """(positions, periods) of equal neighbours on the grids of all periods, some at a time.

    Texts lie in order of falling size, so those long enough for a period come first.
    """
    positions, periods, count = [], [], 0
    longest = int(sizes[0]) if len(sizes) else 0
    for period in range(1, longest // LEAST_PERIODS + 1):
        texts = np.searchsorted(-sizes, -max(LEAST_WORDS, LEAST_PERIODS * period), side="right")
        end = int(ends[texts - 1]) if texts else 0
        equal = np.flatnonzero(ids[:max(end - period, 0):period] == ids[period:end:period]) * period
        if len(equal):
            positions.append(equal)
            periods.append(np.full(len(equal), period))
            count += len(equal)
        if count > PAIRS_AT_ONCE:
            yield np.concatenate(positions), np.concatenate(periods)
            positions, periods, count = [], [], 0
    if count:
        yield np.concatenate(positions), np.concatenate(periods)


def _runs(ids: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs, by start, then period."""
    same, found = CommonExtensions(ids), [np.zeros((0, 3), dtype=np.int64)]
    for at, period in _grid_pairs(ids, ends, sizes):
        least = np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        ahead = same.lengths(at, at + period)
        # Only the first grid point of a run counts; at least so much of the run lies ahead of it.
        first = ahead > least - 2 * period
        first[1:] &= ~((at[1:] - at[:-1] == period[1:]) & (period[1:] == period[:-1]) & (ahead[:-1] >= period[1:]))
        at, period, ahead, least = at[first], period[first], ahead[first], least[first]
        # The words before it that repeat too, by bisection: if k of them do, so do all fewer.
        low, high = np.zeros(len(at), dtype=np.int64), np.minimum(at, period)
        while (low < high).any():
            middle = (low + high + 1) // 2
            alike = same.lengths(at - middle, at - middle + period) >= middle
            low, high = np.where(alike, middle, low), np.where(alike, high, middle - 1)
        runs = np.stack([at - low, at + period + ahead, period], axis=1)
        found.append(runs[(low < period) & (runs[:, 1] - runs[:, 0] >= least)])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run shows up for multiples of its period too; the smallest comes first.
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For every list of words, its runs as rows of (start, end, period), by start, then period."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    sizes = np.array([len(texts[k]) for k in order], dtype=np.int64)
    if not sizes.sum():
        return [np.zeros((0, 3), dtype=np.int64)] * len(texts)
    codes = pa.array([w for k in order for w in texts[k]], pa.large_binary()).dictionary_encode()
    # A number of its own after each text keeps matches from crossing its end.
    words = np.full(sizes.sum() + len(sizes), -1, dtype=np.int64)
    ends = np.cumsum(sizes + 1) - 1
    words[ends] = len(codes.dictionary) + np.arange(len(ends))
    words[words < 0] = codes.indices.to_numpy()
    runs = _runs(words, ends, sizes)
    owner = np.searchsorted(ends, runs[:, 0])
    runs[:, :2] -= (ends - sizes)[owner][:, None]
    cuts = np.searchsorted(owner, np.arange(len(order) + 1))
    found = [runs[:0]] * len(texts)
    for k, text in enumerate(order):
        found[text] = runs[cuts[k]:cuts[k + 1]]
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, with one period left of every run."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed_text`` of every document.

    A run is a stretch of six words or more that repeats its first words at least four times, as
    long as neither neighbour continues it. ``runs`` holds its first word's number, its length and
    its smallest period, by start, then period. A word stays in ``collapsed_text`` unless a run
    holds it after that run's first period. A null or empty text has no words and no runs; repeated
    rows give equal ones. Texts are worked on in groups of about a million words without a shuffle;
    a longer text is one group.
    """
    def rows(ids: list, texts: list) -> list[tuple]:
        out, group, size = [], [], 0
        for k, text in enumerate(texts):
            group.append(text.split())
            size += len(group[-1])
            if size >= WORDS_AT_ONCE or k == len(texts) - 1:
                for words, runs in zip(group, find_runs(group)):
                    shaped = [{"start": s, "length": e - s, "period": p} for s, e, p in runs.tolist()]
                    out.append((ids[len(out)], len(words), shaped, collapse(words, runs).decode("utf-8", "replace")))
                group, size = [], 0
        return out

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, rows, f"doc_id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                                 "collapsed_text string", text_column=text_column, at_once=TEXTS_AT_ONCE)
