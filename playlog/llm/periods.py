"""Find periodic runs of words, such as looping generated text, and cut them to one period.

A run repeats a stretch of ``q`` words at least four times.  It is found by pattern
matching inside the text: blocks of 4, 8, 16, ... words, one at every half block, are
looked up in the window of one block behind their start.  A suffix array holds the
occurrences of a block in one range, and a wavelet tree over it answers which
of them comes next.  In a run of period ``q``, some block of ``q`` to ``2q`` words lies
so that its next occurrence is ``q`` words on and still inside the run.  So the
distances to the next occurrence are the candidate periods, and each is extended to
both sides as far as it goes.

Texts of like length are searched together, which keeps the array operations large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period at least so often; the choice of blocks relies on it.
LEAST_REPEATS = 4
#: Words that the shortest run has.
LEAST_WORDS = 6
#: Words searched together; a longer text is searched alone and takes some 200 bytes a word.
WORDS_AT_ONCE = 1 << 18

_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                     ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                     ("collapsed", pa.string())])


class WaveletTree:
    """Range successor queries over an array of distinct numbers below its length."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            zeros_before = np.zeros(len(values) + 1, dtype=np.int32)
            np.cumsum(~ones, out=zeros_before[1:])
            self.levels.append((bit, zeros_before))
            values = np.concatenate([values[~ones], values[ones]])

    def _descend(self, zeros_before: np.ndarray, low: np.ndarray, high: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range in the left or right child, and how many of its numbers go left."""
        a, b = zeros_before[low], zeros_before[high]
        return np.where(right, zeros_before[-1] + low - a, a), np.where(right, zeros_before[-1] + high - b, b)

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Per query the smallest number from ``least`` on in the places ``low`` to ``high``; -1 if there is none."""
        rank, a, b = np.zeros_like(low), low, high
        for bit, zeros_before in self.levels:
            right = (least >> bit & 1).astype(bool)
            rank += np.where(right, zeros_before[b] - zeros_before[a], 0)
            a, b = self._descend(zeros_before, a, b, right)
        found, value = rank < high - low, np.zeros_like(low)
        a, b = low, high
        for bit, zeros_before in self.levels:
            left = zeros_before[b] - zeros_before[a]
            right = rank >= left
            rank = rank - np.where(right, left, 0)
            value |= right.astype(value.dtype) << bit
            a, b = self._descend(zeros_before, a, b, right)
        return np.where(found, value, -1)


def _dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each key among the distinct ones, and the places in key order."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    steps = np.zeros(len(keys), dtype=np.int32)
    np.cumsum(ordered[1:] != ordered[:-1], out=steps[1:])
    ranks = np.empty(len(keys), dtype=np.int32)
    ranks[order] = steps
    return ranks, order


def _block_ranks(words: np.ndarray, longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of the blocks of 1, 2, 4, ... words from each place on, and the suffix array as deep as the last ones.

    Stops when blocks are ``longest`` words long, or when no two are equal any more.
    """
    ranks, order = _dense_ranks(words)
    levels = [ranks]
    while (1 << len(levels) - 1) < longest and ranks[order[-1]] + 1 < len(words):
        size = 1 << len(levels) - 1
        behind = np.zeros(len(words), dtype=np.int64)
        behind[:-size] = ranks[size:] + 1
        ranks, order = _dense_ranks(ranks * np.int64(len(words) + 1) + behind)
        levels.append(ranks)
    return levels, order


def _common(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, backward: bool) -> np.ndarray:
    """How many words agree from two places on, or before them."""
    total = np.zeros_like(left)
    for level in reversed(range(len(levels))):
        size, ranks = 1 << level, levels[level]
        moving = np.arange(len(left))
        while len(moving):  # only the longest blocks can agree more than once
            a, b = (x[moving] + (-total[moving] - size if backward else total[moving]) for x in (left, right))
            inside = a >= 0
            moving = moving[inside][ranks[a[inside]] == ranks[b[inside]]]
            total[moving] += size
    return total


def find_runs(words: np.ndarray, longest_period: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period.

    ``words`` holds numbers for words.  Its first and last one must occur nowhere else,
    and any number that occurs only once ends a run.
    """
    levels, suffixes = _block_ranks(words, max(LEAST_REPEATS, longest_period))
    starts, lows, highs, sizes = [], [], [], []
    for level in range(2, len(levels)):
        size, ranks = 1 << level, levels[level]
        first_place = np.zeros(ranks.max() + 2, dtype=np.int64)
        np.cumsum(np.bincount(ranks), out=first_place[1:])
        at = np.arange(0, len(words), size // 2)
        low, high = first_place[ranks[at]], first_place[ranks[at] + 1]
        again = high - low > 1
        starts.append(at[again]), lows.append(low[again]), highs.append(high[again]), sizes.append(np.full(again.sum(), size))
    if not sum(map(len, starts)):
        return np.empty((0, 3), dtype=np.int64)
    start, size = np.concatenate(starts), np.concatenate(sizes)
    following = WaveletTree(suffixes).successor(np.concatenate(lows), np.concatenate(highs), start + 1)
    near = (following >= 0) & (following - start <= size)
    start, following = start[near], following[near]
    before, behind = _common(levels, start, following, True), _common(levels, start, following, False)
    period = following - start
    runs = np.stack([start - before, before + behind + period, period], axis=1)
    return np.unique(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)], axis=0)


def _together(counts: np.ndarray) -> Iterator[np.ndarray]:
    """Places of texts to search at once, shortest first; those too short for a run come in no group."""
    order = np.argsort(counts, kind="stable")
    order = order[counts[order] >= LEAST_WORDS]
    at = 0
    while at < len(order):
        # Up to double the length, so that short texts are not searched for long periods.
        like = np.searchsorted(counts[order], 2 * counts[order[at]], side="right")
        filled = at + np.searchsorted(np.cumsum(counts[order[at:]] + 1), WORDS_AT_ONCE, side="right")
        end = max(at + 1, min(like, filled))
        yield order[at:end]
        at = end


def text_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words: rows (start, length, period)."""
    found = [np.empty((0, 3), dtype=np.int64)] * len(texts)
    counts = np.array([len(t) for t in texts], dtype=np.int64)
    for group in _together(counts):
        numbers = pa.array([w for i in group for w in texts[i]], pa.binary()).dictionary_encode().indices.to_numpy()
        ends = np.cumsum(counts[group])
        # Each text follows a number of its own, and one more closes the last.
        borders = np.concatenate([[0], ends])
        words = np.insert(numbers.astype(np.int64), borders, len(numbers) + np.arange(len(borders)))
        runs = find_runs(words, int(counts[group[-1]]) // LEAST_REPEATS)
        first = borders[:-1] + np.arange(1, len(group) + 1)
        owner = np.searchsorted(first, runs[:, 0], side="right") - 1
        runs[:, 0] -= first[owner]
        for k in np.unique(owner):
            found[group[k]] = runs[owner == k]
    return found


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run contains behind its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, ``runs`` and the text without repeats, ``collapsed``.

    Words are separated by ASCII white space and numbered from 0.  A run is a stretch of
    at least six words and four periods that continues to neither side; its period is the
    smallest.  ``runs`` lists (start, length, period) by start, then period.  ``collapsed``
    joins with one space the words that no run contains behind its first period.  A null
    text has no words.  Repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").split() for t in batch.column(1).to_pylist()]
            runs = text_runs(texts)
            kept = [_without_repeats(t, r) if len(r) else t for t, r in zip(texts, runs)]
            columns = [batch.column(0), [len(t) for t in texts],
                       [[dict(zip(("start", "length", "period"), r)) for r in rows.tolist()] for rows in runs],
                       pa.array([b" ".join(k) for k in kept], pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _RESULT)], schema=_RESULT)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
