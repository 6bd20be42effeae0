"""Suffix arrays over the words of a run of texts, searched for many word sequences at once."""

from __future__ import annotations

import numpy as np

from assay.llm.words import gather_slices

PRINT_BITS = 21
PER_KEY = 3  # word prints in one 64-bit key
DEPTH = 12  # words by which suffixes are sorted; longer sequences can't be searched


def _keys(words: np.ndarray) -> np.ndarray:
    """For each place, the first bits of its word and of the next two in one number, and zeros behind the last."""
    prints = np.append(words >> np.uint64(64 - PRINT_BITS), np.zeros(DEPTH + PER_KEY, dtype=np.uint64))
    bits = np.uint64(PRINT_BITS)
    return (((prints[:-2] << bits) | prints[1:-1]) << bits) | prints[2:]


class SuffixArray:
    """All places of `words` (64-bit hashes), sorted by the DEPTH words that start there."""

    def __init__(self, words: np.ndarray):
        self.words, self.keys = words, _keys(words)
        first = self.keys[: len(words)]
        self.order = np.argsort(first)
        same = np.diff(first[self.order]) == 0
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same)) if len(words) else self.order
        places = self.order[tied]
        later = [self.keys[places + step] for step in range(0, DEPTH, PER_KEY)]
        self.order[tied] = places[np.lexsort(later[::-1])]

    def _first_not_below(self, low: np.ndarray, high: np.ndarray, step: int, goals: np.ndarray) -> np.ndarray:
        """Binary search in each range [low, high) of the order, by the keys `step` words on."""
        low, high = low.copy(), high.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            below = self.keys[self.order[middle] + step] < goals[open_]
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        return low

    def find(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each sequence words[start : start + length] occurs: number of the sequence and place.

        Sequences have 1 to DEPTH words. Equal word prints narrow the range, whole hashes confirm.
        """
        low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(self.words), dtype=np.int64)
        keys = _keys(words)
        for step in range(0, DEPTH, PER_KEY):
            open_ = np.flatnonzero((lengths > step) & (low < high))
            free = (PRINT_BITS * np.maximum(PER_KEY - (lengths[open_] - step), 0)).astype(np.uint64)
            goals = keys[starts[open_] + step] >> free
            ends = (goals + np.uint64(1)) << free
            a, b = low[open_], high[open_]
            low[open_], high[open_] = self._first_not_below(a, b, step, goals << free), self._first_not_below(a, b, step, ends)
        places, _ = gather_slices(self.order, low, high)
        sequence = np.repeat(np.arange(len(starts)), high - low)
        for i in range(int(lengths.max(initial=0))):
            at = np.minimum(places + i, len(self.words) - 1)
            equal = (lengths[sequence] <= i) | (
                (places + i < len(self.words)) & (self.words[at] == words[np.minimum(starts[sequence] + i, len(words) - 1)]))
            places, sequence = places[equal], sequence[equal]
        return sequence, places
