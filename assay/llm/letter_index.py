"""Finds words one letter apart: a bit for every word, kept for each letter at each position."""

from __future__ import annotations

import numpy as np

QUERIES = 512  # looked up at once, so that their bitsets fit a processor cache


class LetterIndex:
    """For every (position, letter) the set of words with this letter there, as bits of 64-bit numbers."""

    def __init__(self, words: list[str]):
        self.n = len(words)
        self.lengths = np.array([len(w) for w in words])
        widest = int(self.lengths.max(initial=1))
        self.letters = np.array(words, dtype=f"U{widest}").view(np.uint32).reshape(self.n, widest).astype(np.int64)
        word, position = np.nonzero(np.arange(widest) < self.lengths[:, None])
        self.keys, row = np.unique(position << 32 | self.letters[word, position], return_inverse=True)
        has = np.zeros((len(self.keys) + 1, self.n), dtype=bool)  # the last row stands for all pairs that no word has
        has[row, word] = True
        self.sets = self._pack(has)

    def _pack(self, has: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(has, ((0, 0), (0, -self.n % 64))), axis=1, bitorder="little").view(np.uint64)

    def _rows(self, position: int, letters: np.ndarray) -> np.ndarray:
        keys = position << 32 | letters
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.sets[np.where(self.keys[at] == keys, at, len(self.keys))]

    def _near(self, queries: np.ndarray) -> np.ndarray:
        """Bitsets of the words near each query; the queries are sorted by length, longest first.

        `equal` holds the words that agree so far. The others hold those with one error: another
        letter, a letter that only the query has (the word lags behind by one position from there
        on), or a letter that only the word has (it is one ahead).
        """
        lengths = self.lengths[queries]
        equal = np.full((len(queries), self.sets.shape[1]), ~np.uint64(0))
        replaced, behind, ahead = np.zeros_like(equal), np.zeros_like(equal), np.zeros_like(equal)
        for i in range(int(lengths.max(initial=0))):
            now = slice(0, int((lengths > i).sum()))
            letters = self.letters[queries[now], i]
            here = self._rows(i, letters)
            ahead[now] = (ahead[now] | equal[now]) & self._rows(i + 1, letters)
            behind[now] = (behind[now] & self._rows(i - 1, letters)) | equal[now]
            replaced[now] = (replaced[now] & here) | (equal[now] & ~here)
            equal[now] &= here
        of_length = {n: self._pack((self.lengths == n)[None])[0] for d in (-1, 0, 1) for n in set((lengths + d).tolist())}
        shorter, same, longer = (np.stack([of_length[n] for n in (lengths + d).tolist()]) for d in (-1, 0, 1))
        return (behind & shorter) | (replaced & same) | ((ahead | equal) & longer)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All ordered pairs of words that differ by one inserted, deleted or replaced letter."""
        order = np.argsort(-self.lengths, kind="stable")
        words, near = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for at in range(0, self.n, QUERIES):
            queries = order[at : at + QUERIES]
            bits = np.unpackbits(self._near(queries).view(np.uint8), axis=1, bitorder="little")
            query, other = np.nonzero(bits[:, : self.n])
            words.append(queries[query])
            near.append(other)
        return np.concatenate(words), np.concatenate(near)
