"""Words of whole texts as numpy arrays: positions and 64-bit hashes, without a Python loop per word.

A word is a run of bytes other than space and the controls 9 to 13. These bytes never occur
inside a multi-byte character, so the UTF-8 bytes of an Arrow column can be scanned as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least n of each."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, 1 << 20) + 1
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_blocks(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about `max_bytes` bytes.

    Yields (index of the first text, bytes of the run, offsets of its texts). A null counts as
    an empty text; a text longer than `max_bytes` makes a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and where each text's words begin in these arrays.

    `outside` marks the bytes that are in no word.
    """
    inside = ~outside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([True], ~inside[:-1])) if len(data) else np.zeros(0, dtype=bool)
    after = np.concatenate((~inside[1:], [True])) if len(data) else np.zeros(0, dtype=bool)
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each slice; equal bytes give equal hashes wherever they stand.

    With `lower`, A-Z hash like a-z.
    """
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values(lower)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of k words (word hashes in, len(words) - k + 1 hashes out)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return mix(total)


def gather_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices values[start:end] end to end, and where each ends in the result."""
    lengths = ends - starts
    out_ends = np.cumsum(lengths)
    total = int(out_ends[-1]) if len(out_ends) else 0
    return values[np.arange(total) + np.repeat(starts - out_ends + lengths, lengths)], out_ends


class HashIndex:
    """Numbers 64-bit hashes 0, 1, 2, ... in order of arrival; lookups and inserts take whole arrays."""

    def __init__(self, capacity: int):
        self.mask = np.int64((1 << (2 * capacity - 1).bit_length()) - 1)
        self.keys = np.zeros(self.mask + 1, dtype=np.uint64)
        self.numbers = np.full(self.mask + 1, -1, dtype=np.int32)
        self.capacity = capacity
        self.size = 0

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.astype(np.int64) & self.mask

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each hash, -1 for those not held."""
        slots = self._slots(hashes)
        out = self.numbers[slots]
        open_ = np.flatnonzero((self.keys[slots] != hashes) & (out >= 0))
        while len(open_):  # linear probing past slots that others hold
            slots[open_] = (slots[open_] + 1) & self.mask
            out[open_] = self.numbers[slots[open_]]
            open_ = open_[(self.keys[slots[open_]] != hashes[open_]) & (out[open_] >= 0)]
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Take in distinct hashes that are not held yet; their numbers follow in order."""
        slots = self._slots(hashes)
        numbers = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        self.size += len(hashes)
        left = np.arange(len(hashes))
        while len(left):
            free = left[self.numbers[slots[left]] < 0]
            self.numbers[slots[free]] = numbers[free]  # of several for one slot, the last stays
            self.keys[slots[free]] = hashes[free]
            left = left[self.numbers[slots[left]] != numbers[left]]
            slots[left] = (slots[left] + 1) & self.mask
