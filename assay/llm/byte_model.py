"""Prediction by partial matching over bytes: a trie of contexts with escapes and symbol exclusion.

A text is read as its words, A-Z as a-z, joined by single spaces and closed by an end mark. The trie
holds, for every context of up to ORDER bytes, how often each byte followed it in training texts. A
byte is predicted by the longest known context; if it never followed that one, the model pays for an
escape and asks the next shorter context, where bytes already ruled out no longer count. A byte seen
after a context was also seen after every shorter one, so what exclusion removes is a constant of
each context, and whole texts are scored with a few table lookups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from assay.llm.words import HashIndex, find_words, gather_slices, mix, text_blocks

ORDER = 5
SPACE, END = 32, 10
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def plain_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as words joined by spaces, each closed by END and padded with ORDER more of them.

    Returns the bytes, with ORDER bytes of END before the first text, and the start of each text.
    """
    starts, ends, first_word = find_words(data, offsets)
    counts = np.diff(first_word)
    empty = np.flatnonzero(counts == 0)
    # An empty text is a slice of no bytes, so that it still gets its end mark.
    starts, ends = np.insert(starts, first_word[empty], 0), np.insert(ends, first_word[empty], 0)
    last = np.cumsum(np.maximum(counts, 1)) - 1
    extra = np.ones(len(starts), dtype=np.int64)
    extra[last] += ORDER
    padded = np.append(data, np.zeros(ORDER + 2, dtype=np.uint8))
    lengths = ends - starts
    out_ends = np.cumsum(lengths + extra)
    out = np.full(int(out_ends[-1]) + ORDER, END, dtype=np.uint8)
    body, body_ends = gather_slices(padded, starts, ends)
    at = np.arange(len(body)) + np.repeat(out_ends - lengths - extra - body_ends + lengths, lengths) + ORDER
    out[at] = _LOWER[body]
    inner = np.ones(len(starts), dtype=bool)
    inner[last] = False
    out[out_ends[inner] - 1 + ORDER] = SPACE
    return out, np.append(0, out_ends[last]) + ORDER


def byte_grams(plain: np.ndarray) -> np.ndarray:
    """For each byte after the first ORDER: itself (lowest 8 bits) and the ORDER bytes before it."""
    n = len(plain) - ORDER
    keys = plain[ORDER:].astype(np.uint64)
    for i in range(1, ORDER + 1):
        keys |= plain[ORDER - i : ORDER - i + n].astype(np.uint64) << np.uint64(8 * i)
    return keys


def _mask(order: int) -> np.uint64:
    return np.uint64((1 << 8 * (order + 1)) - 1)


def _tag(order: int) -> np.uint64:
    return np.uint64(order << 56)


def _is_real(plain: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each gram of `plain`, whether its last byte belongs to a text, not to the padding after one."""
    real = np.ones(len(plain) - ORDER, dtype=bool)
    real[(starts[1:, None] - 1 - np.arange(ORDER)[None]).ravel() - ORDER] = False
    return real


def with_shorter(keys: np.ndarray, counts: np.ndarray, lowest: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Grams of order ORDER, untagged, and those of every order down to `lowest` that they end in, tagged."""
    tagged, all_counts = [keys | _tag(ORDER)], [counts]
    for order in range(ORDER - 1, lowest - 1, -1):
        keys, counts = sum_by_key(keys & _mask(order), counts)
        tagged.append(keys | _tag(order))
        all_counts.append(counts)
    return np.concatenate(tagged), np.concatenate(all_counts)


def count_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of all orders in the texts, tagged with their order in the top byte, and counts."""
    keys, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for _, data, offsets in text_blocks(texts, 1 << 22):
        plain, starts = plain_bytes(data, offsets)
        new, n = np.unique(byte_grams(plain)[_is_real(plain, starts)], return_counts=True)
        keys, counts = sum_by_key(np.concatenate([keys, new]), np.concatenate([counts, n]))
    return with_shorter(keys, counts)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class ByteModel:
    """Scores texts with gram counts from `count_grams`. Contexts come whole: with all their bytes."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        keys, counts = sum_by_key(keys, counts)
        order_of = (keys >> np.uint64(56)).astype(np.int64)
        grams, gram_counts, values, contexts, escapes, rests = [], [], [], [], [], []
        shorter = None
        for order in range(ORDER + 1):
            own = keys[order_of == order] & ~_tag(255)
            n = counts[order_of == order].astype(np.float64)
            context, place = np.unique(own >> np.uint64(8), return_inverse=True)
            total = np.bincount(place, n, len(context))
            kinds = np.bincount(place, minlength=len(context)).astype(np.float64)
            if order:
                # What the next shorter context has left once this one's bytes are ruled out.
                low_grams, low_counts, low_contexts, low_total, low_kinds = shorter
                same = np.searchsorted(low_grams, own & _mask(order - 1))
                parent = np.searchsorted(low_contexts, context & (_mask(order - 1) >> np.uint64(8)))
                rest = low_total[parent] - np.bincount(place, low_counts[same], len(context))
                rest_kinds = low_kinds[parent] - kinds
            else:
                rest, rest_kinds = np.zeros(len(context)), np.maximum(256 - kinds, 1)
            shorter = own, n, context, total, kinds
            grams.append(own | _tag(order))
            gram_counts.append(np.log10(n))
            values.append(np.log10(n / (total + kinds)[place]))
            contexts.append(context | _tag(order))
            escapes.append(np.log10(kinds / (total + kinds)))
            rests.append(np.stack([rest + rest_kinds, rest_kinds], axis=1))
        self.grams, self.contexts = HashIndex(sum(map(len, grams)) + 1), HashIndex(sum(map(len, contexts)) + 1)
        self.grams.add(mix(np.concatenate(grams)))
        self.contexts.add(mix(np.concatenate(contexts)))
        self.gram_logs = np.concatenate(gram_counts).astype(np.float32)
        self.values = np.concatenate(values).astype(np.float32)
        self.escapes = np.concatenate(escapes).astype(np.float32)
        self.rests = np.concatenate(rests).astype(np.float64)

    def byte_scores(self, keys: np.ndarray, whole: bool = True) -> np.ndarray:
        """log10 probability of each gram's last byte after the bytes before it.

        If the trie isn't `whole` but part of a larger one, grams whose longest context it lacks get NaN.
        """
        scores = np.zeros(len(keys))
        open_ = np.arange(len(keys))
        left = np.zeros(len(keys))  # what the last escape left to share out; 0: nothing ruled out yet
        left_kinds = np.zeros(len(keys))
        escaped = np.zeros(len(keys), dtype=bool)
        for order in range(ORDER, -1, -1):
            own = keys[open_] & _mask(order)
            gram = self.grams.find(mix(own | _tag(order)))
            hit = gram >= 0
            at, gram = open_[hit], gram[hit]
            fresh = ~escaped[at]
            scores[at[fresh]] += self.values[gram[fresh]]
            scores[at[~fresh]] += self.gram_logs[gram[~fresh]] - np.log10(left[at[~fresh]])
            open_, own = open_[~hit], own[~hit]
            if not len(open_):
                return scores
            context = self.contexts.find(mix((own >> np.uint64(8)) | _tag(order)))
            known = context >= 0
            if order == ORDER and not whole:
                scores[open_[~known]] = np.nan
                open_, context, known = open_[known], context[known], known[known]
            at, context = open_[known], context[known]
            fresh = ~escaped[at]
            scores[at[fresh]] += self.escapes[context[fresh]]
            again = at[~fresh]
            again = again[left[again] > 0]  # a context with nothing left is passed for free
            scores[again] += np.log10(left_kinds[again] / left[again])
            left[at], left_kinds[at] = self.rests[context].T
            escaped[at] = True
        # Bytes that no training text has share what is left evenly.
        scores[open_] -= np.log10(np.where(escaped[open_], left_kinds[open_], 256))
        return scores

    def text_scores(self, texts: pa.Array, whole: bool = True) -> tuple[np.ndarray, pa.Array]:
        """log10 probability of each text, and the grams it leaves out; a null is an empty text.

        Grams are left out only if the trie isn't `whole`: those whose longest context it lacks.
        """
        out, left_out = [np.zeros(0)], [pa.array([], pa.list_(pa.int64()))]
        for _, data, offsets in text_blocks(texts, 1 << 18):
            plain, starts = plain_bytes(data, offsets)
            keys = byte_grams(plain)
            scores = self.byte_scores(keys, whole)
            lacking = np.isnan(scores)
            scores[lacking] = 0
            lacking &= _is_real(plain, starts)
            sums = np.append(0, np.cumsum(scores))
            out.append(sums[starts[1:] - 2 * ORDER] - sums[starts[:-1] - ORDER])
            ends = np.append(0, np.cumsum(lacking))[starts - ORDER].astype(np.int32)
            left_out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[lacking].view(np.int64))))
        return np.concatenate(out), pa.concat_arrays(left_out)
