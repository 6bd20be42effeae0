"""Byte-level BPE encoding and decoding of whole texts.

Splitting a text into pieces is a finite automaton over character classes. Each character stands
for a transition function on the automaton's states; composing functions is associative, so the
state at every character of a batch comes from a blocked prefix scan of numpy lookups instead of a
regular expression. The pieces, as byte slices, are merged by rank with a cache, and token ends are
kept as byte offsets, so that ids map back to the text.

The pieces are those of this pattern, tried in order at each position:
's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.llm.words import HashIndex, gather_slices, hash_slices, text_blocks
from assay.session import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
CACHE_ENTRIES = 1 << 20
LONG_PIECE = 512
ROWS_DECODED = 256
NONE = 1 << 40

# Letters and numbers that Unicode 16 added (first and last code point), for older Python tables.
LETTERS_OF_UNICODE_16 = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NUMBERS_OF_UNICODE_16 = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]

# Character classes.
LETTER, NUMBER, OTHER, SPACE, WHITE = range(5)
# States: what the piece in progress is, and so what may join it.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_WHITE, SHORT_1, SHORT_2, CLOSED = range(8)
# Symbols: the character classes, told apart where the next characters matter.
(S_LETTER, S_NUMBER, S_OTHER, S_LAST_SPACE, S_LAST_WHITE, S_INNER_WHITE, S_QUOTE_1, S_QUOTE_2) = range(8)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point."""
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            classes[code] = LETTER if kind == "L" else NUMBER
    for ranges, kind in ((LETTERS_OF_UNICODE_16, LETTER), (NUMBERS_OF_UNICODE_16, NUMBER)):
        for low, high in ranges:
            classes[low : high + 1] = kind
    # Characters with the Unicode property White_Space.
    classes[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = WHITE
    classes[32] = SPACE
    return classes


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether a new piece starts at this character."""
    if state in (SHORT_1, SHORT_2):  # letters of 's, 're and the like
        return (CLOSED if state == SHORT_1 else SHORT_1), False
    if symbol == S_INNER_WHITE:
        return IN_WHITE, state not in (IN_WHITE, AFTER_SPACE)
    if symbol == S_LAST_SPACE:
        return AFTER_SPACE, True
    if symbol == S_LAST_WHITE:
        return CLOSED, True
    if symbol in (S_QUOTE_1, S_QUOTE_2) and state not in (IN_OTHERS, AFTER_SPACE):
        return (SHORT_1 if symbol == S_QUOTE_1 else SHORT_2), True
    own = {S_LETTER: IN_LETTERS, S_NUMBER: IN_NUMBERS}.get(symbol, IN_OTHERS)
    return own, state not in (own, AFTER_SPACE)


@lru_cache(maxsize=1)
def transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that symbol sequences can make of the states.

    Returns (compose, apply, starts): compose[f, g] is "f, then g"; apply[f, s] is the state that f
    leads to from s; starts[s, symbol] tells whether the symbol starts a piece in state s. Function
    i < 8 belongs to symbol i, function 8 + i to symbol i at the start of a text.
    """
    functions = [tuple(_step(s, symbol)[0] for s in range(8)) for symbol in range(8)]
    functions += [(_step(CLOSED, symbol)[0],) * 8 for symbol in range(8)]
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    i = 0
    while i < len(functions):  # close the set under composition
        for g in functions[:16]:
            made = tuple(g[s] for s in functions[i])
            if made not in known:
                known[made] = len(functions)
                functions.append(made)
        i += 1
    table = np.array(functions, dtype=np.uint8)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], dtype=np.uint16)
    starts = np.array([[_step(s, symbol)[1] for symbol in range(8)] for s in range(8)])
    return compose, table, starts


def _scan(functions: np.ndarray, compose: np.ndarray, width: int = 256) -> np.ndarray:
    """Composition of all functions up to each position (an inclusive prefix scan in blocks)."""
    n = len(functions)
    if n <= width:
        out = functions.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1], functions[i]]
        return out
    rows = -(-n // width)
    padded = np.zeros(rows * width, dtype=np.uint16)
    padded[:n] = functions
    grid = np.ascontiguousarray(padded.reshape(rows, width).T)
    flat, size = compose.ravel(), compose.shape[1]
    for i in range(1, width):
        grid[i] = flat[grid[i - 1].astype(np.int32) * size + grid[i]]
    before = _scan(grid[-1], compose, width)
    grid[:, 1:] = flat[before[None, :-1].astype(np.int32) * size + grid[:, 1:]]
    return grid.T.ravel()[:n]


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Indexes of the characters that start a piece, in texts laid end to end.

    codes: code points of all texts; text_starts: index of the first character of each text that
    has any.
    """
    kinds = character_classes()[codes]
    n = len(codes)
    first = np.zeros(n + 1, dtype=bool)
    first[text_starts] = True
    first[n] = True
    is_white = kinds >= SPACE
    solid_next = np.append(~is_white[1:], False) & ~first[1:]
    symbols = np.array([S_LETTER, S_NUMBER, S_OTHER, S_LAST_SPACE, S_LAST_WHITE], dtype=np.uint16)[kinds]
    symbols[is_white & ~solid_next] = S_INNER_WHITE
    quotes = np.flatnonzero(codes == 39)
    if len(quotes):
        ahead = np.append(codes, [0, 0])
        same_text = ~np.append(first, True)
        one = np.where(same_text[quotes + 1], ahead[quotes + 1], 0)
        two = np.where((one > 0) & same_text[np.minimum(quotes + 2, n + 1)], ahead[quotes + 2], 0)
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = S_QUOTE_1
        long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
        symbols[quotes[long]] = S_QUOTE_2
    compose, apply, starts = transition_functions()
    reached = apply[_scan(symbols + 8 * first[:n].astype(np.uint16), compose), CLOSED]
    state = np.concatenate(([CLOSED], reached[:-1]))
    state[first[:n]] = CLOSED
    return np.flatnonzero(starts[state, symbols])


class Vocabulary:
    """Tokens of a rank file (token in base64, space, rank), with merging of pieces by rank.

    Pieces met before come from a cache of bounded size, as slices of one array of ids.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        by_rank = sorted((rank, token) for token, rank in self.ranks.items())
        lengths = np.zeros(by_rank[-1][0] + 1, dtype=np.int64)
        lengths[[rank for rank, _ in by_rank]] = [len(token) for _, token in by_rank]
        self.lengths = lengths
        self.starts = np.cumsum(lengths) - lengths
        self.bytes = np.frombuffer(b"".join(token for _, token in by_rank), dtype=np.uint8)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int64)
        self.clear()

    def clear(self) -> None:
        self.known = HashIndex(CACHE_ENTRIES)
        self.cached_ids = np.zeros(1 << 20, dtype=np.int32)
        self.cached_ends = np.zeros(CACHE_ENTRIES + 1, dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that joins each pair, NONE where there is none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and the number of ids of each.

        All pieces merge at once: in each round every piece joins its neighbours whose union ranks
        lowest (the first of equals), until no union is a token.
        """
        size = np.array([len(p) for p in pieces])
        width = int(size.max()) + 1
        inside = np.arange(width) < size[:, None]
        ids = np.full((len(pieces), width), -1, dtype=np.int64)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        # A piece that is a token itself is taken whole, even if no order of merges leads to it.
        whole = np.array([self.ranks.get(p, -1) for p in pieces])
        ids[whole >= 0] = -1
        ids[whole >= 0, 0] = whole[whole >= 0]
        ranks[whole >= 0] = NONE
        rows = np.flatnonzero(ranks.min(axis=1) < NONE)
        columns = np.arange(width)
        while len(rows):
            own, own_ranks = ids[rows], ranks[rows]
            at = own_ranks.argmin(axis=1)
            line = np.arange(len(rows))
            own[line, at] = own_ranks[line, at]
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            own = np.take_along_axis(own, source, axis=1)
            own[:, -1] = -1
            own_ranks = np.take_along_axis(own_ranks, np.minimum(source[:, :-1], width - 2), axis=1)
            own_ranks[:, -1] = NONE
            own_ranks[line, at] = self._rank(own[line, at], own[line, np.minimum(at + 1, width - 1)])
            left = np.maximum(at - 1, 0)
            own_ranks[line, left] = self._rank(own[line, left], own[line, left + 1])
            ids[rows], ranks[rows] = own, own_ranks
            rows = rows[own_ranks.min(axis=1) < NONE]
        return ids[ids >= 0].astype(np.int32), (ids >= 0).sum(axis=1)

    def merge_long(self, piece: bytes) -> list[int]:
        """Ids of one long piece, by the same rule as `merge`.

        The tokens are a linked list and the joinable neighbours a heap by rank and place, so time
        grows with n log n: a row of a million letters takes seconds.
        """
        if piece in self.ranks:
            return [self.ranks[piece]]
        n = len(piece)
        before, ends = list(range(-1, n - 1)), list(range(1, n + 1))
        joins: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            if start >= 0 and ends[start] < n:
                end = ends[ends[start]]
                rank = self.ranks.get(piece[start:end])
                if rank is not None:
                    heapq.heappush(joins, (rank, start, end))

        for start in range(n):
            offer(start)
        while joins:
            _, start, end = heapq.heappop(joins)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:  # one of the two has joined another token since
                continue
            ends[middle], ends[start] = 0, end
            if end < n:
                before[end] = start
            offer(before[start])
            offer(start)
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at : ends[at]]])
            at = ends[at]
        return ids

    def _remember(self, pieces: list[bytes], hashes: np.ndarray) -> None:
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        first = 0
        while first < len(order):  # pieces of like length together, in tables of bounded size
            shortest = len(pieces[order[first]])
            last = first + max(1, min(len(order) - first, (1 << 20) // (2 * shortest + 16)))
            while last > first + 1 and len(pieces[order[last - 1]]) > 2 * shortest + 8:
                last = first + (last - first) // 2
            if shortest > LONG_PIECE:
                last = first + 1
                ids = np.array(self.merge_long(pieces[order[first]]), dtype=np.int32)
                counts = np.array([len(ids)])
            else:
                ids, counts = self.merge([pieces[i] for i in order[first:last]])
            held = self.known.size
            filled = int(self.cached_ends[held])
            while filled + len(ids) > len(self.cached_ids):
                self.cached_ids = np.concatenate([self.cached_ids, np.zeros_like(self.cached_ids)])
            self.cached_ids[filled : filled + len(ids)] = ids
            self.cached_ends[held + 1 : held + 1 + len(counts)] = filled + np.cumsum(counts)
            self.known.add(hashes[order[first:last]])
            first = last

    def encode_slices(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces between successive cuts of the bytes, end to end, and where each piece's end."""
        hashes = hash_slices(data, cuts[:-1], cuts[1:])
        found = self.known.find(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            if self.known.size + len(new) > CACHE_ENTRIES:
                self.clear()
                missing = np.arange(len(hashes))
                new, first = np.unique(hashes, return_index=True)
                if len(new) > CACHE_ENTRIES:  # one huge text: a cache for it alone
                    self.known = HashIndex(len(new))
                    self.cached_ends = np.zeros(len(new) + 1, dtype=np.int64)
            at = missing[first]
            raw = data.tobytes()
            self._remember([raw[a:b] for a, b in zip(cuts[at].tolist(), cuts[at + 1].tolist())], new)
            found[missing] = self.known.find(hashes[missing])
        return gather_slices(self.cached_ids, self.cached_ends[found], self.cached_ends[found + 1])


_vocabularies: dict[str, Vocabulary] = {}


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, once per Python process."""
    if path not in _vocabularies:
        _vocabularies[path] = Vocabulary(path)
    return _vocabularies[path]


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of whole texts in order: their ids end to end, and the offsets of each text's ids.

    A null is an empty text.
    """
    for _, data, offsets in text_blocks(texts):
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        byte_at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        text_starts = np.searchsorted(byte_at, offsets)
        starts = piece_starts(codes, text_starts[text_starts < len(codes)])
        ids, ends = vocabulary.encode_slices(data, np.append(byte_at[starts], len(data)))
        yield ids, np.append(0, ends)[np.searchsorted(starts, text_starts)]


def encode(docs: DataFrame, rank_file: str, text: str = "text", out: str = "token_ids", ends: str | None = None) -> DataFrame:
    """Add the token ids (array<int>) of each whole text; replaces a column named `out`.

    With `ends`, also add a column of that name: where each token ends in the text's UTF-8 bytes.
    A null or empty text has no ids. Rows are handled one by one, so equal rows stay and get equal
    ids. `rank_file` must be readable on every executor.
    """
    names = [out, *([ends] if ends else [])]
    kept = docs.drop(*names)
    schema = T.StructType([*kept.schema.fields, *[T.StructField(n, T.ArrayType(T.IntegerType())) for n in names]])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(rank_file)
        for part in parts:
            at = 0
            for ids, offsets in encode_texts(part.column(part.schema.get_field_index(text)), vocabulary):
                rows = part.slice(at, len(offsets) - 1)
                at += len(offsets) - 1
                lists = [ids]
                if ends:
                    reached = np.append(0, np.cumsum(vocabulary.lengths[ids]))
                    lists.append((reached[1:] - np.repeat(reached[offsets[:-1]], np.diff(offsets))).astype(np.int32))
                bounds = pa.array(offsets.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *[pa.ListArray.from_arrays(bounds, pa.array(x)) for x in lists]],
                    names=[*part.schema.names, *names])

    return kept.mapInArrow(batches, schema)


def decode(encoded: DataFrame, rank_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes (binary) that the token ids stand for; replaces a column named `out`.

    Null or empty ids give empty bytes.
    """
    kept = encoded.drop(out)
    schema = T.StructType([*kept.schema.fields, T.StructField(out, T.BinaryType())])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(rank_file)
        for part in parts:
            for at in range(0, len(part), ROWS_DECODED):
                rows = part.slice(at, ROWS_DECODED)
                column = rows.column(rows.schema.get_field_index(ids))
                tokens = column.flatten().to_numpy(zero_copy_only=False)
                counts = pa.compute.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
                data, ends = gather_slices(vocabulary.bytes, vocabulary.starts[tokens], (vocabulary.starts + vocabulary.lengths)[tokens])
                bounds = np.append(0, ends)[np.append(0, np.cumsum(counts))].astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*rows.columns, decoded], names=[*part.schema.names, out])

    return kept.mapInArrow(batches, schema)


def _rank_file(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pipeline stage: the documents with the token ids of their texts and each token's end in the text."""
    return encode(docs, _rank_file(tokenizer_dir), ends="token_ends")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    path = _rank_file(None)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode(encode(docs, path).select("doc_id", "token_ids"), path)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.replace(F.btrim(F.col("token_ids").cast("string"), F.lit("[]")), F.lit(", "), F.lit(" "))
               .cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
