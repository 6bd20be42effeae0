"""Benchmark decontamination: finds and removes documents that repeat benchmark items word by word.

Every task sorts the words of its documents into suffix arrays, one for each run of texts, and looks
up all windows of the benchmark in each by binary search. The documents are never shuffled. The
benchmark travels to the tasks in blocks of at most BLOCK_WORDS words (or one longer item), one after
the other, so neither the driver nor a task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from assay.llm.suffix_array import SuffixArray
from assay.llm.words import find_words, gather_slices, hash_slices, shingle_hashes, text_blocks
from assay.session import ensure_checkpoint_dir, read_table

WINDOW = 10
BLOCK_WORDS = 1 << 20
RUN_BYTES = 1 << 22
#: Words are runs of letters, digits and all characters beyond ASCII.
NO_WORD = np.ones(256, dtype=bool)
NO_WORD[48:58] = NO_WORD[65:91] = NO_WORD[97:123] = NO_WORD[128:] = False


def word_runs(texts: pa.Array, max_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: index of the first text, hashes of all words, and where each text's words begin."""
    for at, data, offsets in text_blocks(texts, max_bytes):
        starts, ends, first = find_words(data, offsets, NO_WORD)
        yield at, hash_slices(data, starts, ends, lower=True), first


class Windows:
    """The distinct windows of some benchmark items, and which items have each."""

    def __init__(self, item_ids: pa.Array, words: np.ndarray, ends: np.ndarray):
        self.words, starts = words, np.append(0, ends)[:-1]
        self.item_ids = item_ids
        sizes = ends - starts
        length = np.minimum(sizes, WINDOW)
        per_item = np.where(sizes > 0, sizes - length + 1, 0)
        item = np.repeat(np.arange(len(sizes)), per_item)
        at = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item) + starts[item]
        hashes = np.zeros(len(at), dtype=np.uint64)
        for k in range(1, WINDOW + 1):
            own = length[item] == k
            hashes[own] = shingle_hashes(words, k)[at[own]] + np.uint64(k)
        _, first, window = np.unique(hashes, return_index=True, return_inverse=True)
        self.starts, self.lengths = at[first], length[item[first]]
        pairs = np.unique(np.stack([window, item], axis=1), axis=0)
        self.items, self.ends = pairs[:, 1], np.cumsum(np.bincount(pairs[:, 0], minlength=len(first)))

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences in a run of texts: text, window and place, none across the border of two texts."""
        window, place = SuffixArray(words).find(self.words, self.starts, self.lengths)
        text = np.searchsorted(first, place, side="right") - 1
        inside = place + self.lengths[window] <= first[text + 1]
        return text[inside], window[inside], place[inside]

    def items_of(self, text: np.ndarray, window: np.ndarray, n_texts: int) -> pa.Array:
        """Ids of the items that have an occurring window, as one list for each text."""
        seen = np.unique(text * len(self.starts) + window)
        text, window = np.divmod(seen, max(len(self.starts), 1))
        begins = np.append(0, self.ends)
        sizes = np.cumsum(begins[window + 1] - begins[window])
        found = [np.zeros(0, dtype=np.int64)]
        # A window of many items in many texts is written out a piece at a time.
        cuts = np.searchsorted(sizes, np.arange(0, int(sizes[-1]) if len(sizes) else 0, 1 << 22)).tolist() + [len(seen)]
        for a, b in zip(cuts, cuts[1:]):
            items, _ = gather_slices(self.items, begins[window[a:b]], begins[window[a:b] + 1])
            owner = np.repeat(text[a:b], begins[window[a:b] + 1] - begins[window[a:b]])
            found.append(np.unique(owner * len(self.item_ids) + items))
        text, items = np.divmod(np.unique(np.concatenate(found)), max(len(self.item_ids), 1))
        ends = np.append(0, np.cumsum(np.bincount(text, minlength=n_texts))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), self.item_ids.take(pa.array(items)))


def _benchmark_blocks(items: DataFrame) -> Iterator[tuple[Broadcast, bool]]:
    """Broadcasts the benchmark's windows block by block, and says which is the last. items: item_id and text."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at, words, first in word_runs(part.column(1)):
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0)[at : at + len(lists)], lists], names=["item_id", "words"])

    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    hashed = named.mapInArrow(batches, "item_id string, words array<long>").where(F.size("words") > 0).checkpoint()
    n_blocks = (hashed.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS + 1
    for block in range(n_blocks):
        table = hashed.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        item_ids, words = (pa.concat_arrays([*column.chunks, pa.array([], column.type)]) for column in table.columns)
        ends = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
        windows = Windows(item_ids, words.flatten().to_numpy(zero_copy_only=False).view(np.uint64), ends)
        yield spark.sparkContext.broadcast(windows), block == n_blocks - 1


def covered_stretches(first: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The word ranges [starts, ends) of a run of texts, joined where they overlap or touch, listed for each text."""
    n = len(first) - 1
    gapped = first + np.arange(n + 1)  # one free place behind every text keeps the texts apart
    shift = np.searchsorted(first, starts, side="right") - 1
    size = int(gapped[-1]) + 1
    depth = np.cumsum(np.bincount(starts + shift, minlength=size) - np.bincount(ends + shift, minlength=size))
    edges = np.flatnonzero(np.diff(depth > 0, prepend=False))
    text = np.searchsorted(gapped, edges, side="right") - 1
    list_ends = np.append(0, np.cumsum(np.bincount(text, minlength=n)))
    return pa.ListArray.from_arrays(pa.array(list_ends.astype(np.int32)), pa.array(edges - gapped[text]))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every row of docs: `row` (its columns but text), n_words, `hits` and `item_ids`.

    docs: text and any other columns; items: item_id and text. A window is WINDOW successive words of
    an item, A-Z read as a-z, or the whole item if it is shorter. `hits` lists start and end of every
    stretch of document words that occurrences of windows cover, counted from 0: start, end, start,
    end and so on. `item_ids` are the distinct ids, as text and in no order, of items with an occurring
    window; a null id reads as an empty one. Null texts have no words, and items without words no window.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], F.lit(None).cast("string").alias("text"))
    found = docs.select(row.alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("item_ids"))
    for block, is_last in _benchmark_blocks(items):
        def search(parts: Iterator[pa.RecordBatch], block=block, is_last=is_last) -> Iterator[pa.RecordBatch]:
            windows = block.value
            for part in parts:
                for at, words, first in word_runs(part.column(1)):
                    n = len(first) - 1
                    own = part.slice(at, n)
                    text, window, place = windows.search(words, first)
                    earlier = own.column(3)
                    bounds = earlier.flatten().to_numpy() + np.repeat(first[:-1], earlier.value_lengths().to_numpy())
                    hits = covered_stretches(first, np.append(place, bounds[::2]), np.append(place + windows.lengths[window], bounds[1::2]))
                    texts = pa.nulls(n, pa.string()) if is_last else own.column(1)
                    yield pa.RecordBatch.from_arrays(
                        [own.column(0), texts, pa.array(np.diff(first)), hits, own.column(4), windows.items_of(text, window, n)],
                        names=["row", "text", "n_words", "hits", "item_ids", "new_ids"])

        schema = StructType([*found.schema.fields, StructField("new_ids", found.schema["item_ids"].dataType)])
        found = found.mapInArrow(search, schema).withColumn("item_ids", F.array_union("item_ids", "new_ids")).drop("new_ids")
        if not is_last:
            found = found.checkpoint()
    return found.drop("text").withColumn("row", F.col("row").dropFields("text"))


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of docs, with all their columns, in which no window of the items occurs (see `find_leaks`)."""
    place = docs.columns.index("text")
    for block, _ in _benchmark_blocks(items):
        def keep_clean(parts: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for part in parts:
                for at, words, first in word_runs(part.column(place)):
                    n = len(first) - 1
                    text, _, _ = block.value.search(words, first)
                    yield part.slice(at, n).filter(pa.array(np.bincount(text, minlength=n) == 0))

        docs = docs.mapInArrow(keep_clean, docs.schema)
    return docs


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are in passages of benchmark items, and a digest of these items' ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, edge: edge - total)
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
