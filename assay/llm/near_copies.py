"""N-gram Jaccard join: which documents are linked by near-equal sets of word shingles.

1. Texts with equal shingle sets are one set with one representative.
2. Min-hash bands cut the representatives into blocks. Two sets at the similarity limit share no
   band with a chance below 1e-9, so a block holds all partners of its members.
3. Inside a block, signature trees find the linked pairs and an exact comparison confirms them.
   A block of any size is spread over tasks of at most about 2 * CHUNK documents: every task gets
   one chunk and the block's first chunk. Documents outside the largest component found so far are
   then compared with every other chunk, so no link between two components is missed.

Tables with a row for each document, set or block are joined by sorting and merging. Spark would broadcast
them while they are just small enough, and dozens of such broadcasts fill the driver. Only the last join
and those with whole texts are left to Spark, as a broadcast there saves shuffling all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.components import connected_components
from assay.llm.document_keys import with_keys
from assay.llm.signature_tree import SignatureTree, UnionFind
from assay.llm.words import find_words, hash_slices, mix, shingle_hashes, text_blocks
from assay.session import ensure_checkpoint_dir, read_table, run_folder

SHINGLE = 4
PERCENT = 85
STAGE_SHINGLE = 5
STAGE_PERCENT = 80
CHUNK = 512


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """For every text, the ascending distinct hashes of its k-word shingles, A-Z read as a-z.

    A text of fewer than k words has its whole word sequence as one shingle; a text without words
    or a null has none.
    """
    for _, data, offsets in text_blocks(texts):
        starts, ends, first = find_words(data, offsets)
        words = hash_slices(data, starts, ends, lower=True)
        shingles = shingle_hashes(words, k)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= k:
                yield np.unique(shingles[a : b - k + 1])
            else:
                yield shingle_hashes(words[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, dtype=np.uint64)


def band_plan(percent: int) -> tuple[int, int]:
    """Bands and rows per band: sets at the limit share no band with a chance below 1e-9."""
    rows = 5 if percent >= 85 else 4
    return int(np.ceil(np.log(1e-9) / np.log(1 - (percent / 100) ** rows))), rows


@lru_cache(maxsize=4)
def _hash_family(n: int) -> np.ndarray:
    return (mix(np.arange(1, n + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1))[:, None]


def band_keys(elements: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band, from the smallest values that `rows` hash functions take on the set."""
    low = np.full(bands * rows, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(elements), 1024):  # tables that fit a processor cache
        part = (elements[at : at + 1024] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, (part * _hash_family(bands * rows)).min(axis=1), out=low)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in low.reshape(bands, rows).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _signatures(docs: DataFrame, k: int, percent: int) -> DataFrame:
    bands, rows = band_plan(percent)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes, sums, keys = [], [], []
            for s in shingle_sets(part.column(1), k):
                sizes.append(len(s))
                sums.append((mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)))
                keys.append(band_keys(s, bands, rows) if len(s) else np.zeros(0, dtype=np.int64))
            both = np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1]),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _find_links(tasks: DataFrame, task: list[str], k: int, percent: int) -> DataFrame:
    """Links (a, b) within each task. Rows: doc_id, text and `known`, a component found before."""
    def link(table: pa.Table) -> pa.Table:
        ids, known = table["doc_id"].to_pylist(), table["known"].to_pylist()
        sets = list(shingle_sets(table["text"].combine_chunks(), k))
        joined, first = UnionFind(len(ids)), {}
        for i, component in enumerate(known):
            joined.join(i, first.setdefault(component, i))
        links = SignatureTree(sets).links(sets, percent, joined)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return tasks.select(*task, "doc_id", "text", "known").groupBy(*task).applyInArrow(link, "a long, b long")


def _links_in_blocks(docs: DataFrame, blocks: DataFrame, k: int, percent: int, chunk: int) -> DataFrame:
    """All links that matter for components. blocks: doc_id, block (smallest id of the block).

    The texts of blocks are written once to the shared folder, so both comparisons read only them.
    """
    sizes = blocks.groupBy("block").agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks"))
    placed = blocks.join(sizes.hint("merge"), "block").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")).checkpoint()
    folder = run_folder(docs.sparkSession, "near_copies")
    docs.select(F.col("doc_id").cast("long"), "text").join(placed, "doc_id").write.parquet(folder)
    texts = docs.sparkSession.read.parquet(folder)
    to_all = F.when(F.col("chunks") == 1, F.array(F.lit(0))).when(
        F.col("chunk") == 0, F.sequence(F.lit(1), F.col("chunks") - 1)).otherwise(F.array("chunk"))
    first = texts.withColumn("known", F.col("doc_id")).withColumn("task", F.explode(to_all))
    links = _find_links(first, ["block", "task"], k, percent).checkpoint()

    # Blocks of several chunks: what is outside the largest component meets all other chunks.
    split = placed.where("chunks > 1")
    if split.isEmpty():
        return links
    found = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    split = split.join(found.hint("merge"), "doc_id", "left").withColumn("known", F.coalesce("component", "doc_id")).drop("component").checkpoint()
    largest = (split.groupBy("block", "known").agg(F.count("*").alias("n"))
               .groupBy("block").agg(F.max(F.struct("n", "known"))["known"].alias("largest")))
    rest = split.join(largest, "block").where("known <> largest").drop("largest")
    parts = rest.groupBy("block").agg(F.ceil(F.count("*") / chunk).cast("int").alias("parts"))
    if parts.isEmpty():
        return links
    rest = rest.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")).cast("int"))
    every_chunk = rest.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    every_part = split.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("task", F.col("chunk"))
    columns = ["block", "task", "part", "doc_id", "known"]
    second = every_chunk.select(*columns).unionByName(every_part.select(*columns)).distinct()
    second = second.hint("merge").join(texts.where("chunks > 1").select("doc_id", "text"), "doc_id")
    return links.unionByName(_find_links(second, ["block", "task", "part"], k, percent)).checkpoint()


def near_copy_groups(docs: DataFrame, k: int = SHINGLE, percent: int = PERCENT, chunk: int = CHUNK) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of every row.

    docs: doc_id and text, other columns are ignored. Two documents are linked when their shingle
    sets share at least `percent` percent of their union. A document without words is linked with
    nothing. Rows that repeat a doc_id count as one document with all their texts; a null doc_id
    gets a null component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = _signatures(docs, k, percent).checkpoint()
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    members = filled.select("doc_id", "set_a", "set_b", "bands").join(sets.hint("merge"), ["set_a", "set_b"])
    bands = members.where("doc_id = first").select("doc_id", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top").select("band", "b")
    near = bands.join(hubs.hint("merge"), "band").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    blocks = connected_components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
    links = _links_in_blocks(docs, blocks, k, percent, chunk)
    equal = members.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links.unionByName(equal)).select(F.col("node").alias("doc_id"), "component")
    return signed.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents: four-word shingles, 85 percent of the union shared."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: drops every document that is a near copy of one with a smaller doc_id.

    Null and empty texts stay, and so do all columns. Rows with the same doc_id and different texts are
    different documents; rows that are equal in both are one document and stay together.
    """
    keyed = with_keys(docs)
    groups = near_copy_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"), STAGE_SHINGLE, STAGE_PERCENT)
    copies = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("key"))
    return keyed.join(copies, "key", "left_anti").select("row.*")
