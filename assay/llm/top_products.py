"""Exact search for the largest inner products with norm-bucketed retrieval.

Candidates are grouped by length. A bounded set of the longest vectors gives every query a first
threshold: no result can score below it. A bucket whose longest vector can't reach the threshold is
never sent to a query block. Inside a bucket the threshold becomes a local cosine: a high one prunes
by the range that the query's largest coordinate allows, a low one by length alone. The products of
what remains are computed in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.session import ensure_checkpoint_dir, read_table

BUCKET_ROWS = 2048
BLOCK_QUERIES = 256
PROBES = 512  # longest vectors that give the first thresholds
COORDINATE_COSINE = 0.7
SCALE = 256
QUERY_STEP = 50


def _matrix(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Rows of a list column as doubles, short ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, int(lengths.max(initial=0)))), dtype=np.float64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers as int64."""
    if len(queries) and len(vectors):
        bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
        if bound < 2**53:  # every partial sum is exact in a double
            return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the k highest scores, the smaller id first among equals."""
    if len(scores) > k:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= limit)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def search_bucket(queries: np.ndarray, thresholds: np.ndarray, vectors: np.ndarray, is_own, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its index, the k best vectors of the bucket and their scores.

    Vectors that score below the query's threshold may be left out. is_own(i) marks the query's own row.
    """
    norms = np.sqrt((vectors**2).sum(axis=1))
    longest = norms.max(initial=0)
    directions = vectors / np.maximum(norms, 1e-300)[:, None]
    for i, (query, threshold) in enumerate(zip(queries, thresholds)):
        length = np.sqrt((query**2).sum())
        keep = ~is_own(i)
        if threshold > 0 and length > 0:
            if length * longest * (1 + 1e-9) < threshold:
                continue
            keep &= norms * length * (1 + 1e-9) >= threshold
            cosine = threshold / (length * longest) * (1 - 1e-9)
            if cosine > COORDINATE_COSINE:
                axis = int(np.abs(query).argmax())
                share = query[axis] / length
                reach = np.sqrt(max(0.0, (1 - min(cosine, 1) ** 2) * (1 - share**2))) + 1e-9
                near = directions[:, axis]
                # cos >= c bounds the coordinate on the query's side; further along is allowed.
                keep &= near * np.sign(share) >= abs(share) * min(cosine, 1) - reach
        at = np.flatnonzero(keep)
        if len(at):
            scores = _products(query[None], vectors[at])[0]
            best = _best(scores, ids[at], k)
            yield i, at[best], scores[best]


def top_products(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k vectors with the largest product for each query.

    vectors: vec_id and embedding (array of whole numbers without nulls); is_query: condition on
    vec_id. Candidates are all rows but the query's own; equal scores go to the smaller vec_id. Rows
    that repeat a vec_id are searched and found one by one. Vectors of unequal length are filled up
    with zeros. Fewer than k candidates give fewer rows, none give none.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    square = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    rows = vectors.where("vec_id IS NOT NULL").select(
        F.monotonically_increasing_id().alias("row_id"), F.col("vec_id").cast("long"), "embedding",
        F.sqrt(square).alias("norm")).checkpoint()
    queries = rows.where(is_query)
    probes = rows.orderBy(F.desc("norm"), "row_id").limit(PROBES).select("row_id", "embedding").toArrow()
    probe_ids, probe_vectors = probes["row_id"].to_numpy(), _matrix(probes["embedding"])
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def first_thresholds(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column(0).to_numpy()
            found = _matrix(part.column(2), probe_vectors.shape[1])
            scores = _products(found, np.pad(probe_vectors, ((0, 0), (0, found.shape[1] - probe_vectors.shape[1])))).astype(np.float64)
            scores[ids[:, None] == probe_ids[None]] = -np.inf
            low = np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(low, pa.float64())], names=[*part.schema.names, "threshold"])

    asked = queries.mapInArrow(first_thresholds, "row_id long, vec_id long, embedding array<long>, norm double, threshold double")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("row_id"), F.lit(blocks)).cast("int")).checkpoint()
    # Shortest candidate that any query of a block can use.
    needed = asked.groupBy("block").agg(F.min(F.when((F.col("threshold") > 0) & (F.col("norm") > 0), F.col("threshold") / F.col("norm")).otherwise(0.0)).alias("shortest"))
    by_length = F.floor(4 * F.log2(F.col("norm") + 1)).cast("int")
    lengths = rows.groupBy(by_length.alias("length")).agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("parts"))
    placed = rows.withColumn("length", by_length).join(lengths, "length").withColumn(
        "part", F.pmod(F.xxhash64("row_id"), F.col("parts")).cast("int"))
    sent = (placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(needed, "block")
            .where(F.col("norm") * (1 + 1e-9) >= F.col("shortest")).select("block", "length", "part", "row_id", "vec_id", "embedding"))
    buckets = sent.select("block", "length", "part").distinct().toDF("block", "length", "part")
    asking = asked.join(buckets, "block").select("block", "length", "part", "row_id", "vec_id", "embedding", "threshold")

    def search(asked_rows: pa.Table, found_rows: pa.Table) -> pa.Table:
        vectors_ = _matrix(found_rows["embedding"])
        queries_ = _matrix(asked_rows["embedding"], vectors_.shape[1])
        vectors_ = np.pad(vectors_, ((0, 0), (0, queries_.shape[1] - vectors_.shape[1])))
        ids, row_ids = found_rows["vec_id"].to_numpy(), found_rows["row_id"].to_numpy()
        own, own_ids = asked_rows["row_id"].to_numpy(), asked_rows["vec_id"].to_numpy()
        out = [(own[i], own_ids[i], ids[at], scores) for i, at, scores in search_bucket(
            queries_, asked_rows["threshold"].to_numpy(), vectors_, lambda i: row_ids == own[i], ids, k)]
        counts = [len(o[2]) for o in out]
        join = lambda x: np.concatenate(x) if x else np.zeros(0, dtype=np.int64)
        return pa.table({"row_id": np.repeat(np.array([o[0] for o in out], dtype=np.int64), counts),
                         "query_id": np.repeat(np.array([o[1] for o in out], dtype=np.int64), counts),
                         "vec_id": join([o[2] for o in out]), "score": join([o[3] for o in out])})

    key = ["block", "length", "part"]
    found = asking.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(search, "row_id long, query_id long, vec_id long, score long")
    best = Window.partitionBy("row_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest products of every fiftieth vector with all others, in units of 1/256."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(usable).select("vec_id", whole.alias("embedding"))
    return top_products(vectors, F.col("vec_id") % QUERY_STEP == 0)
