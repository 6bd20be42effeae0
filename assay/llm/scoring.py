"""Scores every document with a byte model and, for comparison, with plain word frequencies.

Training counts cover all training texts: each task counts its own and Spark adds them up. Two
tables travel to the tasks, both bounded at any corpus size because an entry must make up a fixed
share of the corpus: the common contexts of the byte model and the frequent words. Rarer words are
looked up with a join. Bytes after rarer contexts go to the task that holds their part of the trie:
it is dealt out by the last SPREAD bytes of a context, and all contexts stay in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from assay.llm.byte_model import ORDER, ByteModel, count_grams, sum_by_key, with_shorter
from assay.llm.words import HashIndex, find_words, hash_slices, text_blocks
from assay.session import ensure_checkpoint_dir, read_table

#: A context or word travels to every task from this share of all bytes or words on.
CONTEXT_SHARE = 2.0**-21
WORD_SHARE = 2.0**-20
#: Contexts that end in the same SPREAD bytes share a task; shorter contexts, 2**24 grams at most, go to all.
SPREAD = 3
GRAMS_PER_TASK = 1 << 18
GRAM, WORD, TEXT = range(3)


def _word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, data, offsets in text_blocks(texts):
        starts, ends, first = find_words(data, offsets)
        yield hash_slices(data, starts, ends, lower=True), first


def training_counts(texts: DataFrame) -> DataFrame:
    """kind, key and n: byte grams of all orders, words by hash, and the number of texts."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            grams, n = count_grams(part.column(0))
            words = np.concatenate([np.zeros(0, np.uint64), *[h for h, _ in _word_hashes(part.column(0))]])
            words, n_words = sum_by_key(words, np.ones(len(words), dtype=np.int64))
            kinds = np.repeat([GRAM, WORD, TEXT], [len(grams), len(words), 1]).astype(np.int8)
            keys = np.concatenate([grams, words, np.zeros(1, np.uint64)]).view(np.int64)
            rows = pa.RecordBatch.from_arrays(
                [pa.array(kinds), pa.array(keys), pa.array(np.concatenate([n, n_words, [len(part)]]).astype(np.int64))], names=["kind", "key", "n"])
            yield from (rows.slice(at, 1 << 16) for at in range(0, len(rows), 1 << 16))

    return (texts.select("text").mapInArrow(batches, "kind byte, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def _common_contexts(counts: DataFrame) -> pa.Table:
    """Grams of the contexts that make up CONTEXT_SHARE of the training bytes, each context whole."""
    grams = counts.where(F.col("kind") == GRAM).withColumn("context", F.col("key").bitwiseAND(F.lit(-256)))
    total = grams.where(F.col("key") < 256).agg(F.sum("n")).first()[0] or 0
    contexts = grams.groupBy("context").agg(F.sum("n").alias("total")).where(F.col("total") >= total * CONTEXT_SHARE)
    return grams.join(contexts.select("context"), "context").select("key", "n").toArrow()


def _rare_context_scores(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """row_id and gram_score: parts of the log10 probability of the grams in `asked` (row_id, key)."""
    spark = counts.sparkSession
    grams = counts.where(F.col("kind") == GRAM)
    short = grams.where(F.col("key") < SPREAD << 56).select("key", "n").toArrow()
    shared = spark.sparkContext.broadcast((short["key"].to_numpy().view(np.uint64), short["n"].to_numpy()))
    longest = grams.where(F.col("key") >= ORDER << 56).select(
        F.col("key").bitwiseAND(F.lit((1 << 56) - 1)).alias("key"), "n", F.lit(None).cast("long").alias("row_id"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), longest.count() // GRAMS_PER_TASK)
    ending = F.shiftright(F.col("key").bitwiseAND(F.lit((1 << 8 * (SPREAD + 1)) - 1)), 8)
    # Nulls sort first, so a task has its part of the trie before the first gram to score.
    dealt = (longest.unionByName(asked.select("key", F.lit(0).cast("long").alias("n"), "row_id"))
             .repartition(tasks, ending).sortWithinPartitions("row_id"))

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, model = [], None
        for part in parts:
            keys, n = part.column(0).to_numpy().view(np.uint64), part.column(1).to_numpy()
            first = part.column(2).null_count
            if first:
                held.append((keys[:first], n[:first]))
            if first == len(part):
                continue
            if model is None:
                none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
                own = with_shorter(*sum_by_key(*map(np.concatenate, zip(none, *held))), lowest=SPREAD)
                model = ByteModel(*map(np.concatenate, zip(shared.value, own)))
            rows, place = np.unique(part.column(2)[first:].to_numpy(), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(np.bincount(place, model.byte_scores(keys[first:])))], names=["row_id", "gram_score"])

    return dealt.mapInArrow(score, "row_id long, gram_score double")


def score_texts(docs: DataFrame, is_training: Column) -> DataFrame:
    """For every row of docs: `row` (its columns but text), n_tokens, n_known, train_tokens, base_score, score.

    docs: text and any other columns; is_training: a condition on them. Tokens are the words and one end
    mark per text, so a null or empty text has one. base_score adds up log10 of each token's smoothed
    share in the training texts; score is the byte model's log10 probability of the text. Rows are
    scored one by one. Without training texts all tokens are unknown and bytes equally likely.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counts = training_counts(docs.where(is_training)).checkpoint()
    totals = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    n_texts = totals[TEXT]["n"] if TEXT in totals else 0
    n_words, kinds = (totals[WORD]["n"], totals[WORD]["kinds"]) if WORD in totals else (0, 0)
    tokens = n_words + n_texts
    shared = math.log10(tokens + 0.5 * (kinds + (n_texts > 0) + 1))
    words = counts.where(F.col("kind") == WORD)
    frequent = words.where(F.col("n") >= n_words * WORD_SHARE).select("key", "n").toArrow()
    grams = _common_contexts(counts)
    index = HashIndex(len(frequent) + 1)
    index.add(frequent["key"].to_numpy().view(np.uint64))
    # Tasks get the finished tables: building them takes several times their memory.
    tables = spark.sparkContext.broadcast((
        index, np.log10(frequent["n"].to_numpy() + 0.5), ByteModel(grams["key"].to_numpy().view(np.uint64), grams["n"].to_numpy())))

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, logs, model = tables.value
        for part in parts:
            texts = part.column(2)
            n_tokens, n_frequent, sums, rare = [], [], [], []
            for hashes, first in _word_hashes(texts):
                found = index.find(hashes)
                known = np.append(0, np.cumsum(found >= 0))
                logs_up_to = np.append(0, np.cumsum(np.where(found >= 0, np.append(logs, 0)[found], 0)))
                n_tokens.append(np.diff(first) + 1)
                n_frequent.append(np.diff(known[first]))
                sums.append(np.diff(logs_up_to[first]))
                unknown = np.append(0, np.cumsum(found < 0))[first].astype(np.int32)
                rare.append(pa.ListArray.from_arrays(pa.array(unknown), pa.array(hashes[found < 0].view(np.int64))))
            # Without training texts there is nothing to look up.
            scores, rare_grams = model.text_scores(texts, whole=not n_texts)
            if len(part):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *[pa.array(np.concatenate(x)) for x in (n_tokens, n_frequent, sums)],
                     pa.array(scores), pa.concat_arrays(rare), rare_grams],
                    names=["row", "row_id", "n_tokens", "n_frequent", "frequent_score", "score", "rare", "rare_grams"])

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"] or [F.lit(None).alias("none")]
    numbered = docs.select(F.struct(*others).alias("row"), F.monotonically_increasing_id().alias("row_id"), "text")
    schema = StructType(numbered.schema.fields[:2])
    for name, kind in (("n_tokens", "long"), ("n_frequent", "long"), ("frequent_score", "double"), ("score", "double"),
                       ("rare", ArrayType(LongType())), ("rare_grams", ArrayType(LongType()))):
        schema.add(name, kind)
    scored = numbered.mapInArrow(score, schema).checkpoint()
    gram_scores = _rare_context_scores(counts, scored.select("row_id", F.explode("rare_grams").alias("key")))
    gram_scores = gram_scores.groupBy("row_id").agg(F.sum("gram_score").alias("gram_score"))
    rare_words = scored.select("row_id", F.explode("rare").alias("key")).join(words.select("key", "n"), "key", "left").groupBy("row_id").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"))
    zero = F.lit(0)
    return scored.drop("rare", "rare_grams").join(rare_words, "row_id", "left").join(gram_scores, "row_id", "left").select(
        "row", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", zero) + F.lit(int(n_texts > 0))).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", zero) + math.log10(n_texts + 0.5) - F.col("n_tokens") * shared).alias("base_score"),
        (F.col("score") + F.coalesce("gram_score", zero)).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; one fifth, chosen by id, is held out of training."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    docs = read_table(spark, data_dir, "documents").select("doc_id", (fold == 1).alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out")).select("row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")
