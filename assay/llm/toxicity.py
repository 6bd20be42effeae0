"""Toxicity by multiple-instance learning: document labels teach a model of single sentences.

A sentence is toxic with a probability given by the weights of its words and word beginnings. A
document is toxic if any sentence is (noisy-or), so labelled documents are enough for training, and
the sentence probabilities then show where a document offends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.words import find_words, hash_slices, text_blocks
from assay.session import read_table

FEATURES = 1 << 18
BEGINNINGS = (4, 5)  # so many first bytes of a word make features of their own
TRAINING_DOCUMENTS = 5_000  # at most so many for each label
MIN_TEXTS = 3  # toxic texts that a feature must occur in
MIN_RATIO = 5.0
EPOCHS = 300
RATE = 0.5
PENALTY = 0.05
THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.5  # from here on a sentence is more likely toxic than not

_MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\"'()", np.uint8))
_STOPS = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))


def sentence_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of whole texts: the features of each word, each word's sentence, the sentences' texts,
    and the first and last byte of each sentence within its text.

    Sentences end with a word that ends in a full stop, question or exclamation mark, and with lines.
    """
    for first, data, offsets in text_blocks(texts):
        starts, ends, first_word = find_words(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
        lines = np.append(0, np.cumsum(data == 10))[starts]
        new = np.ones(len(starts), dtype=bool)
        if len(starts) > 1:
            new[1:] = _STOPS[data[ends[:-1] - 1]] | (lines[1:] != lines[:-1]) | (text[1:] != text[:-1])
        sentence = np.cumsum(new) - 1
        opening = np.flatnonzero(new)
        closing = np.append(opening[1:], len(starts))[: len(opening)] - 1
        short = ends.copy()
        for _ in range(2):  # closing marks are no part of a word
            short -= _MARKS[data[short - 1]] & (short - starts > 1)
        whole = hash_slices(data, starts, short, lower=True)
        parts = [whole, *[hash_slices(data, starts, np.minimum(starts + n, short), lower=True) ^ np.uint64(n) for n in BEGINNINGS]]
        features = (np.stack(parts, axis=1) % np.uint64(FEATURES)).astype(np.int32)
        repeated = np.flatnonzero((whole[1:] == whole[:-1]) & ~new[1:]) + 1
        features[repeated] = FEATURES + 1  # a word said again at once adds nothing
        base = offsets[text[opening]]
        yield features, sentence, first + text[opening], starts[opening] - base, ends[closing] - base


def _sentence_logits(weights: np.ndarray, features: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
    return weights[FEATURES] + np.bincount(sentence, weights[features].sum(axis=1), n)


def train_sentence_weights(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights of all features, the bias and a zero for repeated words, from whole texts and their 0/1 labels.

    Gradient steps on the noisy-or likelihood of the labels, both labels counting the same in total.
    Only features that are MIN_RATIO times as common in toxic texts get a weight.
    """
    parts = list(sentence_features(texts))
    owner = np.concatenate([np.zeros(0, int), *[p[2] for p in parts]])
    counts = [len(p[2]) for p in parts]
    weights = np.zeros(FEATURES + 2)
    weights[FEATURES] = -6.0
    n_toxic = int((labels == 1).sum())
    if not 0 < n_toxic < len(labels):
        return weights
    # Number of texts of each label that have a feature, one run of texts after the other.
    in_toxic, in_clean = np.zeros(FEATURES + 2, dtype=np.int64), np.zeros(FEATURES + 2, dtype=np.int64)
    for part, at, of, _, _ in parts:
        feature, text = np.divmod(np.unique(part.astype(np.int64) * len(labels) + of[at][:, None]), len(labels))
        in_toxic += np.bincount(feature[labels[text] == 1], minlength=FEATURES + 2)
        in_clean += np.bincount(feature[labels[text] == 0], minlength=FEATURES + 2)
    telling = (in_toxic >= MIN_TEXTS) & ((in_toxic + 0.5) / n_toxic >= MIN_RATIO * (in_clean + 0.5) / (len(labels) - n_toxic))
    telling[FEATURES:] = False
    found = [(f, at + first) for (f, at, *_), first in zip(parts, np.cumsum([0, *counts]))]
    chosen = [(f[telling[f]], np.repeat(at, telling[f].sum(axis=1))) for f, at in found]
    feature, sentence = (np.concatenate(x) for x in zip(*chosen))
    # Sentences without a telling feature all have the bias as logit: they are counted, not listed.
    listed, place = np.unique(sentence, return_inverse=True)
    of = owner[listed]
    plain = np.bincount(owner, minlength=len(labels)) - np.bincount(of, minlength=len(labels))
    importance = np.where(labels == 1, 0.5 / n_toxic, 0.5 / (len(labels) - n_toxic)) * len(labels)
    squares = np.full(FEATURES + 2, 1e-6)
    for _ in range(EPOCHS):
        bias = weights[FEATURES]
        logits = bias + np.bincount(place, weights[feature], len(listed))
        clean = np.bincount(of, np.logaddexp(0, logits), len(labels)) + plain * np.logaddexp(0, bias)  # -log of "no sentence is toxic"
        pull = np.where(labels == 1, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0) * importance
        slope = pull[of] / (1 + np.exp(-logits))
        gradient = np.bincount(feature, slope[place], FEATURES + 2) + PENALTY * weights
        gradient[FEATURES:] = slope.sum() + (pull * plain).sum() / (1 + np.exp(-bias)), 0
        squares += gradient**2
        weights -= RATE * gradient / np.sqrt(squares)
    return weights


def score_sentences(texts: pa.Array, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: text, first byte, end byte and probability of every sentence."""
    for features, sentence, owner, start, end in sentence_features(texts):
        logits = _sentence_logits(weights, features, sentence, len(owner))
        yield owner, start, end, 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every row of `docs` with `score`, its toxic sentences, and the worst as worst_start, worst_end, worst_score.

    toxic_sentences has start, end and score of every sentence from SENTENCE_THRESHOLD on, in text order.
    docs: any columns, among them text. labelled: text and toxic (0 or 1); at most
    TRAINING_DOCUMENTS rows of each label are used, chosen by the hash of the text. The positions
    count bytes. A text without words scores 0 and has no worst sentence. If only one label occurs,
    every text scores near 0. Equal rows get equal results.
    """
    order = [F.xxhash64("text"), F.col("text")]
    sample = None
    for label in (0, 1):
        rows = labelled.where((F.col("toxic") == label) & F.col("text").isNotNull()).select("text", "toxic").orderBy(*order).limit(TRAINING_DOCUMENTS)
        sample = rows if sample is None else sample.unionByName(rows)
    training = sample.toArrow()
    weights = train_sentence_weights(training["text"].combine_chunks(), training["toxic"].to_numpy().astype(np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    added = ["score", "worst_start", "worst_end", "worst_score", "toxic_sentences"]
    types = ("double", "int", "int", "double", "array<struct<start: int, end: int, score: double>>")
    kept = docs.drop(*added)
    schema = kept.select("*", *[F.lit(None).cast(t).alias(c) for c, t in zip(added, types)]).schema

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            n = len(part)
            clean, worst = np.zeros(n), np.full(n, -1.0)
            start, end = np.zeros(n, dtype=np.int32), np.zeros(n, dtype=np.int32)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0))]
            for owner, first, last, toxic in score_sentences(part.column(part.schema.get_field_index("text")), shared.value):
                np.add.at(clean, owner, np.log1p(-np.minimum(toxic, 1 - 1e-12)))
                order = np.lexsort((-first, toxic))  # the last written wins: highest score, first of equals
                worst[owner[order]], start[owner[order]], end[owner[order]] = toxic[order], first[order], last[order]
                hit = toxic >= SENTENCE_THRESHOLD
                found.append((owner[hit], first[hit], last[hit], toxic[hit]))
            owner, first, last, toxic = map(np.concatenate, zip(*found))
            order = np.lexsort((first, owner))
            sentences = pa.StructArray.from_arrays(
                [pa.array(first[order].astype(np.int32)), pa.array(last[order].astype(np.int32)), pa.array(toxic[order].astype(np.float64))],
                names=["start", "end", "score"])
            ends = np.append(0, np.cumsum(np.bincount(owner, minlength=n))).astype(np.int32)
            none = worst < 0
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(-np.expm1(clean)), pa.array(start, mask=none), pa.array(end, mask=none), pa.array(worst, mask=none),
                 pa.ListArray.from_arrays(pa.array(ends), sentences)],
                names=[*part.schema.names, *added])

    return kept.mapInArrow(score, schema)


def _fold(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one third, chosen by id, are held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(_fold(F.col("doc_id")) != 1)
    # Only as many labels as training can use meet the texts.
    chosen = None
    for label in (0, 1):
        rows = labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
        chosen = rows if chosen is None else chosen.unionByName(rows)
    labelled = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    scored = score_toxicity(docs, labelled)
    return scored.select("doc_id", (_fold(F.col("doc_id")) == 1).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "worst_start", "worst_end", "toxic_sentences")
