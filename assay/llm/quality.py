"""Quality rules: word statistics of every text and a hashed n-gram comparison with trusted texts.

Each text's n-grams (single words) are hashed into a fixed number of buckets. Two multinomials over
the buckets, one of trusted documents and one of the whole corpus, give every bucket a log ratio.
A text's score is the mean log ratio of its n-grams: near zero for ordinary prose, far below for
text made of n-grams that the corpus has but trusted documents lack. A fixed threshold decides, so
every run decides alike. Everything runs as SQL expressions; the scoring pass shuffles nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.session import read_table

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

BUCKETS = 1 << 16
MIN_SCORE = -0.3
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
TRUSTED_DOCUMENTS = 50_000


def text_words(text: Column) -> Column:
    """Runs of characters other than space and the controls 9 to 13; none for a null text."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _bucket(word_hash: Column) -> Column:
    return F.pmod(word_hash, F.lit(BUCKETS)).cast("int")


def _repeated_words(windows: Column) -> Column:
    """Number of words that lie in windows found more than once in the text.

    `windows` holds the hash of the window starting at each word. Sorting (hash, position) puts
    equal windows side by side; the union of the repeated windows is then added up by position.
    Texts without a repeated window, nearly all, skip the sort.
    """
    def covered(ranked: Column) -> Column:
        repeated = F.filter(ranked, lambda x, i: F.get(ranked, i - 1)["hash"].eqNullSafe(x["hash"])
                            | F.get(ranked, i + 1)["hash"].eqNullSafe(x["hash"]))
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
            lambda acc, at: F.struct(at.alias("last"),
                                     (acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total")),
            lambda acc: acc["total"])

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        F.get(F.transform(F.array(ranked), covered), F.lit(0)))


def _with_statistics(docs: DataFrame) -> DataFrame:
    """The input row as `row`, the `hashes` of its words, and the struct `stats`.

    Each step is a projection of its own, so that no array is computed again for every element.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    steps = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    steps = steps.select("row", text_words(F.col("row.text")).alias("words"), with_words.alias("lines"))
    steps = steps.select("row", "words", "lines", _word_hashes(F.col("words")).alias("hashes"))
    hashes = F.col("hashes")
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
    steps = steps.select("row", "words", "lines", "hashes", F.transform(
        starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)])).alias("windows"))
    symbols = F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))
    return steps.select("row", "hashes", F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words")).alias("stats"))


def ngram_log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each bucket's share in trusted documents to its share in all documents.

    Counts cover every text of `docs`; only the bucket table, of fixed size, reaches the driver.
    `trusted` holds at most `TRUSTED_DOCUMENTS` ids. With no trusted text every ratio is 0.
    """
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(True).alias("is_trusted"))), "doc_id", "left")
    words = flagged.select("is_trusted", text_words(F.col("text")).alias("words"))
    counts = (words.select("is_trusted", F.explode("words").alias("word"))
              .groupBy(_bucket(F.xxhash64("word")).alias("bucket")).agg(F.count("*").alias("n"), F.count("is_trusted").alias("n_trusted"))
              .toPandas())
    total, total_trusted = int(counts["n"].sum()), int(counts["n_trusted"].sum())
    ratios = [0.0] * BUCKETS
    if total_trusted:
        scale = math.log((total + BUCKETS) / (total_trusted + BUCKETS))
        for bucket, n, n_trusted in counts.itertuples(index=False):
            ratios[bucket] = math.log((n_trusted + 1) / (n + 1)) + scale
    return ratios


def rate_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Every input row as the struct `row`, its statistics `stats`, `base_failed`, `score`, `kept`.

    Filter by `kept` together with `row_number >= 0`: the optimiser can't move that condition below
    the projections, where every array would be computed again for each of its elements.

    docs: any columns, among them doc_id and text. trusted: doc_id of trusted documents.
    A null or empty text has no words, so it fails the base rules and scores 0. Equal rows get
    equal results and all stay; a null doc_id is scored like any other.
    """
    ratios = ngram_log_ratios(docs, trusted)
    table = F.split(F.lit(" ".join(f"{r:.3f}" for r in ratios)), " ").cast("array<float>")
    rated = _with_statistics(docs)
    n_words, repeated = F.col("stats.n_words"), F.col("stats.n_repeat_words")
    total = F.aggregate("hashes", F.lit(0.0), lambda acc, h: acc + F.get(table, _bucket(h)))
    rated = rated.select("row", "stats", (
        (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)).alias("base_failed"),
        F.when(n_words > 0, total / n_words).otherwise(0.0).alias("score"))
    return rated.select("*", (~F.col("base_failed") & (F.col("score") >= MIN_SCORE)).alias("kept"),
                        F.monotonically_increasing_id().alias("row_number"))


def trusted_documents(labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of documents labelled good: all of them, or `limit` chosen by the hash of their id."""
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the keep decision for every document."""
    rated = rate_quality(read_table(spark, data_dir, "documents"),
                         trusted_documents(read_table(spark, data_dir, "labels")))
    return rated.select("row.doc_id", "stats.*", "base_failed", "kept", "score")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents that pass the quality rules, unchanged."""
    rated = rate_quality(docs, trusted_documents(read_table(spark, data_dir, "labels")))
    return rated.where("kept AND row_number >= 0").select("row.*")
