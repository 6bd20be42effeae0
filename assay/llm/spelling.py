"""Groups spelling variants: rare words beside a much more frequent word one letter away.

Two words one letter apart share their first or their last half, so Spark brings together the words
with equal halves. Groups are packed into tasks of about GROUP words, larger ones are split so that any
two of their words still meet in one task, and a bit-sliced letter index compares a task's words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.letter_index import LetterIndex
from assay.session import ensure_checkpoint_dir

MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5
GROUP = 2048
LONG = 64  # words beyond this length share no task with shorter ones, so that no index has many empty positions
HELD_WORDS = 1 << 17
LETTER = "a-zÀ-ÿ"


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """word and n: how often each run of at least `min_letters` Latin letters occurs, A-Z read as a-z."""
    run = re.compile(f"[{LETTER}]{{{min_letters},}}")

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        for part in parts:
            for text in part.column(0).cast(pa.binary()).to_pylist():
                held.update(run.findall((text or b"").lower().decode()))
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS, group: int = GROUP) -> DataFrame:
    """word, near and near_n for all ordered pairs one inserted, deleted or replaced letter apart.

    words: distinct `word` of at least `min_letters` (2 or more) letters, and n.
    """
    length = F.length("word")
    halves = []
    for shorter in (length, length - 1):  # length of the shorter word of a pair
        half = F.floor(shorter / 2).cast("int")
        halves += [F.struct(shorter.alias("shorter"), F.lit(is_end).alias("is_end"), part.alias("half"))
                   for is_end, part in ((False, F.left("word", half)), (True, F.right("word", shorter - half)))]
    keyed = words.withColumn("key", F.explode(F.array(*halves))).where(F.col("key.shorter") >= min_letters)
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size"))
    # A group of several parts gives one cell for every two parts; each word goes to the cells of its part.
    part = F.pmod(F.xxhash64("word"), F.col("parts"))
    cells = (keyed.join(sizes, "key").withColumn("parts", F.ceil(F.col("size") / group)).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("word", "n", "key", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell")).checkpoint())
    n_tasks = max(1, cells.count() // group)
    task = F.when(F.col("key.shorter") > LONG, F.col("cell")).otherwise(F.pmod("cell", F.lit(n_tasks)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.select(["word", "n"]).group_by("word").aggregate([("n", "max")])
        names = table["word"].combine_chunks()
        word, near = LetterIndex(names.to_pylist()).pairs()
        return pa.table({"word": names.take(pa.array(word)), "near": names.take(pa.array(near)), "near_n": table["n_max"].take(pa.array(near))})

    found = cells.select("word", "n", task.alias("task")).groupBy("task").applyInArrow(compare, "word string, near string, near_n long")
    return found.distinct()


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Every frequent word of the texts with its usual form: word, form, root, n, n_near, form_n.

    docs: text, other columns are ignored; null and empty texts have no words. Words are runs of
    Latin letters, A-Z read as a-z, with at least `min_letters` letters and `min_count` occurrences (n).
    `form` is the most frequent word one letter away (ties: the first in code-point order) if it occurs
    at least `ratio` times as often, else null; form_n is its n, n_near the number of words one letter
    away. `root` is the last word on the way from form to form: the word itself if it has no form.
    """
    if min_letters < 2 or ratio < 2:
        raise ValueError("min_letters and ratio must be at least 2")
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, min_letters).where(F.col("n") >= min_count).checkpoint()
    best = near_words(words, min_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= F.col("n") * ratio
    rated = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n")).checkpoint()
    # Each round doubles the steps that a word has gone; a form is more frequent than its word, so the way ends.
    roots = rated.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
