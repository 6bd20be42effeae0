"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents are lined up, each adds its expected
number of copies (target / source size) to a running sum that starts at one random offset, and a
document is taken once for every whole number that the sum passes while it is added. Documents
of similar size stand together in the line, so the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.quality import text_words
from assay.llm.ranks import bucket_count, position_in_group
from assay.operators.ranking import global_rank
from assay.session import ensure_checkpoint_dir, read_table

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add `target` to a table of source_key, source_size and weight (one row per source).

    The targets share the total size by weight. A source stops at `max_repeats` times its size;
    what it leaves is shared again among the others by weight, until no target is above its stop.
    Only sums reach the driver.
    """
    stop = F.col("source_size") * max_repeats
    total = sizes.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total[0] or 0) / (total[1] or 1)
    while True:
        is_stopped = stop <= F.col("weight") * level
        stopped, weight = sizes.agg(F.sum(F.when(is_stopped, stop)), F.sum(F.when(~is_stopped, F.col("weight")))).first()
        if not weight:
            break
        shared_again = ((total[0] or 0) - (stopped or 0)) / weight
        if shared_again <= level * (1 + 1e-12):
            break
        level = shared_again
    return sizes.withColumn("target", F.least(stop.cast("double"), F.col("weight") * F.lit(float(level))))


def _source_key(source: Column) -> Column:
    """A key without nulls that sorts like the source, the null source last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def word_count(text: Column) -> Column:
    return F.size(text_words(text)).cast("long")


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 7) -> DataFrame:
    """Every input row as `row` with its size, source_size, target and number of `copies`.

    docs: any columns, among them doc_id and source; size: expression for a row's number of words,
    not null. Sources in code point order, the null
    source last, weigh `weights`, repeating. A document without words is size 0; a source without
    words has target 0 and no copies. Equal rows are sampled one by one. The same rows and seed
    give the same copies, on any cluster.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"),
        _source_key(F.col("source")).alias("source_key"), size.alias("size"))
    # Four classes for every doubling of the size.
    rows = rows.withColumn("size_class", F.floor(4 * F.log2(F.col("size") + 1)).cast("int"))
    sources = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(sources, [F.col("source_key")], rank_col="place")
    by_place = F.array(*[F.lit(w) for w in weights])
    sizes = ranked.withColumn("weight", F.get(by_place, ((F.col("place") - 1) % len(weights)).cast("int"))).checkpoint()
    rates = source_targets(sizes, max_repeats).select(
        "source_key", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        (0.05 + 0.9 * F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)).alias("offset"))
    lined_up = position_in_group(rows, ["source_key"], ["id"], bucket_count(docs.count()), lead=["size_class"])
    passed = lambda n: F.floor(F.col("offset") + n * F.col("rate"))
    return lined_up.join(rates, "source_key").select(
        "row", "size", "source_size", "target",
        F.least(passed(F.col("position") + 1) - passed(F.col("position")), F.lit(max_repeats)).alias("copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("words")).checkpoint()
    return mix_sources(docs, F.col("words")).select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: every document as often as the mix takes it."""
    mixed = mix_sources(docs, word_count(F.col("text"))).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
