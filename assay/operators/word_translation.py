"""Word translations learned from sentence pairs by expectation maximisation.

Nothing says which word of a sentence stands for which word of the other. So every target word is at
first shared evenly among the source words of its pair, and then, round by round, in proportion to how
much of it each of them got over all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay.session import ensure_checkpoint_dir

ROUNDS = 10


def _occurrences(pairs: DataFrame, ids: str, out: str) -> DataFrame:
    return pairs.select("pair", F.explode(ids).alias(out)).groupBy("pair", out).agg(F.count("*").alias(f"n_{out}"))


def learn_translations(pairs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(source, target, chance): how likely each source word gives each target word it ever met.

    pairs: `pair`, a number for each sentence pair, and arrays `source_ids` and `target_ids`. Chances of a
    source word add up to 1. Words of pairs with an empty side are in no result.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    met = _occurrences(pairs, "source_ids", "source").join(_occurrences(pairs, "target_ids", "target"), "pair").checkpoint()
    learned = None
    for _ in range(rounds):
        weighed = met.withColumn("chance", F.lit(1.0)) if learned is None else met.join(learned, ["source", "target"])
        claim = F.col("n_source") * F.col("chance")
        share = F.col("n_target") * claim / F.sum(claim).over(Window.partitionBy("pair", "target"))
        got = weighed.withColumn("share", share).groupBy("source", "target").agg(F.sum("share").alias("share"))
        all_of_source = got.groupBy("source").agg(F.sum("share").alias("total"))
        learned = got.join(all_of_source, "source").select("source", "target", (F.col("share") / F.col("total")).alias("chance")).checkpoint()
    return learned


def best_translations(learned: DataFrame, digits: int = 9) -> DataFrame:
    """(source, target): the likeliest target word, chances rounded to `digits`, ties to the smaller id."""
    best = F.min(F.struct((-F.round("chance", digits)).alias("order"), "target"))
    return learned.groupBy("source").agg(best.alias("best")).select("source", "best.target")
