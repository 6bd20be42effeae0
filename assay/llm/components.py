"""Connected components of a table of links, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.session import ensure_checkpoint_dir

MAX_ROUNDS = 40


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member reachable from every linked node, as (node, component).

    links: columns a and b, not null, in any order; repeats are harmless. Each round hangs every
    node and its neighbours under the smallest of them and then halves the way to the root, so the
    number of rounds grows with the logarithm of the longest chain. A hub with many neighbours is
    pre-aggregated and joined, never gathered. Joins sort and merge: both sides grow with the links, and a
    broadcast of either would pass through the driver in every round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    for _ in range(MAX_ROUNDS):
        # Larger neighbours of every node move under its smallest neighbour (or itself).
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = (both.where("v > u").join(lowest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .where("u <> v").distinct())
        # Smaller neighbours of every node, and the node itself, move under the smallest of them.
        roots = hung.groupBy("u").agg(F.min("v").alias("m"))
        kept = hung.join(roots.hint("merge"), "u")
        after = (kept.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(roots.select("u", F.col("m").alias("v"))).distinct()).checkpoint()
        # A forest of stars: every node has one parent, and no parent has one.
        is_done = (after.groupBy("u").agg(F.count("*").alias("n")).where("n > 1").isEmpty()
                   and after.join(after.select(F.col("u").alias("v")).distinct().hint("merge"), "v", "left_semi").isEmpty())
        edges = after
        if is_done:
            break
    else:
        raise RuntimeError(f"links did not settle in {MAX_ROUNDS} rounds")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
