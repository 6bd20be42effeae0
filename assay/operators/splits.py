"""Reproducible splits and samples that do not depend on the cluster layout.

Rows are ordered by the md5 of `"<seed>:<key>"`, a value any engine can recompute,
instead of `rand()`, whose stream depends on partitioning. Ranks inside a class
come from `global_rank`, so even a class holding most rows is never ranked in a
single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.operators.ranking import global_rank


def seeded_key(key: str, seed: int) -> Column:
    """Lower-case hex md5 of '<seed>:<key>' (the key written in decimal)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add `split` ('train'/'test'): ceil(test_share*n) test rows in total, each class within
    one row of its share (largest remainders), the rows chosen by seeded hash order."""
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    want = math.ceil(test_share * total)
    exact = {c: test_share * n for c, n in sizes.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), str(c)))[: want - sum(quota.values())]:
        quota[c] += 1
    ordered = sorted(sizes, key=lambda c: (c is None, c))
    start, before = {}, 0
    for c in ordered:
        start[c] = before
        before += sizes[c]
    labels = F.col(label)
    offset = F.lit(0)
    limit = F.lit(0)
    for c in ordered:
        offset = F.when(labels.eqNullSafe(F.lit(c)), F.lit(start[c])).otherwise(offset)
        limit = F.when(labels.eqNullSafe(F.lit(c)), F.lit(quota[c])).otherwise(limit)
    order = [labels.asc_nulls_last(), seeded_key(key, seed).asc(), F.col(key).asc()]
    ranked = global_rank(df, order, "__rank")
    return ranked.withColumn("split", F.when(F.col("__rank") - offset <= limit, "test").otherwise("train")).drop("__rank")


def seeded_sample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """The n rows with the smallest seeded hash (ties by key), with their 1-based rank."""
    k = seeded_key(key, seed)
    top = df.withColumn("__k", k).orderBy(F.col("__k"), F.col(key)).limit(n)
    from pyspark.sql import Window
    return top.withColumn("rank", F.row_number().over(Window.orderBy("__k", key)).cast("int")).drop("__k")
