"""Ranking without a single-partition window.

`global_rank` range-partitions rows by the sort key (Spark samples the bounds),
ranks and accumulates inside each partition, then adds the counts and sums of all
earlier partitions. The per-partition offset table has one row per partition, so
it is broadcast with a fixed bound. `top_k_per_group` uses `row_number` over a
partitioned window, which Catalyst turns into a `WindowGroupLimit` that prunes
rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay.session import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                running: dict[str, str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank over the whole table in `order` (which must be a total order),
    and optional running sums `{out_name: column}` over rank <= current rank."""
    running = running or {}
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id())
    w = Window.partitionBy("__pid").orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("__r", F.row_number().over(w))
    for out, c in running.items():
        local = local.withColumn(f"__c_{out}", F.sum(c).over(frame))
    # Reliable checkpoint: both uses below see the same partition assignment, and a
    # lost executor recomputes from the written copy instead of re-sampling bounds.
    local = local.checkpoint()
    sizes = local.groupBy("__pid").agg(
        F.count("*").alias("__n"), *[F.sum(c).alias(f"__s_{out}") for out, c in running.items()])
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__pid",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
        *[F.sum(f"__s_{out}").over(before).alias(f"__o_{out}") for out in running],
    )
    out = local.join(F.broadcast(offsets), "__pid").withColumn(rank_col, F.col("__off") + F.col("__r"))
    for name in running:
        out = out.withColumn(name, F.coalesce(F.col(f"__o_{name}"), F.lit(0)) + F.col(f"__c_{name}"))
    keep = {rank_col, *running}
    return out.drop(*[c for c in out.columns if c.startswith("__") and c not in keep])


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group in `order`, with their 1-based rank."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ranked_list(df: DataFrame, by: list[str], rank: str, item: str, out: str) -> DataFrame:
    """Collect each group's items into one array ordered by rank (groups are already top-k bounded)."""
    return df.groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(item).alias("i")))),
                    lambda s: s["i"]).alias(out))
