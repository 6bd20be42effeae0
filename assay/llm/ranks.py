"""Gapless positions within groups of any size, with SQL expressions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 4096
MAX_BUCKETS = 1024


def bucket_count(rows: int) -> int:
    """Number of hash buckets that keeps a bucket's rows few and the bucket table small."""
    return min(MAX_BUCKETS, max(1, rows // ROWS_PER_BUCKET))


def position_in_group(df: DataFrame, group: list[str], tie: list[str], buckets: int,
                      lead: list[str] | None = None, out: str = "position") -> DataFrame:
    """Number the rows of every group from 0, ordered by `lead`, then by the hash of `tie`.

    A hot group is never sorted in one task: its rows are spread over hash buckets, numbered
    there, and shifted by the row counts of the buckets before. `group` and `lead` hold no nulls;
    the bucket table has at most `buckets` rows for each value of `group` and `lead`.
    Rows equal in `tie` get neighbouring positions in any order.
    """
    lead = lead or []
    cell = [*group, *lead, "__bucket"]
    spread = df.withColumn("__bucket", F.pmod(F.xxhash64(*tie), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(*group).orderBy(*lead, "__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (spread.groupBy(*cell).agg(F.count("*").alias("__rows"))
               .select(*cell, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")))
    inside = Window.partitionBy(*cell).orderBy(F.xxhash64(*tie), *tie)
    return (spread.withColumn("__inside", F.row_number().over(inside) - 1).join(offsets, cell)
            .withColumn(out, F.col("__offset") + F.col("__inside"))
            .drop("__bucket", "__inside", "__offset"))
