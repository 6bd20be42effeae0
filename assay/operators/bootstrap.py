"""Bootstrap sums: what totals would have been, had chance drawn other members into each group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLICATES = 10_000
BUCKET = 4096  # members in one task
DRAWS = 1 << 20  # made at once


def resampled_sums(members: DataFrame, group: str, key: str, values: list[str], replicates: int = REPLICATES) -> DataFrame:
    """(group, replicate, values...): sums over as many members as the group has, drawn with replacement.

    members: one row for each `group` (a small number of whole-number groups) and `key`; values are not
    null. A group's members are dealt to buckets. Each bucket's number of draws is itself drawn, from one
    seed in every task, so the draws add up exactly. Reruns on the same rows give the same sums.
    """
    n_buckets = members.count() // BUCKET + 1
    dealt = members.select(F.col(group).cast("long").alias("group"), F.pmod(F.xxhash64(key), F.lit(n_buckets)).alias("bucket"), key, *values)
    sizes: dict[int, dict[int, int]] = {}
    for r in dealt.groupBy("group", "bucket").count().orderBy("group", "bucket").collect():
        sizes.setdefault(r["group"], {})[r["bucket"]] = r["count"]

    def draw(table: pa.Table) -> pa.Table:
        table = table.sort_by(key)
        of_group, bucket, n = table["group"][0].as_py(), table["bucket"][0].as_py(), len(table)
        counts = np.array(list(sizes[of_group].values()))
        place = list(sizes[of_group]).index(bucket)
        drawn = np.random.default_rng([of_group]).multinomial(counts.sum(), counts / counts.sum(), size=replicates)[:, place]
        random = np.random.default_rng([of_group, bucket, 1])
        columns = [table[v].to_numpy().astype(float) for v in values]
        sums, step = [], max(1, DRAWS // n)
        for at in range(0, replicates, step):
            own = drawn[at : at + step]
            replicate, member = np.repeat(np.arange(len(own)), own), random.integers(n, size=own.sum())
            sums.append(np.stack([np.bincount(replicate, c[member], len(own)) for c in columns]))
        return pa.table([np.full(replicates, of_group), np.arange(replicates), *np.concatenate(sums, axis=1)], names=["group", "replicate", *values])

    schema = ", ".join(["group long, replicate long", *[f"{v} double" for v in values]])
    drawn = dealt.groupBy("group", "bucket").applyInArrow(draw, schema)
    return drawn.groupBy(F.col("group").alias(group), "replicate").agg(*[F.round(F.sum(v), 9).alias(v) for v in values])
