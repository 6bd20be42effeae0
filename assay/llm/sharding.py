"""Balanced sharding that keeps linked documents together (documents with equal texts are linked).

Links are equalities, so groups don't overlap and can be laid out in one line, the largest first and
unlinked documents last, which is then cut into shards whose row counts are at most one apart. A
group that would lie across a cut moves behind it, and rows from the end of the line fill the gap.
Joins and windows number the rows; only the groups at the cuts, one each, come to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.llm.ranks import bucket_count, position_in_group
from assay.session import ensure_checkpoint_dir, read_table

SHARDS = 8


def _line_up(groups: DataFrame, buckets: int) -> DataFrame:
    """Groups with the place in line of their first row, as `first`; n is their number of rows."""
    larger = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)  # one row per distinct size
    sizes = groups.groupBy("n").agg(F.sum("n").alias("rows")).select("n", F.coalesce(F.sum("rows").over(larger), F.lit(0)).alias("before"))
    ranked = position_in_group(groups, ["n"], ["least_id"], buckets, out="turn")
    return ranked.join(F.broadcast(sizes), "n").withColumn("first", F.col("before") + F.col("n") * F.col("turn")).drop("before", "turn")


def _moves(groups: DataFrame, cuts: list[int], rows: int) -> list[tuple[int, int, int]]:
    """Stretches of the line as (first place, end, how far they move) that keep groups off the cuts."""
    stretches, at, end, shift = [], 0, rows, 0
    for before, cut in zip([0, *cuts], cuts):
        across = groups.where((F.col("first") + shift < cut) & (F.col("first") + F.col("n") + shift > cut)).select("first", "n").first()
        if across is None or across["n"] > cut - before:
            continue  # a group larger than a shard is cut anyway
        gap = cut - across["first"] - shift
        if across["first"] + across["n"] > end - gap:
            continue  # nothing behind it is left to fill the gap
        stretches += [(at, across["first"], shift), (end - gap, end, cut - end)]
        at, end, shift = across["first"], end - gap, shift + gap
    return [*stretches, (at, end, shift)]


def _step(value: Column, steps: list[tuple[int, int]]) -> Column:
    """The second number of the last step whose first number is not above `value`."""
    out = F.lit(0).cast("long")
    for first, number in sorted(steps):
        out = F.when(value >= first, F.lit(number).cast("long")).otherwise(out)
    return out


def assign_shards(rows: DataFrame, link: list[str], shards: int = SHARDS) -> DataFrame:
    """Shard and slot (from 0, without gaps) of every row, as row_id, shard, slot.

    rows: row_id, unique and not null, and the `link` columns; rows equal in all of them, none
    null, are linked. Row counts of the shards differ by one at most. A group larger than a shard
    fills neighbouring ones. With enough unlinked rows to fill gaps no other group is split; without
    them at most one or two per cut are. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    n_rows = rows.count()
    buckets = bucket_count(n_rows)
    no_null = F.lit(True)
    for c in link:
        no_null = no_null & F.col(c).isNotNull()
    groups = rows.where(no_null).groupBy(*link).agg(F.count("*").alias("n"), F.min("row_id").alias("least_id")).where("n > 1")
    groups = _line_up(groups.checkpoint(), buckets).checkpoint()
    n_linked = groups.agg(F.sum("n")).first()[0] or 0
    # Unlinked rows stand together behind the last group.
    placed = rows.join(groups.select(*link, "first"), link, "left").select("row_id", F.coalesce("first", F.lit(n_linked)).alias("first"))
    line = position_in_group(placed.checkpoint(), ["first"], ["row_id"], buckets).select(
        "row_id", (F.col("first") + F.col("position")).alias("place"))
    starts = [s * (n_rows // shards) + min(s, n_rows % shards) for s in range(shards)]
    moves = [(first, shift) for first, end, shift in _moves(groups, starts[1:], n_rows) if first < end]
    seated = line.select("row_id", (F.col("place") + _step(F.col("place"), moves)).alias("seat"))
    return seated.select("row_id", _step(F.col("seat"), list(zip(starts, range(shards)))).cast("int").alias("shard"),
                         (F.col("seat") - _step(F.col("seat"), list(zip(starts, starts)))).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most, equal texts together."""
    ensure_checkpoint_dir(spark)
    text = F.col("text")
    docs = read_table(spark, data_dir, "documents").select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("text_hash")).checkpoint()
    placed = assign_shards(docs.select("row_id", "size", "text_crc32", "text_hash"), ["text_hash", "text_crc32", "size"])
    return docs.join(placed, "row_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
