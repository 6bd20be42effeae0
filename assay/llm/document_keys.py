"""One number for each different document, also where ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST = 100_000
FIRST_OTHER = 1 << 62


def with_keys(docs: DataFrame) -> DataFrame:
    """`key` (long) and `row` (all columns of docs) for every row.

    The key is the doc_id. If rows with one id have different texts, one text keeps the id as its key and
    the others get large numbers of their own, made from their text; so do rows whose id is null or no
    whole number. Rows that are equal in id and text share a key.
    """
    texts = docs.select(F.expr("TRY_CAST(doc_id AS long)").alias("id"), F.xxhash64("text").alias("text_hash"))
    repeated = texts.where("id IS NOT NULL").groupBy("id").agg(
        F.min("text_hash").alias("first_hash"), F.max("text_hash").alias("last_hash")).where("first_hash <> last_hash").drop("last_hash")
    if repeated.count() <= MAX_BROADCAST:
        repeated = F.broadcast(repeated)
    other = F.xxhash64(F.col("row.doc_id").cast("string"), "row.text").bitwiseAND(F.lit(FIRST_OTHER - 1)).bitwiseOR(F.lit(FIRST_OTHER))
    keeps_id = F.col("id").isNotNull() & (F.col("first_hash").isNull() | (F.col("first_hash") == F.xxhash64("row.text")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).withColumn("id", F.expr("TRY_CAST(row.doc_id AS long)"))
    return rows.join(repeated, "id", "left").select(F.when(keeps_id, F.col("id")).otherwise(other).alias("key"), "row")
