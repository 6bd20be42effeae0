"""Restartable ingestion of landed price snapshots into keyed price tables.

Landed snapshot files are read with Structured Streaming. Each micro-batch:

1. validates its rows and writes the rejects to `quarantine/batch=<id>`;
2. upserts the price table on (coin_id, day): only the months the batch touches
   are read back, merged (latest landing wins) and rewritten with dynamic
   partition overwrite, so a backfill of any past date costs one month;
3. widens the monthly extremes with the same batch (min/max never retract);
4. records `<checkpoint>/applied/batch=<id>` last. A batch found there is skipped on replay,
   and every step is an idempotent merge, so a crash between steps is repaired by
   the replay that the stream's checkpoint guarantees.

Late data is never dropped: there is no watermark, because any past day may be
corrected or backfilled and must update its key.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.dates import month_start
from assay.operators.prices import SNAPSHOT_SCHEMA, latest_per_day, monthly_extremes, parse_snapshots
from assay.session import ensure_checkpoint_dir

PRICE_SCHEMA = ("coin_id string, day date, price decimal(20,10), market_cap decimal(38,10), payload string, "
                "landed_at timestamp_ntz, month date")
EXTREMES_SCHEMA = "coin_id string, min_price decimal(20,10), max_price decimal(20,10), month date"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def create_tables(spark: SparkSession, root: str) -> None:
    """Create the empty price and monthly summary tables when they are absent."""
    for name, schema in (("prices", PRICE_SCHEMA), ("monthly_extremes", EXTREMES_SCHEMA)):
        path = f"{root}/{name}"
        if not _exists(spark, path):
            spark.createDataFrame([], schema).write.partitionBy("month").parquet(path)


def _overwrite_months(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def merge_snapshots(spark: SparkSession, batch: DataFrame, root: str, batch_id: int | None = None) -> None:
    """Apply one set of raw snapshot rows to the tables under `root` (idempotent)."""
    ensure_checkpoint_dir(spark)
    parsed = parse_snapshots(batch).persist()
    try:
        if batch_id is not None:
            rejects = parsed.where(F.col("reject_reason").isNotNull()).select(
                "file_name", "coin_id", "request_date", "landed_at", F.col("reject_reason").alias("reason"))
            rejects.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        valid = parsed.where(F.col("reject_reason").isNull())
        winners = latest_per_day(valid).withColumn("month", month_start("day"))
        # The months a batch touches are bounded by its calendar span; as a literal list they
        # prune the month partitions of both tables at planning time.
        months = [r["month"] for r in winners.select("month").distinct().collect()]
        if not months:
            return
        touched = F.col("month").isin(months)
        prices_path, extremes_path = f"{root}/prices", f"{root}/monthly_extremes"
        current = spark.read.schema(PRICE_SCHEMA).parquet(prices_path).where(touched)
        merged = (latest_per_day(current.unionByName(winners).drop("month"))
                  .withColumn("month", month_start("day")))
        # Materialise before overwriting the partitions it was read from.
        _overwrite_months(merged.checkpoint(), prices_path)
        old = spark.read.schema(EXTREMES_SCHEMA).parquet(extremes_path).where(touched)
        widened = (old.unionByName(monthly_extremes(valid).select("coin_id", "min_price", "max_price", "month"))
                   .groupBy("coin_id", "month").agg(F.min("min_price").alias("min_price"),
                                                    F.max("max_price").alias("max_price")))
        _overwrite_months(widened.checkpoint(), extremes_path)
    finally:
        parsed.unpersist()


def start_ingest(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                 file_glob: str = "*.parquet", available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream from landed files in `source_dir` into the tables under `root`."""
    create_tables(spark, root)
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = f"{checkpoint.rstrip('/')}/applied/batch={batch_id}"
        if _exists(spark, marker):
            return
        merge_snapshots(spark, batch, root, batch_id)
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(marker)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_prices(spark: SparkSession, root: str) -> DataFrame:
    """The current price table: one row per (coin_id, day)."""
    return spark.read.schema(PRICE_SCHEMA).parquet(f"{root}/prices").select(
        "coin_id", "day", "price", "market_cap", "payload")


def read_extremes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(EXTREMES_SCHEMA).parquet(f"{root}/monthly_extremes").select(
        "coin_id", "month", "min_price", "max_price")


def _strict_day(text: str) -> dt.date:
    if not isinstance(text, str) or len(text) != 10 or text[4] != "-" or text[7] != "-":
        raise ValueError(f"not a yyyy-MM-dd date: {text!r}")
    return dt.date.fromisoformat(text)


def load_range(spark: SparkSession, snapshots: DataFrame, root: str, coin_id: str, start: str, end: str) -> DataFrame:
    """Manual backfill of one coin over a closed date range; returns one row per day.

    A malformed or reversed range raises before anything is loaded.
    """
    first, last = _strict_day(start), _strict_day(end)
    if first > last:
        raise ValueError(f"start {start} is after end {end}")
    create_tables(spark, root)
    parsed_day = F.try_to_date(F.col("request_date"), "yyyy-MM-dd")
    rows = snapshots.where((F.col("coin_id") == coin_id) & F.col("request_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
                           & parsed_day.between(F.lit(first), F.lit(last)))
    merge_snapshots(spark, rows, root)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    stored = read_prices(spark, root).where(F.col("coin_id") == coin_id).select("day", "price")
    return (days.join(stored, "day", "left")
            .select("day", F.col("price").isNotNull().alias("loaded"), "price").orderBy("day"))


def main(argv: list[str] | None = None) -> None:
    """Command line: backfill one coin's landed snapshots for a closed date range."""
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--snapshots", required=True, help="Parquet path of the landed snapshot rows")
    ap.add_argument("--tables", required=True, help="folder of the price tables")
    ap.add_argument("--coin", required=True)
    ap.add_argument("--start", required=True)
    ap.add_argument("--end", required=True)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("price-range-load").getOrCreate()
    report = load_range(spark, spark.read.parquet(args.snapshots), args.tables, args.coin, args.start, args.end)
    report.agg(F.count("*").alias("days_asked"), F.count_if("loaded").alias("days_loaded")).show()


if __name__ == "__main__":
    main()
