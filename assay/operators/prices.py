"""Landed price snapshots -> validated rows -> the keyed daily price table.

The same functions serve the batch jobs and each micro-batch of the streaming
ingest, so a stream over all files and one batch run agree by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.functions.dates import month_start, strict_date
from assay.functions.json_paths import is_object, number_at, parse_json

PRICE_TYPE = "decimal(20,10)"
CAP_TYPE = "decimal(38,10)"
PRICE_PATH = "$.market_data.current_price.usd"
CAP_PATH = "$.market_data.market_cap.usd"
VOLUME_PATH = "$.market_data.total_volume.usd"

SNAPSHOT_SCHEMA = ("file_name string, coin_id string, request_date string, landed_at timestamp_ntz, "
                   "payload string")


def parse_snapshots(raw: DataFrame) -> DataFrame:
    """One row per landed snapshot with day, USD price, market cap and the first failed check."""
    parsed = raw.select("file_name", "coin_id", "request_date", "landed_at", "payload",
                        parse_json("payload").alias("v"),
                        strict_date("request_date", "yyyy-MM-dd").alias("day"))
    obj = is_object(F.col("v"), F.col("payload"))
    typed = parsed.select(
        "file_name", "coin_id", "request_date", "landed_at", "payload", "day", obj.alias("is_object"),
        F.when(obj, number_at(F.col("v"), PRICE_PATH, PRICE_TYPE)).alias("price"),
        F.when(obj, number_at(F.col("v"), CAP_PATH, CAP_TYPE)).alias("market_cap"))
    reason = (F.when(F.col("day").isNull(), F.lit("bad_date"))
              .when(~F.col("is_object"), F.lit("bad_json"))
              .when(F.col("price").isNull(), F.lit("no_price")))
    return typed.withColumn("reject_reason", reason).drop("is_object")


def latest_per_day(valid: DataFrame) -> DataFrame:
    """One row per (coin_id, day): the latest landing wins, the greater payload on equal landings."""
    winner = F.max_by(
        F.struct("price", "market_cap", "payload", "landed_at"),
        F.struct("landed_at", "payload"))
    return (valid.groupBy("coin_id", "day").agg(winner.alias("w"))
            .select("coin_id", "day", "w.price", "w.market_cap", "w.payload", "w.landed_at"))


def monthly_extremes(valid: DataFrame) -> DataFrame:
    """Min and max price per coin and month over every valid row (superseded ones included)."""
    return (valid.groupBy("coin_id", month_start("day").alias("month"))
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def price_table(raw: DataFrame) -> DataFrame:
    """The current daily price table from all landed snapshots, computed in one batch."""
    return latest_per_day(parse_snapshots(raw).where(F.col("reject_reason").isNull()))
