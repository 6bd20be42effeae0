"""Profiles of the raw promotion tables: purchase volume and units, offer domains, SKU reach.

These look at the tables as they arrive (duplicates included) to choose cleaning
rules and outlier fences before the experiment is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.operators import profile, quantiles
from assay.session import read_table

APPROX_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def purchase_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of volume and units."""
    return profile.describe(read_table(spark, data_dir, "promo_purchases"), ["total_volume", "units"])


def volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase volume in 100 equal-width bins between its minimum and maximum."""
    return profile.histogram(read_table(spark, data_dir, "promo_purchases"), "total_volume", 100)


def purchase_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and counts beyond them for volume and units."""
    return profile.box_stats(read_table(spark, data_dir, "promo_purchases"), ["total_volume", "units"])


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate volume percentiles, rank error at most 0.0001 * n."""
    return quantiles.approx_percentiles(read_table(spark, data_dir, "promo_purchases"), "total_volume",
                                        APPROX_PROBS, accuracy=10_000)


def purchase_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines without volumes outside the 3-IQR fences of the whole table."""
    return quantiles.remove_iqr_outliers(read_table(spark, data_dir, "promo_purchases"), ["total_volume"], k=3.0)


def offer_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values (null included) of the offer group, discount and threshold columns."""
    return profile.value_domains(read_table(spark, data_dir, "promo_offers"),
                                 ["measurement_group", "discount", "min_qty", "max_qty"])


def approx_sku_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buying customers per SKU by HyperLogLog++ (1% relative standard deviation)."""
    return (read_table(spark, data_dir, "promo_purchases").groupBy("sku")
            .agg(F.approx_count_distinct("poc_id", 0.01).alias("customers")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PURCHASE_DESCRIBE_SQL = """
SELECT 'total_volume' AS column_name, count(total_volume) AS count, avg(total_volume) AS mean,
       stddev_samp(total_volume) AS std, min(total_volume) AS min,
       quantile_cont(total_volume, 0.25) AS q1, quantile_cont(total_volume, 0.5) AS median,
       quantile_cont(total_volume, 0.75) AS q3, max(total_volume) AS max FROM promo_purchases
UNION ALL
SELECT 'units', count(units), avg(units), stddev_samp(units), min(units),
       quantile_cont(units::DOUBLE, 0.25), quantile_cont(units::DOUBLE, 0.5), quantile_cont(units::DOUBLE, 0.75),
       max(units) FROM promo_purchases
"""

VOLUME_HISTOGRAM_SQL = """
WITH s AS (SELECT min(total_volume) AS lo, max(total_volume) AS hi FROM promo_purchases),
p AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS base,
             CASE WHEN hi = lo THEN 1.0 / 100 ELSE (hi - lo) / 100 END AS w FROM s),
bins AS (SELECT i::INT AS bin, base + i * w AS lower, base + (i + 1) * w AS upper FROM p, range(100) t(i))
SELECT b.bin, b.lower, b.upper,
       (SELECT count(*) FROM promo_purchases v WHERE v.total_volume >= b.lower
          AND (v.total_volume < b.upper OR b.bin = 99 AND v.total_volume <= (SELECT hi FROM s)))::BIGINT AS count
FROM bins b
"""

PURCHASE_BOX_STATS_SQL = """
WITH v AS (SELECT 'total_volume' AS column_name, total_volume AS x FROM promo_purchases WHERE total_volume IS NOT NULL
           UNION ALL SELECT 'units', units::DOUBLE FROM promo_purchases WHERE units IS NOT NULL),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name),
w AS (SELECT q.*, q3 - q1 AS iqr,
        (SELECT min(x) FROM v WHERE v.column_name = q.column_name AND x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
        (SELECT max(x) FROM v WHERE v.column_name = q.column_name AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q)
SELECT w.*, (SELECT count(*) FROM v WHERE v.column_name = w.column_name
             AND (x < whisker_low OR x > whisker_high))::BIGINT AS outliers FROM w
"""

PURCHASE_OUTLIER_TRIM_SQL = """
WITH f AS (SELECT quantile_cont(total_volume, 0.25) AS q1, quantile_cont(total_volume, 0.75) AS q3 FROM promo_purchases)
SELECT p.* FROM promo_purchases p, f
WHERE p.total_volume IS NULL OR p.total_volume BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
"""

OFFER_COLUMN_DOMAINS_SQL = """
SELECT 'measurement_group' AS column_name, measurement_group AS value, count(*) AS rows FROM promo_offers GROUP BY 2
UNION ALL SELECT 'discount', CAST(discount AS VARCHAR), count(*) FROM promo_offers GROUP BY 2
UNION ALL SELECT 'min_qty', CAST(min_qty AS VARCHAR), count(*) FROM promo_offers GROUP BY 2
UNION ALL SELECT 'max_qty', CAST(max_qty AS VARCHAR), count(*) FROM promo_offers GROUP BY 2
"""
