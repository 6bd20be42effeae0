"""Invoice lines of a distributor's customers: validation, SKU concentration and summaries.

Invoice lines are the largest table and are skewed (one SKU holds about a tenth
of the lines, customer activity is log-normal). Per-SKU results aggregate with
map-side partial aggregation before any shuffle, and the SKU ranking uses
`global_rank`, which never puts all SKUs in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.dates import strict_date
from assay.operators.ranking import global_rank
from assay.session import read_table, run_folder

LINES_PER_TASK = 1_000_000


def validate_invoice_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantine). Bad or null dates, then null cases, are quarantined;
    lines equal in account, SKU, date and cases are kept once, under the smallest row_index."""
    day = strict_date("invoice_date", "yyyyMMdd")
    typed = raw.select("row_index", "account_id", "sku_id", day.alias("invoice_date"), "items_phys_cases")
    reason = (F.when(F.col("invoice_date").isNull(), F.lit("bad_date"))
              .when(F.col("items_phys_cases").isNull(), F.lit("null_cases")))
    flagged = typed.withColumn("reason", reason)
    quarantine = flagged.where(F.col("reason").isNotNull()).select("row_index", "reason")
    # Few lines repeat, so grouping whole input files before the shuffle would only fill memory. The lines
    # are dealt out first, to as many tasks as keep each task's groups few.
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // LINES_PER_TASK))
    clean = (flagged.where(F.col("reason").isNull())
             .repartition(tasks, "account_id", "sku_id", "invoice_date")
             .groupBy("account_id", "sku_id", "invoice_date", "items_phys_cases")
             .agg(F.min("row_index").alias("row_index"))
             .select("row_index", "account_id", "sku_id", "invoice_date", "items_phys_cases"))
    return clean, quarantine


def invoice_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated invoice lines and their quarantine; return the clean lines."""
    clean, quarantine = validate_invoice_lines(read_table(spark, data_dir, "invoice_lines"))
    folder = run_folder(spark, "invoice_cleaning")
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    clean.write.mode("overwrite").parquet(f"{folder}/lines")
    return spark.read.parquet(f"{folder}/lines")


def fractional_case_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines whose physical-case quantity has a non-zero fractional part."""
    c = F.col("items_phys_cases")
    return read_table(spark, data_dir, "invoice_lines").where(c.isNotNull() & (c != F.floor(c)))


def sku_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs by line count with share, running share and the head that makes 80% of lines."""
    lines = read_table(spark, data_dir, "invoice_lines")
    per_sku = lines.groupBy("sku_id").agg(F.count("*").alias("lines"))
    total = lines.count()
    per_sku = per_sku.withColumn("share", F.lit(100.0) * F.col("lines") / F.lit(total))
    # Running share from the exact running line count, so the last SKU reaches exactly 100.
    ranked = global_rank(per_sku, [F.col("lines").desc(), F.col("sku_id").asc()], "rank",
                         running={"running_lines": "lines"})
    running_share = F.lit(100.0) * F.col("running_lines") / F.lit(total)
    return ranked.select("sku_id", "lines", "share", F.col("rank").cast("bigint").alias("rank"),
                         running_share.alias("running_share"), (running_share <= 80).alias("in_head"))


def sku_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU: lines, case totals and range, and first and last valid invoice day."""
    lines = read_table(spark, data_dir, "invoice_lines")
    day = strict_date("invoice_date", "yyyyMMdd")
    c = F.col("items_phys_cases")
    return lines.groupBy("sku_id").agg(
        F.count("*").alias("lines"), F.sum(c).alias("total_cases"), F.avg(c).alias("mean_cases"),
        F.min(c).alias("min_cases"), F.max(c).alias("max_cases"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DAY = ("CASE WHEN regexp_full_match(invoice_date, '[0-9]{8}') "
        "THEN try_strptime(invoice_date, '%Y%m%d')::DATE END")

INVOICE_CLEANING_SQL = f"""
WITH t AS (SELECT row_index, account_id, sku_id, {_DAY} AS d, items_phys_cases FROM invoice_lines)
SELECT min(row_index) AS row_index, account_id, sku_id, d AS invoice_date, items_phys_cases
FROM t WHERE d IS NOT NULL AND items_phys_cases IS NOT NULL
GROUP BY account_id, sku_id, d, items_phys_cases
"""

FRACTIONAL_CASE_LINES_SQL = """
SELECT * FROM invoice_lines WHERE items_phys_cases IS NOT NULL AND items_phys_cases <> floor(items_phys_cases)
"""

SKU_PARETO_SQL = """
WITH s AS (SELECT sku_id, count(*) AS lines, 100.0 * count(*) / (SELECT count(*) FROM invoice_lines) AS share
           FROM invoice_lines GROUP BY sku_id),
r AS (SELECT *, row_number() OVER (ORDER BY lines DESC, sku_id) AS rank,
             100.0 * sum(lines) OVER (ORDER BY lines DESC, sku_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               / (SELECT count(*) FROM invoice_lines) AS running_share
      FROM s)
SELECT sku_id, lines::BIGINT AS lines, share, rank::BIGINT AS rank, running_share, running_share <= 80 AS in_head FROM r
"""

SKU_LINE_SUMMARY_SQL = f"""
SELECT sku_id, count(*)::BIGINT AS lines, sum(items_phys_cases) AS total_cases, avg(items_phys_cases) AS mean_cases,
       min(items_phys_cases) AS min_cases, max(items_phys_cases) AS max_cases,
       min({_DAY}) AS first_day, max({_DAY}) AS last_day
FROM invoice_lines GROUP BY sku_id
"""
