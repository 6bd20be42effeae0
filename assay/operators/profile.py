"""Column profiling: summary statistics, histograms, box statistics, domains and shares.

Each operator makes one or two scans of its input; wide results are built with
`inline` over per-column structs instead of one job per column. Percentiles use
`assay.operators.quantiles`, which never gathers a whole column in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.operators.quantiles import exact_percentiles


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column, over non-null values."""
    spark = df.sparkSession
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.when(F.count(v) >= 2, F.stddev_samp(v)).alias(f"{c}__std"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    basic = df.agg(*aggs).first()
    rows = []
    for c in columns:
        _, q = exact_percentiles(df, c, [0.25, 0.5, 0.75])
        rows.append((c, int(basic[f"{c}__n"]), basic[f"{c}__mean"], basic[f"{c}__std"], basic[f"{c}__min"],
                     q[0.25], q[0.5], q[0.75], basic[f"{c}__max"]))
    return spark.createDataFrame(
        rows,
        "column_name string, count bigint, mean double, std double, min double, q1 double, median double, "
        "q3 double, max double",
    )


def histogram(df: DataFrame, column: str, bins: int = 100) -> DataFrame:
    """Equal-width bins between min and max; the last bin is closed. All bins appear."""
    spark = df.sparkSession
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
        return edges.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
    if hi == lo:
        base, width = lo - 0.5, 1.0 / bins
    else:
        base, width = lo, (hi - lo) / bins
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(base) + F.col("id") * F.lit(width)).alias("lower"),
        (F.lit(base) + (F.col("id") + 1) * F.lit(width)).alias("upper"),
    )
    # First guess from the division, then settle values that rounding put on the wrong side
    # of an edge, so membership follows lower <= v < upper exactly.
    guess = F.least(F.greatest(F.floor((F.col("v") - F.lit(base)) / F.lit(width)), F.lit(0)), F.lit(bins - 1))
    def lower_of(b):
        return F.lit(base) + b * F.lit(width)

    b = guess.cast("int") if hi > lo else F.lit(bins // 2)
    if hi > lo:
        b = F.when((F.col("v") < lower_of(b)) & (b > 0), b - 1).when(
            (F.col("v") >= lower_of(b + 1)) & (b < bins - 1), b + 1).otherwise(b)
    counts = vals.select(b.alias("bin")).groupBy("bin").count()
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def box_stats(df: DataFrame, columns: list[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values within whisker*IQR, and values beyond them."""
    spark = df.sparkSession
    rows = []
    for c in columns:
        _, q = exact_percentiles(df, c, [0.25, 0.5, 0.75])
        if q[0.25] is None:
            rows.append((c, None, None, None, None, None, None, 0))
            continue
        iqr = q[0.75] - q[0.25]
        v = F.col(c).cast("double")
        lo_fence, hi_fence = q[0.25] - whisker * iqr, q[0.75] + whisker * iqr
        wl, wh = df.agg(F.min(F.when(v >= lo_fence, v)), F.max(F.when(v <= hi_fence, v))).first()
        out = df.where((v < F.lit(wl)) | (v > F.lit(wh))).count()
        rows.append((c, q[0.25], q[0.5], q[0.75], iqr, wl, wh, out))
    return spark.createDataFrame(
        rows, "column_name string, q1 double, median double, q3 double, iqr double, whisker_low double, "
              "whisker_high double, outliers bigint")


def value_domains(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct value (null included) of each column as text, with its row count."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    return long.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count and percent share of each non-null value per column (shares of non-null rows)."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("count"))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("total"))
    # One total per column: a small table, joined on the column name.
    return counts.join(totals, "column_name").select(
        "column_name", "value", "count", (F.lit(100.0) * F.col("count") / F.col("total")).alias("percent"))


def column_profile(df: DataFrame, sentinel: str = "S/D") -> DataFrame:
    """Per column: SQL type, non-null rows, null and sentinel shares, distinct values, min and max."""
    spark = df.sparkSession
    aggs = [F.count("*").alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        is_text = f.dataType.simpleString() == "string"
        aggs += [
            F.count(c).alias(f"{f.name}__nn"),
            (F.count_if(c == sentinel) if is_text else F.lit(0)).alias(f"{f.name}__sent"),
            F.min(c).cast("string").alias(f"{f.name}__min"),
            F.max(c).cast("string").alias(f"{f.name}__max"),
        ]
    r = df.agg(*aggs).first()
    n = r["__rows"]
    # Distinct values through one (column, value) aggregation instead of one distinct
    # aggregate per column, so no column's values have to meet in a single task.
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("c"), F.col(f.name).cast("string").alias("v")) for f in df.schema.fields])))
    dist = {row["c"]: row["d"] for row in long.where(F.col("v").isNotNull()).distinct()
            .groupBy("c").agg(F.count("*").alias("d")).collect()}
    rows = [
        (f.name, f.dataType.simpleString(), int(r[f"{f.name}__nn"]),
         (n - r[f"{f.name}__nn"]) / n if n else None, r[f"{f.name}__sent"] / n if n else None,
         int(dist.get(f.name, 0)), r[f"{f.name}__min"], r[f"{f.name}__max"])
        for f in df.schema.fields
    ]
    return spark.createDataFrame(
        rows, "column_name string, data_type string, non_null bigint, null_share double, sentinel_share double, "
              "distinct_values bigint, min_value string, max_value string")
