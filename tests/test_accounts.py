import numpy as np
import pandas as pd
import pytest
from assay.plans import invoices as inv
from tests.helpers import assert_same, duck

ORACLES = [
    (inv.invoice_cleaning, inv.INVOICE_CLEANING_SQL),
    (inv.fractional_case_lines, inv.FRACTIONAL_CASE_LINES_SQL),
    (inv.sku_pareto, inv.SKU_PARETO_SQL),
    (inv.sku_line_summary, inv.SKU_LINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d, sql))


def test_global_rank_running_sums(spark):
    from pyspark.sql import functions as F
    from assay.operators.ranking import global_rank
    df = spark.range(1000).select((F.col("id") % 37).alias("g"), F.col("id").alias("k"))
    out = global_rank(df, [F.col("g").desc(), F.col("k")], "r", running={"cum": "g"}, partitions=5).toPandas()
    exp = df.toPandas().sort_values(["g", "k"], ascending=[False, True]).reset_index(drop=True)
    exp["r"] = np.arange(1, 1001)
    exp["cum"] = exp["g"].cumsum()
    merged = exp.merge(out, on=["g", "k"], suffixes=("", "_got"))
    assert (merged["r"] == merged["r_got"]).all() and (merged["cum"] == merged["cum_got"]).all()


def test_invoice_lines_are_grouped_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(inv, "LINES_PER_TASK", 10)
    rows = [(i, i // 2 % 90, 1, "20250102", 2.0) for i in range(200)]
    raw = spark.createDataFrame(rows, "row_index long, account_id long, sku_id long, invoice_date string, items_phys_cases double")
    clean, _ = inv.validate_invoice_lines(raw)
    assert clean.rdd.getNumPartitions() == 20
    assert sorted(r.row_index for r in clean.collect()) == list(range(0, 180, 2))
