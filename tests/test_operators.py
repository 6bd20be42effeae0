import datetime as dt

import pytest

from assay.functions.dates import strict_date, text_range
from assay.operators import profile


def test_strict_dates(spark):
    # Date texts made up for the test, most of them malformed on purpose.
    texts = ["2025-12-01", "2025-02-30", "2025-12-01 ", " 2025-12-01", "", "TBD", None, "2025-1-01", "20251201"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(strict_date("t", "yyyy-MM-dd").alias("d")).collect()]
    assert got == [dt.date(2025, 12, 1)] + [None] * 8
    compact = ["20251201", "20251232", "0", "2025-12-01", "", None, "2024022 9", "20240229"]
    df = spark.createDataFrame([(t,) for t in compact], "t string")
    got = [r.d for r in df.select(strict_date("t", "yyyyMMdd").alias("d")).collect()]
    assert got == [dt.date(2025, 12, 1), None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_text_range_is_a_superset(spark):
    texts = ["20251130", "20251201", "20251215", "20251221", "20251222", "2025121", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    lo, hi = dt.date(2025, 12, 1), dt.date(2025, 12, 21)
    exact = {r.t for r in df.where(strict_date("t", "yyyyMMdd").between(lo, hi)).collect()}
    pre = {r.t for r in df.where(text_range("t", lo, hi, "yyyyMMdd")).collect()}
    assert exact <= pre and exact == {"20251201", "20251215", "20251221"}


def test_histogram_constant_and_edges(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,)], "v double")
    h = profile.histogram(df, "v", 100).toPandas().set_index("bin")
    assert h["count"].sum() == 2 and h.loc[50, "count"] == 2 and len(h) == 100
    df = spark.createDataFrame([(float(x),) for x in [0, 0.1, 0.2, 0.3, 1.0]], "v double")
    h = profile.histogram(df, "v", 10).toPandas().set_index("bin")
    assert h["count"].sum() == 5 and h.loc[9, "count"] == 1 and h.loc[0, "count"] == 1


def test_column_profile_and_counts(spark):
    # Attribute rows made up for the test, with a sentinel, a null and case variants.
    df = spark.createDataFrame([(1, "S/D", 2.0), (2, "Alto", None), (3, "alto", 5.0), (4, None, 1.0)],
                               "poc bigint, nse string, v double")
    p = {r.column_name: r for r in profile.column_profile(df).collect()}
    assert p["nse"].sentinel_share == 0.25 and p["nse"].distinct_values == 3 and p["nse"].null_share == 0.25
    assert (p["v"].min_value, p["v"].max_value, p["v"].data_type) == ("1.0", "5.0", "double")
    assert p["poc"].sentinel_share == 0
    vc = {(r.column_name, r.value): r.percent for r in profile.value_counts(df, ["nse"]).collect()}
    assert vc == {("nse", "S/D"): pytest.approx(100 / 3), ("nse", "Alto"): pytest.approx(100 / 3),
                  ("nse", "alto"): pytest.approx(100 / 3)}


def test_seeded_split_quotas(spark):
    from assay.operators.splits import stratified_split
    df = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(101)], "id long, y int")
    out = stratified_split(df, "id", "y", 0.2, 42).toPandas()
    assert (out.split == "test").sum() == 21
    for _, g in out.groupby("y"):
        assert abs((g.split == "test").sum() - 0.2 * len(g)) <= 1


def test_exact_percentiles_property(spark):
    import math

    import numpy as np
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from assay.operators.quantiles import exact_percentiles

    values = st.lists(st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.5, 2.5, -3.0]),
                                st.floats(-1e6, 1e6, allow_nan=False)), min_size=0, max_size=60)

    @settings(max_examples=15, deadline=None)
    @given(values, st.sampled_from([[0.25, 0.75], [0.0, 0.5, 1.0], [0.01, 0.99]]))
    def check(xs, probs):
        df = spark.createDataFrame([(x,) for x in xs], "v double")
        n, got = exact_percentiles(df, "v", probs)
        clean = np.array([x for x in xs if x is not None and not math.isnan(x)])
        assert n == len(clean)
        for p in probs:
            if len(clean) == 0:
                assert got[p] is None
            else:
                assert got[p] == pytest.approx(float(np.quantile(clean, p)), rel=1e-12, abs=1e-9)

    check()


def test_histogram_of_a_constant_fills_the_middle_bin(spark):
    from assay.operators.profile import histogram

    got = histogram(spark.createDataFrame([(0.013,)] * 3, "x double"), "x").where("count > 0").collect()
    assert [(r["bin"], r["count"]) for r in got] == [(50, 3)]
