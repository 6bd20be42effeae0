import datetime as dt

import pytest

from assay.plans import experiment as ex
from assay.plans import purchase_profile as pp
from tests.helpers import assert_same, duck

ORACLES = [
    (ex.offer_preparation, ex.OFFER_PREPARATION_SQL),
    (ex.sale_offer_attribution, ex.SALE_OFFER_ATTRIBUTION_SQL),
    (ex.redemption_rates, ex.REDEMPTION_RATES_SQL),
    (ex.volume_by_arm, ex.VOLUME_BY_ARM_SQL),
    (ex.arm_relative_difference, ex.ARM_RELATIVE_DIFFERENCE_SQL),
    (ex.discount_efficiency, ex.DISCOUNT_EFFICIENCY_SQL),
    (ex.promotion_cost, ex.PROMOTION_COST_SQL),
    (ex.threshold_attainability, ex.THRESHOLD_ATTAINABILITY_SQL),
    (ex.offer_balance, ex.OFFER_BALANCE_SQL),
    (ex.promo_experiment_report, ex.PROMO_EXPERIMENT_REPORT_SQL),
    (ex.promo_sales_lift, ex.PROMO_SALES_LIFT_SQL),
    (ex.redemption_by_customer_size, ex.REDEMPTION_BY_CUSTOMER_SIZE_SQL),
    (pp.purchase_describe, pp.PURCHASE_DESCRIBE_SQL),
    (pp.volume_histogram, pp.VOLUME_HISTOGRAM_SQL),
    (pp.purchase_box_stats, pp.PURCHASE_BOX_STATS_SQL),
    (pp.purchase_outlier_trim, pp.PURCHASE_OUTLIER_TRIM_SQL),
    (pp.offer_column_domains, pp.OFFER_COLUMN_DOMAINS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d, sql))


def _worked_example(spark):
    # Small offers and purchases made up for the test; every offer is valid on days 1..21.
    def day(d):
        return dt.date(2025, 12, d)

    offers = spark.createDataFrame(
        [(1, 10, 0, day(1), day(21), 2.0, 3, 5), (1, 10, 0, day(1), day(21), 4.0, 6, 999),
         (2, 10, 0, day(1), day(21), 2.0, 3, 5), (3, 10, 1, day(1), day(21), 4.0, 4, 999),
         (4, 20, 1, day(1), day(21), 4.0, 8, 999)],
        "poc_id long, sku long, arm int, start_date date, end_date date, discount double, min_qty int, max_qty int")
    purchases = spark.createDataFrame(
        [(1, day(1), 10, 1.0, 4), (2, day(21), 10, 0.5, 1), (3, day(10), 10, 2.0, 4),
         (4, day(22), 20, 3.0, 9), (4, day(10), 10, 3.0, 9)],
        "poc_id long, order_date date, sku long, total_volume double, units int")
    return offers, purchases


def test_worked_example(spark):
    offers, purchases = _worked_example(spark)
    pairs = ex.attribute_sales(purchases, offers, dt.date(2025, 12, 1), dt.date(2025, 12, 31))
    rates = {r["arm"]: r for r in ex.redemption_counts(offers, pairs).collect()}
    assert (rates[0]["simple_rate"], rates[0]["real_rate"]) == (1.0, 0.5)
    assert (rates[1]["simple_rate"], rates[1]["real_rate"]) == (0.5, 0.5)
    eff = {r["arm"]: r for r in ex.efficiency_summary(pairs).collect()}
    assert eff[0]["redeemed_volume"] == 2.5 and abs(eff[0]["efficiency"] - 0.9375) < 1e-12
    assert eff[1]["efficiency"] == 0.5
    cost = {r["arm"]: r["cost"] for r in ex.cost_summary(pairs).collect()}
    assert cost == {0: 2.0, 1: 8.0}
    assert pairs.where("qualified and not redeemed").count() == 0


def test_outlier_fences_worked_example(spark):
    from assay.operators.quantiles import exact_percentiles, remove_iqr_outliers
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 4, 8, 9, 15, 40]] + [(None,)], "v double")
    n, q = exact_percentiles(df, "v", [0.25, 0.75])
    assert n == 7 and q == {0.25: 3.0, 0.75: 12.0}
    kept = sorted(r["v"] for r in remove_iqr_outliers(df, ["v"], 3.0).collect() if r["v"] is not None)
    assert kept == [1, 2, 4, 8, 9, 15]
    assert remove_iqr_outliers(df, ["v"], 3.0).where("v is null").count() == 1


def test_exact_percentiles_match_numpy_on_skewed_data(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    # A third of the rows share one value, the rest are heavy-tailed.
    xs = np.concatenate([np.full(30_000, 2.5), rng.lognormal(0, 2, 60_000)])
    df = spark.createDataFrame([(float(x),) for x in xs], "v double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    _, q = exact_percentiles_cached(df, probs)
    for p in probs:
        assert q[p] == pytest.approx(float(np.quantile(xs, p)), rel=1e-12, abs=1e-12)


def test_exact_percentiles_of_extreme_values(spark):
    from assay.operators.quantiles import exact_percentiles
    inf = float("inf")
    xs = sorted([-inf, -1e308, -1e-320, -5e-324, -0.0, 0.0, 5e-324, 1.0, 1.0000000000000002, 1.0000000000000004, 1e308, 1.7e308, inf])
    df = spark.createDataFrame([(x,) for x in reversed(xs)], "v double")
    n, q = exact_percentiles(df, "v", [i / 12 for i in (1, 2, 3, 6, 8, 9, 11)])
    assert n == 13 and [q[i / 12] for i in (1, 2, 3, 6, 8, 9, 11)] == [xs[i] for i in (1, 2, 3, 6, 8, 9, 11)]


def test_percentile_passes_share_few_counts(spark, monkeypatch):
    from assay.operators import quantiles
    sent = []
    count_cells = quantiles._count_cells
    monkeypatch.setattr(quantiles, "_count_cells", lambda *a: sent.append(count_cells(*a)) or sent[-1])
    df = spark.range(400_000).selectExpr("exp(rand(3) * 20) v")
    quantiles.exact_percentiles(df, "v", [0.5])
    assert max(map(len, sent)) <= 2 * quantiles.CELLS


def exact_percentiles_cached(df, probs):
    from assay.operators.quantiles import exact_percentiles
    return exact_percentiles(df.cache(), "v", probs)


def test_approx_quantiles_within_rank_error(spark, sf001):
    import numpy as np
    got = pp.approx_volume_quantiles(spark, sf001).toPandas()
    vals = np.sort(duck(sf001, "SELECT total_volume FROM promo_purchases WHERE total_volume IS NOT NULL")
                   ["total_volume"].to_numpy())
    n = len(vals)
    prev = -np.inf
    for p, v in zip(got["p"], got["value"]):
        ranks = np.nonzero(vals == v)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.001 * n + 1
        assert v >= prev
        prev = v


def test_sku_reach_close_to_exact(spark, sf001):
    got = pp.approx_sku_reach(spark, sf001).toPandas().set_index("sku")["customers"]
    exact = duck(sf001, "SELECT sku, count(DISTINCT poc_id) AS c FROM promo_purchases GROUP BY sku").set_index("sku")["c"]
    assert set(got.index) == set(exact.index)
    rel = (got - exact.loc[got.index]).abs() / exact.loc[got.index]
    assert (rel <= 0.05).mean() >= 0.95


def test_effect_intervals(spark, sf001):
    import numpy as np
    got = {r.metric: r for r in ex.promo_effect_intervals(spark, sf001).collect()}
    rates = {r.arm: r for r in ex.redemption_rates(spark, sf001).collect()}
    cost = {r.arm: r.cost for r in ex.promotion_cost(spark, sf001).collect()}
    assert got["simple_rate"].estimate == pytest.approx(rates[1].simple_rate - rates[0].simple_rate)
    assert got["real_rate"].estimate == pytest.approx(rates[1].real_rate - rates[0].real_rate)
    assert got["promotion_cost"].estimate == pytest.approx(cost[1] / cost[0] - 1)
    assert {r.metric: r for r in ex.promo_effect_intervals(spark, sf001).collect()} == got
    # The same resampling customer by customer in numpy.
    offers, purchases = ex._inputs(spark, sf001)
    pairs = ex.attribute_sales(purchases, offers).toPandas()
    members = offers.select("arm", "poc_id").distinct().toPandas()
    rng, rate, costs = np.random.default_rng(8), {}, {}
    for arm, g in members.groupby("arm"):
        own = pairs[pairs.arm == arm]
        q = own[own.qualified].groupby("poc_id").agg(v=("total_volume", "sum"), d=("discount", "sum"), n=("discount", "count"))
        x = g.set_index("poc_id").join(q).fillna(0)
        x["r"] = x.index.isin(own[own.redeemed].poc_id)
        w = rng.multinomial(len(x), np.full(len(x), 1 / len(x)), size=20_000)
        v, d, n, r = (w @ x[["v", "d", "n", "r"]].to_numpy(float)).T
        rate[arm], costs[arm] = r / len(x), v * d / n
    for metric, values in (("simple_rate", rate[1] - rate[0]), ("promotion_cost", costs[1] / costs[0] - 1)):
        low, high = got[metric].low, got[metric].high
        assert low <= got[metric].estimate <= high
        assert np.mean(values < low - 1e-9) <= 0.035 and np.mean(values <= low + 1e-9) >= 0.015
        assert np.mean(values > high + 1e-9) <= 0.035 and np.mean(values >= high - 1e-9) >= 0.015


def test_resampled_sums_over_many_buckets(spark, monkeypatch):
    import numpy as np

    from assay.operators import bootstrap
    monkeypatch.setattr(bootstrap, "BUCKET", 50)
    rows = spark.createDataFrame([(i % 2, i, 1.0, float(i)) for i in range(400)], "arm int, id long, one double, x double")
    got = bootstrap.resampled_sums(rows, "arm", "id", ["one", "x"], 2000).toPandas()
    assert len(got) == 4000 and (got.one == 200).all()
    x = np.arange(0, 400, 2)
    own = got[got.arm == 0].x
    assert own.mean() == pytest.approx(x.sum(), rel=0.01) and own.std() == pytest.approx(x.std() * 200**0.5, rel=0.1)


def test_effects_without_purchases(spark):
    offers = spark.createDataFrame([(1, 7, 0)], "poc_id long, sku long, arm int")
    pairs = spark.createDataFrame([], "arm int, poc_id long, redeemed boolean, qualified boolean, total_volume double, discount double")
    got = {tuple(r) for r in ex.effect_intervals(offers, pairs).collect()}
    assert got == {(m, None, None, None) for m in ex.EFFECTS}
    assert {tuple(r) for r in ex.effect_intervals(offers.limit(0), pairs).collect()} == got
