"""Promotion A/B experiment: do personalised discounts (arm 1) beat fixed ones (arm 0)?

Offers give a customer a discount on a SKU when they buy between `min_qty` and
`max_qty` units inside the offer's validity window. Purchases made during the
experiment window are paired with the offers of the same customer and SKU; a
pair is *redeemed* when the purchase falls inside the offer's dates and
*qualified* when its units also meet the quantity tier. Everything is computed
as one lazy plan: the pairing join shuffles on (poc_id, sku) (or becomes a
broadcast join when adaptive execution measures the offer side as small), and
each report aggregates per customer first so no distinct-count has to gather a
whole arm in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.dates import strict_date, text_range
from assay.operators import quantiles
from assay.operators.bootstrap import resampled_sums
from assay.operators.ranking import global_rank
from assay.session import read_table, run_folder

WINDOW_START = dt.date(2025, 12, 1)
WINDOW_END = dt.date(2025, 12, 21)
BASELINE_START = dt.date(2024, 12, 1)
BASELINE_END = dt.date(2024, 12, 21)

# Experiment arm labels as they appear in the offer table, and the arm number each maps to.
ARM_LABELS = {"Group 0": 0, "Group 1": 1}


def _arms(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(a,) for a in sorted(ARM_LABELS.values())], "arm int")


# ---------------------------------------------------------------- preparation

def prepare_offers(raw: DataFrame) -> DataFrame:
    """Typed offers: strict yyyy-MM-dd validity dates (bad text -> null), arms 0/1,
    the outlier group and any unknown group removed, one row per distinct offer."""
    g = F.col("measurement_group")
    arm = F.when(g == "Group 0", F.lit(0)).when(g == "Group 1", F.lit(1))
    return (
        raw.select(
            "poc_id",
            "sku",
            arm.alias("arm"),
            strict_date("period_start_dt", "yyyy-MM-dd").alias("start_date"),
            strict_date("period_end_dt", "yyyy-MM-dd").alias("end_date"),
            "discount",
            "min_qty",
            "max_qty",
        )
        .where(F.col("arm").isNotNull())
        .distinct()
    )


def prepare_purchases(raw: DataFrame) -> DataFrame:
    """Purchases with exact duplicate rows once and `order_date` parsed strictly as yyyyMMdd."""
    return raw.distinct().select(
        "poc_id",
        strict_date("order_date", "yyyyMMdd").alias("order_date"),
        "sku",
        "total_volume",
        "units",
    )


def attribute_sales(purchases: DataFrame, offers: DataFrame,
                    start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """One row per (window purchase, offer of the same customer and SKU) with the two flags."""
    window = purchases.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    pairs = window.join(offers, ["poc_id", "sku"], "inner")
    in_dates = (F.col("start_date") <= F.col("order_date")) & (F.col("order_date") <= F.col("end_date"))
    in_tier = (F.col("min_qty") <= F.col("units")) & (F.col("units") <= F.col("max_qty"))
    redeemed = F.coalesce(in_dates, F.lit(False))
    return pairs.select(
        "poc_id", "sku", "order_date", "units", "total_volume", "arm", "discount",
        "min_qty", "max_qty", "start_date", "end_date",
        redeemed.alias("redeemed"),
        (redeemed & F.coalesce(in_tier, F.lit(False))).alias("qualified"),
    )


def _inputs(spark: SparkSession, data_dir: str, window_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """Prepared offers and purchases; `window_only` keeps just the experiment-window purchases,
    with a string-range predicate the Parquet reader can use to skip row groups."""
    offers = prepare_offers(read_table(spark, data_dir, "promo_offers"))
    raw = read_table(spark, data_dir, "promo_purchases")
    if window_only:
        raw = raw.where(text_range("order_date", WINDOW_START, WINDOW_END, "yyyyMMdd"))
    return offers, prepare_purchases(raw)


# ---------------------------------------------------------------- measures

def redemption_counts(offers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Offered, redeeming and qualifying customers per arm, plus arm null for both arms.

    Each customer is reduced to one row per arm before counting, so the counts
    are plain sums of per-customer flags rather than global distinct counts.
    """
    flags = offers.select("poc_id", "arm", F.lit(False).alias("r"), F.lit(False).alias("q")).unionByName(
        pairs.select("poc_id", "arm", F.col("redeemed").alias("r"), F.col("qualified").alias("q"))
    )
    per_arm_customer = flags.groupBy("arm", "poc_id").agg(F.max("r").alias("r"), F.max("q").alias("q"))
    per_customer = per_arm_customer.groupBy("poc_id").agg(F.max("r").alias("r"), F.max("q").alias("q"))

    def counts(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count("*").alias("offered_customers"),
            F.count_if("r").alias("redeemed_customers"),
            F.count_if("q").alias("qualified_customers"),
        )

    by_arm = _arms(offers.sparkSession).join(counts(per_arm_customer, "arm"), "arm", "left")
    both = counts(per_customer).select(F.lit(None).cast("int").alias("arm"), "*")
    out = by_arm.unionByName(both)
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "arm",
        *[F.coalesce(c, zero).alias(c) for c in ("offered_customers", "redeemed_customers", "qualified_customers")],
    )
    return out.select(
        "*",
        F.try_divide(F.col("redeemed_customers").cast("double"), F.col("offered_customers")).alias("simple_rate"),
        F.try_divide(F.col("qualified_customers").cast("double"), F.col("offered_customers")).alias("real_rate"),
    )


def volume_summary(pairs: DataFrame) -> DataFrame:
    """Mean and total volume over redeemed, qualified and non-redeemed pairs, per arm."""
    vol = F.col("total_volume")
    agg = pairs.groupBy("arm").agg(
        F.avg(F.when(F.col("redeemed"), vol)).alias("redeemed_mean"),
        F.sum(F.when(F.col("redeemed"), vol)).alias("redeemed_total"),
        F.avg(F.when(F.col("qualified"), vol)).alias("qualified_mean"),
        F.sum(F.when(F.col("qualified"), vol)).alias("qualified_total"),
        F.avg(F.when(~F.col("redeemed"), vol)).alias("unredeemed_mean"),
        F.sum(F.when(~F.col("redeemed"), vol)).alias("unredeemed_total"),
    )
    return _arms(pairs.sparkSession).join(agg, "arm", "left")


def efficiency_summary(pairs: DataFrame) -> DataFrame:
    """Mean discount, redeemed volume and volume per discount point over redeemed pairs."""
    agg = pairs.where("redeemed").groupBy("arm").agg(
        F.avg("discount").alias("mean_discount"), F.sum("total_volume").alias("redeemed_volume")
    )
    out = _arms(pairs.sparkSession).join(agg, "arm", "left")
    return out.select(
        "arm", "mean_discount", "redeemed_volume",
        F.try_divide("redeemed_volume", F.nullif("mean_discount", F.lit(0.0))).alias("efficiency"),
    )


def cost_summary(pairs: DataFrame, by_arm_only: bool = True) -> DataFrame:
    """Qualified volume times mean discount over qualified pairs (not a sum of products)."""
    q = pairs.where("qualified")
    aggs = [F.sum("total_volume").alias("qualified_volume"), F.avg("discount").alias("mean_discount")]
    out = _arms(pairs.sparkSession).join(q.groupBy("arm").agg(*aggs), "arm", "left")
    if not by_arm_only:
        out = out.unionByName(q.agg(*aggs).select(F.lit(None).cast("int").alias("arm"), "*"))
    return out.select("arm", "qualified_volume", "mean_discount",
                      (F.col("qualified_volume") * F.col("mean_discount")).alias("cost"))


EFFECTS = ["simple_rate", "real_rate", "promotion_cost"]
CENTRAL = 0.95


def _effects(sums: DataFrame) -> DataFrame:
    """(replicate, metric, value) from summed customer measures per arm; undefined values are null."""
    def ratio(a, b):
        return F.try_divide(a, F.nullif(b, F.lit(0.0)))

    volume = F.when(F.col("volumes") > 0, F.col("volume"))
    per_arm = sums.select("replicate", "arm", ratio(F.col("redeemed"), F.col("offered")).alias("simple_rate"),
                          ratio(F.col("qualified"), F.col("offered")).alias("real_rate"),
                          (volume * ratio(F.col("discount"), F.col("discounts"))).alias("promotion_cost"))
    wide = per_arm.groupBy("replicate").agg(*[
        F.max(F.when(F.col("arm") == arm, F.col(m))).alias(f"{m}_{arm}") for m in EFFECTS for arm in (0, 1)])
    values = {m: F.col(f"{m}_1") - F.col(f"{m}_0") for m in EFFECTS[:2]}
    values["promotion_cost"] = ratio(F.col("promotion_cost_1"), F.col("promotion_cost_0")) - 1
    return wide.select("replicate", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in values.items()])))


def effect_intervals(offers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Difference between the arms in redemption rates and promotion cost, with 95% bootstrap intervals.

    Customers are drawn, not purchases: one customer's purchases are alike, and would make the result
    look surer than it is.
    """
    q = F.col("qualified")
    bought = pairs.groupBy("arm", "poc_id").agg(
        F.max(F.col("redeemed").cast("double")).alias("redeemed"), F.max(q.cast("double")).alias("qualified"),
        F.round(F.sum(F.when(q, F.col("total_volume"))), 9).alias("volume"), F.count(F.when(q, F.col("total_volume"))).alias("volumes"),
        F.sum(F.when(q, F.col("discount"))).alias("discount"), F.count(F.when(q, F.col("discount"))).alias("discounts"))
    measures = ["offered", "redeemed", "qualified", "volume", "volumes", "discount", "discounts"]
    customers = (offers.select("arm", "poc_id").distinct().withColumn("offered", F.lit(1.0)).join(bought, ["arm", "poc_id"], "left")
                 .na.fill(0, measures).cache())
    actual = customers.groupBy("arm").agg(*[F.sum(m).alias(m) for m in measures]).withColumn("replicate", F.lit(None).cast("long"))
    drawn = _effects(resampled_sums(customers, "arm", "poc_id", measures)).where("value IS NOT NULL")
    # One value for each replicate: a list of bounded length.
    lists = drawn.groupBy("metric").agg(F.sort_array(F.collect_list("value")).alias("v"))
    tail, last = (1 - CENTRAL) / 2, F.size("v") - 1
    bounds = lists.select("metric", F.get("v", F.floor(last * tail).cast("int")).alias("low"),
                          F.get("v", F.ceil(last * (1 - tail)).cast("int")).alias("high"))
    names = offers.sparkSession.createDataFrame([(m,) for m in EFFECTS], "metric string")
    return names.join(_effects(actual), "metric", "left").join(bounds, "metric", "left").select(
        "metric", F.col("value").alias("estimate"), "low", "high")


# ---------------------------------------------------------------- jobs

def offer_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw offer table and write it as the prepared offers table."""
    offers = prepare_offers(read_table(spark, data_dir, "promo_offers"))
    path = f"{run_folder(spark, 'offer_preparation')}/offers"
    offers.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sale_offer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment-window purchases paired with same-customer, same-SKU offers, flagged."""
    offers, purchases = _inputs(spark, data_dir, window_only=True)
    return attribute_sales(purchases, offers)


def redemption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple and real redemption rates per arm and for both arms together."""
    offers, purchases = _inputs(spark, data_dir, window_only=True)
    return redemption_counts(offers, attribute_sales(purchases, offers))


def volume_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and total volume of redeemed, qualified and non-redeemed pairs per arm."""
    offers, purchases = _inputs(spark, data_dir, window_only=True)
    return volume_summary(attribute_sales(purchases, offers))


def arm_relative_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """(control - personalised) / personalised for every rate and volume metric."""
    offers, purchases = _inputs(spark, data_dir, window_only=True)
    pairs = attribute_sales(purchases, offers).cache()
    rates = redemption_counts(offers, pairs).where(F.col("arm").isNotNull()).select("arm", "simple_rate", "real_rate")
    metrics = rates.join(volume_summary(pairs), "arm")
    names = ["simple_rate", "real_rate", "redeemed_mean", "redeemed_total", "qualified_mean",
             "qualified_total", "unredeemed_mean", "unredeemed_total"]
    long = metrics.select(
        "arm",
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])),
    )
    wide = long.groupBy("metric").agg(
        F.max(F.when(F.col("arm") == 1, F.col("value"))).alias("base_value"),
        F.max(F.when(F.col("arm") == 0, F.col("value"))).alias("other_value"),
    )
    return wide.select(
        "metric", "base_value", "other_value",
        F.try_divide(F.col("other_value") - F.col("base_value"), F.nullif("base_value", F.lit(0.0))).alias(
            "relative_difference"
        ),
    )


def discount_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm: mean discount, redeemed volume and volume per discount point."""
    offers, purchases = _inputs(spark, data_dir, window_only=True)
    return efficiency_summary(attribute_sales(purchases, offers))


def promotion_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm: qualified volume times mean discount of qualified pairs (lower is better)."""
    offers, purchases = _inputs(spark, data_dir, window_only=True)
    return cost_summary(attribute_sales(purchases, offers))


def promo_effect_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure the promotion result is: 95% intervals for the arms' difference in redemption and cost."""
    offers, purchases = _inputs(spark, data_dir, window_only=True)
    return effect_intervals(offers, attribute_sales(purchases, offers))


def threshold_attainability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-year units per arm beside the minimum quantities its offers ask for."""
    offers, purchases = _inputs(spark, data_dir)
    members = offers.select("poc_id", "arm").distinct()
    baseline = (
        purchases.where(F.col("order_date").between(F.lit(BASELINE_START), F.lit(BASELINE_END)))
        .join(members, "poc_id")
        .groupBy("arm")
        .agg(F.avg("units").alias("baseline_mean_units"))
    )
    pairs = attribute_sales(purchases, offers).groupBy("arm").agg(
        F.avg("min_qty").alias("matched_mean_min_qty"),
        F.avg(F.when(F.col("qualified"), F.col("min_qty"))).alias("qualified_mean_min_qty"),
        F.avg(F.when(F.col("qualified"), F.col("units"))).alias("qualified_mean_units"),
    )
    return _arms(spark).join(baseline, "arm", "left").join(pairs, "arm", "left")


def offer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, SKUs, discount tiers and extreme thresholds per arm of the design."""
    offers = prepare_offers(read_table(spark, data_dir, "promo_offers"))
    high = F.col("min_qty") > 18
    agg = offers.groupBy("arm").agg(
        F.count_distinct("poc_id").alias("customers"),
        F.count_distinct("sku").alias("skus"),
        F.count("*").alias("offers"),
        F.count_if(F.col("discount") == 2).alias("discount_2_rows"),
        F.count_if(F.col("discount") == 4).alias("discount_4_rows"),
        F.count_distinct("min_qty").alias("distinct_min_qty"),
        F.count_if(high).alias("high_min_qty_rows"),
        F.count_distinct(F.when(high, F.col("poc_id"))).alias("high_min_qty_customers"),
    )
    zero = F.lit(0).cast("bigint")
    cols = [c for c in agg.columns if c != "arm"]
    return _arms(spark).join(agg, "arm", "left").select("arm", *[F.coalesce(c, zero).alias(c) for c in cols])


def promo_experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered, redeeming and qualifying customers, rates and cost per arm, with and
    without outliers; fences come from the whole prepared tables before the window."""
    offers, purchases = _inputs(spark, data_dir)
    offers = offers.cache()
    purchases = purchases.cache()
    trimmed_purchases = quantiles.remove_iqr_outliers(purchases, ["total_volume"], k=3.0)
    trimmed_offers = quantiles.remove_iqr_outliers(offers, ["min_qty"], k=3.0)
    parts = []
    for scenario, p, o in (("all", purchases, offers), ("trimmed", trimmed_purchases, trimmed_offers)):
        pairs = attribute_sales(p, o)
        rates = redemption_counts(offers, pairs)
        cost = cost_summary(pairs, by_arm_only=False).select("arm", F.col("cost").alias("promotion_cost"))
        parts.append(
            rates.join(cost, rates["arm"].eqNullSafe(cost["arm"]), "left")
            .select(F.lit(scenario).alias("scenario"), rates["arm"], "offered_customers", "redeemed_customers",
                    "qualified_customers", "simple_rate", "real_rate", "promotion_cost")
        )
    report = parts[0].unionByName(parts[1])
    path = f"{run_folder(spark, 'promo_experiment_report')}/report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_tiers(purchases: DataFrame, offers: DataFrame) -> DataFrame:
    """(poc_id, tier): thirds of the offered customers by volume bought before the experiment."""
    size = (purchases.where(F.col("order_date") < F.lit(WINDOW_START)).groupBy("poc_id")
            .agg(F.sum("total_volume").alias("size")))
    customers = (offers.select("poc_id").distinct().join(size, "poc_id", "left")
                 .select("poc_id", F.round(F.coalesce("size", F.lit(0.0)), 9).alias("size")).cache())
    n, place = customers.count(), 3 * (F.col("place") - 1)
    return global_rank(customers, [F.col("size"), F.col("poc_id")], "place").select(
        "poc_id", F.when(place < n, "low").when(place < 2 * n, "medium").otherwise("high").alias("tier"))


def redemption_by_customer_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redemption rates and redeemed volume per arm for small, medium and large buyers."""
    offers, purchases = _inputs(spark, data_dir)
    volume = F.when(F.col("redeemed"), F.col("total_volume"))
    used = attribute_sales(purchases, offers).groupBy("poc_id", "arm").agg(
        F.max("redeemed").alias("redeemed"), F.max("qualified").alias("qualified"),
        F.sum(volume).alias("volume"), F.count(volume).alias("volumes"))
    per = (offers.select("poc_id", "arm").distinct().join(used, ["poc_id", "arm"], "left")
           .join(customer_tiers(purchases, offers), "poc_id").groupBy("tier", "arm").agg(
               F.count("*").alias("offered_customers"), F.count_if("redeemed").alias("redeemed_customers"),
               F.count_if("qualified").alias("qualified_customers"), F.sum("volume").alias("redeemed_total"),
               F.sum("volumes").alias("volumes")))
    grid = spark.createDataFrame([(t, a) for t in ("low", "medium", "high") for a in sorted(ARM_LABELS.values())],
                                 "tier string, arm int")
    counts = ["offered_customers", "redeemed_customers", "qualified_customers"]
    return grid.join(per, ["tier", "arm"], "left").na.fill(0, counts).select(
        "tier", "arm", *counts, F.try_divide("redeemed_customers", "offered_customers").alias("simple_rate"),
        F.try_divide("qualified_customers", "offered_customers").alias("real_rate"),
        F.try_divide("redeemed_total", "volumes").alias("redeemed_mean"), "redeemed_total")


def sales_change(purchases: DataFrame, offers: DataFrame) -> DataFrame:
    """Per offered customer of an arm: volume in the experiment window minus the same dates a year
    earlier, for the SKUs on offer to that customer and for its other SKUs (0 when nothing was bought)."""
    now = F.col("order_date").between(F.lit(WINDOW_START), F.lit(WINDOW_END))
    before = F.col("order_date").between(F.lit(BASELINE_START), F.lit(BASELINE_END))
    bought = (purchases.where((now | before) & F.col("total_volume").isNotNull()).groupBy("poc_id", "sku")
              .agg(F.sum(F.when(now, F.col("total_volume")).otherwise(-F.col("total_volume"))).alias("change")))
    offered = offers.select("poc_id", "arm", "sku").distinct()
    customers = offered.select("poc_id", "arm").distinct()
    flagged = (customers.join(bought, "poc_id", "left")
               .join(offered.withColumn("on_offer", F.lit(True)), ["poc_id", "arm", "sku"], "left"))
    on_offer = F.coalesce(F.col("on_offer"), F.lit(False))
    return flagged.groupBy("arm", "poc_id").agg(
        F.coalesce(F.sum(F.when(on_offer, F.col("change"))), F.lit(0.0)).alias("offered"),
        F.coalesce(F.sum(F.when(~on_offer, F.col("change"))), F.lit(0.0)).alias("other"))


def promo_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did personalised offers sell more: the arms' difference in mean volume change per offered
    customer, with its 95% interval, for SKUs on offer, other SKUs and both."""
    offers = prepare_offers(read_table(spark, data_dir, "promo_offers"))
    raw = read_table(spark, data_dir, "promo_purchases").where(
        text_range("order_date", WINDOW_START, WINDOW_END, "yyyyMMdd")
        | text_range("order_date", BASELINE_START, BASELINE_END, "yyyyMMdd"))
    changes = sales_change(prepare_purchases(raw), offers)
    per_kind = changes.select("arm", F.inline(F.array(
        F.struct(F.lit("offered").alias("products"), F.col("offered").alias("change")),
        F.struct(F.lit("other").alias("products"), F.col("other").alias("change")),
        F.struct(F.lit("all").alias("products"), (F.col("offered") + F.col("other")).alias("change")))))

    def of_arm(arm: int):
        return F.when(F.col("arm") == arm, F.col("change"))

    stats = per_kind.groupBy("products").agg(
        F.avg(of_arm(0)).alias("control_change"), F.avg(of_arm(1)).alias("personalised_change"),
        F.try_divide(F.var_samp(of_arm(0)), F.count(of_arm(0))).alias("e0"),
        F.try_divide(F.var_samp(of_arm(1)), F.count(of_arm(1))).alias("e1"))
    kinds = spark.createDataFrame([("offered",), ("other",), ("all",)], "products string")
    lift = F.col("personalised_change") - F.col("control_change")
    margin = 1.96 * F.sqrt(F.col("e0") + F.col("e1"))
    return kinds.join(stats, "products", "left").select(
        "products", "control_change", "personalised_change", lift.alias("lift"),
        (lift - margin).alias("low"), (lift + margin).alias("high"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PREPARED = """
offers AS (
  SELECT DISTINCT poc_id, sku,
         CASE measurement_group WHEN 'Group 0' THEN 0 WHEN 'Group 1' THEN 1 END AS arm,
         CASE WHEN regexp_full_match(period_start_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(period_start_dt, '%Y-%m-%d')::DATE END AS start_date,
         CASE WHEN regexp_full_match(period_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(period_end_dt, '%Y-%m-%d')::DATE END AS end_date,
         discount, min_qty, max_qty
  FROM promo_offers WHERE measurement_group IN ('Group 0', 'Group 1')),
purchases AS (
  SELECT poc_id, CASE WHEN regexp_full_match(order_date, '[0-9]{8}')
                      THEN try_strptime(order_date, '%Y%m%d')::DATE END AS order_date,
         sku, total_volume, units
  FROM (SELECT DISTINCT * FROM promo_purchases)),
pairs AS (
  SELECT p.poc_id, p.sku, p.order_date, p.units, p.total_volume, o.arm, o.discount, o.min_qty, o.max_qty,
         o.start_date, o.end_date,
         coalesce(o.start_date <= p.order_date AND p.order_date <= o.end_date, false) AS redeemed,
         coalesce(o.start_date <= p.order_date AND p.order_date <= o.end_date, false)
           AND coalesce(o.min_qty <= p.units AND p.units <= o.max_qty, false) AS qualified
  FROM purchases p JOIN offers o ON p.poc_id = o.poc_id AND p.sku = o.sku
  WHERE p.order_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-21')
"""

OFFER_PREPARATION_SQL = "WITH " + _PREPARED + "SELECT * FROM offers"

SALE_OFFER_ATTRIBUTION_SQL = "WITH " + _PREPARED + "SELECT * FROM pairs"

REDEMPTION_RATES_SQL = "WITH " + _PREPARED + """,
arms AS (SELECT * FROM (VALUES (0), (1), (NULL)) t(arm)),
c AS (
  SELECT a.arm,
    (SELECT count(DISTINCT poc_id) FROM offers o WHERE a.arm IS NULL OR o.arm = a.arm) AS offered_customers,
    (SELECT count(DISTINCT poc_id) FROM pairs p WHERE (a.arm IS NULL OR p.arm = a.arm) AND redeemed) AS redeemed_customers,
    (SELECT count(DISTINCT poc_id) FROM pairs p WHERE (a.arm IS NULL OR p.arm = a.arm) AND qualified) AS qualified_customers
  FROM arms a)
SELECT arm::INT AS arm, offered_customers::BIGINT AS offered_customers, redeemed_customers::BIGINT AS redeemed_customers,
       qualified_customers::BIGINT AS qualified_customers,
       CASE WHEN offered_customers > 0 THEN redeemed_customers / offered_customers END AS simple_rate,
       CASE WHEN offered_customers > 0 THEN qualified_customers / offered_customers END AS real_rate
FROM c
"""

VOLUME_BY_ARM_SQL = "WITH " + _PREPARED + """
SELECT a.arm,
  avg(total_volume) FILTER (WHERE redeemed) AS redeemed_mean, sum(total_volume) FILTER (WHERE redeemed) AS redeemed_total,
  avg(total_volume) FILTER (WHERE qualified) AS qualified_mean, sum(total_volume) FILTER (WHERE qualified) AS qualified_total,
  avg(total_volume) FILTER (WHERE NOT redeemed) AS unredeemed_mean, sum(total_volume) FILTER (WHERE NOT redeemed) AS unredeemed_total
FROM (VALUES (0), (1)) a(arm) LEFT JOIN pairs p ON p.arm = a.arm GROUP BY a.arm
"""

DISCOUNT_EFFICIENCY_SQL = "WITH " + _PREPARED + """
SELECT a.arm, avg(discount) AS mean_discount, sum(total_volume) AS redeemed_volume,
       sum(total_volume) / nullif(avg(discount), 0) AS efficiency
FROM (VALUES (0), (1)) a(arm) LEFT JOIN (SELECT * FROM pairs WHERE redeemed) p ON p.arm = a.arm GROUP BY a.arm
"""

PROMOTION_COST_SQL = "WITH " + _PREPARED + """
SELECT a.arm, sum(total_volume) AS qualified_volume, avg(discount) AS mean_discount,
       sum(total_volume) * avg(discount) AS cost
FROM (VALUES (0), (1)) a(arm) LEFT JOIN (SELECT * FROM pairs WHERE qualified) p ON p.arm = a.arm GROUP BY a.arm
"""

THRESHOLD_ATTAINABILITY_SQL = "WITH " + _PREPARED + """,
base AS (
  SELECT m.arm, avg(p.units) AS baseline_mean_units
  FROM purchases p JOIN (SELECT DISTINCT poc_id, arm FROM offers) m ON p.poc_id = m.poc_id
  WHERE p.order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-21' GROUP BY m.arm),
pr AS (
  SELECT arm, avg(min_qty) AS matched_mean_min_qty, avg(min_qty) FILTER (WHERE qualified) AS qualified_mean_min_qty,
         avg(units) FILTER (WHERE qualified) AS qualified_mean_units
  FROM pairs GROUP BY arm)
SELECT a.arm, base.baseline_mean_units, pr.matched_mean_min_qty, pr.qualified_mean_min_qty, pr.qualified_mean_units
FROM (VALUES (0), (1)) a(arm) LEFT JOIN base ON base.arm = a.arm LEFT JOIN pr ON pr.arm = a.arm
"""

OFFER_BALANCE_SQL = "WITH " + _PREPARED + """
SELECT a.arm, count(DISTINCT poc_id)::BIGINT AS customers, count(DISTINCT sku)::BIGINT AS skus,
       count(o.arm)::BIGINT AS offers,
       count(*) FILTER (WHERE discount = 2)::BIGINT AS discount_2_rows,
       count(*) FILTER (WHERE discount = 4)::BIGINT AS discount_4_rows,
       count(DISTINCT min_qty)::BIGINT AS distinct_min_qty,
       count(*) FILTER (WHERE min_qty > 18)::BIGINT AS high_min_qty_rows,
       count(DISTINCT poc_id) FILTER (WHERE min_qty > 18)::BIGINT AS high_min_qty_customers
FROM (VALUES (0), (1)) a(arm) LEFT JOIN offers o ON o.arm = a.arm GROUP BY a.arm
"""

PROMO_EXPERIMENT_REPORT_SQL = "WITH " + _PREPARED + """,
pf AS (SELECT quantile_cont(total_volume, 0.25) AS q1, quantile_cont(total_volume, 0.75) AS q3 FROM purchases),
of AS (SELECT quantile_cont(min_qty, 0.25) AS q1, quantile_cont(min_qty, 0.75) AS q3 FROM offers),
tp AS (SELECT p.* FROM purchases p, pf WHERE p.total_volume IS NULL
         OR p.total_volume BETWEEN pf.q1 - 3 * (pf.q3 - pf.q1) AND pf.q3 + 3 * (pf.q3 - pf.q1)),
tof AS (SELECT o.* FROM offers o, of WHERE o.min_qty IS NULL
         OR o.min_qty BETWEEN of.q1 - 3 * (of.q3 - of.q1) AND of.q3 + 3 * (of.q3 - of.q1)),
tpairs AS (
  SELECT p.poc_id, o.arm, o.discount, p.total_volume,
         coalesce(o.start_date <= p.order_date AND p.order_date <= o.end_date, false) AS redeemed,
         coalesce(o.start_date <= p.order_date AND p.order_date <= o.end_date, false)
           AND coalesce(o.min_qty <= p.units AND p.units <= o.max_qty, false) AS qualified
  FROM tp p JOIN tof o ON p.poc_id = o.poc_id AND p.sku = o.sku
  WHERE p.order_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-21'),
allpairs AS (SELECT poc_id, arm, discount, total_volume, redeemed, qualified FROM pairs),
sc AS (SELECT 'all' AS scenario, * FROM allpairs UNION ALL SELECT 'trimmed', * FROM tpairs),
grid AS (SELECT s.scenario, a.arm FROM (VALUES ('all'), ('trimmed')) s(scenario), (VALUES (0), (1), (NULL)) a(arm)),
cnt AS (
  SELECT g.scenario, g.arm::INT AS arm,
    (SELECT count(DISTINCT poc_id) FROM offers o WHERE g.arm IS NULL OR o.arm = g.arm)::BIGINT AS offered_customers,
    (SELECT count(DISTINCT poc_id) FROM sc WHERE sc.scenario = g.scenario AND (g.arm IS NULL OR sc.arm = g.arm) AND redeemed)::BIGINT AS redeemed_customers,
    (SELECT count(DISTINCT poc_id) FROM sc WHERE sc.scenario = g.scenario AND (g.arm IS NULL OR sc.arm = g.arm) AND qualified)::BIGINT AS qualified_customers,
    (SELECT sum(total_volume) * avg(discount) FROM sc WHERE sc.scenario = g.scenario AND (g.arm IS NULL OR sc.arm = g.arm) AND qualified) AS promotion_cost
  FROM grid g)
SELECT scenario, arm, offered_customers, redeemed_customers, qualified_customers,
       redeemed_customers / nullif(offered_customers, 0) AS simple_rate,
       qualified_customers / nullif(offered_customers, 0) AS real_rate, promotion_cost
FROM cnt
"""

ARM_RELATIVE_DIFFERENCE_SQL = "WITH " + _PREPARED + """,
rates AS (
  SELECT a.arm,
    (SELECT count(DISTINCT poc_id) FILTER (WHERE redeemed) FROM pairs p WHERE p.arm = a.arm)
      / nullif((SELECT count(DISTINCT poc_id) FROM offers o WHERE o.arm = a.arm), 0) AS simple_rate,
    (SELECT count(DISTINCT poc_id) FILTER (WHERE qualified) FROM pairs p WHERE p.arm = a.arm)
      / nullif((SELECT count(DISTINCT poc_id) FROM offers o WHERE o.arm = a.arm), 0) AS real_rate
  FROM (VALUES (0), (1)) a(arm)),
vols AS (
  SELECT a.arm,
    avg(total_volume) FILTER (WHERE redeemed) AS redeemed_mean, sum(total_volume) FILTER (WHERE redeemed) AS redeemed_total,
    avg(total_volume) FILTER (WHERE qualified) AS qualified_mean, sum(total_volume) FILTER (WHERE qualified) AS qualified_total,
    avg(total_volume) FILTER (WHERE NOT redeemed) AS unredeemed_mean,
    sum(total_volume) FILTER (WHERE NOT redeemed) AS unredeemed_total
  FROM (VALUES (0), (1)) a(arm) LEFT JOIN pairs p ON p.arm = a.arm GROUP BY a.arm),
m AS (SELECT * FROM rates JOIN vols USING (arm)),
l AS (UNPIVOT m ON simple_rate, real_rate, redeemed_mean, redeemed_total, qualified_mean, qualified_total,
      unredeemed_mean, unredeemed_total INTO NAME metric VALUE v),
names AS (SELECT unnest(['simple_rate', 'real_rate', 'redeemed_mean', 'redeemed_total', 'qualified_mean',
                         'qualified_total', 'unredeemed_mean', 'unredeemed_total']) AS metric),
w AS (SELECT n.metric, max(v) FILTER (WHERE arm = 1)::DOUBLE AS base_value,
             max(v) FILTER (WHERE arm = 0)::DOUBLE AS other_value
      FROM names n LEFT JOIN l ON l.metric = n.metric GROUP BY n.metric)
SELECT metric, base_value, other_value, (other_value - base_value) / nullif(base_value, 0) AS relative_difference FROM w
"""

PROMO_SALES_LIFT_SQL = "WITH " + _PREPARED + """,
bought AS (
  SELECT poc_id, sku, sum(CASE WHEN order_date >= DATE '2025-01-01' THEN total_volume ELSE -total_volume END) AS change
  FROM purchases WHERE order_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-21'
                    OR order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-21' GROUP BY ALL),
kinds AS (SELECT unnest(['offered', 'other', 'all']) AS products),
per AS (
  SELECT k.products, c.arm, c.poc_id, coalesce(sum(b.change) FILTER (WHERE k.products = 'all' OR (k.products = 'offered')
           = EXISTS (SELECT 1 FROM offers o WHERE o.poc_id = c.poc_id AND o.arm = c.arm AND o.sku = b.sku)), 0) AS change
  FROM kinds k, (SELECT DISTINCT poc_id, arm FROM offers) c LEFT JOIN bought b ON b.poc_id = c.poc_id GROUP BY ALL),
s AS (
  SELECT products, avg(change) FILTER (WHERE arm = 0) AS control_change, avg(change) FILTER (WHERE arm = 1) AS personalised_change,
         1.96 * sqrt(var_samp(change) FILTER (WHERE arm = 0) / count(*) FILTER (WHERE arm = 0)
                     + var_samp(change) FILTER (WHERE arm = 1) / count(*) FILTER (WHERE arm = 1)) AS margin
  FROM per GROUP BY products)
SELECT k.products, control_change, personalised_change, personalised_change - control_change AS lift,
       personalised_change - control_change - margin AS low, personalised_change - control_change + margin AS high
FROM kinds k LEFT JOIN s USING (products)
"""

REDEMPTION_BY_CUSTOMER_SIZE_SQL = "WITH " + _PREPARED + """,
size AS (SELECT o.poc_id, round(coalesce(sum(p.total_volume), 0), 9) AS size
         FROM (SELECT DISTINCT poc_id FROM offers) o
         LEFT JOIN purchases p ON p.poc_id = o.poc_id AND p.order_date < DATE '2025-12-01' GROUP BY o.poc_id),
tiers AS (SELECT poc_id, CASE (3 * (row_number() OVER (ORDER BY size, poc_id) - 1)) // (count(*) OVER ())
                           WHEN 0 THEN 'low' WHEN 1 THEN 'medium' ELSE 'high' END AS tier FROM size),
offered AS (SELECT tier, arm, count(DISTINCT poc_id) AS n FROM offers JOIN tiers USING (poc_id) GROUP BY ALL),
sold AS (SELECT tier, arm, count(DISTINCT poc_id) FILTER (WHERE redeemed) AS redeemed,
                count(DISTINCT poc_id) FILTER (WHERE qualified) AS qualified,
                avg(total_volume) FILTER (WHERE redeemed) AS mean, sum(total_volume) FILTER (WHERE redeemed) AS total
         FROM pairs JOIN tiers USING (poc_id) GROUP BY ALL)
SELECT t.tier, a.arm, coalesce(n, 0)::BIGINT AS offered_customers, coalesce(redeemed, 0)::BIGINT AS redeemed_customers,
       coalesce(qualified, 0)::BIGINT AS qualified_customers, coalesce(redeemed, 0) / nullif(n, 0) AS simple_rate,
       coalesce(qualified, 0) / nullif(n, 0) AS real_rate, mean AS redeemed_mean, total AS redeemed_total
FROM (VALUES ('low'), ('medium'), ('high')) t(tier), (VALUES (0), (1)) a(arm)
LEFT JOIN offered o ON o.tier = t.tier AND o.arm = a.arm LEFT JOIN sold s ON s.tier = t.tier AND s.arm = a.arm
"""
