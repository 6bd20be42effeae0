import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from assay.plans import ads
from assay.plans import training_log as tl
from assay.streaming import audience_scoring as scoring
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaussian_nb_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(ads.gaussian_nb_fit(spark, d), duck(d, ads.GAUSSIAN_NB_FIT_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_best_epoch_matches_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(tl.best_epoch(spark, d), duck(d, tl.BEST_EPOCH_SQL))


def test_early_stopping_example(spark):
    # Validation losses made up for the test; NaN never improves.
    losses = [1.0, 0.8, float("nan"), 0.8, 0.9, 0.85, 0.81, 0.7, 0.75]
    log = spark.createDataFrame([("r", "m", i + 1, 1.0, v) for i, v in enumerate(losses)],
                                "run_id string, model_name string, epoch int, loss double, val_loss double")
    r = tl.early_stopping(log, patience=5).first()
    assert (r.best_epoch, r.best_loss, r.stop_epoch, r.epochs) == (8, 0.7, 7, 9)


def test_ads_prep_laws(spark, sf001):
    p = ads.ads_data_prep(spark, sf001).toPandas()
    assert p.user_id.is_unique
    n = len(p)
    test = p[p.split == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for c, g in p.groupby("purchased"):
        assert abs((g.split == "test").sum() - 0.2 * len(g)) <= 1
    train = p[p.split == "train"]
    for c in ("age_z", "salary_z"):
        v = train[c].dropna()
        assert abs(v.mean()) < 1e-9 and abs(v.std(ddof=0) - 1) < 1e-9
    raw = duck(sf001, "SELECT DISTINCT * FROM ad_audience")
    m = raw.merge(p, on="user_id")
    assert (m.gender_male == (m.gender == "Male")).all()


def test_split_is_layout_independent(spark, sf001):
    from assay.operators.splits import stratified_split
    users = spark.read.parquet(f"{sf001}/ad_audience.parquet").distinct()
    a = {r.user_id: r.split for r in stratified_split(users, "user_id", "purchased").collect()}
    b = {r.user_id: r.split for r in stratified_split(users.repartition(13), "user_id", "purchased").collect()}
    assert a == b


def test_model_training_and_persistence(spark, sf001):
    res = {r.model: r for r in ads.purchase_model_training(spark, sf001).collect()}
    assert set(res) == {"logistic", "gaussian_nb"}
    assert all(r.f1 > 0.5 for r in res.values())
    assert sum(r.best for r in res.values()) == 1
    per = ads.model_persistence(spark, sf001).toPandas()
    assert len(per) > 0
    assert (per.prediction_before == per.prediction_after).all()
    assert np.allclose(per.probability_before, per.probability_after, rtol=1e-12, atol=0)


def test_logistic_matches_newton(spark, sf001):
    """MLlib's fit equals the optimum of summed log-loss + ||w||^2/2 (C = 1)."""
    p = ads.ads_data_prep(spark, sf001).na.drop().toPandas()
    tr = p[p.split == "train"]
    X = np.column_stack([tr.gender_male.astype(float), tr.age_z, tr.salary_z])
    y = tr.purchased.to_numpy(float)
    w, b = np.zeros(3), 0.0
    for _ in range(50):
        z = X @ w + b
        s = 1 / (1 + np.exp(-z))
        g = np.concatenate([X.T @ (s - y) + w, [np.sum(s - y)]])
        Xa = np.column_stack([X, np.ones(len(X))])
        H = Xa.T @ (Xa * (s * (1 - s))[:, None]) + np.diag([1, 1, 1, 0])
        step = np.linalg.solve(H, g)
        w, b = w - step[:3], b - step[3]
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    df = spark.createDataFrame(tr[["gender_male", "age_z", "salary_z", "purchased"]].astype(float))
    vec = VectorAssembler(inputCols=["gender_male", "age_z", "salary_z"], outputCol="features").transform(df)
    est = ads._candidates(len(tr))[0][1].setLabelCol("purchased")
    m = est.fit(vec)
    assert np.allclose(m.coefficients.toArray(), w, atol=1e-5) and abs(m.intercept - b) < 1e-5


def test_training_from_stored_sets(spark, sf001, tmp_path):
    folder = ads.train_purchase_models(spark, sf001)
    expected = {r.model: r for r in spark.read.parquet(f"{folder}/results").collect()}
    # Other order and number of files, same result.
    for part in ("train", "test"):
        ads.read_stored_set(spark, f"{folder}/{part}_csv").orderBy("salary_z").repartition(5).write.option(
            "header", True).csv(str(tmp_path / part))
    got = ads.train_from_folders(spark, str(tmp_path / "train"), str(tmp_path / "test")).collect()
    people = duck(sf001, "SELECT count(DISTINCT user_id) AS n FROM ad_audience").n[0]
    for r in got:
        assert r.accuracy == pytest.approx(expected[r.model].accuracy) and r.f1 == pytest.approx(expected[r.model].f1)
        assert r.best == expected[r.model].best
        assert (r.train_rows, r.test_rows) == (people - math.ceil(0.2 * people), math.ceil(0.2 * people))


@pytest.mark.parametrize("text", [
    "gender_male,age_z,purchased\ntrue,0.5,1\n",
    "gender_male,age_z,salary_z,bought\ntrue,0.5,0.5,1\n",
    "gender_male,age_z,salary_z,purchased\ntrue,young,0.5,1\n",
    "gender_male,age_z,salary_z,purchased\ntrue,0.5,0.5,0.7\n"])
def test_a_wrong_stored_set_is_refused(spark, tmp_path, text):
    (tmp_path / "set.csv").write_text(text)
    with pytest.raises(Exception):
        ads.read_stored_set(spark, str(tmp_path / "set.csv"))


def test_scoring_stream_can_be_cut_and_resumed(spark, sf001, tmp_path):
    folder = ads.train_purchase_models(spark, sf001)
    people = spark.read.parquet(f"{sf001}/ad_audience.parquet").distinct().orderBy("user_id").limit(300).collect()
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    # The second landing repeats some people of the first.
    for part in (people[:180], people[120:]):
        spark.createDataFrame(part, scoring.AUDIENCE_SCHEMA + ", purchased int").write.mode("append").parquet(landed)
        scoring.start_scoring(spark, landed, folder, out).awaitTermination()
    once = scoring.score_people(spark.read.parquet(landed).distinct(), folder)
    assert sorted(scoring.read_scores(spark, out).collect()) == sorted(once.where("reason IS NULL").drop("reason").collect())
    aside = spark.read.parquet(f"{out}/people").where("reason IS NOT NULL")
    assert aside.count() == sum(p.age is None or p.estimated_salary is None for p in people) > 0
    assert aside.where("probability IS NOT NULL OR prediction IS NOT NULL").isEmpty()


def test_streamed_scores_recognise_buyers(spark, sf001):
    got = scoring.audience_scoring_stream(spark, sf001).toPandas()
    raw = duck(sf001, "SELECT DISTINCT * FROM ad_audience WHERE age IS NOT NULL AND estimated_salary IS NOT NULL")
    m = got.merge(raw, on="user_id")
    assert len(m) == len(got) == len(raw)
    hits = ((m.prediction == 1) & (m.purchased == 1)).sum()
    assert 2 * hits / ((m.prediction == 1).sum() + (m.purchased == 1).sum()) > 0.5


def test_an_audience_stored_in_several_files_is_scored(spark, sf001, tmp_path):
    people = spark.read.parquet(f"{sf001}/ad_audience.parquet")
    people.repartition(3).write.parquet(str(tmp_path / "ad_audience.parquet"))
    got = scoring.audience_scoring_stream(spark, str(tmp_path))
    assert got.count() == people.where("age IS NOT NULL AND estimated_salary IS NOT NULL").select("user_id").distinct().count()
