"""Ad-purchase classifier: data preparation, two candidate models, persistence.

Preparation de-duplicates users, encodes gender, splits 80/20 keeping class
shares (seeded hash order, reproducible on any layout) and standardises age and
salary with training-set mean and population standard deviation. The fitted
scaler is an MLlib `SQLTransformer` holding those constants, so scaler and
classifier persist together as one `PipelineModel`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.operators.features import population_stats
from assay.operators.splits import stratified_split
from assay.session import read_table, run_folder, shared_root
from assay.sources.files import write_csv
from assay.sources.models import check_signature, load_model, save_model, signature_of

RAW_INPUT = ["gender", "age", "estimated_salary"]
MODEL_INPUT = ["gender_male", "age_z", "salary_z"]
STORED_SET = "gender_male boolean, age_z double, salary_z double, purchased int"
SEED = 42


def gender_male(col: str = "gender"):
    """True only for the exact label 'Male'; null is false."""
    return F.col(col).eqNullSafe("Male")


def scaler_stage(stats: dict) -> SQLTransformer:
    """Fitted scaler: raw gender/age/salary -> gender_male, age_z, salary_z."""
    def z(col: str) -> str:
        m, s = stats[col]
        if m is None or not s:
            return "CAST(NULL AS DOUBLE)"
        return f"(CAST({col} AS DOUBLE) - {m!r}) / {s!r}"
    return SQLTransformer(statement=(
        "SELECT *, (gender <=> 'Male') AS gender_male, "
        f"{z('age')} AS age_z, {z('estimated_salary')} AS salary_z FROM __THIS__"))


def prepare(audience: DataFrame) -> tuple[DataFrame, SQLTransformer]:
    """(prepared rows with split, fitted scaler)."""
    users = audience.distinct()
    split = stratified_split(users, "user_id", "purchased", 0.2, SEED).cache()
    stats = population_stats(split.where(F.col("split") == "train"), ["age", "estimated_salary"])
    scaler = scaler_stage(stats)
    prepared = scaler.transform(split).select("user_id", "gender_male", "age_z", "salary_z", "purchased", "split")
    return prepared, scaler


def store_sets(prepared_and_scaler: tuple[DataFrame, SQLTransformer]) -> str:
    """Write prepared rows, train and test CSVs, the scaler and split counts; returns their folder."""
    prepared, scaler = prepared_and_scaler
    spark = prepared.sparkSession
    folder = run_folder(spark, "ads_data_prep")
    prepared.write.parquet(f"{folder}/prepared")
    prepared = spark.read.parquet(f"{folder}/prepared")
    for part in ("train", "test"):
        write_csv(prepared.where(F.col("split") == part).drop("user_id", "split"), f"{folder}/{part}_csv")
    PipelineModel(stages=[scaler]).write().overwrite().save(f"{folder}/scaler")
    (prepared.groupBy("split", "purchased").agg(F.count("*").alias("rows"))
     .write.parquet(f"{folder}/split_counts"))
    return folder


def ads_data_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ad data with split; writes train/test CSVs, the scaler and split counts."""
    folder = store_sets(prepare(read_table(spark, data_dir, "ad_audience")))
    return spark.read.parquet(f"{folder}/prepared")


def _candidates(n_train: int) -> list[tuple[str, object]]:
    # L2 logistic regression with C = 1: MLlib minimises mean log-loss + regParam/2 * ||w||^2,
    # so regParam = 1 / (C * n) gives the same optimum as summed log-loss + ||w||^2 / 2.
    logistic = LogisticRegression(featuresCol="features", labelCol="purchased", regParam=1.0 / max(n_train, 1),
                                  elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12)
    bayes = NaiveBayes(featuresCol="features", labelCol="purchased", modelType="gaussian")
    return [("logistic", logistic), ("gaussian_nb", bayes)]


def with_vector(df: DataFrame) -> DataFrame:
    numeric = df.withColumn("gender_male", F.col("gender_male").cast("double"))
    return VectorAssembler(inputCols=MODEL_INPUT, outputCol="features").transform(numeric)


def scores(pred: DataFrame) -> tuple[float | None, float | None]:
    """Accuracy and class-1 F1 (0 when there are no true positives)."""
    r = pred.agg(
        F.count("*").alias("n"),
        F.count_if(F.col("prediction") == F.col("purchased")).alias("hit"),
        F.count_if((F.col("prediction") == 1) & (F.col("purchased") == 1)).alias("tp"),
        F.count_if((F.col("prediction") == 1) & (F.col("purchased") != 1)).alias("fp"),
        F.count_if((F.col("prediction") != 1) & (F.col("purchased") == 1)).alias("fn")).first()
    if not r["n"]:
        return None, None
    f1 = 0.0 if r["tp"] == 0 else 2 * r["tp"] / (2 * r["tp"] + r["fp"] + r["fn"])
    return r["hit"] / r["n"], f1


def compare_models(train: DataFrame, test: DataFrame, folder: str) -> DataFrame:
    """Fit both models on prepared training rows, score them on test rows and mark the best F1.

    Rows with a null feature are left out. Each fitted model is saved under `folder` with its
    input signature, and the run's parameters and metrics join the shared run table.
    """
    spark = train.sparkSession
    train = with_vector(train.na.drop(subset=MODEL_INPUT)).cache()
    test = with_vector(test.na.drop(subset=MODEL_INPUT)).cache()
    run_id = uuid.uuid4().hex[:12]
    results = []
    for name, estimator in _candidates(train.count()):
        try:
            model = estimator.fit(train)
            acc, f1 = scores(model.transform(test))
            save_model(PipelineModel(stages=[model]), f"{folder}/models/{name}", signature_of(train, ["features"]))
        except Exception as exc:
            # A candidate that fails is reported with null metrics; the others still run.
            acc, f1, model = None, None, None
            print(f"model {name} failed: {exc}")
        params = {} if model is None else {p.name: str(v) for p, v in model.extractParamMap().items()}
        results.append((name, acc, f1, params))
    train.unpersist()
    test.unpersist()
    best = None
    for i, (_, _, f1, _) in enumerate(results):
        if f1 and (best is None or f1 > results[best][2]):
            best = i
    runs = spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), name, acc, f1, i == best, params)
         for i, (name, acc, f1, params) in enumerate(results)],
        "run_id string, logged_at timestamp, model string, accuracy double, f1 double, best boolean, "
        "params map<string,string>")
    runs.write.mode("append").parquet(f"{shared_root(spark)}/purchase_model_runs")
    return spark.createDataFrame([(name, acc, f1, i == best) for i, (name, acc, f1, _) in enumerate(results)],
                                 "model string, accuracy double, f1 double, best boolean")


def train_purchase_models(spark: SparkSession, data_dir: str) -> str:
    """Prepare the ad data and compare both models; returns the folder with the stored sets, the
    scaler, the fitted models and the comparison (`results`)."""
    folder = store_sets(prepare(read_table(spark, data_dir, "ad_audience")))
    prepared = spark.read.parquet(f"{folder}/prepared")
    compare_models(prepared.where(F.col("split") == "train"), prepared.where(F.col("split") == "test"),
                   folder).write.parquet(f"{folder}/results")
    return folder


def purchase_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression and Gaussian naive Bayes, score on test rows, pick the best F1."""
    return spark.read.parquet(f"{train_purchase_models(spark, data_dir)}/results")


def read_stored_set(spark: SparkSession, path: str) -> DataFrame:
    """A training or test set from its header-CSV files; any other header or value type is an error.

    The rows are cached and counted here, so a bad file fails before anything is fitted.
    """
    stored = (spark.read.schema(STORED_SET).option("header", True).option("enforceSchema", False)
              .option("mode", "FAILFAST").csv(path).cache())
    stored.count()
    return stored


def train_from_folders(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Compare the purchase models using the stored sets alone; one row per model with both row counts."""
    train, test = read_stored_set(spark, train_path), read_stored_set(spark, test_path)
    result = compare_models(train, test, run_folder(spark, "train_from_stored_sets"))
    return result.select("model", F.lit(train.count()).cast("bigint").alias("train_rows"),
                         F.lit(test.count()).cast("bigint").alias("test_rows"), "accuracy", "f1", "best")


def train_from_stored_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and store the ad data as CSV, then train as a second task that sees only those files."""
    folder = store_sets(prepare(read_table(spark, data_dir, "ad_audience")))
    return train_from_folders(spark, f"{folder}/train_csv", f"{folder}/test_csv")


def gaussian_nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and per-class mean and population variance of each feature."""
    users = read_table(spark, data_dir, "ad_audience").distinct().na.drop(subset=["age", "estimated_salary"])
    feats = users.select("purchased", gender_male().cast("double").alias("gender_male"),
                         F.col("age").cast("double").alias("age"),
                         F.col("estimated_salary").cast("double").alias("estimated_salary"))
    total = feats.count()
    names = ["gender_male", "age", "estimated_salary"]
    per = feats.groupBy("purchased").agg(
        (F.count("*") / F.lit(total)).alias("prior"),
        *[F.avg(c).alias(f"m_{c}") for c in names], *[F.var_pop(c).alias(f"v_{c}") for c in names])
    return per.select("purchased", "prior", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"), F.col(f"v_{c}").alias("variance"))
        for c in names]))).select("purchased", "feature", "prior", "mean", "variance")


def model_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaler + logistic model, save with the raw-input signature, reload in a new
    session, and score every test user with both copies."""
    users = read_table(spark, data_dir, "ad_audience").distinct()
    split = stratified_split(users, "user_id", "purchased", 0.2, SEED).cache()
    train = split.where(F.col("split") == "train")
    scaler = scaler_stage(population_stats(train, ["age", "estimated_salary"]))
    cast = SQLTransformer(statement="SELECT *, CAST(gender_male AS DOUBLE) AS gender_male_d FROM __THIS__")
    assemble = VectorAssembler(inputCols=["gender_male_d", "age_z", "salary_z"], outputCol="features",
                               handleInvalid="skip")
    usable = scaler.transform(train).na.drop(subset=MODEL_INPUT)
    n_train = usable.count()
    logistic = _candidates(n_train)[0][1]
    pipeline = Pipeline(stages=[scaler, cast, assemble, logistic]).fit(train)
    signature = signature_of(users, RAW_INPUT)
    path = f"{run_folder(spark, 'model_persistence')}/logistic"
    save_model(pipeline, path, signature)

    test = split.where(F.col("split") == "test").select("user_id", *RAW_INPUT)
    fresh = spark.newSession()
    loaded, sig = load_model(fresh, path)
    check_signature(test, sig)
    from pyspark.ml.functions import vector_to_array
    before = pipeline.transform(test).select(
        "user_id", F.col("prediction").cast("int").alias("prediction_before"),
        vector_to_array("probability")[1].alias("probability_before"))
    after = loaded.transform(test).select(
        "user_id", F.col("prediction").cast("int").alias("prediction_after"),
        vector_to_array("probability")[1].alias("probability_after"))
    return before.join(after, "user_id").select("user_id", "prediction_before", "prediction_after",
                                                "probability_before", "probability_after")


# ---------------------------------------------------------------- reference SQL (DuckDB)

GAUSSIAN_NB_FIT_SQL = """
WITH u AS (SELECT DISTINCT * FROM ad_audience),
f AS (SELECT purchased, (gender IS NOT DISTINCT FROM 'Male')::DOUBLE AS gender_male, age::DOUBLE AS age,
             estimated_salary::DOUBLE AS estimated_salary FROM u WHERE age IS NOT NULL AND estimated_salary IS NOT NULL),
g AS (SELECT purchased, count(*) / (SELECT count(*) FROM f) AS prior,
             avg(gender_male) AS m1, var_pop(gender_male) AS v1, avg(age) AS m2, var_pop(age) AS v2,
             avg(estimated_salary) AS m3, var_pop(estimated_salary) AS v3 FROM f GROUP BY purchased)
SELECT purchased, 'gender_male' AS feature, prior, m1 AS mean, v1 AS variance FROM g
UNION ALL SELECT purchased, 'age', prior, m2, v2 FROM g
UNION ALL SELECT purchased, 'estimated_salary', prior, m3, v3 FROM g
"""
