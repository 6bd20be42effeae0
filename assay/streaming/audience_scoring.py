"""Scores people as they arrive with the stored purchase model that did best in training.

Every person is scored once: the stream keeps the ids it has seen in its state and the file sink
commits each batch whole, so a stopped run continues where it ended. On a cluster choose the RocksDB
state store, which keeps that state on disk.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assay.plans.ads import train_purchase_models, with_vector
from assay.session import run_folder
from assay.sources.models import check_signature, load_model

AUDIENCE_SCHEMA = "user_id bigint, gender string, age int, estimated_salary int"


def score_people(people: DataFrame, model_folder: str) -> DataFrame:
    """(user_id, model, probability, prediction, reason) of each person; batch or streaming.

    People without an age or a salary get a reason instead of a score.
    """
    spark = people.sparkSession
    winner = spark.read.parquet(f"{model_folder}/results").where("best").first()
    if winner is None:
        raise ValueError(f"no trained purchase model in {model_folder}")
    scaler = PipelineModel.load(f"{model_folder}/scaler")
    model, signature = load_model(spark, f"{model_folder}/models/{winner['model']}")
    # People who are set aside pass the model with neutral inputs; their score is dropped below.
    inputs = with_vector(scaler.transform(people).na.fill(0.0, ["age_z", "salary_z"]))
    check_signature(inputs, signature)
    reason = F.when(F.col("age").isNull(), "no age").when(F.col("estimated_salary").isNull(), "no salary")
    probability = F.when(reason.isNull(), vector_to_array("probability")[1])
    return model.transform(inputs).select(
        "user_id", F.lit(winner["model"]).alias("model"), probability.alias("probability"),
        (probability > 0.5).cast("int").alias("prediction"), reason.alias("reason"))


def start_scoring(spark: SparkSession, people_dir: str, model_folder: str, out: str, file_glob: str = "*.parquet",
                  available_now: bool = True) -> StreamingQuery:
    """Score the people landed in `people_dir` into Parquet under `out`, repeated people once.

    What matches `file_glob` can be files or folders of files, as Spark writes a table.
    """
    # A stream reads a single file only if its path is a pattern, so the name is put in braces.
    people = (spark.readStream.schema(AUDIENCE_SCHEMA).parquet(f"{people_dir.rstrip('/')}/{{{file_glob}}}")
              .dropDuplicates(["user_id"]))
    writer = (score_people(people, model_folder).writeStream.format("parquet").option("path", f"{out}/people")
              .option("checkpointLocation", f"{out}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """Scored people; those set aside are the rows of `<out>/people` with a reason."""
    return spark.read.parquet(f"{out}/people").where(F.col("reason").isNull()).drop("reason")


def audience_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is likely to buy after seeing the ad: the ad audience, streamed through the stored winning model."""
    out = run_folder(spark, "audience_scoring_stream")
    start_scoring(spark, data_dir, train_purchase_models(spark, data_dir), out, "ad_audience.parquet").awaitTermination()
    return read_scores(spark, out)
