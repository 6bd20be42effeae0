"""Saving fitted pipelines together with the input signature they expect.

A saved model is a folder holding the MLlib `PipelineModel` and a one-row
signature table (ordered column names and Spark SQL types). Loading returns both,
and `check_signature` refuses input with a missing or differently typed column.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def save_model(model: PipelineModel, path: str, signature: list[tuple[str, str]]) -> None:
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(signature),)], "signature string").write.mode("overwrite").parquet(
        f"{path}/signature")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[tuple[str, str]]]:
    sig = json.loads(spark.read.parquet(f"{path}/signature").first()["signature"])
    return PipelineModel.load(f"{path}/model"), [tuple(x) for x in sig]


def signature_of(df: DataFrame, columns: list[str]) -> list[tuple[str, str]]:
    types = dict(df.dtypes)
    return [(c, types[c]) for c in columns]


def check_signature(df: DataFrame, signature: list[tuple[str, str]]) -> None:
    types = dict(df.dtypes)
    for name, type_ in signature:
        if name not in types:
            raise ValueError(f"input lacks column {name!r} ({type_})")
        if types[name] != type_:
            raise ValueError(f"column {name!r} is {types[name]}, expected {type_}")
