"""Turns a raw corpus into training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir), works on all documents that the stage before kept and
returns a table. `run` writes every stage's table to the shared folder and reads it again, so a
stage that fails can be repeated from the last written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assay.llm.bpe import encode_documents
from assay.llm.mixing import take_mix
from assay.llm.near_copies import keep_one_of_each_group
from assay.llm.passages import remove_repeated_passages
from assay.llm.quality import keep_good_documents
from assay.session import read_table, run_folder

STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_each_group),
    ("passages", remove_repeated_passages),
    ("mixing", take_mix),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded corpus."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
