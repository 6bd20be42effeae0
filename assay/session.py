"""Session helpers and the shared folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.assay.output.dir"


def local_session(app: str = "assay", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for scripts and tests (UTC, adaptive execution, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """Root of the shared folder for written tables and checkpoints.

    `spark.assay.output.dir` wins; otherwise the folder the cluster names in
    `spark.checkpoint.dir`; otherwise the SQL warehouse folder.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        root = f"{ckpt.rstrip('/')}/assay" if ckpt else None
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/assay"
    ensure_checkpoint_dir(spark, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> None:
    """Give the context a reliable checkpoint folder when the cluster names none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{(root or shared_root(spark)).rstrip('/')}/checkpoints")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never overwrite each other."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """One input table: `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
