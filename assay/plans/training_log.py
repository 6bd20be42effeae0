"""Training histories of sequence models: best epoch and early-stopping point per run.

A run's epochs form one window partition (bounded by its epoch count), so every
run is analysed in parallel with running minimums instead of a Python loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.session import read_table

PATIENCE = 5


def early_stopping(log: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per run: epochs logged, best epoch and loss, and the epoch where training halts.

    A null or NaN validation loss never improves. An epoch improves when its loss is
    strictly below every earlier loss; training halts at the `patience`-th consecutive
    epoch without improvement, or at the last epoch.
    """
    rows = log.distinct()
    loss = F.when(~F.isnan("val_loss"), F.col("val_loss"))
    w = Window.partitionBy("run_id").orderBy("epoch")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    marked = (rows.select("run_id", "model_name", "epoch", loss.alias("loss"))
              .withColumn("pos", F.row_number().over(w))
              .withColumn("prev_best", F.min("loss").over(earlier)))
    improved = F.col("loss").isNotNull() & (F.col("prev_best").isNull() | (F.col("loss") < F.col("prev_best")))
    marked = marked.withColumn("last_improved", F.coalesce(
        F.max(F.when(improved, F.col("pos"))).over(upto), F.lit(0)))
    waited = F.col("pos") - F.col("last_improved")
    per_run = marked.groupBy("run_id").agg(
        F.max("model_name").alias("model_name"),
        F.count_distinct("epoch").cast("int").alias("epochs"),
        F.min_by(F.struct("epoch", "loss"),
                 F.when(F.col("loss").isNotNull(), F.struct("loss", "epoch"))).alias("best"),
        F.min(F.when(waited >= patience, F.col("epoch"))).alias("stop"),
        F.max("epoch").alias("last"),
        F.count("loss").alias("numeric"))
    has = F.col("numeric") > 0
    return per_run.select(
        "run_id", "model_name", "epochs",
        F.when(has, F.col("best.epoch")).cast("int").alias("best_epoch"),
        F.when(has, F.col("best.loss")).alias("best_loss"),
        F.when(has, F.coalesce("stop", "last")).cast("int").alias("stop_epoch"))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best validation epoch and early-stopping epoch (patience five) of every run."""
    return early_stopping(read_table(spark, data_dir, "epoch_log"))


BEST_EPOCH_SQL = """
WITH r AS (SELECT DISTINCT * FROM epoch_log),
m AS (SELECT run_id, model_name, epoch, CASE WHEN NOT isnan(val_loss) THEN val_loss END AS loss,
             row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS pos FROM r),
p AS (SELECT *, min(loss) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS prev_best FROM m),
i AS (SELECT *, coalesce(max(CASE WHEN loss IS NOT NULL AND (prev_best IS NULL OR loss < prev_best) THEN pos END)
                  OVER (PARTITION BY run_id ORDER BY epoch ROWS UNBOUNDED PRECEDING), 0) AS last_improved FROM p),
g AS (SELECT run_id, max(model_name) AS model_name, count(DISTINCT epoch)::INT AS epochs,
             arg_min(epoch, (loss, epoch)) FILTER (WHERE loss IS NOT NULL) AS be,
             min(loss) AS bl, min(epoch) FILTER (WHERE pos - last_improved >= 5) AS stop, max(epoch) AS last,
             count(loss) AS numeric FROM i GROUP BY run_id)
SELECT run_id, model_name, epochs, CASE WHEN numeric > 0 THEN be END::INT AS best_epoch,
       CASE WHEN numeric > 0 THEN bl END AS best_loss,
       CASE WHEN numeric > 0 THEN coalesce(stop, last) END::INT AS stop_epoch FROM g
"""
