"""Jobs over per-epoch training logs (``run_history``).

Restarted runs re-log their last epochs, so a (run, epoch) pair is first reduced to one row. The
best epoch is the first epoch with the lowest validation MSE; patience decides early stopping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_input

TABLE = "run_history"
PATIENCE = 10
CONFIG_COLUMNS = ["dataset", "history", "patch_size", "stride", "lr"]
TEST_METRICS = ["test_mse", "test_rmse", "test_mae", "test_mape"]


def distinct_epochs(history: DataFrame) -> DataFrame:
    """One row per (run, epoch); re-logged copies are identical, so any one is kept."""
    return history.dropDuplicates(["run_id", "epoch"])


def best_epochs(history: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per run: first lowest-validation epoch, its test metrics, epoch counts and stopping state.

    A single aggregate per run picks the best epoch with ``min_by`` over (val_mse, epoch), so a
    later tie never replaces an earlier best and no window or self-join is needed.
    """
    epochs = distinct_epochs(history)
    order = F.struct(F.col("val_mse"), F.col("epoch"))
    agg = epochs.groupBy("run_id").agg(
        F.min("dataset").alias("dataset"), F.min("seed").alias("seed"),
        *[F.min(c).alias(f"_cfg_{c}") for c in CONFIG_COLUMNS if c != "dataset"],
        F.count(F.lit(1)).alias("n_epochs"),
        F.min_by("epoch", order).alias("best_epoch"),
        F.min_by("val_mse", order).alias("best_val_mse"),
        *[F.min_by(m, order).alias(m) for m in TEST_METRICS],
        F.max("epoch").alias("last_epoch"),
        F.sum("epoch_seconds").alias("train_seconds"))
    return agg.withColumn("early_stopped", (F.col("last_epoch") - F.col("best_epoch")) >= patience)


BEST_EPOCH_SQL = f"""
WITH e AS (SELECT DISTINCT ON (run_id, epoch) * FROM run_history)
SELECT run_id, min(dataset) AS dataset, min(seed) AS seed, count(*) AS n_epochs,
       arg_min(epoch, (val_mse, epoch)) AS best_epoch, min(val_mse) AS best_val_mse,
       arg_min(test_mse, (val_mse, epoch)) AS test_mse, arg_min(test_rmse, (val_mse, epoch)) AS test_rmse,
       arg_min(test_mae, (val_mse, epoch)) AS test_mae, arg_min(test_mape, (val_mse, epoch)) AS test_mape,
       max(epoch) AS last_epoch, max(epoch) - arg_min(epoch, (val_mse, epoch)) >= {PATIENCE} AS early_stopped,
       sum(epoch_seconds) AS train_seconds
FROM e GROUP BY run_id
"""

BEST_EPOCH_COLUMNS = ["run_id", "dataset", "seed", "n_epochs", "best_epoch", "best_val_mse", *TEST_METRICS,
                      "last_epoch", "early_stopped", "train_seconds"]


def best_epoch(spark: SparkSession, base_dir: str, patience: int = PATIENCE) -> DataFrame:
    """Best epoch, its test metrics and whether patience stopped the run, per training run."""
    return best_epochs(read_input(spark, base_dir, TABLE), patience).select(*BEST_EPOCH_COLUMNS)


SEED_METRIC_SUMMARY_SQL = f"""
WITH e AS (SELECT DISTINCT ON (run_id, epoch) * FROM run_history),
b AS (SELECT run_id, min(dataset) AS dataset, min(history) AS history, min(patch_size) AS patch_size,
             min(stride) AS stride, min(lr) AS lr, count(*) AS n_epochs, sum(epoch_seconds) AS train_seconds,
             arg_min(test_mse, (val_mse, epoch)) AS test_mse, arg_min(test_mae, (val_mse, epoch)) AS test_mae
      FROM e GROUP BY run_id)
SELECT dataset, history, patch_size, stride, lr, count(*) AS n_runs,
       avg(test_mse) AS mean_test_mse, stddev_samp(test_mse) AS sd_test_mse,
       avg(test_mae) AS mean_test_mae, stddev_samp(test_mae) AS sd_test_mae,
       sum(train_seconds) / sum(n_epochs) AS mean_epoch_seconds
FROM b WHERE test_mse IS NOT NULL GROUP BY ALL
"""


def seed_metric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset and configuration: mean and sample deviation over seeds of best test MSE/MAE."""
    best = best_epochs(read_input(spark, base_dir, TABLE)).filter(F.col("test_mse").isNotNull())
    best = best.select("dataset", *[F.col(f"_cfg_{c}").alias(c) for c in CONFIG_COLUMNS if c != "dataset"],
                       "test_mse", "test_mae", "train_seconds", "n_epochs")
    return best.groupBy(*CONFIG_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("test_mse").alias("mean_test_mse"), F.stddev_samp("test_mse").alias("sd_test_mse"),
        F.avg("test_mae").alias("mean_test_mae"), F.stddev_samp("test_mae").alias("sd_test_mae"),
        (F.sum("train_seconds") / F.sum("n_epochs")).alias("mean_epoch_seconds"))
