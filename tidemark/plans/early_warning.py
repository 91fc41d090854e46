"""Mortality of a stay predicted once, from its first 24 hours alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparse import nan_to_null
from tidemark.functions.vocab import CHART_FEATURES, CHART_LABEL
from tidemark.models.logistic import saved_model, with_probabilities
from tidemark.operators.scaling import filled_z_scores, fit_standardizer
from tidemark.plans import charts, risk
from tidemark.session import input_key, input_path, reuse_or_write, table_path

FIRST_DAY_SECONDS = 86400
PENALTY = 1.0  # chosen by the AUC of the validation stays


def first_days(rows: DataFrame) -> DataFrame:
    """One row per stay: number of rows, mean of every vital and outcome within 24 hours of its first row."""
    starts = rows.groupBy("icustayid").agg(F.min("charttime").alias("start"))
    early = rows.join(starts, "icustayid").filter(F.col("charttime") < F.col("start") + FIRST_DAY_SECONDS)
    return early.groupBy("icustayid").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(CHART_LABEL).alias("label"), F.lit(1.0).alias("weight"),
        *[F.avg(nan_to_null(f)).alias(f) for f in CHART_FEATURES]).withColumn("split", risk.stay_split())


def predict_early_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance of death within 90 days of every stay, in percent, known one day after it began.

    The model learns from the stays of the training split and is saved with its scaler. Later
    rows, ids and outcomes play no part in a prediction. Without any training stay it is 50.
    """
    key = input_key(spark, input_path(base_dir, charts.TABLE))
    stays = reuse_or_write(lambda: first_days(charts.chart(spark, base_dir)), spark, table_path(spark, "first_days", key))
    training = stays.filter(F.col("split") == "train")
    if training.isEmpty():
        return stays.select("icustayid", "split", "n_rows", F.lit(50.0).alias("mortality_pct"))
    scaler = reuse_or_write(lambda: fit_standardizer(training, CHART_FEATURES), spark, table_path(spark, "first_day_scaler", key))
    stays = stays.withColumn("x", filled_z_scores(CHART_FEATURES, scaler.collect()))
    model = saved_model(stays.filter(F.col("split") == "train"), table_path(spark, "early_mortality", key, PENALTY), PENALTY)
    return with_probabilities(stays, model, 2).select(
        "icustayid", "split", "n_rows", F.round(100 * F.col("p")[1], 4).alias("mortality_pct"))
