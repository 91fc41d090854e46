"""Forecasting benchmark: one forecaster per dataset, judged against repeating the last value.

The samples of the four datasets share one layout, so a single fit and a single evaluation cover
them all. The forecaster is linear per variable in a summary of the series' own history.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import three_way_split
from tidemark.operators import metrics
from tidemark.operators.regression import fit_linear, predicted
from tidemark.plans import activity, admissions, records, stations
from tidemark.session import input_key, input_path, reuse_or_write, table_path

INPUTS = ["last", "average", "readings", "silence", "season_sin", "season_cos"]
SOURCES = [records.TABLE, admissions.TABLE, activity.TABLE, stations.TABLE]
YEAR_MONTHS = 12


def _common(rows: DataFrame, dataset: str, series: Column, split: Column, variable: str = "variable",
            value: str = "value_scaled", season: Column | None = None) -> DataFrame:
    return rows.select(
        F.lit(dataset).alias("dataset"), series.cast("string").alias("series"), split.alias("split"),
        F.concat_ws("/", F.lit(dataset), F.col(variable).cast("string")).alias("variable"), "role",
        F.col("t_scaled").alias("t"), F.col(value).alias("value"), (F.lit(0.0) if season is None else season).alias("season"))


def benchmark_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """History and target readings of all four datasets in one layout.

    ``t`` is the scaled time and ``season`` the part of the year, which only climate stations know.
    """
    season = (F.col("t_local") + F.col("k")) / YEAR_MONTHS
    parts = [
        _common(records.physionet_samples(spark, base_dir), "physionet", F.col("record_id"), F.col("split")),
        _common(admissions.prepare_admission_samples(spark, base_dir), "mimic", F.col("hadm_id"), F.col("split")),
        _common(activity.activity_patch_samples(spark, base_dir), "activity", F.col("chunk_id"), F.col("split"), "var_idx"),
        _common(stations.station_patch_samples(spark, base_dir), "ushcn", F.concat_ws("/", "station_id", "k"),
                three_way_split(F.col("station_id").cast("string")), value="value", season=season)]
    return reduce(DataFrame.unionByName, parts)


def target_rows(samples: DataFrame) -> DataFrame:
    """One row per target reading with ``INPUTS`` from its series' history and ``last_known``, NULL without any.

    Without history a variable counts as staying at its mean over the training histories.
    """
    history = samples.filter(F.col("role") == "history")
    summary = history.groupBy("series", "variable").agg(
        F.max_by("value", "t").alias("last_known"), F.max("t").alias("last_t"), F.avg("value").alias("own"),
        F.log1p(F.count(F.lit(1))).alias("n"))
    usual = history.filter(F.col("split") == "train").groupBy("variable").agg(F.avg("value").alias("usual"))
    turn = 2 * math.pi * F.col("season")
    inputs = {"last": F.coalesce("last_known", "usual", F.lit(0.0)), "average": F.coalesce("own", "usual", F.lit(0.0)),
              "readings": F.coalesce("n", F.lit(0.0)), "silence": F.col("t") - F.coalesce("last_t", F.lit(0.0)),
              "season_sin": F.sin(turn), "season_cos": F.cos(turn) - 1}
    return (samples.filter(F.col("role") == "target").join(summary, ["series", "variable"], "left")
            .join(F.broadcast(usual), "variable", "left")
            .select("dataset", "split", "variable", F.col("value").alias("y"), "last_known",
                    *[c.alias(name) for name, c in inputs.items()]))


def benchmark_errors(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Macro errors per dataset and split of the forecasts and, as ``last_value_mse``, of the last known values."""
    keys = ["dataset", "split"]
    scored = (rows.filter(F.col("split").isin("val", "test")).join(F.broadcast(weights), "variable", "left")
              .withColumn("yhat", F.coalesce(predicted(INPUTS), "last")))
    errors = metrics.macro_errors(metrics.error_sums(scored, [*keys, "variable"]), keys)
    known = scored.filter(F.col("last_known").isNotNull())
    plain = metrics.macro_errors(metrics.error_sums(known, [*keys, "variable"], yhat="last_known"), keys)
    return (errors.join(plain.select(*keys, F.col("mse").alias("last_value_mse")), keys, "left")
            .select(*keys, F.col("n_rows").cast("long").alias("n_targets"), "mse", "rmse", "mae", "mape", "last_value_mse"))


def forecast_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the training series of all datasets and report errors on their validation and test series.

    The weights are one row per dataset and variable, written as a table for later scoring.
    """
    keys = [input_key(spark, input_path(base_dir, table)) for table in SOURCES]
    rows = reuse_or_write(lambda: target_rows(benchmark_samples(spark, base_dir)), spark, table_path(spark, "benchmark_targets", *keys))
    weights = reuse_or_write(lambda: fit_linear(rows.filter(F.col("split") == "train"), "variable", INPUTS, "y"),
                             spark, table_path(spark, "benchmark_forecasters", *keys))
    return benchmark_errors(rows, weights)
