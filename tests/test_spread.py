"""Shuffles of large tables get more tasks as rows grow; checked with few rows a task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators import spread
from tidemark.operators.lengths import series_lengths
from tidemark.operators.merge import merge_readings
from tidemark.plans import evaluation, records


@pytest.fixture(autouse=True)
def few_rows_per_task(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)


def shuffle_tasks(df) -> set[int]:
    """Numbers of tasks of the shuffles that ``df`` asks for itself."""
    return {int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().executedPlan().toString())}


def chart_lines(spark, folder) -> str:
    """Made-up lines of 20 records with 10 readings each."""
    spark.range(200).select(
        F.floor(F.col("id") / 10).cast("string").alias("record_id"), F.lit("set-a").alias("set_name"),
        F.col("id").cast("int").alias("line_no"), F.format_string("%02d:00", F.col("id") % 10).alias("time_text"),
        F.lit("HR").alias("parameter"), F.col("id").cast("double").alias("value")).write.parquet(f"{folder}/chart_events.parquet")
    return str(folder)


def test_merge(spark):
    readings = spark.range(300).selectExpr("id", "0.0 AS t", "id AS line", "1.0 AS value")
    assert shuffle_tasks(merge_readings(readings, ["id", "t"], ["line"])) == {30}
    assert shuffle_tasks(merge_readings(readings, ["id", "t"])) == {30}


def test_series_lengths(spark):
    found = series_lengths(spark.range(300).selectExpr("id % 3 AS id", "id AS t"), ["id"], "t", 150)
    assert shuffle_tasks(found) == {30} and {(r["history_len"], r["target_len"]) for r in found.collect()} == {(50, 50)}


def test_quality_report(spark, tmp_path):
    report = records.observation_quality_report(spark, chart_lines(spark, tmp_path))
    assert shuffle_tasks(report) == {20} and report.first()["n_records"] == 20


def test_aligned_timeline(spark, tmp_path):
    aligned = records.align_record_timeline(spark, chart_lines(spark, tmp_path))
    assert shuffle_tasks(aligned) == {20} and aligned.agg(F.sum("mask")).first()[0] == 200


def test_forecast_table(spark, tmp_path):
    spark.range(300).selectExpr("'fc' AS run_id", "string(id) AS record_id", "'HR' AS variable", "24.0D AS t", "1.0D AS y", "2.0D AS yhat",
                                "0 AS draw").write.parquet(f"{tmp_path}/forecasts.parquet")
    table = evaluation.export_forecast_table(spark, str(tmp_path))
    assert len(table.inputFiles()) > 20 and table.filter("HR = 2").count() == 300


def test_shared_timelines(spark):
    readings = spark.range(300).selectExpr("id % 2 AS batch", "string(id % 6) AS record_id", "id AS t", "'HR' AS variable", "1.0 AS value")
    found = records.shared_timelines(readings, "batch", ["HR"])
    assert shuffle_tasks(found) == {30} and (found.count(), found.agg(F.sum("mask")).first()[0]) == (900, 300)
    assert len(re.findall(r"REPARTITION_BY_NUM", found._jdf.queryExecution().executedPlan().toString())) == 2  # timelines and readings


def test_time_points(spark):
    samples = spark.range(300).selectExpr("string(id % 6) AS record_id", "id / 300 AS t_scaled", "'HR' AS variable", "1.0D AS value_scaled",
                                          "IF(id < 150, 'history', 'target') AS role")
    found = records.time_points(samples, "history")
    assert 30 in shuffle_tasks(found) and [len(r["pts"]) for r in found.collect()] == [25] * 6


def test_batch_members(spark, tmp_path):
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    aligned = records.align_batch_timelines(spark, chart_lines(spark, tmp_path))
    plan = aligned._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(record_id#\d+, 20\), REPARTITION_BY_NUM", plan) and aligned.agg(F.sum("mask")).first()[0] == 200


def test_padding_is_copied(spark):
    samples = spark.createDataFrame([("a", 0.1, "HR", 1.0, "history"), ("a", 0.2, "HR", 2.0, "history"), ("b", 0.3, "HR", 3.0, "history"),
                                     ("c", 0.9, "HR", 4.0, "target")], "record_id string, t_scaled double, variable string, value_scaled double, role string")
    padded = records.padded_sequences(samples, "history")
    found = {r["record_id"]: (r["n_tp"], r["tt"], [sum(v) for v in r["vals"]], [sum(m) for m in r["mask"]]) for r in padded.collect()}
    assert found == {"a": (2, [0.1, 0.2], [1.0, 2.0], [1, 1]), "b": (1, [0.3, 0.0], [3.0, 0.0], [1, 0]), "c": (0, [0.0, 0.0], [0.0, 0.0], [0, 0])}
    assert "slice(no_vals" in padded._jdf.queryExecution().optimizedPlan().toString()
