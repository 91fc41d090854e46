"""Forecaster, variable graph, cycles, embeddings and imputation, against NumPy on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.operators.periodic import strongest_cycles
from tidemark.operators.windows import linear_grid
from tidemark.plans import forecaster, imputation, records


def test_linear_grid(spark):
    row = spark.range(1).select(linear_grid(24, 48, 10).alias("a"), linear_grid(5, 9, 1).alias("b")).first()
    assert row["a"] == pytest.approx(np.linspace(24, 48, 10)) and row["b"] == [5.0]


def test_forecasts_at_observed_times_are_those_that_are_evaluated(spark, small_dir):
    out = forecaster.forecast_at_query_times(spark, small_dir, n_times=25)
    samples = records.physionet_samples(spark, small_dir)
    n = samples.filter("split = 'test'").select("record_id").distinct().count()
    assert out.count() == n * 41 * 25 and out.filter(F.col("yhat").isNull() | F.isnan("yhat")).count() == 0
    known = forecaster.scored_targets(spark, small_dir).filter("split = 'test'").withColumnRenamed("yhat", "scored")
    both = out.join(known, ["record_id", "variable", "t"])
    assert both.count() > 0 and both.filter(F.abs(F.col("yhat") - F.col("scored")) > 1e-9).count() == 0
    errors = {r["split"]: r for r in forecaster.train_forecaster(spark, small_dir).collect()}
    assert set(errors) == {"val", "test"} and all(math.isfinite(r["mse"]) for r in errors.values())


def test_a_daily_cycle_is_found_in_uneven_samples(spark):
    draw = random.Random(5)
    times = [draw.uniform(0, 400) for _ in range(80)]
    rows = [("day", t, 5 + 2 * math.sin(2 * math.pi * t / 24) - math.cos(2 * math.pi * t / 24)) for t in times]
    rows += [("flat", t, 1.0) for t in times] + [("short", t, t) for t in times[:9]] + [("whole", float(t), draw.random()) for t in range(30)]
    found = strongest_cycles(spark.createDataFrame(rows, "name string, t double, value double"), ["name"], list(range(2, 49)))
    found = {r["name"]: r for r in found.collect()}
    assert set(found) == {"day", "whole"} and found["whole"]["period"] > 2  # period 2 has no unique fit on whole times
    day = found["day"]
    assert day["period"] == 24 and day["share"] == pytest.approx(1)
    assert (day["sin_coef"], day["cos_coef"], day["amplitude"]) == pytest.approx((2, -1, 5 ** 0.5))


def test_a_stay_over_several_ranges_is_imputed_as_in_one(spark):
    from tidemark.functions.vocab import CHART_FEATURES

    draw = random.Random(6)
    rows = [(float(stay), float(t), t, *[draw.choice([None, float("nan"), draw.random(), draw.random()]) for _ in CHART_FEATURES])
            for stay, n in ((1, 300), (2, 5), (3, 1)) for t in range(n)]  # the first stay holds nearly all rows
    table = spark.createDataFrame(rows, "icustayid double, charttime double, bloc int, " + ", ".join(f"{f} double" for f in CHART_FEATURES))
    before, results = spark.conf.get("spark.sql.shuffle.partitions"), []
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            context = imputation.cell_context(table)
            results.append(sorted(tuple(r) for r in imputation.impute(context, imputation.fit_imputer(context)).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(results[0]) == len(rows) and np.allclose(np.array(results[0]), np.array(results[1]))
