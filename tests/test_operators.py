"""Worked cases of the operators on small rows built by the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions import timeparse
from tidemark.functions.hashing import hash_bucket, three_way_split
from tidemark.operators import metrics, scaling
from tidemark.operators.merge import last_reading, merge_readings
from tidemark.operators.quantiles import exact_quantiles
from tidemark.operators.ranking import global_rank
from tidemark.operators.windows import (explode_chunks, extent_chunk_count, n_patches, patch_ids,
                                        span_chunk_count)


def test_merge_mean_count_and_last(spark):
    df = spark.createDataFrame([("a", 0.0, "HR", 1, 80.0), ("a", 0.0, "HR", 2, 90.0), ("a", 0.0, "HR", 3, 100.0),
                                ("a", 0.0, "HR", 3, 100.0)], "id string, t double, variable string, line int, value double")
    merged = merge_readings(df, ["id", "t", "variable"], line_cols=["line"]).collect()[0]
    assert merged["value"] == 90.0 and merged["n_lines"] == 3
    assert last_reading(df, ["id", "t", "variable"], "line").collect()[0]["value"] == 100.0


def test_quantize_halves_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "t double")
    got = [r[0] for r in df.select(timeparse.quantize("t", 1.0)).collect()]
    assert got == [0.0, 2.0, 2.0]
    assert [r[0] for r in df.select(timeparse.quantize("t", None)).collect()] == [0.5, 1.5, 2.5]


def test_text_parsers(spark):
    df = spark.createDataFrame([("48:00", "1 days 01:30:00", " 200010.0 ", 639126715374170000, 639126715374120000)],
                               "clock string, dur string, id string, tick long, origin long")
    r = df.select(timeparse.clock_to_hours("clock").alias("h"), timeparse.duration_to_hours("dur").alias("d"),
                  timeparse.canonical_id("id").alias("c"), timeparse.ticks_to_ms("tick", "origin").alias("ms"),
                  timeparse.subject_index(F.lit("C01")).alias("p")).collect()[0]
    assert r["h"] == 48.0 and r["d"] == 25.5 and r["c"] == "200010" and r["ms"] == 5 and r["p"] == 2
    # a zero inside the id stays
    assert df.select(timeparse.canonical_id(F.lit("200100"))).collect()[0][0] == "200100"


def test_epoch_text_is_utc(spark):
    df = spark.createDataFrame([(0.0,), (86400.5,)], "s double")
    assert [r[0] for r in df.select(timeparse.epoch_seconds_to_text("s")).collect()] == [
        "1970-01-01 00:00:00", "1970-01-02 00:00:00"]


def test_minmax_and_max_scaling(spark):
    df = spark.createDataFrame([(20.0, 10.0, 30.0), (40.0, 10.0, 30.0), (5.0, 5.0, 5.0), (6.0, 5.0, 5.0)],
                               "value double, vmin double, vmax double")
    got = [r[0] for r in df.select(scaling.minmax_scaled()).collect()]
    assert got[:2] == [0.5, 1.5] and got[2] == 0.0 and math.isclose(got[3], 1e8)
    assert math.isclose(df.select(scaling.max_scaled()).collect()[0][0], 1 / 3)
    back = df.select(scaling.minmax_inverse(scaling.minmax_scaled())).collect()
    assert back[0][0] == 20.0 and back[1][0] == 40.0


def test_standardizer_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    stats = {r["feature"]: r for r in scaling.fit_standardizer(df, ["a", "b"]).collect()}
    z = [(x - stats["a"]["mean"]) / stats["a"]["std"] for x in (1.0, 2.0, 3.0)]
    assert [round(v, 6) for v in z] == [-1.224745, 0.0, 1.224745]
    assert stats["b"]["std"] == 1.0


def _patches(spark, ts, h, p, s):
    df = spark.createDataFrame([(float(t),) for t in ts], "t double")
    return [sorted(r[0]) for r in df.select(patch_ids(F.col("t"), h, p, s)).collect()]


def test_patch_assignment(spark):
    assert n_patches(24, 8, 4) == 5
    assert _patches(spark, [0, 4, 8, 23.5, 24], 24, 8, 4) == [[0], [0, 1], [1, 2], [4], []]
    assert n_patches(24, 5, 7) == 4
    assert _patches(spark, [6], 24, 5, 7) == [[]]


def _chunks(spark, ts, end, h, w, k_count):
    df = spark.createDataFrame([(i, float(t)) for i, t in enumerate(ts)], "i int, t double")
    out = explode_chunks(df, "t", F.lit(float(end)), h, w, F.lit(k_count)).groupBy("i").agg(
        F.array_sort(F.collect_list("k")).alias("ks"))
    got = {r["i"]: r["ks"] for r in out.collect()}
    return [got.get(i, []) for i in range(len(ts))]


def test_chunks_by_extent(spark):
    k = spark.range(1).select(extent_chunk_count(F.lit(5000.0), 3000, 1000)).collect()[0][0]
    assert k == 2
    assert _chunks(spark, [1000, 4000, 5000], 5000, 3000, 1000, k) == [[0, 1], [1], [1]]
    k0 = spark.range(1).select(extent_chunk_count(F.lit(3000.0), 3000, 1000)).collect()[0][0]
    assert k0 == 0 and _chunks(spark, [1000], 3000, 3000, 1000, k0) == [[]]


def test_chunks_over_span(spark):
    k = span_chunk_count(48, 24, 1)
    assert k == 24
    assert _chunks(spark, [0, 25, 48], 48, 24, 1, k) == [[0], list(range(1, 24)), [23]]


def test_hash_split_is_stable_and_total(spark):
    ids = spark.range(2000).select(F.col("id").cast("string").alias("id"))
    a = ids.select("id", three_way_split("id").alias("s"))
    shares = {r["s"]: r["count"] for r in a.groupBy("s").count().collect()}
    assert set(shares) == {"train", "val", "test"} and sum(shares.values()) == 2000
    assert 0.5 < shares["train"] / 2000 < 0.7
    b = ids.repartition(7).select("id", three_way_split("id").alias("s"))
    assert a.exceptAll(b).count() == 0
    buckets = ids.select(hash_bucket("id").alias("h")).agg(F.min("h"), F.max("h")).collect()[0]
    assert buckets[0] >= 0 and buckets[1] <= 99


def test_global_rank_matches_sorted_order(spark):
    rows = [(i, (i * 37) % 101) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v int")
    ranked = global_rank(df, ["v", "id"], "r", n_ranges=5).collect()
    expected = {rid: pos + 1 for pos, (rid, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert {r["id"]: r["r"] for r in ranked} == expected


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (1, 2, 3, 4)] + [("b", 7.0), ("c", None)],
                               "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "g", "v", {"p25": 0.25, "p50": 0.5}).collect()}
    assert got["a"]["p50"] == 2.5 and got["a"]["p25"] == 1.75 and got["a"]["n"] == 4
    assert got["b"]["p50"] == 7.0
    assert "c" not in got


def test_macro_errors_are_not_pooled(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 2.0, 2.0), ("a", 0.0, 1.0), ("b", -4.0, -2.0)],
                               "variable string, y double, yhat double").withColumn("g", F.lit(1))
    sums = metrics.error_sums(df, ["g", "variable"])
    r = metrics.macro_errors(sums, ["g"]).collect()[0]
    assert round(r["mse"], 6) == 2.333333 and round(r["rmse"], 6) == 1.527525 and round(r["mae"], 6) == 1.333333
    assert round(r["mape"], 6) == 0.0 and round(r["mape_abs"], 6) == 0.5
    per_var = df.groupBy("g", "variable").agg(F.avg((F.col("yhat") - F.col("y")) ** 2).alias("m"))
    e = metrics.entity_reduce(per_var, ["g"], "m", 3, "mse").collect()[0]
    assert round(e["mse"], 6) == 1.555556


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([("r", 0.1, 0), ("r", 0.4, 0), ("r", 0.4, 1), ("r", 0.8, 1), ("s", 0.3, 1)],
                               "run string, score double, label int")
    got = {r["run"]: r for r in metrics.exact_auc(df, "run").collect()}
    assert got["r"]["auc"] == 0.875 and got["s"]["auc"] is None and got["s"]["n_neg"] == 0


@pytest.mark.parametrize("logits,label,expected", [([0.0, 0.0], 1, math.log(2)), ([1000.0, 0.0], 0, 0.0)])
def test_log_sum_exp_cross_entropy(spark, logits, label, expected):
    df = spark.createDataFrame([(logits,)], "l array<double>")
    loss = df.select(metrics.log_sum_exp(F.col("l")) - F.element_at("l", label + 1)).collect()[0][0]
    assert math.isclose(loss, expected, abs_tol=1e-9)


def test_binary_cross_entropy_is_stable(spark):
    df = spark.createDataFrame([(800.0, 1.0), (-800.0, 0.0), (0.0, 1.0)], "z double, y double")
    got = [r[0] for r in df.select(metrics.binary_cross_entropy(F.col("z"), F.col("y"))).collect()]
    assert got[0] == 0.0 and got[1] == 0.0 and math.isclose(got[2], math.log(2))


def test_describe_text_counts_unique_and_top_with_ties_to_smallest(spark):
    from tidemark.operators.describe import describe_text

    df = spark.createDataFrame([("b", "x"), ("a", "x"), ("b", None), ("a", "y"), (None, "y")], "u string, v string")
    got = {r["column_name"]: r for r in describe_text(df, ["u", "v"]).collect()}
    assert (got["u"]["n"], got["u"]["unique"], got["u"]["top"], got["u"]["freq"]) == (4, 2, "a", 2)
    assert (got["v"]["n"], got["v"]["unique"], got["v"]["top"], got["v"]["freq"]) == (4, 2, "x", 2)


def test_lag_with_and_without_seed(spark):
    from tidemark.operators.windows import with_lag

    df = spark.createDataFrame([("a", 1.0, 10.0), ("a", 2.0, 20.0), ("b", 1.0, 5.0)], "k string, t double, v double")
    plain = {(r["k"], r["t"]): r["prev_v"] for r in with_lag(df, ["k"], "t", ["v"]).collect()}
    assert plain == {("a", 1.0): None, ("a", 2.0): 10.0, ("b", 1.0): None}
    seeded = {(r["k"], r["t"]): r["prev_v"] for r in with_lag(df, ["k"], "t", ["v"], seeds={"v": F.lit(-1.0)}).collect()}
    assert seeded == {("a", 1.0): -1.0, ("a", 2.0): 10.0, ("b", 1.0): -1.0}


def test_subsample_by_count_and_fraction_keeps_whole_time_points(spark):
    from tidemark.plans.records import subsample_points

    rows = [("r", float(t), v, 1.0) for t in range(7) for v in ("HR", "Temp")] + [("s", 0.0, "HR", 1.0)]
    obs = spark.createDataFrame(rows, "record_id string, t double, variable string, value double")
    for amount, expected in ((3, {"r": 3, "s": 1}), (0.5, {"r": 3})):
        kept = subsample_points(obs, amount)
        per = {r["record_id"]: r for r in kept.groupBy("record_id").agg(
            F.countDistinct("t").alias("n_t"), F.count("*").alias("n")).collect()}
        assert {k: v["n_t"] for k, v in per.items()} == expected
        assert all(v["n"] == 2 * v["n_t"] for k, v in per.items() if k == "r")
        assert sorted(subsample_points(obs, amount).collect()) == sorted(kept.collect())


def test_quantiles_and_auc_of_a_group_that_spans_many_ranges(spark):
    rng = np.random.default_rng(5)
    scores = {"large": rng.integers(0, 3000, 5000) / 7.0, "small": rng.integers(0, 4, 9) * 1.0}
    labels = {g: (rng.random(len(v)) < 0.3).astype(int) for g, v in scores.items()}
    labels["small"][:2] = 0, 1
    df = spark.createDataFrame([(g, float(s), int(y)) for g in scores for s, y in zip(scores[g], labels[g])],
                               "g string, score double, label int")
    quantiles = {r["g"]: r for r in exact_quantiles(df, "g", "score", {"p10": 0.1, "p50": 0.5, "p99": 0.99}).collect()}
    areas = {r["g"]: r["auc"] for r in metrics.exact_auc(df, "g").collect()}
    for g, values in scores.items():
        assert quantiles[g]["n"] == len(values)
        assert [quantiles[g][p] for p in ("p10", "p50", "p99")] == pytest.approx(np.quantile(values, [0.1, 0.5, 0.99]))
        positive, negative = values[labels[g] == 1][:, None], values[labels[g] == 0][None, :]
        assert areas[g] == pytest.approx(((positive > negative) + 0.5 * (positive == negative)).mean())
