"""Linear fits per group, the forecaster built on them, and repaired edge cases of the record and stream jobs."""

from __future__ import annotations

import hashlib
import math
import os
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.timeparse import canonical_id, epoch_seconds_to_text
from tidemark.operators.regression import fit_linear
from tidemark.plans import charts, evaluation, imputation, records
from tidemark.session import input_version, tables_dir


def test_linear_fit_recovers_the_coefficients_of_each_group(spark):
    rows = [(g, float(a), float(b), float(c0 + c1 * a + c2 * b)) for g, (c0, c1, c2) in {"x": (1, 2, -3), "y": (0, 0.5, 4)}.items()
            for a in range(5) for b in range(7)]
    found = fit_linear(spark.createDataFrame(rows, "g string, a double, b double, y double"), "g", ["a", "b"], "y", 1e-9)
    weights = {r["g"]: r["weights"] for r in found.collect()}
    assert weights["x"] == pytest.approx([1, 2, -3], abs=1e-5) and weights["y"] == pytest.approx([0, 0.5, 4], abs=1e-5)


def test_cut_out_run_starts_between_the_margins(spark):
    base = tempfile.mkdtemp(prefix="run-")
    sizes = {15: 20, 16: 20, 17: 60}
    lines = [(f"{size}{i:03d}", "set-a", p, f"{p:02d}:00", "HR", float(p))
             for size, count in sizes.items() for i in range(count) for p in range(size)]
    spark.createDataFrame(lines, "record_id string, set_name string, line_no int, time_text string, parameter string, "
                                 "value double").write.parquet(f"{base}/chart_events.parquet")
    left = defaultdict(set)
    for r in records.cut_out_timepoints(spark, base).collect():
        left[r["record_id"]].add(int(r["t"]))
    starts = defaultdict(set)
    for record, kept in left.items():
        size = int(record[:2])
        gone = sorted(set(range(size)) - kept)
        assert gone == (list(range(gone[0], gone[0] + 5)) if size > 15 else [])
        starts[size] |= set(gone[:1])
    assert starts == {15: set(), 16: {5}, 17: {5, 6}}


def test_times_and_ids_do_not_depend_on_zone_or_kind_of_space(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = [5000004000.0, 1710054000.0, 1710057600.0, 1730613600.0, 1730617200.0, 0.0]
        rows = spark.createDataFrame([(s,) for s in seconds], "s double").select("s", epoch_seconds_to_text("s").alias("t"))
        found = {r["s"]: r["t"] for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[1710057600.0] == "2024-03-10 08:00:00" and found[1730613600.0] == "2024-11-03 06:00:00"
    assert found[0.0] == "1970-01-01 00:00:00" and found[5000004000.0] == "2128-06-11 10:00:00"
    ids = spark.createDataFrame([("\t200010.0\n",), (" 200010 ",)], "i string").select(canonical_id("i").alias("i"))
    assert {r["i"] for r in ids.collect()} == {"200010"}


def test_a_file_added_in_a_partition_folder_changes_the_version(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/t.parquet"
    spark.range(3).withColumn("day", F.lit(1)).write.partitionBy("day").parquet(path)
    first = input_version(spark, path)
    assert input_version(spark, path) == first
    spark.range(2).coalesce(1).write.mode("append").parquet(f"{path}/day=1")
    assert input_version(spark, path) != first


def test_missing_shared_folder_is_an_error():
    class Session:
        class conf:  # a session that names no shared folder
            get = staticmethod(lambda name, default=None: default)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        tables_dir(Session)


def test_sketched_quartiles_are_close_in_rank(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/chart_rows.parquet")
    found = {r["feature"]: r for r in charts.approx_chart_quartiles(spark, small_dir).collect()}
    for feature in ("hr", "glucose", "age"):
        values = np.array([r[0] for r in table.select(feature).collect() if r[0] is not None and r[0] == r[0]])
        assert found[feature]["n"] == len(values)
        for name, p in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            q = found[feature][name]
            assert (values < q).mean() - 0.01 <= p <= (values <= q).mean() + 0.01


def test_sketched_record_counts_are_close(spark, small_dir):
    seen, lines = defaultdict(set), Counter()
    for r in spark.read.parquet(f"{small_dir}/chart_events.parquet").select("parameter", "record_id").collect():
        seen[r["parameter"]].add(r["record_id"])
        lines[r["parameter"]] += 1
    found = records.approx_record_counts_per_variable(spark, small_dir).collect()
    assert found
    for r in found:
        assert r["n_lines"] == lines[r["variable"]]
        assert r["approx_records"] == pytest.approx(len(seen[r["variable"]]), rel=0.05)


def test_poisson_likelihood_of_a_worked_case(spark):
    base = tempfile.mkdtemp(prefix="run-")
    # made-up log intensities: 1, 2 and 1 events an hour at three query times; readings at the first two
    rows = [("a", "r", "HR", t, y, math.log(rate), 0) for t, y, rate in [(24.0, 0.1, 1.0), (25.0, 0.2, 2.0), (27.0, None, 1.0)]]
    spark.createDataFrame(rows, "run_id string, record_id string, variable string, t double, y double, yhat double, "
                                "draw int").write.parquet(f"{base}/forecasts.parquet")
    found = evaluation.poisson_loglik(spark, base).first()
    assert found["loglik"] == pytest.approx((math.log(1) + math.log(2) - (1.5 + 3.0)) / 41)


def test_imputation_restores_hidden_cells_better_than_the_mean(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r["feature"]: r for r in imputation.evaluate_chart_imputation(spark, base).collect()}
    cells = spark.read.parquet(f"{base}/chart_rows.parquet").select("icustayid", "charttime", "hr").collect()
    digests = [hashlib.md5(f"42:{int(i)}:{int(t)}:hr".encode()).hexdigest() for i, t, v in cells if v is not None and v == v]
    assert found["hr"]["n_hidden"] == sum(int(d[:8], 16) % 100 < 10 for d in digests)
    ratios = [r["rmse"] / r["mean_fill_rmse"] for r in found.values() if r["mean_fill_rmse"]]
    assert sum(ratios) / len(ratios) < 1 and all(r["mae"] <= r["rmse"] + 1e-9 for r in found.values())
