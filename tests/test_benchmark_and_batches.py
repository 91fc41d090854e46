"""Training batches, activity and early-mortality models and the forecasting benchmark, on small tables."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.functions.vocab import CHART_FEATURES, RECORD_VARIABLES_SORTED, SENSOR_TAGS
from tidemark.operators.regression import fit_linear
from tidemark.plans import activity_model, batches, benchmark, early_warning, records


def test_training_batches(spark, small_dir):
    samples = records.physionet_samples(spark, small_dir)
    size = 7
    members, history, horizon = defaultdict(set), defaultdict(list), defaultdict(lambda: defaultdict(dict))
    for r in samples.orderBy("t").collect():
        members[r["split"]].add(r["record_id"])
        v = RECORD_VARIABLES_SORTED.index(r["variable"])
        if r["role"] == "history":
            history[r["record_id"], r["patch_ids"][0], v].append((r["t_scaled"], r["value_scaled"]))
        else:
            horizon[r["record_id"]][r["t_scaled"]][v] = r["value_scaled"]
    found = {r["record_id"]: r for r in batches.training_batches(samples, size).collect()}
    seen = 0
    for split, ids in members.items():
        order = sorted(ids, key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
        for at in range(0, len(order), size):
            batch = order[at:at + size]
            slots = max((len(p) for (i, _, _), p in history.items() if i in batch), default=0)
            if not slots:
                assert not set(batch) & set(found)
                continue
            length = max(len(horizon[i]) for i in batch)
            for i in batch:
                row, seen = found[i], seen + 1
                want = np.zeros((3, 3, slots, 41))
                for p in range(3):
                    for v in range(41):
                        for s, (t, value) in enumerate(history.get((i, p, v), [])):
                            want[:, p, s, v] = t, value, 1
                assert (row["split"], row["batch_id"]) == (split, at // size)
                got = [np.array(row[c]) for c in ("observed_tp", "observed_data", "observed_mask")]
                assert np.array_equal(np.array(got), want)
                times = sorted(horizon[i])
                assert row["tp_to_predict"] == times + [0.0] * (length - len(times))
                assert len(row["data_to_predict"]) == len(row["mask_predicted_data"]) == length
                for k, t in enumerate(times):
                    assert row["data_to_predict"][k] == [horizon[i][t].get(v, 0.0) for v in range(41)]
                    assert row["mask_predicted_data"][k] == [int(v in horizon[i][t]) for v in range(41)]
    assert seen == len(found)


def test_exported_batches_have_small_row_groups(spark, small_dir):
    files = batches.export_training_batches(spark, small_dir.replace("sf0.001", "sf0.01")).inputFiles()
    found = [pq.read_metadata(path.removeprefix("file://")) for path in files]
    assert max(meta.num_rows for meta in found) > records.BATCH_RECORDS
    assert all(meta.row_group(i).num_rows <= records.BATCH_RECORDS for meta in found for i in range(meta.num_row_groups))


def test_positions_around_a_half_second(spark):
    rows = spark.createDataFrame([("a", 100, 0, 1.0), ("a", 700, 0, 4.0), ("a", 1600, 0, 9.0), ("a", 100, 5, 2.0)],
                                 "record_id string, t long, var_idx int, value double")
    found = {r["block"]: r for r in activity_model.positions(rows).collect()}
    assert found[0]["channel_0"] == 2.5 and found[2]["channel_0"] == 6.5 and found[3]["channel_0"] == 9.0
    assert found[0]["channel_5"] == 2.0 and found[0]["channel_1"] is None


def sensor_lines(spark, folder, labels):
    """Made-up sessions in which every activity has its own height of the tags."""
    draw, rows = random.Random(5), []
    for s in range(12):
        for i in range(300):
            name = labels[i // 100 % len(labels)]
            rows.append((f"A{s:02d}", SENSOR_TAGS[i % 4], 10 ** 7 * 60 + i * 500_000, "", 0.0, 0.0,
                         labels.index(name) + draw.gauss(0, 0.1), name))
    spark.createDataFrame(rows, "record_id string, tag_id string, tick long, date_text string, x double, y double, z double, "
                                "label string").write.parquet(f"{folder}/sensor_lines.parquet")


def test_activity_classifier(spark, tmp_path):
    sensor_lines(spark, tmp_path, ["walking", "lying", "jumping"])  # the last one belongs to no class
    found = activity_model.train_activity_classifier(spark, str(tmp_path)).collect()
    assert sum(r["n_sessions"] for r in found) == 12 and sum(r["n_points"] for r in found) == 12 * 200
    for r in found:
        assert r["accuracy"] > 0.95 and r["baseline_accuracy"] == 0.5 and 0 < r["log_loss"] < 0.3


def test_activity_classifier_without_any_class(spark, tmp_path):
    sensor_lines(spark, tmp_path, ["jumping"])
    assert activity_model.train_activity_classifier(spark, str(tmp_path)).collect() == []


def test_early_mortality_ignores_later_rows(spark, tmp_path):
    draw, rows = random.Random(9), []
    for stay in range(300):
        died = stay % 3 == 0
        for block in range(10):  # made-up vitals: those who die start with a high lactate, later rows are noise
            cells = [draw.gauss(0, 1) if block < 6 else 1e6 * draw.random() for _ in CHART_FEATURES]
            if block < 6:
                cells[CHART_FEATURES.index("lactate")] += 3 * died
            cells[0] = math.nan if block % 2 else None
            rows.append((float(stay), 1e9 + 14400 * block, block, *cells, float(died)))
    names = ", ".join(f"{f} double" for f in CHART_FEATURES)
    chart = spark.createDataFrame(rows, f"icustayid double, charttime double, bloc int, {names}, mortality_90d double")
    chart.write.parquet(f"{tmp_path}/all/chart_rows.parquet")
    chart.filter("bloc < 6").write.parquet(f"{tmp_path}/early/chart_rows.parquet")
    whole, early = ({r["icustayid"]: r for r in early_warning.predict_early_mortality(spark, f"{tmp_path}/{d}").collect()}
                    for d in ("all", "early"))
    assert len(whole) == 300 and all(r["n_rows"] == 6 for r in whole.values())
    assert all(r["mortality_pct"] == pytest.approx(early[s]["mortality_pct"], abs=1e-3) for s, r in whole.items())
    test = [r for r in whole.values() if r["split"] == "test"]
    died, lived = ([r["mortality_pct"] for r in test if (r["icustayid"] % 3 == 0) is d] for d in (True, False))
    assert np.mean([a > b for a in died for b in lived]) > 0.9


def test_benchmark_errors(spark):
    """Made-up series that return half way to 1 after their last value; one target has no history."""
    draw, rows = random.Random(2), []
    for i in range(200):
        split, last = ["train", "train", "val", "test"][i % 4], draw.random()
        rows += [("d", str(i), split, "d/v", "history", 0.1, draw.random(), 0.0), ("d", str(i), split, "d/v", "history", 0.2, last, 0.0),
                 ("d", str(i), split, "d/v", "target", 0.3, (1 + last) / 2, 0.0)]
    rows.append(("d", "alone", "test", "d/v", "target", 0.3, 0.5, 0.0))
    samples = spark.createDataFrame(rows, "dataset string, series string, split string, variable string, role string, t double, "
                                          "value double, season double")
    targets = benchmark.target_rows(samples)
    weights = fit_linear(targets.filter(F.col("split") == "train"), "variable", benchmark.INPUTS, "y")
    found = {r["split"]: r for r in benchmark.benchmark_errors(targets, weights).collect()}
    plain = [(r[6] - rows[k - 1][6]) ** 2 for k, r in enumerate(rows[:-1]) if r[4] == "target" and r[2] == "test"]
    assert found["test"]["last_value_mse"] == pytest.approx(np.mean(plain), rel=1e-6)
    assert found["val"]["mse"] < 1e-4 < found["val"]["last_value_mse"] and found["test"]["n_targets"] == 51
