"""Stay reports against a plain computation over the chart rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import UTC, datetime
from statistics import median, stdev

import pytest

from tidemark.functions.vocab import CHART_FEATURES
from tidemark.plans import reports


def test_stay_reports(spark, small_dir):
    stays = defaultdict(list)
    for r in spark.read.parquet(f"{small_dir}/chart_rows.parquet").collect():
        cells = [None if r[f] is None or math.isnan(r[f]) else r[f] for f in CHART_FEATURES]
        stays[r["icustayid"]].append((r["charttime"], r["bloc"], [(v is not None, v or 0.0) for v in cells], cells))
    found = {r["icustayid"]: r for r in reports.stay_reports(spark, small_dir).collect()}
    assert set(found) == set(stays)
    for stay, rows in stays.items():
        rows.sort(key=lambda r: r[:3])
        middle, report = rows[len(rows) // 2], found[stay]
        assert report["selected_time"] == datetime.fromtimestamp(middle[0], UTC).strftime("%Y-%m-%d %H:%M:%S")
        series = {f: [(r[0], r[3][i]) for r in rows if r[3][i] is not None] for i, f in enumerate(CHART_FEATURES)}
        assert [v["vital"] for v in report["vitals"]] == [f for f in CHART_FEATURES if series[f]]
        for v in report["vitals"]:
            values = [x for _, x in series[v["vital"]]]
            assert [(p["charttime"], p["value"]) for p in v["trend"]] == series[v["vital"]]
            assert v["value"] == middle[3][CHART_FEATURES.index(v["vital"])]
            want = (sum(values) / len(values), median(values), min(values), max(values))
            assert (v["mean"], v["median"], v["min"], v["max"]) == pytest.approx(want)
            assert v["std"] is None if len(values) == 1 else v["std"] == pytest.approx(stdev(values), abs=1e-9)
            assert f"| {v['vital']} | " in report["report"]
        assert str(int(stay)) in report["report"] and report["selected_time"] in report["report"]
