"""Every job that has a SQL statement of its result must agree with it, run in DuckDB.

Runs on the smallest table set and on the odd-rows set (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from oracle import duck_connection


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [d for d in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(d)]


@pytest.fixture(scope="module", params=_dirs(), ids=lambda d: os.path.basename(d))
def table_set(request):
    return request.param, duck_connection(request.param)


@pytest.mark.parametrize("role", ["target", "history"])
def test_padded_sequences_match_a_brute_force(spark, small_dir, role):
    from tidemark.functions.vocab import RECORD_VARIABLES_SORTED
    from tidemark.plans import records as rec

    samples = rec.physionet_samples(spark, small_dir)
    job = rec.pad_target_sequences if role == "target" else rec.pad_history_sequences
    got = {r["record_id"]: r for r in job(spark, small_dir).collect()}
    cells = {}
    for r in samples.filter(samples.role == role).collect():
        cells.setdefault(r["record_id"], {}).setdefault(r["t_scaled"], {})[r["variable"]] = r["value_scaled"]
    longest = max((len(v) for v in cells.values()), default=0)
    assert set(got) == {r["record_id"] for r in samples.select("record_id").distinct().collect()}
    for rid, row in got.items():
        times = sorted(cells.get(rid, {}))
        assert row["n_tp"] == len(times) and len(row["tt"]) == longest
        assert row["tt"] == times + [0.0] * (longest - len(times))
        for i, t in enumerate(times):
            assert row["vals"][i] == [cells[rid][t].get(n, 0.0) for n in RECORD_VARIABLES_SORTED]
            assert row["mask"][i] == [int(n in cells[rid][t]) for n in RECORD_VARIABLES_SORTED]
        assert all(v == [0.0] * 41 for v in row["vals"][len(times):])
