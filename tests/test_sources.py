"""Raw-file readers on small files written by the tests, including odd lines."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidemark.sources.charts import read_chart_csv
from tidemark.sources.records import read_record_files, record_observations, quarantined_lines


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_record_files_parse_merge_and_quarantine(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up record files with an empty name, an unknown name, a repeat at one time and 48:00
    _write(f"{root}/set-a/140001.txt", "Time,Parameter,Value\n00:00,RecordID,140001\n00:00,Age,54\n"
                                       "00:00,Height,-1\n00:30,HR,80\n00:30,HR,90\n01:10,,3\n01:10,hr,70\n"
                                       "48:00,Temp,1e-5\n")
    _write(f"{root}/set-b/140002.txt", "Time,Parameter,Value\r\n00:00,RecordID,140002\r\n24:00,MAP,75.5\r\n")
    lines = read_record_files(spark, [f"{root}/set-a", f"{root}/set-b"])
    got = {(r["record_id"], r["t"], r["variable"]): (r["value"], r["n_lines"])
           for r in record_observations(lines).collect()}
    assert got == {("140001", 0.0, "Age"): (54.0, 1), ("140001", 0.0, "Height"): (-1.0, 1),
                   ("140001", 0.5, "HR"): (85.0, 2), ("140001", 48.0, "Temp"): (1e-5, 1),
                   ("140002", 24.0, "MAP"): (75.5, 1)}
    sets = {r["record_id"]: r["set_name"] for r in lines.select("record_id", "set_name").distinct().collect()}
    assert sets == {"140001": "set-a", "140002": "set-b"}
    assert [(r["record_id"], r["line_no"], r["parameter"]) for r in quarantined_lines(lines).collect()] == [
        ("140001", 7, "hr")]


def test_chart_csv_requires_id_column(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{root}/ok.csv", "icustayid,charttime,hr\n200010.0,5000004000,80\n200010.0,5000018400,\n")
    _write(f"{root}/bad.csv", "stay,charttime,hr\n1,2,3\n")
    df = read_chart_csv(spark, f"{root}/ok.csv", ["icustayid", "hr"])
    assert df.columns == ["icustayid", "hr"] and df.count() == 2
    with pytest.raises(ValueError):
        read_chart_csv(spark, f"{root}/bad.csv")


def test_wide_export_csv_pairs_and_ingest(spark):
    from tidemark.functions.timeparse import duration_to_hours
    from tidemark.sources.wide import merged_observations, read_wide_csv, value_mask_pairs

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up admission export: unsorted rows, a repeated time, a real 0 with mask 1, a mask of 2
    _write(f"{root}/adm.csv", ",HADM_ID,TIME_STAMP,Value0,Mask0,Value1,Mask1\n"
                              "0,7,1 days 01:30:00,5.0,1,0.0,1\n"
                              "1,7,0 days 00:00:00,3.0,1,9.0,0\n"
                              "2,7,1 days 01:30:00,7.0,1,4.0,2\n")
    df = read_wide_csv(spark, f"{root}/adm.csv", "HADM_ID", index_col="_c0")
    pairs = value_mask_pairs(df)
    assert pairs == [("value_0", "mask_0"), ("value_1", "mask_1")] and "row_idx" in df.columns
    obs = {(r["t"], r["variable"]): (r["value"], r["n_rows"])
           for r in merged_observations(df, "hadm_id", duration_to_hours("time_stamp"), pairs).collect()}
    assert obs == {(25.5, "value_0"): (6.0, 2), (25.5, "value_1"): (0.0, 1), (0.0, "value_0"): (3.0, 1)}
