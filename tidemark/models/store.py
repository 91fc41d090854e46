"""Model tables: named weight arrays and small parameter records written as Parquet.

Weights are written through Spark, so they land in the shared folder every executor and later
scoring job can read. A weight table has one row per array (name, shape, values); it is
parameter-sized, never data-sized.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import SparkSession

from tidemark.session import path_has_success

WEIGHTS_SCHEMA = "name string, shape array<int>, dtype string, data binary"


def write_arrays(spark: SparkSession, arrays: dict[str, np.ndarray], path: str) -> None:
    """Write named arrays once, one row each: name, shape, little-endian dtype and raw bytes.

    A complete table already at ``path`` is kept; paths are versioned by the callers. Raw bytes
    keep the conversion cheap with or without Arrow.
    """
    if path_has_success(spark, path):
        return
    rows = []
    for name, a in arrays.items():
        arr = np.ascontiguousarray(a)
        arr = arr.astype(arr.dtype.newbyteorder("<"), copy=False)
        rows.append((name, [int(x) for x in arr.shape], arr.dtype.str, bytearray(arr.tobytes())))
    spark.createDataFrame(rows, WEIGHTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    out = {}
    for r in spark.read.parquet(path).collect():
        out[r["name"]] = np.frombuffer(bytes(r["data"]), dtype=np.dtype(r["dtype"])).reshape(r["shape"]).copy()
    return out


def write_record(spark: SparkSession, record: dict, path: str) -> None:
    """One JSON document as a one-row table (hyperparameters, training state, reports), written once."""
    if path_has_success(spark, path):
        return
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "doc string").coalesce(1) \
        .write.mode("overwrite").parquet(path)


def read_record(spark: SparkSession, path: str) -> dict | None:
    if not path_has_success(spark, path):
        return None
    rows = spark.read.parquet(path).collect()
    return json.loads(rows[0]["doc"]) if rows else None
