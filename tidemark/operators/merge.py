"""Merging of repeated readings into one observation per (key, time, variable)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.spread import spread


def merge_readings(readings: DataFrame, key_cols: list[str], line_cols: list[str] | None = None,
                   value_col: str = "value", count_name: str = "n_lines", n_rows: int | None = None) -> DataFrame:
    """Average readings that share ``key_cols``; count how many distinct lines were merged.

    ``line_cols`` identify a raw line. Exact copies of a line (same ``line_cols``) count once,
    whichever batch or file they came from. The result does not depend on row order. ``n_rows`` is
    about the number of readings, if known.

    Plan: one hash exchange on ``key_cols`` serves both the de-duplication of copies (its key is
    a superset of ``key_cols``) and the merge, so the lines shuffle once. Hashing on the full
    (entity, time, variable) key spreads a heavily monitored entity over all partitions instead of
    sending it to one task. The number of partitions follows the number of readings.
    """
    df = spread(readings, *key_cols, n_rows=n_rows)
    if line_cols:
        df = df.dropDuplicates(list(dict.fromkeys(key_cols + line_cols)))
    return (df.groupBy(*key_cols)
              .agg(F.avg(value_col).alias(value_col), F.count(F.lit(1)).alias(count_name)))


def last_reading(readings: DataFrame, key_cols: list[str], order_col: str,
                 value_col: str = "value") -> DataFrame:
    """Keep the value of the last reading per key by an explicit order column ("last wins")."""
    return readings.groupBy(*key_cols).agg(F.max_by(value_col, order_col).alias(value_col))
