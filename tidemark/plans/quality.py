"""Validation of the value/mask exports (admissions and stations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import read_input
from tidemark.sources import wide

SOURCES = {"admission": "admission_rows", "station": "station_rows"}


def _violations_sql(source: str, table: str, n_pairs: int) -> str:
    return " UNION ALL ".join(
        f"SELECT '{source}' AS source, 'value_{i}' AS variable, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE mask_{i} = 1) AS n_observed, "
        f"count(*) FILTER (WHERE mask_{i} NOT IN (0, 1) OR mask_{i} IS NULL) AS n_bad_mask, "
        f"count(*) FILTER (WHERE mask_{i} = 0 AND value_{i} <> 0) AS n_masked_nonzero FROM {table}"
        for i in range(n_pairs))


MASK_VIOLATION_REPORT_SQL = (_violations_sql("admission", "admission_rows", 12) + " UNION ALL "
                             + _violations_sql("station", "station_rows", 5))


def mask_violation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and variable: rows, observed cells, masks not 0/1, masked-out non-zero values."""
    parts = []
    for source, table in SOURCES.items():
        df = read_input(spark, base_dir, table)
        report = wide.mask_violations(df, wide.value_mask_pairs(df))
        parts.append(report.select(F.lit(source).alias("source"), "variable", F.col("n_rows").cast("long"),
                                   F.col("n_observed").cast("long"), F.col("n_bad_mask").cast("long"),
                                   F.col("n_masked_nonzero").cast("long")))
    return parts[0].unionByName(parts[1])
