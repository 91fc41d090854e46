"""Lengths of irregular series, in distinct time points before and after a boundary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.spread import spread


def series_lengths(obs: DataFrame, series_cols: list[str], time_col: str, boundary: float,
                   n_rows: int | None = None) -> DataFrame:
    """Per series: distinct times before ``boundary`` (``history_len``) and from it on (``target_len``).

    Times are made distinct over (series, time), so a long series is spread over all tasks.
    ``n_rows`` is about the number of observations, if known.
    """
    early = F.col(time_col) < boundary
    points = spread(obs.select(*series_cols, time_col), *series_cols, time_col, n_rows=n_rows)
    return (points.distinct().groupBy(*series_cols)
            .agg(F.count(F.when(early, 1)).alias("history_len"), F.count(F.when(~early, 1)).alias("target_len")))


def length_summary(lengths: DataFrame, totals: DataFrame, group_col: str) -> DataFrame:
    """Per group: series, longest history and horizon, and the lower-median history length.

    ``totals`` holds the number of all series, ``n_series``, for each group; those missing in
    ``lengths`` have no observation and count as 0. The median is read from a count per distinct
    length. Without series, the three lengths are NULL.
    """
    counts = lengths.groupBy(group_col, "history_len").agg(
        F.count(F.lit(1)).alias("_c"), F.max("target_len").alias("target_len"))
    found = counts.groupBy(group_col).agg(F.sum("_c").alias("_found"))
    empty = totals.join(found, group_col, "left").select(
        group_col, F.lit(0).cast("long").alias("history_len"),
        (F.col("n_series") - F.coalesce("_found", F.lit(0))).alias("_c"), F.lit(0).cast("long").alias("target_len"))
    upto = Window.partitionBy(group_col).orderBy("history_len").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.unionByName(empty.filter(F.col("_c") > 0)).withColumn("_upto", F.sum("_c").over(upto))
    half = F.ceil(F.col("n_series") / 2)
    return totals.join(ranked, group_col, "left").groupBy(group_col, "n_series").agg(
        F.max("history_len").alias("max_history_len"), F.max("target_len").alias("max_target_len"),
        F.min(F.when(F.col("_upto") >= half, F.col("history_len"))).alias("median_history_len"))
