"""Column profiles of any table: numeric moments and quartiles, or text frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeparse import nan_to_null
from tidemark.operators.quantiles import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: n, mean, sample deviation, min, interpolated quartiles, max (NaN missing)."""
    long = df.unpivot([], [nan_to_null(F.col(c).cast("double")).alias(c) for c in columns], "column_name", "value")
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long, "column_name", "value", QUARTILES).drop("n")
    return (moments.join(quart, "column_name", "left")
            .select("column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max"))


def describe_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: non-null count, distinct values, most frequent value and its frequency.

    Ties for the most frequent value go to the smallest value; columns without values are left out.
    """
    long = df.unpivot([], [F.col(c).cast("string").alias(c) for c in columns], "column_name", "value")
    return text_frequencies(long, ["column_name"])


def text_frequencies(long: DataFrame, keys: list[str]) -> DataFrame:
    """The figures of ``describe_text`` for each group of (keys..., value) rows.

    Frequencies are counted per distinct value first; the second level is a plain aggregate with
    partial aggregation, so a group with many distinct values is never gathered in one task.
    """
    freq = long.filter(F.col("value").isNotNull()).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c"))
    return freq.groupBy(*keys).agg(
        F.sum("c").cast("long").alias("n"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct(-F.col("c"), F.col("value"))).alias("top"), F.max("c").alias("freq"))
