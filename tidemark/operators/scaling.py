"""Fitting and applying per-variable scalers.

Fitted parameters are one row per variable, so they are bounded by the vocabulary and are
broadcast to the observations instead of shuffling the observations to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_GUARD = 1e-8


def fit_ranges(obs: DataFrame, var_col: str = "variable", value_col: str = "value",
               t_col: str | None = "t") -> DataFrame:
    """Per variable: ``vmin``, ``vmax`` of observed values, plus ``time_max`` over all rows.

    Both levels are plain aggregates with map-side partial aggregation; the time maximum is a
    one-row aggregate cross-joined onto the (vocabulary-sized) range table.
    """
    ranges = obs.groupBy(var_col).agg(F.min(value_col).alias("vmin"), F.max(value_col).alias("vmax"))
    if t_col is None:
        return ranges
    tmax = obs.agg(F.max(t_col).alias("time_max"))
    return ranges.crossJoin(F.broadcast(tmax))


def minmax_scaled(value_col="value", vmin_col="vmin", vmax_col="vmax"):
    """``(x - vmin) / (vmax - vmin)``, dividing by 1e-8 when the range is 0; no clipping."""
    span = F.col(vmax_col) - F.col(vmin_col)
    divisor = F.when(span == 0, F.lit(RANGE_GUARD)).otherwise(span)
    return (F.col(value_col) - F.col(vmin_col)) / divisor


def minmax_inverse(value_col="value", vmin_col="vmin", vmax_col="vmax"):
    """Undo min-max scaling: ``x * (vmax - vmin) + vmin``."""
    x = F.col(value_col) if isinstance(value_col, str) else value_col
    return x * (F.col(vmax_col) - F.col(vmin_col)) + F.col(vmin_col)


def max_scaled(value_col="value", vmin_col="vmin", vmax_col="vmax"):
    """``(x - vmin) / vmax`` with a vmax of 0 replaced by 1 (the divisor is the max, not the range)."""
    divisor = F.when(F.col(vmax_col) == 0, F.lit(1.0)).otherwise(F.col(vmax_col))
    return (F.col(value_col) - F.col(vmin_col)) / divisor


def time_scaled(t_col="t", time_max_col="time_max", bias_col=None):
    """``(t [+ bias]) / time_max`` with the same 1e-8 guard for a zero maximum."""
    t = F.col(t_col) if bias_col is None else F.col(t_col) + F.col(bias_col)
    divisor = F.when(F.col(time_max_col) == 0, F.lit(RANGE_GUARD)).otherwise(F.col(time_max_col))
    return t / divisor


def attach_ranges(obs: DataFrame, ranges: DataFrame, var_col: str = "variable",
                  how: str = "inner") -> DataFrame:
    """Join the per-variable ranges onto the observations with a broadcast of the ranges."""
    return obs.join(F.broadcast(ranges), var_col, how)


def fit_standardizer(rows: DataFrame, features: list[str]) -> DataFrame:
    """Long table ``feature, mean, std``: mean and population deviation of present values.

    A deviation of 0 (or an all-missing feature) becomes 1, so constant features map to 0.
    One pass computes every feature's moments.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__mean`, `{f}__std`" for f in features)
    long = wide.selectExpr(f"stack({len(features)}, {stack}) as (feature, mean, std)")
    return long.withColumn("std", F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(1.0))
                           .otherwise(F.col("std")))


def filled_z_scores(names: list[str], stats: list) -> Column:
    """Array of the standardised columns ``names``; a missing value becomes 0, the mean.

    ``stats`` holds the collected rows of ``fit_standardizer``, one per column. A column without
    any value to fit on is 0 throughout.
    """
    by_name = {r["feature"]: r for r in stats if r["mean"] is not None}
    return F.array(*[F.coalesce((F.col(n) - by_name[n]["mean"]) / by_name[n]["std"], F.lit(0.0)) if n in by_name else F.lit(0.0)
                     for n in names])
