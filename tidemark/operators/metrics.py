"""Evaluation aggregates over long prediction tables.

All metrics are two-level aggregates: sums per (group, variable) with map-side partial
aggregation, then a second, much smaller aggregate across variables. "Macro" averages within
each variable first and then across variables, which is not the pooled mean.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.quantiles import counts_within_ranges, shift_by_earlier_ranges

COUNT_GUARD = 1e-8


def error_sums(pred: DataFrame, group_cols: list[str], y: str = "y", yhat: str = "yhat") -> DataFrame:
    """Per group: n, summed squared and absolute error, non-zero truths and summed relative errors.

    ``sum_ape`` divides by the signed truth; ``sum_ape_abs`` by its absolute value.
    """
    err = F.col(yhat) - F.col(y)
    nonzero = F.col(y) != 0
    return pred.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sum_sq"),
        F.sum(F.abs(err)).alias("sum_abs"),
        F.sum(nonzero.cast("long")).alias("n_nonzero"),
        F.sum(F.when(nonzero, F.abs(err) / F.col(y))).alias("sum_ape"),
        F.sum(F.when(nonzero, F.abs(err) / F.abs(F.col(y)))).alias("sum_ape_abs"))


def macro_errors(sums: DataFrame, group_cols: list[str]) -> DataFrame:
    """Macro MSE, RMSE, MAE and MAPE across variables from per-variable ``error_sums``."""
    has_n = F.col("n") > 0
    has_nz = F.col("n_nonzero") > 0
    out = sums.groupBy(*group_cols).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.when(has_n, 1)).alias("n_variables"),
        F.avg(F.when(has_n, F.col("sum_sq") / (F.col("n") + COUNT_GUARD))).alias("mse"),
        F.avg(F.when(has_n, F.col("sum_abs") / (F.col("n") + COUNT_GUARD))).alias("mae"),
        F.avg(F.when(has_nz, F.col("sum_ape") / (F.col("n_nonzero") + COUNT_GUARD))).alias("mape"),
        F.avg(F.when(has_nz, F.col("sum_ape_abs") / (F.col("n_nonzero") + COUNT_GUARD))).alias("mape_abs"))
    return out.withColumn("rmse", F.sqrt("mse"))


def entity_reduce(per_var: DataFrame, entity_cols: list[str], metric: str, n_variables: int,
                  out_name: str) -> DataFrame:
    """Mean of a per-(entity, variable) metric over all ``n_variables``; absent variables add 0."""
    return per_var.groupBy(*entity_cols).agg(
        F.count(F.lit(1)).alias("n_variables"),
        (F.sum(metric) / F.lit(float(n_variables))).alias(out_name))


def gaussian_loglik(y: str, yhat: str, sigma: float) -> Column:
    """Log density of ``y`` under N(yhat, sigma^2)."""
    return (-(F.col(y) - F.col(yhat)) ** 2 / (2.0 * sigma * sigma)
            - F.lit(math.log(sigma)) - F.lit(math.log(2.0 * math.pi) / 2.0))


def binary_cross_entropy(z: Column, y: Column) -> Column:
    """Cross-entropy of a logit against a 0/1 label, stable for large |z|."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def log_sum_exp(arr: Column) -> Column:
    """Stable ``ln(sum(exp(a)))`` of an array column."""
    m = F.array_max(arr)
    return m + F.log(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def first_argmax(arr: Column) -> Column:
    """0-based position of the first largest element."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def exact_auc(scored: DataFrame, group_col: str, score: str = "score", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve per group, ties counting one half.

    Scores are counted per distinct (group, score) and compared within ranges of the sorted scores;
    the negatives of earlier ranges are added from one total per range, so no group is ever sorted
    inside one task and no row is joined. AUC is NULL when a group has no positive or no negative.
    """
    counts = scored.groupBy(group_col, score).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("_neg"))
    ranged = counts_within_ranges(counts, group_col, score, "_neg", "_cum_neg")
    totals = ranged.groupBy("_range", group_col).agg(
        F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"),
        F.sum(F.col("_pos") * (F.col("_cum_neg") - 0.5 * F.col("_neg"))).alias("_wins"))
    pairs = (shift_by_earlier_ranges(totals, group_col, "_neg", "_before").groupBy(group_col)
             .agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                  F.sum(F.col("_wins") + F.col("_pos") * F.col("_before")).alias("_wins")))
    return pairs.select(group_col, "n_pos", "n_neg",
                        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                               F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))
