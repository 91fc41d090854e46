"""Cycles in unevenly timed series: least-squares fits of one sine wave per candidate period."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A fit is unique when the determinant of its system is more than this share of the largest it can be.
LEAST_DETERMINANT = 1e-9


def cycle_features(t: Column, period: Column) -> tuple[Column, Column]:
    """Sine and cosine of a time within its period, as two features."""
    angle = t * (2 * math.pi) / period
    return F.sin(angle), F.cos(angle)


def strongest_cycles(series: DataFrame, key_cols: list[str], periods: list[int], least: int = 10,
                     t: str = "t", value: str = "value") -> DataFrame:
    """Per series the period whose sine wave explains the largest share of the variance.

    For every period ``value = a + b sin + c cos`` is fitted to the observations at their exact
    times. The fit needs only variances and covariances, so a series of any length is summed up
    before the shuffle, and a constant added to all values changes nothing. Ties go to the shorter
    period. Series with fewer than ``least`` observations or with equal values only, and periods
    without a unique fit, are left out. Returns ``n``, ``period``, ``share``, ``sin_coef``,
    ``cos_coef`` and ``amplitude``.
    """
    points = series.select(*key_cols, F.col(t).alias("t"), F.col(value).alias("y"),
                           F.explode(F.array(*[F.lit(p) for p in periods])).alias("period"))
    sine, cosine = cycle_features(F.col("t"), F.col("period"))
    sums = points.withColumn("s", sine).withColumn("c", cosine).groupBy(*key_cols, "period").agg(
        F.count("y").alias("n"), F.var_pop("y").alias("yy"), F.var_pop("s").alias("ss"), F.var_pop("c").alias("cc"),
        F.covar_pop("s", "c").alias("sc"), F.covar_pop("s", "y").alias("sy"), F.covar_pop("c", "y").alias("cy"),
        F.min("y").alias("low"), F.max("y").alias("high"))
    determinant = F.col("ss") * F.col("cc") - F.col("sc") * F.col("sc")
    fits = (sums.filter((F.col("n") >= least) & (F.col("low") < F.col("high"))).withColumn("d", determinant)
            .filter(F.col("d") > LEAST_DETERMINANT)
            .withColumn("sin_coef", (F.col("sy") * F.col("cc") - F.col("cy") * F.col("sc")) / F.col("d"))
            .withColumn("cos_coef", (F.col("cy") * F.col("ss") - F.col("sy") * F.col("sc")) / F.col("d"))
            .withColumn("share", (F.col("sin_coef") * F.col("sy") + F.col("cos_coef") * F.col("cy")) / F.col("yy")))
    columns = ["n", "period", "share", "sin_coef", "cos_coef"]
    best = fits.groupBy(*key_cols).agg(F.min_by(F.struct(*columns), F.struct(-F.col("share"), "period")).alias("best"))
    return (best.select(*key_cols, *[F.col("best")[c].alias(c) for c in columns])
            .withColumn("amplitude", F.sqrt(F.col("sin_coef") ** 2 + F.col("cos_coef") ** 2)))
