"""Imputation of the ICU chart table by linear regression on a stay's other values.

A missing cell is predicted from the feature's values before and after it in the same stay and
their mean over the stay's other rows. Coefficients are fitted on present cells, each seen as if it
were missing. Present values, ids, times, blocks and labels are never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.hashing import hash_bucket
from tidemark.functions.timeparse import integer_id_text, nan_to_null
from tidemark.functions.vocab import CHART_FEATURES
from tidemark.operators.regression import fit_linear
from tidemark.plans import charts
from tidemark.session import input_path, stored
from tidemark.sources.charts import present_count, unpivot_features

INPUTS = ["before", "after", "others"]


def nearest_known(rows: DataFrame, features: dict[str, Column]) -> DataFrame:
    """``rows`` with ``<feature>_before`` and ``<feature>_after``: the stay's nearest known values around each row.

    Rows are range-partitioned on stay and time, so a long stay spreads over many tasks. Each range
    is scanned by itself; what earlier and later ranges of the stay know comes from one row per stay
    and range. The ranged copy is checkpointed, so both reads see the same ranges.
    """
    order = [F.col("charttime"), F.col("bloc"), F.xxhash64(*CHART_FEATURES)]
    n = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = (rows.repartitionByRange(n, "icustayid", *order).withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))

    def windows(keys: list[str], order: list[Column]) -> dict[str, WindowSpec]:
        return {side: Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
                for side, by in (("before", order), ("after", [c.desc() for c in order]))}

    place = F.struct(*order)
    ends = ranged.groupBy("icustayid", "_range").agg(
        *[F.max_by(c, F.when(c.isNotNull(), place)).alias(f"{f}_before") for f, c in features.items()],
        *[F.min_by(c, F.when(c.isNotNull(), place)).alias(f"{f}_after") for f, c in features.items()])
    carried = ends.select("icustayid", "_range", *[
        F.last(f"{f}_{side}", ignorenulls=True).over(window).alias(f"{f}_{side}_carried")
        for side, window in windows(["icustayid"], [F.col("_range")]).items() for f in features])
    found = ranged
    for side, window in windows(["icustayid", "_range"], order).items():
        found = found.select("*", *[F.last(c, ignorenulls=True).over(window).alias(f"{f}_{side}") for f, c in features.items()])
    return found.join(carried, ["icustayid", "_range"]).select(*rows.columns, *[
        F.coalesce(f"{f}_{side}", f"{f}_{side}_carried").alias(f"{f}_{side}") for side in ("before", "after") for f in features])


def cell_context(rows: DataFrame) -> DataFrame:
    """Chart rows with, for each feature, a struct ``<feature>_context`` of the inputs, written once.

    Inputs without a value fall back to the stay's other rows, then to the feature's mean over the
    table, then to 0.
    """
    clean = {f: nan_to_null(f) for f in CHART_FEATURES}
    stays = rows.groupBy("icustayid").agg(*[F.sum(c).alias(f"{f}_sum") for f, c in clean.items()],
                                          *[F.count(c).alias(f"{f}_n") for f, c in clean.items()])
    usual = rows.agg(*[F.avg(c).alias(f"{f}_usual") for f, c in clean.items()])  # one row
    near = nearest_known(rows, clean).join(stays, "icustayid").crossJoin(F.broadcast(usual))
    contexts = []
    for f, c in clean.items():
        n = F.col(f"{f}_n") - c.isNotNull().cast("int")
        others = F.coalesce(F.when(n > 0, (F.col(f"{f}_sum") - F.coalesce(c, F.lit(0.0))) / n), f"{f}_usual", F.lit(0.0))
        contexts.append(F.struct(F.coalesce(f"{f}_before", f"{f}_after", others).alias("before"),
                                 F.coalesce(f"{f}_after", f"{f}_before", others).alias("after"),
                                 others.alias("others")).alias(f"{f}_context"))
    return near.select(*rows.columns, *contexts).checkpoint(eager=True)


def fit_imputer(context: DataFrame) -> DataFrame:
    """Coefficients per feature, fitted on every present cell of rows with their ``cell_context``."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), nan_to_null(f).alias("value"),
                               F.col(f"{f}_context").alias("context")) for f in CHART_FEATURES])
    known = context.select(F.inline(cells)).filter(F.col("value").isNotNull())
    return fit_linear(known.select("feature", "value", "context.*"), "feature", INPUTS, "value")


def impute(context: DataFrame, imputer: DataFrame) -> DataFrame:
    """The rows of a ``cell_context`` with every missing feature predicted, and ``n_imputed``, how many were missing."""
    weights = {r["feature"]: r["weights"] for r in imputer.collect()}  # four numbers per feature

    def filled(f: str):
        first, *others = weights.get(f, [0.0] * (len(INPUTS) + 1))
        guess = sum((F.col(f"{f}_context")[name] * w for name, w in zip(INPUTS, others, strict=True)), F.lit(first))
        return F.coalesce(nan_to_null(f), guess).alias(f)

    columns = [c for c in context.columns if not c.endswith("_context")]
    return context.select(*[filled(c) if c in CHART_FEATURES else F.col(c) for c in columns],
                          (F.lit(len(CHART_FEATURES)) - present_count()).cast("int").alias("n_imputed"))


def impute_chart_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every chart row with its missing features predicted; writes the imputer and the table."""
    src = input_path(base_dir, charts.TABLE)

    def build() -> DataFrame:
        context = cell_context(charts.chart(spark, base_dir))
        return impute(context, stored(spark, "chart_imputer", src, lambda: fit_imputer(context)))

    return stored(spark, "chart_imputed", src, build)


def evaluate_chart_imputation(spark: SparkSession, base_dir: str, hidden_percent: int = 10) -> DataFrame:
    """How well imputation restores known values, per feature, compared with filling in the mean.

    Present cells are hidden by a hash of stay, time and feature; the imputer is fitted and applied
    without them. Errors are in the feature's unit. Features without hidden cells are left out.
    """
    rows = charts.chart(spark, base_dir)
    cell = [integer_id_text("icustayid"), integer_id_text("charttime")]
    hidden = {f: hash_bucket(F.concat_ws(":", *cell, F.lit(f))) < hidden_percent for f in CHART_FEATURES}
    keys = ["icustayid", "charttime", "bloc"]
    masked = stored(spark, "chart_hidden_cells", input_path(base_dir, charts.TABLE), lambda: rows.select(
        *keys, *[F.when(~h, nan_to_null(f)).alias(f) for f, h in hidden.items()],
        *[F.when(h, nan_to_null(f)).alias(f"{f}_true") for f, h in hidden.items()]), hidden_percent)
    means = unpivot_features(masked, []).groupBy("feature").agg(F.avg("value").alias("mean"))  # one row per feature
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.col(f"{f}_true").alias("true"))
                      for f in CHART_FEATURES])
    error, mean_error = F.col("value") - F.col("true"), F.col("mean") - F.col("true")
    context = cell_context(masked)
    return (impute(context, fit_imputer(context)).select(F.inline(cells)).filter(F.col("true").isNotNull())
            .join(F.broadcast(means), "feature").groupBy("feature")
            .agg(F.count(F.lit(1)).alias("n_hidden"), F.sqrt(F.avg(error * error)).alias("rmse"),
                 F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(mean_error * mean_error)).alias("mean_fill_rmse")))
