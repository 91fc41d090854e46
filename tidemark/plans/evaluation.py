"""Evaluation jobs over forecaster outputs (``forecasts``) and classifier outputs (``class_outputs``).

``forecasts`` holds one row per (run, record, variable, query time, draw) with the observed truth
``y`` (NULL where nothing was observed) and the prediction ``yhat``, in scaled units.
``class_outputs`` holds logits and labels per (run, task, record, time point, draw).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.vocab import RECORD_VARIABLES, SERIES_VARIABLES
from tidemark.operators import metrics, scaling
from tidemark.operators.spread import spread
from tidemark.plans import records
from tidemark.session import input_key, input_path, path_has_success, read_input, table_path

FORECASTS = "forecasts"
CLASS_OUTPUTS = "class_outputs"
N_RECORD_VARIABLES = len(RECORD_VARIABLES)
GAUSSIAN_SIGMA = 0.01


def observed_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast rows whose truth was observed; every draw counts."""
    return read_input(spark, base_dir, FORECASTS).filter(F.col("y").isNotNull())


# ---------------------------------------------------------------------------------------------
# Forecast errors

ERROR_BY_VARIABLE_SQL = """
SELECT run_id, variable, count(*) AS n, sum((yhat - y) ^ 2) AS sum_sq, sum(abs(yhat - y)) AS sum_abs,
       count(*) FILTER (WHERE y <> 0) AS n_nonzero,
       sum(abs(y - yhat) / y) FILTER (WHERE y <> 0) AS sum_ape
FROM forecasts WHERE y IS NOT NULL GROUP BY run_id, variable
"""


def error_by_variable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and variable: n, summed squared/absolute errors, non-zero truths, summed APE."""
    sums = metrics.error_sums(observed_forecasts(spark, base_dir), ["run_id", "variable"])
    return sums.select("run_id", "variable", "n", "sum_sq", "sum_abs", "n_nonzero", "sum_ape")


FORECAST_RUN_METRICS_SQL = """
WITH s AS (
  SELECT run_id, variable, count(*) AS n, sum((yhat - y) ^ 2) AS sum_sq, sum(abs(yhat - y)) AS sum_abs,
         count(*) FILTER (WHERE y <> 0) AS n_nonzero,
         sum(abs(y - yhat) / y) FILTER (WHERE y <> 0) AS sum_ape,
         sum(abs(y - yhat) / abs(y)) FILTER (WHERE y <> 0) AS sum_ape_abs
  FROM forecasts WHERE y IS NOT NULL GROUP BY run_id, variable
)
SELECT run_id, sum(n)::BIGINT AS n_rows, count(*) FILTER (WHERE n > 0) AS n_variables,
       avg(sum_sq / (n + 1e-8)) AS mse, sqrt(avg(sum_sq / (n + 1e-8))) AS rmse,
       avg(sum_abs / (n + 1e-8)) AS mae,
       avg(sum_ape / (n_nonzero + 1e-8)) FILTER (WHERE n_nonzero > 0) AS mape,
       avg(sum_ape_abs / (n_nonzero + 1e-8)) FILTER (WHERE n_nonzero > 0) AS mape_abs
FROM s GROUP BY run_id
"""


def forecast_run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: macro MSE, RMSE, MAE and MAPE (signed and absolute divisor) over variables."""
    sums = metrics.error_sums(observed_forecasts(spark, base_dir), ["run_id", "variable"])
    out = metrics.macro_errors(sums, ["run_id"])
    return out.select("run_id", F.col("n_rows").cast("long"), F.col("n_variables").cast("long"),
                      "mse", "rmse", "mae", "mape", "mape_abs")


FORECAST_ERRORS_ORIGINAL_UNITS_SQL = f"""
WITH r AS ({records.VARIABLE_RANGES_SQL}),
f AS (SELECT run_id, variable, y * (vmax - vmin) + vmin AS y0, yhat * (vmax - vmin) + vmin AS yhat0
      FROM forecasts JOIN r USING (variable) WHERE y IS NOT NULL)
SELECT run_id, variable, count(*) AS n, avg((yhat0 - y0) ^ 2) AS mse, avg(abs(yhat0 - y0)) AS mae
FROM f GROUP BY run_id, variable
"""


def forecast_errors_original_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and variable: pooled MSE and MAE after undoing min-max scaling.

    The ranges are fitted on the record files as the samples were; they are one row per
    variable and broadcast onto the forecasts.
    """
    ranges = records.fit_record_ranges(records.observations(spark, base_dir)).drop("time_max")
    f = scaling.attach_ranges(observed_forecasts(spark, base_dir), ranges)
    f = f.select("run_id", "variable", scaling.minmax_inverse("y").alias("y0"),
                 scaling.minmax_inverse("yhat").alias("yhat0"))
    err = F.col("yhat0") - F.col("y0")
    return f.groupBy("run_id", "variable").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"))


ENTITY_MSE_SQL = f"""
WITH v AS (SELECT run_id, record_id, draw, variable, avg((yhat - y) ^ 2) AS mse_v
           FROM forecasts WHERE y IS NOT NULL GROUP BY ALL)
SELECT run_id, record_id, draw, count(*) AS n_variables, sum(mse_v) / {N_RECORD_VARIABLES} AS mse
FROM v GROUP BY run_id, record_id, draw
"""


def entity_mse(spark: SparkSession, base_dir: str, n_variables: int = N_RECORD_VARIABLES) -> DataFrame:
    """Per run, record and draw: mean over the whole vocabulary of per-variable MSE."""
    err = F.col("yhat") - F.col("y")
    per_var = (observed_forecasts(spark, base_dir)
               .groupBy("run_id", "record_id", "draw", "variable").agg(F.avg(err * err).alias("mse_v")))
    return metrics.entity_reduce(per_var, ["run_id", "record_id", "draw"], "mse_v", n_variables, "mse")


GAUSSIAN_LOGLIK_SQL = f"""
WITH v AS (SELECT run_id, record_id, draw, variable,
                  avg(-((y - yhat) ^ 2) / (2 * {GAUSSIAN_SIGMA} ^ 2) - ln({GAUSSIAN_SIGMA}) - ln(2 * pi()) / 2) AS ll
           FROM forecasts WHERE y IS NOT NULL GROUP BY ALL)
SELECT run_id, record_id, draw, sum(ll) / {N_RECORD_VARIABLES} AS loglik FROM v GROUP BY run_id, record_id, draw
"""


def gaussian_loglik(spark: SparkSession, base_dir: str, sigma: float = GAUSSIAN_SIGMA,
                    n_variables: int = N_RECORD_VARIABLES) -> DataFrame:
    """Masked Gaussian log-likelihood per run, record and draw, reduced like ``entity_mse``."""
    per_var = (observed_forecasts(spark, base_dir)
               .groupBy("run_id", "record_id", "draw", "variable")
               .agg(F.avg(metrics.gaussian_loglik("y", "yhat", sigma)).alias("ll")))
    return (metrics.entity_reduce(per_var, ["run_id", "record_id", "draw"], "ll", n_variables, "loglik")
            .drop("n_variables"))


def poisson_loglik(spark: SparkSession, base_dir: str,
                   n_variables: int = N_RECORD_VARIABLES) -> DataFrame:
    """Poisson-process log-likelihood of the observation times of each record.

    ``yhat`` is read as the predicted log intensity of observing a variable at query time ``t``.
    Per (run, record, draw, variable): the log intensities at observed times are summed, and the
    intensity ``exp(yhat)`` is integrated over the query grid with the trapezoid rule (a window
    over that variable's own query times). The record's value is the mean over the vocabulary,
    variables without query times adding 0.
    """
    f = read_input(spark, base_dir, FORECASTS).select("run_id", "record_id", "draw", "variable", "t", "y", "yhat")
    key = ["run_id", "record_id", "draw", "variable"]
    w = Window.partitionBy(*key).orderBy("t")
    rate = F.exp("yhat")
    seg = (F.col("t") - F.lag("t").over(w)) * (rate + F.lag(rate).over(w)) / 2.0
    per_var = (f.withColumn("_seg", seg)
               .groupBy(*key)
               .agg(F.sum(F.when(F.col("y").isNotNull(), F.col("yhat"))).alias("log_rate_sum"),
                    F.coalesce(F.sum("_seg"), F.lit(0.0)).alias("integrated_rate"),
                    F.count(F.when(F.col("y").isNotNull(), 1)).alias("n_events")))
    per_var = per_var.withColumn("ll", F.coalesce("log_rate_sum", F.lit(0.0)) - F.col("integrated_rate"))
    return per_var.groupBy("run_id", "record_id", "draw").agg(
        F.sum("n_events").alias("n_events"),
        F.sum(F.coalesce("log_rate_sum", F.lit(0.0))).alias("log_rate_sum"),
        F.sum("integrated_rate").alias("integrated_rate"),
        (F.sum("ll") / F.lit(float(n_variables))).alias("loglik"))


WEIGHTED_METRICS_SQL = """
WITH g AS (SELECT run_id, record_id, count(*) AS n, avg((yhat - y) ^ 2) AS mse, avg(abs(yhat - y)) AS mae
           FROM forecasts WHERE y IS NOT NULL GROUP BY run_id, record_id)
SELECT run_id, count(*) AS n_groups, sum(n)::BIGINT AS n, sum(mse * n) / sum(n) AS mse, sum(mae * n) / sum(n) AS mae
FROM g GROUP BY run_id
"""


def weighted_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: per-record MSE and MAE combined with weights equal to each record's target count."""
    err = F.col("yhat") - F.col("y")
    g = (observed_forecasts(spark, base_dir).groupBy("run_id", "record_id")
         .agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae")))
    return g.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum("n").cast("long").alias("n"),
        (F.sum(F.col("mse") * F.col("n")) / F.sum("n")).alias("mse"),
        (F.sum(F.col("mae") * F.col("n")) / F.sum("n")).alias("mae"))


def export_forecast_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write forecasts as a headed CSV folder, one column per series variable; return what was written.

    The pivot is given the variable list, so Spark needs no extra pass to discover it. Rows are
    shuffled once, by the keys of the result.
    """
    keys = ["run_id", "record_id", "t", "draw"]
    wide = (spread(read_input(spark, base_dir, FORECASTS), *keys)
            .groupBy(*keys).pivot("variable", SERIES_VARIABLES).agg(F.avg("yhat")))
    wide = wide.select(*keys, *SERIES_VARIABLES)
    path = table_path(spark, "forecast_export_csv", input_key(spark, input_path(base_dir, FORECASTS)))
    if not path_has_success(spark, path):
        wide.write.mode("overwrite").option("header", "true").csv(path)
    schema = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("record_id", T.StringType()),
                           T.StructField("t", T.DoubleType()), T.StructField("draw", T.IntegerType())]
                          + [T.StructField(v, T.DoubleType()) for v in SERIES_VARIABLES])
    return spark.read.schema(schema).option("header", "true").csv(path)


EXPORT_FORECAST_TABLE_SQL = ("PIVOT (SELECT run_id, record_id, t, draw, variable, yhat FROM forecasts) ON variable IN ("
                             + ", ".join(f"'{v}'" for v in SERIES_VARIABLES)
                             + ") USING avg(yhat) GROUP BY run_id, record_id, t, draw")


# ---------------------------------------------------------------------------------------------
# Classifier outputs

def _mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, CLASS_OUTPUTS).filter(F.col("task") == "mortality")


def _labelled_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mortality(spark, base_dir).filter(~F.isnan(F.col("labels")[0]))


BINARY_LOG_LOSS_SQL = """
WITH m AS (SELECT * FROM class_outputs WHERE task = 'mortality'),
d AS (SELECT run_id, count(DISTINCT draw) AS n_draws FROM m GROUP BY run_id),
l AS (SELECT run_id, count(*) AS n,
             avg(greatest(logits[1], 0) - logits[1] * labels[1] + ln(1 + exp(-abs(logits[1])))) AS loss
      FROM m WHERE NOT isnan(labels[1]) GROUP BY run_id)
SELECT run_id, n, loss / n_draws AS log_loss FROM l JOIN d USING (run_id)
"""


def binary_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: mean binary cross-entropy of mortality logits, divided by the number of draws."""
    m = _mortality(spark, base_dir)
    draws = m.groupBy("run_id").agg(F.countDistinct("draw").alias("_draws"))
    z, y = F.col("logits")[0], F.col("labels")[0]
    loss = (m.filter(~F.isnan(y)).groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(metrics.binary_cross_entropy(z, y)).alias("_loss")))
    return loss.join(draws, "run_id").select("run_id", "n", (F.col("_loss") / F.col("_draws")).alias("log_loss"))


MULTICLASS_LOG_LOSS_SQL = """
WITH a AS (SELECT run_id, logits, list_position(labels, list_max(labels)) AS c
           FROM class_outputs WHERE task = 'activity' AND observed = 1)
SELECT run_id, count(*) AS n,
       avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))) - logits[c]) AS log_loss
FROM a GROUP BY run_id
"""


def multiclass_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: mean softmax cross-entropy over activity time points with any observation."""
    a = read_input(spark, base_dir, CLASS_OUTPUTS).filter((F.col("task") == "activity") & (F.col("observed") == 1))
    c = metrics.first_argmax(F.col("labels"))
    loss = metrics.log_sum_exp(F.col("logits")) - F.element_at(F.col("logits"), c + 1)
    return a.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


CLASSIFICATION_ACCURACY_SQL = """
SELECT run_id, task, count(*) AS n, avg(correct) AS accuracy FROM (
  SELECT run_id, task, CASE WHEN (CASE WHEN logits[1] >= 0 THEN 1 ELSE 0 END) = labels[1] THEN 1.0 ELSE 0.0 END AS correct
  FROM class_outputs WHERE task = 'mortality' AND NOT isnan(labels[1])
  UNION ALL
  SELECT run_id, task, CASE WHEN list_position(logits, list_max(logits)) = list_position(labels, list_max(labels))
                            THEN 1.0 ELSE 0.0 END
  FROM class_outputs WHERE task = 'activity' AND observed = 1 AND list_contains(labels, 1.0)
) GROUP BY run_id, task
"""


def classification_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and task: binary accuracy at probability 0.5, multiclass accuracy by argmax."""
    co = read_input(spark, base_dir, CLASS_OUTPUTS)
    binary = (co.filter((F.col("task") == "mortality") & ~F.isnan(F.col("labels")[0]))
              .select("run_id", "task",
                      ((F.col("logits")[0] >= 0).cast("double") == F.col("labels")[0])
                      .cast("double").alias("correct")))
    multi = (co.filter((F.col("task") == "activity") & (F.col("observed") == 1)
                       & F.array_contains("labels", 1.0))
             .select("run_id", "task",
                     (metrics.first_argmax(F.col("logits")) == metrics.first_argmax(F.col("labels")))
                     .cast("double").alias("correct")))
    return (binary.unionByName(multi).groupBy("run_id", "task")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("correct").alias("accuracy")))


ROC_AUC_SQL = """
WITH m AS (SELECT run_id, logits[1] AS s, labels[1] AS y FROM class_outputs
           WHERE task = 'mortality' AND NOT isnan(labels[1])),
c AS (SELECT run_id, count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg FROM m GROUP BY run_id),
w AS (SELECT p.run_id, sum(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0 END) AS wins
      FROM m p JOIN m q ON p.run_id = q.run_id AND p.y = 1 AND q.y = 0 GROUP BY p.run_id)
SELECT c.run_id, n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc
FROM c LEFT JOIN w USING (run_id)
"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: exact ROC AUC of mortality logits (ties half), without pairing rows."""
    m = _labelled_mortality(spark, base_dir).select(
        "run_id", F.col("logits")[0].alias("score"), F.col("labels")[0].alias("label"))
    return metrics.exact_auc(m, "run_id")
