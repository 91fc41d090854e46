"""Forecasts of record variables: a linear summary of the history plus a deviation that fades with time.

After a reading, a variable drifts back from its last value to its usual one. Per variable the
forecast is ``w . inputs + gain * exp(-rate * silence) * (last - usual)``, where ``silence`` is the
time since the last reading. The rate makes it non-linear, so it is fitted in steps (Levenberg and
Marquardt). Each step is one aggregate over the training rows: the sums of products of the slopes,
a few dozen numbers per variable, are all that reaches the Spark driver.
"""

from __future__ import annotations

import time
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.vocab import RECORD_VARIABLES
from tidemark.models.store import read_record, write_record
from tidemark.operators import metrics
from tidemark.operators.windows import linear_grid
from tidemark.plans import records
from tidemark.plans.linear_forecast import INPUTS, forecast_rows, usual_values, with_history, with_inputs
from tidemark.session import input_key, input_path, latest_version, reuse_or_write, table_path

MAX_EPOCHS, PATIENCE = 30, 5
RIDGE = 1.0
START_RATE, LARGEST_RATE = 5.0, 500.0
N_WEIGHTS = len(INPUTS) + 3  # intercept, inputs, gain and rate
QUERY_HOURS, N_QUERIES = (records.HISTORY_HOURS, 48.0), 10
LOG_SCHEMA = ("run_id string, dataset string, seed int, epoch int, history double, patch_size double, stride double, "
              "lr double, train_loss double, val_mse double, test_mse double, test_rmse double, test_mae double, "
              "test_mape double, epoch_seconds double, logged_at timestamp")


def _fading(weights: str = "weights") -> Column:
    rate = F.col(weights)[N_WEIGHTS - 1]
    return F.exp(-rate * F.greatest("silence", F.lit(0.0))) * (F.col("last") - F.coalesce("usual", F.lit(0.0)))


def forecast(weights: str = "weights") -> Column:
    """The forecast of a row with ``INPUTS``, ``usual`` and its variable's ``weights``; 0 for an unknown variable."""
    linear = sum((F.col(name) * F.col(weights)[i + 1] for i, name in enumerate(INPUTS)), F.col(weights)[0])
    return F.coalesce(linear + F.col(weights)[N_WEIGHTS - 2] * _fading(weights), F.lit(0.0))


def step_sums(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Per split and variable: error sums of the current weights, and sums of products of slopes and errors."""
    gain, silence = F.col("weights")[N_WEIGHTS - 2], F.greatest("silence", F.lit(0.0))
    slopes = {"s_0": F.lit(1.0), **{f"s_{i + 1}": F.col(name) for i, name in enumerate(INPUTS)},
              f"s_{N_WEIGHTS - 2}": _fading(), f"s_{N_WEIGHTS - 1}": -gain * silence * _fading()}
    scored = (rows.join(F.broadcast(weights), "variable")
              .select("split", "variable", "y", forecast().alias("yhat"), *[c.alias(name) for name, c in slopes.items()]))
    names = list(slopes)
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    errors = [F.sum(F.col(a) * (F.col("y") - F.col("yhat"))) for a in names]
    error, nonzero = F.col("yhat") - F.col("y"), F.col("y") != 0
    return scored.groupBy("split", "variable").agg(
        F.count(F.lit(1)).alias("n"), F.sum(error * error).alias("sum_sq"), F.sum(F.abs(error)).alias("sum_abs"),
        F.sum(nonzero.cast("long")).alias("n_nonzero"), F.sum(F.when(nonzero, F.abs(error) / F.col("y"))).alias("sum_ape"),
        F.array(*products, *errors).alias("sums"))


class _Variable:
    """Fit of one variable: the best weights so far, the damping, and the weights tried next."""

    def __init__(self, state: dict | None = None):
        start = [0.0] * (N_WEIGHTS - 1) + [START_RATE]
        self.state = state or {"next": start, "kept": start, "error": None, "damping": 1e-3, "system": None}

    def step(self, sums: list[float], error: float) -> None:
        """Keep the tried weights if they lowered the error, and choose the next ones."""
        s = self.state
        penalty = RIDGE * sum(w * w for w in s["next"][1:-1])
        if s["error"] is None or error + penalty <= s["error"]:
            s.update(kept=s["next"], error=error + penalty, system=sums, damping=max(s["damping"] / 10, 1e-9))
        else:
            s["damping"] *= 10
        products = np.zeros((N_WEIGHTS, N_WEIGHTS))
        products[np.triu_indices(N_WEIGHTS)] = s["system"][:-N_WEIGHTS]
        products += np.triu(products, 1).T
        ridge = RIDGE * np.array([0.0] + [1.0] * (N_WEIGHTS - 2) + [0.0])
        matrix = products + np.diag(ridge + s["damping"] * (np.diag(products) + 1e-6))
        kept = np.array(s["kept"])
        new = kept + np.linalg.solve(matrix, np.array(s["system"][-N_WEIGHTS:]) - ridge * kept)
        new[-1] = np.clip(new[-1], kept[-1] / 2, min(2 * kept[-1], LARGEST_RATE))  # the slopes hold only near by
        s["next"] = new.tolist()


def _macro(sums: list, split: str, total: str, count: str = "n") -> float | None:
    means = [r[total] / r[count] for r in sums if r["split"] == split and r[count]]
    return float(np.mean(means)) if means else None


def train(rows: DataFrame, folder: str, run_id: str, max_epochs: int = MAX_EPOCHS, patience: int = PATIENCE) -> dict:
    """Fit on the rows of split ``train`` until ``patience`` epochs bring no lower macro error on ``val``.

    Every epoch's state is a version below ``folder``, so a stopped run goes on after its last
    complete epoch. Returns the last state: ``best`` epoch and its ``weights``, and the ``log``.
    """
    spark = rows.sparkSession
    found = latest_version(spark, folder)
    state = read_record(spark, found[1]) if found else {"epoch": -1, "best": -1, "weights": {}, "log": [], "fits": {}}
    while state["epoch"] + 1 < max_epochs and state["epoch"] - state["best"] < patience:
        started, epoch = time.monotonic(), state["epoch"] + 1
        fits = {v: _Variable(state["fits"].get(v)) for v in RECORD_VARIABLES}
        tried = {v: fit.state["next"] for v, fit in fits.items()}
        sums = step_sums(rows, spark.createDataFrame(list(tried.items()), "variable string, weights array<double>")).collect()
        for row in sums:  # at most one row per split and variable name
            if row["split"] == "train":
                fits[row["variable"]].step(list(row["sums"]), row["sum_sq"])
        train_loss, val_mse = _macro(sums, "train", "sum_sq"), _macro(sums, "val", "sum_sq")
        judged = train_loss if val_mse is None else val_mse
        before = min((e["judged"] for e in state["log"] if e["judged"] is not None), default=float("inf"))
        entry = {"epoch": epoch, "train_loss": train_loss, "val_mse": val_mse, "judged": judged}
        if judged is not None and judged < before:
            test_mse = _macro(sums, "test", "sum_sq")
            entry |= {"test_mse": test_mse, "test_rmse": None if test_mse is None else test_mse ** 0.5,
                      "test_mae": _macro(sums, "test", "sum_abs"), "test_mape": _macro(sums, "test", "sum_ape", "n_nonzero")}
            state |= {"best": epoch, "weights": tried}
        entry |= {"run_id": run_id, "epoch_seconds": time.monotonic() - started, "logged_at": datetime.now(UTC).isoformat()}
        state |= {"epoch": epoch, "fits": {v: fit.state for v, fit in fits.items()}, "log": [*state["log"], entry]}
        write_record(spark, state, f"{folder}/v={epoch}")
        if judged is None:
            break
    return state


def training_log(spark: SparkSession, state: dict) -> DataFrame:
    """One row per epoch in the layout of a run history, as the choice of a best epoch reads it."""
    fixed = {"dataset": "physionet", "seed": 0, "history": records.HISTORY_HOURS, "patch_size": records.PATCH_HOURS,
             "stride": records.STRIDE_HOURS}
    names = [part.split()[0] for part in LOG_SCHEMA.split(", ")]
    rows = [fixed | e | {"logged_at": datetime.fromisoformat(e["logged_at"])} for e in state["log"]]
    return spark.createDataFrame([tuple(r.get(name) for name in names) for r in rows], LOG_SCHEMA)


def saved_forecaster(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trained model: per known variable its weights, usual value, fitted range and best epoch.

    Trained once per input; the model and the log of its epochs are written as tables and read back.
    """
    src = input_path(base_dir, records.TABLE)
    key = input_key(spark, src)
    samples = records.physionet_samples(spark, base_dir)

    def build() -> DataFrame:
        rows = reuse_or_write(lambda: forecast_rows(samples), spark, table_path(spark, "forecast_rows", key))
        state = train(rows, table_path(spark, "forecaster_epochs", key), "record-forecaster")
        reuse_or_write(lambda: training_log(spark, state), spark, table_path(spark, "forecaster_log", key))
        weights = spark.createDataFrame([(v, state["weights"].get(v), state["best"]) for v in RECORD_VARIABLES],
                                        "variable string, weights array<double>, best_epoch int")
        return (weights.join(usual_values(samples), "variable", "left")
                .join(records.variable_ranges(spark, base_dir), "variable", "left").coalesce(1))

    return reuse_or_write(build, spark, table_path(spark, "forecaster", key))


def scored_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every validation and test target with the saved model's forecast ``yhat``."""
    samples, model = records.physionet_samples(spark, base_dir), saved_forecaster(spark, base_dir)
    targets = samples.filter((F.col("role") == "target") & F.col("split").isin("val", "test"))
    rows = (with_history(targets, samples)
            .join(F.broadcast(model.select("variable", "weights", "usual")), "variable"))
    return with_inputs(rows).select("record_id", "split", "variable", "t", F.col("value_scaled").alias("y"), forecast().alias("yhat"))


def evaluate_forecaster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Macro MSE, RMSE, MAE and MAPE over variables of the saved forecaster on validation and test records."""
    sums = metrics.error_sums(scored_targets(spark, base_dir), ["split", "variable"])
    return metrics.macro_errors(sums, ["split"]).select(
        "split", F.col("n_rows").cast("long").alias("n_targets"), "mse", "rmse", "mae", "mape")


def train_forecaster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the forecaster, stopping early, and report the saved model's errors and its best epoch."""
    best = saved_forecaster(spark, base_dir).agg(F.max("best_epoch").alias("best_epoch"))
    return (evaluate_forecaster(spark, base_dir).select("split", "n_targets", "mse", "mae").crossJoin(F.broadcast(best)))


def forecast_at_query_times(spark: SparkSession, base_dir: str, hours: tuple[float, float] = QUERY_HOURS,
                            n_times: int = N_QUERIES) -> DataFrame:
    """Scaled forecasts of every variable of each test record at evenly spaced hours of its horizon.

    A forecast depends only on the record's own history. Records without history get the
    forecast for the variables' usual values.
    """
    samples, model = records.physionet_samples(spark, base_dir), saved_forecaster(spark, base_dir)
    samples = samples.filter(F.col("split") == "test")
    time_max = F.broadcast(model.agg(F.max("time_max").alias("span")))
    cells = (samples.select("record_id").distinct()
             .select("record_id", F.explode(F.array(*[F.lit(v) for v in RECORD_VARIABLES])).alias("variable")))
    cells = (with_history(cells, samples)
             .join(F.broadcast(model.select("variable", "weights", "usual")), "variable").crossJoin(time_max))
    points = cells.withColumn("t", F.explode(linear_grid(*hours, n_times)))
    span = F.when(F.col("span") > 0, F.col("span")).otherwise(1e-8)
    return (with_inputs(points.withColumn("t_scaled", F.col("t") / F.coalesce(span, F.lit(1.0))))
            .select("record_id", "variable", "t", forecast().alias("yhat")))
