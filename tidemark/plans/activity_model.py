"""Classifier that names the activity at every time point of a body-sensor session.

A time point is described by the mean position of every tag in the half seconds around it. All
points of one half second and class share that description, so they travel as one weighted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import three_way_split
from tidemark.functions.vocab import ACTIVITY_CLASSES, SENSOR_AXES, SENSOR_TAGS
from tidemark.models.logistic import saved_model, with_probabilities
from tidemark.operators.scaling import filled_z_scores, fit_standardizer
from tidemark.plans import activity
from tidemark.session import input_key, input_path, reuse_or_write, table_path
from tidemark.sources import sensors

BLOCK_MS = 500
REACH = 1  # blocks before and after a time point's own that count for it
CHANNELS = [f"channel_{i}" for i in range(len(SENSOR_TAGS) * len(SENSOR_AXES))]
N_CLASSES = max(ACTIVITY_CLASSES.values()) + 1
PENALTY = 0.01


def positions(observations: DataFrame) -> DataFrame:
    """Mean of every channel around each half-second ``block`` of a session; NULL for a channel without readings."""
    block = F.floor(F.col("t") / BLOCK_MS)
    here = {c: F.when(F.col("var_idx") == i, F.col("value")) for i, c in enumerate(CHANNELS)}
    sums = observations.groupBy("record_id", block.alias("at")).agg(
        *[F.sum(v).alias(c) for c, v in here.items()], *[F.count(v).alias(f"n_{c}") for c, v in here.items()])
    spread = sums.withColumn("block", F.explode(F.sequence(F.col("at") - REACH, F.col("at") + REACH)))
    return spread.groupBy("record_id", "block").agg(
        *[F.try_divide(F.sum(c), F.sum(f"n_{c}")).alias(c) for c in CHANNELS])


def labelled_points(labels: DataFrame) -> DataFrame:
    """Time points with a class, counted as ``weight`` per session, half second and smallest class."""
    return (labels.filter(F.size("classes") > 0)
            .groupBy("record_id", F.floor(F.col("t") / BLOCK_MS).alias("block"), F.col("classes")[0].alias("label"))
            .agg(F.count(F.lit(1)).alias("weight")).withColumn("split", three_way_split("record_id")))


def train_activity_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the sessions of the training split and report accuracy and log loss of every split.

    Sessions, never single time points, are split. The accuracy of always naming the most frequent
    training class stands beside the model's. Without training points the three figures are NULL.
    The scaler and the model are saved for later scoring.
    """
    key = input_key(spark, input_path(base_dir, activity.TABLE))

    def build() -> DataFrame:
        points = labelled_points(sensors.activity_labels(activity.lines(spark, base_dir)))
        return points.join(positions(activity.observations(spark, base_dir)), ["record_id", "block"], "left")

    rows = reuse_or_write(build, spark, table_path(spark, "activity_points", key))
    training = rows.filter(F.col("split") == "train")
    usual = (training.groupBy("label").agg(F.sum("weight").alias("n"))
             .orderBy(F.desc("n"), "label").first())  # at most seven classes
    if usual is None:
        hit = baseline = loss = F.lit(None).cast("double")
    else:
        scaler = reuse_or_write(lambda: fit_standardizer(training, CHANNELS), spark, table_path(spark, "activity_scaler", key))
        rows = rows.withColumn("x", filled_z_scores(CHANNELS, scaler.collect()))
        model = saved_model(rows.filter(F.col("split") == "train"), table_path(spark, "activity_classifier", key, PENALTY), PENALTY)
        rows = with_probabilities(rows, model, N_CLASSES)
        hit = (F.array_position("p", F.array_max("p")) - 1 == F.col("label")).cast("double")
        baseline = (F.col("label") == usual["label"]).cast("double")
        loss = -F.log(F.get("p", F.col("label")))
    n = F.sum("weight")
    return rows.groupBy("split").agg(
        F.countDistinct("record_id").alias("n_sessions"), n.alias("n_points"),
        (F.sum(hit * F.col("weight")) / n).alias("accuracy"), (F.sum(loss * F.col("weight")) / n).alias("log_loss"),
        (F.sum(baseline * F.col("weight")) / n).alias("baseline_accuracy"))
