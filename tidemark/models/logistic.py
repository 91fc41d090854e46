"""Logistic regression by MLlib: fitted on all rows in a distributed way, saved once, loaded for scoring."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.models.store import write_record
from tidemark.session import path_has_success

# Share of every probability that is spread evenly, so that none is 0 and the log loss stays finite.
EVEN_SHARE = 1e-4


def saved_model(rows: DataFrame, path: str, penalty: float) -> LogisticRegressionModel:
    """The model below ``path``; fitted first on ``rows`` (``x`` array, ``label`` from 0, ``weight``) when there is none."""
    if path_has_success(rows.sparkSession, path + "_saved"):
        return LogisticRegressionModel.load(path)
    fit = LogisticRegression(family="multinomial", regParam=penalty, weightCol="weight", maxIter=100)
    model = fit.fit(rows.select(array_to_vector("x").alias("features"), F.col("label").cast("double").alias("label"),
                                F.col("weight").cast("double").alias("weight")))
    model.write().overwrite().save(path)  # replaces only a save that stopped half way
    write_record(rows.sparkSession, {"penalty": penalty}, path + "_saved")
    return model


def with_probabilities(rows: DataFrame, model: LogisticRegressionModel, n_classes: int) -> DataFrame:
    """``rows`` with ``p``, the probability of each class from 0; a class never trained on keeps its even share."""
    scored = model.transform(rows.withColumn("features", array_to_vector("x")))
    found = vector_to_array("probability")
    p = F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)),
                    lambda k: F.nanvl(F.coalesce(F.get(found, k), F.lit(0.0)), F.lit(1.0)) * (1 - EVEN_SHARE) + EVEN_SHARE / n_classes)
    return scored.withColumn("p", p).select(*rows.columns, "p")
