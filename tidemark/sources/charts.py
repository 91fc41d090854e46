"""ICU chart tables (one row per stay and 4-hour block) and risk score files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparse import canonical_id, nan_to_null
from tidemark.functions.vocab import CHART_FEATURES


def read_chart_csv(spark: SparkSession, path: str, columns: list[str] | None = None,
                   id_col: str = "icustayid") -> DataFrame:
    """Headed chart CSV with inferred types, optionally restricted to ``columns``.

    A missing id column is an error, since every chart job is keyed by it.
    """
    df = spark.read.csv(path, header=True, inferSchema=True)
    if id_col not in df.columns:
        raise ValueError(f"chart table at {path} has no id column {id_col!r}")
    return df.select(*columns) if columns else df


def unpivot_features(df: DataFrame, key_cols: list[str], features: list[str] = CHART_FEATURES,
                     name: str = "feature", value: str = "value") -> DataFrame:
    """Long (key..., feature, value) rows, one per chart row and feature (NaN read as NULL)."""
    return df.unpivot(key_cols, [nan_to_null(f).alias(f) for f in features], name, value)


def present_count(features: list[str] = CHART_FEATURES):
    """Number of present (not NULL, not NaN) feature cells of a row."""
    return sum((F.col(f).isNotNull() & ~F.isnan(f)).cast("int") for f in features)


def canonical_scores(scores: DataFrame) -> DataFrame:
    """Score rows with the stay id normalised to canonical text (``'200010.0'`` -> ``'200010'``)."""
    return scores.withColumn("icustayid", canonical_id("icustayid"))
