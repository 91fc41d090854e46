"""Profiles that span several input tables: text columns and sequence lengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.describe import text_frequencies
from tidemark.operators.lengths import length_summary, series_lengths
from tidemark.operators.windows import extent_chunk_count
from tidemark.plans import activity, admissions, records
from tidemark.session import read_input

# Text columns of the raw tables.
TEXT_COLUMNS = {
    "chart_events": ["record_id", "set_name", "time_text", "parameter"],
    "admission_rows": ["time_stamp"],
    "sensor_lines": ["record_id", "tag_id", "date_text", "label"],
    "risk_scores": ["icustayid"],
    "forecasts": ["run_id", "record_id", "variable"],
    "class_outputs": ["run_id", "task", "record_id"],
    "run_history": ["run_id", "dataset"],
}

TEXT_COLUMN_PROFILE_SQL = f"""
WITH columns(table_name, column_name) AS (
  VALUES {", ".join(f"('{t}', '{c}')" for t, names in TEXT_COLUMNS.items() for c in names)}
), texts AS (
  {" UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS v FROM {t}"
                      for t, names in TEXT_COLUMNS.items() for c in names)}
), f AS (SELECT table_name, column_name, v, count(*) AS c FROM texts WHERE v <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY c DESC, v) AS place FROM f),
s AS (SELECT table_name, column_name, sum(c)::BIGINT AS n, count(*) AS n_distinct,
             max(v) FILTER (WHERE place = 1) AS top, max(c) AS freq FROM r GROUP BY ALL)
SELECT table_name, column_name, coalesce(n, 0) AS n, coalesce(n_distinct, 0) AS n_distinct, top, freq
FROM columns LEFT JOIN s USING (table_name, column_name)
"""


def text_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text column of the raw tables: texts, distinct texts, the most frequent one and its rows.

    NULL and empty text are missing. Texts are compared exactly, so stray case or spaces show up as
    separate values; ties for the most frequent text go to the smallest.
    """
    def texts(table: str) -> DataFrame:
        names = TEXT_COLUMNS[table]
        present = read_input(spark, base_dir, table).select([F.nullif(c, F.lit("")).alias(c) for c in names])
        return present.unpivot([], names, "column_name", "value").withColumn("table_name", F.lit(table))

    keys = ["table_name", "column_name"]
    found = text_frequencies(reduce(DataFrame.unionByName, map(texts, TEXT_COLUMNS)), keys)
    columns = spark.createDataFrame([(t, c) for t, names in TEXT_COLUMNS.items() for c in names],
                                    "table_name string, column_name string")
    return columns.join(found, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("unique", F.lit(0)).alias("n_distinct"), "top", "freq")


DATASET_SEQUENCE_LENGTHS_SQL = f"""
WITH chunks AS (
  SELECT greatest(0, ceil((max(t) - {activity.HISTORY_MS}) / {activity.HORIZON_MS}))::BIGINT AS n
  FROM ({activity.SENSOR_OBSERVATIONS_SQL}) GROUP BY record_id
), totals AS (
  SELECT 'physionet' AS dataset, count(DISTINCT record_id) AS n_series FROM chart_events
  UNION ALL SELECT 'mimic', count(DISTINCT hadm_id) FROM admission_rows
  UNION ALL SELECT 'activity', coalesce(sum(n), 0)::BIGINT FROM chunks
), points AS (
  SELECT DISTINCT 'physionet' AS dataset, record_id AS series, t, t < 24 AS early FROM ({records.OBSERVATIONS_SQL})
  UNION ALL SELECT DISTINCT 'mimic', hadm_id::VARCHAR, t, t < 24 FROM ({admissions.ADMISSION_OBSERVATIONS_SQL})
  UNION ALL SELECT DISTINCT 'activity', chunk_id, t_local, t_local < {activity.HISTORY_MS}
  FROM ({activity.PREPARE_ACTIVITY_CHUNKS_SQL})
), found AS (
  SELECT dataset, count(*) FILTER (WHERE early) AS h, count(*) FILTER (WHERE NOT early) AS g
  FROM points GROUP BY dataset, series
), every AS (
  SELECT * FROM found UNION ALL
  SELECT dataset, 0, 0 FROM (SELECT dataset, unnest(range(0, n_series - coalesce(c, 0)))
                             FROM totals LEFT JOIN (SELECT dataset, count(*) AS c FROM found GROUP BY 1) USING (dataset))
)
SELECT dataset, n_series, max(h) AS max_history_len, max(g) AS max_target_len, quantile_disc(h, 0.5) AS median_history_len
FROM totals LEFT JOIN every USING (dataset) GROUP BY dataset, n_series
"""


def dataset_sequence_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest history and horizon and lower-median history of record files, admissions and sensor chunks.

    Lengths are distinct times before and after 24 hours (3 seconds in sensor chunks); they tell how
    much memory padded batches need. Series without observations count as 0.
    """
    stays, admitted = records.observations(spark, base_dir), admissions.observations(spark, base_dir)
    sensors = activity.observations(spark, base_dir)
    ends = sensors.groupBy("record_id").agg(F.max("t").alias("end"))
    n_chunks = F.sum(extent_chunk_count(F.col("end"), activity.HISTORY_MS, activity.HORIZON_MS))
    sets = {
        "physionet": (series_lengths(stays, ["record_id"], "t", records.HISTORY_HOURS, stays.count()),
                      records.lines(spark, base_dir).agg(F.countDistinct("record_id").alias("n_series"))),
        "mimic": (series_lengths(admitted, ["hadm_id"], "t", admissions.HISTORY_HOURS, admitted.count()),
                  admissions.rows(spark, base_dir).agg(F.countDistinct("hadm_id").alias("n_series"))),
        "activity": (series_lengths(activity.chunk_rows(sensors), ["chunk_id"], "t_local", activity.HISTORY_MS,
                                    sensors.count() * (activity.HISTORY_MS // activity.HORIZON_MS + 1)),
                     ends.agg(F.coalesce(n_chunks, F.lit(0)).cast("long").alias("n_series"))),
    }
    lengths = [found.select(F.lit(name).alias("dataset"), "history_len", "target_len") for name, (found, _) in sets.items()]
    totals = [total.select(F.lit(name).alias("dataset"), "n_series") for name, (_, total) in sets.items()]
    return length_summary(reduce(DataFrame.unionByName, lengths), reduce(DataFrame.unionByName, totals), "dataset")
