"""Jobs over the wide admission export (``admission_rows``): ingestion, cohorts and samples.

Each row is one (admission, elapsed time) with ``value_k``/``mask_k`` pairs; times are duration
text ``D days HH:MM:SS``. Samples follow the record-file preset: 24 h history, 8-hour patches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import three_way_split
from tidemark.functions.timeparse import duration_to_hours
from tidemark.operators import scaling
from tidemark.operators.ranking import global_rank
from tidemark.operators.windows import patch_ids
from tidemark.session import (input_key, input_path, input_version, read_input, reuse_or_write, stored,
                              table_path, write_table)
from tidemark.sources import wide

TABLE = "admission_rows"
HISTORY_HOURS = 24.0
PATCH_HOURS = 8.0
COHORT_T_VAL = 24.0
COHORT_T_STOP = 48.0
COHORT_TARGET_POINTS = 3

_PAIRS_SQL = [(f"value_{i}", f"mask_{i}") for i in range(12)]
_HOURS_SQL = ("(CAST(split_part(time_stamp, ' ', 1) AS DOUBLE) * 24 "
              "+ CAST(split_part(split_part(time_stamp, ' ', 3), ':', 1) AS DOUBLE) "
              "+ CAST(split_part(split_part(time_stamp, ' ', 3), ':', 2) AS DOUBLE) / 60 "
              "+ CAST(split_part(split_part(time_stamp, ' ', 3), ':', 3) AS DOUBLE) / 3600)")

# Merged admission observations stated in SQL.
ADMISSION_OBSERVATIONS_SQL = ("SELECT hadm_id, t, variable, avg(value) AS value, count(*) AS n_rows FROM ("
                              + " UNION ALL ".join(
                                  f"SELECT hadm_id, {_HOURS_SQL} AS t, '{v}' AS variable, {v} AS value "
                                  f"FROM admission_rows WHERE {m} = 1" for v, m in _PAIRS_SQL)
                              + ") GROUP BY ALL")


def _split_sql(id_expr: str) -> str:
    h = f"(('0x' || substr(md5('42:' || {id_expr}), 1, 8))::BIGINT % 100)"
    return f"CASE WHEN {h} < 60 THEN 'train' WHEN {h} < 80 THEN 'val' ELSE 'test' END"


def rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, TABLE)


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (admission, hour, variable) observations, merged once per input version and stored."""
    df = rows(spark, base_dir)
    return stored(spark, "admission_observations_store", input_path(base_dir, TABLE),
                  lambda: wide.merged_observations(df, "hadm_id", duration_to_hours("time_stamp"),
                                                   wide.value_mask_pairs(df)))


INGEST_ADMISSION_CSV_SQL = ADMISSION_OBSERVATIONS_SQL


def ingest_admission_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long per-(admission, hour, variable) observations; writes them and the mask report."""
    src = input_path(base_dir, TABLE)
    df = rows(spark, base_dir)
    pairs = wide.value_mask_pairs(df)
    write_table(wide.mask_violations(df, pairs), table_path(spark, "admission_mask_report", input_key(spark, src)))
    return observations(spark, base_dir)


ADMISSION_COHORT_SAMPLES_SQL = f"""
WITH obs AS ({ADMISSION_OBSERVATIONS_SQL}),
cohort AS (SELECT hadm_id FROM obs GROUP BY hadm_id
           HAVING bool_or(t <= {COHORT_T_VAL}) AND bool_or(t > {COHORT_T_VAL} AND t < {COHORT_T_STOP})),
ids AS (SELECT c.hadm_id, row_number() OVER (ORDER BY min(a.row_idx)) - 1 AS new_id
        FROM cohort c JOIN admission_rows a USING (hadm_id) GROUP BY c.hadm_id),
tp AS (SELECT hadm_id, t, dense_rank() OVER (PARTITION BY hadm_id ORDER BY t) AS r
       FROM (SELECT DISTINCT hadm_id, t FROM obs WHERE t > {COHORT_T_VAL} AND t < {COHORT_T_STOP}))
SELECT o.hadm_id, i.new_id, 'history' AS role, o.t, o.variable, o.value
FROM obs o JOIN ids i USING (hadm_id) WHERE o.t <= {COHORT_T_VAL}
UNION ALL
SELECT o.hadm_id, i.new_id, 'target', o.t, o.variable, o.value
FROM obs o JOIN ids i USING (hadm_id) JOIN tp USING (hadm_id, t) WHERE tp.r <= {COHORT_TARGET_POINTS}
"""


def admission_cohort_samples(spark: SparkSession, base_dir: str, t_val: float = COHORT_T_VAL,
                             t_stop: float = COHORT_T_STOP, k: int = COHORT_TARGET_POINTS) -> DataFrame:
    """Admissions with data before and after ``t_val``: history up to ``t_val`` plus the next ``k``
    target times before ``t_stop``; admissions renumbered 0.. by their first row in the export."""
    df = rows(spark, base_dir)
    obs = observations(spark, base_dir)
    t = F.col("t")
    in_window = (t > t_val) & (t < t_stop)
    cohort = (obs.groupBy("hadm_id").agg(F.bool_or(t <= t_val).alias("_a"), F.bool_or(in_window).alias("_b"))
              .filter(F.col("_a") & F.col("_b")).select("hadm_id"))
    first_row = df.groupBy("hadm_id").agg(F.min("row_idx").alias("_first")).join(cohort, "hadm_id", "left_semi")
    ids = global_rank(first_row, ["_first", "hadm_id"], "_rank").select(
        "hadm_id", (F.col("_rank") - 1).alias("new_id"))
    members = obs.join(ids, "hadm_id")
    history = members.filter(t <= t_val).withColumn("role", F.lit("history"))
    points = members.filter(in_window).select("hadm_id", "t").distinct()
    first_k = (points.withColumn("_r", F.dense_rank().over(Window.partitionBy("hadm_id").orderBy("t")))
               .filter(F.col("_r") <= k).select("hadm_id", "t"))
    targets = members.join(first_k, ["hadm_id", "t"], "left_semi").withColumn("role", F.lit("target"))
    cols = ["hadm_id", "new_id", "role", "t", "variable", "value"]
    return history.select(*cols).unionByName(targets.select(*cols))


PREPARE_ADMISSION_SAMPLES_SQL = f"""
WITH obs AS ({ADMISSION_OBSERVATIONS_SQL}),
fit AS (SELECT * FROM obs WHERE {_split_sql('CAST(hadm_id AS VARCHAR)')} IN ('train', 'val')),
ranges AS (SELECT variable, min(value) AS vmin, max(value) AS vmax, (SELECT max(t) FROM fit) AS time_max
           FROM fit GROUP BY variable)
SELECT o.hadm_id, {_split_sql('CAST(o.hadm_id AS VARCHAR)')} AS split, o.variable, o.t,
       CASE WHEN o.t < 24 THEN 'history' ELSE 'target' END AS role,
       o.t / CASE WHEN r.time_max = 0 THEN 1e-8 ELSE r.time_max END AS t_scaled,
       (o.value - r.vmin) / CASE WHEN r.vmax = r.vmin THEN 1e-8 ELSE r.vmax - r.vmin END AS value_scaled,
       CASE WHEN o.t < 24 THEN [CAST(floor(o.t / 8) AS INTEGER)] ELSE [] END AS patch_ids
FROM obs o JOIN ranges r USING (variable)
"""


def prepare_admission_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admission preset: split by admission, fit ranges on train+val, scale, cut at 24 h, patch.

    Writes the splits, ranges and samples tables; stored samples are reused on rerun.
    """
    src = input_path(base_dir, TABLE)
    params = (src, input_version(spark, src), HISTORY_HOURS, PATCH_HOURS)

    def build():
        obs = observations(spark, base_dir).withColumn("split", three_way_split(F.col("hadm_id").cast("string")))
        write_table(obs.select("hadm_id", "split").distinct(),
                    table_path(spark, "admission_splits", input_key(spark, src)))
        ranges = write_table(scaling.fit_ranges(obs.filter(F.col("split").isin("train", "val"))),
                             table_path(spark, "admission_ranges", input_key(spark, src)))
        t = F.col("t")
        return (obs.join(F.broadcast(ranges), "variable")
                .select("hadm_id", "split", "variable", "t",
                        F.when(t < HISTORY_HOURS, "history").otherwise("target").alias("role"),
                        scaling.time_scaled("t").alias("t_scaled"),
                        scaling.minmax_scaled("value").alias("value_scaled"),
                        patch_ids(t, HISTORY_HOURS, PATCH_HOURS, PATCH_HOURS).alias("patch_ids")))

    return reuse_or_write(build, spark, table_path(spark, "admission_samples", *params))
