"""Jobs over the climate station export (``station_rows``): ingestion, packing and chunking.

``time`` runs 0 to 200 for 48 months. Preset: every station's 48-month span is cut into 24
samples of 24 months history plus a 1-month horizon; 2-month patches; values stay unscaled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import three_way_split
from tidemark.functions.vocab import STATION_VALUE_COLUMNS
from tidemark.operators import scaling
from tidemark.operators.lengths import length_summary, series_lengths
from tidemark.operators.periodic import strongest_cycles
from tidemark.operators.windows import explode_chunks, single_patch_id, span_chunk_count
from tidemark.session import input_path, read_input, stored
from tidemark.sources import wide

TABLE = "station_rows"
TIME_UNITS = 200.0
SPAN_MONTHS = 48.0
HISTORY_MONTHS = 24.0
HORIZON_MONTHS = 1.0
PATCH_MONTHS = 2.0
N_CHUNKS = span_chunk_count(SPAN_MONTHS, HISTORY_MONTHS, HORIZON_MONTHS)

STATION_OBSERVATIONS_SQL = ("SELECT station_id, t, variable, avg(value) AS value, count(*) AS n_rows FROM ("
                            + " UNION ALL ".join(
                                f"SELECT station_id, time * 48 / 200 AS t, 'value_{i}' AS variable, value_{i} AS value "
                                f"FROM station_rows WHERE mask_{i} = 1" for i in range(5))
                            + ") GROUP BY ALL")


def rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, TABLE)


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (station, month, variable) observations, merged once per input version and stored."""
    df = rows(spark, base_dir)
    t = F.col("time") * SPAN_MONTHS / TIME_UNITS
    return stored(spark, "station_observations_store", input_path(base_dir, TABLE),
                  lambda: wide.merged_observations(df, "station_id", t, wide.value_mask_pairs(df)))


INGEST_STATION_CSV_SQL = STATION_OBSERVATIONS_SQL


def ingest_station_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long monthly observations per station and variable; writes the observations table."""
    return observations(spark, base_dir)


PACK_STATION_SERIES_SQL = f"""
WITH obs AS ({STATION_OBSERVATIONS_SQL}),
p AS (SELECT station_id, t, map_from_entries(list((variable, value))) AS m FROM obs GROUP BY ALL),
d AS (SELECT station_id, t,
             [coalesce(m[n], 0.0) FOR n IN [{', '.join(repr(v) for v in STATION_VALUE_COLUMNS)}]] AS v,
             [CASE WHEN m[n] IS NULL THEN 0 ELSE 1 END FOR n IN [{', '.join(repr(v) for v in STATION_VALUE_COLUMNS)}]] AS k
      FROM p)
SELECT station_id, count(*)::INTEGER AS n_tp, list(t ORDER BY t) AS tt, list(v ORDER BY t) AS vals,
       list(k ORDER BY t) AS mask
FROM d GROUP BY station_id
"""


def pack_station_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's whole series as time-ordered ragged arrays of times, 5-value rows and masks."""
    obs = observations(spark, base_dir)
    per_t = obs.groupBy("station_id", "t").agg(
        F.map_from_entries(F.collect_list(F.struct("variable", "value"))).alias("cells"))
    names = F.array(*[F.lit(v) for v in STATION_VALUE_COLUMNS])
    per_t = per_t.select(
        "station_id", "t",
        F.transform(names, lambda n: F.coalesce(F.element_at("cells", n), F.lit(0.0))).alias("v"),
        F.transform(names, lambda n: F.when(F.element_at("cells", n).isNotNull(), 1).otherwise(0)).alias("k"))
    packed = per_t.groupBy("station_id").agg(F.array_sort(F.collect_list(F.struct("t", "v", "k"))).alias("pts"))
    return packed.select("station_id", F.size("pts").cast("int").alias("n_tp"),
                         F.transform("pts", lambda p: p["t"]).alias("tt"),
                         F.transform("pts", lambda p: p["v"]).alias("vals"),
                         F.transform("pts", lambda p: p["k"]).alias("mask"))


def chunk_rows(obs: DataFrame) -> DataFrame:
    """Rows of the 24 fixed monthly samples: chunk k holds ``k <= t < k + 25``; the last also t = 48.

    The span is the same for every station, so membership needs no per-station aggregate and
    the rows are exploded in place without a shuffle.
    """
    chunked = explode_chunks(obs, "t", F.lit(SPAN_MONTHS), HISTORY_MONTHS, HORIZON_MONTHS, F.lit(N_CHUNKS))
    t_local = F.col("t") - F.col("k")
    return chunked.select(
        "station_id", three_way_split(F.col("station_id").cast("string")).alias("split"),
        F.col("k").cast("int").alias("k"), F.col("k").cast("double").alias("t_bias"), t_local.alias("t_local"),
        "variable", "value", F.when(t_local < HISTORY_MONTHS, "history").otherwise("target").alias("role"))


def _split_sql(id_expr: str) -> str:
    h = f"(('0x' || substr(md5('42:' || {id_expr}), 1, 8))::BIGINT % 100)"
    return f"CASE WHEN {h} < 60 THEN 'train' WHEN {h} < 80 THEN 'val' ELSE 'test' END"


PREPARE_STATION_CHUNKS_SQL = f"""
WITH obs AS ({STATION_OBSERVATIONS_SQL}),
ks AS (SELECT unnest(range(0, {N_CHUNKS})) AS k)
SELECT o.station_id, {_split_sql('CAST(o.station_id AS VARCHAR)')} AS split, ks.k::INTEGER AS k,
       ks.k::DOUBLE AS t_bias, o.t - ks.k AS t_local, o.variable, o.value,
       CASE WHEN o.t - ks.k < {HISTORY_MONTHS} THEN 'history' ELSE 'target' END AS role
FROM obs o JOIN ks ON (o.t >= ks.k AND o.t < ks.k + {HISTORY_MONTHS + HORIZON_MONTHS})
   OR (o.t = {SPAN_MONTHS} AND ks.k + {HISTORY_MONTHS + HORIZON_MONTHS} = {SPAN_MONTHS})
"""


def prepare_station_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut every station's 48 months into 24 samples of 24 months history plus 1 month horizon."""
    return chunk_rows(observations(spark, base_dir))


STATION_PATCH_SAMPLES_SQL = f"""
WITH c AS ({PREPARE_STATION_CHUNKS_SQL}),
m AS (SELECT max(t) AS time_max FROM ({STATION_OBSERVATIONS_SQL}))
SELECT station_id, k, variable, t_local, role, (t_local + t_bias) / time_max AS t_scaled, value,
       CASE WHEN t_local < {HISTORY_MONTHS} THEN CAST(floor(t_local / {PATCH_MONTHS}) AS INTEGER) END AS patch_id
FROM c CROSS JOIN m
"""


def station_patch_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station preset samples: unscaled values, ``(t_local + t_bias) / time_max``, 2-month patches."""
    obs = observations(spark, base_dir)
    tmax = obs.agg(F.max("t").alias("time_max"))
    return (chunk_rows(obs).crossJoin(F.broadcast(tmax))
            .select("station_id", "k", "variable", "t_local", "role",
                    scaling.time_scaled("t_local", "time_max", bias_col="t_bias").alias("t_scaled"), "value",
                    single_patch_id(F.col("t_local"), HISTORY_MONTHS, PATCH_MONTHS).alias("patch_id")))


SEQUENCE_LENGTH_STATS_SQL = f"""
WITH c AS ({PREPARE_STATION_CHUNKS_SQL}),
ks AS (SELECT DISTINCT s.station_id, k.k FROM station_rows s CROSS JOIN (SELECT unnest(range(0, {N_CHUNKS})) AS k) k),
l AS (SELECT station_id, k, count(DISTINCT t_local) FILTER (WHERE t_local < {HISTORY_MONTHS}) AS h,
             count(DISTINCT t_local) FILTER (WHERE t_local >= {HISTORY_MONTHS}) AS g FROM c GROUP BY ALL),
a AS (SELECT coalesce(l.h, 0) AS h, coalesce(l.g, 0) AS g FROM ks LEFT JOIN l USING (station_id, k))
SELECT count(*) AS n_chunks, max(h) AS max_history_len, max(g) AS max_target_len,
       quantile_disc(h, 0.5) AS median_history_len FROM a
"""


def sequence_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest history and horizon and the lower-median history length over all station chunks.

    Empty chunks count as length 0.
    """
    chunks = chunk_rows(observations(spark, base_dir))
    lengths = series_lengths(chunks, ["station_id", "k"], "t_local", HISTORY_MONTHS).withColumn("dataset", F.lit(TABLE))
    totals = (rows(spark, base_dir).select("station_id").distinct()
              .agg((F.count(F.lit(1)) * N_CHUNKS).alias("n_series")).withColumn("dataset", F.lit(TABLE)))
    return length_summary(lengths, totals, "dataset").select(
        F.col("n_series").alias("n_chunks"), "max_history_len", "max_target_len", "median_history_len")


SEASON_MONTHS = list(range(2, 25))

STATION_SEASONALITY_SQL = f"""
WITH obs AS ({STATION_OBSERVATIONS_SQL}),
p AS (SELECT station_id, variable, value AS y, k AS period, sin(2 * pi() * t / k) AS s, cos(2 * pi() * t / k) AS c
      FROM obs, (SELECT unnest({SEASON_MONTHS}) AS k)),
m AS (SELECT station_id, variable, period, count(*) AS n, var_pop(y) AS yy, var_pop(s) AS ss, var_pop(c) AS cc,
             covar_pop(s, c) AS sc, covar_pop(s, y) AS sy, covar_pop(c, y) AS cy
      FROM p GROUP BY ALL HAVING count(*) >= 10 AND min(y) < max(y)),
f AS (SELECT *, (sy * cc - cy * sc) / (ss * cc - sc * sc) AS a, (cy * ss - sy * sc) / (ss * cc - sc * sc) AS b
      FROM m WHERE ss * cc - sc * sc > 1e-9),
r AS (SELECT *, (a * sy + b * cy) / yy AS share FROM f)
SELECT station_id, variable, n, period, share, a AS sin_coef, b AS cos_coef, sqrt(a * a + b * b) AS amplitude
FROM r QUALIFY row_number() OVER (PARTITION BY station_id, variable ORDER BY share DESC, period) = 1
"""


def station_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strongest cycle of 2 to 24 months of every station and climate variable with at least ten observations."""
    return strongest_cycles(observations(spark, base_dir), ["station_id", "variable"], SEASON_MONTHS)
