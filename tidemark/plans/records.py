"""Jobs over ICU record-file lines (table ``chart_events``).

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds ``chart_events.parquet``, a
Parquet copy of the raw ``Time,Parameter,Value`` lines (``sources.records.read_record_files``
turns raw files into the same layout). The ``*_SQL`` constants state each result in SQL over the
same input tables; the test suite runs them in DuckDB against the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import seeded_hash, three_way_split
from tidemark.functions.timeparse import quantize
from tidemark.functions.vocab import RECORD_ID_PARAMETER, RECORD_VARIABLES, RECORD_VARIABLES_SORTED
from tidemark.operators import scaling
from tidemark.operators.quantiles import exact_quantiles
from tidemark.operators.ranking import global_rank
from tidemark.operators.spread import spread
from tidemark.operators.windows import patch_ids, time_point_rank, with_lag
from tidemark.session import (input_key, input_path, input_version, read_input, reuse_or_write, stored,
                              table_path, write_table)
from tidemark.sources.records import quarantined_lines, record_observations

TABLE = "chart_events"

# Sample preparation preset for the record files: 24 h of history cut into three 8-hour patches.
HISTORY_HOURS = 24.0
PATCH_HOURS = 8.0
STRIDE_HOURS = 8.0

_NAMES_SQL = ", ".join(f"'{n}'" for n in RECORD_VARIABLES)
_SORTED_NAMES_SQL = ", ".join(f"'{n}'" for n in RECORD_VARIABLES_SORTED)

# Merged observations stated in SQL; the other record queries build on it.
OBSERVATIONS_SQL = f"""
WITH distinct_lines AS (
  SELECT DISTINCT record_id, line_no, time_text, parameter, value FROM chart_events
)
SELECT record_id,
       CAST(split_part(time_text, ':', 1) AS DOUBLE) + CAST(split_part(time_text, ':', 2) AS DOUBLE) / 60 AS t,
       parameter AS variable, avg(value) AS value, count(*) AS n_lines
FROM distinct_lines
WHERE parameter IN ({_NAMES_SQL})
GROUP BY ALL
"""

# Split of an id by its seeded MD5 bucket, stated in SQL.
def _split_sql(id_expr: str) -> str:
    h = f"(('0x' || substr(md5('42:' || {id_expr}), 1, 8))::BIGINT % 100)"
    return f"CASE WHEN {h} < 60 THEN 'train' WHEN {h} < 80 THEN 'val' ELSE 'test' END"


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, TABLE)


def observations(spark: SparkSession, base_dir: str, quantum: float | None = None) -> DataFrame:
    """Merged observations of all record files (see ``sources.records.record_observations``).

    The merge runs once per input version and time grid; later jobs read the stored table. A coarser
    grid is built from the merged observations, each weighted by its lines, not from the lines.
    """
    def build():
        if not quantum:
            return record_observations(lines(spark, base_dir))
        return (spread(observations(spark, base_dir), "record_id", "variable")
                .groupBy("record_id", quantize("t", quantum).alias("t"), "variable")
                .agg((F.sum(F.col("value") * F.col("n_lines")) / F.sum("n_lines")).alias("value"),
                     F.sum("n_lines").alias("n_lines")))

    return stored(spark, "record_observations_store", input_path(base_dir, TABLE), build, quantum)


def with_split(df: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Add the record's train/val/test split (a pure function of the id, so no join is needed)."""
    return df.withColumn("split", three_way_split(id_col))


# ---------------------------------------------------------------------------------------------
# Ingestion and quality

INGEST_RECORD_FILES_SQL = OBSERVATIONS_SQL


def ingest_record_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse, validate and merge all record-file lines into the observations table.

    Writes the merged observations and a quarantine table of lines with unknown names (record,
    line number, name). Writes overwrite the previous result, so a rerun after a stop leaves one
    copy of each row.
    """
    src = input_path(base_dir, TABLE)
    write_table(quarantined_lines(lines(spark, base_dir)), table_path(spark, "record_quarantine", input_key(spark, src)))
    return observations(spark, base_dir)


QUANTIZE_OBSERVATIONS_SQL = f"""
WITH distinct_lines AS (
  SELECT DISTINCT record_id, line_no, time_text, parameter, value FROM chart_events
)
SELECT record_id,
       round_even(CAST(split_part(time_text, ':', 1) AS DOUBLE) + CAST(split_part(time_text, ':', 2) AS DOUBLE) / 60, 0) AS t,
       parameter AS variable, avg(value) AS value, count(*) AS n_lines
FROM distinct_lines
WHERE parameter IN ({_NAMES_SQL})
GROUP BY ALL
"""


def quantize_observations(spark: SparkSession, base_dir: str, quantum: float = 1.0) -> DataFrame:
    """Observations with times snapped to a ``quantum``-hour grid (halves to even), merged again."""
    return observations(spark, base_dir, quantum)


OBSERVATION_QUALITY_REPORT_SQL = f"""
WITH per_line AS (
  SELECT set_name, coalesce(parameter, '') AS parameter, record_id, line_no,
         count(*) AS copies, sum(CASE WHEN value = -1 THEN 1 ELSE 0 END) AS placeholders
  FROM chart_events GROUP BY ALL
)
SELECT set_name, parameter, sum(copies)::BIGINT AS n_lines, (sum(copies) - count(*))::BIGINT AS n_repeated,
       sum(placeholders)::BIGINT AS n_placeholder, count(DISTINCT record_id) AS n_records,
       parameter IN ('{RECORD_ID_PARAMETER}', {_NAMES_SQL}) AS known
FROM per_line GROUP BY set_name, parameter
"""


def observation_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line, repeat, placeholder and record counts per (record set, raw parameter name).

    Copies are first folded per raw line, after a shuffle spread over record and line number: almost
    every line is a group of its own, so folding before the shuffle would only fill memory. The
    final per-name aggregate sees one row per record and name.
    """
    raw = lines(spark, base_dir).withColumn("parameter", F.coalesce("parameter", F.lit("")))
    per_line = (spread(raw, "record_id", "line_no").groupBy("set_name", "parameter", "record_id", "line_no")
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.sum(F.when(F.col("value") == -1, 1).otherwise(0)).alias("placeholders")))
    return (per_line.groupBy("set_name", "parameter")
            .agg(F.sum("copies").cast("long").alias("n_lines"),
                 (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("n_repeated"),
                 F.sum("placeholders").cast("long").alias("n_placeholder"),
                 F.countDistinct("record_id").alias("n_records"))
            .withColumn("known", F.col("parameter").isin([RECORD_ID_PARAMETER] + RECORD_VARIABLES)))


def approx_record_counts_per_variable(spark: SparkSession, base_dir: str,
                                      rsd: float = 0.01) -> DataFrame:
    """Per known variable: exact line count and a HyperLogLog++ estimate of distinct records.

    The sketch is merged map-side, so the shuffle carries one small sketch per variable and task
    instead of the record ids.
    """
    known = lines(spark, base_dir).filter(F.col("parameter").isin(RECORD_VARIABLES))
    return (known.groupBy(F.col("parameter").alias("variable"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.approx_count_distinct("record_id", rsd=rsd).cast("long").alias("approx_records")))


# ---------------------------------------------------------------------------------------------
# Splits, ranges and samples

ASSIGN_ENTITY_SPLITS_SQL = f"""
SELECT DISTINCT record_id, {_split_sql('record_id')} AS split FROM chart_events
"""


def assign_entity_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train/val/test (60/20/20) per record by seeded hash of the id; writes the splits table."""
    splits = with_split(lines(spark, base_dir).select("record_id").distinct())
    return write_table(splits, table_path(spark, "record_splits", input_key(spark, input_path(base_dir, TABLE))))


VARIABLE_RANGES_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL}),
fit AS (SELECT * FROM obs WHERE {_split_sql('record_id')} IN ('train', 'val'))
SELECT variable, min(value) AS vmin, max(value) AS vmax, (SELECT max(t) FROM fit) AS time_max
FROM fit GROUP BY variable
"""


def fit_record_ranges(obs: DataFrame) -> DataFrame:
    """Ranges fitted on train and validation records at all times (horizons included)."""
    fit = with_split(obs).filter(F.col("split").isin("train", "val"))
    return scaling.fit_ranges(fit)


def variable_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-variable min/max and overall max time on train+val records; writes the ranges table."""
    ranges = fit_record_ranges(observations(spark, base_dir))
    return write_table(ranges, table_path(spark, "record_ranges", input_key(spark, input_path(base_dir, TABLE))))


def build_samples(obs: DataFrame, ranges: DataFrame, history: float = HISTORY_HOURS,
                  patch: float = PATCH_HOURS, stride: float = STRIDE_HOURS,
                  id_col: str = "record_id") -> DataFrame:
    """Scaled, split and patched sample rows from observations and fitted ranges.

    role is 'history' for ``t < history`` else 'target'; values are min-max scaled (1e-8 guard),
    times divided by ``time_max``; history rows get the patches holding them.
    """
    t = F.col("t")
    return (with_split(obs, id_col)
            .join(F.broadcast(ranges), "variable")
            .select(id_col, "split", "variable", "t",
                    F.when(t < history, "history").otherwise("target").alias("role"),
                    scaling.time_scaled("t", "time_max").alias("t_scaled"),
                    scaling.minmax_scaled("value").alias("value_scaled"),
                    patch_ids(t, history, patch, stride).alias("patch_ids")))


def unranged_variables(obs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Variables observed somewhere but without a fitted range, with their observation counts."""
    return (obs.join(F.broadcast(ranges.select("variable")), "variable", "left_anti")
               .groupBy("variable").agg(F.count(F.lit(1)).alias("n_observations")))


def _samples_sql(observations_sql: str) -> str:
    return f"""
WITH obs AS ({observations_sql}),
fit AS (SELECT * FROM obs WHERE {_split_sql('record_id')} IN ('train', 'val')),
ranges AS (SELECT variable, min(value) AS vmin, max(value) AS vmax, (SELECT max(t) FROM fit) AS time_max
           FROM fit GROUP BY variable)
SELECT o.record_id, {_split_sql('o.record_id')} AS split, o.variable, o.t,
       CASE WHEN o.t < 24 THEN 'history' ELSE 'target' END AS role,
       o.t / CASE WHEN r.time_max = 0 THEN 1e-8 ELSE r.time_max END AS t_scaled,
       (o.value - r.vmin) / CASE WHEN r.vmax = r.vmin THEN 1e-8 ELSE r.vmax - r.vmin END AS value_scaled,
       CASE WHEN o.t < 24 THEN [CAST(floor(o.t / 8) AS INTEGER)] ELSE [] END AS patch_ids
FROM obs o JOIN ranges r USING (variable)
"""


PREPARE_PHYSIONET_SAMPLES_SQL = _samples_sql(OBSERVATIONS_SQL)


def physionet_samples(spark: SparkSession, base_dir: str, quantum: float | None = None) -> DataFrame:
    """Sample rows of the record-file preset, stored once per input and time grid and reused on rerun.

    Also writes the splits, ranges and unranged-variable report next to the samples.
    """
    src = input_path(base_dir, TABLE)
    params = (src, input_version(spark, src), HISTORY_HOURS, PATCH_HOURS, STRIDE_HOURS, quantum)

    def build():
        obs = observations(spark, base_dir, quantum)
        grid = [quantum] if quantum else []
        ranges = write_table(fit_record_ranges(obs), table_path(spark, "record_ranges", input_key(spark, src), *grid))
        write_table(with_split(obs.select("record_id").distinct()), table_path(spark, "record_splits", input_key(spark, src)))
        write_table(unranged_variables(obs, ranges), table_path(spark, "record_unranged_variables", *params))
        return build_samples(obs, ranges)

    return reuse_or_write(build, spark, table_path(spark, "physionet_samples", *params))


def prepare_physionet_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split, fit ranges, scale, cut at 24 h and assign 8-hour patches (record-file preset)."""
    return physionet_samples(spark, base_dir)


QUANTIZED_PHYSIONET_SAMPLES_SQL = _samples_sql(QUANTIZE_OBSERVATIONS_SQL)


def quantized_physionet_samples(spark: SparkSession, base_dir: str, quantum: float = 1.0) -> DataFrame:
    """The same samples on a ``quantum``-hour time grid, to compare forecast errors across grids.

    Readings that fall together on the grid are merged before the ranges are fitted.
    """
    return physionet_samples(spark, base_dir, quantum)


PACK_PATCHES_SQL = f"""
WITH s AS ({PREPARE_PHYSIONET_SAMPLES_SQL})
SELECT record_id, variable, patch_ids[1] AS patch_id, count(*) AS n_obs,
       list({{'t': t_scaled, 'value': value_scaled}} ORDER BY t_scaled, value_scaled) AS points
FROM s WHERE role = 'history' GROUP BY ALL
"""


def pack_patches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time-ordered (t, value) point lists per record, variable and 8-hour history patch.

    A patch holds at most one point per distinct time in 8 hours, so each collected list is
    bounded no matter how many raw lines a record has.
    """
    hist = physionet_samples(spark, base_dir).filter(F.col("role") == "history")
    return (hist.select("record_id", "variable", F.explode("patch_ids").alias("patch_id"),
                        F.struct(F.col("t_scaled").alias("t"), F.col("value_scaled").alias("value")).alias("pt"))
                .groupBy("record_id", "variable", "patch_id")
                .agg(F.count(F.lit(1)).alias("n_obs"), F.array_sort(F.collect_list("pt")).alias("points")))


PATCH_OCCUPANCY_SQL = f"""
WITH s AS ({PREPARE_PHYSIONET_SAMPLES_SQL}),
entities AS (SELECT DISTINCT record_id FROM s),
vars AS (SELECT unnest([{_NAMES_SQL}]) AS variable),
patches AS (SELECT unnest([0, 1, 2]) AS patch_id),
counts AS (SELECT record_id, variable, patch_ids[1] AS patch_id, count(*) AS n
           FROM s WHERE role = 'history' GROUP BY ALL),
cells AS (
  SELECT e.record_id, v.variable, p.patch_id, coalesce(c.n, 0) AS n_obs
  FROM entities e CROSS JOIN vars v CROSS JOIN patches p
  LEFT JOIN counts c ON c.record_id = e.record_id AND c.variable = v.variable AND c.patch_id = p.patch_id
)
SELECT record_id, variable, patch_id, n_obs, n_obs > 0 AS nonempty,
       max(n_obs) OVER (PARTITION BY record_id) AS record_max
FROM cells
"""


def patch_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """History observation count of every record x variable x patch cell, empty cells included.

    Observations are counted per cell and gathered into one map per record (at most 41 x 3 entries);
    horizon rows count in cell -1, which keeps records without history. The fixed grid is expanded
    from that map in place, so neither the record list nor the grid is joined.
    """
    m = round(HISTORY_HOURS / STRIDE_HOURS)
    names = F.array(*[F.lit(v) for v in RECORD_VARIABLES])
    counts = (physionet_samples(spark, base_dir)
              .select("record_id", "variable", F.explode_outer("patch_ids").alias("patch_id"))
              .groupBy("record_id", "variable", "patch_id").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("cell", F.when(F.col("patch_id").isNull(), -1).otherwise(
                  (F.array_position(names, F.col("variable")).cast("int") - 1) * m + F.col("patch_id"))))
    per_record = counts.groupBy("record_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("cell") >= 0, F.struct("cell", "n")))).alias("cells"),
        F.coalesce(F.max(F.when(F.col("cell") >= 0, F.col("n"))), F.lit(0)).cast("long").alias("record_max"))
    n_obs = F.coalesce(F.element_at("cells", F.col("cell")), F.lit(0)).cast("long")
    return (per_record.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(len(RECORD_VARIABLES) * m - 1))))
            .select("record_id", F.element_at(names, F.floor(F.col("cell") / m).cast("int") + 1).alias("variable"),
                    (F.col("cell") % m).alias("patch_id"), n_obs.alias("n_obs"), (n_obs > 0).alias("nonempty"),
                    "record_max"))


def _dense_cells(df: DataFrame, key_cols: list[str], value_col: str, names: list[str]) -> DataFrame:
    """One row per key with arrays ``vals`` and ``mask`` over ``names`` (0.0 and 0 where a name has no value).

    Each name is an aggregate of its own, so no lists or maps are built. A name occurs once per key.
    """
    cells = df.groupBy(*key_cols).agg(*[F.max(F.when(F.col("variable") == n, F.col(value_col))).alias(f"_{i}")
                                        for i, n in enumerate(names)])
    found = [F.col(f"_{i}") for i in range(len(names))]
    return cells.select(*key_cols, F.array(*[F.coalesce(c, F.lit(0.0)) for c in found]).alias("vals"),
                        F.array(*[c.isNotNull().cast("int") for c in found]).alias("mask"))


def _cell_map(df: DataFrame, key_cols: list[str], var_col: str, value_col: str) -> DataFrame:
    """One row per key with a map variable -> value (at most one entry per vocabulary name)."""
    return df.groupBy(*key_cols).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(var_col), F.col(value_col)))).alias("cells"))


def _dense_vector(map_col: str, names: list[str]):
    """Dense value and mask arrays over ``names`` from a variable -> value map (0.0 / 0 if absent)."""
    name_arr = F.array(*[F.lit(n) for n in names])
    vals = F.transform(name_arr, lambda n: F.coalesce(F.element_at(F.col(map_col), n), F.lit(0.0)))
    mask = F.transform(name_arr, lambda n: F.when(F.element_at(F.col(map_col), n).isNotNull(), 1)
                       .otherwise(0))
    return vals, mask




def time_points(samples: DataFrame, role: str) -> DataFrame:
    """Each record's rows of one role as ``pts``: time, values and mask bits of its distinct times, ascending.

    A record without rows of the role has an empty list. Rows are shuffled once, by record: merged
    readings of one record are bounded by its minutes and names.
    """
    rows = spread(samples.filter(F.col("role") == role), "record_id", n_rows=samples.count())
    per_time = (_dense_cells(rows, ["record_id", "t_scaled"], "value_scaled", RECORD_VARIABLES_SORTED)
                .select("record_id", "t_scaled", F.col("vals").alias("v"), F.col("mask").alias("m")))
    per_record = (per_time.groupBy("record_id")
                  .agg(F.array_sort(F.collect_list(F.struct("t_scaled", "v", "m"))).alias("pts")))
    return (samples.select("record_id").distinct().join(per_record, "record_id", "left")
            .withColumn("pts", F.coalesce("pts", F.array().cast(per_record.schema["pts"].dataType))))


def right_padded(length: Column) -> list[Column]:
    """Columns ``tt``, ``vals`` and ``mask`` of a row of ``time_points``, filled up with zeros to ``length``."""
    pad = F.greatest(length - F.size("pts"), F.lit(0))
    n = len(RECORD_VARIABLES_SORTED)
    zeros = {"tt": F.lit(0.0), "vals": F.array_repeat(F.lit(0.0), n), "mask": F.array_repeat(F.lit(0), n)}
    parts = {"tt": "t_scaled", "vals": "v", "mask": "m"}
    return [F.concat(F.col("pts")[parts[name]], F.array_repeat(zero, pad)).alias(name) for name, zero in zeros.items()]


def padded_sequences(samples: DataFrame, role: str) -> DataFrame:
    """Each record's rows of one role as right-padded ``tt``, ``vals`` and ``mask`` of one length L.

    L is the largest number of distinct times of that role in any record: a one-row aggregate over
    the times alone, joined back with a broadcast. Per-record lists are bounded by the distinct times of a record.
    Records without rows of the role get only zeros. The zeros are built once, next to L, and each
    record takes as many as it lacks: copying them is much cheaper than writing them one by one.
    """
    points, n = time_points(samples, role), len(RECORD_VARIABLES_SORTED)
    times = samples.filter(F.col("role") == role).select("record_id", "t_scaled").distinct()
    longest = (times.groupBy("record_id").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.max("n"), F.lit(0)).cast("int").alias("L"))
               .select("L", F.array_repeat(F.lit(0.0), F.col("L")).alias("no_tt"),
                       F.array_repeat(F.array_repeat(F.lit(0.0), n), F.col("L")).alias("no_vals"),
                       F.array_repeat(F.array_repeat(F.lit(0), n), F.col("L")).alias("no_mask")))
    lacking = F.col("L") - F.size("pts")
    return (points.crossJoin(F.broadcast(longest))
            .select("record_id", F.size("pts").cast("int").alias("n_tp"),
                    *[F.concat(F.col("pts")[part], F.slice(f"no_{name}", F.lit(1), lacking)).alias(name)
                      for name, part in (("tt", "t_scaled"), ("vals", "v"), ("mask", "m"))]))


def pad_target_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's horizon as right-padded time, value and mask arrays of one common length."""
    return padded_sequences(physionet_samples(spark, base_dir), "target")


def pad_history_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's 24-hour history as right-padded time, value and mask arrays of one length.

    The layout models without patches consume: distinct history times ascending, 41 values and
    mask bits per time in byte order of the variable names, zeros after the record's last time.
    """
    return padded_sequences(physionet_samples(spark, base_dir), "history")


# ---------------------------------------------------------------------------------------------
# Reshaping

PIVOT_RECORD_MATRIX_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL}),
cells AS (SELECT record_id, t, map_from_entries(list((variable, value))) AS m FROM obs GROUP BY ALL)
SELECT record_id, t,
       [coalesce(m[n], 0.0) FOR n IN [{_SORTED_NAMES_SQL}]] AS vals,
       [CASE WHEN m[n] IS NULL THEN 0 ELSE 1 END FOR n IN [{_SORTED_NAMES_SQL}]] AS mask
FROM cells
"""


def pivot_record_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (record, time point) with dense value and mask vectors over the 41 names."""
    cells = _cell_map(observations(spark, base_dir), ["record_id", "t"], "variable", "value")
    vals, mask = _dense_vector("cells", RECORD_VARIABLES_SORTED)
    return cells.select("record_id", "t", vals.alias("vals"), mask.alias("mask"))


ALIGN_RECORD_TIMELINE_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL}),
points AS (SELECT DISTINCT record_id, t FROM obs),
vars AS (SELECT unnest([{_NAMES_SQL}]) AS variable)
SELECT p.record_id, p.t, v.variable, coalesce(o.value, 0.0) AS value,
       CASE WHEN o.value IS NULL THEN 0 ELSE 1 END AS mask
FROM points p CROSS JOIN vars v
LEFT JOIN obs o ON o.record_id = p.record_id AND o.t = p.t AND o.variable = v.variable
"""


def align_record_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record's 41 variables on the record's own union timeline; gaps get value 0, mask 0.

    Built from one aggregate per (record, time) and an explode over the vocabulary, so no join
    between the timeline and the observations is needed.
    """
    cells = _dense_cells(spread(observations(spark, base_dir), "record_id", "t"), ["record_id", "t"], "value", RECORD_VARIABLES)
    names = F.array(*[F.lit(n) for n in RECORD_VARIABLES]).alias("variable")
    return cells.select("record_id", "t", F.inline(F.arrays_zip(names, F.col("vals").alias("value"), "mask")))


BATCH_RECORDS = 32

ALIGN_BATCH_TIMELINES_SQL = f"""
WITH obs AS ({QUANTIZE_OBSERVATIONS_SQL}),
ids AS (SELECT record_id, (row_number() OVER (ORDER BY md5('42:' || record_id), record_id) - 1) // {BATCH_RECORDS} AS batch_id
        FROM (SELECT DISTINCT record_id FROM obs)),
points AS (SELECT DISTINCT batch_id, t FROM obs JOIN ids USING (record_id)),
vars AS (SELECT unnest([{_NAMES_SQL}]) AS variable)
SELECT i.batch_id, i.record_id, p.t, v.variable, coalesce(o.value, 0.0) AS value,
       CASE WHEN o.value IS NULL THEN 0 ELSE 1 END AS mask
FROM ids i JOIN points p USING (batch_id) CROSS JOIN vars v
LEFT JOIN obs o ON o.record_id = i.record_id AND o.t = p.t AND o.variable = v.variable
"""


def shared_timelines(obs: DataFrame, group_col: str, names: list[str], id_col: str = "record_id",
                     n_rows: int | None = None) -> DataFrame:
    """Every series of a group on the sorted union of the group's times; gaps get value 0, mask 0.

    ``group_col`` names the series that share a timeline. Only distinct times and members are
    joined by group, so rows grow with members times times, never with readings squared. ``n_rows``
    is about the number of readings, if known.
    """
    key, n_rows = [group_col, id_col, "t"], obs.count() if n_rows is None else n_rows
    cells = _cell_map(spread(obs, *key, n_rows=n_rows), key, "variable", "value")
    grid = obs.select(group_col, id_col).distinct().join(obs.select(group_col, "t").distinct(), group_col)
    entry = F.transform(F.array(*[F.lit(n) for n in names]), lambda n: F.struct(
        n.alias("variable"), F.coalesce(F.col("cells")[n], F.lit(0.0)).alias("value"),
        F.col("cells")[n].isNotNull().cast("int").alias("mask")))
    return spread(grid, *key, n_rows=n_rows).join(cells, key, "left").select(group_col, id_col, "t", F.inline(entry))


def align_batch_timelines(spark: SparkSession, base_dir: str, quantum: float = 1.0) -> DataFrame:
    """Records in batches of 32, each batch on one hourly timeline, as models that take dense batches need them.

    Batches follow a seeded hash of the record id, so they mix records evenly.
    """
    obs = observations(spark, base_dir, quantum)
    ids = obs.select("record_id").distinct().withColumn("order", F.md5(F.concat(F.lit("42:"), "record_id")))
    ids = global_rank(ids, ["order", "record_id"]).select("record_id", F.floor((F.col("rank") - 1) / BATCH_RECORDS).alias("batch_id"))
    n_rows = obs.count()
    batched = spread(obs, "record_id", n_rows=n_rows).join(spread(ids, "record_id", n_rows=n_rows), "record_id")
    return shared_timelines(batched, "batch_id", RECORD_VARIABLES, n_rows=n_rows)


DENSE_RECORD_VARIABLES_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT record_id, variable, count(*) AS n_obs, min(t) AS first_t, max(t) AS last_t
FROM obs GROUP BY ALL HAVING count(*) > 2
"""


def dense_record_variables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record variables with more than two merged observations, with their time extent."""
    return (observations(spark, base_dir).groupBy("record_id", "variable")
            .agg(F.count(F.lit(1)).alias("n_obs"), F.min("t").alias("first_t"), F.max("t").alias("last_t"))
            .filter(F.col("n_obs") > 2))


MAX_SCALE_OBSERVATIONS_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL}),
r AS (SELECT variable, min(value) AS vmin, max(value) AS vmax FROM obs GROUP BY variable)
SELECT o.record_id, o.t, o.variable,
       (o.value - r.vmin) / CASE WHEN r.vmax = 0 THEN 1 ELSE r.vmax END AS value_scaled
FROM obs o JOIN r USING (variable)
"""


def max_scale_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scale by ``(x - min) / max`` per variable over all records (a max of 0 divides by 1)."""
    obs = observations(spark, base_dir)
    ranges = scaling.fit_ranges(obs, t_col=None)
    return (scaling.attach_ranges(obs, ranges)
            .select("record_id", "t", "variable", scaling.max_scaled("value").alias("value_scaled")))


SPLIT_FIRST_N_POINTS_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL}),
pts AS (SELECT record_id, t, dense_rank() OVER (PARTITION BY record_id ORDER BY t) AS r
        FROM (SELECT DISTINCT record_id, t FROM obs))
SELECT o.record_id, o.t, o.variable, o.value,
       CASE WHEN p.r <= 10 THEN 'history' ELSE 'target' END AS role
FROM obs o JOIN pts p USING (record_id, t)
"""


def split_first_n_points(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` distinct time points of each record are history, the rest targets."""
    ranked = time_point_rank(observations(spark, base_dir), ["record_id"])
    return ranked.select("record_id", "t", "variable", "value",
                         F.when(F.col("tp_rank") < n, "history").otherwise("target").alias("role"))


RECONSTRUCTION_PAIRS_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT record_id, t, variable, value, unnest(['input', 'target']) AS role FROM obs
"""


def reconstruction_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interpolation setup: each observation appears once as input and once as target."""
    return (observations(spark, base_dir)
            .select("record_id", "t", "variable", "value",
                    F.explode(F.array(F.lit("input"), F.lit("target"))).alias("role")))


def _point_hash(record_col: str = "record_id", t_col: str = "t"):
    return seeded_hash(F.concat_ws("|", F.col(record_col), F.col(t_col).cast("string")))


def subsample_timepoints(spark: SparkSession, base_dir: str, fraction: float = 0.5) -> DataFrame:
    """Keep ``floor(fraction * n)`` randomly chosen time points per record, all variables together."""
    return subsample_points(observations(spark, base_dir), fraction)


def subsample_points(obs: DataFrame, amount: float) -> DataFrame:
    """Keep random time points per record: ``amount`` of them when above 1, else that fraction.

    Time points are ordered by a seeded hash of (record, time) and the first ones kept, so a
    rerun keeps the same points regardless of partitioning.
    """
    points = obs.select("record_id", "t").distinct().withColumn("_h", _point_hash())
    w = Window.partitionBy("record_id").orderBy("_h", "t")
    chosen = (points.withColumn("_r", F.row_number().over(w))
                    .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("record_id")))
                    .filter(F.col("_r") <= (F.lit(int(amount)) if amount > 1 else F.floor(F.col("_n") * amount)))
                    .select("record_id", "t"))
    return obs.join(chosen, ["record_id", "t"], "left_semi").select("record_id", "t", "variable", "value")


def cut_out_timepoints(spark: SparkSession, base_dir: str, n_cut: int = 5, margin: int = 5) -> DataFrame:
    """Remove ``n_cut`` consecutive time points per record starting at a seeded position.

    For T distinct points and T >= n_cut + 2 * margin + 1 the run starts at
    ``margin + h(record) % (T - n_cut - 2 * margin)``; shorter records stay whole.
    """
    ranked = time_point_rank(observations(spark, base_dir), ["record_id"])
    width = F.col("n_tp") - F.lit(n_cut + 2 * margin)
    start = F.lit(margin) + F.pmod(seeded_hash("record_id"), width)
    long_enough = F.col("n_tp") >= n_cut + 2 * margin + 1
    cut = long_enough & (F.col("tp_rank") >= start) & (F.col("tp_rank") < start + n_cut)
    return ranked.filter(~cut).select("record_id", "t", "variable", "value")


ORDERED_ENTITY_SPLIT_SQL = """
WITH ids AS (SELECT DISTINCT record_id FROM chart_events),
r AS (SELECT record_id, row_number() OVER (ORDER BY CAST(record_id AS HUGEINT), record_id) AS rn,
             count(*) OVER () AS n FROM ids)
SELECT record_id, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""


def ordered_entity_split(spark: SparkSession, base_dir: str, fraction: float = 0.8) -> DataFrame:
    """The first ``floor(fraction * n)`` records in numeric id order are train, the rest test."""
    ids = (lines(spark, base_dir).select("record_id").distinct()
           .withColumn("_num", F.col("record_id").cast("decimal(38,0)")))
    ranked = global_rank(ids, ["_num", "record_id"], "_rank")
    total = ids.agg(F.count(F.lit(1)).alias("_total"))
    return (ranked.crossJoin(F.broadcast(total))
            .select("record_id", F.when(F.col("_rank") <= F.floor(F.col("_total") * fraction), "train")
                    .otherwise("test").alias("split")))


FIRST_N_RECORDS_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL}),
keep AS (SELECT DISTINCT record_id FROM obs ORDER BY CAST(record_id AS HUGEINT), record_id LIMIT 100)
SELECT record_id, t, variable, value FROM obs WHERE record_id IN (SELECT record_id FROM keep)
"""


def first_n_records(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Development subset: all observations of the first ``n`` records by numeric id.

    The id list is a distributed top-n (bounded by ``n``), broadcast into a semi join.
    """
    obs = observations(spark, base_dir)
    keep = (obs.select("record_id").distinct()
            .orderBy(F.col("record_id").cast("decimal(38,0)"), "record_id").limit(n))
    return obs.join(F.broadcast(keep), "record_id", "left_semi").select("record_id", "t", "variable", "value")


LAG_SERIES_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL})
SELECT record_id, variable, t, value,
       lag(t) OVER (PARTITION BY record_id, variable ORDER BY t) AS prev_t,
       lag(value) OVER (PARTITION BY record_id, variable ORDER BY t) AS prev_value
FROM obs
"""


def lag_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous observed time and value of the same record and variable (one-step lag)."""
    lagged = with_lag(observations(spark, base_dir), ["record_id", "variable"], "t", ["t", "value"])
    return lagged.select("record_id", "variable", "t", "value", "prev_t", "prev_value")


LAST_VALUE_FORECAST_ERRORS_SQL = f"""
WITH obs AS ({QUANTIZE_OBSERVATIONS_SQL}),
fit AS (SELECT * FROM obs WHERE {_split_sql('record_id')} IN ('train', 'val')),
r AS (SELECT variable, min(value) AS vmin, max(value) AS vmax FROM fit GROUP BY variable),
s AS (SELECT o.record_id, o.variable, o.t,
             (o.value - r.vmin) / CASE WHEN r.vmax = r.vmin THEN 1e-8 ELSE r.vmax - r.vmin END AS y
      FROM obs o JOIN r USING (variable) WHERE {_split_sql('o.record_id')} = 'test'),
last AS (SELECT record_id, variable, arg_max(y, t) AS yhat FROM s WHERE t < 24 GROUP BY ALL)
SELECT s.variable, count(*) AS n, avg((l.yhat - s.y) ^ 2) AS mse, avg(abs(l.yhat - s.y)) AS mae
FROM s JOIN last l USING (record_id, variable) WHERE s.t >= 24 GROUP BY s.variable
"""


def last_value_forecast_errors(spark: SparkSession, base_dir: str, quantum: float = 1.0,
                               history: float = HISTORY_HOURS) -> DataFrame:
    """Baseline: each test record's horizon predicted by its last history value, scaled errors.

    The per-(record, variable) last value is an aggregate (``max_by``), then an equi-join onto
    the targets on the same keys.
    """
    obs = observations(spark, base_dir, quantum)
    ranges = fit_record_ranges(obs).drop("time_max")
    scaled = (with_split(obs).filter(F.col("split") == "test")
              .join(F.broadcast(ranges), "variable")
              .select("record_id", "variable", "t", scaling.minmax_scaled("value").alias("y")))
    last = (scaled.filter(F.col("t") < history).groupBy("record_id", "variable")
            .agg(F.max_by("y", "t").alias("yhat")))
    targets = scaled.filter(F.col("t") >= history)
    err = targets.join(last, ["record_id", "variable"])
    return (err.groupBy("variable")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.pow(F.col("yhat") - F.col("y"), 2)).alias("mse"),
                 F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae")))


VARIABLE_GAP_PROFILE_SQL = f"""
WITH obs AS ({OBSERVATIONS_SQL}),
g AS (SELECT variable, record_id, t - lag(t) OVER (PARTITION BY record_id, variable ORDER BY t) AS gap FROM obs)
SELECT variable, count(gap) AS n_gaps, count(DISTINCT record_id) FILTER (WHERE gap IS NOT NULL) AS n_records,
       avg(gap) AS mean_gap, quantile_cont(gap, 0.25) AS p25_gap, quantile_cont(gap, 0.5) AS median_gap,
       quantile_cont(gap, 0.9) AS p90_gap
FROM g GROUP BY variable HAVING count(gap) > 0
"""


def variable_gap_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours between consecutive observations of each variable within a record.

    Per variable: number of gaps, records with at least two observations, mean and exact
    quartile/90th-percentile gap. Useful to choose patch sizes: a patch much shorter than the
    typical gap is mostly empty. The lag is a window over (record, variable), bounded by a record's
    distinct times; quantiles use distributed ranking, not a per-variable buffer.
    """
    gaps = (with_lag(observations(spark, base_dir), ["record_id", "variable"], "t", ["t"])
            .select("variable", "record_id", (F.col("t") - F.col("prev_t")).alias("gap"))
            .filter(F.col("gap").isNotNull()))
    summary = gaps.groupBy("variable").agg(F.count(F.lit(1)).alias("n_gaps"),
                                           F.countDistinct("record_id").alias("n_records"),
                                           F.avg("gap").alias("mean_gap"))
    quart = exact_quantiles(gaps, "variable", "gap", {"p25_gap": 0.25, "median_gap": 0.5, "p90_gap": 0.9})
    return summary.join(quart.drop("n"), "variable").select(
        "variable", "n_gaps", "n_records", "mean_gap", "p25_gap", "median_gap", "p90_gap")
