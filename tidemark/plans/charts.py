"""Jobs over the ICU chart table (``chart_rows``) and score files (``risk_scores``).

Lookups, per-stay summaries, missing-data profiling, cleaning and standardisation all run for
every stay at once as grouped aggregates and windows keyed by the stay, never by collecting one
stay to the Spark driver. The ``*_SQL`` constants state each result in SQL for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import hash_bucket
from tidemark.functions.timeparse import epoch_seconds_to_text, integer_id_text, nan_to_null
from tidemark.functions.vocab import CHART_FEATURES, CHART_LABEL
from tidemark.operators import scaling
from tidemark.operators.describe import describe_numeric
from tidemark.operators.quantiles import approx_quantiles, exact_quantiles
from tidemark.operators.ranking import global_rank
from tidemark.session import input_key, input_path, read_input, stored, table_path, write_table
from tidemark.sources.charts import canonical_scores, present_count, unpivot_features

TABLE = "chart_rows"
SCORES = "risk_scores"

# Stay and chart time of the single-stay lookups.
LOOKUP_STAY = "200010.0"
LOOKUP_CHARTTIME = 5000004000.0

STATISTICS = ["mean", "median", "min", "max", "std"]
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_FEATURES_SQL = ", ".join(CHART_FEATURES)


def _nn(col: str) -> str:
    return f"(CASE WHEN isnan({col}::DOUBLE) THEN NULL ELSE {col}::DOUBLE END)"


def round2(col):
    """Two decimals, halves to even on the double's scaled value."""
    return F.rint(col * 100.0) / 100.0


def chart(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, TABLE)


def _stay_hash_split(id_col: str = "icustayid"):
    """Bucket 0-99 of a stay from the seeded hash of its id as integer decimal text."""
    return hash_bucket(integer_id_text(id_col))


# ---------------------------------------------------------------------------------------------
# Lookups

def _numeric_id(text: str) -> float:
    return float(text.strip())


CHART_LOOKUP_SQL = f"SELECT * FROM chart_rows WHERE icustayid = {float(LOOKUP_STAY)}"


def chart_lookup(spark: SparkSession, base_dir: str, stay_id: str = LOOKUP_STAY) -> DataFrame:
    """All chart rows of one stay; the id is given as text and compared as a number."""
    return chart(spark, base_dir).filter(F.col("icustayid") == F.lit(_numeric_id(stay_id)))


CHART_LOOKUP_AT_TIME_SQL = (f"SELECT * FROM chart_rows WHERE icustayid = {float(LOOKUP_STAY)} "
                            f"AND charttime = {LOOKUP_CHARTTIME}")


def chart_lookup_at_time(spark: SparkSession, base_dir: str, stay_id: str = LOOKUP_STAY,
                         charttime: float = LOOKUP_CHARTTIME) -> DataFrame:
    """Chart rows of one stay at one exact chart time (not a calendar-day or as-of match)."""
    return chart(spark, base_dir).filter((F.col("icustayid") == F.lit(_numeric_id(stay_id)))
                                         & (F.col("charttime") == F.lit(float(charttime))))


STAY_NUMERIC_TRENDS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, charttime, bloc, {_nn(f)} AS value FROM chart_rows "
    f"WHERE icustayid = {float(LOOKUP_STAY)} AND {_nn(f)} IS NOT NULL" for f in CHART_FEATURES)


def stay_numeric_trends(spark: SparkSession, base_dir: str, stay_id: str = LOOKUP_STAY) -> DataFrame:
    """Per vital of one stay: its (charttime, value) series, missing cells left out."""
    rows = chart_lookup(spark, base_dir, stay_id)
    return (unpivot_features(rows, ["charttime", "bloc"])
            .filter(F.col("value").isNotNull())
            .select("feature", "charttime", "bloc", "value"))


# ---------------------------------------------------------------------------------------------
# Statistics and per-stay summaries

_ALL_COLUMNS = ["icustayid", "charttime", "bloc"] + CHART_FEATURES + [CHART_LABEL]

CHART_STATISTICS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({_nn(c)}) AS n, avg({_nn(c)}) AS mean, "
    f"stddev_samp({_nn(c)}) AS std, min({_nn(c)}) AS min, quantile_cont({_nn(c)}, 0.25) AS p25, "
    f"quantile_cont({_nn(c)}, 0.5) AS p50, quantile_cont({_nn(c)}, 0.75) AS p75, max({_nn(c)}) AS max "
    f"FROM chart_rows" for c in _ALL_COLUMNS)


def chart_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of every column.

    Moments come from one partial/final aggregate; quartiles are exact and computed by
    distributed ranking of the distinct values (``operators.quantiles.exact_quantiles``).
    """
    return describe_numeric(chart(spark, base_dir), _ALL_COLUMNS)



def approx_chart_quartiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every feature in one pass (rank error about n / accuracy)."""
    long = unpivot_features(chart(spark, base_dir), [])
    return approx_quantiles(long, "feature", "value", QUARTILES, accuracy)


STAY_VITAL_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT icustayid, '{f}' AS feature, count(*) AS n, round_even(avg(v) * 100, 0) / 100 AS mean, "
    f"round_even(median(v) * 100, 0) / 100 AS median, round_even(min(v) * 100, 0) / 100 AS min, "
    f"round_even(max(v) * 100, 0) / 100 AS max, round_even(stddev_samp(v) * 100, 0) / 100 AS std "
    f"FROM (SELECT icustayid, {_nn(f)} AS v FROM chart_rows) WHERE v IS NOT NULL GROUP BY icustayid"
    for f in CHART_FEATURES)


def vital_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stay and vital with any value: n, mean, median, min, max and sample deviation.

    Moments are plain aggregates; the interpolated median comes from distributed ranking of the
    values (``exact_quantiles``), so even a stay holding a large share of the table is never
    buffered in one aggregation.
    """
    long = (unpivot_features(chart(spark, base_dir), ["icustayid"]).filter(F.col("value").isNotNull())
            .withColumn("_g", F.concat_ws("|", F.col("icustayid").cast("string"), F.col("feature"))))
    agg = long.groupBy("_g", "icustayid", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.stddev_samp("value").alias("std"))
    medians = exact_quantiles(long.select("_g", "value"), "_g", "value", {"median": 0.5}).drop("n")
    return agg.join(medians, "_g").select("icustayid", "feature", "n", *STATISTICS)


def stay_vital_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``vital_statistics`` of every stay, rounded to 2 decimals."""
    return vital_statistics(spark, base_dir).select(
        "icustayid", "feature", "n", *[round2(F.col(c)).alias(c) for c in STATISTICS])


def _stay_order():
    """Rows of a stay by chart time and block, ties broken by the row's values for determinism."""
    return [F.col("charttime"), F.col("bloc")] + [F.col(f).asc_nulls_first() for f in CHART_FEATURES]


STAY_TIMELINE_HEAD_SQL = """
SELECT icustayid, rank::INTEGER AS rank, charttime,
       strftime(make_timestamp(CAST(charttime * 1000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS chart_time_text,
       bloc
FROM (SELECT *, row_number() OVER (PARTITION BY icustayid ORDER BY charttime, bloc) AS rank FROM chart_rows)
WHERE rank <= 20
"""


def stay_timeline_head(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Each stay's earliest ``k`` rows with chart times as UTC calendar text.

    The rank filter is pushed into the window as a per-group limit, so each stay keeps at most
    ``k`` rows while it is sorted.
    """
    w = Window.partitionBy("icustayid").orderBy(*_stay_order())
    ranked = chart(spark, base_dir).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("icustayid", F.col("rank").cast("int"), "charttime",
                         epoch_seconds_to_text("charttime").alias("chart_time_text"), "bloc")


_ORDER_SQL = ", ".join(["charttime", "bloc"] + [f"{f} NULLS FIRST" for f in CHART_FEATURES])

STAY_SNAPSHOT_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY icustayid ORDER BY {_ORDER_SQL}) - 1 AS pos,
         count(*) OVER (PARTITION BY icustayid) AS n
  FROM chart_rows
), mid AS (SELECT * FROM ranked WHERE pos = n // 2)
""" + " UNION ALL ".join(
    f"SELECT icustayid, charttime, '{f}' AS feature, {_nn(f)} AS value FROM mid" for f in CHART_FEATURES)


def chart_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart rows with their 0-based ``position`` in the stay and the stay's row count ``n_rows``.

    Rows are ranked once over the whole table by (stay, chart time, block, values); a row's position
    in its stay is its rank minus the stay's first rank, so no stay is sorted in one task. NaN
    becomes NULL. Stored once per input version.
    """
    def build():
        order = ["icustayid", "charttime", "bloc", *CHART_FEATURES]
        rows = chart(spark, base_dir).select(*order[:3], *[nan_to_null(f).alias(f) for f in CHART_FEATURES])
        ranked = global_rank(rows, order, "_rank")
        stays = ranked.groupBy("icustayid").agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("n_rows"))
        return (ranked.join(stays, "icustayid")
                .select(*order, (F.col("_rank") - F.col("_first")).cast("int").alias("position"), "n_rows"))

    return stored(spark, "chart_positions", input_path(base_dir, TABLE), build)


def stay_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The middle row (0-based position floor(n / 2)) of every stay as feature/value pairs."""
    middle = chart_positions(spark, base_dir).filter(F.col("position") == F.floor(F.col("n_rows") / 2))
    return unpivot_features(middle, ["icustayid", "charttime"])


STAY_POSITION_SNAPSHOTS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY icustayid ORDER BY {_ORDER_SQL}) - 1 AS pos FROM chart_rows
)
""" + " UNION ALL ".join(
    f"SELECT icustayid, pos::INTEGER AS position, charttime, '{f}' AS feature, {_nn(f)} AS value FROM ranked"
    for f in CHART_FEATURES)


def stay_position_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of every stay as feature/value pairs by position, so a viewer can step through time."""
    return unpivot_features(chart_positions(spark, base_dir), ["icustayid", "position", "charttime"])


LIST_STAYS_SQL = """
SELECT icustayid, first_charttime, n_rows,
       row_number() OVER (ORDER BY first_charttime, icustayid) AS ordinal
FROM (SELECT icustayid, min(charttime) AS first_charttime, count(*) AS n_rows FROM chart_rows GROUP BY icustayid)
"""


def list_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stays with first chart time, row count and 1-based order of first appearance."""
    stays = chart(spark, base_dir).groupBy("icustayid").agg(
        F.min("charttime").alias("first_charttime"), F.count(F.lit(1)).alias("n_rows"))
    return (global_rank(stays, ["first_charttime", "icustayid"], "ordinal")
            .select("icustayid", "first_charttime", "n_rows", "ordinal"))


# ---------------------------------------------------------------------------------------------
# Missing data

CHART_MISSING_MASK_SQL = " UNION ALL ".join(
    f"SELECT icustayid, charttime, bloc, '{f}' AS feature, coalesce({_nn(f)}, 0.0) AS value, "
    f"CASE WHEN {_nn(f)} IS NULL THEN 0 ELSE 1 END AS mask FROM chart_rows" for f in CHART_FEATURES)


def chart_missing_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long value-and-mask rows: missing cells become 0.0 with mask 0."""
    long = unpivot_features(chart(spark, base_dir), ["icustayid", "charttime", "bloc"])
    return long.select("icustayid", "charttime", "bloc", "feature",
                       F.coalesce("value", F.lit(0.0)).alias("value"),
                       F.col("value").isNotNull().cast("int").alias("mask"))


CHART_MISSING_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, sum(rows)::BIGINT AS n_rows, sum(rows - present)::BIGINT AS n_missing, "
    f"sum(rows - present) / sum(rows) AS missing_rate, count(*) AS n_stays, "
    f"sum(CASE WHEN present = 0 THEN 1 ELSE 0 END)::BIGINT AS n_stays_all_missing "
    f"FROM (SELECT icustayid, count(*) AS rows, count({_nn(f)}) AS present FROM chart_rows GROUP BY icustayid)"
    for f in CHART_FEATURES)


def chart_missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: missing cells, missing rate, stays, and stays where it is never measured.

    One aggregate per stay (row count and present count of every feature) feeds one global
    aggregate, so the rows are scanned once and shuffled as one small row per stay.
    """
    rows = chart(spark, base_dir)
    per_stay = rows.groupBy("icustayid").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(nan_to_null(f)).alias(f) for f in CHART_FEATURES])
    aggs = [F.sum("_rows").alias("_n_rows"), F.count(F.lit(1)).alias("_n_stays")]
    for f in CHART_FEATURES:
        aggs += [F.sum(F.col("_rows") - F.col(f)).alias(f"{f}__missing"),
                 F.sum((F.col(f) == 0).cast("long")).alias(f"{f}__never")]
    total = per_stay.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__missing`, `{f}__never`" for f in CHART_FEATURES)
    long = total.selectExpr("_n_rows", "_n_stays",
                            f"stack({len(CHART_FEATURES)}, {stack}) as (feature, n_missing, never)")
    return long.select("feature", F.col("_n_rows").cast("long").alias("n_rows"),
                       F.col("n_missing").cast("long").alias("n_missing"),
                       (F.col("n_missing") / F.col("_n_rows")).alias("missing_rate"),
                       F.col("_n_stays").cast("long").alias("n_stays"),
                       F.col("never").cast("long").alias("n_stays_all_missing"))


CLEAN_CHART_MISSING_MIN_PRESENT = 12

CLEAN_CHART_MISSING_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM chart_rows),
kept AS (SELECT * FROM d WHERE {' + '.join(f'(CASE WHEN {_nn(f)} IS NULL THEN 0 ELSE 1 END)' for f in CHART_FEATURES)} >= 12),
m AS (SELECT {', '.join(f'avg({_nn(f)}) AS {f}' for f in CHART_FEATURES)} FROM kept)
SELECT icustayid, charttime, bloc, {', '.join(f'coalesce({_nn("kept." + f)}, m.{f}) AS {f}' for f in CHART_FEATURES)},
       mortality_90d
FROM kept CROSS JOIN m
"""


def clean_chart_missing(spark: SparkSession, base_dir: str,
                        min_present: int = CLEAN_CHART_MISSING_MIN_PRESENT) -> DataFrame:
    """Drop repeated rows and rows with fewer than ``min_present`` features, fill the rest by mean.

    The feature means are a one-row aggregate over the kept rows, broadcast back. Writes the
    cleaned table.
    """
    rows = chart(spark, base_dir)
    kept = rows.dropDuplicates().filter(present_count() >= min_present)
    kept = kept.select(*[nan_to_null(c).alias(c) if c in CHART_FEATURES else F.col(c) for c in rows.columns])
    means = kept.agg(*[F.avg(f).alias(f"_m_{f}") for f in CHART_FEATURES])
    filled = kept.crossJoin(F.broadcast(means)).select(
        *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) if c in CHART_FEATURES else F.col(c)
          for c in rows.columns])
    path = table_path(spark, "chart_cleaned", input_key(spark, input_path(base_dir, TABLE)), min_present)
    return write_table(filled, path)


# ---------------------------------------------------------------------------------------------
# Standardisation

def _stay_bucket_sql(col: str = "icustayid") -> str:
    return f"(('0x' || substr(md5('42:' || CAST(CAST({col} AS HUGEINT) AS VARCHAR)), 1, 8))::BIGINT % 100)"


STANDARDIZE_CHART_FEATURES_SQL = f"""
WITH fit AS (SELECT * FROM chart_rows WHERE {_stay_bucket_sql()} < 80),
""" + ",\n".join(
    f"s_{f} AS (SELECT avg({_nn(f)}) AS mu, CASE WHEN coalesce(stddev_pop({_nn(f)}), 0) = 0 THEN 1 "
    f"ELSE stddev_pop({_nn(f)}) END AS sd FROM fit)" for f in CHART_FEATURES) + "\n" + " UNION ALL ".join(
    f"SELECT icustayid, charttime, bloc, '{f}' AS feature, ({_nn(f)} - mu) / sd AS z "
    f"FROM chart_rows CROSS JOIN s_{f} WHERE {_nn(f)} IS NOT NULL" for f in CHART_FEATURES)


def fit_chart_standardizer(rows: DataFrame, fit_below: int = 80) -> DataFrame:
    """Feature means and population deviations over stays whose hash bucket is below ``fit_below``."""
    fit = rows.filter(_stay_hash_split() < fit_below)
    fit = fit.select(*[nan_to_null(f).alias(f) for f in CHART_FEATURES])
    return scaling.fit_standardizer(fit, CHART_FEATURES)


def standardize_chart_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of every present feature cell with statistics fitted on train+val stays.

    Writes the fitted means and deviations; the (24-row) statistics are broadcast onto the rows.
    """
    rows = chart(spark, base_dir)
    stats = write_table(fit_chart_standardizer(rows),
                        table_path(spark, "chart_standardizer", input_key(spark, input_path(base_dir, TABLE))))
    long = unpivot_features(rows, ["icustayid", "charttime", "bloc"]).filter(F.col("value").isNotNull())
    return (long.join(F.broadcast(stats), "feature")
            .select("icustayid", "charttime", "bloc", "feature",
                    ((F.col("value") - F.col("mean")) / F.col("std")).alias("z")))


# ---------------------------------------------------------------------------------------------
# Risk roll-ups

_CANON_SQL = "regexp_replace(trim(icustayid), '\\.0*$', '')"

STAY_RISK_ROLLUP_SQL = f"""
SELECT {_CANON_SQL} AS icustayid, count(*) AS n_rows, avg(mortality_pct) AS mean_mortality_pct,
       CASE WHEN avg(mortality_pct) > 50 THEN 'high' ELSE 'low' END AS risk
FROM risk_scores GROUP BY 1
"""


def risk_rollup(scores: DataFrame) -> DataFrame:
    """Per canonical stay id: score rows, mean mortality percentage and 'high' above 50.

    A plain aggregate with map-side partial sums, so a stay holding a large share of the score
    rows is combined in every task before the shuffle.
    """
    agg = canonical_scores(scores).groupBy("icustayid").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("mortality_pct").alias("mean_mortality_pct"))
    return agg.withColumn("risk", F.when(F.col("mean_mortality_pct") > 50, "high").otherwise("low"))


def stay_risk_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean mortality percentage and high/low risk flag per stay of a score file."""
    return risk_rollup(read_input(spark, base_dir, SCORES))


CHART_STAY_RISK_SQL = f"""
WITH c AS (SELECT CAST(CAST(icustayid AS HUGEINT) AS VARCHAR) AS icustayid, count(*) AS n_chart_rows,
                  avg(mortality_90d) AS label_rate FROM chart_rows GROUP BY 1),
r AS ({STAY_RISK_ROLLUP_SQL})
SELECT coalesce(c.icustayid, r.icustayid) AS icustayid, coalesce(c.n_chart_rows, 0) AS n_chart_rows,
       c.label_rate, coalesce(r.n_rows, 0) AS n_score_rows, r.mean_mortality_pct, r.risk
FROM c FULL OUTER JOIN r ON c.icustayid = r.icustayid
"""


def chart_stay_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stay's risk roll-up joined to its chart rows; stays on one side only keep zero counts.

    Both sides are aggregated to one row per stay before the full outer join.
    """
    charted = (chart(spark, base_dir)
               .groupBy(integer_id_text("icustayid").alias("icustayid"))
               .agg(F.count(F.lit(1)).alias("n_chart_rows"), F.avg(CHART_LABEL).alias("label_rate")))
    scored = risk_rollup(read_input(spark, base_dir, SCORES)).withColumnRenamed("n_rows", "n_score_rows")
    joined = charted.join(scored, "icustayid", "full_outer")
    return joined.select("icustayid", F.coalesce("n_chart_rows", F.lit(0)).cast("long").alias("n_chart_rows"),
                         "label_rate", F.coalesce("n_score_rows", F.lit(0)).cast("long").alias("n_score_rows"),
                         "mean_mortality_pct", "risk")
