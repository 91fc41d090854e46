"""Reports over the ICU chart table: one document per stay, and the usual course of every vital by outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparse import epoch_seconds_to_text, integer_id_text
from tidemark.functions.vocab import CHART_FEATURES, CHART_LABEL
from tidemark.plans import charts
from tidemark.session import input_path, stored
from tidemark.sources.charts import unpivot_features

BLOCK_SECONDS = 4 * 3600


def _document(stay: Column, time: Column, vitals: Column) -> Column:
    """A stay's report as Markdown: a heading, the selected time and a table of its vitals."""
    def number(x: Column) -> Column:
        return F.when(x.isNotNull(), F.format_string("%.2f", charts.round2(x))).otherwise("-")

    head = ["vital", "value", *charts.STATISTICS]
    lines = F.transform(vitals, lambda v: F.concat(F.lit("| "), F.concat_ws(" | ", v["vital"], *[number(v[c]) for c in head[1:]]), F.lit(" |")))
    return F.concat_ws("\n", F.concat(F.lit("# Stay "), stay), F.lit(""), F.concat(F.lit("Selected time: "), time), F.lit(""),
                       F.lit("| " + " | ".join(head) + " |"), F.lit("|" + " --- |" * len(head)), lines)


def stay_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary report of every stay: selected time, statistics and trend of each vital, and a readable document.

    The selected time is that of the stay's middle row. Vitals without any value are left out. The
    reports are written in order of the stay id, so reading one of them touches one file.
    """
    def build() -> DataFrame:
        rows = charts.chart_positions(spark, base_dir).withColumn("selected", F.col("position") == F.floor(F.col("n_rows") / 2))
        cells = unpivot_features(rows, ["icustayid", "position", "charttime", "selected"]).filter(F.col("value").isNotNull())
        trends = cells.groupBy("icustayid", "feature").agg(
            F.max(F.when(F.col("selected"), F.col("value"))).alias("value"),
            F.array_sort(F.collect_list(F.struct("position", "charttime", "value"))).alias("points"))
        trend = F.transform("points", lambda p: F.struct(p["charttime"].alias("charttime"), p["value"].alias("value")))
        place = F.array_position(F.array(*[F.lit(f) for f in CHART_FEATURES]), F.col("feature"))
        vitals = (trends.join(charts.vital_statistics(spark, base_dir), ["icustayid", "feature"])
                  .select("icustayid", place.alias("place"), F.struct(
                      F.col("feature").alias("vital"), "value", *charts.STATISTICS, trend.alias("trend")).alias("vital"))
                  .groupBy("icustayid").agg(F.collect_list(F.struct("place", "vital")).alias("entries")))
        # at most one entry per feature
        ordered = F.transform(F.array_sort("entries", lambda a, b: (a["place"] - b["place"]).cast("int")), lambda e: e["vital"])
        reports = (rows.filter("selected").select("icustayid", epoch_seconds_to_text("charttime").alias("selected_time"))
                   .join(vitals, "icustayid", "left").withColumn("vitals", ordered)
                   .withColumn("vitals", F.coalesce("vitals", F.array().cast(vitals.select(ordered.alias("v")).schema["v"].dataType))))
        return (reports.select("icustayid", "selected_time", "vitals", _document(
                    integer_id_text("icustayid"), F.col("selected_time"), F.col("vitals")).alias("report"))
                .repartitionByRange("icustayid").sortWithinPartitions("icustayid"))

    return stored(spark, "stay_reports", input_path(base_dir, charts.TABLE), build)


VITAL_COURSES_BY_OUTCOME_SQL = f"""
WITH s AS (SELECT icustayid, min(charttime) AS start, max({CHART_LABEL}) AS died FROM chart_rows GROUP BY icustayid),
c AS ({" UNION ALL ".join(f"SELECT icustayid, charttime, '{f}' AS feature, {f}::DOUBLE AS value FROM chart_rows" for f in CHART_FEATURES)}),
v AS (SELECT icustayid, feature, died, floor((charttime - start) / {BLOCK_SECONDS})::BIGINT AS block, avg(value) AS value
      FROM c JOIN s USING (icustayid) WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL)
SELECT feature, block, died, count(*) AS n_stays, avg(value) AS mean, stddev_samp(value) AS std FROM v GROUP BY ALL
"""


def vital_courses_by_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and deviation of every vital over stays, in 4-hour blocks since admission, by death within 90 days.

    A stay counts once per block, however many rows it has there. Blocks without values are left out.
    """
    rows = charts.chart(spark, base_dir)
    stays = rows.groupBy("icustayid").agg(F.min("charttime").alias("start"), F.max(CHART_LABEL).alias("died"))
    block = F.floor((F.col("charttime") - F.col("start")) / BLOCK_SECONDS)
    cells = unpivot_features(rows.join(stays, "icustayid").withColumn("block", block), ["icustayid", "block", "died"])
    per_stay = (cells.filter(F.col("value").isNotNull()).groupBy("icustayid", "feature", "block", "died")
                .agg(F.avg("value").alias("value")))
    return per_stay.groupBy("feature", "block", "died").agg(
        F.count(F.lit(1)).alias("n_stays"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
