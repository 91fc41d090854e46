"""Reviews of the ICU chart table: readings far outside their usual range, and risk scores against outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparse import integer_id_text
from tidemark.functions.vocab import CHART_LABEL
from tidemark.operators import metrics
from tidemark.operators.quantiles import exact_quantiles
from tidemark.plans import charts
from tidemark.session import read_input
from tidemark.sources.charts import unpivot_features

# A reading is unusual when it lies more than this many interquartile ranges outside the quartiles.
FENCE = 1.5
TOLERANCE = 1e-9

ABNORMAL_VITALS_SQL = f"""
WITH cells AS ({charts.STAY_POSITION_SNAPSHOTS_SQL}),
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM cells GROUP BY feature),
l AS (SELECT feature, q1 - {FENCE} * (q3 - q1) AS low_limit, q3 + {FENCE} * (q3 - q1) AS high_limit FROM q WHERE q1 < q3)
SELECT icustayid, position, charttime, feature, value,
       CASE WHEN value < low_limit THEN 'low' ELSE 'high' END AS direction, low_limit, high_limit
FROM cells JOIN l USING (feature) WHERE value < low_limit - {TOLERANCE} OR value > high_limit + {TOLERANCE}
"""


def abnormal_vitals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every charted value far outside the quartiles of its vital, with the limits it breaks.

    A vital whose quartiles are equal, such as a yes/no column, has no usable range and is left
    out. The limits are one row per vital, broadcast onto the cells.
    """
    cells = unpivot_features(charts.chart_positions(spark, base_dir), ["icustayid", "position", "charttime"])
    spread = F.col("q3") - F.col("q1")
    limits = (exact_quantiles(cells, "feature", "value", {"q1": 0.25, "q3": 0.75}).filter(spread > 0)
              .select("feature", (F.col("q1") - FENCE * spread).alias("low_limit"), (F.col("q3") + FENCE * spread).alias("high_limit")))
    low = F.col("value") < F.col("low_limit") - TOLERANCE
    return (cells.join(F.broadcast(limits), "feature").filter(low | (F.col("value") > F.col("high_limit") + TOLERANCE))
            .select("icustayid", "position", "charttime", "feature", "value",
                    F.when(low, "low").otherwise("high").alias("direction"), "low_limit", "high_limit"))


VALIDATE_RISK_SCORES_SQL = f"""
WITH r AS ({charts.STAY_RISK_ROLLUP_SQL}),
c AS (SELECT CAST(CAST(icustayid AS HUGEINT) AS VARCHAR) AS icustayid, max({CHART_LABEL}) AS died FROM chart_rows GROUP BY 1),
s AS (SELECT round(mean_mortality_pct, 6) AS p, died FROM r JOIN c USING (icustayid)),
t AS (SELECT avg((p / 100 - died) ^ 2) AS brier FROM s),
a AS (SELECT avg(CASE WHEN x.p > y.p THEN 1.0 WHEN x.p = y.p THEN 0.5 ELSE 0.0 END) AS auc
      FROM s x JOIN s y ON x.died = 1 AND y.died = 0)
SELECT least(floor(p / 10), 9)::INTEGER AS band, count(*) AS n_stays, sum(died)::BIGINT AS n_died,
       avg(p) AS mean_predicted_pct, 100.0 * sum(died) / count(*) AS observed_pct, any_value(brier) AS brier, any_value(auc) AS auc
FROM s CROSS JOIN t CROSS JOIN a GROUP BY 1
"""


def validate_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted and observed mortality of scored stays by ten-percent risk band, with Brier score and AUC of all.

    Both tables are reduced to one row per stay before they meet, so a stay counts once however
    many rows it has. A stay found in only one of them is left out.
    """
    scored = charts.risk_rollup(read_input(spark, base_dir, charts.SCORES)).select(
        "icustayid", F.round("mean_mortality_pct", 6).alias("p"))
    outcomes = charts.chart(spark, base_dir).groupBy(integer_id_text("icustayid").alias("icustayid")).agg(
        F.max(CHART_LABEL).cast("long").alias("died"))
    stays = scored.join(outcomes, "icustayid").select("p", "died").checkpoint()
    brier = stays.agg(F.avg((F.col("p") / 100 - F.col("died")) ** 2).alias("brier"))
    auc = metrics.exact_auc(stays.select(F.lit(1).alias("all"), F.col("p").alias("score"), F.col("died").alias("label")), "all")
    bands = stays.groupBy(F.least(F.floor(F.col("p") / 10), F.lit(9)).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n_stays"), F.sum("died").alias("n_died"), F.avg("p").alias("mean_predicted_pct"),
        (100.0 * F.sum("died") / F.count(F.lit(1))).alias("observed_pct"))
    return bands.crossJoin(F.broadcast(brier)).crossJoin(F.broadcast(auc.select("auc")))
