"""Exact and approximate quantiles over long (group, value) tables.

Exact quantiles never hold a whole group in one aggregation buffer: values are first counted per
distinct (group, value) and summed within ranges of the sorted values. The small totals per group
and range tell which range holds a wanted position; only its rows are read again and interpolated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counts_within_ranges(counts: DataFrame, group_col: str, value_col: str, weight_col: str,
                         out_col: str) -> DataFrame:
    """Running sum of ``weight_col`` in value order within each group and range (inclusive).

    Rows are range-partitioned on (group, value), so a large group spreads over many ranges, named
    by the column ``_range``. ``shift_by_earlier_ranges`` gives what earlier ranges of the group hold.
    """
    n = max(1, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    local = Window.partitionBy("_range", group_col).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    return (counts.repartitionByRange(n, group_col, value_col)
            .withColumn("_range", F.spark_partition_id())
            .withColumn(out_col, F.sum(weight_col).over(local)))


def shift_by_earlier_ranges(totals: DataFrame, group_col: str, total_col: str, out_col: str) -> DataFrame:
    """Add the sum of ``total_col`` over the group's earlier ranges, from one row per group and range."""
    earlier = Window.partitionBy(group_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(out_col, F.coalesce(F.sum(total_col).over(earlier), F.lit(0)))


def exact_quantiles(long_df: DataFrame, group_col: str, value_col: str,
                    probs: dict[str, float]) -> DataFrame:
    """Per group: linearly interpolated quantiles at position ``p * (n - 1)`` of the sorted values.

    Returns ``group_col``, ``n`` and one column per entry of ``probs``; groups without values are
    left out. NULL values are ignored.
    """
    present = long_df.filter(F.col(value_col).isNotNull()).select(group_col, value_col)
    counts = present.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_w"))
    # the written copy keeps the ranges the same for the totals and for the values read with them
    ranged = counts_within_ranges(counts, group_col, value_col, "_w", "_cum").checkpoint(eager=True)
    totals = shift_by_earlier_ranges(ranged.groupBy("_range", group_col).agg(F.sum("_w").alias("_total")),
                                     group_col, "_total", "_before")
    # positions wanted per group: floor and ceil of p * (n - 1), both as 0-based ranks
    wanted = F.array(*[F.struct(F.lit(name).alias("_name"), (F.lit(p) * (F.col("n") - 1)).alias("_pos"))
                       for name, p in probs.items()])
    located = (totals.withColumn("n", F.sum("_total").over(Window.partitionBy(group_col)))
               .select("_range", group_col, "n", "_before", "_total", F.inline(wanted))
               .withColumn("_k", F.explode(F.array_distinct(F.array(F.floor("_pos"), F.ceil("_pos")))))
               .withColumn("_at", F.col("_k") - F.col("_before"))
               .filter((F.col("_at") >= 0) & (F.col("_at") < F.col("_total"))))
    # a distinct value covers the 0-based ranks [cum - w, cum) of its group within its range
    values = (ranged.join(located, ["_range", group_col])
              .filter((F.col("_at") >= F.col("_cum") - F.col("_w")) & (F.col("_at") < F.col("_cum"))))
    interpolated = (values.groupBy(group_col, "n", "_name")
                    .agg(F.min_by(value_col, "_k").alias("_lo"), F.max_by(value_col, "_k").alias("_hi"),
                         F.first(F.col("_pos") - F.floor("_pos")).alias("_frac")))
    quantile = F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")
    return interpolated.groupBy(group_col, "n").agg(
        *[F.max(F.when(F.col("_name") == name, quantile)).alias(name) for name in probs])


def approx_quantiles(long_df: DataFrame, group_col: str, value_col: str, probs: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group: quantile sketches (rank error about ``1 / accuracy`` of n) merged map-side."""
    q = F.percentile_approx(value_col, list(probs.values()), accuracy)
    out = long_df.groupBy(group_col).agg(F.count(value_col).alias("n"), q.alias("_q"))
    return out.select(group_col, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])
