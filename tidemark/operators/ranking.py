"""Global ranking without funnelling the data through one task.

A window with ``orderBy`` but no ``partitionBy`` moves every row into a single partition. Instead
the rows are range-partitioned on the order columns, numbered inside each range, and shifted by
the row counts of the ranges before them. Only one count per range (a table with as many rows as
partitions) is combined centrally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank",
                n_ranges: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` by ``order_cols`` ascending over the whole DataFrame.

    The order columns must identify a row (add a tie-breaker), so the rank is deterministic. The
    range-partitioned copy is checkpointed to the shared checkpoint folder, so the numbering and
    the per-range counts are taken from the same materialised rows even if a task is re-run.
    """
    spark = df.sparkSession
    n = n_ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_rid", F.monotonically_increasing_id())
                .withColumn("_range", F.shiftright("_rid", _PARTITION_SHIFT))
                .withColumn("_local", F.col("_rid") - F.shiftleft("_range", _PARTITION_SHIFT))
                .checkpoint(eager=True))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).select("_range", "_offset")
    return (ranged.join(F.broadcast(offsets), "_range")
                  .withColumn(rank_col, F.col("_offset") + F.col("_local") + 1)
                  .drop("_rid", "_range", "_local", "_offset"))
