"""Shuffles whose number of tasks follows the number of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Rows that one task groups: some hundred megabytes of hash tables.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: str, n_rows: int | None = None) -> DataFrame:
    """``df`` partitioned by ``keys`` into as many tasks as its rows need, so a task's memory doesn't grow with the table.

    Grouping by ``keys``, or by more columns, then needs no other shuffle. Rows are counted unless
    ``n_rows``, about their number, is given; Parquet tables are counted from their file footers.
    """
    tasks = math.ceil((df.count() if n_rows is None else n_rows) / ROWS_PER_TASK)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)
