"""Building blocks of the streaming jobs: file-stream sources and an idempotent batch log.

Each micro-batch writes its partial results to ``<log>/batch_id=<n>``, overwriting that folder
if the batch is replayed after a failure, so a restart never counts a batch twice. The source's
progress and any streaming state live in the query's checkpoint folder. Final tables are built
from compactions that fold each run's new batches into the previous compaction (additive
partial aggregates, smallest values, or one row per key).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import input_path, latest_version, path_has_success


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, base_dir: str, table: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Stream the Parquet files of an input table as they appear (schema taken from the table).

    A table stored as a folder is watched directly; a single-file table is watched through its
    parent folder with a file-name filter.
    """
    path = input_path(base_dir, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def write_batch(df: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own log folder (replays overwrite the same folder)."""
    df.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")


def read_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """All logged rows (with ``batch_id``), or an empty table before the first batch."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(log_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.parquet(log_path)


def run_until_caught_up(stream: DataFrame, on_batch, checkpoint: str, name: str, keep: bool = True) -> None:
    """Process everything available now in micro-batches, then stop (restartable from ``checkpoint``).

    ``keep`` holds each batch while ``on_batch`` runs, for batches that are written several times.
    """
    def once(batch: DataFrame, batch_id: int) -> None:
        if not keep:
            return on_batch(batch, batch_id)
        batch.persist()
        try:
            on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    query = (stream.writeStream.queryName(name).foreachBatch(once)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def compact(spark: SparkSession, log_path: str, schema: str, path: str, merge) -> DataFrame:
    """Fold new log batches into the latest compaction and return the new compaction.

    Compactions live in ``<path>/v=<n>`` and cover batches ``0..n-1``. Only batches at or after the
    latest compaction are read (the ``batch_id`` folders prune the scan); ``merge(previous, new)``
    combines the previous compaction (or None) with them into the same layout. Nothing earlier
    is rewritten, and an unchanged log reuses its compaction.
    """
    log = read_log(spark, log_path, schema)
    top = log.agg(F.max("batch_id")).collect()[0][0]
    n_batches = 0 if top is None else top + 1
    last = latest_version(spark, path)
    if last is not None and last[0] == n_batches:
        return spark.read.parquet(last[1])
    start = last[0] if last is not None else 0
    new = log.filter(F.col("batch_id") >= start).drop("batch_id")
    previous = spark.read.parquet(last[1]) if last is not None else None
    target = f"{path}/v={n_batches}"
    if not path_has_success(spark, target):
        merge(previous, new).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def additive_merge(key_cols: list[str], sum_cols: list[str]):
    """``merge`` for partial sums: previous and new rows are added per key."""
    def merge(previous: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if previous is None else new.unionByName(previous)
        return rows.groupBy(*key_cols).agg(*[F.sum(c).alias(c) for c in sum_cols])
    return merge


def min_merge(key_cols: list[str], min_col: str):
    """``merge`` keeping the smallest value per key."""
    def merge(previous: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if previous is None else new.unionByName(previous)
        return rows.groupBy(*key_cols).agg(F.min(min_col).alias(min_col))
    return merge


def distinct_merge(key_cols: list[str]):
    """``merge`` keeping one row per key (rows with equal keys are copies)."""
    def merge(previous: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if previous is None else new.unionByName(previous)
        return rows.dropDuplicates(key_cols)
    return merge
