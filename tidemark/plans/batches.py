"""Record samples as padded, patched batches, the input of network trainers outside Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.vocab import RECORD_VARIABLES_SORTED
from tidemark.operators.ranking import global_rank
from tidemark.plans import records
from tidemark.session import input_key, input_path, reuse_or_write, table_path

N_PATCHES = int(records.HISTORY_HOURS // records.PATCH_HOURS)
N_VARIABLES = len(RECORD_VARIABLES_SORTED)
# Most records in a row group. Readers hold up to a whole row group of padded arrays at once.
ROW_GROUP_RECORDS = records.BATCH_RECORDS


def batch_members(samples: DataFrame, size: int = records.BATCH_RECORDS) -> DataFrame:
    """``split``, ``record_id`` and ``batch_id`` from 0: records of a split in the order of a seeded hash, cut by ``size``."""
    ids = samples.select("split", "record_id").distinct().withColumn("order", F.md5(F.concat(F.lit("42:"), "record_id")))
    ranked = global_rank(ids, ["split", "order", "record_id"])
    first = ranked.groupBy("split").agg(F.min("rank").alias("first"))
    return ranked.join(F.broadcast(first), "split").select(
        "split", "record_id", F.floor((F.col("rank") - F.col("first")) / size).alias("batch_id"))


def history_cells(samples: DataFrame) -> DataFrame:
    """Per record ``cells``: for each patch and variable in turn, its points by time; and ``slots``, the longest cell."""
    names = F.array(*[F.lit(v) for v in RECORD_VARIABLES_SORTED])
    at = F.col("patch_ids")[0] * N_VARIABLES + F.array_position(names, F.col("variable")).cast("int") - 1
    points = (samples.filter(F.col("role") == "history").groupBy("record_id", at.alias("at"))
              .agg(F.array_sort(F.collect_list(F.struct("t_scaled", "value_scaled"))).alias("points")))
    found = points.groupBy("record_id").agg(F.map_from_entries(F.collect_list(F.struct("at", "points"))).alias("found"),
                                            F.max(F.size("points")).alias("slots"))
    return found.select("record_id", "slots", F.transform(F.sequence(F.lit(0), F.lit(N_PATCHES * N_VARIABLES - 1)),
                                                          lambda k: F.col("found")[k]).alias("cells"))


def _patched(value: Callable[[Column], Column]) -> Column:
    """Array [patch][slot][variable] of ``value`` of each point of ``cells``; it is given NULL where there is no point."""
    def one(patch, slot):
        return F.transform(F.sequence(F.lit(0), F.lit(N_VARIABLES - 1)),
                           lambda v: value(F.get(F.get(F.col("cells"), patch * N_VARIABLES + v), slot)))
    return F.transform(F.sequence(F.lit(0), F.lit(N_PATCHES - 1)),
                       lambda patch: F.transform(F.sequence(F.lit(0), F.col("batch_slots") - 1), lambda slot: one(patch, slot)))


def training_batches(samples: DataFrame, size: int = records.BATCH_RECORDS) -> DataFrame:
    """One row per record with its history as patches and its horizon as a sequence, padded to what its batch needs.

    Batches in which no record has any history are left out. Lengths are one small row per batch;
    no list holds more than one record's own readings and its padding. Rows come sorted by split,
    batch and record; they are padded after sorting, so only readings are shuffled.
    """
    rows = (batch_members(samples, size).join(history_cells(samples), "record_id", "left")
            .join(records.time_points(samples, "target"), "record_id"))
    lengths = rows.groupBy("split", "batch_id").agg(F.max("slots").alias("batch_slots"), F.max(F.size("pts")).alias("horizon"))
    rows = (rows.join(lengths.filter(F.col("batch_slots") > 0), ["split", "batch_id"])
            .repartitionByRange("split", "batch_id").sortWithinPartitions("split", "batch_id", "record_id"))
    tt, vals, mask = records.right_padded(F.col("horizon"))
    zero = F.lit(0.0)
    return rows.select(
        "split", "batch_id", "record_id", _patched(lambda p: F.coalesce(p["t_scaled"], zero)).alias("observed_tp"),
        _patched(lambda p: F.coalesce(p["value_scaled"], zero)).alias("observed_data"),
        _patched(lambda p: p.isNotNull().cast("int")).alias("observed_mask"),
        tt.alias("tp_to_predict"), vals.alias("data_to_predict"), mask.alias("mask_predicted_data"))


def export_training_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the batches sorted by split and number, and return them.

    Every batch lies in one file, next to its neighbours, so a reader that asks for one split and
    batch number skips all other row groups. Row groups are as small as a batch: one record's arrays
    can take megabytes once read.
    """
    return reuse_or_write(lambda: training_batches(records.physionet_samples(spark, base_dir)), spark,
                          table_path(spark, "training_batches", input_key(spark, input_path(base_dir, records.TABLE))),
                          **{"parquet.block.row.count.limit": ROW_GROUP_RECORDS})
