"""Intermediate tables in the shared folder, and small column helpers the corpus jobs share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.session import tables_dir

# Largest stored table, in bytes on disk, that a join may broadcast; larger ones are shuffled.
BROADCAST_BYTES = 8 << 20
# A key is common when it holds more than one in this many rows, so there are fewer common keys than this.
COMMON_SHARE = 10_000


def stored(df: DataFrame, hint: bool = False) -> DataFrame:
    """Write ``df`` below the session's shared folder and return the table read back.

    Cuts the lineage: work after a lost executor starts from the files. With ``hint`` the result
    asks to be broadcast in joins, but only when its files hold at most ``BROADCAST_BYTES``.
    """
    spark = df.sparkSession
    path = f"{tables_dir(spark)}/work/{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    return F.broadcast(table) if hint and _bytes(spark, path) <= BROADCAST_BYTES else table


def join_spread(table: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of a stored table with one row of ``facts`` per key, without a task that gets all rows of a common key.

    ``facts`` counts the table's rows of each key in its column ``rows``, which the result leaves
    out. Facts on common keys are broadcast, at most ``COMMON_SHARE`` rows; the others are shuffled.
    """
    facts = stored(facts)
    common = F.col("rows") * COMMON_SHARE > table.count()
    broadcast = F.broadcast(facts.where(common).drop("rows"))
    return (table.join(broadcast, keys)
            .unionByName(table.join(broadcast, keys, "left_anti").join(facts.where(~common).drop("rows"), keys)))


def _bytes(spark, path: str) -> int:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(files.getContentSummary(folder).getLength())


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns ``id`` and ``text`` of ``docs``: null text is empty, rows without an id are left out."""
    return (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")))


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells rows of different texts apart, and that column's name.

    The key is the id, unless a row has none or shares it with another text: then it is made from id
    and text and lies above all ids below 2**62. Rows that repeat an id and its text share a key.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    text = F.xxhash64(F.coalesce(text_col, F.lit("")))
    made = F.xxhash64(F.col(id_col), text).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    shared = (docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias(key)).agg((F.min(text) < F.max(text)).alias("several"))
              .where("several").select(key))
    shared = stored(shared.withColumn(f"{key}_shared", F.lit(True)), hint=True)
    rows = docs.join(shared, docs[id_col] == shared[key], "left").drop(key)
    plain = F.col(id_col).isNotNull() & F.col(f"{key}_shared").isNull()
    return rows.withColumn(key, F.when(plain, F.col(id_col).cast("long")).otherwise(made)).drop(f"{key}_shared"), key


def once_each(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with one row of each key; only keys that occur more than once are shuffled with their rows."""
    repeated = stored(rows.groupBy(key).count().where("count > 1").select(key), hint=True)
    return rows.join(repeated, key, "left_anti").unionByName(rows.join(repeated, key, "left_semi").dropDuplicates([key]))


def fold(id_col: str, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, to bound what a task builds in Python at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def vocabulary_folder() -> str:
    """Folder of the tokenizer files when a job is given none: environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]
