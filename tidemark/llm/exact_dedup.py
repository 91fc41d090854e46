"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then of the whole.

Each step keeps only the rows that still share their key with another row, so whole texts are
hashed only for groups that survived the cheap keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.tables import documents, once_each, stored, with_row_key
from tidemark.session import read_input

PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """Each run of white space (space, characters 9 to 13) becomes one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id: ``id``, ``keep_id`` (smallest id with an equal text) and ``group_size``.

    Texts are equal when they are the same after white space is normalised; null counts as empty,
    and empty texts equal each other. Rows without an id are left out, and a row that repeats an id
    and its text counts once. An empty table gives an empty result.
    """
    texts = documents(docs, id_col, text_col).withColumn("text", normalised("text"))
    keys = stored(texts.select("id", F.length("text").alias("length"),
                               F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix")).distinct())
    # one length or prefix may hold a large share of the rows; while the tables of repeated ones are small, they are broadcast
    same_length = stored(keys.groupBy("length").count().where("count > 1").select("length"), hint=True)
    same_prefix = stored(keys.join(same_length, "length", "left_semi").groupBy("length", "prefix").count()
                         .where("count > 1").select("length", "prefix"), hint=True)
    survivors = stored(keys.join(same_prefix, ["length", "prefix"], "left_semi").select("id"), hint=True)
    hashed = stored(texts.join(survivors, "id", "left_semi")
                    .select("id", F.sha2("text", 256).alias("hash")).distinct())
    groups = stored(hashed.groupBy("hash").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), hint=True)
    found = hashed.join(groups, "hash").select("id", "keep_id", "group_size")
    return (keys.select("id").join(found, "id", "left")
            .select("id", F.coalesce("keep_id", "id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, that of the smallest id; a repeated row stays once.

    Texts are equal as in ``exact_duplicates``. No text is lost: rows that share an id with another
    text, and rows without an id, are told apart by their text and come after all others.
    """
    rows, key = with_row_key(docs, id_col, text_col)
    dropped = stored(exact_duplicates(rows, key, text_col).where("id > keep_id").select(F.col("id").alias(key)), hint=True)
    return once_each(rows.join(dropped, key, "left_anti"), key).select(docs.columns)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies among ``documents``: which row stays, group size, and the digest of every normalised text."""
    docs = read_input(spark, base_dir, "documents")
    digests = documents(docs).select("id", F.sha2(normalised("text"), 256).alias("text_sha256"))
    return (exact_duplicates(docs).join(digests, "id")
            .select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                    (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256"))


# Copies among documents by the whole normalised text, for comparison with document_copies.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
), g AS (SELECT text_sha256, min(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY 1)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM t JOIN g USING (text_sha256)
"""
