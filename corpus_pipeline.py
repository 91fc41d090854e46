"""Prepares a document corpus for training a language model, stage by stage.

Toxic documents go, then exact copies, then all but one of each group of near duplicates; secrets
are replaced in the text, and what is left is packed into token sequences. Every stage reads what
its predecessor kept, written as Parquet, so a stopped run loses at most one stage.

Null and empty texts pass every filter but count as copies of each other; packing gives them their end
token. Rows that repeat an id and its text stay once. Rows that share an id with another text, or have
none, are told apart by their text; packing leaves out those without an id. An empty table gives an
empty result, and extra columns pass through until packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm.exact_dedup import drop_exact_duplicates
from tidemark.llm.near_dedup import drop_near_duplicates
from tidemark.llm.packing import pack_documents
from tidemark.llm.secrets import redact_secrets
from tidemark.llm.tables import stored, vocabulary_folder
from tidemark.llm.toxicity import drop_toxic
from tidemark.session import read_input


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the table ``labels`` does not reject."""
    return drop_toxic(docs, read_input(spark, sf_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each text."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return redact_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, in sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary_folder()).withColumnRenamed("id", "doc_id")


STAGES = [("toxicity", toxicity), ("exact dedup", exact_copies), ("near dedup", near_copies),
          ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus made from the table ``documents`` below ``sf_dir``."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
