"""Token packing: all documents as one stream, cut into sequences of equal length.

The first pass encodes each document once and stores its ids with a running token count inside
its partition. Prefix sums over the partitions' totals turn those into offsets in the whole
stream, and the second pass cuts every document where a sequence ends.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.llm.tables import documents, small_batches, stored, vocabulary_folder
from tidemark.session import read_input

SEQUENCE_TOKENS = 2048
END_ID = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def byte_encoding(ranks: bytes) -> tiktoken.Encoding:
    """Byte-level BPE from a rank file: a token in base 64 and its id on each line."""
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, special_tokens=SPECIAL,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def int_lists(parts: list[bytes]) -> pa.ListArray:
    """Arrow lists of 32-bit integers from their bytes."""
    ends = np.cumsum([0, *map(len, parts)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def _encode(batches: Iterator[pa.RecordBatch], ranks: Broadcast, end_id: int) -> Iterator[pa.RecordBatch]:
    encoding, part, before = byte_encoding(ranks.value), TaskContext.get().partitionId(), 0
    end = np.array([end_id], "<i4").tobytes()
    for batch in small_batches(batches):
        ids = [encoding.encode_to_numpy(t.as_py(), allowed_special="all").tobytes() + end for t in batch["text"]]
        starts = before + np.cumsum([0, *map(len, ids)]) // 4
        before = int(starts[-1])
        yield pa.record_batch([batch["id"], pa.array([part] * len(ids), pa.int32()), pa.array(starts[:-1]),
                               int_lists(ids)], ["id", "part", "start", "ids"])


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32", "ids"]
    for batch in small_batches(batches):
        rows, ids = [], []
        places = batch["place"].to_pylist()
        for doc, place, tokens in zip(batch["id"].to_pylist(), places, batch["ids"], strict=True):
            tokens = tokens.values.to_numpy().astype("<i4", copy=False)
            cuts = [0, *range(size - place % size, len(tokens), size), len(tokens)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                ids.append(tokens[a:b].tobytes())
                rows.append((doc, a, b - a, len(tokens), (place + a) // size, (place + a) % size, zlib.crc32(ids[-1])))
        if rows:
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in zip(*rows, strict=True)), int_lists(ids)], names)


def pack_documents(docs: DataFrame, vocabulary_dir: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in sequences of ``size`` tokens; only the last sequence may be shorter.

    Each document gives its ids and ``end_id``. A row is the part of one document in one sequence:
    ``id``, ``start`` and ``length`` within the document, ``doc_tokens``, ``sequence_id``,
    ``offset`` within the sequence, ``ids`` and their CRC-32. Null text counts as empty and gives
    the end id alone. Rows without an id are left out; a repeated row is packed again.
    """
    spark = docs.sparkSession
    with open(f"{vocabulary_dir}/{RANKS_FILE}", "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    encoded = stored(documents(docs, id_col, text_col).mapInArrow(
        partial(_encode, ranks=ranks, end_id=end_id), "id long, part int, start long, ids array<int>"))
    totals = encoded.groupBy("part").agg(F.max(F.col("start") + F.size("ids")).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    shift = stored(totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shift")), hint=True)
    return (encoded.join(shift, "part").select("id", (F.col("start") + F.col("shift")).alias("place"), "ids")
            .mapInArrow(partial(_cut, size=size),
                        "id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                        "ids_crc32 long, ids array<int>"))


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and its ``ids`` in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(parts.getField("ids")).alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack_documents(read_input(spark, base_dir, "documents"), vocabulary_dir or vocabulary_folder())
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         "offset")
