"""Repeated passages: every window of 50 words that another document already holds is removed.

Rabin-Karp hashes stand for every window. Sending each of them through a shuffle would move more
data than the texts hold, so windows are counted in runs: neighbouring windows that share the
smallest hash among their 16-word pieces (their anchor). Equal windows have equal anchors, so an
anchor seen once rules out its whole run, and equal runs settle all their windows at once. Only
anchors that occur in different runs, as at the edges of a passage, have single windows counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.llm import words
from tidemark.llm.tables import documents, join_spread, small_batches, stored
from tidemark.session import read_input

WINDOW_WORDS = 50
ANCHOR_WORDS = 16


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    low = values
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:len(values) - width + 1], low[width - span:])


def _runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows of each text: first window, number of windows, anchor, and hash of all words spanned."""
    piece = min(ANCHOR_WORDS, window)
    for batch in batches:
        ids = batch["id"].to_numpy()
        for row, offsets, data in words.blocks(batch["text"]):
            found = words.split(offsets, data)
            if len(found.starts) < window:
                continue
            rolling = words.Rolling(found.hashes())
            at = np.arange(len(found.starts) - piece + 1)
            anchor = _sliding_minimum(rolling.spans(at, at + piece), window - piece + 1)
            text = np.searchsorted(found.first, np.arange(len(anchor)), "right") - 1
            inside = np.flatnonzero(np.arange(len(anchor)) + window <= found.first[text + 1])
            if not len(inside):
                continue
            anchor, text = anchor[inside], text[inside]
            new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
            count = np.diff(np.append(new, len(inside)))
            start, text = inside[new], text[new]
            key = rolling.spans(start, start + count + window - 1)
            yield pa.record_batch([pa.array(ids[row + text]), pa.array(start - found.first[text]), pa.array(count),
                                   pa.array(anchor[new].view(np.int64)), pa.array(key.view(np.int64))],
                                  ["id", "start", "n", "anchor", "key"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Anchor and hash of each single window of the runs listed with each text."""
    for batch in batches:
        ids, runs = batch["id"].to_numpy(), batch["runs"]
        for row, offsets, data in words.blocks(batch["text"]):
            found = words.split(offsets, data)
            rolling = words.Rolling(found.hashes())
            part = runs.slice(row, len(offsets) - 1)
            owner = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
            start, count, anchor = (part.flatten().field(c).to_numpy() for c in ("start", "n", "anchor"))
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            owner, start = np.repeat(owner, count), np.repeat(start, count) + step
            at = start + found.first[owner]
            yield pa.record_batch([pa.array(ids[row + owner]), pa.array(start), pa.array(np.repeat(anchor, count)),
                                   pa.array(rolling.spans(at, at + window).view(np.int64))], ["id", "start", "anchor", "hash"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """Maximal word ranges ``id``, ``start``, ``stop`` covered by windows that a smaller id also holds.

    Word positions count from 0 and ``stop`` is exclusive. Null text and texts shorter than a
    window have no ranges. Rows without an id are left out; a repeated row adds nothing.
    """
    texts = documents(docs, id_col, text_col)
    runs = stored(texts.mapInArrow(partial(_runs, window=window), "id long, start long, n long, anchor long, key long"))
    shared = (runs.groupBy("anchor").agg((F.min("key") < F.max("key")).alias("mixed"), F.min("id").alias("low"),
                                         F.max("id").alias("high"), F.count("*").alias("rows"))
              .where("low < high").select("anchor", "mixed", "rows"))
    runs = stored(join_spread(runs, shared, ["anchor"]))
    owners = runs.groupBy("anchor", "key").agg(F.min("id").alias("owner"), F.count("*").alias("rows"))
    runs = stored(join_spread(runs, owners, ["anchor", "key"]).select("id", "start", "n", "anchor", "mixed", "owner"))

    single = (runs.where("mixed AND id = owner").groupBy("id")
              .agg(F.collect_set(F.struct("start", "n", "anchor")).alias("runs")))
    windows = stored(texts.join(stored(single, hint=True), "id").select("id", "text", "runs")
                     .mapInArrow(partial(_windows, window=window), "id long, start long, anchor long, hash long"))
    # Equal windows have equal anchors: with both hashes, different windows practically never match.
    first = (windows.groupBy("anchor", "hash").agg(F.min("id").alias("owner"), F.max("id").alias("last"), F.count("*").alias("rows"))
             .where("owner < last").drop("last"))
    found = (join_spread(windows, first, ["anchor", "hash"]).where("id > owner")
             .select("id", "start", (F.col("start") + window).alias("stop"))
             .union(runs.where("id > owner").select("id", "start", F.col("start") + F.col("n") + window - 1)))

    order = Window.partitionBy("id").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("new", F.when(F.col("start") <= reach, 0).otherwise(1))
            .withColumn("range", F.sum("new").over(order))
            .groupBy("id", "range").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("range"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        total, removed, kept = [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
            found = text.as_py().encode().split()
            total.append(len(found))
            for r in reversed(ranges.as_py() or []):
                del found[r["start"]:r["stop"]]
            removed.append(total[-1] - len(found))
            kept.append(b" ".join(found).decode())
        yield pa.record_batch([batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """Per row ``id``, ``n_words``, ``n_removed`` and ``text``: the words left, joined by one space."""
    ranges = (repeated_passages(docs, id_col, text_col, window).groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("ranges")))
    return (documents(docs, id_col, text_col).join(stored(ranges, hint=True), "id", "left")
            .select("id", "text", "ranges").mapInArrow(_cut, "id long, n_words long, n_removed long, text string"))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from each document as repeated passages, and the digest of what is left."""
    return remove_repeated_passages(read_input(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
