"""Test items that a corpus contains: verbatim passages found through suffix arrays of the documents.

Each block of documents is a shard. Its words are sorted by the words that follow from each of them,
up to the length of a window, so that all places where a test passage occurs lie side by side and a
binary search finds them. The tests are broadcast in chunks of bounded size and every shard is
searched for every chunk, so neither side ever passes through one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tidemark.llm import words
from tidemark.llm.tables import stored
from tidemark.session import read_input

WINDOW_WORDS = 10
CHUNK = 1 << 18  # windows of test items broadcast at once, about 20 MB
SHARD_BYTES = 4 << 20
NO_PASSAGES = "array<struct<start: bigint, stop: bigint>>"


class Passages(NamedTuple):
    """Distinct windows as word hashes, filled up with zeros, and the items holding each of them."""

    hashes: np.ndarray
    sizes: np.ndarray
    first: np.ndarray  # items of window i: owners[first[i]:first[i + 1]]
    owners: np.ndarray
    items: pa.Array


def _hashes(found: words.Words) -> np.ndarray:
    return np.maximum(found.hashes(), np.uint64(1))  # 0 stands for the end of a text


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every window of each item; an item of fewer words is one window."""
    for batch in batches:
        for row, offsets, data in words.blocks(batch["text"]):
            found = words.split(offsets, data, lower=True, gaps=words.PUNCTUATION)
            hashes = _hashes(found).view(np.int64)
            for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:], strict=True)):
                if a < b:
                    parts = [hashes[at:min(at + window, b)] for at in range(a, max(b - window, a) + 1)]
                    yield pa.record_batch([pa.array([batch["item"][row + i].as_py()] * len(parts), pa.string()),
                                           pa.array(parts, pa.list_(pa.int64()))], ["item", "words"])


def _passages(rows: pa.Table, window: int) -> Passages:
    column = rows["words"].combine_chunks()
    sizes = column.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), window), np.uint64)
    matrix[np.arange(window) < sizes[:, None]] = column.flatten().to_numpy().view(np.uint64)
    distinct, same = np.unique(matrix, axis=0, return_inverse=True)
    names = rows["item"].combine_chunks().dictionary_encode()
    named = np.flatnonzero(~names.is_null().to_numpy(zero_copy_only=False))
    named = named[np.argsort(same[named], kind="stable")]
    owners = names.indices.fill_null(0).to_numpy()[named]
    return Passages(distinct, (distinct > 0).sum(axis=1), np.searchsorted(same[named], np.arange(len(distinct) + 1)),
                    owners, names.dictionary)


def suffix_array(hashes: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Word positions, sorted by the up to ``depth`` words from each to the end of its text."""
    rank, reach, at = np.unique(hashes, return_inverse=True)[1] + 1, 1, np.arange(len(hashes))
    while reach < depth:
        step = min(reach, depth - reach)
        later = np.where(at + step < ends, rank[np.minimum(at + step, len(at) - 1)], 0)
        rank = np.unique(rank * (len(at) + 1) + later, return_inverse=True)[1] + 1
        reach += step
    return np.argsort(rank)


def locate(tests: Passages, order: np.ndarray, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range of ``order`` in which each test passage occurs, by binary search for both of its ends."""
    step = np.arange(tests.hashes.shape[1])
    bounds = []
    for after_equal in (False, True):
        low, high = np.zeros(len(tests.sizes), np.int64), np.full(len(tests.sizes), len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            place = order[middle]
            at = place[:, None] + step
            have = np.where(at < ends[place][:, None], hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
            want = tests.hashes[open_]
            differs = (have != want) & (step < tests.sizes[open_][:, None])
            column = differs.argmax(axis=1)[:, None]
            less = np.take_along_axis(have, column, 1) < np.take_along_axis(want, column, 1)
            right = np.where(differs.any(axis=1), less[:, 0], after_equal)
            low[open_[right]], high[open_[~right]] = middle[right] + 1, middle[~right]
        bounds.append(low)
    return bounds[0], bounds[1]


def _lists(owner: np.ndarray, values: pa.Array, count: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)), values)


def _search(batches: Iterator[pa.RecordBatch], text_col: str, tests: Broadcast) -> Iterator[pa.RecordBatch]:
    """Add to each text's passages and items what the broadcast tests share with it."""
    tests = tests.value
    for batch in batches:
        for row, offsets, data in words.blocks(batch["row"].field(text_col), SHARD_BYTES):
            found, count = words.split(offsets, data, lower=True, gaps=words.PUNCTUATION), len(offsets) - 1
            hashes, sizes = _hashes(found), np.diff(found.first)
            ends = np.repeat(found.first[1:], sizes)
            order = suffix_array(hashes, ends, tests.hashes.shape[1])
            low, high = locate(tests, order, hashes, ends)
            test = np.repeat(np.arange(len(low)), high - low)
            start = order[np.arange(len(test)) - np.repeat(np.cumsum(high - low) - high, high - low)]

            known = batch["passages"].slice(row, count)
            moved = np.repeat(found.first[:-1], known.value_lengths().to_numpy())
            starts, stops = (np.append(new, known.flatten().field(c).to_numpy() + moved)
                             for c, new in (("start", start), ("stop", start + tests.sizes[test])))
            total = len(hashes) + 1
            hit = np.cumsum(np.bincount(starts, minlength=total) - np.bincount(stops, minlength=total))[:-1] > 0
            text = np.repeat(np.arange(count), sizes)
            new = np.concatenate([[True], text[1:] != text[:-1]])[:len(text)]
            opens = np.flatnonzero(hit & (new | ~np.append(False, hit[:-1])[:len(hit)]))
            closes = np.flatnonzero(hit & np.append(new[1:] | ~hit[1:], True)[:len(hit)]) + 1
            passages = pa.StructArray.from_arrays([pa.array(at - found.first[text[opens]]) for at in (opens, closes)],
                                                  ["start", "stop"])

            pairs = np.unique(text[start] * len(low) + test)  # a text and a window that it holds
            owner, test = pairs // len(low), pairs % len(low)
            each = np.diff(tests.first)[test]
            item = tests.owners[np.arange(each.sum()) + np.repeat(tests.first[test] - np.cumsum(each) + each, each)]
            pairs = np.unique(np.repeat(owner, each) * max(1, len(tests.items)) + item)
            items = _lists(pairs // max(1, len(tests.items)), tests.items.take(pa.array(pairs % max(1, len(tests.items)))), count)
            yield pa.record_batch([batch["row"].slice(row, count), pa.array(sizes), _lists(text[opens], passages, count),
                                   batch["items"].slice(row, count), items], ["row", "n_words", "passages", "items", "more"])


def _marked(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str,
            window: int) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``n_words``, ``passages`` and ``items``."""
    tests = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    tests = stored(tests.mapInArrow(partial(_windows, window=window), "item string, words array<long>").distinct())
    chunks = -(-tests.count() // CHUNK) or 1
    rows = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast(NO_PASSAGES).alias("passages"), F.array().cast("array<string>").alias("items"))
    schema = T.StructType([*rows.schema, T.StructField("more", T.ArrayType(T.StringType()))])
    for chunk in range(chunks):
        part = tests.where(F.pmod(F.xxhash64("item", "words"), F.lit(chunks)) == chunk).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(_passages(part, window))
        rows = (rows.mapInArrow(partial(_search, text_col=text_col, tests=shared), schema)
                .select("row", "n_words", "passages", F.array_union("items", "more").alias("items")))
        if chunk + 1 < chunks:
            rows = stored(rows)
    return rows


def shared_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """What each document has in common with test items: ``id``, ``n_words``, ``passages`` and ``items``.

    Words are runs of letters, digits and characters outside ASCII, A-Z in lower case. ``passages``
    are the longest ranges of words (from 0, ``stop`` exclusive) covered by windows of ``window``
    words that an item holds; a shorter item must occur whole. ``items`` lists those items as text.

    Every row of ``docs`` is returned, repeated ones and those without an id too. Null texts and
    texts without words share nothing. Passages of items without an id count, but are not listed.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return _marked(rows, benchmark, "text", item_col, item_text_col, window).select("row.id", "n_words", "passages", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text shares no passage with a test item, with all their columns."""
    return _marked(docs, benchmark, text_col, item_col, item_text_col, window).where(F.size("passages") == 0).select("row.*")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that occur in passages of ``benchmark``, and the digest of the items concerned."""
    found = shared_passages(read_input(spark, base_dir, "documents"), read_input(spark, base_dir, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["stop"] - p["start"])
    return found.select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
