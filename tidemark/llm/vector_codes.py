"""Product quantisation: every vector becomes a few bytes, the indexes of its parts' nearest codebook entries.

Codebooks are fitted by Lloyd's steps on whole numbers, so a result never depends on the order of
additions. Parts live with the entry they belong to, in tables partitioned by position, entry and a
salt. A step moves only the parts whose nearest entry has changed: they are written to the next
table, and an entry's sum changes by what arrives and what leaves. Parts that stay are neither
shuffled nor written again; that they stay is seen from the few codebooks made since they arrived.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.tables import stored
from tidemark.session import read_input

PARTS, ENTRIES, STEPS = 8, 16, 6
SCALE = 4096
SALTS = 256  # an entry's members are spread over this many keys
# Components must be smaller, so that squared distances are exact in doubles for parts of up to 512 components.
LARGEST = 512


class Codebooks(NamedTuple):
    """``entries`` (part, entry, component) as whole numbers; vectors of ``size`` components fit them."""

    entries: np.ndarray
    size: int

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal text joined by commas."""
        return sha256(",".join(map(str, self.entries.reshape(-1).tolist())).encode()).hexdigest()


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each part (ties to the lower one) and the squared distance."""
    parts, entries = parts.astype(float), entries.astype(float)
    near = (entries ** 2).sum(axis=1) - 2 * parts @ entries.T
    index = near.argmin(axis=1)
    return index, (near[np.arange(len(parts)), index] + (parts ** 2).sum(axis=1)).astype(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def _usable(vector: Column) -> Column:
    """Whether a vector has components and all are numbers of a size that the codebooks can hold."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), F.lit(False))


def _parts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Every part of each vector as a row, in whole numbers; the last part is filled up with zeros."""
    for batch in batches:
        vectors = _whole(batch["vector"], parts)
        count, width = vectors.shape[0] * parts, vectors.shape[2]
        yield pa.record_batch([pa.array(np.tile(np.arange(parts, dtype=np.int32), len(vectors))),
                               pa.array(np.repeat(batch["salt"].to_numpy(), parts)),
                               pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * width),
                                                        pa.array(vectors.reshape(-1)))], ["part", "salt", "values"])


def _whole(column: pa.Array, parts: int) -> np.ndarray:
    """Whole-number components (vector, part, component) of a column of vectors of one length."""
    values = np.floor(_matrix(column).astype(float) * SCALE).astype(np.int32)
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % parts)))
    return values.reshape(len(values), parts, values.shape[1] // parts)


def _leaving(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Parts that the last of ``books`` takes from the entry which they belonged to until then.

    A part arrived by book ``arrived``. If a book between that one and the last has already moved
    it, a later table holds it.
    """
    for batch in batches:
        values, part, arrived, entry = _matrix(batch["values"]), *(batch[c].to_numpy() for c in ("part", "arrived", "entry"))
        target = entry.copy()
        for step in range(arrived.min(initial=len(books)) + 1, len(books)):
            for p in np.unique(part):
                at = np.flatnonzero((part == p) & (arrived < step) & (target == entry))
                target[at] = nearest(values[at], books[step][p])[0]
            if step < len(books) - 1:  # what left earlier plays no part any more
                target = np.where(target == entry, entry, -1)
        moved = (target != entry) & (target >= 0)
        out = batch.select(["part", "salt", "values"]).filter(pa.array(moved))
        yield pa.record_batch([*out.columns, pa.array(entry[moved]), pa.array(target[moved].astype(np.int32)),
                               pa.array(np.full(moved.sum(), len(books) - 1, np.int32))],
                              ["part", "salt", "values", "left", "entry", "arrived"])


def _change(moved: DataFrame, entry: str, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Sums and numbers of the moved parts by part and ``entry``: at most one row for each entry of the codebooks."""
    sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
    found = moved.where(F.col(entry) >= 0).groupBy("part", entry).agg(
        F.count("*").alias("n"), F.array(*[F.sum(F.col("values")[i]) for i in range(shape[2])]).alias("total"))
    for row in found.collect():
        sums[row["part"], row[entry]], counts[row["part"], row[entry]] = row["total"], row["n"]
    return sums, counts


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                  entries: int = ENTRIES, steps: int = STEPS) -> Codebooks:
    """Codebooks after ``steps`` of Lloyd's steps from the parts of the vectors with the smallest ids.

    Components x count as ``floor(4096 x)``. A new entry is the floor of its members' mean; an
    entry without members stays. Fewer vectors than ``entries`` give as many entries. Vectors that
    are null, empty, of another length than the first one, or hold a component that is null, not
    finite or not below 512 in size take no part. Repeated rows each count; rows without an id come
    last when the first entries are chosen. A table without usable vectors gives empty codebooks.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(_usable(F.col("vector")))
    order = [F.col("id").asc_nulls_last(), "vector"]
    lead = rows.orderBy(*order).first()
    if lead is None:
        return Codebooks(np.empty((parts, 0, 0), np.int64), 0)
    size = len(lead["vector"])
    rows = rows.where(F.size("vector") == size)
    start = pa.array([r["vector"] for r in rows.orderBy(*order).limit(entries).collect()], pa.list_(pa.float64()))
    books = [_whole(start, parts).transpose(1, 0, 2).astype(np.int64)]

    salt = F.pmod(F.xxhash64("id", "vector"), F.lit(SALTS)).cast("int").alias("salt")
    new = (rows.select(salt, "vector").mapInArrow(partial(_parts, parts=parts), "part int, salt int, values array<int>")
           .select("*", F.lit(-1).alias("entry"), F.lit(-1).alias("arrived")))
    sums, counts, tables = np.zeros(books[0].shape, np.int64), np.zeros(books[0].shape[:2], np.int64), []
    for _ in range(steps):
        members = reduce(DataFrame.union, tables) if tables else new
        moved = members.mapInArrow(partial(_leaving, books=books),
                                   "part int, salt int, values array<int>, left int, entry int, arrived int")
        moved = stored(moved.repartition("part", "entry", "salt"))
        tables.append(moved.select(new.columns))
        for entry, sign in (("entry", 1), ("left", -1)):
            change = _change(moved, entry, sums.shape)
            sums, counts = sums + sign * change[0], counts + sign * change[1]
        books.append(np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books[-1]))
    return Codebooks(books[-1], size)


def _encode(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [nearest(part, entries) for part, entries in
                 zip(_whole(batch["vector"], len(books.entries)).transpose(1, 0, 2), books.entries, strict=True)]
        codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
        yield pa.record_batch([batch["id"], batch["label"], pa.array([row.tobytes() for row in codes], pa.binary()),
                               pa.array(sum(distance for _, distance in found))], ["id", "label", "code", "error"])


def encode_vectors(vectors: DataFrame, books: Codebooks, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``id``, ``label``, ``code`` (one byte a part) and ``error`` (squared distance) of every vector that fits ``books``.

    Codebooks may have at most 256 entries. What ``fit_codebooks`` leaves out is left out here too.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    return (rows.where(_usable(F.col("vector"))).where(F.size("vector") == (books.size or -2))
            .mapInArrow(partial(_encode, books=books), f"id long, label {rows.schema['label'].dataType.simpleString()}, code binary, error long"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every embedding, the errors summed by label, and the digest of the codebooks."""
    vectors = read_input(spark, base_dir, "embeddings")
    books = fit_codebooks(vectors)
    codes = stored(encode_vectors(vectors, books))
    by_label = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), hint=True).withColumnRenamed("label", "of")
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(books.digest()).alias("codebooks_sha256")))
