"""Near duplicates by MinHash: banded signatures propose pairs, full shingle sets confirm them.

Documents with equal shingle sets form one class, so groups of copies cost one row each. Classes
that share a band meet in that band's bucket. Each class is first compared with those that are the
smallest member of several of its buckets. What is linked by then needs no further pair, and only
members of a bucket that are still in different components are compared with each other.

Documents that share a template fill large buckets without being near duplicates. Members of such
buckets meet again by their rarest shingles instead: two sets that are similar enough always share
one of these, while sets that have only the template in common do not. In a large group of edited
copies many texts hold each rare shingle, so there whole buckets are compared, in blocks. Both ways
find every pair; the one that copies fewer rows is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.llm import words
from tidemark.llm.components import connected_components
from tidemark.llm.tables import documents, once_each, small_batches, stored, with_row_key
from tidemark.session import read_input

SHINGLE_WORDS = 5
PERCENT = 75
# 32 bands of 4 minima: a pair at similarity 0.75 shares no band with probability 5e-6.
BANDS, ROWS = 32, 4
# Pairs whose signatures agree this much less than the threshold asks are 4.5 deviations away from it.
SLACK = 4.5
HUB_BANDS = 3  # buckets of a class in which another must be the smallest to be compared first
LOWEST = 1024  # smallest shingle hashes that refine the comparison inside a block
BLOCK = 256  # members of a bucket compared at once; larger buckets may be divided by rare shingles
BY_SHINGLE = -1  # stands for the band where members meet by a rare shingle

_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)[:, None]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct five-word sequences, A-Z in lower case.

    A text with fewer words has its whole sequence as the only one; a text without words has none.
    """
    for _, offsets, data in words.blocks(texts):
        found = words.split(offsets, data, lower=True)
        rolling = words.Rolling(found.hashes())
        for a, b in zip(found.first[:-1], found.first[1:], strict=True):
            starts = np.arange(a, max(b - SHINGLE_WORDS + 1, min(a + 1, b)))
            yield np.unique(rolling.spans(starts, np.minimum(starts + SHINGLE_WORDS, b)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each universal hash over the set, 16 bits kept; four of them make one band's key."""
    low = np.full(BANDS * ROWS, np.uint64(1 << 32))
    for at in range(0, len(shingles), 4096):
        part = (FACTORS * shingles[at:at + 4096] + SHIFTS) >> np.uint64(32)
        np.minimum(low, part.min(axis=1), out=low)
    return low.astype(np.uint16).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands = [], [], []
        for found in shingle_sets(batch["text"]):
            sizes.append(len(found))
            keys.append(blake2b(found.tobytes(), digest_size=16).digest())
            bands.append(signature(found) if len(found) else np.empty(0, np.int64))
        yield pa.record_batch([batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                               pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "bands"])


def _cutoff(percent: int) -> float:
    share = percent / 100
    return share - SLACK * (share * (1 - share) / (BANDS * ROWS)) ** 0.5


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, BANDS)


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures agree about as much as the threshold asks."""
    for batch in batches:
        left, right = (_matrix(batch[c]).view(np.uint16) for c in ("bands_a", "bands_b"))
        yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= _cutoff(percent)))


def _lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hashes of each text's shingles, 32 bits each: the whole set unless it is larger."""
    for batch in batches:
        low = [np.unique((found[:LOWEST] >> np.uint64(32)).astype(np.int64)) for found in shingle_sets(batch["text"])]
        yield pa.record_batch([batch["id"], pa.array(low, pa.list_(pa.int64()))], ["id", "lowest"])


def may_link(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets, known by their smallest hashes, may be similar enough."""
    ends = [part[-1] for part in (left, right) if len(part) > 0.99 * LOWEST]
    if ends:  # both are complete up to the smaller end
        left, right = left[left <= min(ends)], right[right <= min(ends)]
    both = len(np.intersect1d(left, right, assume_unique=True))
    union, share = max(1, len(left) + len(right) - both), percent / 100
    return both / union >= share - (SLACK * (share * (1 - share) / union) ** 0.5 if ends else 0.01)


def _pairs_in_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Similar pairs across components within each block; of the bands that a pair shares, only the first gives it."""
    for batch in batches:
        for row in range(batch.num_rows):
            members = batch["members"][row].values
            ids, component, side = (members.field(c).to_numpy() for c in ("id", "component", "side"))
            keys, band = _matrix(members.field("bands")), batch["band"][row].as_py()
            lowest = members.field("lowest")
            signatures, whole = keys.view(np.uint16), batch["lo"][row] == batch["hi"][row]
            out = []
            for i in range(len(ids) - 1):
                other = np.flatnonzero((component[i + 1:] != component[i]) & (whole | (side[i + 1:] != side[i]))) + i + 1
                other = other[(signatures[other] == signatures[i]).mean(axis=1) >= _cutoff(percent)]
                if band != BY_SHINGLE:
                    other = other[(keys[other] == keys[i]).argmax(axis=1) == band]
                mine = lowest[i].values.to_numpy()
                other = other[[may_link(mine, lowest[int(j)].values.to_numpy(), percent) for j in other]]
                out.append(np.stack([np.minimum(ids[other], ids[i]), np.maximum(ids[other], ids[i])]))
            if out:
                a, b = np.concatenate(out, axis=1)
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and distinct shingle, with the number of the text's shingles."""
    for batch in small_batches(batches):
        found = list(shingle_sets(batch["text"]))
        sizes = np.array([len(f) for f in found], np.int64)
        yield pa.record_batch([pa.array(np.repeat(batch["id"].to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes)),
                               pa.array(np.concatenate(found).view(np.int64))], ["id", "size", "shingle"])


def rare_buckets(texts: DataFrame, components: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Buckets (``key``, ``id``, ``component``, ``n``) of texts that share one of their rarest shingles.

    ``components`` gives each id's component; buckets within one component are left out. Of a
    set's shingles, ordered by how many texts hold them, all but the last ``percent`` and one more
    count as its rarest: any two sets similar enough share one of them. A set of which less than
    ``percent`` occurs in other texts has no bucket at all. Shingles held by the same texts make
    one bucket.
    """
    each = texts.mapInArrow(_each_shingle, "id long, size long, shingle long")
    shared = stored(each.groupBy("shingle").agg(F.count("*").alias("held_by")).where("held_by > 1"), hint=True)
    needed = F.ceil(F.col("size") * percent / 100).cast("int")
    known = (each.join(shared, "shingle").groupBy("id", "size").agg(F.collect_list(F.struct("held_by", "shingle")).alias("known"))
             .where(F.size("known") >= needed))
    rare = stored(known.select("id", F.slice(F.sort_array("known"), 1, F.size("known") - needed + 1)["shingle"].alias("rare"))
                  .join(components, "id").select(F.explode("rare").alias("shingle"), "id", "component"))
    members = [F.count("*").alias("n"), F.min("id").alias("first"), F.max("id").alias("last"), F.bit_xor(F.xxhash64("id")).alias("all")]
    buckets = (rare.groupBy("shingle").agg(*members, F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").groupBy("n", "first", "last", "all").agg(F.min("shingle").alias("shingle")).select("shingle", "n"))
    return rare.join(buckets, "shingle").select(F.col("shingle").alias("key"), "id", "component", "n")


def copies(members: DataFrame) -> int:
    """Rows that the members of these buckets become when every block of a bucket meets every other."""
    return members.agg(F.sum(F.ceil(F.col("n") / BLOCK))).first()[0] or 0


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        keep = []
        for left, right in zip(shingle_sets(batch["text_a"]), shingle_sets(batch["text_b"]), strict=True):
            both = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * both >= percent * (len(left) + len(right) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``pairs`` that are links, confirmed on the whole texts."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), hint=True)
    wanted = stored(texts.join(wanted, "id", "left_semi").dropDuplicates(["id"]))
    named = [wanted.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"]
    return stored(pairs.join(named[0], "a").join(named[1], "b").select("a", "b", "text_a", "text_b")
                  .mapInArrow(partial(_confirm, percent=percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """One row per id: ``id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents are linked when their sets of five-word shingles share at least ``percent`` of
    their union. Null text counts as empty; a text without words is linked with nothing. Rows
    without an id are left out; of rows that repeat an id, one counts. An empty table gives an
    empty result.
    """
    texts = documents(docs, id_col, text_col)
    sketch = stored(texts.mapInArrow(_sketch, "id long, n_shingles long, set_key binary, bands array<long>"))
    classes = stored(sketch.where("n_shingles > 0").groupBy("set_key")
                     .agg(F.min("id").alias("id"), F.any_value("bands").alias("bands")))
    slots = classes.select("id", F.posexplode("bands").alias("band", "key"))
    hubs = slots.groupBy("band", "key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = stored(slots.join(hubs, ["band", "key"]))

    def signed(name: str) -> DataFrame:
        return classes.select(F.col("id").alias(name), F.col("bands").alias(f"bands_{name}"))

    stars = (members.where("id > hub").groupBy(F.col("hub").alias("a"), F.col("id").alias("b")).count()
             .where(F.col("count") >= HUB_BANDS)
             .join(signed("b"), "b").join(signed("a"), "a").select("a", "b", "bands_a", "bands_b")
             .mapInArrow(partial(_alike, percent=percent), "a long, b long"))
    links = _links(stored(stars), texts, percent)
    component = connected_components(links)

    placed = members.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("band", "key"))
    met = stored(placed.join(mixed, ["band", "key"]).select("band", "key", "id", "component", "n"))
    crowded = stored(met.where(F.col("n") > BLOCK).select("id", "component").distinct(), hint=True)
    if not crowded.isEmpty():
        again = stored(rare_buckets(texts.join(crowded, "id", "left_semi").dropDuplicates(["id"]), crowded, percent))
        if copies(again) < copies(met.where(F.col("n") > BLOCK)):
            met = stored(met.where(F.col("n") <= BLOCK).unionByName(again.withColumn("band", F.lit(BY_SHINGLE))))
    involved = stored(met.select("id").distinct(), hint=True)
    lowest = stored(texts.join(involved, "id", "left_semi").dropDuplicates(["id"])
                    .mapInArrow(_lowest, "id long, lowest array<long>"))
    sides = F.ceil(F.col("n") / BLOCK).cast("int")
    blocks = (met.join(classes, "id").join(lowest, "id")
              .withColumn("side", F.pmod(F.xxhash64("id"), sides).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), sides - 1)))
              .groupBy("band", "key", F.least("side", "other").alias("lo"), F.greatest("side", "other").alias("hi"))
              .agg(F.collect_list(F.struct("id", "component", "side", "bands", "lowest")).alias("members"))
              .select("band", "lo", "hi", "members"))
    rest = stored(blocks.mapInArrow(partial(_pairs_in_blocks, percent=percent), "a long, b long").distinct())
    stars = component.select(F.col("id").alias("a"), F.col("component").alias("b"))
    component = connected_components(stars.union(_links(rest, texts, percent)))

    classes = classes.join(component, "id", "left").select("set_key", F.coalesce("component", "id").alias("class_id"))
    return (sketch.join(classes, "set_key", "left").groupBy("id")
            .agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("class_id", "id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near duplicates; a repeated row stays once.

    Rows that share an id with another text, and rows without an id, are told apart by their text
    and come after all others.
    """
    rows, key = with_row_key(docs, id_col, text_col)
    dropped = stored(near_duplicates(rows, key, text_col).where("id > component_id").select(F.col("id").alias(key)), hint=True)
    return once_each(rows.join(dropped, key, "left_anti"), key).select(docs.columns)


def document_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether it is the one that stays."""
    return near_duplicates(read_input(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
