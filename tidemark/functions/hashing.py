"""Seeded hashing used for reproducible random choices (splits, subsampling, cut points).

The bucket of a key is the integer value of the first 8 hex digits of MD5 over the UTF-8 text
``'<seed>:<key>'``. It is computed with built-in functions, so every executor (and any other
SQL engine with MD5) gives the same answer, independent of partitioning and rerun order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(key_col, seed: int = DEFAULT_SEED) -> Column:
    """Non-negative 32-bit hash of ``key_col`` (cast to text) for ``seed``."""
    key = F.col(key_col) if isinstance(key_col, str) else key_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def hash_bucket(key_col, buckets: int = 100, seed: int = DEFAULT_SEED) -> Column:
    """``seeded_hash(key) % buckets``."""
    return F.pmod(seeded_hash(key_col, seed), F.lit(buckets))


def three_way_split(key_col, train_below: int = 60, val_below: int = 80,
                    seed: int = DEFAULT_SEED) -> Column:
    """'train' / 'val' / 'test' by the key's bucket among 100 (60/20/20 by default)."""
    h = hash_bucket(key_col, 100, seed)
    return (F.when(h < train_below, F.lit("train"))
            .when(h < val_below, F.lit("val"))
            .otherwise(F.lit("test")))
