"""Words of whole text columns and their hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than space and the control characters 9 to 13. Texts stay in one
byte array, so a task's memory is a small multiple of the block of texts it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# All ASCII characters but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93  # odd, so that it has an inverse modulo 2**64
MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
LONG_WORD = 256  # bytes; longer words are hashed one by one


class Words(NamedTuple):
    """Words of a block: byte ranges, hashes, and for text i the word range ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def hashes(self) -> np.ndarray:
        return _hash(self.data, self.starts, self.ends)


def blocks(texts: pa.Array, limit: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``limit`` bytes (one row at least): first row, byte offsets, bytes."""
    if not len(texts):
        return
    texts = texts.fill_null("")
    kind = np.dtype(np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * kind.itemsize)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, (offsets[row:stop + 1] - offsets[row]).astype(np.int64), data[offsets[row]:offsets[stop]]
        row = stop


def split(offsets: np.ndarray, data: np.ndarray, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Find the words of a block; ``lower`` turns A-Z into a-z first, ``gaps`` marks the bytes between words."""
    data = LOWER[data] if lower else data
    word = ~gaps[data]
    filled = offsets[:-1] < offsets[1:]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    head, tail = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[head], stops[tail] = word[head], word[tail]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets), data)


def scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, taken eight bytes at a time over all words at once."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    sizes = ends - starts
    out = sizes.astype(np.uint64) * MIX
    left, at = np.arange(len(starts)), 0
    while len(left) and at < LONG_WORD:
        piece = eight[starts[left] + at] & MASKS[np.minimum(sizes[left] - at, 8)]
        out[left] = scramble(out[left] ^ piece)
        at += 8
        left = left[sizes[left] > at]
    for i in left:
        out[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, size), 1, np.uint64)
    steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


class Rolling:
    """Rabin-Karp hashes of any word sequence of a block from one pass of running sums."""

    def __init__(self, hashes: np.ndarray):
        up, self.down = _powers(1 << (len(hashes) + 1).bit_length())
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)], dtype=np.uint64)])

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the words ``start[i]:stop[i]``; equal sequences hash alike wherever they stand."""
        return scramble((self.sums[stop] - self.sums[start]) * self.down[start] + (stop - start).astype(np.uint64))
