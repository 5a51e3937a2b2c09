"""Words and word hashes of whole texts, computed over Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

#: A word is a maximal run of characters other than space and U+0009..U+000D,
#: which is what ``bytes.split()`` yields for UTF-8.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = 0x9E3779B97F4A7C15
_SHIFT = np.uint64(32)


def utf8(column: pa.Array) -> pa.Array:
    """A string column as UTF-8 bytes, null as empty."""
    return column.cast(pa.binary()).fill_null(b"")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """64-bit hash of every run of ``n`` consecutive words, by start.

    Each place in the run multiplies its word by its own odd constant, and the
    sum is mixed, so order counts.  Fewer than ``n`` words give no run."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        factor = np.uint64(pow(_STEP, i + 1, 1 << 64))
        total += (hashes[i : i + count] ^ (hashes[i : i + count] >> _SHIFT)) * factor
    total ^= total >> _SHIFT
    total *= _MIX
    return total ^ (total >> _SHIFT)


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as the signed ones that Spark stores."""
    return np.ascontiguousarray(values, np.uint64).view(np.int64)
