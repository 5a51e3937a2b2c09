"""Filters that tell which 64-bit keys may be in a large table.

A filter has one bit per cell of the keys' hashed range.  The range is cut into
pieces, each put together by its own task from four bytes per key.  Its size is
bounded: past that, more keys pass by chance, but none that is in the table is
ever held back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Cells per key, and the fewest and most cells as powers of 2: 64 MB at most.
CELLS_PER_KEY, FEWEST, MOST = 8, 16, 29
#: Keys that one task puts together on average, and the fewest pieces as a power of 2.
PIECE_KEYS, FEWEST_PIECES = 1 << 20, 4


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Keys spread evenly over 64 bits, each to a value of its own."""
    keys = np.ascontiguousarray(keys).view(np.uint64)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return keys ^ (keys >> np.uint64(32))


def _packed(pieces: int):
    """The 32 bits behind the piece's number, of each key once or twice."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            keys = (column.flatten() if pa.types.is_list(column.type) else column).drop_null()
            if not len(keys):
                continue
            found, times = np.unique(_mixed(keys.to_numpy()), return_counts=True)
            found = np.repeat(found, np.minimum(times, 2))
            piece = (found >> np.uint64(64 - pieces)).astype(np.int32)
            rest = ((found << np.uint64(pieces)) >> np.uint64(32)).astype(np.uint32)
            cuts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1], True])
            yield pa.RecordBatch.from_arrays([pa.array(piece[cuts[:-1]]), pa.array([rest[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["piece", "keys"])

    return pack


def _marked(width: int, repeated: bool):
    def mark(table: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.frombuffer(k.as_py(), np.uint32) for k in table.column("keys")]))
        if repeated:
            keys = keys[1:][keys[1:] == keys[:-1]]
        cells = np.zeros(1 << width, bool)
        cells[keys >> np.uint32(32 - width)] = True
        return pa.table({"piece": table.column("piece")[:1], "cells": pa.array([np.packbits(cells, bitorder="little").tobytes()], pa.binary())})

    return mark


def key_filter(keys: DataFrame, expected: int, repeated: bool = False) -> np.ndarray:
    """Filter of the keys in the only column of ``keys``, numbers or lists of them.

    ``expected`` says about how many there are; with ``repeated``, only keys
    that occur more than once count."""
    cells = min(MOST, max(FEWEST, (CELLS_PER_KEY * expected).bit_length()))
    pieces = min(cells - 3, max(FEWEST_PIECES, (expected // PIECE_KEYS).bit_length()))
    packed = keys.mapInArrow(_packed(pieces), "piece int, keys binary")
    found = np.zeros((1 << pieces, 1 << (cells - pieces - 3)), np.uint8)
    for row in packed.groupBy("piece").applyInArrow(_marked(cells - pieces, repeated), "piece int, cells binary").collect():
        found[row.piece] = np.frombuffer(row.cells, np.uint8)
    return found.reshape(-1)


def may_hold(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` may be in the table that the filter was made of."""
    cell = _mixed(keys) >> np.uint64(64 - (len(found) * 8).bit_length() + 1)
    return (found[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
