"""A count-min sketch of hashes, built by partition, merged by Spark and asked which hashes may repeat.

Each partition keeps the cells its hashes fall in. Their sums never undercount, so a hash that was
added twice is always reported; others are reported when all their cells are shared. The merged
sketch has a fixed size, ``DEPTH * CELLS / 8`` bytes, however large the corpus: beyond some hundred
million hashes it reports more of them, and what relies on it does more work, with the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.arrays import mix
from salesmart.session import release_shuffles

DEPTH = 2
BITS = 26
CELLS = 1 << BITS
SLICE = 1 << 20
COLUMNS = "slice int, blocks binary, cells binary"


def cells(hashes: np.ndarray, row: int) -> np.ndarray:
    return (mix(hashes + np.uint64(0x632BE59BD9B4E019 * (row + 1) % (1 << 64))) >> np.uint64(64 - BITS)).astype(np.uint32)


def _partition_sketch(parts: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Slices of one partition's sketch: cells in order, one entry per count, and at most two of each."""
    for row, found in enumerate(parts):
        own = np.sort(np.concatenate(found)) if found else np.zeros(0, dtype=np.uint32)
        if len(own) > 2:
            own = own[np.concatenate([[True, True], own[2:] != own[:-2]])]
        cuts = np.searchsorted(own, np.arange(0, CELLS + 1, SLICE))
        for k in range(CELLS // SLICE):
            if cuts[k] < cuts[k + 1]:
                part = own[cuts[k] : cuts[k + 1]]
                blocks = np.bincount((part >> 16) & 15, minlength=16).astype(np.uint32)
                yield pa.RecordBatch.from_pydict(
                    {"slice": pa.array([row * (CELLS // SLICE) + k], pa.int32()), "blocks": [blocks.tobytes()], "cells": [part.astype(np.uint16).tobytes()]}
                )


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, blocks, low in zip(*(batch[c].to_pylist() for c in ("slice", "blocks", "cells")), strict=True):
            own = counts.setdefault(k, np.zeros(SLICE, dtype=np.uint8))
            at = np.repeat(np.arange(16, dtype=np.uint32) << 16, np.frombuffer(blocks, np.uint32)) | np.frombuffer(low, np.uint16)
            again = at[1:][at[1:] == at[:-1]]
            own[at] = np.minimum(own[at] + 1, 2)
            own[again] = 2
    for k, own in counts.items():
        yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "cells": [np.packbits(own > 1).tobytes()]})


class Repeats:
    """The merged sketch: which of some hashes were perhaps added more than once."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        self.bits = np.zeros(DEPTH * CELLS // 8, dtype=np.uint8)
        for k, part in rows:
            self.bits[k * SLICE // 8 : (k + 1) * SLICE // 8] = np.frombuffer(part, np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for row in range(DEPTH):
            at = cells(hashes, row)
            found &= (self.bits[row * CELLS // 8 + (at >> 3)] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
        return found


def repeats(rows: DataFrame, hashes_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> Repeats:
    """Sketch the hashes that ``hashes_of`` takes from each partition of ``rows``, and merge the sketches."""

    def sketch(batches):
        parts: list[list[np.ndarray]] = [[] for _ in range(DEPTH)]
        for hashes in hashes_of(batches):
            for row in range(DEPTH):
                parts[row].append(cells(hashes, row))
        yield from _partition_sketch(parts)

    merged = rows.mapInArrow(sketch, COLUMNS).repartition("slice").mapInArrow(_merged, "slice int, cells binary")
    found = Repeats([(r[0], bytes(r[1])) for r in merged.collect()])
    del merged
    release_shuffles(rows.sparkSession)
    return found
