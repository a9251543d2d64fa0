"""Arrow text columns as numpy arrays: words, 64-bit hashes of runs, and packed rows for shuffles.

Hashes are polynomial sums over prefix totals, so the hash of any run of bytes or words costs two
look-ups whatever its length. They are the same in every task and on every machine.
"""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = 0x9E3779B97F4A7C15
OTHER_STEP = 0xD6E8FEB86659FD93
BLOCK = 1 << 19
POSITION_BITS = 28


# By default, the C library returns each large array's memory to the system when it is freed. Getting
# it back costs several times what most array operations here take, so processes keep some of it.
with contextlib.suppress(OSError, AttributeError):
    _mallopt, _MMAP_THRESHOLD, _TRIM_THRESHOLD = ctypes.CDLL(None).mallopt, -3, -1
    _mallopt(_MMAP_THRESHOLD, 1 << 25)
    _mallopt(_TRIM_THRESHOLD, 1 << 27)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that spreads every input bit over the whole value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
SOLID = np.ones(256, dtype=bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False


@lru_cache(maxsize=None)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(16, (n - 1).bit_length()))[:n]


def totals(values: np.ndarray, step: int = STEP) -> np.ndarray:
    """Prefix totals from which :func:`run_hashes` takes the hash of any run."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(step, len(values) or 1)[: len(values)], out=out[1:])
    return out


def run_hashes(sums: np.ndarray, starts, ends, step: int = STEP) -> np.ndarray:
    """Hashes of the runs ``[start, end)``; slices serve for starts and ends as well as index arrays."""
    back = powers(pow(step, -1, 1 << 64), len(sums))
    return mix((sums[ends] - sums[starts]) * back[starts])


def every_run(values: np.ndarray, length: int, step: int = STEP) -> np.ndarray:
    """The hash of each ``length`` consecutive values, by start."""
    if len(values) < length:
        return np.zeros(0, dtype=np.uint64)
    return run_hashes(totals(values, step), slice(0, len(values) - length + 1), slice(length, len(values) + 1), step)


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the bounds of each text; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(batches: Iterator[pa.RecordBatch], limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the ``text`` of each piece holds ``limit`` bytes at most, or is one text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, runs of bytes other than 0x20 and 0x09-0x0D, and each text's bounds among them."""
    solid = np.take(SOLID, data, mode="clip")
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    begins[inner] = solid[inner]
    stops[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash for each word, with A-Z read as a-z if ``lower``."""
    codes, out, at = LOWER_CODES if lower else BYTE_CODES, np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        sums = totals(np.take(codes, data[low : ends[to - 1]], mode="clip"))
        out[at:to] = run_hashes(sums, starts[at:to] - low, ends[at:to] - low)
        at = to
    return out


def inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """For each start of ``length`` consecutive items, whether they lie in one text."""
    n = int(bounds[-1])
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(length, n + 1) <= ends[: max(0, n - length + 1)]


def anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each ``span`` consecutive hashes, the position of the least, leftmost on ties.

    Equal runs choose the same place within themselves, and neighbouring runs mostly share theirs.
    """
    low = np.uint64((1 << POSITION_BITS) - 1)
    least, width = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    if len(hashes) < span:
        return np.zeros(0, dtype=np.int64)
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(hashes) - span + 1], least[span - width :])
    return (least & low).astype(np.int64)


def joined(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``data`` from ``starts`` with ``sizes``, end to end."""
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def packed(buckets: np.ndarray, runs: dict[str, tuple] | None = None, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket; each column holds the bucket's values end to end, as binary.

    ``runs`` adds columns of values that differ in size, each as bytes, starts and sizes.
    """
    order = np.argsort(buckets, kind="stable")
    own = buckets[order]
    cuts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if len(own) else np.zeros(0, dtype=np.int64)
    ends = np.append(cuts, len(own))
    arrays = [pa.array(own[cuts].astype(np.int32))]

    def add(values: np.ndarray, offsets: np.ndarray) -> None:
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
        arrays.append(pa.Array.from_buffers(pa.large_binary(), len(cuts), buffers).cast(pa.binary()))

    for values in columns.values():
        add(values[order], ends * values.dtype.itemsize)
    for data, starts, sizes in (runs or {}).values():
        add(joined(data, starts[order], sizes[order]), np.concatenate([[0], np.cumsum(sizes[order])])[ends])
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns, *(runs or ())])


def unpacked(column, dtype) -> np.ndarray:
    """All values of a column that :func:`packed` made."""
    parts = []
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk):
            chunk = chunk.cast(pa.large_binary())
            bounds = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
            if bounds[-1] > bounds[0]:
                parts.append(np.frombuffer(chunk.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]].copy().view(dtype))
    return np.concatenate(parts) if parts else np.zeros(0, dtype=dtype)


def groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that brings equal keys together, in their given order; the first place of each group; its size."""
    order = np.argsort(keys[0], kind="stable") if len(keys) == 1 else np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    return order, first, np.diff(np.append(first, len(order)))
