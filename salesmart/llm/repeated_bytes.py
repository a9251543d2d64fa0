"""Removal of byte strings that an earlier document already has, by suffix order.

A string of ``length`` bytes that repeats has the same least-hashed run of bytes inside it wherever
it occurs. Stretches of text whose run may repeat are shuffled by that run's hash, so all copies of
a string meet in one bucket. There, a suffix array of the stretches, sorted to ``length`` bytes,
puts equal strings side by side, and a string is removed if the first of its equals, in order of
document, is in an earlier one. How much longer a match is need not be known: longer matches are
covered by those of all their strings of ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.llm import arrays
from salesmart.llm.count_sketch import repeats
from salesmart.llm.repeated_passages import covered_runs, merged_runs, row_keys, without_runs
from salesmart.session import release_shuffles, stored

GRAM = 20
LAST = np.iinfo(np.int64).max
PIECE = 1 << 21
# Ranks and hashes take some hundred bytes for each byte of text, so a bucket's text is worked on in slices.
SLICE = 1 << 20
RUNS = ["row_key", "begin", "end"]
PACKED = ["doc", "key", "start", "windows", "run_at", "text", "settled", "begin", "end"]


def suffix_ranks(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the ``length`` bytes from each place of ``at``, in byte order; equal bytes, equal ranks.

    Ranks of short prefixes are doubled until two that overlap cover the length.
    """
    width = 1 << min(3, length.bit_length() - 1)
    padded = np.concatenate([text, np.zeros(2 * length, dtype=np.uint8)])
    key = np.zeros(len(text) + length, dtype=np.uint64)
    for i in range(width):
        key = (key << np.uint64(8)) | padded[i : i + len(key)]
    while width < length:
        ranks = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        step = min(width, length - width)
        key = ranks << np.uint64(32)
        key[: len(key) - step] |= ranks[step:]
        width += step
    return np.unique(key[at], return_inverse=True)[1]


def has_earlier(text: np.ndarray, at: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place also start at a place of ``at`` with a smaller document.

    ``docs`` gives each place's document. In suffix order, with equal strings in order of document,
    an earlier match exists exactly if the first of the equal strings has a smaller document.
    """
    ranks = suffix_ranks(text, at, length)
    suffixes = np.lexsort((docs, ranks))
    new = np.ones(len(at), dtype=bool)
    new[1:] = ranks[suffixes[1:]] != ranks[suffixes[:-1]]
    previous = suffixes[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(at) else suffixes
    found = np.zeros(len(at), dtype=bool)
    found[suffixes] = docs[previous] < docs[suffixes]
    return found


def _stretches(piece: pa.RecordBatch, length: int, gram: int):
    """Bytes, prefix totals, run hashes, and for each representative run its place, first window and window count."""
    data, bounds = arrays.text_bytes(piece["text"])
    sums = arrays.totals(np.take(arrays.BYTE_CODES, data, mode="clip"))
    if len(data) < length:
        none = np.zeros(0, dtype=np.int64)
        return data, bounds, sums, np.zeros(0, dtype=np.uint64), none, none, none
    runs = arrays.run_hashes(sums, slice(0, len(data) - gram + 1), slice(gram, len(data) + 1))
    at = np.flatnonzero(arrays.inside(bounds, length))
    chosen = arrays.anchors(runs, length - gram + 1)[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = chosen[1:] != chosen[:-1]
    first = np.flatnonzero(new)
    return data, bounds, sums, runs, chosen[first], at[first], np.diff(np.append(first, len(at)))


def suspect_stretches(documents: DataFrame, length: int) -> DataFrame:
    """Stretches whose run may repeat, packed by bucket of it, and runs ``settled`` within a piece of the documents."""
    spark, gram = documents.sparkSession, min(GRAM, length)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def represented(batches) -> Iterator[np.ndarray]:
        for piece in arrays.pieces(batches):
            _, _, _, runs, chosen, _, _ = _stretches(piece, length, gram)
            yield runs[chosen]

    sketch = spark.sparkContext.broadcast(repeats(documents.select("text"), represented))
    release_shuffles(spark)
    small = np.min_scalar_type(length)  # for places within a string and numbers of its windows

    def columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        none = pa.array([b""] * len(batch), pa.binary())
        return pa.RecordBatch.from_arrays([batch["bucket"], *[batch[c] if c in batch.schema.names else none for c in PACKED]], ["bucket", *PACKED])

    def suspects(batches) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches, PIECE):
            data, bounds, sums, runs, chosen, starts, windows = _stretches(piece, length, gram)
            kept = sketch.value(runs[chosen])
            chosen, starts, windows = chosen[kept], starts[kept], windows[kept]
            sizes = windows + length - 1
            row = np.searchsorted(bounds, starts, "right") - 1
            docs, keys = pc.fill_null(piece["doc_id"], LAST).to_numpy()[row], piece["row_key"].to_numpy()
            # Of equal stretches in the piece, those after the first document are settled here and need no text.
            settled = _after_first(arrays.run_hashes(sums, starts, starts + sizes), docs)
            begins, ends, rows = starts[settled], (starts + sizes)[settled], row[settled]
            new = np.ones(len(begins), dtype=bool)
            new[1:] = (rows[1:] != rows[:-1]) | (begins[1:] > ends[:-1])
            begins, ends, rows = begins[new], ends[np.append(new[1:], True)[: len(new)]], rows[new]
            own = keys[rows]
            yield columns(arrays.packed((own.view(np.uint64) % np.uint64(buckets)).astype(np.int32), settled=own, begin=(begins - bounds[rows]).astype(np.int32), end=(ends - bounds[rows]).astype(np.int32)))

            chosen, starts, windows, sizes, row, docs = (x[~settled] for x in (chosen, starts, windows, sizes, row, docs))
            found = arrays.packed(
                (runs[chosen] % np.uint64(buckets)).astype(np.int32), doc=docs, key=keys[row], start=(starts - bounds[row]).astype(np.int32),
                windows=windows.astype(small), run_at=(chosen - starts).astype(small), runs={"text": (data, starts, sizes)},
            )
            text = pa.array([pa.compress(x.as_buffer(), codec="zstd", asbytes=True) for x in found["text"]], pa.binary())
            yield columns(found.set_column(found.schema.get_field_index("text"), "text", text))

    return row_keys(documents).mapInArrow(suspects, ", ".join(["bucket int", *[f"{c} binary" for c in PACKED]]))


def bucket_runs(table: pa.Table, length: int) -> pa.Table:
    """Runs to remove that one bucket of :func:`suspect_stretches` settles: ``row_key``, ``begin``, ``end``."""
    gram, small = min(GRAM, length), np.min_scalar_type(length)
    kinds = {"doc": np.int64, "key": np.int64, "start": np.int32, "windows": small, "run_at": small}
    docs, keys, starts, windows, run_at = (arrays.unpacked(table[c], kind) for c, kind in kinds.items())
    windows = windows.astype(np.int64)
    sizes = windows + length - 1
    text = _unpacked_text(table, small, length)
    begins = np.cumsum(sizes) - sizes
    run, whole = np.zeros(len(sizes), dtype=np.uint64), np.zeros(len(sizes), dtype=np.uint64)
    for at, to in _slices(sizes):
        low = begins[at]
        sums = arrays.totals(np.take(arrays.BYTE_CODES, text[low : begins[to - 1] + sizes[to - 1]], mode="clip"))
        first = begins[at:to] - low
        run[at:to] = arrays.run_hashes(sums, first + run_at[at:to], first + run_at[at:to] + gram)
        whole[at:to] = arrays.run_hashes(sums, first, first + sizes[at:to])
    gone = _after_first(whole, docs)
    # What is left differs within each run's group, or stands alone and has no other copy.
    asked = np.flatnonzero(~gone)
    order, _, size = arrays.groups(run[asked])
    several, size = asked[order[np.repeat(size > 1, size)]], size[size > 1]
    ends = np.cumsum(size)
    found = [pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[gone], starts[gone], starts[gone] + sizes[gone].astype(np.int32))], RUNS)]
    for at, to in _slices(np.add.reduceat(sizes[several], ends - size) if len(size) else size):
        some = several[ends[at] - size[at] : ends[to - 1]]
        n, local = windows[some], np.cumsum(sizes[some]) - sizes[some]
        entry = np.repeat(np.arange(len(some)), n)
        offsets = np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n)
        earlier = has_earlier(arrays.joined(text, begins[some], sizes[some]), local[entry] + offsets, docs[some][entry], length)
        found.append(covered_runs(keys[some][entry][earlier], (starts[some][entry] + offsets)[earlier], length))
    settled = [arrays.unpacked(table[c], kind) for c, kind in (("settled", np.int64), ("begin", np.int32), ("end", np.int32))]
    return pa.Table.from_batches([*found, pa.RecordBatch.from_arrays([pa.array(x) for x in settled], RUNS)])


def repeated_byte_runs(documents: DataFrame, length: int = 50) -> DataFrame:
    """Runs of bytes to remove: ``row_key``, ``begin``, ``end``, which may overlap."""
    return suspect_stretches(documents, length).groupBy("bucket").applyInArrow(lambda table: bucket_runs(table, length), "row_key long, begin int, end int")


def _slices(sizes: np.ndarray, most: int = SLICE) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive items that hold ``most`` bytes together at most, or are one item."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield at, to
        at = to


def _unpacked_text(table: pa.Table, small: np.dtype, length: int) -> np.ndarray:
    """The stretches of all rows, end to end; each row's are compressed as one."""
    parts = []
    for windows, text in zip(table["windows"], table["text"], strict=True):
        windows = np.frombuffer(windows.as_buffer(), small)
        if len(windows):
            size = int(windows.sum(dtype=np.int64)) + len(windows) * (length - 1)
            parts.append(np.frombuffer(pa.decompress(text.as_buffer(), size, codec="zstd"), np.uint8))
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint8)


def _after_first(contents: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether an equal content has a smaller document."""
    order = np.lexsort((docs, contents))
    new = np.ones(len(order), dtype=bool)
    new[1:] = contents[order[1:]] != contents[order[:-1]]
    out = np.zeros(len(order), dtype=bool)
    if len(order):
        out[order] = docs[order[np.flatnonzero(new)[np.cumsum(new) - 1]]] < docs[order]
    return out


def remove_repeated_bytes(documents: DataFrame, length: int = 50) -> DataFrame:
    """Each text's UTF-8 bytes without those in a ``length``-byte string that starts in an earlier document too.

    ``documents`` needs ``doc_id`` and ``text``; earlier means a smaller ``doc_id``, and null ids come
    last, none before another. The first document keeps its copy, strings never cross documents and
    are judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, binary as a cut may fall inside a character. Null texts are empty.
    """

    def cut(batches):
        for piece in arrays.pieces(batches, 1 << 23):
            out = {"doc_id": piece["doc_id"], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, runs in zip(piece["text"].cast(pa.binary()).to_pylist(), piece["runs"].to_pylist(), strict=True):
                text, kept, at, spans = text or b"", [], 0, merged_runs(runs)
                for begin, end in spans:
                    kept.append(text[at:begin])
                    at = end
                kept = b"".join([*kept, text[at:]])
                for name, value in (("n_bytes", len(text)), ("n_removed", len(text) - len(kept)), ("n_spans", len(spans)), ("kept", kept)):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out)

    # With the runs stored, the stretches' shuffle files go before whole texts are shuffled.
    return without_runs(documents, stored(repeated_byte_runs(documents, length)), cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
