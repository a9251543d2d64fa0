"""Removal of passages whose word sequence occurs anywhere else in the corpus.

A count-min sketch made in a first pass overestimates how often each window of words occurs. In a
second pass, only windows that may repeat are shuffled and grouped by their exact 128-bit hashes.

The sketch does not count every window. Each window is represented by the least hash among the
word runs inside it; equal windows have equal representatives, and neighbouring windows mostly
share one, so the sketch takes about one entry for 14 windows and still never undercounts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import arrays
from salesmart.llm.count_sketch import repeats

GRAM = 8
QUESTION, WITNESS, SETTLED = 0, 1, 2
PACKED = "bucket int, first binary, second binary, doc binary, start binary, role binary"


def row_keys(documents: DataFrame, keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """``row_key``, ``doc_id``, the columns of ``keep`` and ``text``: the key stands for the row's id and text, so repeated rows share it."""
    return documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", *keep, "text")


def _windows(piece: pa.RecordBatch, length: int, gram: int):
    """Word hashes, text bounds among the words, starts of windows, and each one's representative run."""
    data, bounds = arrays.text_bytes(piece["text"])
    starts, ends, bounds = arrays.words(data, bounds)
    hashes = arrays.word_hashes(data, starts, ends)
    runs = arrays.every_run(hashes, gram)
    chosen = arrays.anchors(runs, length - gram + 1)
    at = np.flatnonzero(arrays.inside(bounds, length))
    return hashes, bounds, at, runs, chosen[at]


def covered_runs(keys: np.ndarray, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Merge windows of ``length`` items into runs ``[begin, end)`` of each row."""
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + length)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(keys)) - 1 if len(first) else first
    return pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(starts[first].astype(np.int32)), pa.array((starts[last] + length).astype(np.int32))], ["row_key", "begin", "end"])


def repeated_word_runs(documents: DataFrame, length: int = 35) -> DataFrame:
    """Runs of words to remove: ``row_key``, ``begin``, ``end`` (word numbers), which may overlap."""
    spark, gram = documents.sparkSession, min(GRAM, length)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def represented(batches) -> Iterator[np.ndarray]:
        for piece in arrays.pieces(batches):
            *_, runs, chosen = _windows(piece, length, gram)
            yield runs[np.unique(chosen)]

    sketch = spark.sparkContext.broadcast(repeats(documents.select("text"), represented))

    def suspects(batches) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches):
            hashes, bounds, at, runs, chosen = _windows(piece, length, gram)
            distinct, inverse = np.unique(chosen, return_inverse=True)
            kept = sketch.value(runs[distinct])[inverse]
            at, chosen = at[kept], chosen[kept]
            first = arrays.run_hashes(arrays.totals(hashes), at, at + length)
            second = arrays.run_hashes(arrays.totals(hashes, arrays.OTHER_STEP), at, at + length, arrays.OTHER_STEP)
            row = np.searchsorted(bounds, at, "right") - 1
            keys, starts = piece["row_key"].to_numpy()[row], (at - bounds[row]).astype(np.int32)
            # Windows that repeat within the piece are settled here; one witness tells the others.
            order, head, size = arrays.groups(first, second)
            many = np.repeat(size > 1, size)
            role = np.full(len(at), QUESTION, dtype=np.uint8)
            role[order[many]] = SETTLED
            witness = order[head[size > 1]]
            join = lambda x: np.concatenate([x, x[witness]])
            bucket = (runs[chosen] % np.uint64(buckets)).astype(np.int32)
            role = np.concatenate([role, np.full(len(witness), WITNESS, dtype=np.uint8)])
            yield arrays.packed(join(bucket), first=join(first), second=join(second), doc=join(keys), start=join(starts), role=role)

    def settle(table: pa.Table) -> pa.Table:
        first, second = (arrays.unpacked(table[c], np.uint64) for c in ("first", "second"))
        keys, starts, role = arrays.unpacked(table["doc"], np.int64), arrays.unpacked(table["start"], np.int32), arrays.unpacked(table["role"], np.uint8)
        asked = np.flatnonzero(role != SETTLED)
        order, _, size = arrays.groups(first[asked], second[asked])
        repeated = role == SETTLED
        repeated[asked[order[np.repeat(size > 1, size)]]] = True
        repeated &= role != WITNESS
        return pa.Table.from_batches([covered_runs(keys[repeated], starts[repeated].astype(np.int64), length)])

    return row_keys(documents).mapInArrow(suspects, PACKED).groupBy("bucket").applyInArrow(settle, "row_key long, begin int, end int")


def without_runs(documents: DataFrame, runs: DataFrame, cut, schema: str) -> DataFrame:
    """Bring each row's runs to its text and let ``cut`` (batches of row_key, doc_id, text, runs) make the result."""
    runs = runs.groupBy("row_key").agg(F.collect_set(F.struct("begin", "end")).alias("runs"))
    return row_keys(documents).join(runs, "row_key", "left").mapInArrow(cut, schema)


def merged_runs(runs: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs, in order; runs that overlap or touch become one."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((r["begin"], r["end"]) for r in runs or ()):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def remove_repeated_passages(documents: DataFrame, length: int = 35) -> DataFrame:
    """Each row's words without those in a window of ``length`` words whose sequence also starts elsewhere.

    ``documents`` needs ``doc_id`` and ``text``. Words are runs of characters other than space and
    U+0009-U+000D, compared unchanged. All copies of a passage go, also within one document; windows
    are judged on the input. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept
    words joined by one space. Null and empty texts give no words; texts below ``length`` words stay.
    Repeated rows count as copies of each other.
    """

    def cut(batches):
        for piece in arrays.pieces(batches, 1 << 23):
            out = {"doc_id": piece["doc_id"], "n_words": [], "n_removed": [], "text": []}
            for text, runs in zip(piece["text"].cast(pa.binary()).to_pylist(), piece["runs"].to_pylist(), strict=True):
                own, kept, at = (text or b"").split(), [], 0
                for begin, end in merged_runs(runs):
                    kept += own[at:begin]
                    at = end
                kept += own[at:]
                out["n_words"].append(len(own))
                out["n_removed"].append(len(own) - len(kept))
                out["text"].append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_pydict(out)

    return without_runs(documents, repeated_word_runs(documents, length), cut, "doc_id long, n_words long, n_removed long, text string")
