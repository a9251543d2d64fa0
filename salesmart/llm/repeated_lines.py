"""Removal of lines that many documents share, keeping each in its last document.

Two Bloom filters hold what was seen once and what was seen twice. Each partition sends the bits of
its line keys; merging them marks as twice seen whatever two partitions share. Only lines whose bits
are all marked are shuffled, and counted exactly by their text. The filters have a fixed size; on a
corpus too large for them more lines are shuffled and the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import arrays
from salesmart.llm.repeated_passages import row_keys

BITS = 26
SLICE = 1 << 20
WHITE = " \t\n\r\x0b\x0c"


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The filter's bits for each hash: two, from its halves."""
    shift = np.uint64(64 - BITS)
    return np.stack([hashes >> shift, (hashes << np.uint64(BITS)) >> shift]).astype(np.int64)


def _keys(text: str | None) -> list[str]:
    """Each line without outer white space, A-Z as a-z."""
    return [line.strip(WHITE) for line in (text or "").encode().lower().decode().split("\n")]


def _hashes(keys: list[str]) -> np.ndarray:
    data, bounds = arrays.text_bytes(pa.array(keys, pa.large_string()))
    return arrays.word_hashes(data, bounds[:-1], bounds[1:])


class TwiceSeen:
    """The merged filter of hashes that perhaps occurred in two documents."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        self.bits = np.zeros((1 << BITS) // 8, dtype=np.uint8)  # packed, as each executor stores a copy
        for k, part in rows:
            self.bits[k * SLICE // 8 : (k + 1) * SLICE // 8] = np.frombuffer(part, np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = _bits(hashes)
        return (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool).all(axis=0)


def twice_seen(documents: DataFrame, min_chars: int) -> TwiceSeen:
    """Fill both filters in each partition and merge them, slice by slice."""

    def fill(batches) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, dtype=np.uint64)]
        for piece in arrays.pieces(batches):
            found.append(_hashes([k for text in piece["text"].to_pylist() for k in {*_keys(text)} if len(k) >= min_chars]))
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        once, twice = np.unique(_bits(hashes)), np.unique(_bits(hashes[counts > 1]))
        for k in np.unique(once // SLICE):
            own = [x[np.searchsorted(x, k * SLICE) : np.searchsorted(x, (k + 1) * SLICE)] - k * SLICE for x in (once, twice)]
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "once": [own[0].astype(np.uint32).tobytes()], "twice": [own[1].astype(np.uint32).tobytes()]})

    def merge(batches) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, *parts in zip(*(batch[c].to_pylist() for c in ("slice", "once", "twice")), strict=True):
                once, twice = filters.setdefault(k, (np.zeros(SLICE, dtype=bool), np.zeros(SLICE, dtype=bool)))
                new, again = (np.frombuffer(x, np.uint32) for x in parts)
                twice[new] |= once[new]
                twice[again] = True
                once[new] = True
        for k, (_, twice) in filters.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "twice": [np.packbits(twice).tobytes()]})

    merged = documents.select("text").mapInArrow(fill, "slice int, once binary, twice binary").repartition("slice").mapInArrow(merge, "slice int, twice binary")
    return TwiceSeen([(r[0], bytes(r[1])) for r in merged.collect()])


def remove_repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3, keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """Each text without the lines that ``min_documents`` or more documents hold, but for the largest ``doc_id``.

    ``documents`` needs ``doc_id`` and ``text``. Texts are cut at line feeds; a null or empty text is
    one empty line. Lines are compared without outer white space (space, U+0009-U+000D) and without
    regard to the case of A-Z; those with fewer than ``min_chars`` characters always stay. Rows that
    share a ``doc_id`` count as one document; rows with a null id count for none and keep their lines.
    Returns ``doc_id``, the columns of ``keep``, ``n_lines``, ``n_dropped`` and ``text``, the lines left,
    joined by line feeds.
    """
    seen = documents.sparkSession.sparkContext.broadcast(twice_seen(documents, min_chars))

    def suspects(batches) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches):
            rows, numbers, keys = [], [], []
            for row, text in enumerate(piece["text"].to_pylist()):
                for number, key in enumerate(_keys(text)):
                    if len(key) >= min_chars:
                        rows.append(row)
                        numbers.append(number)
                        keys.append(key)
            kept = np.flatnonzero(seen.value(_hashes(keys)))
            rows, numbers = (np.array(x, dtype=np.int64)[kept] for x in (rows, numbers))
            yield pa.RecordBatch.from_arrays([piece["row_key"].take(pa.array(rows)), piece["doc_id"].take(pa.array(rows)), pa.array(numbers), pa.array([keys[i] for i in kept], pa.string())], ["row_key", "doc_id", "line", "key"])

    lines = row_keys(documents).mapInArrow(suspects, "row_key long, doc_id long, line long, key string")
    shared = lines.groupBy("key").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("holder")).filter(F.col("n") >= min_documents)
    dropped = lines.join(shared, "key").filter(F.col("doc_id") < F.col("holder")).groupBy("row_key").agg(F.collect_set("line").alias("lines"))

    rows = row_keys(documents, keep)
    schema = rows.drop("row_key", "text").schema
    names = list(schema.names)

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches, 1 << 23):
            texts, counts, gone = [], [], []
            for text, lines in zip(piece["text"].to_pylist(), piece["lines"].to_pylist(), strict=True):
                own, drop = (text or "").split("\n"), {*(lines or ())}
                texts.append("\n".join(x for i, x in enumerate(own) if i not in drop) if drop else text or "")
                counts.append(len(own))
                gone.append(len(drop))
            yield pa.RecordBatch.from_pydict({**{c: piece[c] for c in names}, "n_lines": counts, "n_dropped": gone, "text": texts})

    return rows.join(dropped, "row_key", "left").mapInArrow(cut, schema.add("n_lines", "long").add("n_dropped", "long").add("text", "string"))
