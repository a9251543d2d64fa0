"""Packing of tokenized examples into training sequences with no padding.

A sequence has three limits: tokens, segments (pieces of examples, between which attention is masked) and
tokens that bear loss. An example is a point in these three dimensions, and the next one for a sequence is
that with the largest dot product of its needs and the room left, each as a share of its limit. When no
example fits as a whole, one is cut. Sequences are full, or as long as a power of two.

Each task packs what it reads, with a bounded number of examples at hand, so nothing is shuffled and only a
task's last few sequences are short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from salesmart.llm import arrays
from salesmart.llm.word_ids import TEXT_BYTES, text_ids

AT_HAND = 256


class Packer:
    """Turns examples, given one by one, into sequences: lists of ``(example, start, end)``."""

    def __init__(self, tokens: int, segments: int, loss_tokens: int):
        if min(tokens, segments, loss_tokens) < 1:
            raise ValueError("the limits of a sequence must be positive")
        self.limits = np.array([tokens, segments, loss_tokens], dtype=np.int64)
        # Each row: example, start and end of what is left of it, and where its loss-bearing tokens begin.
        self.left, self.n = np.zeros((2 * AT_HAND, 4), dtype=np.int64), 0

    def add(self, example: int, tokens: int, first_loss: int = 0) -> Iterator[list[tuple[int, int, int]]]:
        start, (full, _, loss) = 0, self.limits.tolist()
        while tokens - start > full and start + full - max(start, min(first_loss, start + full)) <= loss:
            yield [(example, start, start + full)]
            start += full
        self._keep(example, start, tokens, first_loss)
        while self.n > AT_HAND:
            yield self._sequence()

    def rest(self) -> Iterator[list[tuple[int, int, int]]]:
        while self.n:
            yield self._sequence()

    def _keep(self, *row: int) -> None:
        if self.n == len(self.left):
            self.left = np.concatenate([self.left, np.zeros_like(self.left)])
        self.left[self.n] = row
        self.n += 1

    def _sequence(self) -> list[tuple[int, int, int]]:
        room, taken = self.limits.copy(), []
        while self.n and room.all():
            left = self.left[: self.n]
            start, end, first_loss = left[:, 1], left[:, 2], left[:, 3]
            needs = np.stack([end - start, np.ones_like(start), end - np.clip(first_loss, start, end)], axis=1)
            close = (needs / self.limits) @ (room / self.limits)
            whole = (needs <= room).all(axis=1)
            # The last segment must fill the sequence, so the example that comes nearest to that is taken, and cut if need be.
            if room[1] == 1 or not whole.any():
                reach = np.minimum(np.minimum(end - start, room[0]), np.clip(first_loss - start, 0, None) + room[2])
                i = int(np.lexsort((close, reach))[-1])
                size = int(reach[i])
            else:
                i = int(np.argmax(np.where(whole, close, -1.0)))
                size = int(needs[i, 0])
            example, at, to, own_loss = self.left[i].tolist()
            taken.append((example, at, at + size, own_loss))
            room -= [size, 1, at + size - min(max(own_loss, at), at + size)]
            if at + size == to:
                self.n -= 1
                self.left[i] = self.left[self.n]
            else:
                self.left[i, 1] = at + size
        return self._trimmed(taken)

    def _trimmed(self, taken: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
        """The sequence without what lies beyond a power of two, unless it is full; the rest goes back."""
        total = sum(end - start for _, start, end, _ in taken)
        over = 0 if total == self.limits[0] else total - (1 << (total.bit_length() - 1))
        while over:
            example, start, end, first_loss = taken.pop()
            cut = max(start, end - over)
            over -= end - cut
            if cut > start:
                taken.append((example, start, cut, first_loss))
            same = np.flatnonzero((self.left[: self.n, 0] == example) & (self.left[: self.n, 1] == end))
            if len(same):
                self.left[same[0], 1] = cut
            else:
                self._keep(example, cut, end, first_loss)
        return [x[:3] for x in taken]


def pack_examples(
    examples: DataFrame, tokenizer_path: str, end_id: int, tokens: int = 2048, segments: int = 128, loss_tokens: int | None = None
) -> DataFrame:
    """The pieces of all sequences, by which every token of every example lies in exactly one place.

    ``examples`` needs ``doc_id`` and ``text``. ``text`` bears loss, with the end id after it; a column ``prompt``, if
    there is one, holds text before it that bears none. Null texts are empty, so each example has its end id at least.
    The tokenizer, a file of the ``tokenizers`` library, must drop white space. Repeated rows and ids are examples of
    their own, an empty table gives no pieces, further columns are ignored.

    Returns ``doc_id``; ``start``, the example's tokens before the piece; ``length``; ``ids``, little-endian
    unsigned 32-bit integers; ``doc_tokens``, all tokens of the example; ``loss_tokens`` of the piece; ``sequence_id``
    and ``offset``, the place of the piece. Sequences hold ``tokens`` tokens or a power of two.
    """
    kind = examples.schema["doc_id"].dataType
    limits = (tokens, segments, loss_tokens or tokens)
    has_prompt = "prompt" in examples.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer, held = text_ids(tokenizer_path), Packer(*limits), {}
        sequence, n, rows = TaskContext.get().partitionId() << 33, 0, []

        def place(sequences) -> None:
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for example, start, end in pieces:
                    own = held[example]
                    loss = end - min(max(own[2], start), end)
                    rows.append((own[0], start, end - start, own[1][start:end].tobytes(), len(own[1]), loss, sequence, offset))
                    offset += end - start
                    own[3] -= end - start
                    if not own[3]:
                        del held[example]
                sequence += 1

        def written() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(schema)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema, strict=True)], schema=schema)

        schema = None
        for piece in arrays.pieces(batches, TEXT_BYTES):
            schema = schema or pa.schema([("doc_id", piece.schema.field("doc_id").type), *PIECE])
            ids, bounds = coder.of(piece["text"])
            before, starts = coder.of(piece["prompt"]) if has_prompt else (ids[:0], np.zeros(len(bounds), dtype=np.int64))
            for i, doc_id in enumerate(piece["doc_id"].to_pylist()):
                whole = np.concatenate([before[starts[i] : starts[i + 1]], ids[bounds[i] : bounds[i + 1]], [end_id]]).astype("<u4")
                first_loss = int(starts[i + 1] - starts[i])
                held[n] = [doc_id, whole, first_loss, len(whole)]
                place(packer.add(n, len(whole), first_loss))
                n += 1
            yield written()
        if schema:
            place(packer.rest())
            yield written()

    columns = ["doc_id", "text", *(["prompt"] if has_prompt else [])]
    out = T.StructType([T.StructField("doc_id", kind), *T.StructType.fromDDL(PIECE_DDL).fields])
    return examples.select(*columns).mapInArrow(pack, out)


PIECE_DDL = "start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"
PIECE = [(c, pa.binary() if c == "ids" else pa.int64()) for c in (x.split()[0] for x in PIECE_DDL.split(", "))]
