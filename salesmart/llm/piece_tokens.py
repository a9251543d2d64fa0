"""Encoding with a SentencePiece BPE model by a table of last tokens, and decoding.

The vocabulary file is read with the ``sentencepiece`` library; encoding and decoding are done here.
Each prefix of a text has one last token: the one piece that ends there, found by an automaton of
all pieces, that is compatible with the last token of the prefix before it. Two pieces are
compatible if merging their joint text gives the two again. From the table, ids are recovered
backwards, in time proportional to the text whatever its length.

No piece holds a space mark after another character, so a text falls into stretches, each of space
marks and what follows them, that are encoded on their own and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import arrays

SPACE = "▁"
STRETCH = re.compile(f"{SPACE}+[^{SPACE}]*")
REMEMBERED = 500_000


class PieceModel:
    """A BPE model with byte fallback and no text normalization, as read from ``path``."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.end = model.eos_id()
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ids = {
            model.id_to_piece(i): i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))
        }
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{path} has pieces that go on after a space")
        self.ranks = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece), {}))
        self.automaton.make_automaton()
        self.bytes = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.encoded: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, best-ranked and leftmost first, until none form a piece."""
        parts = list(text)
        while True:
            found = [(self.ranks[pair], i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in self.ranks]
            if not found:
                return parts
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before``, or start a text if that is empty."""
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text whose spaces are marked; characters without a piece stand for themselves."""
        last = [""] * (len(text) + 1)
        for at, (piece, size, compatible) in self.automaton.iter(text):  # at each place, the longest first
            if not last[at + 1]:
                start = at + 1 - size
                before = last[start] or text[start - 1 : start]
                known = compatible.get(before)
                if known is None:
                    known = compatible[before] = self.fits(before, piece)
                if known:
                    last[at + 1] = piece
        out, at = [], len(text)
        while at:
            out.append(last[at] or text[at - 1])
            at -= len(out[-1])
        return out[::-1]

    def encode_stretch(self, text: str) -> list[int]:
        own = self.pieces(text)
        try:
            return [self.ids[piece] for piece in own]
        except KeyError:
            return [i for piece in own for i in ([self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()])]

    def stretches(self, text: str) -> list[str]:
        """The stretches of a text, each without its first space mark."""
        if not text:
            return []
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return [x[1:] for x in STRETCH.findall(SPACE + text.replace(" ", SPACE))]
        return text.split(" ")

    def encode_and_decode(self, text: str) -> tuple[bytes, str]:
        """The ids as 32-bit integers, without an end id; and the text decoded from them."""
        own = self.stretches(text)
        if len(self.encoded) > REMEMBERED:
            self.encoded.clear()
            self.decoded.clear()
        for x in {*own}.difference(self.encoded):
            ids = self.encode_stretch(SPACE + x)
            self.encoded[x] = array("i", ids).tobytes()
            self.decoded[x] = b"".join([self.bytes[i] for i in ids]).decode(errors="replace")
        return b"".join([self.encoded[x] for x in own]), "".join([self.decoded[x] for x in own])[1:]

    def encode(self, text: str) -> list[int]:
        return [i for x in self.stretches(text) for i in self.encode_stretch(SPACE + x)]

    def decode(self, ids: list[int], first: bool = True) -> str:
        """The text of ids; the space that encoding puts before a text goes if ``first``."""
        text = b"".join(self.bytes.get(i, b"") for i in ids).decode(errors="replace")
        return text[1:] if first and text[:1] == " " else text


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode each text with the model and an end id, then decode the ids.

    ``documents`` needs ``doc_id`` and ``text``; ``model_path`` is a file that every executor has.
    Returns ``doc_id``, ``text`` (decoded), ``ids`` (with the end id), their number ``n_tokens`` and
    ``ids_sha256``, of the decimal ids joined by spaces. A null text counts as empty and has the end id alone.
    """

    def encode(batches) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        end = array("i", [model.end]).tobytes()
        for piece in arrays.pieces(batches, 1 << 23):
            texts, ids = [], []
            for text in piece["text"].to_pylist():
                own, decoded = model.encode_and_decode(text or "")
                texts.append(decoded)
                ids.append(own + end)
            bounds = np.cumsum([0, *[len(x) // 4 for x in ids]]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(texts, pa.string()), lists], ["doc_id", "text", "ids"])

    coded = documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, text string, ids array<int>")
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return coded.withColumns({"n_tokens": F.size("ids").cast("long"), "ids_sha256": digest})
