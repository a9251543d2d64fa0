"""Token ids of a corpus as flat binary files, in order of document id.

Each partition of ids writes two files: ``ids-NNNNN.bin``, unsigned little-endian integers of 16 bits
(32 for vocabularies beyond 65,536), end to end; and ``offsets-NNNNN.bin``, 64-bit unsigned offsets
of its documents in that file, with one more for the end. Prefix sums of the partitions' counts,
the base of each file in the whole, are all that passes through the driver. Readers map the files
into memory.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesmart.llm import arrays
from salesmart.llm.word_ids import spaced_text_ids

def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI (``file:``, ``hdfs:``, ``s3:``) or a plain path."""
    plain = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(use_mmap=True), plain) if plain.startswith("/") else fs.FileSystem.from_uri(uri)


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> list[tuple[int, int, int]]:
    """Write the files into ``folder``, which all executors share; return number, base and documents of each part.

    ``documents`` needs ``doc_id`` and ``text``; a null text has the end id alone, null ids come first.
    A part is written under a name of its own and then renamed, so tasks can be repeated.
    """

    def write(batches) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root)
        coder, part, own = spaced_text_ids(tokenizer_path), TaskContext.get().partitionId(), uuid.uuid4().hex
        kind = "<u2" if coder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        offsets, ids = [np.zeros(1, dtype=np.int64)], []
        with store.open_output_stream(f"{root}/{own}.ids") as out:
            for piece in arrays.pieces(batches, 1 << 22):
                found, bounds = coder.of(piece["text"])
                out.write(np.insert(found.astype(kind), bounds[1:], end_id).tobytes())
                offsets.append(offsets[-1][-1] + bounds[1:] + np.arange(1, len(bounds)))
                ids.append(piece["doc_id"])
        offsets = np.concatenate(offsets)
        for name, content in (("offsets", offsets.astype("<u8").tobytes()), ("documents", _id_column(ids))):
            with store.open_output_stream(f"{root}/{own}.{name}") as out:
                out.write(content)
        for name in ("ids", "offsets", "documents"):
            store.move(f"{root}/{own}.{name}", f"{root}/{name}-{part:05d}.bin")
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "documents": [len(offsets) - 1], "tokens": [int(offsets[-1])]})

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    found = sorted(tuple(r) for r in ordered.mapInArrow(write, "part int, documents long, tokens long").collect())
    bases = accumulate((tokens for *_, tokens in found), initial=0)
    return [(part, base, count) for (part, count, _), base in zip(found, bases, strict=False)]


def _id_column(ids: list[pa.Array]) -> bytes:
    """Document ids as an Arrow stream, which keeps nulls."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("doc_id", pa.int64())])) as out:
        for own in ids:
            out.write_batch(pa.record_batch([own], names=["doc_id"]))
    return sink.getvalue().to_pybytes()


def read_token_files(spark, folder: str, parts: list[tuple[int, int, int]]) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (ids before it in the whole), ``n_tokens`` and ``ids_crc32``.

    The checksum is of the ids as unsigned little-endian 32-bit integers.
    """

    def read(batches) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for part, base in zip(batch["part"].to_pylist(), batch["base"].to_pylist(), strict=True):
                mapped = {name: store.open_input_file(f"{root}/{name}-{part:05d}.bin") for name in ("ids", "offsets", "documents")}
                offsets = np.frombuffer(mapped["offsets"].read_buffer(), dtype="<u8").astype(np.int64)
                at, id_bytes = 0, mapped["ids"].size() // max(1, int(offsets[-1]))
                for own in pa.ipc.open_stream(mapped["documents"]):
                    sums = []
                    for i in range(at, at + len(own)):
                        ids = mapped["ids"].read_buffer(int(offsets[i + 1] - offsets[i]) * id_bytes)
                        sums.append(zlib.crc32(np.frombuffer(ids, dtype=f"<u{id_bytes}").astype("<u4")))
                    here = offsets[at : at + len(own) + 1]
                    yield pa.RecordBatch.from_arrays([own["doc_id"], pa.array(here[:-1] + base), pa.array(np.diff(here)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
                    at += len(own)

    rows = spark.createDataFrame(parts, "part int, base long, documents long").repartition(max(1, len(parts)))
    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
