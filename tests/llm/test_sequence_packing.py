"""Packed sequences: every token in one place, limits kept, no padding; ids as the tokenizer gives them for whole texts."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm import word_ids
from salesmart.llm.sequence_packing import Packer, pack_examples

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with special tokens, contractions, marks that compose, and white space of many kinds.
ODD = ["", " ", "a", "Don't  STOP now", "é ́x", "<|endoftext|> x<|startoftext|>y", "ΑΣ ΟΔΟΣ.", "a b\u0085c", "漢字かな" * 30, "\x1c\x1d1234 5'll\n\n\tq", "İstanbul ퟿", "x" * 500, "J\u030cj\u030c I\u0307 =\u0338x W\u030a", "it'S 4's!'s ''t a|b <|ENDOFTEXT|>", "B2b--c3,4;é5É6", "<|startoftext|>Ab"]


@lru_cache
def library(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def library_ids(texts: list[str], path: str = MODEL) -> list[list[int]]:
    return [x.ids for x in library(path).encode_batch(texts, add_special_tokens=False)]


def coded(texts, coder=None) -> list[list[int]]:
    ids, bounds = (coder or word_ids.TextIds(MODEL)).of(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def test_ids_as_the_library_gives_them(monkeypatch):
    assert coded([*ODD, None]) == library_ids([*ODD, ""])
    coder = word_ids.TextIds(MODEL)
    coder.words.limit = 100
    for _ in range(3):
        assert coded(ODD, coder) == library_ids(ODD)
    monkeypatch.setattr(word_ids, "TEXT_BYTES", 40)
    long = " ".join(ODD)
    assert coded([long]) == library_ids([long])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aBtS'|.,<>19 \n\u030c\u0307é")), max_size=40), min_size=1, max_size=5))
def test_ids_of_any_text(texts):
    coder = word_ids.text_ids(MODEL)
    assert coded(texts, coder) == library_ids(texts)


SPACED = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from([*"aBtS'|<>19   \n\n\t\r\u00a0\u3000éあ", "<|endoftext|>"])), max_size=25).map("".join), min_size=1, max_size=5))
def test_ids_of_any_text_with_its_spaces(texts):
    assert coded(texts, word_ids.spaced_text_ids(SPACED)) == library_ids(texts, SPACED)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(1, 90)), max_size=400),
    st.sampled_from([(32, 4, 32), (32, 8, 20), (48, 3, 11), (1, 1, 1), (64, 64, 64)]),
)
def test_every_token_once_within_limits(examples, limits):
    packer, sequences = Packer(*limits), []
    for i, (prompt, response) in enumerate(examples):
        sequences += packer.add(i, prompt + response, prompt)
    sequences += packer.rest()
    seen = defaultdict(list)
    for pieces in sequences:
        total = sum(end - start for _, start, end in pieces)
        assert total == limits[0] or total & (total - 1) == 0
        assert total <= limits[0] and len(pieces) <= limits[1]
        assert sum(max(0, end - max(start, examples[e][0])) for e, start, end in pieces) <= limits[2]
        for e, start, end in pieces:
            seen[e].append((start, end))
    for i, (prompt, response) in enumerate(examples):
        own = sorted(seen[i])
        assert own[0][0] == 0 and own[-1][1] == prompt + response
        assert all(a[1] == b[0] for a, b in zip(own, own[1:], strict=False))


def test_limits_are_positive():
    with pytest.raises(ValueError):
        Packer(0, 1, 1)


def test_pieces_of_a_table(spark):
    rows = [(1, "a b c " * 50, "why? "), (1, "a b c " * 50, "why? "), (None, None, None), (2, "", "x"), (3, "long one " * 3000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, prompt string").selectExpr("*", "7 as length").repartition(2)
    pieces = pack_examples(table, MODEL, 1, tokens=64, segments=4).collect()
    places, texts = defaultdict(list), defaultdict(int)
    for p in pieces:
        places[p["sequence_id"]].append((p["offset"], p["length"]))
        assert len(p["ids"]) == 4 * p["length"]
        texts[p["doc_id"]] += p["length"]
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:], strict=False))
    sizes = [len(x) + 1 for x in library_ids(["why? " + "a b c " * 50, "", "x", "long one " * 3000])]
    assert texts == {1: 2 * sizes[0], None: sizes[1], 2: sizes[2], 3: sizes[3]}
    whole = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in sorted((p for p in pieces if p["doc_id"] == 3), key=lambda p: p["start"])])
    assert whole.tolist() == [*library_ids(["long one " * 3000])[0], 1]
    assert pack_examples(table.limit(0), MODEL, 1).collect() == []
