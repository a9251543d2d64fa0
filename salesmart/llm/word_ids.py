"""Token ids of whole texts from tokenizers that first split a text into words by a fixed pattern.

Texts are cut where the pattern is sure to end a word, each distinct word is encoded once, and the ids of a
text are gathered from those of its words. What is remembered is limited by its bytes, as one "word" may be
a whole text in a language without spaces.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm import arrays

REMEMBERED_BYTES = 1 << 28
ENTRY_BYTES = 150
TEXT_BYTES = 1 << 22
TOGETHER = 50


class WordIds:
    """Ids of words by ``encode``, which takes a list of words and returns all ids, end to end, and how many each has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = REMEMBERED_BYTES):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.places, self.bytes = {}, 0
        self.ids, self.bounds = np.zeros(1 << 16, dtype=np.uint32), np.zeros(1 << 12, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        ids, sizes = self.encode(words)
        known, used = len(self.places), int(self.bounds[len(self.places)])
        while used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while known + len(words) >= len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        self.ids[used : used + len(ids)] = ids
        self.bounds[known + 1 : known + 1 + len(words)] = used + np.cumsum(sizes)
        self.places.update(zip(words, range(known, known + len(words)), strict=True))
        self.bytes += sum(map(len, words)) * 2 + len(ids) * 4 + len(words) * ENTRY_BYTES

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, end to end, and how many each has."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if self.bytes > self.limit:
            self.forget()
        new = [x for x in distinct if x not in self.places]
        for own in ([x for x in new if x.isalnum()], [x for x in new if not x.isalnum()]):
            if own:
                self._learn(own)
        places = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        places = places[coded.indices.to_numpy(zero_copy_only=False)]
        starts = self.bounds[places]
        sizes = self.bounds[places + 1] - starts
        return arrays.joined(self.ids, starts, sizes), sizes


def _classes() -> np.ndarray:
    """Each byte's class: 0 white space, 1 letter, 2 digit, 3 other ASCII, 4 apostrophe, 5 bar, 6 beyond ASCII."""
    classes = np.full(256, 6, dtype=np.uint8)
    classes[:128] = 3
    for which, own in enumerate((b" \t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789")):
        classes[list(own)] = which
    classes[ord("'")], classes[ord("|")] = 4, 5
    return classes


CLASSES = _classes()
# Whether a word ends between two classes. Marks beyond ASCII can change what stands before them, an
# apostrophe can belong to the letters after it, and a bar to the name of a special token.
ENDS = np.zeros((7, 7), dtype=bool)
for before, after in [(1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 3), (2, 4), (3, 1), (3, 2)]:
    ENDS[before, after] = True
ENDS[0, 1:] = True
SPECIAL = r"(?i)<\|(start|end)oftext\|>"


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and the bounds of each text among them.

    Letters, single digits and other characters stand apart, as in the tokenizer's own pattern. Letters are lower
    case unless a mark follows, so that a word is looked up in few forms.
    """
    data, bounds = arrays.text_bytes(texts)
    classes = np.take(CLASSES, data)
    solid = classes > 0
    begins = solid.copy()
    begins[1:] &= np.take(ENDS.ravel(), classes[:-1] * np.uint8(7) + classes[1:])
    inner = bounds[1:-1]
    inner = inner[inner < len(data)]
    begins[inner] = solid[inner]
    if not pc.any(pc.match_substring_regex(texts, SPECIAL)).as_py():
        upper = (data - np.uint8(65)) < 26
        upper[:-1] &= data[1:] < 128
        data = data | (upper.view(np.uint8) << np.uint8(5))
    own = np.cumsum(solid)
    starts = np.flatnonzero(begins)
    offsets = np.append(own[starts] - 1, own[-1] if len(own) else 0).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[solid])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers), np.searchsorted(starts, bounds)


def _parts(text: str, size: int) -> list[str]:
    """A long text cut at white space into parts of some ``size`` characters."""
    parts, at = [], 0
    while at < len(text):
        to = min(len(text), at + size)
        while to < len(text) and text[to] not in " \t\n\v\f\r":
            to += 1
        parts.append(text[at:to])
        at = to
    return parts


class TextIds:
    """Ids of whole texts, for a tokenizer file of the ``tokenizers`` library that lowers case, drops white space
    and splits texts into contractions, runs of letters, single digits and runs of other characters."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words = WordIds(self._encode)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters and digits go through the tokenizer many words at once, told apart by the tokens that end a word."""
        if words[0].isalnum():
            ids, sizes = [], []
            parts = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
            for part, found in zip(parts, self.tokenizer.encode_batch_fast([" ".join(x) for x in parts], add_special_tokens=False), strict=True):
                own = np.array(found.ids, dtype=np.uint32)
                ends = np.flatnonzero(self.last[own]) + 1
                if len(ends) != len(part):  # Some letters turned out to be several words to the tokenizer.
                    own, each = self._encode_each(part)
                    ends = np.cumsum(each)
                ids.append(own)
                sizes.append(np.diff(ends, prepend=0))
            return np.concatenate(ids), np.concatenate(sizes)
        return self._encode_each(words)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the bounds of each text; null counts as empty."""
        if len(texts) == 1 and len(text := texts[0].as_py() or "") > TEXT_BYTES:
            ids = np.concatenate([self._of(pa.array([part]))[0] for part in _parts(text, TEXT_BYTES // 4)])
            return ids, np.array([0, len(ids)])
        return self._of(texts)

    def _of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, bounds = cut_texts(texts)
        ids, sizes = self.words.of(words)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[bounds]


# Further classes for tokenizers that keep white space: a space, a line feed, ``<``, which may begin a
# special token, and the first bytes of characters among which there is other white space.
SPACE, LINE, OPENING, DOUBTFUL = 7, 8, 9, 10
SPACED = CLASSES.copy()
SPACED[[32, 10, ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = [SPACE, LINE, OPENING, *[DOUBTFUL] * 4]
SPACED_ENDS = np.zeros((11, 11), dtype=bool)
for before, after in [(1, 2), (1, 3), (1, 4), (1, 9), (2, 1), (2, 3), (2, 4), (2, 9), (3, 1), (3, 2)]:
    SPACED_ENDS[before, after] = True


def cut_spaced_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, with the space before each, and the bounds of each text among them.

    A run of white space gives its last space to the word after it. A single line feed between other characters stands alone.
    """
    data, bounds = arrays.text_bytes(texts)
    classes = np.take(SPACED, data)
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:-1] = np.take(SPACED_ENDS.ravel(), classes[:-1] * np.uint8(11) + classes[1:])
    space = classes[:-1] == SPACE
    space[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))] - 1] = False
    begins[:-2] |= space & (classes[1:] > 0) & (classes[1:] < SPACE)
    plain = (classes > 0) & (classes < 6)
    line = np.flatnonzero((classes[1:-1] == LINE) & plain[:-2] & plain[2:]) + 1
    begins[line] = begins[line + 1] = True
    begins[bounds] = True
    starts = np.flatnonzero(begins[:-1])
    buffers = [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers), np.searchsorted(starts, bounds)


class SpacedTextIds:
    """Ids of whole texts, for a byte-level tokenizer file of the ``tokenizers`` library that keeps white space
    and splits texts into contractions and runs of letters, digits, other characters and white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = WordIds(self._encode)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the bounds of each text; null counts as empty."""
        words, bounds = cut_spaced_texts(texts)
        ids, sizes = self.words.of(words)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[bounds]


@lru_cache(maxsize=2)
def spaced_text_ids(path: str) -> SpacedTextIds:
    return SpacedTextIds(path)


@lru_cache(maxsize=2)
def text_ids(path: str) -> TextIds:
    return TextIds(path)
