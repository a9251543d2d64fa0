"""Search of a corpus for benchmark items, by BM25 over an inverted index of the items.

Every passage of every document is a query. Scores are shares of what an item scores for its own
text, so one threshold serves items of any length. Postings are in blocks that store their largest
weight per term: a passage first gets a bound from its terms' largest weights, then from those of
each block, and only blocks whose bound reaches the threshold are scored. Items found are verified
by the words of their question and of their answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import arrays

K1, B = 1.2, 0.75
BLOCK = 16
PART = 64
INDEX_BYTES = 32 << 20
STRONG = 0.85
SPOKEN = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _words(column) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, without the ASCII punctuation around them, and each text's bounds among them."""
    data, bounds = arrays.text_bytes(pc.utf8_lower(column))
    starts, ends, bounds = arrays.words(data, bounds)
    if len(starts):
        spoken = np.flatnonzero(SPOKEN[data])
        edged = np.flatnonzero(~(SPOKEN[data[starts]] & SPOKEN[data[ends - 1]]))
        first, last = np.searchsorted(spoken, starts[edged]), np.searchsorted(spoken, ends[edged]) - 1
        edged, first, last = (x[first <= last] for x in (edged, first, last))  # others are all punctuation and stay
        starts[edged], ends[edged] = spoken[first], spoken[last] + 1
    return arrays.word_hashes(data, starts, ends), bounds


def _word_lists(column) -> list[np.ndarray]:
    hashes, bounds = _words(column)
    return [hashes[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


class ItemIndex:
    """Postings of item parts, by term and in blocks of ``BLOCK`` parts; long items are cut into parts."""

    def __init__(self, ids: list[int], questions: list[str], answers: list[str]):
        self.ids = ids
        halves = [_word_lists(pa.array(texts, pa.string())) for texts in (questions, answers)]
        self.halves = [[_grams(x) for x in half] for half in halves]
        self.cuts = [len(x) for x in halves[0]]
        self.texts = [_plain(f"{q} {a}") for q, a in zip(questions, answers, strict=True)]
        self.words = whole = _word_lists(pa.array([f"{q} {a}" for q, a in zip(questions, answers, strict=True)], pa.string()))
        parts = [(i, x) for i, own in enumerate(whole) for x in np.array_split(own, max(1, -(-len(own) // PART))) if len(x)]
        self.items = np.array([i for i, _ in parts], dtype=np.int64)
        lengths = np.array([len(x) for _, x in parts], dtype=np.int64)
        term = np.concatenate([x for _, x in parts]) if parts else np.zeros(0, np.uint64)
        part = np.repeat(np.arange(len(parts)), lengths)
        order, first, tf = arrays.groups(term, part)
        term, part = term[order][first], part[order][first]
        self.terms, start, df = np.unique(term, return_index=True, return_counts=True)
        idf = np.log1p((len(parts) - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1)) if parts else lengths
        weight = np.repeat(idf, df) * tf * (K1 + 1) / (tf + norm[part])
        weight /= np.bincount(part, weight, len(parts))[part]
        self.part, self.weight, self.start, self.df = part, weight, start, df
        # Blocks of postings: each term's postings are in order of part.
        at = np.repeat(np.arange(len(self.terms)), df)
        _, head, _ = arrays.groups(at, part // BLOCK)
        self.block, self.block_weight = part[head] // BLOCK, np.maximum.reduceat(weight, head) if len(head) else weight
        self.block_start = np.searchsorted(at[head], np.arange(len(self.terms)))
        self.block_size = np.diff(np.append(self.block_start, len(head)))
        self.most = np.append(np.maximum.reduceat(weight, start) if len(start) else weight, 0.0)

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's term, or the number of terms if no item has it."""
        at = np.minimum(np.searchsorted(self.terms, hashes), max(len(self.terms) - 1, 0))
        return np.where(self.terms[at] == hashes, at, len(self.terms)) if len(self.terms) else np.zeros(len(hashes), dtype=np.int64)

    def search(self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages, item parts and scores of all pairs that score ``least`` or more."""
        bounds = np.concatenate([[0.0], np.cumsum(self.most[terms])])
        asked = np.flatnonzero(bounds[ends] - bounds[starts] >= least - 1e-9)
        passage = np.repeat(asked, (ends - starts)[asked])
        term = terms[_ranges(starts[asked], (ends - starts)[asked])]
        pair = np.unique((passage * (len(self.terms) + 1) + term)[term < len(self.terms)])
        passage, term = np.divmod(pair, len(self.terms) + 1)
        blocks, width = _ranges(self.block_start[term], self.block_size[term]), len(self.items) // BLOCK + 1
        keys, at = np.unique(np.repeat(passage, self.block_size[term]) * width + self.block[blocks], return_inverse=True)
        open_blocks = keys[np.bincount(at, self.block_weight[blocks], len(keys)) >= least - 1e-9]
        kept = np.isin(passage, open_blocks // width)
        passage, term = passage[kept], term[kept]
        found = _ranges(self.start[term], self.df[term])
        passage, part, weight = np.repeat(passage, self.df[term]), self.part[found], self.weight[found]
        kept = np.isin(passage * width + part // BLOCK, open_blocks)
        keys, at = np.unique(passage[kept] * (len(self.items) + 1) + part[kept], return_inverse=True)
        scores = np.bincount(at, weight[kept], len(keys))
        sure = scores >= least
        return (*np.divmod(keys[sure], len(self.items) + 1), scores[sure])


def _grams(hashes: np.ndarray, n: int = 3) -> np.ndarray:
    """Distinct runs of ``n`` words, or of all words if there are fewer."""
    return np.unique(arrays.every_run(hashes, min(n, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)


def _overlap(half: np.ndarray, words: np.ndarray, cache: dict) -> float:
    """The share of an item's half, a set of word runs, that a text has."""
    if not len(half):
        return 1.0
    if not cache:
        cache.update({n: arrays.every_run(words, n) for n in (1, 2, 3)})
    return max(np.isin(half, own).mean() for own in cache.values())


def _plain(text: str) -> bytes:
    return b" ".join(text.lower().encode().split())


def _one_word_off(part: np.ndarray, words: np.ndarray) -> bool:
    """Whether a text has these words in a row, or all but one of them in their places."""
    if len(words) < len(part):
        return False
    return bool(((np.lib.stride_tricks.sliding_window_view(words, len(part)) == part).sum(axis=1) >= len(part) - 1).any())


def _nearly_whole(index: ItemIndex, i: int, short: list[bool], words: np.ndarray, text: str, cache: dict) -> bool:
    """Whether a text has nearly all of an item, of which the ``short`` halves lack too many word runs.

    A changed word takes up to three runs with it, which can be all of a short half. So a half of two words or
    more may differ in one, if it stands next to the other half. A single word must be there, but more
    characters may be attached to the item's ends.
    """
    own, cut = index.words[i], index.cuts[i]
    if _overlap(_grams(own), words, cache) < STRONG:
        return False
    parts = [(cut, own[: cut + 2]), (len(own) - cut, own[max(0, cut - 2) :])]
    return all(size > 1 and _one_word_off(part, words) for (size, part), lacks in zip(parts, short, strict=True) if lacks) or index.texts[i] in _plain(text)


def find_benchmark_items(documents: DataFrame, items: DataFrame, least_score: float = 0.6, least_overlap: float = 0.7) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``.

    ``documents`` needs ``doc_id`` and ``text``; ``items`` needs ``item_id`` and ``text``. An item's last
    sentence is its answer and what stands before it its question; an item of one sentence is all
    question. Both need ``least_overlap`` of their three-word runs in the document; where nearly all of the
    item is there, a short half may differ in a word (see :func:`_nearly_whole`). White space, case and ASCII
    punctuation around words don't count. Null and empty texts match nothing.

    Items are indexed in groups of ``INDEX_BYTES`` of text at most (or one item), and each group's index goes
    over all documents once.
    """
    spark = documents.sparkSession
    items = items.select("item_id", "text").filter(F.col("text").rlike(r"\S"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, found = -(-size // INDEX_BYTES), None
    for group in range(max(1, groups)):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(max(1, groups))) == group).orderBy("item_id", "text").collect()
        halves = [_halves(r["text"]) for r in rows]
        index = spark.sparkContext.broadcast(ItemIndex([r["item_id"] for r in rows], [q for q, _ in halves], [a for _, a in halves]))

        def search(batches, index=index) -> Iterator[pa.RecordBatch]:
            own = index.value
            for piece in arrays.pieces(batches):
                hashes, bounds = _words(piece["text"])
                # Passages of two parts' length start at every part's length, so each holds some part whole.
                counts = np.maximum(-(-np.diff(bounds) // PART) - 1, np.diff(bounds) > 0)
                row = np.repeat(np.arange(len(piece)), counts)
                begins = bounds[row] + PART * (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
                passage, part, score = own.search(own.terms_of(hashes), begins, np.minimum(begins + 2 * PART, bounds[row + 1]), least_score)
                best: dict[tuple[int, int], float] = {}
                for r, i, s in zip(row[passage].tolist(), own.items[part].tolist(), score.tolist(), strict=True):
                    best[r, i] = max(s, best.get((r, i), 0.0))
                out, caches = [], {}
                for (r, i), s in best.items():
                    text = hashes[bounds[r] : bounds[r + 1]]
                    cache = caches.setdefault(r, {})
                    overlaps = [_overlap(half[i], text, cache) for half in own.halves]
                    short = [x < least_overlap for x in overlaps]
                    if not any(short) or _nearly_whole(own, i, short, text, piece["text"][r].as_py(), cache):
                        out.append((piece["doc_id"][r].as_py(), own.ids[i], s, *overlaps))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), *[pa.float64()] * 3), strict=True)], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        part = documents.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        found = part if found is None else found.unionByName(part)
    return found


def _halves(text: str) -> tuple[str, str]:
    """An item's question and its answer, the last sentence; one sentence alone is a question."""
    words = text.split()
    ends = [i for i, word in enumerate(words[:-1], 1) if word[-1] in ".?!:"]
    cut = ends[-1] if ends else len(words)
    return " ".join(words[:cut]), " ".join(words[cut:])
