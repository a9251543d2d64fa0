"""A language model that predicts each word from a probabilistic suffix tree.

Symbols are words that occur ``LEAST`` times or more in training; all others are classed by their last three
bytes. The tree's contexts are runs of up to ``DEPTH`` symbols that occur that often. A context is kept if
it predicts what follows it better than the context without its oldest symbol does, each occurrence judged
by the others, and is smoothed with that one. A text is scored from the longest kept context before each token.

The tree grows with the corpus and stays distributed, as one table of log ratios. Each kept context has one for
any next symbol, and a correction for each symbol seen after it; those of all kept contexts before a token add
up to that of the longest one. So a text's score is a sum of look-ups, as are its word counts, and
no task needs more of the tree than its bucket. Only entries that make up ``HOT_SHARE`` of all training tokens,
whose number is bounded, are broadcast, so that no bucket gets a large share of all look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import arrays
from salesmart.session import cut_lineage

LEAST = 20
DEPTH = 4
DIVERGENCE = 0.02
SMOOTHING = 20.0
HOT_SHARE = 5e-4
PIECE = 1 << 22
END = np.uint64(0xE4D0F7E87)
CLASS, CONTEXT = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
MARK_BITS, SLICE_BITS = 26, 20
ENTRIES = "bucket int, key binary, p binary, n binary, value binary"


def tokens(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, an end after each text's words, and the texts' bounds among them."""
    data, bounds = arrays.text_bytes(piece["text"])
    starts, ends, bounds = arrays.words(data, bounds)
    row = np.repeat(np.arange(len(piece)), np.diff(bounds))
    hashes, endings = np.full(len(starts) + len(piece), END), np.zeros(len(starts) + len(piece), dtype=np.uint32)
    at = np.arange(len(starts)) + row
    hashes[at] = arrays.word_hashes(data, starts, ends, lower=True)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    code = data[ends - 1] if len(ends) else np.zeros(0, np.uint32)
    for k in (2, 3):
        code = code | np.where(ends - starts >= k, data[np.maximum(ends - k, 0)], 0).astype(np.uint32) << np.uint32(8 * (k - 1))
    endings[at] = code
    return hashes, endings, bounds + np.arange(len(piece) + 1)


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in an ascending table, and whether they are there."""
    if not len(table):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sums of their counts, and where each occurs first."""
    distinct, first, at = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64), first


def word_counts(documents: DataFrame, buckets: int) -> DataFrame:
    """Every word's count and ending, packed by bucket of its hash."""

    def count(batches) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches, PIECE):
            hashes, endings, _ = tokens(piece)
            own, counts, first = _summed(hashes, np.ones(len(hashes)))
            yield arrays.packed((own % np.uint64(buckets)).astype(np.int32), word=own, ending=endings[first], n=counts.astype(np.uint32))

    def merge(table: pa.Table) -> pa.Table:
        own, counts, first = _summed(arrays.unpacked(table["word"], np.uint64), arrays.unpacked(table["n"], np.uint32))
        endings = arrays.unpacked(table["ending"], np.uint32)[first]
        return pa.table({"bucket": table["bucket"][:1], "word": [own.tobytes()], "ending": [endings.tobytes()], "n": [counts.tobytes()]})

    counted = documents.select("text").mapInArrow(count, "bucket int, word binary, ending binary, n binary")
    return cut_lineage(counted.groupBy("bucket").applyInArrow(merge, "bucket int, word binary, ending binary, n binary"))


def _marks(table: DataFrame, keys_of) -> np.ndarray:
    """A bit for each cell that one of a table's keys falls in: what is not marked is not among them."""

    def cells(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.unique(keys_of(batch) >> np.uint64(64 - MARK_BITS)).astype(np.uint32)
            yield arrays.packed((own >> SLICE_BITS).astype(np.int32), cell=own)

    def merge(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << SLICE_BITS, dtype=bool)
        bits[arrays.unpacked(table["cell"], np.uint32) & ((1 << SLICE_BITS) - 1)] = True
        return pa.table({"bucket": table["bucket"][:1], "bits": [np.packbits(bits).tobytes()]})

    out = np.zeros((1 << (MARK_BITS - SLICE_BITS), 1 << (SLICE_BITS - 3)), dtype=np.uint8)
    for row in table.mapInArrow(cells, "bucket int, cell binary").groupBy("bucket").applyInArrow(merge, "bucket int, bits binary").collect():
        out[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = (keys >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    return (marks[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def _symbols(frequent: np.ndarray, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    return np.where(_marked(frequent, hashes), hashes, arrays.mix(endings.astype(np.uint64) + CLASS))


def _joined(older: np.ndarray, newer: np.ndarray) -> np.ndarray:
    """Hashes of runs of symbols, from those of the runs without their last and without their first symbol."""
    return arrays.mix(older * np.uint64(arrays.STEP) + newer)


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys % np.uint64(buckets)).astype(np.int32)


def _packed_entries(key: np.ndarray, p: np.ndarray, n: np.ndarray, value: np.ndarray, buckets: int) -> pa.Table:
    p, n, value = (x.astype(np.float32) for x in (p, n, value))
    return pa.Table.from_batches([arrays.packed(_buckets(key, buckets), key=key, p=p, n=n, value=value)])


@dataclass
class SuffixTree:
    """Where the tree's entries are, and what every task needs of it; everything here has a bounded size."""

    total: int
    distinct: int
    frequent: np.ndarray  # marks of words that are symbols
    levels: list[DataFrame] = field(default_factory=list)  # entries by length of context
    kept: list[np.ndarray] = field(default_factory=list)  # marks of kept contexts by length


def _first_level(counts: DataFrame, tree: SuffixTree, shared, buckets: int) -> DataFrame:
    """Each symbol's share of all tokens, one more counted for each word."""

    def classed(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, ending, n = (arrays.unpacked(batch[c], kind) for c, kind in (("word", np.uint64), ("ending", np.uint32), ("n", np.int64)))
            own, size, _ = _summed(_symbols(shared.value, word, ending), n + 1)
            yield arrays.packed(_buckets(own, buckets), key=own, n=size)

    def add_up(table: pa.Table) -> pa.Table:
        own, size, _ = _summed(arrays.unpacked(table["key"], np.uint64), arrays.unpacked(table["n"], np.int64))
        return _packed_entries(own, size / (total + distinct + 1.0), size, np.zeros(len(own)), buckets)

    total, distinct = tree.total, tree.distinct
    return cut_lineage(counts.mapInArrow(classed, "bucket int, key binary, n binary").groupBy("bucket").applyInArrow(add_up, ENTRIES))


def _next_level(documents: DataFrame, shorter: DataFrame, shared, length: int, buckets: int) -> DataFrame:
    """Contexts of ``length`` symbols with what follows them, from the entries of contexts one shorter.

    An entry is a context with a next symbol, its probability ``p`` and count ``n``, or a kept context alone, without
    ``p``. ``value`` is what it adds to the log10 probability of a token.
    """
    spark = documents.sparkSession

    def often(batch) -> np.ndarray:
        key, p, n = (arrays.unpacked(batch[c], kind) for c, kind in (("key", np.uint64), ("p", np.float32), ("n", np.float32)))
        return key[(n >= LEAST) & ~np.isnan(p)]

    contexts = spark.sparkContext.broadcast(_marks(shorter, often))

    def follow(batches) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches, PIECE):
            hashes, endings, bounds = tokens(piece)
            runs = _symbols(shared.value, hashes, endings)
            for _ in range(length - 1):
                runs = _joined(runs[:-1], runs[1:])
            at = np.flatnonzero(arrays.inside(bounds, length + 1))
            at = at[_marked(contexts.value, runs[at])]
            _, first, n = np.unique(_joined(runs[at], runs[at + 1]), return_index=True, return_counts=True)
            order = np.argsort(runs[at[first]])  # equal values side by side take little room in a shuffle
            at, n = at[first][order], n[order]
            yield arrays.packed(_buckets(runs[at], buckets), context=runs[at], newer=runs[at + 1], n=n.astype(np.uint32))

    def count(table: pa.Table) -> pa.Table:
        context, newer = (arrays.unpacked(table[c], np.uint64) for c in ("context", "newer"))
        _, n, first = _summed(_joined(context, newer), arrays.unpacked(table["n"], np.uint32))
        order = np.argsort(newer[first])
        context, newer, n = context[first][order], newer[first][order], n[order]
        _, at = np.unique(context, return_inverse=True)
        many = np.bincount(at, n)[at] >= LEAST if len(at) else np.zeros(0, dtype=bool)
        return pa.Table.from_batches([arrays.packed(_buckets(newer[many], buckets), context=context[many], newer=newer[many], n=n[many])])

    def ask(key, asked: pa.Table, known: pa.Table) -> pa.Table:
        own, p = arrays.unpacked(known["key"], np.uint64), arrays.unpacked(known["p"], np.float32)
        order = np.argsort(own)
        context, newer, n = (arrays.unpacked(asked[c], kind) for c, kind in (("context", np.uint64), ("newer", np.uint64), ("n", np.int64)))
        before = p[order][_find(own[order], newer)[0]] if len(newer) else np.zeros(0, np.float32)
        order = np.argsort(context)
        context, newer, n, before = context[order], newer[order], n[order], before[order]
        return pa.Table.from_batches([arrays.packed(_buckets(context, buckets), context=context, newer=newer, n=n, before=before)])

    def grow(table: pa.Table) -> pa.Table:
        context, newer, n, before = (arrays.unpacked(table[c], kind) for c, kind in (("context", np.uint64), ("newer", np.uint64), ("n", np.int64), ("before", np.float32)))
        before = before.astype(np.float64)
        own, at, kinds = np.unique(context, return_inverse=True, return_counts=True)
        size, unseen = np.bincount(at, n, len(own)), SMOOTHING + kinds  # the more kinds of symbols follow, the likelier is another
        p = (n + unseen[at] * before) / (size + unseen)[at]
        left = unseen[at] - (n == 1)
        others = (n - 1 + left * before) / (size[at] - 1 + left)  # the probability by all other occurrences
        kept = np.bincount(at, n * np.log2(others / before), len(own)) >= DIVERGENCE * size
        any_next = np.log10(unseen / (size + unseen))
        value = np.where(kept[at], np.log10(p / before) - any_next[at], 0.0)
        key = np.concatenate([_joined(context, newer), arrays.mix(own[kept] + CONTEXT)])
        p = np.concatenate([np.where(kept[at], p, before), np.full(kept.sum(), np.nan)])
        return _packed_entries(key, p, np.concatenate([n, size[kept]]), np.concatenate([value, any_next[kept]]), buckets)

    followed = documents.select("text").mapInArrow(follow, "bucket int, context binary, newer binary, n binary")
    counted = followed.groupBy("bucket").applyInArrow(count, "bucket int, context binary, newer binary, n binary")
    asked = counted.groupBy("bucket").cogroup(shorter.groupBy("bucket")).applyInArrow(ask, "bucket int, context binary, newer binary, n binary, before binary")
    return cut_lineage(asked.groupBy("bucket").applyInArrow(grow, ENTRIES))


def fit(documents: DataFrame, counts: DataFrame, buckets: int) -> SuffixTree:
    """Grow the tree, one length of contexts after the other, from the training texts and their word counts."""

    def totals(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = arrays.unpacked(batch["n"], np.int64)
            yield pa.RecordBatch.from_pydict({"total": [int(n.sum())], "words": [len(n)]})

    def often(batch) -> np.ndarray:
        return arrays.unpacked(batch["word"], np.uint64)[arrays.unpacked(batch["n"], np.int64) >= LEAST]

    def alone(batch) -> np.ndarray:
        return arrays.unpacked(batch["key"], np.uint64)[np.isnan(arrays.unpacked(batch["p"], np.float32))]

    total, distinct = counts.mapInArrow(totals, "total long, words long").agg(F.sum("total"), F.sum("words")).first()
    tree = SuffixTree(total or 0, distinct or 0, _marks(counts, often))
    shared = documents.sparkSession.sparkContext.broadcast(tree.frequent)
    level = _first_level(counts, tree, shared, buckets)
    for length in range(1, DEPTH + 1):
        level = _next_level(documents, level, shared, length, buckets)
        tree.levels.append(level)
        tree.kept.append(_marks(level, alone))
    return tree


def score(documents: DataFrame, tree: SuffixTree, counts: DataFrame, buckets: int) -> DataFrame:
    """Score each whole text; null texts are empty and have the end token alone.

    ``documents`` needs ``doc_id``, ``text`` and ``held_out``. Returns those but the text, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by word
    counts alone, one added to each) and ``score`` (log10 probability by the suffix tree).
    """
    spark, hot = documents.sparkSession, max(1.0, HOT_SHARE * tree.total)
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "held_out", "text")

    def of_words(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = arrays.unpacked(batch["n"], np.int64)
            yield pa.RecordBatch.from_arrays([batch["bucket"], batch["word"], *(pa.array([x.tobytes()], pa.binary()) for x in (n, np.log10(n + 1.0), np.ones(len(n), np.uint8)))], names)

    def of_contexts(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, n, value = (arrays.unpacked(batch[c], kind) for c, kind in (("key", np.uint64), ("n", np.float32), ("value", np.float32)))
            some = value != 0
            yield arrays.packed(_buckets(key[some], buckets), key=key[some], n=n[some].astype(np.int64), value=value[some].astype(np.float64), word=np.zeros(some.sum(), np.uint8))

    def hottest(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, n, value, word = _entries(batch)
            many = n >= hot
            yield pa.RecordBatch.from_arrays([pa.array(x[many]) for x in (key.view(np.int64), value, word.astype(bool))], ["key", "value", "word"])

    names = ["bucket", "key", "n", "value", "word"]
    schema = "bucket int, key binary, n binary, value binary, word binary"
    single = counts.select("bucket", "word", "n").mapInArrow(lambda batches: of_words(b.slice(i, 1) for b in batches for i in range(len(b))), schema)
    entries = single
    for level in tree.levels:
        entries = entries.unionByName(level.mapInArrow(of_contexts, schema))
    found = entries.mapInArrow(hottest, "key long, value double, word boolean").toArrow()
    key = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(key)
    model = spark.sparkContext.broadcast((tree.frequent, tree.kept, key[order], found["value"].to_numpy()[order], found["word"].to_numpy()[order]))

    def keys(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All that is looked up for some texts, the text of each, and the texts' bounds among their tokens."""
        frequent, kept, *_ = model.value
        hashes, endings, bounds = tokens(piece)
        row, runs = np.repeat(np.arange(len(piece), dtype=np.int64), np.diff(bounds)), _symbols(frequent, hashes, endings)
        out, texts = [hashes], [row]
        for length, marks in enumerate(kept, 1):
            longer, context = _joined(runs[:-1], runs[1:]), arrays.mix(runs + CONTEXT)
            at = np.flatnonzero(arrays.inside(bounds, length + 1))
            at = at[_marked(marks, context[at])]
            out += [context[at], longer[at]]
            texts += [row[at]] * 2
            runs = longer
        return np.concatenate(out), np.concatenate(texts), bounds

    def local(batches) -> Iterator[pa.RecordBatch]:
        """Sums over the hottest entries."""
        _, _, own, value, word = model.value
        for piece in arrays.pieces(batches, PIECE):
            looked, row, bounds = keys(piece)
            at, known = _find(own, looked)
            at, row = at[known], row[known]
            sums = [np.bincount(row, x, len(piece)).astype(float) for x in (value[at] * ~word[at], value[at] * word[at], word[at])]
            yield pa.RecordBatch.from_arrays([*[piece[c] for c in ("row_key", "doc_id", "held_out")], pa.array(np.diff(bounds)), *map(pa.array, sums)], ["row_key", "doc_id", "held_out", "n_tokens", "tree", "logs", "known"])

    def others(batches) -> Iterator[pa.RecordBatch]:
        """All other entries, by bucket: each once, with the texts that have it."""
        for piece in arrays.pieces(batches, PIECE):
            looked, row, _ = keys(piece)
            rare = ~_find(model.value[2], looked)[1]
            looked, row = looked[rare], row[rare]
            order, first, size = arrays.groups(looked)
            own = looked[order[first]]
            yield arrays.packed(
                _buckets(own, buckets), key=own, texts=size.astype(np.uint32), runs={"text": _items(row[order].astype(np.uint32), first, size)},
            ).append_column("keys", pa.array([piece["row_key"].to_numpy().tobytes()] * len(np.unique(own % np.uint64(buckets))), pa.binary()))

    def look_up(table_key, asked: pa.Table, known: pa.Table) -> pa.Table:
        own, _, values, words = _entries(known)
        order = np.argsort(own)
        own, values, words = own[order], values[order], words[order]
        parts = []
        for i in range(len(asked)):
            looked, size, text, key = (np.frombuffer(asked[c][i].as_py(), kind) for c, kind in (("key", np.uint64), ("texts", np.uint32), ("text", np.uint32), ("keys", np.int64)))
            at, found = _find(own, looked)
            value, word = (np.where(found, x[at], 0) if len(own) else np.zeros(len(looked)) for x in (values, words))
            sums = [np.bincount(text, np.repeat(x, size), len(key)) for x in (value * (word == 0), value * word, word)]
            some = np.bincount(text, np.repeat(found, size), len(key)) > 0
            parts.append([key[some], *(x[some] for x in sums)])
        keys, *sums = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.zeros(0, np.int64), *[np.zeros(0)] * 3]
        # Each text's parts come from many buckets of entries; they travel packed, by bucket of texts.
        return pa.Table.from_batches([arrays.packed(_buckets(keys.view(np.uint64), buckets), row_key=keys, **dict(zip(("tree", "logs", "known"), sums, strict=True)))])

    def add_up(table: pa.Table) -> pa.Table:
        keys, at = np.unique(arrays.unpacked(table["row_key"], np.int64), return_inverse=True)
        return pa.table({"row_key": keys, **{c: np.bincount(at, arrays.unpacked(table[c], np.float64), len(keys)) for c in ("tree", "logs", "known")}})

    sent = rows.select("row_key", "text").mapInArrow(others, "bucket int, key binary, texts binary, text binary, keys binary")
    looked = sent.groupBy("bucket").cogroup(entries.groupBy("bucket")).applyInArrow(look_up, "bucket int, row_key binary, tree binary, logs binary, known binary")
    looked = looked.groupBy("bucket").applyInArrow(add_up, "row_key long, tree double, logs double, known double")
    first = rows.mapInArrow(local, "row_key long, doc_id long, held_out boolean, n_tokens long, tree double, logs double, known double")
    every = first.withColumn("own", F.lit(1)).unionByName(looked, allowMissingColumns=True)
    whole = every.groupBy("row_key").agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"), *[F.sum(c).alias(c) for c in ("tree", "logs", "known")], F.sum("own").alias("copies"))
    # Repeated rows share a key and have summed theirs.
    base = F.col("logs") / F.col("copies") - F.col("n_tokens") * float(np.log10(tree.total + tree.distinct + 1.0))
    return whole.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "doc_id", "held_out", "n_tokens", F.round(F.col("known") / F.col("copies")).cast("long").alias("n_known"), F.lit(tree.total).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("tree") / F.col("copies")).alias("score"),
    )


def _entries(batch) -> tuple[np.ndarray, ...]:
    return tuple(arrays.unpacked(batch[c], kind) for c, kind in (("key", np.uint64), ("n", np.int64), ("value", np.float64), ("word", np.uint8)))


def _items(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 32-bit values as runs of bytes."""
    return values.view(np.uint8), first * 4, size * 4


def score_documents(documents: DataFrame) -> DataFrame:
    """Fit the model on the rows whose ``held_out`` is false and score all rows; see :func:`score`."""
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    training = documents.filter(~F.col("held_out"))
    counts = word_counts(training, buckets)
    return score(documents, fit(training, counts, buckets), counts, buckets)
