"""Groups of documents whose sets of word n-grams are similar, by a join over parts of the sets.

Equal sets are joined first and stand for one. N-grams have one global order, rare before frequent;
two similar sets share one of the first few of each. The order is cut into fragments: a pair's
overlap is counted in each fragment on its own and summed.

Only groups are asked for, so links within a group need not all be found. Among the sets that share
an early n-gram, each is first compared with the most typical one, the hub. After that, only sets that
are not in their hub's group are compared with all others of that hub, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import arrays
from salesmart.llm.count_sketch import repeats
from salesmart.llm.links import components, spanning_links
from salesmart.session import cut_lineage

FRAGMENTS = 8
TILE = 1024
COLUMNS = 2048
SAMPLED = 0.35
FREQUENT = 1e-6


def _ngrams(piece: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams, or of all its words if it has fewer, and the texts' bounds among them."""
    data, bounds = arrays.text_bytes(piece["text"])
    starts, ends, bounds = arrays.words(data, bounds)
    sums, n = arrays.totals(arrays.word_hashes(data, starts, ends, lower=True)), np.diff(bounds)
    counts = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    own = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(bounds[:-1] - own, counts)
    return arrays.run_hashes(sums, at, at + np.repeat(np.minimum(n, words), counts)), np.append(own, counts.sum())


def ngram_sets(documents: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id``, set size ``n`` and two sums that identify the set; and the sets that may have a partner.

    Of a similar pair's n-grams, few are in one set only. A count-min sketch of a fixed share of all
    n-grams shows which are surely in one document; with more of those than a pair allows, a document
    has no partner. Those n-grams count in ``n`` but are left out of the sets, as they are in no overlap. Sets are cut into fragments, ``parts``. They are made anew from the texts for the one document that stands for
    all with its set, ``rep``, and dealt by it, so they are stored once and later joins leave them where they are.
    """
    limit = np.uint64(int(SAMPLED * 2**64))

    def sampled(batches) -> Iterator[np.ndarray]:
        for piece in arrays.pieces(batches):
            hashes, _ = _ngrams(piece, words)
            yield hashes[hashes < limit]

    sketch = documents.sparkSession.sparkContext.broadcast(repeats(documents.select("text"), sampled))

    def described(batches) -> Iterator[tuple]:
        for piece in arrays.pieces(batches):
            hashes, bounds = _ngrams(piece, words)
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            hashes, sizes = np.concatenate(sets), np.array([len(x) for x in sets])
            sums = [np.add.reduceat(np.append(arrays.mix(hashes ^ np.uint64(k)), np.uint64(0)), np.cumsum(sizes) - sizes).view(np.int64) for k in (1, 2)]
            yield [piece["doc_id"], pa.array(sizes), *map(pa.array, sums)], hashes, sizes

    def describe(batches) -> Iterator[pa.RecordBatch]:
        for columns, _, _ in described(batches):
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "first", "second"])

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for columns, hashes, sizes in described(batches):
            row = np.repeat(np.arange(len(sizes)), sizes)
            tested = np.flatnonzero(hashes < limit)
            single = np.zeros(len(hashes), dtype=bool)
            single[tested] = ~sketch.value(hashes[tested])
            maybe = (100 * (sizes - np.bincount(row[single], minlength=len(sizes))) >= percent * sizes) & (sizes > 0)
            hashes, row = hashes[~single], row[~single]
            places = np.bincount(row * FRAGMENTS + (hashes // np.uint64(2**64 // FRAGMENTS)).astype(np.int64), minlength=len(sizes) * FRAGMENTS)
            inner = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(places)), pa.int32()), pa.array(hashes.view(np.int64)))
            parts = pa.ListArray.from_arrays(pa.array(np.arange(0, len(places) + 1, FRAGMENTS), pa.int32()), inner)
            yield pa.RecordBatch.from_arrays([*columns, parts], ["doc_id", "n", "first", "second", "parts"]).filter(pa.array(maybe))

    texts, kinds = documents.select("doc_id", "text"), ["n", "first", "second"]
    found = cut_lineage(texts.mapInArrow(describe, "doc_id long, n long, first long, second long"))
    classes = found.filter("n > 0").groupBy(*[F.col(c).alias(f"_{c}") for c in kinds]).agg(F.min("doc_id").alias("rep"))
    same = reduce(and_, [F.col(c).bitwiseXOR(F.col(f"_{c}")) == 0 for c in kinds])
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = texts.mapInArrow(cut, "doc_id long, n long, first long, second long, parts array<array<long>>").repartition(parts, "doc_id")
    sets = dealt.join(classes.repartition(parts, "rep"), (F.col("doc_id") == F.col("rep")) & same).dropDuplicates(["rep", *kinds])
    return found, cut_lineage(sets.select("rep", "n", "parts"))


def _rows(column) -> list[np.ndarray]:
    """The sets in a list column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, bounds = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def frequent_ngrams(sets: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Leading 32 bits of n-grams that ``least`` or more sets have, in order, with their numbers.

    Only those bits are counted, in buckets, sorted and in two halves, of which the first takes hardly any room.
    """

    def keys(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.sort((batch["ngrams"].flatten().to_numpy().view(np.uint64) >> np.uint64(32)).astype(np.uint32))
            yield arrays.packed((own >> 24).astype(np.int64), high=(own >> 16).astype(np.uint16), low=own.astype(np.uint16))

    def counted(table: pa.Table) -> pa.Table:
        own = arrays.unpacked(table["high"], np.uint16).astype(np.int64) << 16 | arrays.unpacked(table["low"], np.uint16)
        own, n = np.unique(own, return_counts=True)
        return pa.table({"keys": [own[n >= least].tobytes()], "counts": [n[n >= least].tobytes()]})

    packed = sets.select(F.flatten("parts").alias("ngrams")).mapInArrow(keys, "bucket int, high binary, low binary")
    found = packed.groupBy("bucket").applyInArrow(counted, "keys binary, counts binary").toArrow()
    keys, counts = (arrays.unpacked(found[c], np.int64) for c in ("keys", "counts"))
    return keys[order := np.argsort(keys)], counts[order]


def early_ngrams(sets: DataFrame, percent: int) -> DataFrame:
    """The first n-grams of each set in the global order, one of which any partner shares.

    N-grams that :func:`ngram_sets` left out come before all others in that order, and nothing shares them.
    N-grams that make up ``FREQUENT`` of all or more come last, by frequency; there are ``1 / FREQUENT``
    at most. Those with the same leading bits count as one, which keeps the order the same for all sets. Returns ``rep``, ``n``, ``ngram`` and ``typical``, the share of frequent n-grams in the set.
    """
    total = sets.agg(F.sum("n")).first()[0] or 0

    shared = sets.sparkSession.sparkContext.broadcast(frequent_ngrams(sets, max(2.0, FREQUENT * total)))

    def first(batches) -> Iterator[pa.RecordBatch]:
        frequent, counts = shared.value
        for batch in batches:
            out: list[tuple] = []
            for rep, n, own in zip(batch["rep"].to_pylist(), batch["n"].to_pylist(), _rows(batch["ngrams"]), strict=True):
                key = (own.view(np.uint64) >> np.uint64(32)).astype(np.int64)
                at = np.minimum(np.searchsorted(frequent, key), max(len(frequent) - 1, 0))
                weight = np.where(frequent[at] == key, counts[at], 0) if len(frequent) else np.zeros(len(own), np.int64)
                least = -(-n * percent // 100)
                early = own[np.lexsort((own, weight))[: len(own) - least + 1]]
                out.append((np.full(len(early), rep), np.full(len(early), n), early, np.full(len(early), (weight > 0).sum() / n)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["rep", "n", "ngram", "typical"])

    return sets.select("rep", "n", F.flatten("parts").alias("ngrams")).mapInArrow(first, "rep long, n long, ngram long, typical double")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets overlap by ``percent`` or more of their union, counted by fragment."""
    fragments = sets.select("rep", "n", F.posexplode("parts").alias("fragment", "part"))
    left = fragments.select(F.col("rep").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("part").alias("part_a"))
    right = fragments.select(F.col("rep").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("part").alias("part_b"))
    both = pairs.join(left, "a").join(right, ["b", "fragment"])
    overlaps = both.groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("part_a", "part_b"))).alias("shared"), F.max(F.col("n_a") + F.col("n_b")).alias("sizes"))
    return overlaps.filter(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set on the left with each on the right.

    The n-grams that both sides have are cut into fragments of ``COLUMNS``, whose counts are summed.
    """
    ends, own = [], []
    for sets in (left, right):
        own.append(np.concatenate(sets))
        ends.append(np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
    common = np.intersect1d(*own)
    at = [np.searchsorted(common, x) for x in own]
    known = [common[np.minimum(i, len(common) - 1)] == x if len(common) else np.zeros(len(x), dtype=bool) for i, x in zip(at, own, strict=True)]
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for first in range(0, len(common), COLUMNS):
        parts = []
        for sets, i, k, row in zip((left, right), at, known, ends, strict=True):
            k = k & (i >= first) & (i < first + COLUMNS)
            part = np.zeros((len(sets), COLUMNS), dtype=np.float32)
            part[row[k], i[k] - first] = 1
            parts.append(part)
        total += (parts[0] @ parts[1].T).astype(np.int64)
    return total


def links_beside_hubs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of sets outside their hub's group: ``a``, ``b``, one from each set to the least of its group in a tile.

    ``members`` has ``hub``, ``rep``, its size ``n`` and ``apart``, whether the set is outside. Those are dealt into rows of
    tiles and all sets of the hub that are near in size into columns, so no task holds more than two blocks; a set that meets itself is sent there once. The hub itself has been
    compared with each, so a hub with one more set has nothing left to compare.
    """
    members = members.filter("hub != rep")
    count = lambda c: F.ceil(c / TILE)
    asked_n = F.when(F.col("apart"), F.col("n"))
    sizes = members.groupBy("hub").agg(count(F.count_if("apart")).alias("rows"), count(F.count(F.lit(1))).alias("columns"), F.count(F.lit(1)).alias("others"), F.min(asked_n).alias("low"), F.max(asked_n).alias("high"))
    near = (100 * F.col("n") >= percent * F.col("low")) & (percent * F.col("n") <= 100 * F.col("high"))
    dealt = members.join(sizes.filter("rows > 0 AND others > 1"), "hub").filter(near).join(sets.select("rep", F.flatten("parts").alias("ngrams")), "rep")
    own = lambda n: F.pmod(F.xxhash64("rep"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    asked = dealt.filter("apart").withColumn("row", own("rows")).withColumn("column", every("columns")).withColumn("other", F.col("column") == own("columns"))
    others = dealt.withColumn("column", own("columns")).withColumn("row", every("rows")).filter(~F.col("apart") | (F.col("row") != own("rows")))
    tiles = asked.withColumn("asked", F.lit(True)).unionByName(others.withColumns({"asked": F.lit(False), "other": F.lit(True)}))

    def tile(table: pa.Table) -> pa.Table:
        ids, asked, other = (table[c].to_numpy() for c in ("rep", "asked", "other"))
        own = _rows(table["ngrams"])
        left, right = np.flatnonzero(asked), np.flatnonzero(other)
        if not (len(left) and len(right)):
            return pa.table({"a": ids[:0], "b": ids[:0]})
        shared = overlaps([own[i] for i in left], [own[i] for i in right])
        n = table["n"].to_numpy()
        i, j = np.nonzero((100 + percent) * shared >= percent * (n[left][:, None] + n[right]))
        i, j = left[i], right[j]
        apart = ids[i] != ids[j]
        node, root = spanning_links(i[apart], j[apart], ids)
        return pa.table({"a": node, "b": root})

    return tiles.select("hub", "row", "column", "asked", "other", "rep", "n", "ngrams").groupBy("hub", "row", "column").applyInArrow(tile, "a long, b long")


def group_similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    ``documents`` needs ``doc_id`` and ``text``. Words are runs of characters other than space and
    U+0009-U+000D, with A-Z as a-z; a text with fewer than ``words`` words has one n-gram of them all.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links. Null and
    empty texts have no n-grams and link with nothing, nor do rows with a null id.
    """
    described, sets = ngram_sets(documents, words, percent)
    kinds = ["n", "first", "second"]
    classes = described.filter("n > 0 AND doc_id IS NOT NULL").groupBy(*kinds).agg(F.min("doc_id").alias("rep"))
    early = cut_lineage(early_ngrams(sets, percent))
    near_size = lambda x, y: 100 * F.least(x, y) >= percent * F.greatest(x, y)
    hubs = early.groupBy("ngram").agg(F.max(F.struct("typical", "n", (-F.col("rep")).alias("id"))).alias("hub"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    tried = early.join(hubs, "ngram").withColumn("other", -F.col("hub.id")).filter((F.col("rep") != F.col("other")) & near_size(F.col("n"), F.col("hub.n")))
    links = cut_lineage(similar_pairs(tried.select(F.col("rep").alias("a"), F.col("other").alias("b")).distinct(), sets, percent))

    groups = cut_lineage(components(links))
    group_of = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"{name}_group"))
    members = early.join(hubs, "ngram").select((-F.col("hub.id")).alias("hub"), "rep", "n").distinct().join(group_of("rep"), "rep", "left").join(group_of("hub"), "hub", "left")
    apart = F.coalesce("rep_group", "rep") != F.coalesce("hub_group", "hub")
    beside = links_beside_hubs(cut_lineage(members.select("hub", "rep", "n", apart.alias("apart"))), sets, percent)
    groups = components(links.unionByName(beside))

    named = classes.join(groups, F.col("rep") == groups["id"], "left").select(*kinds, F.coalesce("component", "rep").alias("component_id"))
    return described.join(named, kinds, "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(F.col("doc_id")).alias("component_id"))
