"""Links between embeddings of high cosine similarity, from products of 8-bit tiles.

Vectors are scaled to length one and rounded to steps of their largest component over 127. A tile of
products of the rounded vectors, corrected by bounds of both rounding errors, shows which pairs could
reach the threshold; only those are computed in double precision. Equal vectors are compared once.

All pairs are compared, so the work grows with the square of the distinct vectors; it is cut into
tiles of fixed size that run anywhere, and every task holds two blocks of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.links import components, spanning_links
from salesmart.session import cut_lineage

BLOCK = 2048


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, the size of a step, and a bound of the rounding error's length, by vector."""
    step = np.maximum(np.abs(unit).max(axis=1), 1e-300) / 127
    codes = np.rint(unit / step[:, None])
    error = np.linalg.norm(unit - codes * step[:, None], axis=1) * (1 + 1e-9) + 1e-12
    return codes.astype(np.int8), step, error


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two sets of unit vectors whose cosine reaches ``least``.

    With x = a + e and y = b + f for rounded a and b, x.y = a.b + a.f + e.y, and a.f + e.y is at most
    (1 + |e|)|f| + |e|. Products of the integers are exact in single precision up to 1,000 dimensions.
    """
    a, step_a, error_a = quantised(left)
    b, step_b, error_b = quantised(right)
    exact = np.float32 if left.shape[1] <= 1000 else np.float64
    tile = a.astype(exact) @ b.T.astype(exact)
    # a.b >= least - slack, divided by the left step: one comparison for each cell of the tile.
    slack = (1 + error_a.max(initial=0)) * error_b.max(initial=0) + error_a
    bound = (least - slack - 1e-6) / step_a
    i, j = np.nonzero(tile * step_b.astype(exact) >= bound[:, None].astype(exact))
    sure = np.einsum("ij,ij->i", left[i], right[j]) >= least
    return i[sure], j[sure]


def link_similar_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of ``least`` or more.

    ``vectors`` needs ``vec_id`` and ``embedding``, arrays of one length. Returns for each row ``vec_id``,
    ``n_links`` (other vectors it is linked with), ``component_id`` (the smallest id it reaches) and
    ``kept``, whether that is its own. Vectors that are null, empty, zero, or hold null or non-finite
    components link with nothing. Vectors of different lengths never link.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, value).alias("embedding"))
    distinct = rows.filter(F.col("embedding").isNotNull()).groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    distinct = cut_lineage(distinct.withColumn("dims", F.size("embedding")))
    blocks = max(1, -(-distinct.count() // BLOCK))
    own = F.pmod(F.xxhash64("rep"), F.lit(blocks)).cast("int")
    # Each block meets every other once: tile (low, high) gets both, so a vector is sent to as many tiles as there are blocks.
    sent = distinct.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "dims", "rep", "copies", "embedding"
    )

    def tile(table: pa.Table) -> pa.Table:
        own, ids, copies, dims = (table[c].to_numpy() for c in ("own", "rep", "copies", "dims"))
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        unit = flat.reshape(len(ids), dims[0])
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        first, last = np.flatnonzero(own == own.min()), np.flatnonzero(own == own.max())
        same = table["low"][0].as_py() == table["high"][0].as_py()
        if not same and len(first) == len(ids):  # the other block has no vector of this length
            first = last = np.zeros(0, dtype=int)
        i, j = close_pairs(unit[first], unit[last], least)
        i, j = first[i], last[j]
        if same:
            i, j = i[i < j], j[i < j]
        linked = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        at = np.flatnonzero(linked)
        node, root = spanning_links(i, j, ids)
        return pa.table({
            "id": np.concatenate([ids[at], node]), "root": pa.array(np.concatenate([ids[at], root])), "n": np.concatenate([linked[at].astype(np.int64), np.zeros(len(node), dtype=np.int64)]),
        })

    found = cut_lineage(sent.groupBy("low", "high", "dims").applyInArrow(tile, "id long, root long, n long"))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.filter("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = distinct.join(links, distinct["rep"] == links["id"], "left").drop("id").join(groups, F.col("rep") == groups["id"], "left")
    known = known.select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    joined = rows.join(known, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
