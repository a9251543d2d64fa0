"""Groups of linked rows: local forests first, then components over the whole."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import cut_lineage


def spanning_links(i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between positions ``i`` and ``j`` reduced to one from each id to the smallest of its group."""
    nodes, ends = np.unique(np.concatenate([i, j]), return_inverse=True)
    i, j, least = ends[: len(i)], ends[len(i) :], ids[nodes].copy()
    order = np.argsort(least, kind="stable")
    label = np.empty(len(nodes), dtype=np.int64)
    label[order] = np.arange(len(nodes))
    at = order
    while True:
        before = label.copy()
        np.minimum.at(label, i, before[j])
        np.minimum.at(label, j, before[i])
        label = np.minimum(label, label[at[label]])
        if (label == before).all():
            break
    node = np.flatnonzero(at[label] != np.arange(len(nodes)))
    return least[node], least[at[label[node]]]


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it reaches, for every end of the links ``a``, ``b``.

    Each round links every id and its neighbours to the smallest among them, first from above, then
    from below, until the links are stars. Every round is written to the checkpoint folder. A
    neighbourhood is never gathered: its least id is a grouped minimum that is joined back.
    """

    now = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    total = None
    while True:
        # Larger neighbours and the id itself point to the least neighbour; then smaller ones do.
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        now = cut_lineage(large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(lower.select("a", F.col("m").alias("b"))).filter("a != b").distinct())
        state = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == total:
            return now.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("id"), "component")
        total = state
