"""Customer identity links: connected components of ids sharing an e-mail or phone.

Shared values become star edges (each id to the smallest id holding that value), never all
pairs, so a value shared by millions of ids yields millions of edges, not trillions. Components
come from iterated min-label propagation with pointer jumping; each round is a pair of joins
and a grouped ``min``, checkpointed to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import cut_lineage


def star_edges(nodes: DataFrame, key: str, value: str) -> DataFrame:
    """Undirected edges from each id to the smallest id sharing ``value`` (NULL values link nothing)."""
    holders = nodes.select(F.col(key).alias("id"), F.col(value).alias("v")).filter(F.col("v").isNotNull())
    hubs = holders.groupBy("v").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    edges = holders.join(hubs.select("v", "hub"), "v").filter(F.col("id") != F.col("hub")).select(
        F.col("id").alias("src"), F.col("hub").alias("dst")
    )
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, label)`` where ``label`` is the smallest id of the id's component.

    ``ids`` has one column ``id``; ``edges`` has ``src`` and ``dst`` in both directions.
    """
    labels = cut_lineage(ids.select("id", F.col("id").alias("label")))
    edges = cut_lineage(edges.dropDuplicates())
    while True:
        neighbour = (
            edges.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("nl")), "dst")
            .groupBy("src")
            .agg(F.min("nl").alias("nl"))
        )
        hooked = labels.join(neighbour, labels["id"] == neighbour["src"], "left").select(
            "id", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = hooked.alias("a").join(
            hooked.select(F.col("id").alias("lid"), F.col("label").alias("ll")).alias("b"),
            F.col("a.label") == F.col("b.lid"),
            "left",
        ).select(F.col("a.id").alias("id"), F.least(F.col("a.label"), F.coalesce(F.col("b.ll"), F.col("a.label"))).alias("label"))
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.select("id", F.col("label").alias("old")), "id").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def customer_identity_links(customers: DataFrame) -> DataFrame:
    """Per customer id: the person it belongs to (smallest id of its group) and the group size.

    Ids link through a shared non-empty e-mail or a shared phone, after cleaning; links are
    transitive.
    """
    nodes = customers.select(
        "customer_id",
        F.when(F.col("email") != "", F.col("email")).alias("email"),
        F.col("phone"),
    )
    edges = star_edges(nodes, "customer_id", "email").unionByName(star_edges(nodes, "customer_id", "phone"))
    labels = connected_components(nodes.select(F.col("customer_id").alias("id")), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("customer_id"), F.col("label").alias("person_id"), "group_size"
    )
