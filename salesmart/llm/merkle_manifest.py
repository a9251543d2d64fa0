"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows become leaves of one tree per group, such as a language; the roots of these trees, in order of
group, are the leaves of a last tree, whose root stands for the whole dataset. Nodes are SHA-256
digests as lowercase hex text. A node is the digest of its two children, end to end; the last node of
a level with an odd number is the digest of its single child.

Leaves are dealt by place into partitions of ``2**storey``, so a group of any size is spread evenly. A
partition lists the nodes outside it that its leaves' proofs need, each once however many proofs
share it, fetches them in one join, works out all nodes within itself and writes every proof from these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import cut_lineage

STOREY = 10
NODE = "struct<level: int, place: long, node: string>"
BESIDE = {"left": "l", "right": "r", "none": "-"}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: str | Column) -> Column:
    """The leaf of a row: each value with its length in bytes before it, ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(leaves: int) -> int:
    return max(0, leaves - 1).bit_length()


def levels_above(nodes: dict[int, str], width: int, levels: int) -> Iterator[dict[int, str]]:
    """The levels over ``nodes``, which are given by place on a level ``width`` nodes wide. Parents that lack a child are left out."""
    for _ in range(levels):
        nodes = {
            p: digest(nodes[2 * p] + nodes.get(2 * p + 1, ""))
            for p in sorted({place >> 1 for place in nodes})
            if 2 * p in nodes and (2 * p + 1 in nodes or 2 * p + 1 == width)
        }
        width = (width + 1) // 2
        yield nodes


def missing_nodes(places: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """Level and place of the nodes that, beside the leaves at ``places``, complete all their proofs: none twice, none that the others give."""
    known, level, found = np.unique(places), 0, []
    while leaves > 1:
        beside = known ^ 1
        found += [(level, int(p)) for p in np.setdiff1d(beside[beside < leaves], known)]
        known, leaves, level = np.unique(known >> 1), (leaves + 1) // 2, level + 1
    return found


def fold(leaf: str, path: str, siblings: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    rest = iter(siblings)
    for side in path:
        leaf = digest(leaf if side == BESIDE["none"] else next(rest) + leaf if side == BESIDE["left"] else leaf + next(rest))
    return leaf


def _places(rows: DataFrame, order: str) -> DataFrame:
    """``place`` of each row in its ``tree`` and the tree's ``leaves``. Equal rows are spread as well, in any order."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree", order, "leaf", "_row"]
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()))
    rows = cut_lineage(rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    own = rows.groupBy("tree", part.alias("part")).agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = own.select(F.col("tree").alias("_tree"), "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves"))
    found = rows.join(own, rows["tree"].eqNullSafe(own["_tree"]) & (part == own["part"]))
    return found.select(*[c for c in rows.columns if c != "_row"], (F.col("_row") + F.col("shift")).alias("place"), "leaves")


def _grown(storey: int):
    """Nodes above each group of neighbouring nodes, as far as the group or the tree reaches."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([("tree", batch.schema.field("tree").type), ("leaves", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("node", pa.string())])
            for row in batch.to_pylist():
                level, leaves = row["level"], row["leaves"]
                nodes = {x["place"]: x["node"] for x in row["nodes"]}
                width = -(-leaves // (1 << level))
                for up, above in enumerate(levels_above(nodes, width, min(storey, height(leaves) - level)), level + 1):
                    found = [{"tree": row["tree"], "leaves": leaves, "level": up, "place": p, "node": x} for p, x in above.items()]
                    yield pa.RecordBatch.from_pylist(found, schema=schema)

    return grow


def _grow(leaves: DataFrame, storey: int) -> DataFrame:
    """All nodes that partitions may ask for: the tops of groups of ``2**storey`` leaves and everything above them."""
    kind = leaves.schema["tree"].dataType.simpleString()
    top, found, level = leaves.select("tree", "leaves", "place", F.col("leaf").alias("node")), [], 0
    tallest = height(leaves.agg(F.max("leaves")).first()[0] or 0)
    while level == 0 or level < tallest:
        group = top.groupBy("tree", "leaves", F.shiftright("place", storey).alias("_group")).agg(F.collect_list(F.struct("place", "node")).alias("nodes"))
        group = group.select("tree", "leaves", F.lit(level).alias("level"), "nodes")
        above = cut_lineage(group.mapInArrow(_grown(storey), f"tree {kind}, leaves long, level int, place long, node string"))
        # Within the first groups, only their tops are of use to others.
        found.append(above.filter((F.col("level") == storey) | (F.col("leaves") <= F.expr("shiftleft(1L, level)"))) if level == 0 else above)
        level += storey
        top = above.filter(F.col("level") == level).select("tree", "leaves", "place", "node")
    return reduce(DataFrame.unionByName, found)


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, group, leaves, rows in zip(*(batch[c].to_pylist() for c in ("tree", "group", "leaves", "places")), strict=True):
            lacking = missing_nodes(np.array(rows), leaves)
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree] * len(lacking), batch.schema.field("tree").type), pa.array([group] * len(lacking), pa.int64()),
                 pa.array([x[0] for x in lacking], pa.int32()), pa.array([x[1] for x in lacking], pa.int64())],
                ["tree", "group", "level", "place"],
            )


def _proofs(schema: pa.Schema):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                group = batch.slice(i, 1).to_pylist()[0]
                tops = height(group["leaves"])
                known = [{x["place"]: x["leaf"] for x in group["rows"]}]
                fetched = [{} for _ in range(tops + 1)]
                for x in group["fetched"] or ():
                    fetched[x["level"]][x["place"]] = x["node"]
                known[0] |= fetched[0]
                width = group["leaves"]
                for level in range(1, tops + 1):
                    known.append(next(levels_above(known[-1], width, 1)) | fetched[level])
                    width = (width + 1) // 2
                out = []
                for x in group["rows"]:
                    path, siblings, place = [], [], x["place"]
                    for nodes in known[:-1]:
                        beside = nodes.get(place ^ 1)
                        path.append(BESIDE["none"] if beside is None else BESIDE["left"] if place & 1 else BESIDE["right"])
                        siblings += [] if beside is None else [beside]
                        place >>= 1
                    path, siblings = "".join(path) + group["above"]["path"], siblings + group["above"]["siblings"]
                    out.append(x | {"tree": group["tree"], "subroot": known[-1][0], "root": group["above"]["root"] or known[-1][0],
                                    "path": path, "siblings": siblings, "folded_root": fold(x["received"], path, siblings)})
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return write


def _prove(rows: DataFrame, nodes: DataFrame, above: DataFrame | None, storey: int) -> DataFrame:
    """Proofs of all rows; ``above`` has, for each tree, what leads from its root to the root of all."""
    kept = [c for c in rows.columns if c not in ("tree", "leaves")]
    group = F.shiftright("place", storey).alias("group")
    groups = cut_lineage(rows.groupBy("tree", "leaves", group).agg(F.collect_list(F.struct(*kept)).alias("rows")))
    kind = rows.schema["tree"].dataType.simpleString()
    wanted = groups.select("tree", "group", "leaves", F.col("rows.place").alias("places")).mapInArrow(_wanted, f"tree {kind}, group long, level int, place long")
    nodes = nodes.select(F.col("tree").alias("_tree"), F.col("level").alias("_level"), F.col("place").alias("_place"), "node")
    fetched = wanted.join(nodes, wanted["tree"].eqNullSafe(nodes["_tree"]) & (F.col("level") == F.col("_level")) & (F.col("place") == F.col("_place")))
    fetched = fetched.groupBy(F.col("tree").alias("_tree"), F.col("group").alias("_group")).agg(F.collect_list(F.struct("level", "place", "node")).alias("fetched"))
    groups = groups.join(fetched, groups["tree"].eqNullSafe(fetched["_tree"]) & (F.col("group") == F.col("_group")), "left").drop("_tree", "_group")
    if above is None:
        groups = groups.withColumn("above", F.struct(F.lit("").alias("path"), F.array().cast("array<string>").alias("siblings"), F.lit(None).cast("string").alias("root")))
    else:
        above = above.select(F.col("group").alias("_tree"), F.struct("path", "siblings", "root").alias("above"))
        groups = groups.join(above, groups["tree"].eqNullSafe(above["_tree"])).drop("_tree")
    out = rows.select("tree", *kept).limit(0).withColumns(
        {c: F.lit("") for c in ("subroot", "root", "path", "folded_root")} | {"siblings": F.array(F.lit(""))}
    )
    from pyspark.sql.pandas.types import to_arrow_schema

    return groups.mapInArrow(_proofs(to_arrow_schema(out.schema)), out.schema)


def prove_rows(rows: DataFrame, group: str, order: str, storey: int = STOREY) -> DataFrame:
    """The proof of every row, and the root that it leads to.

    ``rows`` has ``leaf``, from :func:`row_digest`. Rows with an equal ``group`` (null is one) form a tree in
    ascending ``order``, null first; equal rows are leaves of their own. ``received`` is the digest of
    the row as somebody else has it; without that column it is the leaf.

    Returns ``group``, ``order``, ``leaf``, ``received``, ``subroot`` (of the group's tree), ``root``, the proof, and
    ``folded_root``, which equals ``root`` only if what was received is the row. The proof is ``siblings``, from
    the leaf up, and ``path``, which has a letter for each level: the sibling stands to the left (``l``),
    to the right (``r``), or there is none (``-``). An empty table gives no rows.
    """
    received = F.col("received" if "received" in rows.columns else "leaf").alias("received")
    leaves = cut_lineage(_places(rows.select(F.col(group).alias("tree"), F.col(order).alias("order"), "leaf", received), "order"))
    nodes = cut_lineage(_grow(leaves, storey))
    sizes = leaves.filter("place = 0").select("tree", "leaves", F.col("leaf").alias("node"))
    roots = nodes.filter((F.col("place") == 0) & (F.col("leaves") > 1) & (F.expr("shiftleft(1L, level)") >= F.col("leaves"))).select("tree", "node")
    roots = roots.unionByName(sizes.filter("leaves = 1").select("tree", "node"))
    tops = _places(roots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), F.col("node").alias("leaf"), F.col("node").alias("received")), "group")
    tops = cut_lineage(tops)
    above = cut_lineage(_prove(tops, _grow(tops, storey), None, storey))
    found = _prove(leaves, nodes, above, storey)
    return found.select(F.col("tree").alias(group), F.col("order").alias(order), "leaf", "received", "subroot", "root", "path", "siblings", "folded_root")
