"""Proofs of rows, against a tree that is built and folded the plain way."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesmart.llm.merkle_manifest import fold, height, missing_nodes, prove_rows, row_digest


def h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings."""
    siblings, owners = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        pairs = [range(i, min(i + 2, len(leaves))) for i in range(0, len(leaves), 2)]
        for pair in pairs:
            for i in pair:
                for owner in owners[i]:
                    siblings[owner] += [leaves[j] for j in pair if j != i]
        owners = [[o for i in pair for o in owners[i]] for pair in pairs]
        leaves = [h(*[leaves[i] for i in pair]) for pair in pairs]
    return leaves[0], siblings


def plain_leaf(row) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("storey", [1, 2, 10])
def test_same_as_plain_tree(spark, storey):
    rows = [(i, lang, f"text {i} é") for lang, n in [(None, 1), ("de", 2), ("en", 37), ("z", 5), ("é", 8)] for i in range(n)]
    rows += [(None, "en", None), (3, "en", "text 3 é"), (3, "en", "other"), (5, "", "")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    wrong = table.select("doc_id", "lang", row_digest("doc_id", "lang", "text").alias("leaf"))
    wrong = wrong.selectExpr("*", "if(doc_id % 3 = 0, sha2(leaf, 256), leaf) as received")
    got = prove_rows(wrong, "lang", "doc_id", storey).collect()

    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    own = {lang: plain_tree([x[2] for x in sorted(trees[lang])]) for lang in langs}
    root, tops = plain_tree([own[lang][0] for lang in langs])
    want = sorted(
        (leaf, own[lang][0], own[lang][1][i] + tops[at]) for at, lang in enumerate(langs) for i, (*_, leaf) in enumerate(sorted(trees[lang]))
    )
    assert sorted((r["leaf"], r["subroot"], r["siblings"]) for r in got) == want
    assert {r["root"] for r in got} == {root}
    for r in got:
        assert fold(r["leaf"], r["path"], r["siblings"]) == root
        assert (r["folded_root"] == root) == (r["doc_id"] is None or r["doc_id"] % 3 != 0)


def test_empty_and_single(spark):
    rows = spark.createDataFrame([(1, None, "a")], "doc_id long, lang string, leaf string")
    assert prove_rows(rows.limit(0), "lang", "doc_id").collect() == []
    only = prove_rows(rows, "lang", "doc_id").first()
    assert (only["subroot"], only["root"], only["siblings"], only["path"]) == ("a", "a", [], "")


@given(st.integers(1, 60).flatmap(lambda n: st.tuples(st.just(n), st.sets(st.integers(0, n - 1), min_size=1))))
def test_missing_nodes_suffice_and_are_few(case):
    leaves, places = case
    missing = missing_nodes(np.array(sorted(places)), leaves)
    assert len(set(missing)) == len(missing)
    known = {(0, p) for p in places} | set(missing)
    for level in range(height(leaves)):
        width = -(-leaves // (1 << level))
        for p in range(0, width, 2):
            both = {(level, p), (level, p + 1)} if p + 1 < width else {(level, p)}
            if both <= known:
                assert (level + 1, p // 2) not in missing
                known.add((level + 1, p // 2))
    assert (height(leaves), 0) in known
