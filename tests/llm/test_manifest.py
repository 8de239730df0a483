"""The manifest against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orgspark.llm import manifest as M


def H(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and witnesses, one level after the other."""
    nodes, below, witnesses = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        up, up_below = [], []
        for first in range(0, len(nodes), 16):
            run = nodes[first : first + 16]
            for k in range(len(run)):
                for i in below[first + k]:
                    witnesses[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            up.append(H("".join(run)))
            up_below.append([i for b in below[first : first + 16] for i in b])
        nodes, below = up, up_below
    return nodes[0], witnesses


@pytest.mark.parametrize("n", [1, 2, 15, 16, 17, 255, 256, 257, 4095, 4096])
def test_appended_tree_equals_plain_one(n):
    leaves = [H(str(i)) for i in range(n)]
    tree = M.Appender()
    for leaf in leaves:
        tree.append(leaf)
    root = tree.root(n)
    assert (root, tree.witnesses) == plain_tree(leaves)


def expected(rows: list[tuple]) -> dict:
    """(source, id, digest) -> subroot, root and witness."""
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for s in sources}
    trees = {s: plain_tree([r[2] for r in ordered[s]]) for s in sources}
    root, tops = plain_tree([trees[s][0] for s in sources])
    return {(*r, i): (trees[s][0], root, trees[s][1][i] + tops[k]) for k, s in enumerate(sources) for i, r in enumerate(ordered[s])}


@pytest.mark.parametrize("levels", [3, 1])
def test_manifest_equals_plain_trees(spark, levels):
    """With one level at a time, the roots of blocks go through several rounds."""
    sizes = {None: 3, "": 1, "a": 300, "b": 17, "ß": 16, "Z": 40} | {f"s{i}": 1 for i in range(20)}
    rows = [(s, i * 7 % 301 - 5, H(f"{s} {i}")) for s, n in sizes.items() for i in range(n)]
    rows += [("b", None, H("no id")), ("b", 3, H("twice")), ("b", 3, H("twice"))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "source string, doc_id long, digest string, tree string")
    made = M.build_manifest(docs, "source", "doc_id", "digest", ["source", "doc_id", "tree"], levels)
    got = made.withColumn("folded", M.folded_root("leaf")).withColumn("proof", M.witness_digest()).collect()
    want = sorted(((k[0] or "-", k[1] or 0, k[2], *v[:2], str(v[2])) for k, v in expected(rows).items()))
    assert sorted((r.source or "-", r.doc_id or 0, r.leaf, r.subroot, r.root, str([tuple(w) for w in r.witness])) for r in got) == want
    assert all(r.folded == r.root and r.proof == H("".join(a + b for a, b in r.witness)) for r in got)


def test_changed_row_is_found_out(spark):
    docs = spark.createDataFrame([("a", i, f"text {i}") for i in range(40)], "source string, doc_id long, text string")
    leaves = docs.select("*", M.leaf_digest("doc_id", "text").alias("digest"), M.leaf_digest("doc_id", F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))).alias("copy"))
    made = M.build_manifest(leaves, "source", "doc_id", "digest", ["doc_id", "copy"])
    assert [r[0] for r in made.where(M.folded_root("copy") != F.col("root")).collect()] == [7]


def test_leaves_tell_fields_apart(spark):
    row = spark.createDataFrame([("ab", "", None, 12)], "a string, b string, c string, d int")
    assert row.select(M.leaf_digest("a", "b", "c", "d")).first()[0] == H("2:ab0:-2:12")


def test_single_leaf_and_empty_table(spark):
    schema = "source string, doc_id long, digest string"
    one = M.build_manifest(spark.createDataFrame([("a", 1, "d1")], schema), "source", "doc_id", "digest", ["doc_id"]).collect()
    assert [tuple(r) for r in one] == [(1, "d1", "d1", "d1", [])]
    assert M.build_manifest(spark.createDataFrame([], schema), "source", "doc_id", "digest", ["doc_id"]).collect() == []
