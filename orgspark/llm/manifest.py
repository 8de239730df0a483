"""Merkle manifest of a documents table: one root for the whole table and a witness for every document.

The documents of each source are the leaves of a tree, in the order of their ids; the roots of the sources are the
leaves of one more tree. ``RUN`` neighbouring nodes make the node above them. Leaves are appended one after another:
each keeps the witness that it has so far, and whenever the run around one of its ancestors is complete, the others in
the run extend it. Tasks do so for aligned blocks of leaves side by side. The roots of the blocks are then appended to
a tree of their own in the same way, as often as needed, and what their witnesses gain holds for all leaves below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgspark.session import materialize, materialize_counted

# Neighbouring nodes below one node, and levels that one block of nodes covers.
RUN = 16
LEVELS = 3
WITNESS = "array<struct<before:string,after:string>>"
_PAIR = pa.struct([("before", pa.string()), ("after", pa.string())])
# Leaves whose witnesses travel together.
BATCH = 512


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's fields as hex text; lengths keep neighbouring fields apart and NULL differs from ''."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Appender:
    """A tree that grows by one node at a time, with the witnesses of its nodes."""

    def __init__(self, levels: int = LEVELS) -> None:
        self.levels = levels
        self.witnesses: list[list[tuple[str, str]]] = []
        # By level, the nodes of the run that is still open, each with the first appended node below it.
        self.open: list[list[tuple[str, int]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._place(0, digest, len(self.witnesses) - 1)

    def _place(self, level: int, digest: str, first: int) -> None:
        self.open[level].append((digest, first))
        if level < self.levels and len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Makes the node above an open run and extends the witnesses below it by what stands beside them."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for k, (_, first) in enumerate(run):
            beside = ("".join(digests[:k]), "".join(digests[k + 1 :]))
            for witness in self.witnesses[first : ends[k]]:
                witness.append(beside)
        self._place(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def root(self, total: int) -> str:
        """Completes the runs that are still open and returns the node above them; ``total`` counts the nodes of the whole tree."""
        levels = 0
        while total > 1 and levels < self.levels:
            total, levels = -(-total // RUN), levels + 1
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0][0]


def _grouped(nodes: DataFrame) -> DataFrame:
    """Every block of nodes in one task, in order."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of all blocks of ``nodes`` (tree, place, total, digest), as nodes of the next tree up."""
    size = RUN**levels

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, tree, total = None, Appender(levels), 0

        def finished() -> pa.RecordBatch:
            row = [[at[0]], [at[1]], [-(-total // size)], [tree.root(total)]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, (pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["tree", "place", "total", "digest"])

        for batch in batches:
            for name, block, n, digest in zip(*(c.to_pylist() for c in batch.columns)):
                if (name, block) != at:
                    if at:
                        yield finished()
                    at, tree, total = (name, block), Appender(levels), n
                tree.append(digest)
        if at:
            yield finished()

    blocks = _grouped(nodes.select("tree", F.floor(F.col("place") / size).alias("block"), "place", "total", "digest"))
    return blocks.select("tree", "block", "total", "digest").mapInArrow(work, "tree string, place long, total long, digest string")


def _witnessed(nodes: DataFrame, above: DataFrame, keep: list[str], levels: int) -> DataFrame:
    """``nodes`` with their whole witnesses and the roots over them.

    ``above`` holds witness and roots of each block's root. It travels once per block, ahead of the block's nodes.
    """
    block = F.floor(F.col("place") / RUN**levels).alias("block")
    kept = F.struct(*[F.col(f"kept.{k}") for k in keep]) if keep else F.struct(F.lit(0).alias("none"))
    rows = nodes.select("tree", block, "place", "total", "digest", kept.alias("kept"))
    heads = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "witness", "roots")
    ordered = _grouped(rows.unionByName(heads, allowMissingColumns=True)).select("tree", "place", "total", "digest", "kept", "witness", "roots")
    kind = rows.schema["kept"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        tree, total, upper, roots = Appender(levels), 0, [], []

        def finished() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            tree.root(total)
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            for first in range(0, rows.num_rows, BATCH):
                part = rows.slice(first, BATCH)
                own = [w + upper for w in tree.witnesses[first : first + BATCH]]
                ends = pa.array([0, *accumulate(len(w) for w in own)], pa.int32())
                pairs = [p for w in own for p in w]
                sides = pa.StructArray.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], fields=list(_PAIR))
                over = pa.array([roots] * len(own), pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, sides), over], names=["tree", "place", "digest", "kept", "witness", "roots"])

        for batch in batches:
            heads = [i for i, place in enumerate(batch.column(1).to_pylist()) if place < 0]
            for first, end in zip([0, *heads], [*heads, batch.num_rows]):
                if first in heads:
                    yield from finished()
                    held, tree, total = [], Appender(levels), 0
                    upper = [(p["before"], p["after"]) for p in batch.column(5)[first].as_py()]
                    roots = batch.column(6)[first].as_py()
                    first += 1
                if end > first:
                    part = batch.slice(first, end - first)
                    total = part.column(2)[0].as_py()
                    for digest in part.column(3).to_pylist():
                        tree.append(digest)
                    held.append(pa.RecordBatch.from_arrays([part.column(i) for i in (0, 1, 3, 4)], names=["tree", "place", "digest", "kept"]))
        yield from finished()

    return ordered.mapInArrow(work, f"tree string, place long, digest string, kept {kind}, witness {WITNESS}, roots array<string>")


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place in their tree, in ascending ``order`` (which begins with the tree), and its total.

    The order is found by ranges, so that no task holds a whole tree.
    """
    ordered = nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    ordered = materialize(ordered, "ordered-nodes").withColumn("part", F.shiftright("row", 33))
    counts = ordered.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(F.col("tree").alias("t"), F.col("part").alias("p"), "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("total"))
    joined = ordered.join(materialize(counts, "node-counts"), F.col("tree").eqNullSafe(F.col("t")) & (F.col("part") == F.col("p")))
    return joined.withColumn("place", F.col("before") + F.col("row") - F.col("first")).drop("t", "p", "part", "row", "first", "before")


def _levels(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of blocks of those, and so on up to one node for each tree."""
    most = {"total": F.max("total")}
    found, seen = [nodes], nodes.agg(most["total"].alias("total")).first()
    while (seen["total"] or 0) > 1:
        above, seen = materialize_counted(_block_roots(found[-1], levels), "block-roots", most)
        found.append(above)
    return found


def _spread(found: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Brings witness and roots of the uppermost level down to the second."""
    for nodes in reversed(found[1:-1]):
        above = materialize(_witnessed(nodes, above, [], levels).drop("kept"), "block-witnesses")
    return above


def build_manifest(rows: DataFrame, tree: str, order: str, digest: str, keep: list[str], levels: int = LEVELS) -> DataFrame:
    """The witness of every row and the roots that it leads to.

    ``rows`` are grouped to trees by the text column ``tree`` (NULL is a tree of its own, the first) and ordered by
    ``order``; ``digest`` is the column with their leaves. Rows that agree in both are told apart by their digest, and
    equal rows are leaves of their own. A task builds ``levels`` levels at once. Returns the ``keep`` columns, leaf, subroot (the root of the row's tree), root and
    witness: from the leaf up, the nodes before and after it in each run, as joined hex text. An empty table has no rows.
    """
    leaves = rows.select(F.col(tree).alias("tree"), F.col(order).alias("at"), F.col(digest).alias("digest"), F.struct(*keep).alias("kept"))
    leaves = materialize(_placed(materialize(leaves, "leaves"), ["tree", "at", "digest"]).drop("at"), "placed-leaves")
    nodes = _levels(leaves, levels)
    subroots = nodes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    trees = materialize(_placed(materialize(subroots, "subroots"), ["tree", "name"]), "placed-subroots")
    tops = _levels(trees.drop("name"), levels)
    none = F.array().cast(WITNESS)
    above = _spread(tops, tops[-1].select("tree", "place", none.alias("witness"), F.array("digest").alias("roots")), levels)
    if len(tops) > 1:
        named = trees.withColumn("kept", F.struct("name"))
        above = _witnessed(named, above, ["name"], levels).select(F.col("kept.name").alias("tree"), "digest", "witness", "roots")
    else:
        above = trees.select(F.col("name").alias("tree"), "digest", none.alias("witness"), F.array("digest").alias("roots"))
    above = above.select("tree", F.lit(0).cast("long").alias("place"), "witness", F.concat(F.array("digest"), "roots").alias("roots"))
    above = materialize(above, "tree-witnesses")
    if len(nodes) == 1:  # every tree is a single leaf
        found = leaves.join(above.drop("place").withColumnRenamed("tree", "t"), F.col("tree").eqNullSafe(F.col("t")))
    else:
        found = _witnessed(leaves, _spread(nodes, above, levels), keep, levels)
    return found.select("kept.*", F.col("digest").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "witness")


def folded_root(leaf: str | Column, witness: str | Column = "witness") -> Column:
    """The root that a leaf leads to along a witness: equal to the manifest's if the row is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def witness_digest(witness: str | Column = "witness") -> Column:
    """SHA-256 of all digests of a witness, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)
