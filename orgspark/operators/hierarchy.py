"""Trees given as (id, parent_id) tables.

The central operator is :func:`ancestor_closure`, which pairs every node with
each of its ancestors and the distance to it. It is computed by pointer
doubling: step k joins the table of 2^k-th ancestors with the pairs found so
far (distances up to 2^k), which yields every pair up to distance 2^(k+1) and,
among them, the next table of ancestors. A tree of depth D needs about
log2(D) joins instead of D, and every join's output is exactly the new pairs.
Each step is written as a Parquet table in the shared checkpoint folder, which
cuts the lineage, lets a lost executor recompute only the current step, and
gives adaptive execution exact sizes to plan the next join with; its row
counts are observed during that write.

Dirty trees are handled exactly:

* a parent id that is not a node ends the chain (an orphan);
* chains that run into a cycle never end, so doubling stops as soon as only
  such nodes are left (the 2^k-th ancestor table stops shrinking), and their
  ancestors are found by a step-wise walk that drops each pair the node has
  already reached, so every node of a cycle is listed once, itself included.

Depths and paths are derived from the closure with joins and partial
aggregations; no group holds more than one node's ancestors. Where only the
nearest of something up the tree is wanted, :func:`climb` finds it with one row
per node instead of one per ancestor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgspark.session import materialize, materialize_counted

# Doubling iterations before giving up; 2^62 levels is beyond any real tree.
_MAX_DOUBLINGS = 62


class HierarchyTooDeep(ValueError):
    """Raised when a tree is deeper than the configured limit."""


@dataclass
class Closure:
    """Ancestor pairs of a node table.

    ``pairs``: (node, ancestor, distance) with distance >= 1, one row per pair at
    the least distance. ``cycle_nodes``: (node) for nodes whose chain runs into
    a cycle. ``nodes``: (node, parent) as given.
    """

    pairs: DataFrame
    cycle_nodes: DataFrame
    nodes: DataFrame
    # An upper bound of the distances of nodes whose chain ends (exact without cycles).
    max_distance: int = 0

    def with_self(self) -> DataFrame:
        """The pairs plus (node, node, 0) for every node."""
        own = self.nodes.select("node", F.col("node").alias("ancestor"), F.lit(0).alias("distance"))
        return self.pairs.unionByName(own)


def _write_counted(df: DataFrame, name: str, counts: dict[str, Column]) -> tuple[DataFrame, dict]:
    return materialize_counted(df, name, counts)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ancestor_closure(nodes: DataFrame, id_col: str = "unit_id", parent_col: str = "parent_id") -> Closure:
    """Every node paired with each ancestor reached by following parents, with the least distance.

    A step to a parent id absent from ``nodes`` ends the chain; NULL parents are roots.
    Node ids are expected to be unique. Each doubling step is one job: the new
    jump table and the new pairs are written together, and their row counts
    are observed during that write.
    """
    base = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent")).where(F.col("node").isNotNull())
    present = base.select(F.col("node").alias("parent")).distinct()
    edges, seen = _write_counted(
        base.where(F.col("parent").isNotNull()).join(present, "parent", "left_semi").select("node", F.col("parent").alias("hop")),
        "closure-edges",
        {"rows": F.count(F.lit(1))},
    )
    own = base.select("node", F.col("node").alias("ancestor"), F.lit(0).alias("distance"))

    # pieces hold the pairs found so far, distances 1 .. span; jump holds those at exactly span.
    # Joining jump with the pairs gives every pair at distance span+1 .. 2*span in one join,
    # and the new pairs at distance 2*span are the next jump table.
    pieces = [edges.select("node", F.col("hop").alias("ancestor"), F.lit(1).alias("distance"))]
    jump, jump_rows, span = edges, seen["rows"], 1
    cycle_nodes = None
    max_distance = 1 if jump_rows else 0
    for _ in range(_MAX_DOUBLINGS):
        if jump_rows == 0:
            break
        known = _union(pieces).select(F.col("node").alias("via"), F.col("ancestor").alias("far"), F.col("distance").alias("rest"))
        fresh = jump.join(known, F.col("hop") == F.col("via")).select(
            "node", F.col("far").alias("ancestor"), (F.col("rest") + F.lit(span)).cast("int").alias("distance")
        )
        written, seen = _write_counted(
            fresh,
            "closure-step",
            {
                "jumps": F.count_if(F.col("distance") == F.lit(2 * span)),
                "pairs": F.count(F.lit(1)),
                "far": F.max("distance"),
            },
        )
        doubled = written.where(F.col("distance") == F.lit(2 * span)).select("node", F.col("ancestor").alias("hop"))
        if seen["jumps"] == jump_rows:
            # Only nodes whose chain never ends are left: they lead into a cycle.
            # Their pairs are listed exactly by the walk below.
            cycle_nodes = doubled.select("node").distinct()
            break
        if seen["pairs"]:
            pieces.append(written)
            max_distance = max(max_distance, seen["far"] or 0)
        jump, jump_rows, span = doubled, seen["jumps"], span * 2

    pairs = _union(pieces)
    if cycle_nodes is None:
        return Closure(pairs=pairs, cycle_nodes=base.select("node").limit(0), nodes=base, max_distance=max_distance)

    cycle_nodes = materialize(cycle_nodes, "closure-cycles")
    pairs = pairs.join(cycle_nodes, "node", "left_anti").unionByName(_walk_cycles(edges, cycle_nodes))
    return Closure(pairs=pairs, cycle_nodes=cycle_nodes, nodes=base, max_distance=max_distance)


def _walk_cycles(edges: DataFrame, cycle_nodes: DataFrame) -> DataFrame:
    """Ancestors of nodes that lead into a cycle: one step (one job) at a time, each pair once."""
    cyc_edges = materialize(edges.join(cycle_nodes, "node", "left_semi"), "closure-cycle-edges")
    frontier = cyc_edges.select("node", F.col("hop").alias("ancestor"), F.lit(1).alias("distance"))
    found = [frontier]
    while True:
        step = (
            frontier.join(
                cyc_edges.select(F.col("node").alias("via"), F.col("hop").alias("far")), F.col("ancestor") == F.col("via")
            )
            .select("node", F.col("far").alias("ancestor"), (F.col("distance") + 1).cast("int").alias("distance"))
            .join(_union(found).select("node", "ancestor"), ["node", "ancestor"], "left_anti")
        )
        step, seen = _write_counted(step, "closure-cycle-step", {"rows": F.count(F.lit(1))})
        if seen["rows"] == 0:
            return _union(found)
        found.append(step)
        frontier = step


def rooted_nodes(closure: Closure) -> DataFrame:
    """(node, top, depth) for nodes whose chain reaches a root: the root and the distance to it.

    A node is rooted exactly when one of its ancestors (or itself) has no
    parent, so this is a join of the closure with the roots.
    """
    roots = closure.nodes.where(F.col("parent").isNull()).select(F.col("node").alias("ancestor"))
    return closure.with_self().join(roots, "ancestor").select(
        "node", F.col("ancestor").alias("top"), F.col("distance").cast("int").alias("depth")
    )


def node_status(closure: Closure) -> DataFrame:
    """(node, kind, top, depth): kind 'root' when the chain reaches a NULL parent, 'orphan' when
    it ends at a missing parent, 'cycle' when it never ends. For rooted nodes ``top`` is the
    root and ``depth`` the distance to it; both are NULL otherwise.

    A node is rooted exactly when one of its ancestors (or itself) has no parent, so rooted
    nodes come from joining the closure with the roots, without grouping all pairs.
    """
    rooted = rooted_nodes(closure).select("node", F.lit("root").alias("kind"), "top", "depth")
    cycles = closure.cycle_nodes.select(
        "node", F.lit("cycle").alias("kind"), F.lit(None).cast("bigint").alias("top"), F.lit(None).cast("int").alias("depth")
    )
    orphans = (
        closure.nodes.select("node")
        .join(rooted.select("node"), "node", "left_anti")
        .join(closure.cycle_nodes, "node", "left_anti")
        .select("node", F.lit("orphan").alias("kind"), F.lit(None).cast("bigint").alias("top"), F.lit(None).cast("int").alias("depth"))
    )
    return rooted.unionByName(cycles).unionByName(orphans)


def climb(nodes: DataFrame, merge: Callable[[int], dict[str, Column]], keep_hop: bool = False) -> DataFrame:
    """Gathers facts about each node's chain of parents with one row per node, doubling the reach in each step.

    ``nodes`` holds node, parent and facts about the node alone. ``merge(span)`` says how a node's facts, which
    cover the ``span`` nearest places of its chain (its own included), join those of the node ``span`` steps up,
    named ``far_<fact>``. Returns node and the facts about the whole chain, which ends at a NULL or missing parent;
    the chain of a node that leads into a cycle goes round it at least once. Repeated rows of a node count once,
    and of several parents the least is followed. With ``keep_hop``, the column hop holds a node of that cycle, and every
    node of a cycle is the hop of one; it is NULL where the chain ends.
    """
    facts = [c for c in nodes.columns if c not in ("node", "parent")]
    once = nodes.where(F.col("node").isNotNull()).groupBy("node").agg(F.min_by(F.struct("parent", *facts), F.struct(F.col("parent").isNull(), "parent")).alias("row"))
    once = once.select("node", "row.*")
    present = nodes.select(F.col("node").alias("parent"), F.col("node").alias("hop")).distinct()
    alive = {"alive": F.count("hop")}
    state, seen = materialize_counted(once.join(present, "parent", "left").select("node", "hop", *facts), "climb", alive)
    span, before = 1, None
    # Each step finishes some of the chains that end. Once none is left but those that lead into a cycle, no chain
    # has more places than there are such nodes.
    while seen["alive"] and not (seen["alive"] == before and span > before):
        far = state.select(F.col("node").alias("hop"), F.col("hop").alias("far_hop"), *[F.col(c).alias(f"far_{c}") for c in facts])
        merged = [value.alias(name) for name, value in merge(span).items()]
        before = seen["alive"]
        state, seen = materialize_counted(state.join(far, "hop", "left").select("node", F.col("far_hop").alias("hop"), *merged), "climb", alive)
        span *= 2
    return state if keep_hop else state.drop("hop")


def inherit_down(
    nodes: DataFrame,
    own_values: DataFrame,
    id_col: str = "unit_id",
    parent_col: str = "parent_id",
    value_col: str = "value",
    max_depth: int | None = None,
) -> DataFrame:
    """Each node reachable from a root gets its own values, else all values of its nearest ancestor that has any.

    ``own_values`` holds (id_col, value_col) rows; NULL values do not count.
    Returns distinct (id_col, value_col) rows, value NULL when nothing up the
    chain has a value. Nodes that cannot be reached from a root (orphans,
    cycles, children of nodes not in ``nodes``) are absent.
    Raises :class:`HierarchyTooDeep` when a reachable node lies more than
    ``max_depth`` levels below its root.
    """
    values = own_values.select(F.col(id_col).alias("donor"), F.col(value_col).alias("value")).where(F.col("value").isNotNull())
    donors = values.select(F.col("donor").alias("node"), F.col("donor")).distinct()
    base = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent")).join(donors, "node", "left")
    reached = climb(
        base.withColumn("depth", F.when(F.col("parent").isNull(), 0)),
        lambda span: {"donor": F.coalesce("donor", "far_donor"), "depth": F.coalesce(F.col("depth"), F.col("far_depth") + span)},
    ).where(F.col("depth").isNotNull())
    if max_depth is not None:
        deepest = reached.agg(F.max("depth").alias("d")).first()["d"]
        if deepest is not None and deepest > max_depth:
            raise HierarchyTooDeep(f"tree depth {deepest} exceeds the limit of {max_depth} levels")
    return reached.join(values, "donor", "left").select(F.col("node").alias(id_col), "value").withColumnRenamed("value", value_col).distinct()


def rebuilt_paths(closure: Closure, names: DataFrame, sep: str = "\\") -> DataFrame:
    """(node, rebuilt_path): names from the root down to the node joined by ``sep``, for rooted nodes.

    Each node's ancestors are at most the tree's depth, so one node's list is
    small; rooted nodes are kept by a join on one row per node at the end.
    """
    labelled = closure.with_self().join(names.select(F.col("node").alias("ancestor"), F.col("name")), "ancestor")
    paths = labelled.groupBy("node").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("distance", "name")), asc=False),
                lambda s: s["name"],
            ),
            sep,
        ).alias("rebuilt_path")
    )
    return paths.join(rooted_nodes(closure).select("node"), "node")


def label_with_parent(units: DataFrame, sep: str = "\\") -> DataFrame:
    """Each unit with its parent's name and the label ``\\..\\parent\\unit`` (NULL without a parent)."""
    parents = units.select(F.col("unit_id").alias("parent_id"), F.col("name").alias("parent_name"))
    return units.join(parents, "parent_id", "left").select(
        "unit_id",
        "parent_id",
        "name",
        "parent_name",
        F.concat(F.lit(f"{sep}..{sep}"), F.col("parent_name"), F.lit(sep), F.col("name")).alias("label"),
    )
