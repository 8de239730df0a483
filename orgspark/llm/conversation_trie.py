"""Prefix trie of conversations: where they begin alike, where they part, and what sharing their beginnings saves.

Equal conversations are counted first. The different ones are put in order by ranges, so that each task has a shard of
neighbours, and are packed block by block into double-array tries: a child's slot is BASE of its parent plus the number
of its turn, and CHECK of that slot names the parent. Only the nodes along the first and the last conversation of a
block can go on in other blocks. They stay open and are packed once more with those of all other blocks, in fewer blocks
each time, until a single block is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgspark.session import materialize, materialize_counted

# Turns, and at least so many different conversations, that one trie holds.
BLOCK_TURNS = 50_000
LEAST_PATHS = 16
# Free slots tried for a node with several children before they go to the end.
TRIES = 64
NO_MEMBER = np.iinfo(np.int64).max
SUMS = ("members", "children", "leaves", "saved")
PATH = "path array<binary>, sizes array<long>, start int, first array<long>, members array<long>, children array<long>, leaves array<long>, saved array<long>, ends array<string>"
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, key binary, parent_key binary"
NO_ENDS = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """A trie over sequences of small whole numbers in two arrays; the root is slot 0."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray) -> None:
        """Packs the sequences that ``offsets`` delimits in ``codes``, level by level."""
        self.base, self.check, self.used = np.zeros(16, np.int64), np.full(16, -1, np.int64), 1
        self.check[0] = 0
        self.levels = [np.zeros(1, np.int64)]
        lengths, n_codes = np.diff(offsets), int(codes.max(initial=0)) + 1
        state = np.zeros(len(lengths), np.int64)
        for depth in range(int(lengths.max(initial=0))):
            rows = np.flatnonzero(lengths > depth)
            steps, inverse = np.unique(state[rows] * n_codes + codes[offsets[rows] + depth], return_inverse=True)
            parents, turns = np.divmod(steps, n_codes)
            begins = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            counts = np.diff(np.append(begins, len(parents)))
            for first, n in zip(begins[counts > 1], counts[counts > 1]):
                self._place(parents[first], turns[first : first + n])
            single = begins[counts == 1]
            slots = self._free(len(single))
            self.base[parents[single]] = slots - turns[single]
            self.check[slots] = parents[single]
            slots = self.base[parents] + turns
            self.levels.append(slots)
            state[rows] = slots[inverse]

    def _reach(self, end: int) -> None:
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))
        self.used = max(self.used, end)

    def _free(self, n: int) -> np.ndarray:
        """The first ``n`` free slots."""
        found = np.flatnonzero(self.check[: self.used] < 0)[:n]
        end = self.used
        self._reach(end + n - len(found))
        return np.append(found, np.arange(end, end + n - len(found)))

    def _place(self, parent: int, turns: np.ndarray) -> None:
        """Finds a base from which the slots of all ``turns`` are free."""
        for slot in [*self._free_near(), self.used]:
            slots = slot + turns - turns[0]
            inside = slots[slots < self.used]
            if (self.check[inside] < 0).all():
                break
        self._reach(int(slots[-1]) + 1)
        self.base[parent] = slot - turns[0]
        self.check[slots] = parent

    def _free_near(self) -> list[int]:
        tail = max(0, self.used - 16 * TRIES)
        return (np.flatnonzero(self.check[tail : self.used] < 0)[:TRIES] + tail).tolist()

    def walk(self, codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Follows all sequences at once: for each depth, the sequences that reach it and their slots."""
        lengths = np.diff(offsets)
        rows, slots = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        yield rows, slots
        for depth in range(int(lengths.max(initial=0))):
            on = lengths[rows] > depth
            rows, above = rows[on], slots[on]
            slots = self.base[above] + codes[offsets[rows] + depth]
            if (slots < 0).any() or (slots >= self.used).any() or (self.check[slots] != above).any():
                raise KeyError("a sequence is not in the trie")
            yield rows, slots


@dataclass
class Path:
    """A conversation's turns, with what is known of the nodes along it from depth ``start`` on, each node's own share."""

    turns: list[bytes]
    sizes: list[int]
    start: int
    first: list[int]
    sums: list[list[int]]
    ends: list[str | None]


@dataclass
class Output:
    nodes: dict[str, list] = field(default_factory=lambda: {c.split()[0]: [] for c in NODE.split(", ")})
    open: list[Path] = field(default_factory=list)


def _keys(turns: list[bytes]) -> list[bytes]:
    """A key for every node along a path."""
    digest, keys = hashlib.md5(usedforsecurity=False), [b""]
    for turn in turns:
        digest.update(turn)
        keys.append(digest.digest())
    return keys


def pack(paths: list[Path], again: bool, last: bool) -> Output:
    """The finished nodes of one block of ordered paths, and the paths whose nodes are still open (none if ``last``).

    With ``again``, the paths come from earlier blocks, whose nodes refer to those of this one by their keys.
    """
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(t, len(numbers)) for p in paths for t in p.turns], np.int64)
    offsets = np.array([0, *accumulate(len(p.turns) for p in paths)], np.int64)
    sizes = np.array([s for p in paths for s in p.sizes], np.int64)
    starts = np.array([p.start for p in paths], np.int64)
    values = np.array([0, *accumulate(len(p.first) for p in paths)], np.int64)
    own_first = np.array([v for p in paths for v in p.first], np.int64)
    own_sums = np.array([[v for p in paths for v in p.sums[k]] for k in range(len(SUMS))], np.int64)
    own_ends = [e for p in paths for e in p.ends]

    trie = DoubleArray(codes, offsets)
    n = trie.used
    first, size, depths = np.full(n, NO_MEMBER), np.zeros(n, np.int64), np.zeros(n, np.int64)
    sums, ends, is_open = np.zeros((len(SUMS), n), np.int64), np.full(n, -1, np.int64), np.zeros(n, bool)
    borders: dict[int, list[int]] = {0: [], len(paths) - 1: []}
    keys: dict[int, bytes] = {}
    path_keys = {i: _keys(p.turns) for i, p in enumerate(paths)} if again else {} if last else {i: _keys(paths[i].turns) for i in borders}
    for depth, (rows, slots) in enumerate(trie.walk(codes, offsets)):
        if depth:
            size[slots] = sizes[offsets[rows] + depth - 1]
            depths[slots] = depth
        own = starts[rows] <= depth
        at, to = values[rows[own]] + depth - starts[rows[own]], slots[own]
        np.minimum.at(first, to, own_first[at])
        for k in range(len(SUMS)):
            np.add.at(sums[k], to, own_sums[k, at])
        for i, slot in zip(at.tolist(), to.tolist()):
            if own_ends[i] is not None:
                ends[slot] = i
        reached = dict(zip(rows.tolist(), slots.tolist())) if again else {i: int(slots[k]) for i in borders if (k := np.searchsorted(rows, i)) < len(rows) and rows[k] == i}
        for i, slot in reached.items():
            if i in borders and not last:
                borders[i].append(slot)
                is_open[slot] = True
            if i in path_keys:
                keys[slot] = path_keys[i][depth]

    members, children, leaves, saved = sums
    for slots in reversed(trie.levels):
        done = slots[~is_open[slots]]
        leaves[done] += children[done] == 0
        saved[done] += (members[done] - 1) * size[done]
        up = done[done > 0]
        above = trie.check[up]
        np.minimum.at(first, above, first[up])
        for total, part in ((members, members[up]), (children, 1), (leaves, leaves[up]), (saved, saved[up])):
            np.add.at(total, above, part)
    out = Output()
    done = np.concatenate(trie.levels)
    done = done[~is_open[done]]
    above = trie.check[done]
    below_open = is_open[above] & (done > 0)
    columns = out.nodes
    columns["conv_id"], columns["depth"] = first[done], depths[done]
    columns["parent_conv_id"] = [None if root or outside else f for root, outside, f in zip((done == 0).tolist(), below_open.tolist(), first[above].tolist())]
    for name, value in zip(("n_convs", "n_children", "n_leaves", "saved_tokens"), sums):
        columns[name] = value[done]
    columns["ends_sha256"] = [own_ends[i] if i >= 0 else NO_ENDS for i in ends[done].tolist()]
    columns["key"] = [keys[s] for s in done.tolist()] if again else [None] * len(done)
    columns["parent_key"] = [keys[a] if o else None for a, o in zip(above.tolist(), below_open.tolist())]
    if not last:
        # Nodes that the first and the last path have in common go with the first.
        common = sum(a == b for a, b in zip(borders[0], borders[len(paths) - 1]))
        for i, slots in borders.items():
            start = common if i else 0
            at = slots[start:]
            out.open.append(
                Path(paths[i].turns, paths[i].sizes, start, first[at].tolist(), [s[at].tolist() for s in sums], [own_ends[ends[s]] if ends[s] >= 0 else None for s in at])
            )
    return out


def _batch(out: Output) -> pa.RecordBatch:
    """Finished nodes and open paths in one batch, each with the other's columns empty."""
    n, paths = len(out.nodes["conv_id"]), out.open
    kinds = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    columns, names = [], []
    for name, kind in (c.split() for c in NODE.split(", ")):
        columns.append(pa.concat_arrays([pa.array(out.nodes[name], kinds[kind]), pa.nulls(len(paths), kinds[kind])]))
        names.append(name)
    values = [[p.turns for p in paths], [p.sizes for p in paths], [p.start for p in paths], [p.first for p in paths]]
    values += [[p.sums[k] for p in paths] for k in range(len(SUMS))] + [[p.ends for p in paths]]
    for (name, kind), value in zip((c.split() for c in PATH.split(", ")), values):
        kind = pa.list_(kinds[kind[6:-1]]) if kind.startswith("array") else kinds[kind]
        columns.append(pa.concat_arrays([pa.nulls(n, kind), pa.array(value, kind)]))
        names.append(name)
    return pa.RecordBatch.from_arrays(columns, names=names)


def _packed(paths: DataFrame, groups: bool, last: bool) -> DataFrame:
    """Packs ordered paths block by block.

    With ``groups``, they are groups of equal conversations, of which a large one comes in several successive rows.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
        path, digest = None, hashlib.sha256()
        for batch in batches:
            for turns, sizes, first, members, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if path and path.turns == turns:
                    path.sums[0][0] += members
                    digest.update(b",")
                else:
                    if path:
                        path.ends = [digest.hexdigest()]
                        yield path
                    path, digest = Path(turns, sizes, len(turns), [first], [[members], [0], [0], [0]], []), hashlib.sha256()
                digest.update(ids.encode())
        if path:
            path.ends = [digest.hexdigest()]
            yield path

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
        for batch in batches:
            for turns, sizes, start, first, *sums, ends in zip(*(c.to_pylist() for c in batch.columns)):
                yield Path(turns, sizes, start, first, sums, ends)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, turns = [], 0
        for path in (counted if groups else opened)(batches):
            if not last and turns >= BLOCK_TURNS and len(block) >= LEAST_PATHS:
                yield _batch(pack(block, not groups, last))
                block, turns = [], 0
            block.append(path)
            turns += len(path.turns)
        if block:
            yield _batch(pack(block, not groups, last))

    return paths.mapInArrow(work, f"{NODE}, {PATH}")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix trie of ``turns`` (conv_id, turn, role, text), other columns being ignored.

    A node is a different sequence of first turns; the root has none. Conversations are ordered by turn, NULL first;
    turns with the same number are ordered by a hash of role and text, and repeated rows are turns of their own. NULL roles
    and texts count as empty, and rows without a conv_id are left out. ``conversations`` may name further ones that have
    no turns; they end at the root. Without any conversation there are no nodes.

    Returns, for each node, conv_id (its smallest member), depth, parent_conv_id (the parent's; NULL at the root),
    n_convs (members: the conversations that begin so), n_children, n_leaves (nodes without children from here down),
    saved_tokens (characters that need not be stored again for the second and further members, from here down) and
    ends_sha256 (of the joined ids of the conversations that end here). A conversation travels as one row of about 30
    bytes a turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    listed = F.sort_array(F.collect_list(F.struct("turn", turn.alias("id"), F.length(text).cast("long").alias("size"))))
    rows = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(listed.alias("turns"))
    if conversations is not None:
        every = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        rows = rows.join(every, "conv_id", "full").withColumn("turns", F.coalesce("turns", F.array().cast(rows.schema["turns"].dataType)))
    rows = rows.select(F.col("conv_id").cast("long"), F.col("turns.id").alias("path"), F.col("turns.size").alias("sizes"))
    # The ids of a large group of equal conversations are joined in parts, in ascending order.
    part = F.shiftright("conv_id", 12).alias("part")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    groups = rows.groupBy("path", part).agg(F.first("sizes").alias("sizes"), F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("members"), ids.alias("ids"))
    total = {"turns": F.sum(F.size("path")), "paths": F.count(F.lit(1))}
    left, seen = materialize_counted(groups, "equal-conversations", total)

    order, columns, found = ["path", "part"], ["path", "sizes", "first", "members", "ids"], []
    while seen["paths"]:
        last = (seen["turns"] or 0) <= BLOCK_TURNS or bool(found) and seen["paths"] <= 2 * LEAST_PATHS
        ranged = left.coalesce(1) if last else left.repartitionByRange(*order)
        packed = materialize(_packed(ranged.sortWithinPartitions(*order).select(*columns), not found, last), "packed-conversations")
        found.append(packed.where("conv_id IS NOT NULL").select(*[c.split()[0] for c in NODE.split(", ")]))
        columns = [c.split()[0] for c in PATH.split(", ")]
        order = ["path"]
        left = packed.where("path IS NOT NULL").select(*columns)
        seen = left.agg(*[c.alias(k) for k, c in total.items()]).first().asDict()
    nodes = found[0] if found else turns.sparkSession.createDataFrame([], NODE)
    for more in found[1:]:
        nodes = nodes.unionByName(more)
    if len(found) > 1:
        # What was open is a small part of all nodes, written as a table of its own.
        above = materialize(nodes.where("key IS NOT NULL").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")), "shared-nodes")
        nodes = nodes.join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
