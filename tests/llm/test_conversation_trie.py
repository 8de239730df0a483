"""The prefix trie against one kept in plain dictionaries. All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from orgspark.llm import conversation_trie as C


def plain_nodes(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}

    def below(p):
        return [p, *(x for q in children[p] for x in below(q))]

    out = []
    for p, ids in members.items():
        tree = below(p)
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(p))
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in tree if q)
        leaves = sum(not children[q] for q in tree)
        out.append((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), len(children[p]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    convs = {}
    for c in range(n):
        turns = [(rng.choice(["user", ""]), "ü" * rng.randint(0, 2)) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
        convs[c * 37 - 400] = turns
    copy = rng.choice(list(convs.values()))
    return convs | {90_000 + c * 3: copy for c in range(n // 3)}


def test_double_array_finds_what_it_holds():
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 7, 3000)
    offsets = np.append(0, np.cumsum(lengths))
    codes = rng.integers(0, 40, offsets[-1])
    trie = C.DoubleArray(codes, offsets)
    seen = {}
    for depth, (rows, slots) in enumerate(trie.walk(codes, offsets)):
        for r, s in zip(rows, slots):
            assert seen.setdefault(int(s), tuple(codes[offsets[r] : offsets[r] + depth])) == tuple(codes[offsets[r] : offsets[r] + depth])
    assert len(seen) == len(set(seen.values())) == int((trie.check >= 0).sum())
    with pytest.raises(KeyError):
        list(trie.walk(np.array([39, 39, 39, 39, 39, 39, 39, 39]), np.array([0, 8])))


@pytest.mark.parametrize("size", [1, 3, 20, 10**6])
def test_blocks_of_any_size_give_the_same_nodes(size):
    """Packs blocks, then the paths left open, until one block is left."""
    convs = made_up(2, 150)
    groups: dict[tuple, list[int]] = {}
    for c, turns in convs.items():
        groups.setdefault(tuple(f"{r}:{t}".encode() for r, t in turns), []).append(c)
    paths = []
    for p, ids in sorted(groups.items()):
        ends = hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
        paths.append(C.Path(list(p), [len(t.decode().split(":")[1]) for t in p], len(p), [min(ids)], [[len(ids)], [0], [0], [0]], [ends]))
    nodes, again = [], False
    while paths:
        last = again and size < 4 or len(paths) <= size
        blocks = [paths] if last else [paths[i : i + size] for i in range(0, len(paths), size)]
        made = [C.pack(b, again, last) for b in blocks]
        nodes += [dict(zip(m.nodes, row)) for m in made for row in zip(*m.nodes.values())]
        paths, again = sorted((p for m in made for p in m.open), key=lambda p: p.turns), True
    known = {n["key"]: n["conv_id"] for n in nodes if n["key"] is not None}
    got = [tuple(x if x is None or isinstance(x, str) else int(x) for x in (n["conv_id"], n["depth"], known[n["parent_key"]] if n["parent_key"] is not None else n["parent_conv_id"], *list(n.values())[3:8])) for n in nodes]
    assert sorted(got, key=str) == plain_nodes(convs)


def table(spark, convs):
    rows = [(c, i if i else None, r or None, t or None, 1) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path long")


@pytest.mark.parametrize("n", [1, 400])
def test_nodes_of_a_table(spark, n):
    convs = made_up(3, n)
    got = C.prefix_nodes(table(spark, convs), spark.createDataFrame([(c,) for c in convs] + [(None,)], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=str) == plain_nodes(convs)


def test_several_blocks(spark, monkeypatch):
    """Blocks are made in tasks; what they leave open is merged."""
    convs = made_up(4, 300)
    monkeypatch.setattr(C, "BLOCK_TURNS", 40)
    got = C.prefix_nodes(table(spark, convs), spark.createDataFrame([(c,) for c in convs], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=str) == plain_nodes(convs)


def test_empty_table_and_rows_without_id(spark):
    assert C.prefix_nodes(table(spark, {})).collect() == []
    odd = spark.createDataFrame([(None, 1, "user", "x"), (5, None, None, None), (5, None, None, None)], "conv_id long, turn long, role string, text string")
    assert sorted((r.depth, r.n_convs) for r in C.prefix_nodes(odd).collect()) == [(0, 1), (1, 1), (2, 1)]
