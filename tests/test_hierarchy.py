"""Tree closure and inheritance against brute-force walks, plus the edge cases of dirty trees."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from builders import frame
from orgspark.config import ScopeConfig
from orgspark.operators import hierarchy as H
from orgspark.plans import units as U


def brute_ancestors(parent: dict[int, int | None]) -> set[tuple[int, int, int]]:
    out = set()
    for node in parent:
        seen = {}
        cur, d = parent[node], 1
        while cur is not None and cur in parent and cur not in seen:
            seen[cur] = d
            cur, d = parent[cur], d + 1
        out |= {(node, a, dist) for a, dist in seen.items()}
    return out


def brute_kind(parent: dict[int, int | None], node: int) -> str:
    seen = set()
    cur = node
    while True:
        if cur in seen:
            return "cycle"
        seen.add(cur)
        p = parent[cur]
        if p is None:
            return "root"
        if p not in parent:
            return "orphan"
        cur = p


def random_forest(seed: int, n: int = 120) -> dict[int, int | None]:
    rng = random.Random(seed)
    parent: dict[int, int | None] = {}
    for i in range(1, n + 1):
        r = rng.random()
        if i < 4 or r < 0.03:
            parent[i] = None
        elif r < 0.06:
            parent[i] = 10_000 + i  # missing parent: an orphan chain starts here
        elif r < 0.08:
            parent[i] = i  # self-parent
        else:
            parent[i] = rng.randint(max(1, i - 15), i - 1)
    # a three-node cycle with a tail hanging below it
    parent.update({n + 1: n + 3, n + 2: n + 1, n + 3: n + 2, n + 4: n + 3, n + 5: n + 4})
    return parent


def units_of(spark, parent):
    return spark.createDataFrame(list(parent.items()), "unit_id bigint, parent_id bigint")


@pytest.mark.parametrize("seed", [1, 2])
def test_closure_equals_walk(spark, seed):
    parent = random_forest(seed)
    got = {tuple(r) for r in H.ancestor_closure(units_of(spark, parent)).pairs.collect()}
    assert got == brute_ancestors(parent)


def test_closure_ignores_input_partitioning(spark):
    parent = random_forest(3)
    a = H.ancestor_closure(units_of(spark, parent)).pairs
    b = H.ancestor_closure(units_of(spark, parent).repartition(7, "parent_id")).pairs
    assert sorted(a.collect()) == sorted(b.collect())


def test_status_kinds(spark):
    parent = random_forest(4)
    status = {r.node: r.kind for r in H.node_status(H.ancestor_closure(units_of(spark, parent))).collect()}
    assert status == {n: brute_kind(parent, n) for n in parent}


def test_cycle_members_list_themselves(spark):
    parent = {1: 2, 2: 1, 3: 3, 4: 1}
    pairs = {tuple(r) for r in H.ancestor_closure(units_of(spark, parent)).pairs.collect()}
    assert pairs == {(1, 2, 1), (1, 1, 2), (2, 1, 1), (2, 2, 2), (3, 3, 1), (4, 1, 1), (4, 2, 2)}


def brute_inherit(parent, own):
    """Reachable from a root: own values, else the nearest ancestor's."""
    out = set()
    for node in parent:
        if brute_kind(parent, node) != "root":
            continue
        cur = node
        while cur is not None and not own.get(cur):
            cur = parent[cur]
        vals = own.get(cur, []) if cur is not None else []
        out |= {(node, v) for v in vals} if vals else {(node, None)}
    return out


@pytest.mark.parametrize("seed", [5, 6])
def test_inherit_down_equals_walk(spark, seed):
    rng = random.Random(seed)
    parent = random_forest(seed)
    own = {n: rng.sample(range(900, 905), rng.choice([1, 1, 2])) for n in parent if rng.random() < 0.15}
    values = spark.createDataFrame([(n, v) for n, vs in own.items() for v in vs], "unit_id bigint, value bigint")
    got = {tuple(r) for r in H.inherit_down(units_of(spark, parent), values).collect()}
    assert got == brute_inherit(parent, own)


def _units(spark, rows):
    return frame(spark, "org_units", rows)


def _unit(uid, parent, name, path, level="Unit level"):
    return {"unit_id": uid, "parent_id": parent, "name": name, "path": path, "level_title": level}


def test_depth_limit(spark):
    rows, path = [], "Northvale Municipality"
    rows.append(_unit(1, None, "Northvale Municipality", path))
    for i in range(2, 104):
        path = f"{path}\\u{i}"
        rows.append(_unit(i, i - 1, f"u{i}", path))
    units = _units(spark, rows)
    links = frame(spark, "unit_links", [{"unit1_id": 1, "unit2_id": 500}])
    with pytest.raises(H.HierarchyTooDeep):
        U.committee_inheritance(units, links, ScopeConfig(max_depth=100)).collect()
    ok = U.committee_inheritance(units, links, ScopeConfig(max_depth=102)).collect()
    assert {r.committee_id for r in ok} == {500}


def test_forward_links_win_and_out_of_scope_cuts_subtree(spark):
    root = "Northvale Municipality"
    units = _units(
        spark,
        [
            _unit(1, None, root, root),
            _unit(2, 1, "a", f"{root}\\a"),
            _unit(3, 2, "b", f"{root}\\a\\b", level="Section level"),
            _unit(4, 3, "c", f"{root}\\a\\b\\c"),
            _unit(5, 1, "d", f"{root}\\d"),
            _unit(6, 99, "orphan", f"{root}\\x\\orphan"),
            _unit(7, 8, "cy1", f"{root}\\cy1"),
            _unit(8, 7, "cy2", f"{root}\\cy2"),
        ],
    )
    links = frame(
        spark,
        "unit_links",
        [
            {"unit1_id": 2, "unit2_id": 100},
            {"unit1_id": 2, "unit2_id": 101},
            {"unit1_id": 102, "unit2_id": 2},
            {"unit1_id": 103, "unit2_id": 2},
            {"unit1_id": 104, "unit2_id": 5},
        ],
    )
    scope = ScopeConfig()
    related = sorted((r.unit_id, r.committee_id) for r in U.related_units(units, links, scope).where("unit_id = 2").collect())
    assert related == [(2, 100), (2, 100), (2, 101), (2, 101)]
    got = {(r.unit_id, r.committee_id) for r in U.committee_inheritance(units, links, scope).collect()}
    # Unit 3 is out of scope, so 4 is cut off; 6 is an orphan and 7, 8 a cycle;
    # unit 5 has only a reverse link, and the root has none.
    assert got == {(1, None), (2, 100), (2, 101), (5, 104)}


def test_headcount_rollup_counts_subtrees(spark):
    units = _units(
        spark,
        [_unit(1, None, "r", "r"), _unit(2, 1, "a", "r\\a"), _unit(3, 2, "b", "r\\a\\b"), _unit(4, 77, "o", "o")],
    )
    eng = frame(
        spark,
        "engagements",
        [
            {"engagement_id": 1, "person_id": 10, "unit_id": 3},
            {"engagement_id": 2, "person_id": 10, "unit_id": 2},
            {"engagement_id": 3, "person_id": 11, "unit_id": 1},
            {"engagement_id": 4, "person_id": 12, "unit_id": 4},
        ],
    )
    got = {tuple(r) for r in U.unit_headcount_rollup(units, eng).collect()}
    assert got == {(1, 1, 3, 2), (2, 1, 2, 1), (3, 1, 1, 1)}


def test_path_check_uses_names_from_the_root(spark):
    units = _units(spark, [_unit(1, None, "R", "R"), _unit(2, 1, "A", "R\\A"), _unit(3, 2, "B", "R\\X\\B"), _unit(4, 2, "C", None)])
    got = {tuple(r) for r in U.unit_path_check(units).collect()}
    assert got == {(3, "R\\X\\B", "R\\A\\B"), (4, None, "R\\A\\C")}
    assert U.unit_path_check(units).where(F.col("unit_id") == 2).count() == 0


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    import os

    from orgspark.session import scratch_scope

    parent = {1: None, 2: 1, 3: 2}
    out = str(tmp_path / "result")
    with scratch_scope(spark) as made:
        H.ancestor_closure(units_of(spark, parent)).pairs.write.parquet(out)
        assert made and all(os.path.exists(p.replace("file:", "")) for p in made)
    assert not any(os.path.exists(p.replace("file:", "")) for p in made)
    assert spark.read.parquet(out).count() == 3


def test_scratch_scopes_are_per_thread(spark):
    import threading

    from orgspark.session import scratch_scope, track

    seen = []
    with scratch_scope(spark) as made:
        worker = threading.Thread(target=lambda: seen.append(track("file:/nonexistent/other-thread")))
        worker.start()
        worker.join()
        track("file:/nonexistent/this-thread")
    assert made == ["file:/nonexistent/this-thread"] and seen == ["file:/nonexistent/other-thread"]
