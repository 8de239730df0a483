"""Two extracts compared: versions that add up to the extracts, turnover by brute force, and the changes of the directory."""

from __future__ import annotations

import datetime as dt
import random

from builders import frame, write_tables
from orgspark import jobs
from orgspark.operators import versions as V
from orgspark.plans import staffing as T
from orgspark.sources.tables import SCHEMAS

KIND = SCHEMAS["engagements"]
DAYS = [dt.date(2026, 1, d) for d in (1, 2, 5)]


def extract(spark, rows):
    return frame(spark, "engagements", [{"engagement_id": i, "person_id": p, "unit_id": u, "note": n} for i, p, u, n in rows])


FIRST = [(1, 1, 10, None), (2, 2, 10, ""), (3, 3, 10, "a"), (4, 4, 10, "a")]
SECOND = [(1, 1, 10, None), (2, 2, 10, None), (3, 3, 10, "A"), (5, 5, 10, "a"), (5, 5, 10, "a")]


def key(row):
    return tuple((x is not None, x) for x in row)


def rows_of(spark, store, until=None):
    rows = V.read_versions(spark, store, KIND, until).collect()
    return sorted(((r.engagement_id, r.note, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows), key=key)


AFTER_SECOND = sorted([(1, None, 1, None), (2, "", 1, 2), (2, None, 2, None), (3, "a", 1, 2), (3, "A", 2, None), (4, "a", 1, 2), (5, "a", 2, None)], key=key)


def test_versions_follow_the_extracts(spark, tmp_path):
    store = str(tmp_path / "store")
    assert rows_of(spark, store) == []
    V.update_versions(extract(spark, FIRST), store, DAYS[0])
    V.update_versions(extract(spark, SECOND), store, DAYS[1])
    assert rows_of(spark, store) == AFTER_SECOND
    # The same extract again, on its day or later, changes nothing.
    V.update_versions(extract(spark, SECOND), store, DAYS[1])
    assert rows_of(spark, store) == AFTER_SECOND
    V.update_versions(extract(spark, SECOND), store, DAYS[2])
    assert rows_of(spark, store) == AFTER_SECOND
    # A corrected extract of that day replaces what the wrong one did.
    V.update_versions(extract(spark, FIRST), store, DAYS[2])
    V.update_versions(extract(spark, SECOND), store, DAYS[2])
    assert rows_of(spark, store) == AFTER_SECOND
    # A version that returns is a new one, and the earlier state can still be read.
    V.update_versions(extract(spark, [(4, 4, 10, "a")]), store, dt.date(2026, 1, 7))
    assert [r for r in rows_of(spark, store) if r[0] == 4] == [(4, "a", 1, 2), (4, "a", 7, None)]
    assert rows_of(spark, store, DAYS[1]) == AFTER_SECOND


def test_job_keeps_its_history(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    first = sorted(map(str, jobs.engagement_history_update(spark, sf0001, store=store).collect()))
    assert sorted(map(str, jobs.engagement_history_update(spark, sf0001, store=store).collect())) == first


def test_turnover_equals_counting_by_unit(spark):
    """A random forest with orphans and a cycle, engagements on unknown units, and moves inside and between trees."""
    rng = random.Random(3)
    parents = {0: None, 1: None} | {i: rng.randrange(i) for i in range(2, 40)} | {40: 99, 41: 40, 42: 43, 43: 42, 44: 42}
    above = {}
    for u in parents:
        chain, at = [], u
        while at in parents and at not in chain:
            chain.append(at)
            at = parents[at]
        above[u] = set(chain)
    places = [*parents, 1000, 1001]
    old = {i: rng.choice(places) for i in range(300)}
    new = {i: rng.choice([u, rng.choice(places)]) for i, u in old.items() if rng.random() < 0.8} | {i: rng.choice(places) for i in range(300, 380)}
    units = frame(spark, "org_units", [{"unit_id": u, "parent_id": p, "name": str(u)} for u, p in parents.items()])
    tables = [extract(spark, [(i, i, u, None) for i, u in side.items()]) for side in (old, new)]
    got = {r.unit_id: tuple(r)[1:] for r in T.engagement_turnover(units, *tables).collect()}
    assert set(got) == set(range(40))
    for u, row in got.items():
        was, now = ({i for i, place in side.items() if u in above.get(place, ())} for side in (old, new))
        kept = set(old) & set(new)
        assert row == (len(was), len(now - set(old)), len(was - set(new)), len((now - was) & kept), len((was - now) & kept), len(now))
        assert row[5] == row[0] + row[1] - row[2] + row[3] - row[4]


def test_unchanged_directory_gives_no_changes(spark, tmp_path):
    people = [{"person_id": i, "given": f"g{i}", "family": "f"} for i in range(4)]
    units = [{"unit_id": 1, "name": "top", "path": "Northvale Municipality"}, {"unit_id": 2, "parent_id": 1, "name": "b", "path": "Northvale Municipality\\b"}]
    row = lambda i, **more: {"engagement_id": i, "person_id": i, "unit_id": 1, "type_title": "Monthly", "is_primary": True} | more
    tables = {"persons": people, "org_units": units, "engagements_earlier": [row(0), row(1), row(2)]}
    same = write_tables(spark, str(tmp_path / "same"), tables | {"engagements": [row(0, note="new"), row(1), row(2)]})
    assert jobs.staff_directory_changes(spark, same).collect() == []
    other = write_tables(spark, str(tmp_path / "other"), tables | {"engagements": [row(0), row(1, unit_id=2), row(3)]})
    got = {r.person_id: (r.change, r.given, r.engagements and r.engagements[0].unit_id) for r in jobs.staff_directory_changes(spark, other).collect()}
    assert got == {1: ("changed", "g1", 2), 2: ("removed", None, None), 3: ("added", "g3", 1)}
