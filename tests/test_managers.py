"""Reporting lines, gaps and vacancies in small cases whose answer is counted by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random

from builders import frame
from orgspark.plans import managers as M

AS_OF = dt.date(2026, 3, 2)


def line(manager: dict, person: int) -> tuple:
    met = [person]
    while (following := manager.get(met[-1])) is not None and following not in met:
        met.append(following)
    circular = following is not None
    return len(met) - 1, circular, None if circular else met[-1]


def test_lines_equal_walking_them(spark):
    """One unit per person, managed by whom they report to: long lines, circles of several sizes and ways into them."""
    rng = random.Random(1)
    manager = {i: i + 1 for i in range(70)} | {100: 101, 101: 100, 102: 101, 103: 102} | {200 + i: 200 + (i + 1) % 7 for i in range(7)}
    manager |= {i: rng.choice([70, 3, 103, 204, 999]) for i in range(300, 340)}
    everyone = sorted(set(manager) | {70})
    units = frame(spark, "org_units", [{"unit_id": i, "name": "u"} for i in everyone])
    roles = frame(spark, "manager_roles", [{"manager_id": i, "unit_id": i, "person_id": m} for i, m in manager.items()])
    rows = [{"engagement_id": 5000 + i, "person_id": i, "unit_id": i, "is_primary": True} for i in everyone]
    rows += [{"engagement_id": 9000 + i, "person_id": i, "unit_id": 70, "is_primary": True} for i in everyone]
    rows += [{"engagement_id": i, "person_id": i, "unit_id": 70, "is_primary": None} for i in everyone]
    got = {r.person_id: tuple(r)[1:] for r in M.reporting_lines(frame(spark, "engagements", rows), units, roles).collect()}
    assert got == {i: (manager.get(i), *line(manager, i)) for i in everyone}


def test_gaps_equal_counting_days(spark):
    rng = random.Random(2)
    day = lambda: rng.choice([None, "", "01.02.2026", "2026-02-30", "2026-03-02", "2026-05-01"]) if rng.random() < 0.2 else (dt.date(2025, 12, 1) + dt.timedelta(rng.randrange(91))).isoformat()
    rows = [{"period_id": i, "manager_id": i, "unit_id": i % 40, "person_id": i, "valid_from": day(), "valid_to": day()} for i in range(120)]
    rows += [dict(r, period_id=1000 + r["period_id"]) for r in rows[:30]]

    def parsed(text):
        try:
            return dt.date.fromisoformat(text) if text and len(text) == 10 and text[4] == "-" else None
        except ValueError:
            return None

    want = set()
    for unit in range(40):
        own = [(parsed(r["valid_from"]) or dt.date.min, parsed(r["valid_to"]) or dt.date.max) for r in rows if r["unit_id"] == unit]
        days = [dt.date(2025, 11, 1) + dt.timedelta(i) for i in range(121)]
        covered = [any(a <= d < b for a, b in own) for d in days]
        start = None
        for i, d in enumerate(days):
            if not covered[i] and i and covered[i - 1]:
                start = d
            if covered[i] and start:
                want.add((unit, start, d, (d - start).days))
                start = None
        if start:
            want.add((unit, start, None, (AS_OF - start).days))
    assert days[-1] == dt.date(2026, 3, 1)
    assert {tuple(r) for r in M.manager_gaps(frame(spark, "manager_role_periods", rows), AS_OF).collect()} == want


def test_vacancy_needs_a_known_end(spark):
    roles = [{"manager_id": i, "unit_id": i // 10, "person_id": 7 if i == 41 else None} for i in (10, 11, 20, 30, 40, 41, 50)]
    ends = {10: "2026-01-05", 11: "2026-02-01", 20: "9999-12-31", 40: "2026-01-01"}
    periods = [{"period_id": i, "manager_id": i, "unit_id": i // 10, "person_id": 1, "valid_to": e} for i, e in ends.items()] * 2
    periods.append({"period_id": 9, "manager_id": 30, "unit_id": 99, "person_id": 1, "valid_to": "2026-01-01"})
    duties = frame(spark, "manager_duties", [{"manager_id": i, "class_id": 1} for i in (10, 11, 20, 30, 40, 41, 11)])
    units = frame(spark, "org_units", [{"unit_id": 1, "name": "one"}])
    got = M.vacant_units(frame(spark, "manager_roles", roles), duties, frame(spark, "manager_role_periods", periods), units, AS_OF).collect()
    assert sorted(map(tuple, got)) == [(1, "one", 2, dt.date(2026, 2, 1)), (2, None, 1, None), (3, None, 1, None)]


def test_manager_on_the_first_day(spark):
    units = frame(spark, "org_units", [{"unit_id": 1, "name": "a"}, {"unit_id": 2, "parent_id": 1, "name": "b"}])
    periods = [(1, 1, 90, None, "2020-01-01"), (2, 2, 91, "2020-01-01", "2020-06-01"), (3, 2, 92, "2020-03-01", ""), (4, 1, 93, "2020-01-01", "x")]
    rows = frame(spark, "manager_role_periods", [dict(zip(("period_id", "manager_id", "unit_id", "person_id", "valid_from", "valid_to"), (i, i, *p[1:]))) for i, *p in [(p[0], *p) for p in periods]])
    cases = {
        (5, 2, "2019-12-31"): (1, 90, 1), (5, 2, "2020-01-01"): (2, 91, 0), (91, 2, "2020-01-01"): (4, 93, 1), (91, 2, "2020-03-01"): (3, 92, 0),
        (5, 2, "2020-06-01"): (3, 92, 0), (93, 1, "2021-01-01"): (None,) * 3, (5, 2, "01.01.2020"): (None,) * 3, (5, 9, "2020-01-01"): (None,) * 3,
    }
    eng = frame(spark, "engagements", [{"engagement_id": i, "person_id": p, "unit_id": u, "start_date": d} for i, (p, u, d) in enumerate(cases)])
    got = {r.engagement_id: (r.manager_id, r.manager_person_id, r.distance) for r in M.start_managers(eng, units, rows).collect()}
    assert got == dict(enumerate(cases.values()))
