"""Audit rules on hand-made rows: expiry boundaries, rule priority, the top-unit exception."""

from __future__ import annotations

import datetime as dt

from builders import frame
from orgspark.config import AuditConfig
from orgspark.plans import audit as A

CFG = AuditConfig(as_of=dt.datetime(2026, 3, 2, 12, 0, 0))
CLASSES = [
    {"class_id": 1, "facet": "responsibility", "code": "R1", "title": "Appraisal"},
    {"class_id": 2, "facet": "responsibility", "code": "R2", "title": "Budget"},
    {"class_id": 3, "facet": "manager_type", "code": "MT1", "title": "Line manager"},
    {"class_id": 4, "facet": "manager_level", "code": "ML1", "title": "Director"},
]
ROOT = "Northvale Municipality"


def tables(spark, roles, engagements, units=None, duties=None):
    units = units or [
        {"unit_id": 1, "parent_id": None, "name": ROOT, "path": ROOT},
        {"unit_id": 2, "parent_id": 1, "name": "A", "path": f"{ROOT}\\A"},
        {"unit_id": 3, "parent_id": 2, "name": "B", "path": f"{ROOT}\\A\\B"},
        {"unit_id": 4, "parent_id": None, "name": "Retired units", "path": "Retired units"},
        {"unit_id": 5, "parent_id": 4, "name": "Old", "path": "Retired units\\Old"},
    ]
    duties = duties or [{"manager_id": r["manager_id"], "class_id": 1} for r in roles]
    return dict(
        responsible=A.responsible_roles(frame(spark, "manager_duties", duties), frame(spark, "manager_roles", roles), frame(spark, "classes", CLASSES), CFG),
        engagements=frame(spark, "engagements", engagements),
        units=frame(spark, "org_units", units),
        roles=frame(spark, "manager_roles", roles),
        classes=frame(spark, "classes", CLASSES),
    )


def role(mid, pid, unit, type_id=3, level_id=4):
    return {"manager_id": mid, "person_id": pid, "unit_id": unit, "type_id": type_id, "level_id": level_id, "level_title": "Director"}


def eng(eid, pid, end, type_title="Monthly", no="1"):
    return {"engagement_id": eid, "person_id": pid, "unit_id": 2, "is_primary": True, "type_title": type_title, "employee_no": no, "end_date": end}


def test_expiry_boundaries(spark):
    roles = [role(i, i, 2) for i in range(1, 8)]
    ends = {1: "2026-03-01", 2: "2026-03-23", 3: "2026-03-24", 4: None, 5: "", 6: "23.03.2026", 7: "9999-12-31"}
    t = tables(spark, roles, [eng(100 + i, i, e) for i, e in ends.items()])
    frame_ = A.audit_frame(**t, cfg=CFG, pair_parent_roles=False)
    got = {r.manager_id: r.days_to_end for r in A.rule_findings(frame_, "expiring", ["days_to_end"]).collect()}
    assert got == {1: -1, 2: 21}


def test_first_rule_wins_and_vacant_roles_have_no_engagement(spark):
    roles = [role(1, 10, 5), role(2, None, 3), role(3, 11, 3, type_id=None, level_id=None)]
    t = tables(spark, roles, [eng(100, 10, None, type_title="Hourly"), eng(101, 11, None)])
    got = {(r.manager_id, r.rule) for r in A.audit_role_findings(A.audit_frame(**t, cfg=CFG)).collect()}
    assert got == {(1, "engagement_type"), (2, "no_engagement"), (3, "manager_type")}
    matrix = {(r.manager_id, r.rule) for r in A.audit_rule_matrix(A.audit_frame(**t, cfg=CFG), t["responsible"]).collect()}
    assert (1, "retired_unit") in matrix and (3, "missing_level") in matrix


def test_managing_the_parent_is_a_finding_except_below_the_top_unit(spark):
    roles = [role(1, 10, 3), role(2, 10, 2), role(3, 10, 1)]
    t = tables(spark, roles, [eng(100, 10, None)], duties=[{"manager_id": 1, "class_id": 1}, {"manager_id": 2, "class_id": 1}])
    rows = A.rule_findings(A.audit_frame(**t, cfg=CFG), "manages_parent", ["parent_manager_id"]).collect()
    assert [(r.manager_id, r.parent_manager_id) for r in rows] == [(1, 2)]


def test_repeated_duties_repeat_rows_and_count_as_occurrences(spark):
    roles = [role(1, 10, 2)]
    duties = [{"manager_id": 1, "class_id": 1}, {"manager_id": 1, "class_id": 1}, {"manager_id": 1, "class_id": 2}, {"manager_id": 99, "class_id": 1}]
    t = tables(spark, roles, [eng(100, 10, None)], duties=duties)
    assert t["responsible"].count() == 2
    assert [tuple(r) for r in A.unit_manager_counts(t["responsible"]).collect()] == [(2, 2)]


def test_compat_keeps_other_duties_as_empty_roles(spark):
    roles = [role(1, 10, 2)]
    duties = [{"manager_id": 1, "class_id": 1}, {"manager_id": 1, "class_id": 2}]
    t = frame(spark, "manager_duties", duties), frame(spark, "manager_roles", roles), frame(spark, "classes", CLASSES)
    assert A.responsible_roles(*t, CFG).count() == 1
    compat = A.responsible_roles(*t, CFG, compat=True).collect()
    assert sorted((r.manager_id is None, r.person_id) for r in compat) == [(False, 10), (True, None)]


def test_report_can_sort_names_in_danish_order(spark):
    # Made-up names: Danish order puts Æ, Ø and Å after Z.
    roles = [role(1, 10, 2, level_id=None), role(2, 11, 2, level_id=None), role(3, 12, 2, level_id=None)]
    persons = frame(
        spark,
        "persons",
        [
            {"person_id": 10, "given": "Åse", "family": "A"},
            {"person_id": 11, "given": "Zack", "family": "B"},
            {"person_id": 12, "given": "Ærø", "family": "C"},
        ],
    )
    t = tables(spark, roles, [eng(100 + i, 10 + i, None) for i in range(3)])
    cfg = AuditConfig(as_of=CFG.as_of, name_collation="da_CI")
    rows = A.manager_audit(t["responsible"], t["engagements"], t["units"], t["roles"], persons, t["classes"], cfg)
    names = [r.name for r in A.in_report_order(rows, cfg).where("rule = 'missing_level'").collect()]
    assert names == ["Zack B", "Ærø C", "Åse A"]
