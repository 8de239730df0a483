"""Directory building blocks on hand-made rows: nearest manager, contacts, names and nesting."""

from __future__ import annotations

from builders import frame
from orgspark import jobs
from orgspark.config import DirectoryNames
from orgspark.plans import people as P

NAMES = DirectoryNames()


def test_nearest_manager_skips_own_role_and_vacancies(spark):
    units = frame(
        spark,
        "org_units",
        [
            {"unit_id": 1, "parent_id": None, "name": "r"},
            {"unit_id": 2, "parent_id": 1, "name": "mid"},
            {"unit_id": 3, "parent_id": 2, "name": "leaf"},
            {"unit_id": 4, "parent_id": 3, "name": "below"},
        ],
    )
    roles = frame(
        spark,
        "manager_roles",
        [
            {"manager_id": 50, "person_id": 7, "unit_id": 3},  # the employee's own role
            {"manager_id": 51, "person_id": None, "unit_id": 3},  # vacant
            {"manager_id": 5, "person_id": 8, "unit_id": 2},
            {"manager_id": 3, "person_id": 9, "unit_id": 2},
            {"manager_id": 1, "person_id": 10, "unit_id": 1},
        ],
    )
    eng = frame(
        spark,
        "engagements",
        [
            {"engagement_id": 100, "person_id": 7, "unit_id": 3},
            {"engagement_id": 101, "person_id": 8, "unit_id": 4},
            {"engagement_id": 102, "person_id": 9, "unit_id": 2},
            {"engagement_id": 103, "person_id": 10, "unit_id": 1},
            {"engagement_id": 104, "person_id": 11, "unit_id": 999},
        ],
    )
    got = {r.engagement_id: (r.manager_id, r.manager_person_id, r.distance) for r in P.engagement_nearest_manager(eng, units, roles).collect()}
    assert got == {
        100: (3, 9, 1),
        101: (50, 7, 1),
        102: (5, 8, 0),
        103: (None, None, None),
        104: (None, None, None),
    }


def test_contacts_multiply_phones_and_mobiles(spark):
    classes = frame(
        spark,
        "classes",
        [
            {"class_id": 1, "facet": "visibility", "code": "V1", "title": "Internal"},
            {"class_id": 2, "facet": "visibility", "code": "V2", "title": "Public"},
        ],
    )
    persons = frame(spark, "persons", [{"person_id": 1, "given": "a", "family": "b"}, {"person_id": 2, "given": "c", "family": "d"}])
    addr = frame(
        spark,
        "addresses",
        [
            {"address_id": 9, "person_id": 1, "type_title": "Email", "value": "z@x"},
            {"address_id": 8, "person_id": 1, "type_title": "Email", "value": " A@X "},
            {"address_id": 10, "person_id": 1, "type_title": "Phone", "visibility_id": 1, "value": "p1"},
            {"address_id": 11, "person_id": 1, "type_title": "Phone", "visibility_id": 1, "value": "p2"},
            {"address_id": 12, "person_id": 1, "type_title": "Phone", "visibility_id": 2, "value": "public"},
            {"address_id": 13, "person_id": 1, "type_title": "Mobile", "visibility_id": None, "value": "m1"},
            {"address_id": 14, "person_id": 1, "type_title": "Mobile", "visibility_id": 2, "value": "m2"},
            {"address_id": 15, "person_id": None, "unit_id": 5, "type_title": "Email", "value": "unit@x"},
        ],
    )
    rows = sorted(tuple(r) for r in P.person_contacts(persons, addr, classes, NAMES).collect())
    assert rows == [
        (1, " A@X ", "p1", "m1"),
        (1, " A@X ", "p1", "m2"),
        (1, " A@X ", "p2", "m1"),
        (1, " A@X ", "p2", "m2"),
        (2, None, None, None),
    ]


def test_preferred_names_keep_blank_nicknames(spark):
    persons = frame(
        spark,
        "persons",
        [
            {"person_id": 1, "given": "Anna", "family": "Berg", "preferred_given": "", "preferred_family": "Bo"},
            {"person_id": 2, "given": "Carl", "family": "Dahl", "preferred_given": " ", "preferred_family": None},
        ],
    )
    got = {r.person_id: (r.given, r.family) for r in P.preferred_names(persons).collect()}
    assert got == {1: ("Anna", "Bo"), 2: (" ", "Dahl")}


def test_export_nests_rows_where_they_are(spark, sf0001, monkeypatch):
    """The flat rows are joined by person already, so nesting them must not exchange them again."""
    plans, write = [], jobs.X.write_nested_json

    def noted(df, path, lists):
        write(df, path, lists)
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(jobs.X, "write_nested_json", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert jobs.staff_directory_export(spark, sf0001).count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    (plan,) = plans
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]
