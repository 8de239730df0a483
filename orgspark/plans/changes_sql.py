"""Expected-result SQL (DuckDB dialect) for the change-detection and export queries, at the extract's settings."""

from orgspark.plans.audit_sql import _ROLE_ROWS

_PREVIOUS = """
prev_rows AS (SELECT * FROM finding_runs
              WHERE run_at < TIMESTAMP '2026-03-02 12:00:00' AND loaded_at <= TIMESTAMP '2026-03-02 12:00:00'),
prev AS (SELECT * FROM prev_rows WHERE run_at = (SELECT max(run_at) FROM prev_rows)),
flagged AS (
  SELECT a.*, NOT EXISTS (SELECT 1 FROM prev p WHERE p.person_id IS NOT DISTINCT FROM a.person_id) AS is_new
  FROM manager_audit a)
"""

FINDINGS_FLAG_NEW_SQL = f"WITH {_ROLE_ROWS}, {_PREVIOUS} SELECT * FROM flagged"

AUDIT_ALERT_OUTBOX_SQL = f"""WITH {_ROLE_ROWS}, {_PREVIOUS}
SELECT * FROM flagged WHERE EXISTS (SELECT 1 FROM flagged WHERE is_new)"""

MANAGER_AUDIT_DAILY_SQL = FINDINGS_FLAG_NEW_SQL

AUDIT_SNAPSHOT_ADVANCE_SQL = f"""WITH {_ROLE_ROWS}
SELECT TIMESTAMP '2026-03-02 12:00:00' AS run_at, person_id, manager_id, unit_id, rule, name, unit_label,
       employee_no, end_date
FROM manager_audit"""

FINDING_PERSISTENCE_SQL = """
WITH r AS (SELECT DISTINCT person_id, rule, run_at FROM finding_runs)
SELECT person_id, rule, min(run_at) AS first_run, max(run_at) AS last_run, count(*) AS runs,
       max(run_at) = (SELECT max(run_at) FROM finding_runs) AS still_open
FROM r GROUP BY person_id, rule
"""

ENGAGEMENTS_FOR_LISTED_PERSONS_SQL = """
SELECT engagement_id, person_id, unit_id, employee_no, end_date FROM engagements
WHERE person_id IN (SELECT person_id FROM finding_runs
                    WHERE run_at = (SELECT max(run_at) FROM finding_runs) AND person_id IS NOT NULL)
"""

FINDINGS_CSV_EXPORT_SQL = f"""WITH {_ROLE_ROWS}
SELECT rule, coalesce(CAST(manager_id AS VARCHAR), '') AS manager_id,
       coalesce(CAST(person_id AS VARCHAR), '') AS person_id, coalesce(CAST(unit_id AS VARCHAR), '') AS unit_id,
       coalesce(CAST(engagement_id AS VARCHAR), '') AS engagement_id, coalesce(name, '') AS name,
       coalesce(unit_label, '') AS unit_label, coalesce(employee_no, '') AS employee_no,
       coalesce(end_date, '') AS end_date, coalesce(CAST(days_left AS VARCHAR), '') AS days_left
FROM manager_audit"""

AUDIT_HISTORY_STREAM_SQL = """
WITH runs AS (SELECT DISTINCT run_at FROM finding_runs),
prev AS (SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS prev_run_at FROM runs),
persons AS (SELECT DISTINCT run_at, person_id FROM finding_runs WHERE person_id IS NOT NULL),
fresh AS (
  SELECT p.run_at, count(*) AS new_persons FROM persons p JOIN prev r ON r.run_at = p.run_at
  WHERE NOT EXISTS (SELECT 1 FROM persons q WHERE q.run_at = r.prev_run_at AND q.person_id = p.person_id)
  GROUP BY p.run_at)
SELECT f.run_at, count(*) AS findings, count(DISTINCT f.person_id) AS persons,
       coalesce(any_value(x.new_persons), 0) AS new_persons
FROM finding_runs f LEFT JOIN fresh x ON x.run_at = f.run_at
GROUP BY f.run_at
"""

REFERENCE_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count(*) AS refs,
       count(*) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS dangling
FROM {c} WHERE {cc} IS NOT NULL"""
    for c, cc, p, pc in [
        ("engagements", "person_id", "persons", "person_id"),
        ("manager_roles", "person_id", "persons", "person_id"),
        ("addresses", "person_id", "persons", "person_id"),
        ("engagements", "unit_id", "org_units", "unit_id"),
        ("manager_roles", "unit_id", "org_units", "unit_id"),
        ("addresses", "unit_id", "org_units", "unit_id"),
        ("org_units", "parent_id", "org_units", "unit_id"),
        ("unit_links", "unit1_id", "org_units", "unit_id"),
        ("unit_links", "unit2_id", "org_units", "unit_id"),
        ("engagements", "job_class_id", "classes", "class_id"),
        ("manager_roles", "type_id", "classes", "class_id"),
        ("manager_roles", "level_id", "classes", "class_id"),
        ("manager_duties", "class_id", "classes", "class_id"),
        ("addresses", "type_id", "classes", "class_id"),
        ("addresses", "visibility_id", "classes", "class_id"),
        ("manager_duties", "manager_id", "manager_roles", "manager_id"),
    ]
)

_INGEST_RULES = {
    "classes": ("class_id", ["class_id", "code", "facet", "title"], []),
    "org_units": ("unit_id", ["name", "unit_id"], []),
    "unit_links": (None, ["unit1_id", "unit2_id"], []),
    "persons": ("person_id", ["family", "given", "person_id"], []),
    "engagements": (
        "engagement_id",
        ["engagement_id", "person_id", "unit_id"],
        [("person_id", "persons", "person_id"), ("unit_id", "org_units", "unit_id")],
    ),
    "manager_roles": (
        "manager_id",
        ["manager_id", "unit_id"],
        [("person_id", "persons", "person_id"), ("unit_id", "org_units", "unit_id")],
    ),
    "manager_duties": (None, ["class_id", "manager_id"], [("manager_id", "manager_roles", "manager_id")]),
    "addresses": (
        "address_id",
        ["address_id", "type_id", "type_title", "value"],
        [("person_id", "persons", "person_id"), ("unit_id", "org_units", "unit_id")],
    ),
    "dir_accounts": ("account_id", ["account_id", "dn", "enabled", "username"], []),
    "dir_containers": ("dn", ["dn", "name"], []),
    "dir_objects": ("dn", ["dn", "object_class"], []),
    "finding_runs": (None, ["loaded_at", "rule", "run_at"], []),
}


def _ingest_case(table: str) -> str:
    key, filled, refs = _INGEST_RULES[table]
    faults = [f"{c} IS NULL" for c in filled]
    if key:
        faults.append(f"{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)")
    for c, p, pc in refs:
        faults.append(f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))")
    bad = " OR ".join(faults)
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT coalesce({bad}, false)) AS rows_kept,
       count(*) FILTER (WHERE coalesce({bad}, false)) AS rows_quarantined FROM {table}"""


SOURCE_INGEST_SQL = "\nUNION ALL\n".join(_ingest_case(t) for t in _INGEST_RULES)

QUERY_FILE_EXPORT_SQL = """
SELECT u.unit_id, u.name AS unit_name, u.path AS unit_path, count(*) AS engagements,
       count(DISTINCT e.person_id) AS persons
FROM engagements e JOIN org_units u ON u.unit_id = e.unit_id
WHERE e.type_title = 'Monthly' AND starts_with(u.path, 'Northvale Municipality')
GROUP BY u.unit_id, u.name, u.path
"""

FINDING_CHANGES_STREAM_SQL = """
WITH runs AS (SELECT run_at, lead(run_at) OVER (ORDER BY run_at) AS next, lag(run_at) OVER (ORDER BY run_at) AS prev FROM (SELECT DISTINCT run_at FROM finding_runs)),
listed AS (SELECT DISTINCT run_at, rule, manager_id, person_id FROM finding_runs)
SELECT l.run_at, l.rule, l.manager_id, l.person_id, 'opened' AS event FROM listed l JOIN runs r USING (run_at)
WHERE NOT EXISTS (FROM listed b WHERE b.run_at = r.prev AND b.rule = l.rule AND b.manager_id IS NOT DISTINCT FROM l.manager_id AND b.person_id IS NOT DISTINCT FROM l.person_id)
UNION ALL
SELECT r.next, l.rule, l.manager_id, l.person_id, 'closed' FROM listed l JOIN runs r USING (run_at)
WHERE r.next IS NOT NULL
  AND NOT EXISTS (FROM listed b WHERE b.run_at = r.next AND b.rule = l.rule AND b.manager_id IS NOT DISTINCT FROM l.manager_id AND b.person_id IS NOT DISTINCT FROM l.person_id)
"""
