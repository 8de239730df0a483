"""DuckDB SQL stating who manages whom, and when nobody does."""

from __future__ import annotations

from orgspark.plans.people_sql import ENGAGEMENT_NEAREST_MANAGER_SQL

REPORTING_LINES_SQL = f"""
WITH RECURSIVE main AS (SELECT person_id, min(engagement_id) AS engagement_id FROM engagements WHERE is_primary GROUP BY person_id),
manager AS (SELECT m.person_id, n.manager_person_id FROM main m JOIN ({ENGAGEMENT_NEAREST_MANAGER_SQL}) n USING (engagement_id)),
line(person_id, reached, met) AS (
  SELECT person_id, person_id, [person_id] FROM manager
  UNION ALL
  SELECT l.person_id, m.manager_person_id, list_append(l.met, m.manager_person_id)
  FROM line l JOIN manager m ON m.person_id = l.reached
  WHERE m.manager_person_id IS NOT NULL AND NOT list_contains(l.met, m.manager_person_id)),
last AS (SELECT person_id, max(len(met)) AS n, arg_max(reached, len(met)) AS reached FROM line GROUP BY person_id)
SELECT l.person_id, m.manager_person_id, CAST(l.n - 1 AS INTEGER) AS levels, coalesce(e.manager_person_id IS NOT NULL, false) AS circular,
       CASE WHEN e.manager_person_id IS NULL THEN l.reached END AS top_person_id
FROM last l JOIN manager m ON m.person_id = l.person_id LEFT JOIN manager e ON e.person_id = l.reached
"""

_DAYS = """
dated AS (
  SELECT *, CASE WHEN regexp_full_match(valid_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(valid_from AS DATE) END AS since,
            CASE WHEN regexp_full_match(valid_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(valid_to AS DATE) END AS until
  FROM manager_role_periods)
"""

VACANT_UNIT_MANAGERS_SQL = f"""
WITH {_DAYS},
responsible AS (
  SELECT * FROM manager_roles WHERE manager_id IN (
    SELECT manager_id FROM manager_duties JOIN classes USING (class_id) WHERE facet = 'responsibility' AND code = 'R1')),
vacant AS (SELECT unit_id, count(*) AS vacant_roles FROM responsible GROUP BY unit_id HAVING count(person_id) = 0),
since AS (
  SELECT unit_id, CASE WHEN bool_and(coalesce(until <= DATE '2026-03-02', false)) THEN max(until) END AS vacant_since
  FROM dated SEMI JOIN responsible USING (manager_id, unit_id) GROUP BY unit_id)
SELECT v.unit_id, u.name AS unit_name, v.vacant_roles, s.vacant_since
FROM vacant v LEFT JOIN since s USING (unit_id) LEFT JOIN org_units u USING (unit_id)
"""

# Day by day: the covered days of each unit from the first known one on, and the runs of days between them.
UNIT_MANAGER_GAPS_SQL = f"""
WITH {_DAYS},
bounds AS (SELECT min(least(since, until)) - 1 AS first FROM dated WHERE coalesce(since, until) IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(first, DATE '2026-03-01', INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
covered AS (
  SELECT DISTINCT unit_id, day FROM dated JOIN days ON day >= coalesce(since, DATE '0001-01-01') AND day < coalesce(until, DATE '9999-12-31')),
next AS (SELECT unit_id, day, lead(day) OVER (PARTITION BY unit_id ORDER BY day) AS after FROM covered)
SELECT unit_id, day + 1 AS gap_from, after AS gap_to, CAST(coalesce(after, DATE '2026-03-02') - day - 1 AS INTEGER) AS days
FROM next WHERE coalesce(after, DATE '2026-03-02') > day + 1
"""

ENGAGEMENT_START_MANAGER_SQL = f"""
WITH RECURSIVE {_DAYS},
up(unit_id, above, distance) AS (
  SELECT unit_id, unit_id, 0 FROM org_units
  UNION ALL
  SELECT u.unit_id, p.unit_id, u.distance + 1
  FROM up u JOIN org_units c ON c.unit_id = u.above JOIN org_units p ON p.unit_id = c.parent_id WHERE u.distance < 100),
started AS (
  SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(start_date AS DATE) END AS day FROM engagements),
best AS (
  SELECT e.engagement_id, min(row(u.distance, p.manager_id, p.person_id)) AS m
  FROM started e JOIN up u ON u.unit_id = e.unit_id JOIN dated p ON p.unit_id = u.above AND p.person_id <> e.person_id
       AND coalesce(p.since <= e.day, true) AND coalesce(e.day < p.until, true)
  WHERE e.day IS NOT NULL GROUP BY e.engagement_id)
SELECT e.engagement_id, e.person_id, e.unit_id, m[2] AS manager_id, m[3] AS manager_person_id, CAST(m[1] AS INTEGER) AS distance
FROM engagements e LEFT JOIN best USING (engagement_id)
"""
