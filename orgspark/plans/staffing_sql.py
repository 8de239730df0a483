"""DuckDB SQL stating the results of the comparisons of two extracts."""

from __future__ import annotations

from orgspark.plans.people_sql import STAFF_DIRECTORY_EXPORT_SQL

_ENGAGEMENT = "engagement_id, person_id, unit_id, employee_no, is_primary, type_title, job_class_id, job_title, start_date, end_date, note"

ENGAGEMENT_HISTORY_UPDATE_SQL = f"""
WITH same AS (SELECT {_ENGAGEMENT} FROM engagements_earlier INTERSECT SELECT {_ENGAGEMENT} FROM engagements)
SELECT {_ENGAGEMENT}, DATE '2025-09-01' AS valid_from, CAST(NULL AS DATE) AS valid_to FROM same
UNION ALL
SELECT *, DATE '2025-09-01', DATE '2026-03-02'
FROM (SELECT {_ENGAGEMENT} FROM engagements_earlier EXCEPT SELECT {_ENGAGEMENT} FROM same)
UNION ALL
SELECT *, DATE '2026-03-02', NULL FROM (SELECT {_ENGAGEMENT} FROM engagements EXCEPT SELECT {_ENGAGEMENT} FROM same)
"""

ENGAGEMENT_TURNOVER_SQL = """
WITH RECURSIVE below(top, unit_id) AS (
  SELECT unit_id, unit_id FROM org_units UNION SELECT b.top, u.unit_id FROM below b JOIN org_units u ON u.parent_id = b.unit_id),
rooted(unit_id) AS (
  SELECT unit_id FROM org_units WHERE parent_id IS NULL
  UNION SELECT u.unit_id FROM rooted r JOIN org_units u ON u.parent_id = r.unit_id),
was AS (SELECT b.top, e.engagement_id FROM engagements_earlier e JOIN below b USING (unit_id)),
now AS (SELECT b.top, e.engagement_id FROM engagements e JOIN below b USING (unit_id)),
sides AS (SELECT coalesce(w.top, n.top) AS top, w.engagement_id AS old_id, n.engagement_id AS new_id,
                w.engagement_id IN (SELECT engagement_id FROM engagements) AS stays,
                n.engagement_id IN (SELECT engagement_id FROM engagements_earlier) AS stayed
         FROM was w FULL JOIN now n ON w.top = n.top AND w.engagement_id = n.engagement_id)
SELECT r.unit_id, count(old_id) AS opening, count(*) FILTER (WHERE new_id IS NOT NULL AND NOT stayed) AS started,
       count(*) FILTER (WHERE old_id IS NOT NULL AND NOT stays) AS ended,
       count(*) FILTER (WHERE old_id IS NULL AND stayed) AS moved_in,
       count(*) FILTER (WHERE new_id IS NULL AND stays) AS moved_out, count(new_id) AS closing
FROM rooted r LEFT JOIN sides b ON b.top = r.unit_id GROUP BY r.unit_id
"""

_EARLIER_EXPORT = STAFF_DIRECTORY_EXPORT_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE engagements AS (SELECT * FROM engagements_earlier),", 1)

STAFF_DIRECTORY_CHANGES_SQL = f"""
SELECT coalesce(o.person_id, n.person_id) AS person_id,
       CASE WHEN o.person_id IS NULL THEN 'added' WHEN n.person_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.given, n.family, n.is_manager, n.email, n.phone, n.mobile, n.engagements
FROM ({_EARLIER_EXPORT}) o FULL JOIN ({STAFF_DIRECTORY_EXPORT_SQL}) n ON o.person_id = n.person_id
WHERE o.person_id IS NULL OR n.person_id IS NULL
   OR row(o.given, o.family, o.is_manager, o.email, o.phone, o.mobile, o.engagements)
      IS DISTINCT FROM row(n.given, n.family, n.is_manager, n.email, n.phone, n.mobile, n.engagements)
"""
