"""Expected-result SQL (DuckDB dialect) stating what the manager audit queries return, at the extract's settings."""

# Responsible roles, their pairing with primary engagements, and the rule inputs.
_ROLE_ROWS = """
resp AS (
  SELECT r.manager_id, r.person_id, r.unit_id, r.type_id, r.level_id, r.level_title
  FROM manager_duties d JOIN manager_roles r ON r.manager_id = d.manager_id
  WHERE d.class_id IN (SELECT class_id FROM classes WHERE facet = 'responsibility' AND code = 'R1')),
rr AS (
  SELECT resp.*, e.engagement_id, e.employee_no, e.type_title, e.end_date,
         CASE WHEN regexp_full_match(e.end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(e.end_date, '%Y-%m-%d') AS DATE) END AS end_d
  FROM resp LEFT JOIN engagements e ON e.person_id = resp.person_id AND e.is_primary),
rx AS (
  SELECT rr.*, u.path AS unit_path,
         end_d IS NOT NULL AND CAST(end_d AS TIMESTAMP) < TIMESTAMP '2026-03-23 12:00:00' AS is_expiring,
         CAST(date_diff('day', DATE '2026-03-02', end_d) AS INTEGER) AS days_to_end
  FROM rr LEFT JOIN org_units u ON u.unit_id = rr.unit_id),
fr AS (
  SELECT rx.*, p.manager_id AS parent_manager_id,
         p.unit_id IN (SELECT unit_id FROM org_units WHERE parent_id IS NULL AND name = 'Northvale Municipality')
           AS parent_is_top
  FROM rx LEFT JOIN org_units u ON u.unit_id = rx.unit_id
       LEFT JOIN manager_roles p ON p.unit_id = u.parent_id AND p.person_id = rx.person_id),
occ AS (
  SELECT unit_id, count(*) AS occurrences FROM resp WHERE unit_id IS NOT NULL GROUP BY unit_id HAVING count(*) > 1),
mt AS (SELECT class_id FROM classes WHERE facet = 'manager_type' AND code = 'MT1'),
labelled AS (
  SELECT fr.*,
    CASE
      WHEN engagement_id IS NULL OR employee_no IS NULL OR employee_no = '' THEN 'no_engagement'
      WHEN type_title IS NOT NULL AND type_title <> 'Monthly' THEN 'engagement_type'
      WHEN is_expiring THEN 'expiring'
      WHEN starts_with(unit_path, 'Retired') THEN 'retired_unit'
      WHEN parent_manager_id IS NOT NULL AND NOT coalesce(parent_is_top, false) THEN 'manages_parent'
      WHEN type_id IS NULL OR type_id NOT IN (SELECT class_id FROM mt) THEN 'manager_type'
      WHEN level_id IS NULL THEN 'missing_level'
    END AS rule
  FROM fr),
titles AS (
  SELECT e.person_id, e.engagement_id, p.given || ' ' || p.family AS name, e.employee_no, e.end_date,
         c.code AS job_code, c.title AS job_class_title
  FROM engagements e LEFT JOIN persons p ON p.person_id = e.person_id
       LEFT JOIN classes c ON c.class_id = e.job_class_id
  WHERE e.job_title IN ('Director', 'Head', 'Manager')
    AND e.person_id NOT IN (SELECT person_id FROM manager_roles WHERE person_id IS NOT NULL)),
audit_rows AS (
  SELECT rule, manager_id, person_id, unit_id, engagement_id, employee_no, end_date,
         CASE WHEN rule = 'expiring' THEN days_to_end END AS days_left
  FROM labelled WHERE rule IS NOT NULL
  UNION ALL
  SELECT 'title_without_role', NULL, person_id, NULL, engagement_id, employee_no, end_date, NULL FROM titles
  UNION ALL
  SELECT 'multiple_managers', rr.manager_id, rr.person_id, rr.unit_id, rr.engagement_id, rr.employee_no, rr.end_date,
         NULL
  FROM rr JOIN occ ON occ.unit_id = rr.unit_id),
manager_audit AS (
  SELECT a.rule, a.manager_id, a.person_id, a.unit_id, a.engagement_id, p.given || ' ' || p.family AS name,
         '\\..\\' || pu.name || '\\' || u.name AS unit_label, a.employee_no, a.end_date,
         CAST(a.days_left AS INTEGER) AS days_left
  FROM audit_rows a LEFT JOIN persons p ON p.person_id = a.person_id
       LEFT JOIN org_units u ON u.unit_id = a.unit_id LEFT JOIN org_units pu ON pu.unit_id = u.parent_id)
"""

RESPONSIBLE_ROLES_SQL = f"WITH {_ROLE_ROWS} SELECT * FROM resp"

AUDIT_NO_ENGAGEMENT_SQL = f"""WITH {_ROLE_ROWS}
SELECT manager_id, person_id, unit_id, engagement_id, employee_no FROM rr
WHERE engagement_id IS NULL OR employee_no IS NULL OR employee_no = ''"""

AUDIT_ENGAGEMENT_TYPE_SQL = f"""WITH {_ROLE_ROWS}
SELECT manager_id, person_id, unit_id, engagement_id, type_title FROM rr
WHERE type_title IS NOT NULL AND type_title <> 'Monthly'"""

AUDIT_EXPIRING_SQL = f"""WITH {_ROLE_ROWS}
SELECT manager_id, person_id, unit_id, engagement_id, end_date, days_to_end AS days_left FROM rx WHERE is_expiring"""

AUDIT_RETIRED_UNIT_SQL = f"""WITH {_ROLE_ROWS}
SELECT manager_id, person_id, unit_id, engagement_id, unit_path AS path FROM rx WHERE starts_with(unit_path, 'Retired')"""

AUDIT_MANAGES_PARENT_SQL = f"""WITH {_ROLE_ROWS}
SELECT manager_id, person_id, unit_id, engagement_id, parent_manager_id FROM fr
WHERE parent_manager_id IS NOT NULL AND NOT coalesce(parent_is_top, false)"""

AUDIT_MANAGER_TYPE_SQL = f"""WITH {_ROLE_ROWS}
SELECT manager_id, person_id, unit_id, engagement_id, type_id FROM rr
WHERE type_id IS NULL OR type_id NOT IN (SELECT class_id FROM mt)"""

AUDIT_MISSING_LEVEL_SQL = f"""WITH {_ROLE_ROWS}
SELECT manager_id, person_id, unit_id, engagement_id, level_title FROM rr WHERE level_id IS NULL"""

AUDIT_MULTIPLE_MANAGERS_SQL = f"""WITH {_ROLE_ROWS}
SELECT rr.manager_id, rr.person_id, rr.unit_id, rr.engagement_id, occ.occurrences
FROM rr JOIN occ ON occ.unit_id = rr.unit_id"""

UNIT_MANAGER_COUNTS_SQL = f"WITH {_ROLE_ROWS} SELECT unit_id, occurrences FROM occ"

AUDIT_TITLE_WITHOUT_ROLE_SQL = f"WITH {_ROLE_ROWS} SELECT * FROM titles"

AUDIT_ROLE_FINDINGS_SQL = f"""WITH {_ROLE_ROWS}
SELECT manager_id, person_id, unit_id, engagement_id, rule,
       CAST(CASE WHEN rule = 'expiring' THEN days_to_end END AS INTEGER) AS days_left
FROM labelled WHERE rule IS NOT NULL"""

AUDIT_RULE_MATRIX_SQL = f"""WITH {_ROLE_ROWS}
SELECT DISTINCT manager_id, rule FROM (
  SELECT manager_id, 'no_engagement' AS rule FROM fr
    WHERE engagement_id IS NULL OR employee_no IS NULL OR employee_no = ''
  UNION ALL SELECT manager_id, 'engagement_type' FROM fr WHERE type_title IS NOT NULL AND type_title <> 'Monthly'
  UNION ALL SELECT manager_id, 'expiring' FROM fr WHERE is_expiring
  UNION ALL SELECT manager_id, 'retired_unit' FROM fr WHERE starts_with(unit_path, 'Retired')
  UNION ALL SELECT manager_id, 'manages_parent' FROM fr
    WHERE parent_manager_id IS NOT NULL AND NOT coalesce(parent_is_top, false)
  UNION ALL SELECT manager_id, 'manager_type' FROM fr WHERE type_id IS NULL OR type_id NOT IN (SELECT class_id FROM mt)
  UNION ALL SELECT manager_id, 'missing_level' FROM fr WHERE level_id IS NULL
  UNION ALL SELECT rr.manager_id, 'multiple_managers' FROM rr JOIN occ ON occ.unit_id = rr.unit_id)"""

MANAGER_AUDIT_SQL = f"WITH {_ROLE_ROWS} SELECT * FROM manager_audit"

FINDING_LINKS_SQL = f"""WITH {_ROLE_ROWS}
SELECT rule, manager_id, person_id, unit_id, name,
       'https://hr.northvale.example/person/' || CAST(person_id AS VARCHAR) AS person_url,
       'https://hr.northvale.example/unit/' || CAST(unit_id AS VARCHAR) || '#managers' AS unit_url
FROM manager_audit"""
