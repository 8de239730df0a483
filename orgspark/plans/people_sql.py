"""Expected-result SQL (DuckDB dialect) stating what the staff directory queries return."""

RANK = "CAST(CASE level_title WHEN 'Director' THEN 1 WHEN 'Head' THEN 2 WHEN 'Manager' THEN 3 END AS INTEGER)"

PREFERRED_NAMES_SQL = """
SELECT person_id,
       CASE WHEN preferred_given IS NULL OR preferred_given = '' THEN given ELSE preferred_given END AS given,
       CASE WHEN preferred_family IS NULL OR preferred_family = '' THEN family ELSE preferred_family END AS family
FROM persons
"""

ELIGIBLE_ENGAGEMENTS_SQL = """
SELECT engagement_id, person_id, unit_id, type_title, is_primary FROM engagements
WHERE type_title IN ('Monthly', 'Hourly')
"""

MANAGER_LEVELS_SQL = f"""
SELECT r.manager_id, r.person_id, p.given, p.family, r.level_title,
       CAST(CASE r.level_title WHEN 'Director' THEN 1 WHEN 'Head' THEN 2 WHEN 'Manager' THEN 3 END AS INTEGER) AS rank
FROM manager_roles r LEFT JOIN persons p ON p.person_id = r.person_id
"""

_TOP_ROLE = f"""
top_role AS (
  SELECT person_id, manager_id, level_title, rank FROM (
    SELECT person_id, manager_id, level_title, {RANK} AS rank,
           row_number() OVER (PARTITION BY person_id ORDER BY {RANK} NULLS LAST, manager_id) AS rn
    FROM manager_roles WHERE person_id IS NOT NULL) WHERE rn = 1)
"""

PERSON_TOP_MANAGER_ROLE_SQL = f"WITH {_TOP_ROLE} SELECT * FROM top_role"

_EMAIL = """
primary_email AS (
  SELECT person_id, email FROM (
    SELECT person_id, value AS email, row_number() OVER (PARTITION BY person_id ORDER BY address_id) AS rn
    FROM addresses WHERE type_title = 'Email' AND person_id IS NOT NULL) WHERE rn = 1)
"""

PERSON_PRIMARY_EMAIL_SQL = f"WITH {_EMAIL} SELECT * FROM primary_email"

_CONTACTS = f"""
{_EMAIL},
phones AS (
  SELECT person_id, value AS phone FROM addresses
  WHERE type_title = 'Phone'
    AND visibility_id IN (SELECT class_id FROM classes WHERE facet = 'visibility' AND code = 'V1')),
mobiles AS (SELECT person_id, value AS mobile FROM addresses WHERE type_title = 'Mobile'),
contacts AS (
  SELECT p.person_id, e.email, ph.phone, m.mobile
  FROM persons p LEFT JOIN primary_email e ON e.person_id = p.person_id
       LEFT JOIN phones ph ON ph.person_id = p.person_id
       LEFT JOIN mobiles m ON m.person_id = p.person_id)
"""

PERSON_CONTACTS_SQL = f"WITH {_CONTACTS} SELECT * FROM contacts"

# Units reached walking up from each unit, itself at distance 0, each unit once.
_UP = """
up(unit_id, cur, distance) AS (
  SELECT unit_id, unit_id, 0 FROM org_units
  UNION ALL
  SELECT u.unit_id, p.unit_id, u.distance + 1
  FROM up u JOIN org_units c ON c.unit_id = u.cur JOIN org_units p ON p.unit_id = c.parent_id
  WHERE u.distance < 300),
reach AS (SELECT unit_id, cur, min(distance) AS distance FROM up GROUP BY unit_id, cur),
nearest AS (
  SELECT engagement_id, manager_id, manager_person_id, distance FROM (
    SELECT e.engagement_id, r.manager_id, r.person_id AS manager_person_id, d.distance,
           row_number() OVER (PARTITION BY e.engagement_id ORDER BY d.distance, r.manager_id) AS rn
    FROM engagements e JOIN reach d ON d.unit_id = e.unit_id
         JOIN manager_roles r ON r.unit_id = d.cur AND r.person_id IS NOT NULL AND r.person_id <> e.person_id)
  WHERE rn = 1)
"""

ENGAGEMENT_NEAREST_MANAGER_SQL = f"""
WITH RECURSIVE {_UP}
SELECT e.engagement_id, e.person_id, e.unit_id, n.manager_id, n.manager_person_id,
       CAST(n.distance AS INTEGER) AS distance
FROM engagements e LEFT JOIN nearest n ON n.engagement_id = e.engagement_id
"""

_DIRECTORY = f"""
{_UP}, {_TOP_ROLE}, {_CONTACTS},
directory AS (
  SELECT e.person_id,
         CASE WHEN p.preferred_given IS NULL OR p.preferred_given = '' THEN p.given ELSE p.preferred_given END AS given,
         CASE WHEN p.preferred_family IS NULL OR p.preferred_family = '' THEN p.family ELSE p.preferred_family END
           AS family,
         CAST(CASE WHEN t.level_title IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_manager,
         e.engagement_id, e.is_primary, e.unit_id, u.name AS unit_name, u.path AS unit_path,
         n.manager_person_id, c.email, c.phone, c.mobile
  FROM engagements e
       JOIN persons p ON p.person_id = e.person_id
       JOIN org_units u ON u.unit_id = e.unit_id AND starts_with(u.path, 'Northvale Municipality')
       LEFT JOIN top_role t ON t.person_id = e.person_id
       LEFT JOIN nearest n ON n.engagement_id = e.engagement_id
       JOIN contacts c ON c.person_id = e.person_id
  WHERE e.type_title IN ('Monthly', 'Hourly'))
"""

STAFF_DIRECTORY_ROWS_SQL = f"WITH RECURSIVE {_DIRECTORY} SELECT * FROM directory"

DIRECTORY_TOP_ROWS_SQL = f"""
WITH RECURSIVE {_DIRECTORY}
SELECT * FROM directory
ORDER BY person_id, is_primary DESC NULLS LAST, engagement_id, phone NULLS FIRST, mobile NULLS FIRST
LIMIT 3
"""

STAFF_DIRECTORY_EXPORT_SQL = f"""
WITH RECURSIVE {_DIRECTORY},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY person_id
            ORDER BY is_primary DESC NULLS LAST, engagement_id, phone NULLS FIRST, mobile NULLS FIRST) AS rn
  FROM directory),
items AS (
  SELECT person_id,
         {{'engagement_id': engagement_id, 'is_primary': is_primary, 'unit_id': unit_id,
           'unit_name': nullif(unit_name, ''), 'unit_path': nullif(unit_path, ''),
           'manager_person_id': manager_person_id}} AS item,
         min(rn) AS rn
  FROM ordered GROUP BY ALL),
lists AS (SELECT person_id, list(item ORDER BY rn) AS engagements FROM items GROUP BY person_id)
SELECT o.person_id, o.given, o.family, o.is_manager, o.email, o.phone, o.mobile, l.engagements
FROM ordered o JOIN lists l ON l.person_id = o.person_id
WHERE o.rn = 1
"""

_AS_TEXT = """
coalesce(CAST(person_id AS VARCHAR), '') AS person_id, coalesce(given, '') AS given,
coalesce(family, '') AS family, coalesce(CAST(is_manager AS VARCHAR), '') AS is_manager,
coalesce(CAST(engagement_id AS VARCHAR), '') AS engagement_id,
coalesce(CASE WHEN is_primary THEN 'True' WHEN NOT is_primary THEN 'False' END, '') AS is_primary,
coalesce(CAST(unit_id AS VARCHAR), '') AS unit_id, coalesce(unit_name, '') AS unit_name,
coalesce(unit_path, '') AS unit_path, coalesce(CAST(manager_person_id AS VARCHAR), '') AS manager_person_id,
coalesce(email, '') AS email, coalesce(phone, '') AS phone, coalesce(mobile, '') AS mobile
"""

FLAT_CSV_EXPORT_SQL = f"WITH RECURSIVE {_DIRECTORY} SELECT {_AS_TEXT} FROM directory"

FLAT_XML_EXPORT_SQL = FLAT_CSV_EXPORT_SQL

FLAT_JSON_EXPORT_SQL = STAFF_DIRECTORY_ROWS_SQL

NESTED_JSON_EXPORT_SQL = STAFF_DIRECTORY_EXPORT_SQL

EXPORT_ROUND_TRIP_SQL = f"""
WITH RECURSIVE {_DIRECTORY},
n AS (SELECT count(*) AS rows_flat, count(DISTINCT person_id) AS rows_nested FROM directory),
cases AS (SELECT * FROM (VALUES ('csv'), ('json'), ('xml'), ('nested_json')) f(format),
                        (VALUES ('directory'), ('empty')) i(input))
SELECT format, input,
       CASE WHEN input = 'empty' THEN 0 WHEN format = 'nested_json' THEN n.rows_nested ELSE n.rows_flat END
         AS rows_written,
       CASE WHEN input = 'empty' THEN 0 WHEN format = 'nested_json' THEN n.rows_nested ELSE n.rows_flat END
         AS rows_read,
       0 AS mismatches
FROM cases, n
"""

MANAGER_SPAN_SQL = f"""
WITH RECURSIVE {_UP}
SELECT n.manager_id, count(*) AS engagements, count(DISTINCT e.person_id) AS persons,
       count(*) FILTER (WHERE n.distance = 0) AS on_own_unit, count(*) FILTER (WHERE n.distance > 0) AS below
FROM engagements e JOIN nearest n ON n.engagement_id = e.engagement_id
GROUP BY n.manager_id
"""
