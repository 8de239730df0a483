"""Expected-result SQL (DuckDB dialect) stating what the unit-tree queries return.

Each constant is an independent statement of a query's result over the source
tables registered as views under their own names. The recursive walks are
bounded at 300 steps, well beyond the depth of any valid chain, so that the
walks of nodes caught in a cycle stop; taking the least distance per pair
removes the repeats.
"""

SCOPE_FILTER = (
    "starts_with(path, 'Northvale Municipality') AND level_title IS NOT NULL "
    "AND level_title NOT IN ('Section level', 'NY1 level')"
)

SCOPED_UNITS_SQL = f"""
SELECT unit_id, parent_id, name, path, level_title FROM org_units WHERE {SCOPE_FILTER}
"""

RELATED_UNITS_SQL = f"""
WITH s AS (SELECT * FROM org_units WHERE {SCOPE_FILTER})
SELECT s.unit_id, s.parent_id, s.name, s.path, coalesce(f.unit2_id, r.unit1_id) AS committee_id
FROM s LEFT JOIN unit_links f ON f.unit1_id = s.unit_id
       LEFT JOIN unit_links r ON r.unit2_id = s.unit_id
"""

UNIT_LABELS_SQL = r"""
SELECT u.unit_id, u.parent_id, p.name AS parent_name,
       '\..\' || p.name || '\' || u.name AS label
FROM org_units u LEFT JOIN org_units p ON p.unit_id = u.parent_id
"""

UNIT_ANCESTORS_SQL = """
WITH RECURSIVE walk(unit_id, ancestor_id, distance) AS (
  SELECT c.unit_id, p.unit_id, 1 FROM org_units c JOIN org_units p ON p.unit_id = c.parent_id
  UNION ALL
  SELECT w.unit_id, p.unit_id, w.distance + 1
  FROM walk w JOIN org_units a ON a.unit_id = w.ancestor_id JOIN org_units p ON p.unit_id = a.parent_id
  WHERE w.distance < 300)
SELECT unit_id, ancestor_id, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY unit_id, ancestor_id
"""

# Walk up from every unit, carrying the path rebuilt so far; the last step tells how the chain ends.
_UPWARD_WALK = r"""
walk(unit_id, cur, steps, rebuilt) AS (
  SELECT unit_id, unit_id, 0, name FROM org_units
  UNION ALL
  SELECT w.unit_id, p.unit_id, w.steps + 1, p.name || '\' || w.rebuilt
  FROM walk w JOIN org_units c ON c.unit_id = w.cur JOIN org_units p ON p.unit_id = c.parent_id
  WHERE w.steps < 300),
chain_end AS (
  SELECT unit_id, arg_max(cur, steps) AS top, arg_max(rebuilt, steps) AS rebuilt, max(steps) AS steps
  FROM walk GROUP BY unit_id),
rooted AS (
  SELECT e.unit_id, e.rebuilt FROM chain_end e JOIN org_units t ON t.unit_id = e.top
  WHERE t.parent_id IS NULL AND e.steps < 300)
"""

UNIT_TREE_ANOMALIES_SQL = f"""
WITH RECURSIVE {_UPWARD_WALK}
SELECT e.unit_id, CASE WHEN e.steps >= 300 THEN 'cycle' ELSE 'orphan' END AS kind
FROM chain_end e JOIN org_units t ON t.unit_id = e.top
WHERE e.steps >= 300 OR t.parent_id IS NOT NULL
"""

UNIT_PATH_CHECK_SQL = f"""
WITH RECURSIVE {_UPWARD_WALK}
SELECT r.unit_id, u.path AS stored_path, r.rebuilt AS rebuilt_path
FROM rooted r JOIN org_units u ON u.unit_id = r.unit_id
WHERE u.path IS NULL OR u.path <> r.rebuilt
"""

UNIT_HEADCOUNT_ROLLUP_SQL = f"""
WITH RECURSIVE {_UPWARD_WALK},
direct AS (SELECT unit_id, count(*) AS n FROM engagements GROUP BY unit_id),
total AS (
  SELECT w.cur AS unit_id, count(*) AS te, count(DISTINCT e.person_id) AS tp
  FROM walk w JOIN rooted r ON r.unit_id = w.unit_id JOIN engagements e ON e.unit_id = w.unit_id
  GROUP BY w.cur)
SELECT r.unit_id, coalesce(d.n, 0) AS direct_engagements, coalesce(t.te, 0) AS total_engagements,
       coalesce(t.tp, 0) AS total_persons
FROM rooted r LEFT JOIN direct d ON d.unit_id = r.unit_id LEFT JOIN total t ON t.unit_id = r.unit_id
"""

_INHERITANCE = f"""
s AS (SELECT * FROM org_units WHERE {SCOPE_FILTER}),
fwd AS (SELECT s.unit_id, l.unit2_id AS committee_id FROM s JOIN unit_links l ON l.unit1_id = s.unit_id),
rev AS (SELECT s.unit_id, l.unit1_id AS committee_id FROM s JOIN unit_links l ON l.unit2_id = s.unit_id
        WHERE s.unit_id NOT IN (SELECT unit_id FROM fwd)),
own AS (SELECT * FROM fwd UNION ALL SELECT * FROM rev),
inh(unit_id, name, parent_id, committee_id, depth) AS (
  SELECT s.unit_id, s.name, s.parent_id, o.committee_id, 0
  FROM s LEFT JOIN own o ON o.unit_id = s.unit_id WHERE s.parent_id IS NULL
  UNION
  SELECT c.unit_id, c.name, c.parent_id, coalesce(o.committee_id, i.committee_id), i.depth + 1
  FROM inh i JOIN s c ON c.parent_id = i.unit_id LEFT JOIN own o ON o.unit_id = c.unit_id
  WHERE i.depth < 300),
committee_inheritance AS (SELECT DISTINCT unit_id, name, parent_id, committee_id FROM inh)
"""

COMMITTEE_INHERITANCE_SQL = f"""
WITH RECURSIVE {_INHERITANCE}
SELECT * FROM committee_inheritance
"""

ENGAGEMENT_COMMITTEES_SQL = f"""
WITH RECURSIVE {_INHERITANCE}
SELECT e.engagement_id, e.person_id, e.unit_id, ci.committee_id
FROM engagements e JOIN committee_inheritance ci ON ci.unit_id = e.unit_id
"""

COMMITTEE_STAFF_COUNTS_SQL = f"""
WITH RECURSIVE {_INHERITANCE}
SELECT ci.committee_id, count(*) AS engagements, count(DISTINCT e.person_id) AS persons
FROM engagements e JOIN committee_inheritance ci ON ci.unit_id = e.unit_id
GROUP BY ci.committee_id
"""

COMMITTEE_WITHOUT_UNITS_SQL = f"""
WITH RECURSIVE {_INHERITANCE}
SELECT unit_id, name, path, level_title FROM org_units
WHERE starts_with(path, 'Joint Committees') AND parent_id IS NOT NULL
  AND unit_id NOT IN (SELECT committee_id FROM committee_inheritance WHERE committee_id IS NOT NULL)
  AND unit_id NOT IN (
    SELECT unnest([unit1_id, unit2_id]) FROM unit_links
    WHERE unit1_id IN (SELECT unit_id FROM org_units WHERE starts_with(path, 'Northvale Municipality'))
       OR unit2_id IN (SELECT unit_id FROM org_units WHERE starts_with(path, 'Northvale Municipality')))
"""

UNIT_DIRECTORY_EXPORT_SQL = f"""
WITH RECURSIVE {_INHERITANCE},
managers AS (
  SELECT r.unit_id, list({{'manager_id': r.manager_id,
         'given': CASE WHEN p.preferred_given IS NULL OR p.preferred_given = '' THEN p.given ELSE p.preferred_given END,
         'family': CASE WHEN p.preferred_family IS NULL OR p.preferred_family = '' THEN p.family ELSE p.preferred_family END,
         'level_title': r.level_title}} ORDER BY r.manager_id) AS managers
  FROM manager_roles r JOIN persons p ON p.person_id = r.person_id GROUP BY r.unit_id),
contacts AS (
  SELECT a.unit_id, list({{'type_title': a.type_title, 'value': a.value}} ORDER BY a.address_id) AS contacts
  FROM addresses a JOIN classes c ON c.class_id = a.visibility_id AND c.facet = 'visibility' AND c.code = 'V2'
  WHERE a.value <> '' AND a.unit_id IS NOT NULL GROUP BY a.unit_id),
committees AS (
  SELECT unit_id, list(DISTINCT committee_id ORDER BY committee_id) AS committee_ids
  FROM committee_inheritance WHERE committee_id IS NOT NULL GROUP BY unit_id)
SELECT u.unit_id, u.parent_id, u.name, u.path, coalesce(m.managers, []) AS managers, coalesce(c.contacts, []) AS contacts,
       coalesce(k.committee_ids, []) AS committee_ids
FROM org_units u LEFT JOIN managers m USING (unit_id) LEFT JOIN contacts c USING (unit_id) LEFT JOIN committees k USING (unit_id)
WHERE starts_with(u.path, 'Northvale Municipality')
"""
