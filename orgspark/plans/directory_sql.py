"""Expected-result SQL (DuckDB dialect) stating what the directory reconciliation queries return."""

from orgspark.functions.dn import _FOLD_FROM, _FOLD_TO

ROOT = "OU=Staff,DC=corp,DC=example"
INACTIVE = "OU=New accounts,OU=Staff,DC=corp,DC=example"


def _fold(x: str) -> str:
    return f"replace(replace(translate({x}, '{_FOLD_FROM},', '{_FOLD_TO}'), 'ß', 'ss'), 'ẞ', 'ss')"


def _parent(x: str) -> str:
    # Text after the first comma that is not preceded by a backslash.
    return rf"CASE WHEN regexp_matches({x}, '^(|.*?[^\\]),') THEN regexp_extract({x}, '^(|.*?[^\\]),(.*)$', 2) END"


def _dn_of(path: str) -> str:
    return (
        f"array_to_string(list_transform(list_reverse(string_split({_fold(path)}, '\\')), lambda s: 'OU=' || s), ',')"
        f" || ',{ROOT}'"
    )


ACCOUNTS_IN_SCOPE_SQL = f"""
SELECT account_id, username, dn, enabled, org_path FROM dir_accounts
WHERE ends_with(lower(dn), ',{ROOT.lower()}')
"""

SANITIZED_PATHS_SQL = f"""
SELECT DISTINCT org_path, {_fold('org_path')} AS folded FROM dir_accounts WHERE org_path IS NOT NULL AND org_path <> ''
"""

TARGET_DNS_SQL = f"""
SELECT account_id, org_path, {_dn_of('org_path')} AS target_dn FROM dir_accounts
WHERE org_path IS NOT NULL AND org_path <> ''
"""

CONTAINER_PARENTS_SQL = f"""
WITH c AS (SELECT dn, {_parent('dn')} AS parent_dn FROM dir_containers)
SELECT dn, parent_dn, coalesce(lower(parent_dn) IN (SELECT lower(dn) FROM dir_containers), false) AS parent_exists FROM c
"""

_MOVES = f"""
sc AS (SELECT * FROM dir_accounts WHERE ends_with(lower(dn), ',{ROOT.lower()}')),
x AS (SELECT sc.*, {_parent('dn')} AS container,
             CASE WHEN org_path IS NOT NULL AND org_path <> '' THEN {_dn_of('org_path')} END AS target FROM sc),
y AS (SELECT x.*, coalesce(lower(target) IN (SELECT lower(dn) FROM dir_containers), false) AS target_exists FROM x),
z AS (SELECT y.*, CASE
        WHEN org_path IS NULL OR org_path = '' THEN 'skip_no_path'
        WHEN NOT enabled AND lower(container) = '{INACTIVE.lower()}' THEN 'skip_inactive'
        WHEN NOT enabled AND lower(container) = '{ROOT.lower()}' THEN 'move_inactive'
        WHEN lower(container) = lower(target) THEN 'in_place'
        WHEN target_exists THEN 'move'
        ELSE 'create_and_move' END AS action FROM y),
moves AS (
  SELECT account_id, username, dn, action,
         CASE WHEN action IN ('skip_no_path', 'skip_inactive') THEN NULL
              WHEN action = 'move_inactive' THEN '{INACTIVE}' ELSE target END AS target_dn, container, org_path
  FROM z),
paths AS (SELECT DISTINCT org_path FROM moves WHERE action = 'create_and_move'),
levels AS (
  SELECT string_split({_fold('org_path')}, '\\') AS segs, string_split(org_path, '\\') AS shown,
         unnest(generate_series(1, len(string_split(org_path, '\\')))) AS j
  FROM paths),
level_dns AS (
  SELECT array_to_string(list_transform(list_reverse(segs[1:j]), lambda s: 'OU=' || s), ',') || ',{ROOT}' AS dn,
         shown[j] AS display_name, j AS depth FROM levels),
creates AS (
  SELECT min(dn) AS dn, {_parent('min(dn)')} AS parent_dn,
         regexp_extract(split_part(min(dn), ',', 1), '^[^=]*=(.*)$', 1) AS name,
         min(display_name) AS display_name, CAST(min(depth) AS INTEGER) AS depth
  FROM level_dns WHERE lower(dn) NOT IN (SELECT lower(dn) FROM dir_containers) GROUP BY lower(dn)),
occupied AS (
  SELECT DISTINCT lower(CASE WHEN action IN ('move_inactive', 'move', 'create_and_move') THEN target_dn
                             ELSE container END) AS occ_dn FROM moves
  UNION SELECT lower({_parent('dn')}) FROM dir_objects
  UNION SELECT '{INACTIVE.lower()}'),
alive AS (
  SELECT DISTINCT array_to_string(parts[i:], ',') AS key
  FROM (SELECT string_split(occ_dn, ',') AS parts FROM occupied WHERE occ_dn IS NOT NULL) t,
       LATERAL (SELECT unnest(generate_series(1, len(t.parts))) AS i)),
prunes AS (
  SELECT dn, CAST(len(string_split(dn, ',')) - 3 AS INTEGER) AS depth FROM dir_containers
  WHERE ends_with(lower(dn), ',{ROOT.lower()}') AND NOT contains(lower(dn), 'ou=di,')
    AND lower(dn) NOT IN (SELECT key FROM alive))
"""

PLAN_MOVES_SQL = f"WITH {_MOVES} SELECT account_id, username, dn, action, target_dn FROM moves"

PLAN_CREATES_SQL = f"WITH {_MOVES} SELECT * FROM creates"

PLAN_PRUNES_SQL = f"WITH {_MOVES} SELECT * FROM prunes"

RECONCILE_SUMMARY_SQL = f"""WITH {_MOVES}
SELECT (SELECT count(*) FROM sc) AS accounts,
       (SELECT count(*) FROM moves WHERE action IN ('move_inactive', 'move', 'create_and_move')) AS moves,
       (SELECT count(*) FROM creates) AS creates,
       (SELECT count(*) FROM prunes) AS removed"""

DIRECTORY_RECONCILIATION_SQL = f"""WITH {_MOVES}
SELECT 'move' AS kind, dn, target_dn FROM moves WHERE action IN ('move_inactive', 'move', 'create_and_move')
UNION ALL SELECT 'create', dn, parent_dn FROM creates
UNION ALL SELECT 'remove', dn, NULL FROM prunes"""

RECONCILE_ONE_ACCOUNT_SQL = f"""WITH {_MOVES}
SELECT account_id, username, dn, action, target_dn FROM moves
WHERE lower(username) = lower((SELECT arg_min(username, account_id) FROM dir_accounts))"""

STALE_CONTAINERS_SQL = f"""
WITH paths AS (SELECT DISTINCT path FROM org_units WHERE starts_with(path, 'Northvale Municipality')),
targets AS (SELECT lower({_dn_of('path')}) AS t FROM paths
            UNION SELECT '{INACTIVE.lower()}'),
keep AS (
  SELECT DISTINCT array_to_string(parts[i:], ',') AS key
  FROM (SELECT string_split(t, ',') AS parts FROM targets) x,
       LATERAL (SELECT unnest(generate_series(1, len(x.parts))) AS i)),
occ AS (
  SELECT DISTINCT lower({_parent('dn')}) AS o FROM dir_accounts
  UNION SELECT DISTINCT lower({_parent('dn')}) FROM dir_objects),
occupied AS (
  SELECT DISTINCT array_to_string(parts[i:], ',') AS key
  FROM (SELECT string_split(o, ',') AS parts FROM occ WHERE o IS NOT NULL) x,
       LATERAL (SELECT unnest(generate_series(1, len(x.parts))) AS i))
SELECT dn, CAST(len(string_split(dn, ',')) - 3 AS INTEGER) AS depth,
       lower(dn) IN (SELECT key FROM occupied) AS occupied
FROM dir_containers
WHERE ends_with(lower(dn), ',{ROOT.lower()}') AND NOT contains(lower(dn), 'ou=di,')
  AND lower(dn) NOT IN (SELECT key FROM keep)
"""
