"""Every query with a fixed answer, compared with an independent SQL statement of that answer.

The statements run in DuckDB over the same extracts (sf0.01), registered as
views under their table names; results are compared as multisets of rows.
"""

from __future__ import annotations

import pytest

from oracle import compare
from orgspark import jobs
from orgspark.plans import audit_sql, changes_sql, directory_sql, managers_sql, people_sql, staffing_sql, units_sql

CASES = {
    "scoped_units": units_sql.SCOPED_UNITS_SQL,
    "related_units": units_sql.RELATED_UNITS_SQL,
    "unit_labels": units_sql.UNIT_LABELS_SQL,
    "unit_ancestors": units_sql.UNIT_ANCESTORS_SQL,
    "unit_tree_anomalies": units_sql.UNIT_TREE_ANOMALIES_SQL,
    "unit_path_check": units_sql.UNIT_PATH_CHECK_SQL,
    "unit_headcount_rollup": units_sql.UNIT_HEADCOUNT_ROLLUP_SQL,
    "committee_inheritance": units_sql.COMMITTEE_INHERITANCE_SQL,
    "engagement_committees": units_sql.ENGAGEMENT_COMMITTEES_SQL,
    "committee_staff_counts": units_sql.COMMITTEE_STAFF_COUNTS_SQL,
    "committee_without_units": units_sql.COMMITTEE_WITHOUT_UNITS_SQL,
    "preferred_names": people_sql.PREFERRED_NAMES_SQL,
    "eligible_engagements": people_sql.ELIGIBLE_ENGAGEMENTS_SQL,
    "manager_levels": people_sql.MANAGER_LEVELS_SQL,
    "person_top_manager_role": people_sql.PERSON_TOP_MANAGER_ROLE_SQL,
    "person_primary_email": people_sql.PERSON_PRIMARY_EMAIL_SQL,
    "person_contacts": people_sql.PERSON_CONTACTS_SQL,
    "engagement_nearest_manager": people_sql.ENGAGEMENT_NEAREST_MANAGER_SQL,
    "staff_directory_rows": people_sql.STAFF_DIRECTORY_ROWS_SQL,
    "manager_span": people_sql.MANAGER_SPAN_SQL,
    "directory_top_rows": people_sql.DIRECTORY_TOP_ROWS_SQL,
    "staff_directory_export": people_sql.STAFF_DIRECTORY_EXPORT_SQL,
    "flat_csv_export": people_sql.FLAT_CSV_EXPORT_SQL,
    "flat_json_export": people_sql.FLAT_JSON_EXPORT_SQL,
    "flat_xml_export": people_sql.FLAT_XML_EXPORT_SQL,
    "nested_json_export": people_sql.NESTED_JSON_EXPORT_SQL,
    "export_round_trip": people_sql.EXPORT_ROUND_TRIP_SQL,
    "responsible_roles": audit_sql.RESPONSIBLE_ROLES_SQL,
    "unit_manager_counts": audit_sql.UNIT_MANAGER_COUNTS_SQL,
    "audit_no_engagement": audit_sql.AUDIT_NO_ENGAGEMENT_SQL,
    "audit_engagement_type": audit_sql.AUDIT_ENGAGEMENT_TYPE_SQL,
    "audit_expiring": audit_sql.AUDIT_EXPIRING_SQL,
    "audit_retired_unit": audit_sql.AUDIT_RETIRED_UNIT_SQL,
    "audit_manages_parent": audit_sql.AUDIT_MANAGES_PARENT_SQL,
    "audit_manager_type": audit_sql.AUDIT_MANAGER_TYPE_SQL,
    "audit_missing_level": audit_sql.AUDIT_MISSING_LEVEL_SQL,
    "audit_multiple_managers": audit_sql.AUDIT_MULTIPLE_MANAGERS_SQL,
    "audit_title_without_role": audit_sql.AUDIT_TITLE_WITHOUT_ROLE_SQL,
    "audit_role_findings": audit_sql.AUDIT_ROLE_FINDINGS_SQL,
    "audit_rule_matrix": audit_sql.AUDIT_RULE_MATRIX_SQL,
    "manager_audit": audit_sql.MANAGER_AUDIT_SQL,
    "finding_links": audit_sql.FINDING_LINKS_SQL,
    "findings_flag_new": changes_sql.FINDINGS_FLAG_NEW_SQL,
    "audit_alert_outbox": changes_sql.AUDIT_ALERT_OUTBOX_SQL,
    "audit_snapshot_advance": changes_sql.AUDIT_SNAPSHOT_ADVANCE_SQL,
    "manager_audit_daily": changes_sql.MANAGER_AUDIT_DAILY_SQL,
    "finding_persistence": changes_sql.FINDING_PERSISTENCE_SQL,
    "engagements_for_listed_persons": changes_sql.ENGAGEMENTS_FOR_LISTED_PERSONS_SQL,
    "findings_csv_export": changes_sql.FINDINGS_CSV_EXPORT_SQL,
    "audit_history_stream": changes_sql.AUDIT_HISTORY_STREAM_SQL,
    "reference_integrity": changes_sql.REFERENCE_INTEGRITY_SQL,
    "source_ingest": changes_sql.SOURCE_INGEST_SQL,
    "query_file_export": changes_sql.QUERY_FILE_EXPORT_SQL,
    "accounts_in_scope": directory_sql.ACCOUNTS_IN_SCOPE_SQL,
    "sanitized_paths": directory_sql.SANITIZED_PATHS_SQL,
    "target_dns": directory_sql.TARGET_DNS_SQL,
    "container_parents": directory_sql.CONTAINER_PARENTS_SQL,
    "plan_moves": directory_sql.PLAN_MOVES_SQL,
    "plan_creates": directory_sql.PLAN_CREATES_SQL,
    "plan_prunes": directory_sql.PLAN_PRUNES_SQL,
    "reconcile_summary": directory_sql.RECONCILE_SUMMARY_SQL,
    "directory_reconciliation": directory_sql.DIRECTORY_RECONCILIATION_SQL,
    "reconcile_one_account": directory_sql.RECONCILE_ONE_ACCOUNT_SQL,
    "stale_containers": directory_sql.STALE_CONTAINERS_SQL,
    "engagement_history_update": staffing_sql.ENGAGEMENT_HISTORY_UPDATE_SQL,
    "engagement_turnover": staffing_sql.ENGAGEMENT_TURNOVER_SQL,
    "staff_directory_changes": staffing_sql.STAFF_DIRECTORY_CHANGES_SQL,
    "reporting_lines": managers_sql.REPORTING_LINES_SQL,
    "vacant_unit_managers": managers_sql.VACANT_UNIT_MANAGERS_SQL,
    "unit_manager_gaps": managers_sql.UNIT_MANAGER_GAPS_SQL,
    "engagement_start_manager": managers_sql.ENGAGEMENT_START_MANAGER_SQL,
    "unit_directory_export": units_sql.UNIT_DIRECTORY_EXPORT_SQL,
    "finding_changes_stream": changes_sql.FINDING_CHANGES_STREAM_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    ok, message = compare(getattr(jobs, name)(spark, sf001), sf001, CASES[name])
    assert ok, message
