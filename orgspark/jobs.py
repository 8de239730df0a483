"""Ready-to-run jobs: each takes a session and the folder holding the source extracts.

These are the entry points a scheduler calls. They read the extracts with
their declared schemas, apply the settings of :data:`orgspark.config.SNAPSHOT`
(override by calling the ``orgspark.plans`` functions directly), and return
the result as a DataFrame. Jobs that write files or tables put them in a new
folder under the session's shared checkpoint folder and return what they wrote
read back.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgspark.config import SNAPSHOT, OrgConfig
from orgspark.functions.columns import class_ids
from orgspark.operators import versions as V
from orgspark.plans import audit as A
from orgspark.plans import changes as C
from orgspark.plans import exports as E
from orgspark.plans import directory as R
from orgspark.plans import duplicates as D
from orgspark.plans import managers as M
from orgspark.plans import people as P
from orgspark.plans import staffing as T
from orgspark.plans import units as U
from orgspark.session import scratch_scope, track, work_path
from orgspark.sinks import formats as X
from orgspark.sources import ingest as I
from orgspark.sources.query_file import bundled_query, run_sql
from orgspark.sources.tables import SCHEMAS, Tables, partition_values, table_path
from orgspark.streaming import history as S
from orgspark.streaming import problems as O

# ---------------------------------------------------------------- unit trees


def scoped_units(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Administrative units inside the organisation prefix and outside the excluded levels."""
    return U.scoped_units(Tables(spark, root).org_units, cfg.scope)


def related_units(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Each scoped unit with its directly linked staff committee, whichever side of the link it is on."""
    t = Tables(spark, root)
    return U.related_units(t.org_units, t.unit_links, cfg.scope)


def unit_labels(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Each unit with its parent and the short label ``\\..\\parent\\unit``."""
    return U.unit_labels(Tables(spark, root).org_units)


def unit_ancestors(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Closure of the unit trees: every unit with each ancestor and the distance to it."""
    return U.unit_ancestors(Tables(spark, root).org_units)


def unit_tree_anomalies(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Units whose parent chain ends at a missing unit or runs into a cycle."""
    return U.unit_tree_anomalies(Tables(spark, root).org_units)


def unit_path_check(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Units whose stored path disagrees with the path rebuilt from names up the tree."""
    return U.unit_path_check(Tables(spark, root).org_units)


def unit_headcount_rollup(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Engagement and person counts per unit, directly and over its subtree."""
    t = Tables(spark, root)
    return U.unit_headcount_rollup(t.org_units, t.engagements)


def committee_inheritance(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """Committee of each scoped unit, own or inherited from the nearest ancestor; written as a table."""
    t = Tables(spark, root)
    out = out or work_path(spark, "committee_inheritance")
    with scratch_scope(spark):
        result = U.committee_inheritance(t.org_units, t.unit_links, cfg.scope)
        result.write.mode("overwrite").parquet(out)
    return spark.read.schema(result.schema).parquet(out)


def engagement_committees(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Each employment with the staff committees covering its unit by inheritance."""
    t = Tables(spark, root)
    # The inheritance is a written table, so the join can split a crowded unit.
    return U.engagement_committees(t.engagements, committee_inheritance(spark, root, cfg))


def committee_without_units(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Staff committees that no administrative unit belongs to, directly or by inheritance."""
    t = Tables(spark, root)
    inheritance = U.committee_inheritance(t.org_units, t.unit_links, cfg.scope)
    return U.committee_without_units(t.org_units, t.unit_links, inheritance, cfg.scope)


def committee_staff_counts(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Engagements and persons covered by each staff committee."""
    return U.committee_staff_counts(engagement_committees(spark, root, cfg))


# ---------------------------------------------------------------- staff directory


def preferred_names(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Each person's display name: nickname where registered, else legal name, per part."""
    return P.preferred_names(Tables(spark, root).persons)


def eligible_engagements(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Engagements of salaried and hourly staff, the population of the staff directory."""
    return P.eligible_engagements(Tables(spark, root).engagements, cfg.people)


def manager_levels(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Every manager role with its holder's names and the rank of its level."""
    t = Tables(spark, root)
    return P.manager_levels(t.manager_roles, t.persons, cfg.people)


def person_top_manager_role(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """For each person holding manager roles, the single best-ranked role."""
    return P.person_top_manager_role(Tables(spark, root).manager_roles, cfg.people)


def person_primary_email(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """One e-mail address per person."""
    return P.person_primary_email(Tables(spark, root).addresses, cfg.people)


def person_contacts(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """E-mail, listed phone and mobile per person, one row per phone and mobile combination."""
    t = Tables(spark, root)
    return P.person_contacts(t.persons, t.addresses, t.classes, cfg.people)


def engagement_nearest_manager(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """For each engagement, the manager of its unit or else of the closest unit above it."""
    t = Tables(spark, root)
    return P.engagement_nearest_manager(t.engagements, t.org_units, t.manager_roles)


def manager_span(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Per manager role, the engagements and persons whose nearest manager it is."""
    t = Tables(spark, root)
    return P.manager_span(t.engagements, t.org_units, t.manager_roles)


def staff_directory_rows(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """The flat staff directory."""
    t = Tables(spark, root)
    return P.staff_directory_rows(
        t.persons, t.engagements, t.org_units, t.manager_roles, t.addresses, t.classes, cfg.people, cfg.scope
    )


def directory_top_rows(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """The first three rows of the flat staff directory in person order."""
    return P.directory_top_rows(staff_directory_rows(spark, root, cfg), 3)


def staff_directory_nested(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """The staff directory nested per person, without writing it."""
    return P.nest_directory(staff_directory_rows(spark, root, cfg))


# ---------------------------------------------------------------- managers above people and over time


def reporting_lines(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Each employee's line of managers: its length, its top, and whether it runs in a circle."""
    t = Tables(spark, root)
    return M.reporting_lines(t.engagements, t.org_units, t.manager_roles)


def vacant_unit_managers(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Units whose appraisal-responsible manager roles are all vacant, and since when."""
    t = Tables(spark, root)
    duty = class_ids(t.classes, *cfg.audit.responsibility)
    return M.vacant_units(t.manager_roles, t.manager_duties.join(duty, "class_id", "left_semi"), t.manager_role_periods, t.org_units, cfg.history.current)


def unit_manager_gaps(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Periods in which a unit had no manager, between or after its recorded ones."""
    return M.manager_gaps(Tables(spark, root).manager_role_periods, cfg.history.current)


def engagement_start_manager(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """For each engagement, the nearest manager on the day it started."""
    t = Tables(spark, root)
    return M.start_managers(t.engagements, t.org_units, t.manager_role_periods)


def duplicate_persons(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Groups of people probably registered more than once, for HR to check and merge."""
    t = Tables(spark, root)
    return D.duplicate_persons(t.persons, t.addresses, cfg.people)


# ---------------------------------------------------------------- changes between extracts


def engagement_history_update(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, store: str | None = None) -> DataFrame:
    """Brings the stored history of engagements up to date with the current extract and returns all versions.

    ``store`` holds the history from one extract to the next; an empty one begins with the earlier extract. Repeating
    an update with the same extract changes nothing.
    """
    t = Tables(spark, root)
    store = store or work_path(spark, "engagement_history")
    if not partition_values(spark, f"{store}/open", "day"):
        V.update_versions(t.engagements_earlier, store, cfg.history.earlier)
    V.update_versions(t.engagements, store, cfg.history.current)
    return V.read_versions(spark, store, SCHEMAS["engagements"])


def engagement_turnover(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Engagements started, ended and moved between the two extracts, per unit with everything below it."""
    t = Tables(spark, root)
    return T.engagement_turnover(t.org_units, t.engagements_earlier, t.engagements)


def staff_directory_changes(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """Writes what changed in the staff directory between the two extracts as JSON, one document per person, and returns it read back.

    The directory is only built for people whose engagements changed.
    """
    t = Tables(spark, root)
    out = out or work_path(spark, "directory_changes")
    with scratch_scope(spark):
        people = _stage(spark, T.changed_staff(t.engagements_earlier, t.engagements, cfg.people), "changed_staff")

        def directory(engagements: DataFrame) -> DataFrame:
            tables = [rows.join(people, "person_id", "left_semi") for rows in (t.persons, engagements)]
            roles, addresses = t.manager_roles, t.addresses
            return P.nest_directory(P.staff_directory_rows(*tables, t.org_units, roles, addresses, t.classes, cfg.people, cfg.scope))

        changes = T.directory_changes(directory(t.engagements_earlier), directory(t.engagements))
        X.write_nested_json(changes, out, ["engagements"])
    return X.read_json(spark, out, changes.schema)


# ---------------------------------------------------------------- manager audit


def _responsible(t: Tables, cfg: OrgConfig) -> DataFrame:
    return A.responsible_roles(t.manager_duties, t.manager_roles, t.classes, cfg.audit, compat=cfg.audit.compat)


def _rule_frame(t: Tables, cfg: OrgConfig, pair_parent_roles: bool) -> DataFrame:
    return A.audit_frame(
        _responsible(t, cfg), t.engagements, t.org_units, t.manager_roles, t.classes, cfg.audit, pair_parent_roles
    )


def responsible_roles(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Manager roles that carry the staff appraisal responsibility, one row per duty row."""
    return _responsible(Tables(spark, root), cfg)


def unit_manager_counts(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Units holding more than one appraisal-responsible role row, with their count."""
    return A.unit_manager_counts(_responsible(Tables(spark, root), cfg))


def audit_no_engagement(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Responsible roles whose holder has no primary engagement with an employee number."""
    return A.rule_findings(_rule_frame(Tables(spark, root), cfg, False), "no_engagement", ["employee_no"])


def audit_engagement_type(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Responsible roles whose primary engagement is not of the required type."""
    return A.rule_findings(_rule_frame(Tables(spark, root), cfg, False), "engagement_type", ["type_title"])


def audit_expiring(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Responsible roles whose primary engagement ends within the warning period or has ended."""
    frame = _rule_frame(Tables(spark, root), cfg, False).withColumnRenamed("days_to_end", "days_left")
    return A.rule_findings(frame, "expiring", ["end_date", "days_left"])


def audit_retired_unit(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Responsible roles registered on a closed unit."""
    frame = _rule_frame(Tables(spark, root), cfg, False).withColumnRenamed("unit_path", "path")
    return A.rule_findings(frame, "retired_unit", ["path"])


def audit_manages_parent(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Responsible roles whose holder also manages the parent unit, the top unit excepted."""
    return A.rule_findings(_rule_frame(Tables(spark, root), cfg, True), "manages_parent", ["parent_manager_id"])


def audit_manager_type(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Responsible roles whose manager type is empty or not the required one."""
    return A.rule_findings(_rule_frame(Tables(spark, root), cfg, False), "manager_type", ["type_id"])


def audit_missing_level(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Responsible roles with no manager level."""
    return A.rule_findings(_rule_frame(Tables(spark, root), cfg, False), "missing_level", ["level_title"])


def audit_multiple_managers(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Responsible roles on units that carry more than one of them."""
    t = Tables(spark, root)
    return A.audit_multiple_managers(_responsible(t, cfg), t.engagements).select(
        "manager_id", "person_id", "unit_id", "engagement_id", "occurrences"
    )


def audit_title_without_role(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Engagements with a manager job title whose holder has no manager role at all."""
    t = Tables(spark, root)
    return A.audit_title_without_role(t.engagements, t.manager_roles, t.persons, t.classes, cfg.audit)


def audit_role_findings(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Responsible roles breaking any of the seven registration rules, labelled with the first."""
    return A.audit_role_findings(_rule_frame(Tables(spark, root), cfg, True)).select(
        "manager_id", "person_id", "unit_id", "engagement_id", "rule", "days_left"
    )


def audit_rule_matrix(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Every registration rule each responsible role breaks, not only the first."""
    t = Tables(spark, root)
    return A.audit_rule_matrix(_rule_frame(t, cfg, True), _responsible(t, cfg))


def manager_audit(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """The full manager registration audit, sorted by rule and name."""
    return A.in_report_order(_findings(spark, root, cfg), cfg.audit)


def _findings(spark: SparkSession, root: str, cfg: OrgConfig) -> DataFrame:
    """The rows of the full audit in any order, for jobs that store or compare them."""
    t = Tables(spark, root)
    return A.manager_audit(
        _responsible(t, cfg), t.engagements, t.org_units, t.manager_roles, t.persons, t.classes, cfg.audit
    )


def finding_links(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Audit findings with links to the person's and the unit's page."""
    return A.finding_links(_findings(spark, root, cfg), cfg.audit)


# ---------------------------------------------------------------- directory reconciliation

log = logging.getLogger("orgspark")


def accounts_in_scope(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Directory accounts under the managed root container."""
    return R.accounts_in_scope(Tables(spark, root).dir_accounts, cfg.directory)


def sanitized_paths(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Organisation paths folded so they can name directory containers."""
    return R.sanitized_paths(Tables(spark, root).dir_accounts)


def target_dns(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """The container each account belongs in, derived from its organisation path."""
    return R.target_dns(Tables(spark, root).dir_accounts, cfg.directory)


def container_parents(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Each directory container with its parent and whether that parent exists."""
    return R.container_parents(Tables(spark, root).dir_containers)


def plan_moves(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Skip, leave or move every account, and to which container."""
    t = Tables(spark, root)
    return R.plan_moves(t.dir_accounts, t.dir_containers, cfg.directory)


def plan_creates(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Containers to create so that every move target exists, parents first."""
    t = Tables(spark, root)
    moves = R.plan_moves(t.dir_accounts, t.dir_containers, cfg.directory)
    return R.plan_creates(moves, t.dir_accounts, t.dir_containers, cfg.directory)


def plan_prunes(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Containers left empty once the planned moves are done, deepest first."""
    t = Tables(spark, root)
    moves = R.plan_moves(t.dir_accounts, t.dir_containers, cfg.directory)
    return R.plan_prunes(moves, t.dir_containers, t.dir_objects, cfg.directory)


def stale_containers(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Containers below the root that match no unit of the organisation, and whether they are occupied."""
    t = Tables(spark, root)
    return R.stale_containers(t.org_units, t.dir_containers, t.dir_accounts, t.dir_objects, cfg.directory, cfg.scope.prefix)


def _plans(t: Tables, cfg: OrgConfig) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    d = cfg.directory
    moves = R.plan_moves(t.dir_accounts, t.dir_containers, d)
    creates = R.plan_creates(moves, t.dir_accounts, t.dir_containers, d)
    prunes = R.plan_prunes(moves, t.dir_containers, t.dir_objects, d)
    return R.accounts_in_scope(t.dir_accounts, d), moves, creates, prunes


def reconcile_summary(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Totals of one reconciliation: accounts, moves, creations and removals."""
    return R.reconcile_summary(*_plans(Tables(spark, root), cfg))


def directory_reconciliation(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """Plans moves, creations and removals; writes each plan and the totals as tables.

    Returns the combined change list read back from the written plans.
    """
    t = Tables(spark, root)
    d = cfg.directory
    out = out or work_path(spark, "directory_reconciliation")

    def written(name: str, plan: DataFrame) -> DataFrame:
        plan.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(plan.schema).parquet(f"{out}/{name}")

    # The move plan is computed once; creations and removals are planned from the written moves.
    m = written("moves", R.plan_moves(t.dir_accounts, t.dir_containers, d))
    c = written("creates", R.plan_creates(m, t.dir_accounts, t.dir_containers, d))
    p = written("prunes", R.plan_prunes(m, t.dir_containers, t.dir_objects, d))
    summary = R.reconcile_summary(m.select("account_id"), m, c, p)
    totals = written("summary", summary).first()
    log.info("reconciliation: %s accounts, %s moves, %s creates, %s removals", *totals)
    return R.directory_plan(m, c, p)


def reconcile_one_account(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, username: str | None = None) -> DataFrame:
    """The placement plan of one account given by username (by default, that of the smallest account id).

    Reports an invalid username, and plans nothing, when no account has it. A known account outside the
    managed root gives no rows.
    """
    t = Tables(spark, root)
    if username is None:
        username = t.dir_accounts.agg(F.min_by("username", "account_id")).first()[0]
    if t.dir_accounts.where(F.lower("username") == F.lower(F.lit(username or ""))).isEmpty():
        log.warning("invalid username %r: no account has it", username)
        return spark.createDataFrame([], "account_id bigint, username string, dn string, action string, target_dn string")
    return R.plan_moves(t.dir_accounts, t.dir_containers, cfg.directory, username=username)


# ---------------------------------------------------------------- staging


def _stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a new folder under the shared checkpoint folder and returns it read back.

    Used where one result feeds several outputs, so it is computed once and
    every output sees the same rows.
    """
    path = track(work_path(spark, name))
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class MissingInput(FileNotFoundError):
    """A source extract the job needs is not there."""


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _send(spark: SparkSession, alert: DataFrame, outbox: str) -> None:
    """Writes the alert to the outbox when it has rows; else only replaces an earlier run's alert by an empty one."""
    if not alert.isEmpty() or _exists(spark, outbox):
        alert.write.mode("overwrite").parquet(outbox)


def _require(spark: SparkSession, root: str, names: list[str]) -> None:
    for name in names:
        if not _exists(spark, table_path(root, name)):
            raise MissingInput(f"source extract {name} is missing under {root}")


# ---------------------------------------------------------------- daily audit cycle

_AUDIT_INPUTS = ["manager_roles", "manager_duties", "persons", "org_units", "engagements", "classes", "finding_runs"]


def findings_flag_new(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Each current finding, marked when its person was not listed in the previous stored run."""
    return C.findings_flag_new(_findings(spark, root, cfg), Tables(spark, root).finding_runs, cfg.audit)


def audit_alert_outbox(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """The report to send: the whole flagged audit when anything is new, else nothing.

    The outbox entry is written only when there are rows.
    """
    flagged = _stage(spark, findings_flag_new(spark, root, cfg), "flagged")
    alert = C.alert_rows(flagged)
    _send(spark, alert, out or work_path(spark, "outbox"))
    return alert


def audit_snapshot_advance(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, store: str | None = None) -> DataFrame:
    """Stores the current audit as the run at as_of, next to the earlier runs; returns this run's stored rows."""
    t = Tables(spark, root)
    if store is None:
        store = work_path(spark, "finding_store")
        C.seed_store(t.finding_runs, store)
    C.advance_snapshot(C.snapshot_rows(_findings(spark, root, cfg), cfg.audit), store, cfg.audit)
    return C.stored_run(spark, store, cfg.audit)


def findings_html_report(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """The flagged audit as an HTML table; returns the table rows' HTML lines."""
    flagged = _stage(spark, findings_flag_new(spark, root, cfg), "flagged")
    return C.html_report(flagged, out or work_path(spark, "report"), cfg.audit)


def manager_audit_daily(
    spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None, store: str | None = None
) -> DataFrame:
    """The daily audit: findings marked new, an alert when anything is new, the HTML report,
    and this run stored as the next baseline, in that order.

    A missing source extract stops the job before anything is written, so the
    stored baseline is left as it was. Rerunning the same day replaces that
    day's stored run. ``store`` holds the stored runs from day to day; the first
    run fills it from the extract's earlier findings.
    """
    _require(spark, root, _AUDIT_INPUTS)
    out = out or work_path(spark, "manager_audit_daily")
    t = Tables(spark, root)
    store = store or f"{out}/store"
    if not _exists(spark, store):
        C.seed_store(t.finding_runs, store)
    with scratch_scope(spark):
        audit = _stage(spark, _findings(spark, root, cfg), "audit")
        flagged = C.findings_flag_new(audit, C.previous_run(spark, store, cfg.audit), cfg.audit)
        flagged.write.mode("overwrite").parquet(f"{out}/flagged")
        flagged = spark.read.schema(flagged.schema).parquet(f"{out}/flagged")
        alert = C.alert_rows(flagged)
        _send(spark, alert, f"{out}/outbox")
        C.html_report(flagged, f"{out}/report", cfg.audit)
        C.advance_snapshot(C.snapshot_rows(audit, cfg.audit), store, cfg.audit)
    return flagged


def finding_persistence(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """How long each listed problem has stayed open across the stored daily runs."""
    return C.finding_persistence(Tables(spark, root).finding_runs)


def engagements_for_listed_persons(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """Engagements of the persons named in the latest stored audit run."""
    t = Tables(spark, root)
    return C.engagements_for_listed_persons(t.engagements, t.finding_runs)


# ---------------------------------------------------------------- exports


def findings_csv_export(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """Writes the audit as the ';' CSV hand-off file and returns it read back as text."""
    return E.csv_round_trip(manager_audit(spark, root, cfg), out or work_path(spark, "findings_csv"))


def flat_csv_export(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """Writes the flat staff directory as ';' CSV and returns it read back as text."""
    return E.csv_round_trip(staff_directory_rows(spark, root, cfg), out or work_path(spark, "directory_csv"))


def flat_json_export(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """Writes the flat staff directory as JSON Lines and returns it parsed back."""
    return E.json_round_trip(staff_directory_rows(spark, root, cfg), out or work_path(spark, "directory_json"))


def flat_xml_export(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """Writes the flat staff directory as XML and returns the elements read back as text."""
    return E.xml_round_trip(staff_directory_rows(spark, root, cfg), out or work_path(spark, "directory_xml"))


def nested_json_export(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """Writes the staff directory nested per person as JSON and returns it parsed back."""
    nested = staff_directory_nested(spark, root, cfg)
    return E.nested_json_round_trip(nested, out or work_path(spark, "directory_nested"), ["engagements"])


def staff_directory_export(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """Builds the staff directory once and exports it nested as JSON and flat as CSV and XML.

    Returns the nested documents read back.
    """
    out = out or work_path(spark, "staff_directory_export")
    with scratch_scope(spark):
        # Kept on the executors' disks, the rows stay dealt out by person, so that nesting them moves nothing.
        flat = staff_directory_rows(spark, root, cfg).persist(StorageLevel.DISK_ONLY)
        try:
            nested = P.nest_directory(flat)
            X.write_csv(flat, f"{out}/csv")
            X.write_xml(flat, f"{out}/xml", bom=False)
            X.write_nested_json(nested, f"{out}/json", ["engagements"])
        finally:
            flat.unpersist()
    return X.read_json(spark, f"{out}/json", nested.schema)


def unit_directory_export(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """Writes the organisation's units with managers, public contacts and committees as nested JSON and returns it read back."""
    t = Tables(spark, root)
    out = out or work_path(spark, "unit_directory")
    with scratch_scope(spark):
        inheritance = U.committee_inheritance(t.org_units, t.unit_links, cfg.scope)
        units = U.unit_directory(t.org_units, t.manager_roles, t.persons, t.addresses, t.classes, inheritance, cfg.people, cfg.scope)
        X.write_nested_json(units, out, ["managers", "contacts", "committee_ids"])
    return X.read_json(spark, out, units.schema)


def export_round_trip(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """Checks that every export format returns the rows it was given, an empty table included."""
    with scratch_scope(spark):
        flat = _stage(spark, staff_directory_rows(spark, root, cfg), "directory_rows")
        nested = _stage(spark, P.nest_directory(flat), "directory_nested")
        return E.export_round_trip(flat, nested, out)


# ---------------------------------------------------------------- sources


def source_ingest(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None) -> DataFrame:
    """Loads the twelve extracts with their schemas, quarantines bad rows and writes the clean tables."""
    return I.ingest(spark, root, out or work_path(spark, "ingest"))


def reference_integrity(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT) -> DataFrame:
    """For every id reference between the extracts, how many references point to a missing row."""
    return I.reference_integrity(Tables(spark, root))


def query_file_export(
    spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, out: str | None = None, query: str | None = None
) -> DataFrame:
    """Runs a SQL query over the extracts as views, and exports the result as CSV, JSON and XML. Returns the result.

    ``query`` is the text of the query, by default the bundled engagements-by-unit query. It may use the parameters
    ``:type_title`` (the managers' engagement type) and ``:prefix`` (the administration's path prefix).
    """
    t = Tables(spark, root)
    views = {name: t[name] for name in SCHEMAS}
    params = {"type_title": cfg.audit.engagement_type, "prefix": cfg.scope.prefix}
    result = _stage(spark, run_sql(spark, query or bundled_query("engagements_by_unit.sql"), views, params), "query_result")
    out = out or work_path(spark, "query_file_export")
    X.write_csv(result, f"{out}/csv")
    X.write_json(result, f"{out}/json")
    X.write_xml(result, f"{out}/xml")
    return result


# ---------------------------------------------------------------- streaming


def audit_history_stream(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, state: str | None = None) -> DataFrame:
    """Streams the stored findings and keeps per-run totals and newly listed persons.

    ``state`` holds the stream's checkpoint and per-batch counts; running again
    with the same folder resumes from the checkpoint.
    """
    state = state or work_path(spark, "audit_history")
    folder, glob = _finding_files(spark, root)
    return S.audit_history(spark, folder, f"{state}/counts", f"{state}/checkpoint", glob=glob)


def finding_changes_stream(spark: SparkSession, root: str, cfg: OrgConfig = SNAPSHOT, state: str | None = None) -> DataFrame:
    """Streams the stored findings and reports when each registration problem opened and when it was closed.

    ``state`` holds the stream's checkpoint, the listed problems and the events; running again resumes from there.
    """
    state = state or work_path(spark, "finding_changes")
    folder, glob = _finding_files(spark, root)
    # Each batch works out its runs anew from all that they list, so what is new is taken at once and not file by file.
    O.follow(S.finding_stream(spark, folder, glob, files_per_batch=None), state, f"{state}/checkpoint")
    return O.read_events(spark, state)


def _finding_files(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder and file pattern of the stored findings, which are one file or a folder of part files."""
    source = table_path(root, "finding_runs")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return source, "*.parquet"
    return root, "finding_runs.parquet"
