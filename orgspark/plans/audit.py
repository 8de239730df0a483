"""Manager registration audit.

The audited population is every manager role carrying the appraisal
responsibility, one row per duty row ("responsible roles"). Each is paired with
the primary engagements of its holder and with the holder's roles on the parent
unit; those pairings are bags, so repeated duties, two primary engagements or
two parent roles repeat a finding, as the source data implies.

All rules are column predicates over that one joined frame, so the audit is a
handful of joins on person, unit and manager ids followed by projections; no
rule needs its own pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgspark.config import AuditConfig
from orgspark.functions.columns import class_ids, full_name, iso_date, moment
from orgspark.operators.hierarchy import label_with_parent
from orgspark.operators.rows import apply_rules, duplicate_keys

# Registration rules of responsible roles, in priority order.
ROLE_RULES = (
    "no_engagement",
    "engagement_type",
    "expiring",
    "retired_unit",
    "manages_parent",
    "manager_type",
    "missing_level",
)
AUDIT_COLUMNS = [
    "rule",
    "manager_id",
    "person_id",
    "unit_id",
    "engagement_id",
    "name",
    "unit_label",
    "employee_no",
    "end_date",
    "days_left",
]


def responsible_roles(
    duties: DataFrame, roles: DataFrame, classes: DataFrame, cfg: AuditConfig, compat: bool = False
) -> DataFrame:
    """Roles that carry the audited responsibility, one row per matching duty row.

    With ``compat`` the responsibility test sits in the join condition of an
    outer join: every other duty row survives with an empty role (and later
    shows up as a nameless finding).
    """
    duty = class_ids(classes, *cfg.responsibility)
    columns = ["manager_id", "person_id", "unit_id", "type_id", "level_id", "level_title"]
    if not compat:
        return duties.join(duty, "class_id", "left_semi").select("manager_id").join(roles, "manager_id").select(*columns)
    marked = duties.join(duty.withColumn("_duty", F.lit(True)), "class_id", "left").select(
        F.col("manager_id").alias("_duty_manager"), "_duty"
    )
    held = roles.select(*columns)
    return marked.join(held, (F.col("_duty_manager") == F.col("manager_id")) & F.col("_duty"), "left").select(*columns)


def unit_manager_counts(responsible: DataFrame) -> DataFrame:
    """Units with more than one responsible role row, and how many (rows, not people)."""
    return duplicate_keys(responsible.where(F.col("unit_id").isNotNull()), ["unit_id"], "occurrences")


def role_rows(responsible: DataFrame, engagements: DataFrame) -> DataFrame:
    """Responsible roles paired with each primary engagement of the holder, or with none."""
    primary = engagements.where(F.col("is_primary") == F.lit(True)).select(
        "person_id", "engagement_id", "employee_no", "type_title", "end_date"
    )
    return responsible.join(primary, "person_id", "left")


def _expiry(cfg: AuditConfig) -> tuple[Column, Column]:
    """(matches, days_left) for a row with an ``end_date`` text column."""
    end = iso_date("end_date")
    matches = end.isNotNull() & (end.cast("timestamp_ntz") < moment(cfg.expiry_cutoff))
    days_left = F.datediff(end, F.lit(cfg.as_of_date)).cast("int")
    return matches, days_left


def audit_frame(
    responsible: DataFrame,
    engagements: DataFrame,
    units: DataFrame,
    roles: DataFrame,
    classes: DataFrame,
    cfg: AuditConfig,
    pair_parent_roles: bool = True,
) -> DataFrame:
    """Role rows with everything the rules look at, plus one boolean column per rule.

    With ``pair_parent_roles`` each row is also paired with the holder's roles
    on the parent unit (or none), which the parent rule needs; without it that
    rule is never set and rows are not multiplied. The root units and the
    required manager type are small lookups joined on their ids, so every rule
    is a plain column test.
    """
    rows = role_rows(responsible, engagements)
    unit_info = units.select("unit_id", F.col("parent_id").alias("parent_unit_id"), F.col("path").alias("unit_path"))
    rows = rows.join(unit_info, "unit_id", "left")
    if pair_parent_roles:
        parent_roles = roles.where(F.col("person_id").isNotNull()).select(
            F.col("unit_id").alias("parent_unit_id"), "person_id", F.col("manager_id").alias("parent_manager_id")
        )
        rows = rows.join(parent_roles, ["parent_unit_id", "person_id"], "left")
    else:
        rows = rows.withColumn("parent_manager_id", F.lit(None).cast("bigint"))
    tops = (
        units.where(F.col("parent_id").isNull() & (F.col("name") == cfg.root_unit_name))
        .select(F.col("unit_id").alias("parent_unit_id"))
        .distinct()
        .withColumn("parent_is_top", F.lit(True))
    )
    rows = rows.join(tops, "parent_unit_id", "left")
    ok_type = class_ids(classes, *cfg.manager_type, alias="type_id").withColumn("type_ok", F.lit(True))
    rows = rows.join(ok_type, "type_id", "left")

    expiring, days_left = _expiry(cfg)
    flags = {
        "no_engagement": F.col("engagement_id").isNull()
        | F.col("employee_no").isNull()
        | (F.col("employee_no") == F.lit("")),
        "engagement_type": F.col("type_title").isNotNull() & (F.col("type_title") != F.lit(cfg.engagement_type)),
        "expiring": expiring,
        "retired_unit": F.coalesce(F.col("unit_path").startswith(cfg.retired_prefix), F.lit(False)),
        "manages_parent": F.col("parent_manager_id").isNotNull() & F.col("parent_is_top").isNull(),
        "manager_type": F.col("type_ok").isNull(),
        "missing_level": F.col("level_id").isNull(),
    }
    out = rows.withColumn("days_to_end", days_left)
    for rule, cond in flags.items():
        out = out.withColumn(f"is_{rule}", F.coalesce(cond, F.lit(False)))
    return out


def rule_tests() -> list[tuple[str, Column]]:
    """The registration rules as (name, test) over an audit frame, in priority order."""
    return [(rule, F.col(f"is_{rule}")) for rule in ROLE_RULES]


def rule_findings(frame: DataFrame, rule: str, extra: list[str]) -> DataFrame:
    """Rows breaking one rule, whatever the other rules say."""
    return frame.where(F.col(f"is_{rule}")).select("manager_id", "person_id", "unit_id", "engagement_id", *extra)


def audit_role_findings(frame: DataFrame) -> DataFrame:
    """Role rows breaking any rule, labelled with the first one; days left only for expiring."""
    labelled = apply_rules(frame, rule_tests())
    return labelled.select(
        "manager_id",
        "person_id",
        "unit_id",
        "engagement_id",
        "rule",
        F.when(F.col("rule") == "expiring", F.col("days_to_end")).cast("int").alias("days_left"),
        "employee_no",
        "end_date",
    )


def audit_multiple_managers(responsible: DataFrame, engagements: DataFrame) -> DataFrame:
    """Role rows on units that carry more than one responsible role row."""
    counts = unit_manager_counts(responsible)
    return (
        role_rows(responsible, engagements)
        .join(counts, "unit_id")
        .select("manager_id", "person_id", "unit_id", "engagement_id", "occurrences", "employee_no", "end_date")
    )


def audit_title_without_role(
    engagements: DataFrame, roles: DataFrame, persons: DataFrame, classes: DataFrame, cfg: AuditConfig
) -> DataFrame:
    """Engagements with a manager job title whose person holds no manager role of any kind."""
    holders = roles.where(F.col("person_id").isNotNull()).select("person_id").distinct()
    jobs = F.broadcast(
        classes.select(F.col("class_id").alias("job_class_id"), F.col("code").alias("job_code"), F.col("title").alias("job_class_title"))
    )
    names = persons.select("person_id", full_name("given", "family").alias("name"))
    return (
        engagements.where(F.col("job_title").isin(*cfg.manager_titles))
        .join(holders, "person_id", "left_anti")
        .join(names, "person_id", "left")
        .join(jobs, "job_class_id", "left")
        .select("person_id", "engagement_id", "name", "employee_no", "end_date", "job_code", "job_class_title")
    )


def audit_rule_matrix(frame: DataFrame, responsible: DataFrame) -> DataFrame:
    """Every (manager, rule) broken by at least one of the manager's role rows, all rules at once."""
    counts = unit_manager_counts(responsible).select("unit_id", F.lit(True).alias("is_multiple_managers"))
    flagged = frame.join(counts, "unit_id", "left")
    rules = list(ROLE_RULES) + ["multiple_managers"]
    hits = F.array(*[F.when(F.coalesce(F.col(f"is_{r}"), F.lit(False)), F.lit(r)) for r in rules])
    return (
        flagged.select("manager_id", F.explode(hits).alias("rule"))
        .where(F.col("rule").isNotNull())
        .distinct()
    )


def manager_audit(
    responsible: DataFrame,
    engagements: DataFrame,
    units: DataFrame,
    roles: DataFrame,
    persons: DataFrame,
    classes: DataFrame,
    cfg: AuditConfig,
) -> DataFrame:
    """The full audit: rule breaches of responsible roles, manager titles without a role, units with several managers.

    A bag: repeated rows are part of the answer. Every row carries the legal
    name of its person, the ``\\..\\parent\\unit`` label of its unit, and the
    employee number and end date of its engagement.
    """
    frame = audit_frame(responsible, engagements, units, roles, classes, cfg)
    findings = audit_role_findings(frame).select(
        "rule", "manager_id", "person_id", "unit_id", "engagement_id", "employee_no", "end_date", "days_left"
    )
    titles = audit_title_without_role(engagements, roles, persons, classes, cfg).select(
        F.lit("title_without_role").alias("rule"),
        F.lit(None).cast("bigint").alias("manager_id"),
        "person_id",
        F.lit(None).cast("bigint").alias("unit_id"),
        "engagement_id",
        "employee_no",
        "end_date",
        F.lit(None).cast("int").alias("days_left"),
    )
    multiple = audit_multiple_managers(responsible, engagements).select(
        F.lit("multiple_managers").alias("rule"),
        "manager_id",
        "person_id",
        "unit_id",
        "engagement_id",
        "employee_no",
        "end_date",
        F.lit(None).cast("int").alias("days_left"),
    )
    rows = findings.unionByName(titles).unionByName(multiple)
    names = persons.select("person_id", full_name("given", "family").alias("name"))
    labels = label_with_parent(units).select("unit_id", F.col("label").alias("unit_label"))
    return (
        rows.join(names, "person_id", "left")
        .join(labels, "unit_id", "left")
        .select(*AUDIT_COLUMNS)
    )


def in_report_order(audit: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Audit rows by rule, then name."""
    return audit.orderBy(F.col("rule").asc_nulls_first(), _name_key(cfg).asc_nulls_first())


def _name_key(cfg: AuditConfig) -> Column:
    """The name as sorted in reports: by code point, or under the configured collation."""
    return F.collate(F.col("name"), cfg.name_collation) if cfg.name_collation else F.col("name")


def finding_links(audit: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Audit rows with links to the person's and the unit's page in the organisation system."""
    return audit.select(
        "rule",
        "manager_id",
        "person_id",
        "unit_id",
        "name",
        F.concat(F.lit(cfg.person_url), F.col("person_id").cast("string")).alias("person_url"),
        F.concat(F.lit(cfg.unit_url), F.col("unit_id").cast("string"), F.lit(cfg.unit_url_suffix)).alias("unit_url"),
    )
