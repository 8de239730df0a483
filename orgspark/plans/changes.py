"""The daily audit cycle: what is new since the last stored run, the alert, the report and the store.

Stored runs live in a Parquet folder partitioned by ``run_id``; a run is
written with dynamic partition overwrite, so repeating a run replaces its own
partition and leaves every earlier one untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgspark.config import RULE_MESSAGES, AuditConfig
from orgspark.functions.columns import moment
from orgspark.operators.changes import any_flagged, flag_new, latest_run
from orgspark.operators.rows import filter_by_keys
from orgspark.sinks.formats import write_html_table
from orgspark.sources.tables import partition_values, schema

SNAPSHOT_COLUMNS = [
    "run_at",
    "person_id",
    "manager_id",
    "unit_id",
    "rule",
    "name",
    "unit_label",
    "employee_no",
    "end_date",
]


def run_id(moment: dt.datetime) -> str:
    return moment.strftime("%Y%m%dT%H%M%S")


def findings_flag_new(audit: DataFrame, history: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Every current finding, ``is_new`` when its person was not listed in the previous stored run.

    The previous run is the latest one before ``as_of``, counting only rows
    delivered by then. The rule does not matter, so a new problem of a listed
    person is not new. NULL persons match each other.
    """
    previous = latest_run(history, before=cfg.as_of, loaded_by=cfg.as_of)
    return flag_new(audit, previous, ["person_id"])


def alert_rows(flagged: DataFrame) -> DataFrame:
    """The whole flagged report when any row is new, else no rows."""
    return flagged if any_flagged(flagged) else flagged.limit(0)


def snapshot_rows(audit: DataFrame, cfg: AuditConfig) -> DataFrame:
    """The current findings in the stored-run layout, stamped with ``as_of``."""
    stamp = moment(cfg.as_of)
    return audit.select(stamp.alias("run_at"), *SNAPSHOT_COLUMNS[1:])


def advance_snapshot(rows: DataFrame, store: str, cfg: AuditConfig) -> None:
    """Stores ``rows`` as the run at ``as_of``: its own partition, replaced on a rerun, others untouched."""
    stamp = moment(cfg.as_of)
    (
        rows.withColumn("loaded_at", stamp)
        .withColumn("run_id", F.lit(run_id(cfg.as_of)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(store)
    )


def seed_store(history: DataFrame, store: str) -> None:
    """Starts a store from existing stored runs, one partition per run."""
    (
        history.withColumn("run_id", F.date_format("run_at", "yyyyMMdd'T'HHmmss"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(store)
    )


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All stored runs; ``run_id`` is the partition column, so filters on it prune whole runs."""
    return spark.read.schema(schema("finding_runs").add("run_id", "string")).parquet(store)


def previous_run(spark: SparkSession, store: str, cfg: AuditConfig) -> DataFrame:
    """The latest stored run before ``as_of`` of which rows were delivered by then.

    Only that run's partition is read, as a rule; an earlier one only if nothing of a later one had arrived.
    """
    stored = read_store(spark, store)
    for run in reversed(partition_values(spark, store, "run_id")):
        rows = stored.where((F.col("run_id") == run) & (F.col("loaded_at") <= moment(cfg.as_of))).drop("run_id")
        if run < run_id(cfg.as_of) and not rows.isEmpty():
            return rows
    return stored.limit(0)


def stored_run(spark: SparkSession, store: str, cfg: AuditConfig) -> DataFrame:
    """The stored rows of the run at ``as_of`` (partition pruning reads only that run)."""
    return read_store(spark, store).where(F.col("run_id") == run_id(cfg.as_of)).select(*SNAPSHOT_COLUMNS)


def html_report(flagged: DataFrame, path: str, cfg: AuditConfig) -> DataFrame:
    """The flagged audit as an HTML table: links to person and unit pages, new rows highlighted,
    all data escaped, and a footer explaining each rule. Rows are in report order."""
    rows = flagged.select(
        "*",
        F.concat(F.lit(cfg.person_url), F.col("person_id").cast("string")).alias("person_url"),
        F.concat(F.lit(cfg.unit_url), F.col("unit_id").cast("string"), F.lit(cfg.unit_url_suffix)).alias("unit_url"),
    ).orderBy(F.col("rule").asc_nulls_first(), F.col("name").asc_nulls_first(), F.col("manager_id"), F.col("engagement_id"))
    footer = "<p>Rows in yellow are new since the previous run.</p>\n<dl>" + "".join(
        f"<dt>{rule}</dt><dd>{text}</dd>" for rule, text in RULE_MESSAGES.items()
    ) + "</dl>"
    return write_html_table(
        rows,
        path,
        columns=[
            ("rule", "Rule"),
            ("name", "Name"),
            ("unit_label", "Unit"),
            ("employee_no", "Employee no."),
            ("end_date", "End date"),
            ("days_left", "Days left"),
        ],
        highlight="is_new",
        links={"name": "person_url", "unit_label": "unit_url"},
        title=f"Manager registration audit {cfg.as_of:%Y-%m-%d}",
        footer_html=footer,
    )


def finding_persistence(history: DataFrame) -> DataFrame:
    """Per (person, rule), the first and last run listing it, the number of runs, and whether it is still open.

    Repeated rows and delivery times are ignored; NULL persons form their own group per rule.
    """
    runs = history.select("person_id", "rule", "run_at").distinct()
    latest = history.agg(F.max("run_at").alias("last_run")).withColumn("still_open", F.lit(True))
    per_pair = runs.groupBy("person_id", "rule").agg(
        F.min("run_at").alias("first_run"), F.max("run_at").alias("last_run"), F.count(F.lit(1)).alias("runs")
    )
    return per_pair.join(F.broadcast(latest), "last_run", "left").select(
        "person_id", "rule", "first_run", "last_run", "runs", F.coalesce("still_open", F.lit(False)).alias("still_open")
    )


def engagements_for_listed_persons(engagements: DataFrame, history: DataFrame) -> DataFrame:
    """Engagements of the persons listed in the latest stored run, each once."""
    return filter_by_keys(engagements, "person_id", latest_run(history)).select(
        "engagement_id", "person_id", "unit_id", "employee_no", "end_date"
    )
