"""The daily cycle: what is new, the alert, the store and its laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import frame, write_tables
from orgspark import jobs
from orgspark.config import AuditConfig, OrgConfig
from orgspark.operators.changes import flag_new
from orgspark.plans import changes as C

AS_OF = dt.datetime(2026, 3, 2, 12, 0, 0)
CFG = AuditConfig(as_of=AS_OF)


def audit_rows(spark, rows):
    return spark.createDataFrame(rows, "rule string, person_id bigint, name string")


def history(spark, rows):
    return frame(spark, "finding_runs", rows)


def test_first_run_flags_everything(spark):
    current = audit_rows(spark, [("expiring", 1, "a"), ("no_engagement", None, None)])
    flagged = C.findings_flag_new(current, history(spark, []), CFG)
    assert {r.is_new for r in flagged.collect()} == {True}


def test_person_key_ignores_rule_and_matches_null(spark):
    day = dt.datetime(2026, 3, 1, 6)
    prev = history(
        spark,
        [
            {"run_at": day, "loaded_at": day, "person_id": 1, "rule": "expiring"},
            {"run_at": day, "loaded_at": day, "person_id": None, "rule": "no_engagement"},
            # delivered after as_of, so not part of the previous run
            {"run_at": day, "loaded_at": AS_OF + dt.timedelta(hours=1), "person_id": 2, "rule": "expiring"},
            # an older run
            {"run_at": day - dt.timedelta(days=1), "loaded_at": day, "person_id": 3, "rule": "expiring"},
        ],
    )
    current = audit_rows(spark, [("manager_type", 1, "a"), ("no_engagement", None, None), ("expiring", 2, "b"), ("expiring", 3, "c")])
    got = {r.person_id: r.is_new for r in C.findings_flag_new(current, prev, CFG).collect()}
    assert got == {1: False, None: False, 2: True, 3: True}


def test_alert_only_when_something_is_new(spark):
    same = audit_rows(spark, [("expiring", 1, "a")])
    flagged = flag_new(same, same, ["person_id"])
    assert C.alert_rows(flagged).count() == 0
    flagged = flag_new(same, same.limit(0), ["person_id"])
    assert C.alert_rows(flagged).count() == 1


def test_store_replaces_its_own_run_and_keeps_earlier_ones(spark, tmp_path):
    store = str(tmp_path / "store")
    day = dt.datetime(2026, 3, 1, 6)
    C.seed_store(history(spark, [{"run_at": day, "loaded_at": day, "person_id": 5, "rule": "expiring"}]), store)
    rows = spark.createDataFrame(
        [("expiring", 1, 10, 20, "n", "l", "e", "d")],
        "rule string, person_id bigint, manager_id bigint, unit_id bigint, name string, unit_label string, employee_no string, end_date string",
    )
    snap = C.snapshot_rows(rows, CFG)
    C.advance_snapshot(snap, store, CFG)
    C.advance_snapshot(snap, store, CFG)
    stored = C.read_store(spark, store)
    assert stored.count() == 2
    assert C.stored_run(spark, store, CFG).count() == 1
    # a run compared with itself has nothing new
    later = AuditConfig(as_of=AS_OF + dt.timedelta(days=1))
    flagged = C.findings_flag_new(rows, stored, later)
    assert flagged.where("is_new").count() == 0


def test_daily_job_leaves_store_alone_when_input_is_missing(spark, tmp_path):
    root = str(tmp_path / "extract")
    write_tables(spark, root, {}, omit=("engagements",))
    out = str(tmp_path / "daily")
    with pytest.raises(jobs.MissingInput):
        jobs.manager_audit_daily(spark, root, OrgConfig(), out=out)
    assert not (tmp_path / "daily").exists()


def test_daily_job_writes_outbox_report_and_store(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    flagged = jobs.manager_audit_daily(spark, sf0001, out=out)
    n = flagged.count()
    stored = C.stored_run(spark, f"{out}/store", CFG)
    assert stored.count() == n
    html = "".join(r.value for r in spark.read.text(f"{out}/report").collect())
    assert html.count("<tr") == n + 1 * len(list((tmp_path / "daily" / "report").glob("part-*")))
    if flagged.where(F.col("is_new")).count():
        assert spark.read.parquet(f"{out}/outbox").count() == n
    # rerunning the same day replaces that day's stored run
    jobs.manager_audit_daily(spark, sf0001, out=out)
    assert C.stored_run(spark, f"{out}/store", CFG).count() == n


def test_second_run_finds_the_first_as_baseline_and_clears_the_outbox(spark, sf0001, tmp_path):
    import dataclasses

    out, store = str(tmp_path / "daily"), str(tmp_path / "store")
    first = jobs.manager_audit_daily(spark, sf0001, out=out, store=store).count()
    later = dataclasses.replace(CFG, as_of=CFG.as_of.replace(hour=13))
    flagged = jobs.manager_audit_daily(spark, sf0001, OrgConfig(audit=later), out=out, store=store)
    assert first and flagged.count() == first and flagged.where("is_new").count() == 0
    assert not (tmp_path / "daily" / "outbox").exists() or spark.read.parquet(f"{out}/outbox").count() == 0
    assert C.stored_run(spark, store, CFG).count() == first and C.stored_run(spark, store, later).count() == first
