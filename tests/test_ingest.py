"""Loading with quarantine: faults are found once per row, and a rerun replaces its output."""

from __future__ import annotations

from builders import write_tables
from orgspark.session import scratch_scope
from orgspark.sources import ingest as I
from orgspark.sources.tables import Tables


def extract(spark, folder):
    return write_tables(
        spark,
        folder,
        {
            "org_units": [
                {"unit_id": 1, "name": "r"},
                {"unit_id": 2, "parent_id": 1, "name": "a"},
                {"unit_id": 2, "parent_id": 1, "name": "a again"},  # repeated key: both rows bad
                {"unit_id": 3, "parent_id": 1, "name": None},  # missing name
            ],
            "persons": [{"person_id": 10, "given": "g", "family": "f"}],
            "engagements": [
                {"engagement_id": 100, "person_id": 10, "unit_id": 1},
                {"engagement_id": 101, "person_id": 99, "unit_id": 1},  # unknown person
                {"engagement_id": 102, "person_id": 10, "unit_id": 77, "employee_no": None},  # unknown unit
                {"engagement_id": 103, "person_id": 99, "unit_id": None},  # two faults, counted once
            ],
            "unit_links": [{"unit1_id": 1, "unit2_id": 3}, {"unit1_id": 1, "unit2_id": 3}],  # repeats are kept
            "manager_duties": [{"manager_id": 5, "class_id": 1}],  # role does not exist
        },
    )


def counts(df):
    return {r.table_name: (r.rows_read, r.rows_kept, r.rows_quarantined) for r in df.collect()}


def test_quarantine_and_rerun(spark, tmp_path):
    root = extract(spark, str(tmp_path / "extract"))
    out = str(tmp_path / "loaded")
    first = counts(I.ingest(spark, root, out))
    assert first["org_units"] == (4, 1, 3)
    assert first["engagements"] == (4, 1, 3)
    assert first["unit_links"] == (2, 2, 0)
    assert first["manager_duties"] == (1, 0, 1)
    assert first["classes"] == (0, 0, 0)
    reasons = {(r.table_name, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert ("org_units", "duplicate unit_id") in reasons and ("engagements", "unknown person_id") in reasons
    assert ("engagements", "missing unit_id") in reasons and ("org_units", "missing name") in reasons
    clean = I.clean_rows(Tables(spark, root), out, "engagements")
    assert clean.columns == Tables(spark, root).engagements.columns
    assert [r.engagement_id for r in clean.collect()] == [100]
    again = counts(I.ingest(spark, root, out))
    assert again == first
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(v[2] for v in first.values())


def test_rows_stay_where_they_are(spark, tmp_path):
    """Only keys are exchanged between tasks; the rows meet the few faulty keys without being moved."""
    t = Tables(spark, extract(spark, str(tmp_path)))
    with scratch_scope(spark):
        known = I.written_keys(t)
        flagged = I.flag_bad_rows(t, "engagements", known)
        plan = flagged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
        assert {r.engagement_id: r._reason for r in flagged.collect()} == {
            100: None, 101: "unknown person_id", 102: "unknown unit_id", 103: "missing unit_id"
        }
