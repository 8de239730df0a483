"""Plan shape of the core jobs: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

from pathlib import Path

import pytest

from orgspark import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["manager_audit", "staff_directory_rows", "plan_moves", "plan_prunes", "reference_integrity", "person_contacts"],
)
def test_core_plans_stay_in_the_jvm(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for op in BANNED:
        assert op not in text, f"{name} plan contains {op}"


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.manager_audit(spark, sf0001))
    # The engagement notes and start dates are never read by the audit.
    assert "note" not in text and "start_date" not in text
    assert "PushedFilters" in text


@pytest.fixture
def in_parts(spark, sf001, tmp_path) -> str:
    """The extracts with engagements in several files: Spark splits a partition by the tasks that wrote it."""
    for path in Path(sf001).iterdir():
        if path.name != "engagements.parquet":
            (tmp_path / path.name).symlink_to(path)
    spark.read.parquet(f"{sf001}/engagements.parquet").repartition(8).write.parquet(str(tmp_path / "engagements.parquet"))
    return str(tmp_path)


@pytest.fixture
def eager_splits(spark):
    """Shuffled joins only, and partitions that count as skewed when small already."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.files.openCostInBytes": "128m",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["engagement_nearest_manager", "staff_directory_rows", "manager_span", "engagement_committees"])
def test_crowded_unit_is_split(spark, in_parts, eager_splits, name):
    result = getattr(jobs, name)(spark, in_parts)
    result.collect()
    assert "skew=true" in plan_text(result)
