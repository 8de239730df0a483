"""Change detection between runs of a report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgspark.functions.columns import moment


def latest_run(runs: DataFrame, before: dt.datetime | None = None, loaded_by: dt.datetime | None = None) -> DataFrame:
    """The rows of the latest stored run (greatest ``run_at``), optionally before a moment and
    counting only rows delivered (``loaded_at``) by another.

    The latest moment is a one-row aggregate joined back on ``run_at``, so the
    filter stays a distributed equi-join with a broadcast of one row.
    """
    rows = runs
    if before is not None:
        rows = rows.where(F.col("run_at") < moment(before))
    if loaded_by is not None:
        rows = rows.where(F.col("loaded_at") <= moment(loaded_by))
    newest = rows.agg(F.max("run_at").alias("run_at")).where(F.col("run_at").isNotNull())
    return rows.join(F.broadcast(newest), "run_at")


def flag_new(current: DataFrame, previous: DataFrame, keys: list[str], flag: str = "is_new") -> DataFrame:
    """All current rows, each flagged when no previous row has the same key (NULL matches NULL).

    The previous keys are reduced to distinct values first, so the join adds no
    rows; with an empty previous run every row is new.
    """
    prev = previous.select(*[F.col(k).alias(f"_prev_{k}") for k in keys]).distinct().withColumn("_seen", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_prev_{k}"))
        cond = c if cond is None else cond & c
    joined = current.join(prev, cond, "left")
    return joined.withColumn(flag, F.col("_seen").isNull()).drop("_seen", *[f"_prev_{k}" for k in keys])


def any_flagged(flagged: DataFrame, flag: str = "is_new") -> bool:
    """True when at least one row is flagged (reads at most one row)."""
    return not flagged.where(F.col(flag)).isEmpty()
