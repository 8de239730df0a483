"""Openings and closings of problems over deliveries that come late, again, and after a restart."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from builders import frame
from orgspark import jobs
from orgspark.streaming import problems as O
from orgspark.streaming.history import finding_stream


def brute(rows) -> list:
    listed = {}
    for r in rows:
        listed.setdefault(r["run_at"], set()).add((r["rule"], r["manager_id"], r["person_id"]))
    out, before = [], set()
    for run in sorted(listed):
        out += [(run, *p, "opened") for p in listed[run] - before] + [(run, *p, "closed") for p in before - listed[run]]
        before = listed[run]
    return sorted(out, key=str)


def test_each_event_is_there_once_after_every_delivery(spark, tmp_path):
    rng = random.Random(6)
    src, state, seen = tmp_path / "src", str(tmp_path / "state"), []
    for delivery in range(5):
        batch = []
        for _ in range(12):
            run = dt.datetime(2026, 1, max(1, 2 * delivery + 1 - rng.choice([0, 0, 1, 3])), 6)
            batch.append({"run_at": run, "loaded_at": run, "rule": rng.choice(["expiring", "manager_type"]), "manager_id": rng.choice([1, 2, None]), "person_id": rng.choice([5, None])})
        batch += batch[:3]
        seen += batch
        frame(spark, "finding_runs", batch).coalesce(1).write.parquet(str(src / f"delivery={delivery}"))
        for _ in range(2 if delivery % 2 else 1):  # again without anything new
            O.follow(finding_stream(spark, str(src)), state, f"{state}/checkpoint")
        assert sorted(map(tuple, O.read_events(spark, state).collect()), key=str) == brute(seen)


def test_replayed_deliveries_change_nothing(spark, tmp_path):
    """The stream begins anew, as after its checkpoint was lost: the same problems are listed again."""
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    rows = [{"run_at": dt.datetime(2026, 1, d, 6), "loaded_at": dt.datetime(2026, 1, d, 7), "rule": "expiring", "person_id": p} for d, p in ((1, 1), (2, 2), (3, 2))]
    frame(spark, "finding_runs", rows).coalesce(1).write.parquet(src)
    for k in range(2):
        O.follow(finding_stream(spark, src), state, f"{state}/checkpoint-{k}")
    got = sorted((r.run_at.day, r.person_id, r.event) for r in O.read_events(spark, state).collect())
    assert got == [(1, 1, "opened"), (2, 1, "closed"), (2, 2, "opened")]
    assert O.read_events(spark, str(tmp_path / "nothing")).collect() == []


def test_new_files_are_taken_at_once(spark, tmp_path):
    """Every file lists every run: taken one by one, each would have all runs worked out again."""
    rows = [{"run_at": dt.datetime(2026, 1, d, 6), "loaded_at": dt.datetime(2026, 1, d, 7), "rule": "expiring", "person_id": p} for p in range(6) for d in range(1, 4) if d != p]
    for k in range(3):
        frame(spark, "finding_runs", rows[k::3]).coalesce(1).write.mode("append").parquet(str(tmp_path / "finding_runs.parquet"))
    state = tmp_path / "state"
    got = jobs.finding_changes_stream(spark, str(tmp_path), state=str(state))
    assert sorted(map(tuple, got.collect()), key=str) == brute([{"manager_id": None, **r} for r in rows])
    assert {p.name for p in Path(state / "listed").glob("run=*/batch=*")} == {"batch=0"}
