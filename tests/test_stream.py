"""Streaming run totals: late deliveries, restarts from the checkpoint, and a brute-force check."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from builders import frame
from orgspark.streaming import history as S


def brute(rows):
    by_run = defaultdict(list)
    for r in rows:
        by_run[r["run_at"]].append(r["person_id"])
    runs = sorted(by_run)
    out = {}
    for i, run in enumerate(runs):
        persons = {p for p in by_run[run] if p is not None}
        prev = {p for p in by_run[runs[i - 1]] if p is not None} if i else set()
        out[run] = (len(by_run[run]), len(persons), len(persons - prev))
    return out


def day(d, h=6):
    return dt.datetime(2026, 1, d, h)


def deliveries():
    # Three deliveries; the third brings rows of day 2 four days late.
    return [
        [
            {"run_at": day(1), "loaded_at": day(1, 7), "person_id": 1, "rule": "expiring"},
            {"run_at": day(1), "loaded_at": day(1, 7), "person_id": 1, "rule": "expiring"},
            {"run_at": day(1), "loaded_at": day(1, 7), "person_id": None, "rule": "no_engagement"},
        ],
        [
            {"run_at": day(2), "loaded_at": day(2, 7), "person_id": 1, "rule": "expiring"},
            {"run_at": day(3), "loaded_at": day(3, 7), "person_id": 2, "rule": "expiring"},
        ],
        [
            {"run_at": day(2), "loaded_at": day(6, 7), "person_id": 3, "rule": "manager_type"},
            {"run_at": day(6), "loaded_at": day(6, 7), "person_id": 3, "rule": "manager_type"},
        ],
    ]


def test_late_rows_and_restart_count_once(spark, tmp_path):
    src, state = tmp_path / "src", tmp_path / "state"
    seen = []
    for i, batch in enumerate(deliveries()):
        frame(spark, "finding_runs", batch).coalesce(1).write.parquet(str(src / f"delivery={i}"))
        seen += batch
        totals = S.audit_history(spark, str(src), str(state / "counts"), str(state / "checkpoint"))
        assert {r.run_at: (r.findings, r.persons, r.new_persons) for r in totals.collect()} == brute(seen)
    # A restart with nothing new changes nothing.
    again = S.audit_history(spark, str(src), str(state / "counts"), str(state / "checkpoint"))
    assert {r.run_at: (r.findings, r.persons, r.new_persons) for r in again.collect()} == brute(seen)


def test_rows_later_than_five_days_are_not_counted(spark, tmp_path):
    src, state = tmp_path / "src", tmp_path / "state"
    deliveries = [
        [{"run_at": day(1), "loaded_at": day(1, 7), "person_id": 1, "rule": "expiring"}],
        [{"run_at": day(10), "loaded_at": day(10, 7), "person_id": 1, "rule": "expiring"}],
        # Eight days after its run, and after the day-10 run has been seen: beyond the watermark.
        [{"run_at": day(2), "loaded_at": day(10, 8), "person_id": 5, "rule": "expiring"}],
    ]
    for i, batch in enumerate(deliveries):
        frame(spark, "finding_runs", batch).coalesce(1).write.parquet(str(src / f"delivery={i}"))
        totals = S.audit_history(spark, str(src), str(state / "counts"), str(state / "checkpoint"))
    got = {r.run_at: (r.findings, r.persons, r.new_persons) for r in totals.collect()}
    assert got == {day(1): (1, 1, 1), day(10): (1, 1, 0)}


def test_job_reads_a_findings_folder_or_file(spark, tmp_path):
    from orgspark import jobs

    rows = [r for batch in deliveries() for r in batch]
    folder = tmp_path / "extract"
    # The findings extract written as a folder of part files.
    frame(spark, "finding_runs", rows).repartition(3).write.parquet(str(folder / "finding_runs.parquet"))
    got = {r.run_at: (r.findings, r.persons, r.new_persons) for r in jobs.audit_history_stream(spark, str(folder), state=str(tmp_path / "s")).collect()}
    assert got == brute(rows)


def test_totals_do_not_depend_on_the_number_or_order_of_files(spark, tmp_path):
    start = dt.datetime(2026, 1, 1, 6)
    rows = [
        {"run_at": start + dt.timedelta(days=d), "loaded_at": start + dt.timedelta(days=d + (d + p) % 6, minutes=20), "person_id": p or None}
        for d in range(60)
        for p in range(d % 4 + 2)
    ]
    for name, step in (("one", len(rows)), ("many", 40)):
        for i in range(0, len(rows), step):
            # Later runs are delivered first.
            part = rows[::-1][i : i + step]
            frame(spark, "finding_runs", part).coalesce(1).write.parquet(str(tmp_path / name / f"delivery={i:04}"))
        totals = S.audit_history(spark, str(tmp_path / name), str(tmp_path / f"{name}-counts"), str(tmp_path / f"{name}-checkpoint"))
        assert {r.run_at: (r.findings, r.persons, r.new_persons) for r in totals.collect()} == brute(rows)
