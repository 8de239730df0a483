"""Command line: run one job over a folder of extracts and write its result as Parquet.

    python -m orgspark manager_audit /data/extract --out /shared/results/manager_audit
    spark-submit --master yarn --py-files orgspark.zip orgspark/__main__.py plan_moves /data/extract --out /shared/plans/moves

Without ``--out`` the first rows are printed instead. ``--list`` shows the jobs. A scheduler sets the day with
``--as-of 2026-03-05`` and an organisation's own prefixes, titles and codes with ``--settings settings.json``, which
holds sections and names of :mod:`orgspark.config`, as in ``{"audit": {"days_ahead": 14}}``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from pathlib import Path

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    from orgspark import jobs

    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orgspark", description="Run an orgspark job over a folder of extracts.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("extracts", nargs="?", help="folder holding <table>.parquet extracts")
    parser.add_argument("--out", help="folder to write the result to as Parquet (replaced)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--partitions", type=int, default=200, help="shuffle partitions (adaptive execution coalesces)")
    parser.add_argument("--as-of", help="date, or date and time, that the audit is taken for (ISO format)")
    parser.add_argument("--settings", type=Path, help="JSON file with settings that differ from the bundled ones")
    parser.add_argument("--query-file", type=Path, help="SQL file that query_file_export runs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.extracts:
        parser.error(f"give a job ({', '.join(names)}) and the extracts folder")

    if args.query_file and args.job != "query_file_export":
        parser.error("--query-file belongs to query_file_export")

    from orgspark import jobs
    from orgspark.config import SNAPSHOT, with_settings
    from orgspark.session import build_session

    cfg = with_settings(SNAPSHOT, json.loads(args.settings.read_text("utf-8")) if args.settings else {})
    if args.as_of:
        cfg = with_settings(cfg, {"audit": {"as_of": args.as_of}})
    more = {"query": args.query_file.read_text("utf-8")} if args.query_file else {}
    spark = SparkSession.getActiveSession() or build_session(shuffle_partitions=args.partitions)
    result = getattr(jobs, args.job)(spark, args.extracts, cfg, **more)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
