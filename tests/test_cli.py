"""The command line runs a job and writes its result."""

from __future__ import annotations

from orgspark.__main__ import job_names, main


def test_cli_lists_and_runs_a_job(spark, sf0001, tmp_path, capsys):
    assert "manager_audit" in job_names() and "_stage" not in job_names()
    assert main(["--list"]) == 0
    assert "plan_moves" in capsys.readouterr().out
    out = str(tmp_path / "moves")
    assert main(["plan_moves", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf0001}/dir_accounts.parquet").count()


def test_cli_takes_date_settings_and_query_file(spark, sf0001, tmp_path):
    out, settings, query = str(tmp_path / "out"), tmp_path / "settings.json", tmp_path / "query.sql"
    # An engagement that ends is expiring on a late enough day, and never long before.
    found = {}
    for day in ("1990-01-01", "2026-03-02"):
        assert main(["audit_expiring", sf0001, "--as-of", day, "--out", out]) == 0
        found[day] = spark.read.parquet(out).count()
    assert found["1990-01-01"] < found["2026-03-02"]
    settings.write_text('{"scope": {"prefix": "Joint Committees", "excluded_levels": []}}', "utf-8")
    query.write_text("SELECT DISTINCT :prefix AS prefix, unit_id FROM org_units WHERE startswith(path, :prefix)", "utf-8")
    assert main(["query_file_export", sf0001, "--settings", str(settings), "--query-file", str(query), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and {r.prefix for r in rows} == {"Joint Committees"}
