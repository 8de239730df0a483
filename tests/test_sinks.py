"""Export formats round-trip awkward values and empty tables."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from orgspark.plans import exports as E
from orgspark.session import checkpoint_dir

SCHEMA = "id bigint, flag boolean, n int, txt string"
# Made-up values chosen to stress quoting and escaping.
ROWS = [
    (1, True, 0, 'semi;colon "quoted" & <tag> æøå ÆØÅ'),
    (2, False, None, "line\nbreak"),
    (3, None, -5, ""),
    (4, True, 7, None),
    (5, False, 1, "  padded  "),
]


def data(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_json_lines_and_array_keep_types_and_nulls(spark, tmp_path):
    df = data(spark)
    for as_array in (False, True):
        back = E.json_round_trip(df, str(tmp_path / f"json{as_array}"), as_array=as_array)
        assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(str(tmp_path / "jsonFalse" / "part-*")))
    assert '"n":null' in text


def test_nested_json_keeps_parent_nulls_and_omits_child_nulls(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, None, [(10, None), (11, "x")]), (2, "p", [])],
        "id bigint, parent string, items array<struct<k:bigint,v:string>>",
    )
    back = E.nested_json_round_trip(df, str(tmp_path / "nested"), ["items"])
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(r.value for r in spark.read.text(str(tmp_path / "nested")).collect())
    assert '"parent":null' in text and '{"k":10}' in text


def test_empty_tables_write_and_read_nothing(spark, tmp_path):
    empty = data(spark).where(F.lit(False))
    assert E.csv_round_trip(empty, str(tmp_path / "c")).count() == 0
    assert E.json_round_trip(empty, str(tmp_path / "j"), as_array=True).count() == 0
    assert E.xml_round_trip(empty, str(tmp_path / "x")).count() == 0


def test_rows_are_compared_without_exchanging_their_text(spark):
    written = spark.createDataFrame([("a", "bc"), ("a", "bc"), ("x", ""), ("y", "1")], "k string, v string")
    back = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("x", ""), ("x", ""), ("x", "")], "k string, v string")
    compared = E.compare_rows(written, back)
    assert tuple(compared.first()) == (4, 5, back.exceptAll(written).count()) == (4, 5, 3)
    assert "hashpartitioning(row" in compared._jdf.queryExecution().executedPlan().toString()


def test_round_trip_leaves_no_files_unless_asked(spark, tmp_path):
    work = os.path.join(checkpoint_dir(spark).removeprefix("file:"), "orgspark-work")
    nested = data(spark).select("id", F.array(F.struct("txt")).alias("engagements"))
    before = set(glob.glob(f"{work}/*"))
    counts = E.export_round_trip(data(spark), nested).collect()
    assert [(r.rows_written, r.rows_read, r.mismatches) for r in counts] == [(5, 5, 0)] * 4 + [(0, 0, 0)] * 4
    assert set(glob.glob(f"{work}/*")) == before
    E.export_round_trip(data(spark), nested, str(tmp_path))
    assert len(glob.glob(f"{tmp_path}/*-*")) == 8
