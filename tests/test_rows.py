"""Generic row operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from orgspark.operators.rows import apply_rules, duplicate_keys, filter_by_keys, top_rows


def test_filter_by_keys_ignores_empty_and_repeated_keys(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("", 3), (None, 4)], "k string, v int")
    keys = spark.createDataFrame([("a",), ("a",), ("",), (None,)], "k string")
    assert [r.v for r in filter_by_keys(df, "k", keys).collect()] == [1]


def test_duplicate_keys_counts_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    assert sorted((tuple(r) for r in duplicate_keys(df, ["k"]).collect()), key=str) == [(1, 2), (None, 2)]


def test_apply_rules_labels_first_rule_and_treats_null_as_pass(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 50)], "id int, x int")
    rules = [("small", F.col("x") < 10), ("odd", F.col("id") % 2 == 1)]
    assert {(r.id, r.rule) for r in apply_rules(df, rules).collect()} == {(1, "small"), (3, "odd")}


def test_top_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    assert [r.v for r in top_rows(df, [F.col("v").desc()], 2).collect()] == [3, 2]
