"""Generic row operators: key filters, duplicate keys, rule labelling, top rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_by_keys(df: DataFrame, column: str, keys: DataFrame, key_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the non-empty values of ``keys.key_column``.

    A semi-join against the distinct keys, so a long key list never becomes a
    literal IN list and each row appears once however often its key is listed.
    """
    key_column = key_column or column
    k = keys.select(F.col(key_column).alias(column)).where(F.col(column).isNotNull())
    if dict(keys.dtypes)[key_column] == "string":
        k = k.where(F.col(column) != F.lit(""))
    return df.join(k.distinct(), column, "left_semi")


def duplicate_keys(df: DataFrame, keys: list[str], count: str = "count") -> DataFrame:
    """Keys held by more than one row, with their number of rows (partial aggregation first)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count)).where(F.col(count) > 1)


def apply_rules(df: DataFrame, rules: list[tuple[str, Column]], label: str = "rule") -> DataFrame:
    """Rows breaking at least one rule, labelled with the first rule broken (in list order).

    A rule whose test is NULL counts as not broken.
    """
    expr = None
    for name, cond in rules:
        test = F.coalesce(cond, F.lit(False))
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return df.withColumn(label, expr).where(F.col(label).isNotNull())


def top_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k, planned as a take-ordered)."""
    return df.orderBy(*order).limit(n)
