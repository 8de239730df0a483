"""Small column expressions used across the plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL or the empty string; any other text unchanged (blanks count as text)."""
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def preferred_name(preferred: str | Column, legal: str | Column) -> Column:
    """The nickname unless it is NULL or exactly empty, else the legal name; copied unchanged."""
    p = col(preferred)
    return F.when(p.isNull() | (p == F.lit("")), col(legal)).otherwise(p)


def full_name(given: str | Column, family: str | Column) -> Column:
    """``given + ' ' + family``; NULL when either part is NULL."""
    return F.concat(col(given), F.lit(" "), col(family))


def rank_of(title: str | Column, ranks: tuple[tuple[str, int], ...]) -> Column:
    """Integer rank of an exact title, NULL for any other title, NULL or ''."""
    t = col(title)
    expr = None
    for name, rank in ranks:
        expr = (F.when(t == F.lit(name), F.lit(rank)) if expr is None else expr.when(t == F.lit(name), F.lit(rank)))
    return expr.otherwise(F.lit(None)).cast("int")


def iso_date(text: str | Column) -> Column:
    """The date of a strict ``yyyy-MM-dd`` text; NULL for NULL, '' and any other text."""
    t = col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def moment(value: dt.datetime) -> Column:
    """A wall-clock moment as a ``timestamp_ntz`` literal, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def class_ids(classes: DataFrame, facet: str, code: str, alias: str = "class_id") -> DataFrame:
    """The id of a code-list entry, as a one-column frame to join or semi-join against.

    The code list is a fixed-size table, so it is safe to broadcast.
    """
    return F.broadcast(
        classes.where((F.col("facet") == facet) & (F.col("code") == code)).select(F.col("class_id").alias(alias))
    )
