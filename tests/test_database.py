"""The JDBC reader's argument checks (no database is reachable in tests)."""

from __future__ import annotations

import pytest

from orgspark.sources.database import read_database


def test_reader_needs_exactly_one_source(spark):
    with pytest.raises(ValueError):
        read_database(spark, "jdbc:none://x")
    with pytest.raises(ValueError):
        read_database(spark, "jdbc:none://x", table="t", query="select 1")


def test_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_database(spark, "jdbc:none://x", table="t", partition_column="id")
