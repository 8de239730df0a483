"""Small tables with the declared extract schemas, built from dicts (missing keys are NULL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orgspark.sources.tables import schema


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    s = schema(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in s.fields) for r in rows], s)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]], omit: tuple[str, ...] = ()) -> str:
    """Writes each table as ``<folder>/<name>.parquet``; every other extract is written empty, except ``omit``."""
    from orgspark.sources.tables import EARLIER_SCHEMAS, SCHEMAS

    for name in SCHEMAS | EARLIER_SCHEMAS:
        if name in omit:
            continue
        frame(spark, name, tables.get(name, [])).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
