"""A table's history in versions, brought up to date from one full extract after another.

The store holds two kinds of partitions: ``open/day=D``, the versions that hold after the extract of day D, and
``closed/day=D``, those that it ended. An update reads the open versions of the latest day before its own and writes the two
partitions of its day, so closed versions are written once and never read, and repeating an update gives the same store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgspark.session import materialize
from orgspark.sources.tables import partition_values

PERIOD = "valid_from date, valid_to date"


def compare_versions(open_versions: DataFrame, extract: DataFrame, day: dt.date) -> DataFrame:
    """The open versions that the extract of ``day`` confirms, those that it ends, and the ones that it begins.

    A version goes on while the extract has a row with the same values in all columns, NULL being a value like any other.
    Grouping both sides by all columns finds that without joining on a key, whose rows could be many. Equal rows count once.
    """
    columns = extract.columns
    both = open_versions.select(*columns, "valid_from", F.lit(False).alias("listed")).unionByName(
        extract.select("*", F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("listed"))
    )
    return both.groupBy(*columns).agg(F.min("valid_from").alias("began"), F.max("listed").alias("listed")).select(
        *columns, F.coalesce("began", F.lit(day)).alias("valid_from"), F.when(~F.col("listed"), F.lit(day)).alias("valid_to")
    )


def update_versions(extract: DataFrame, store: str, day: dt.date) -> None:
    """Brings the history in ``store`` up to date with the full ``extract`` of ``day``; the first one begins the history."""
    spark = extract.sparkSession
    before = [d for d in partition_values(spark, f"{store}/open", "day") if d < day.isoformat()]
    kind = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in extract.schema), PERIOD])
    if before:
        versions = spark.read.schema(kind).parquet(f"{store}/open/day={before[-1]}")
    else:
        versions = spark.createDataFrame([], kind)
    compared = materialize(compare_versions(versions, extract, day), "compared-versions")
    # The day counts from when its open versions are there.
    for state, ended in (("closed", F.col("valid_to").isNotNull()), ("open", F.col("valid_to").isNull())):
        compared.where(ended).write.mode("overwrite").parquet(f"{store}/{state}/day={day}")


def read_versions(spark: SparkSession, store: str, kind: str, until: dt.date | None = None) -> DataFrame:
    """All versions as they were known after the last update (or the last one up to ``until``): columns ``kind``, valid_from and valid_to."""
    days = [d for d in partition_values(spark, f"{store}/open", "day") if until is None or d <= until.isoformat()]
    if not days:
        return spark.createDataFrame([], f"{kind}, {PERIOD}")
    closed: Column = F.col("day") <= F.lit(days[-1])
    ended = spark.read.schema(f"{kind}, {PERIOD}, day string").parquet(f"{store}/closed").where(closed).drop("day")
    return spark.read.schema(f"{kind}, {PERIOD}").parquet(f"{store}/open/day={days[-1]}").unionByName(ended)
