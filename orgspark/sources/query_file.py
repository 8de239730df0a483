"""Running a query file over named views.

A query file is UTF-8 Spark SQL with named parameters (``:name``), bound by
value rather than pasted into the text. The source tables are registered as
temporary views under their own names, so a file reads like a query against
the extract itself.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def read_query_file(path: str) -> str:
    with open(path, encoding="utf-8-sig") as fh:
        return fh.read()


def bundled_query(name: str) -> str:
    """A query file shipped with the package, by file name."""
    return resources.files("orgspark.queries").joinpath(name).read_text(encoding="utf-8")


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame], params: dict[str, object] | None = None) -> DataFrame:
    """Registers ``views`` as temporary views and runs ``text`` with bound ``params``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text.strip().rstrip(";"), args=params or {})
