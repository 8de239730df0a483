"""Reading tables or query results from a relational database over JDBC.

Large tables are read in parallel: a numeric column and its bounds split the
read into ``num_partitions`` range queries, each run by one task. Column order
and NULLs are kept as the database returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A table (or the result of ``query``) from the database at ``url``.

    ``query`` is wrapped as a derived table so it can be split by
    ``partition_column`` like a table. Credentials and driver class go in
    ``properties`` (``user``, ``password``, ``driver``).
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    source = table if table is not None else f"({query}) AS q"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source).option("fetchsize", fetch_size)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_tables(spark: SparkSession, url: str, tables: dict[str, dict], properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Several tables at once; each value holds the keyword arguments of :func:`read_database` for that table."""
    return {name: read_database(spark, url, table=name, properties=properties, **opts) for name, opts in tables.items()}
