"""Loading the source extracts: explicit schemas, key and reference checks, quarantine of bad rows.

Every check is a column test or a join against a table of faulty keys. These are
found from the key columns alone and written first; as a rule they are few, so
Spark sends them to the rows and the rows stay where they are. Duplicate keys are
found by a grouped count (partial aggregation first), never by collecting a key's
rows together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orgspark.operators.rows import duplicate_keys
from orgspark.session import materialize, scratch_scope
from orgspark.sources.tables import FILLED, SCHEMAS, UNIQUE_FIRST, Tables

# Id references checked when loading: (table, column, parent table, parent column).
LOAD_REFERENCES = [
    ("engagements", "person_id", "persons", "person_id"),
    ("manager_roles", "person_id", "persons", "person_id"),
    ("addresses", "person_id", "persons", "person_id"),
    ("engagements", "unit_id", "org_units", "unit_id"),
    ("manager_roles", "unit_id", "org_units", "unit_id"),
    ("addresses", "unit_id", "org_units", "unit_id"),
    ("manager_duties", "manager_id", "manager_roles", "manager_id"),
]

# Every id reference between the extracts: (child table, column, parent table, parent column).
ALL_REFERENCES = [
    ("engagements", "person_id", "persons", "person_id"),
    ("manager_roles", "person_id", "persons", "person_id"),
    ("addresses", "person_id", "persons", "person_id"),
    ("engagements", "unit_id", "org_units", "unit_id"),
    ("manager_roles", "unit_id", "org_units", "unit_id"),
    ("addresses", "unit_id", "org_units", "unit_id"),
    ("org_units", "parent_id", "org_units", "unit_id"),
    ("unit_links", "unit1_id", "org_units", "unit_id"),
    ("unit_links", "unit2_id", "org_units", "unit_id"),
    ("engagements", "job_class_id", "classes", "class_id"),
    ("manager_roles", "type_id", "classes", "class_id"),
    ("manager_roles", "level_id", "classes", "class_id"),
    ("manager_duties", "class_id", "classes", "class_id"),
    ("addresses", "type_id", "classes", "class_id"),
    ("addresses", "visibility_id", "classes", "class_id"),
    ("manager_duties", "manager_id", "manager_roles", "manager_id"),
]


def _keys(df: DataFrame, column: str, marker: str) -> DataFrame:
    return df.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()).distinct().withColumn(marker, F.lit(True))


def written_keys(t: Tables) -> dict[str, DataFrame]:
    """The distinct keys of every table that others refer to, written once."""
    parents = {parent: column for _, _, parent, column in LOAD_REFERENCES}
    return {parent: materialize(_keys(t[parent], column, "_known"), f"keys-{parent}") for parent, column in parents.items()}


def flag_bad_rows(t: Tables, name: str, known: dict[str, DataFrame]) -> DataFrame:
    """The table's rows with a ``_reason`` column: NULL for good rows, else the first fault found.
    ``known`` holds the keys of the tables referred to, see :func:`written_keys`."""
    df = t[name]
    reasons = []
    for c in FILLED[name]:
        reasons.append(F.when(F.col(c).isNull(), F.lit(f"missing {c}")))
    flagged = df
    if UNIQUE_FIRST[name]:
        key = df.columns[0]
        dups = duplicate_keys(df.where(F.col(key).isNotNull()), [key], "_n")
        dups = materialize(dups.select(F.col(key).alias("_dup_key"), F.lit(True).alias("_dup")), f"repeated-{name}")
        flagged = flagged.join(dups, F.col(key) == F.col("_dup_key"), "left").drop("_dup_key")
        reasons.append(F.when(F.col("_dup"), F.lit(f"duplicate {key}")))
    for i, (child, column, parent, _) in enumerate(LOAD_REFERENCES):
        if child != name:
            continue
        marker = f"_ref{i}"
        unknown = materialize(_keys(df, column, marker).join(known[parent], "_key", "left_anti"), f"unknown-{name}-{column}")
        flagged = flagged.join(unknown, F.col(column) == F.col("_key"), "left").drop("_key")
        reasons.append(F.when(F.col(marker), F.lit(f"unknown {column}")))
    reason = F.coalesce(*reasons) if len(reasons) > 1 else reasons[0]
    return flagged.withColumn("_reason", reason).select(*df.columns, "_reason")


def loaded(t: Tables, out: str, name: str) -> DataFrame:
    """The rows of a table that :func:`ingest` wrote to ``out``, with their ``fault`` ('none' for kept rows)."""
    schema = StructType([*t[name].schema.fields, StructField("fault", StringType())])
    return t[name].sparkSession.read.schema(schema).parquet(f"{out}/tables/{name}")


def clean_rows(t: Tables, out: str, name: str) -> DataFrame:
    """The rows of a table that :func:`ingest` kept."""
    return loaded(t, out, name).where("fault = 'none'").drop("fault")


def ingest(spark: SparkSession, root: str, out: str, tables: list[str] | None = None) -> DataFrame:
    """Checks every extract and writes its rows once, to ``out/tables/<table>``, partitioned by fault: kept rows
    are in ``fault=none``. The bad ones also go to ``out/quarantine`` with table name, reason and the row as JSON.
    Replaces earlier output.

    Returns one row per table: rows read, kept and quarantined, counted while the rows are written.
    """
    t = Tables(spark, root)
    names = tables or list(SCHEMAS)
    totals, quarantined = [], []
    with scratch_scope(spark):
        known = written_keys(t)
        for name in names:
            seen = Observation(f"ingest-{name}")
            flagged = flag_bad_rows(t, name, known).withColumn("fault", F.coalesce("_reason", F.lit("none"))).drop("_reason")
            counted = flagged.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("fault") == "none").alias("kept"))
            counted.write.mode("overwrite").partitionBy("fault").parquet(f"{out}/tables/{name}")
            rows, kept = seen.get["rows"], seen.get["kept"]
            totals.append((name, rows, kept, rows - kept))
            quarantined.append(
                loaded(t, out, name).where("fault <> 'none'").select(
                    F.lit(name).alias("table_name"),
                    F.col("fault").alias("reason"),
                    F.to_json(F.struct(*[F.col(c) for c in t[name].columns]), {"ignoreNullFields": "false"}).alias("row"),
                )
            )
    reduce(DataFrame.unionByName, quarantined).write.mode("overwrite").parquet(f"{out}/quarantine")
    schema = "table_name string, rows_read bigint, rows_kept bigint, rows_quarantined bigint"
    return spark.createDataFrame(totals, schema)


def reference_integrity(t: Tables) -> DataFrame:
    """For every id reference, the non-NULL references and how many point to a missing row.

    Child values are counted per distinct value before the join, so a value
    used by many rows is matched once.
    """
    frames = []
    for child, column, parent, parent_col in ALL_REFERENCES:
        values = t[child].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_key")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        keys = _keys(t[parent], parent_col, "_found")
        counted = values.join(keys, "_key", "left").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("refs"),
            F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("dangling"),
        )
        frames.append(
            counted.select(
                F.lit(f"{child}.{column}").alias("child"), F.lit(f"{parent}.{parent_col}").alias("parent"), "refs", "dangling"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
