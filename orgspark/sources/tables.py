"""The twelve source extracts, two tables that look back, and their declared schemas.

Each extract is one Parquet data set under a common folder, named after the
table. Reading always applies the declared schema, so a drifting file fails
early instead of changing a query's result type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column order and types of the source extracts.
SCHEMAS: dict[str, str] = {
    "classes": "class_id bigint, facet string, code string, title string",
    "org_units": "unit_id bigint, parent_id bigint, name string, path string, level_title string",
    "unit_links": "unit1_id bigint, unit2_id bigint",
    "persons": "person_id bigint, given string, family string, preferred_given string, preferred_family string",
    "engagements": (
        "engagement_id bigint, person_id bigint, unit_id bigint, employee_no string, is_primary boolean, "
        "type_title string, job_class_id bigint, job_title string, start_date string, end_date string, note string"
    ),
    "manager_roles": (
        "manager_id bigint, person_id bigint, unit_id bigint, type_id bigint, level_id bigint, level_title string"
    ),
    "manager_duties": "manager_id bigint, class_id bigint",
    "addresses": (
        "address_id bigint, person_id bigint, unit_id bigint, type_id bigint, type_title string, "
        "visibility_id bigint, value string"
    ),
    "dir_accounts": "account_id bigint, username string, dn string, enabled boolean, org_path string",
    "dir_containers": "dn string, name string, display_name string",
    "dir_objects": "dn string, object_class string",
    "finding_runs": (
        "run_at timestamp_ntz, loaded_at timestamp_ntz, person_id bigint, manager_id bigint, unit_id bigint, "
        "rule string, name string, unit_label string, employee_no string, end_date string"
    ),
}

# Tables that tell how things were: an earlier extract of the engagements, and past holders of manager roles.
EARLIER_SCHEMAS: dict[str, str] = {
    "engagements_earlier": SCHEMAS["engagements"],
    "manager_role_periods": (
        "period_id bigint, manager_id bigint, unit_id bigint, person_id bigint, valid_from string, valid_to string"
    ),
}

# Columns each extract promises to fill, and whether its first column is a unique key.
FILLED: dict[str, tuple[str, ...]] = {
    "classes": ("class_id", "code", "facet", "title"),
    "org_units": ("name", "unit_id"),
    "unit_links": ("unit1_id", "unit2_id"),
    "persons": ("family", "given", "person_id"),
    "engagements": ("engagement_id", "person_id", "unit_id"),
    "manager_roles": ("manager_id", "unit_id"),
    "manager_duties": ("class_id", "manager_id"),
    "addresses": ("address_id", "type_id", "type_title", "value"),
    "dir_accounts": ("account_id", "dn", "enabled", "username"),
    "dir_containers": ("dn", "name"),
    "dir_objects": ("dn", "object_class"),
    "finding_runs": ("loaded_at", "rule", "run_at"),
}
UNIQUE_FIRST: dict[str, bool] = {
    "classes": True,
    "org_units": True,
    "unit_links": False,
    "persons": True,
    "engagements": True,
    "manager_roles": True,
    "manager_duties": False,
    "addresses": True,
    "dir_accounts": True,
    "dir_containers": True,
    "dir_objects": True,
    "finding_runs": False,
}


def schema(name: str) -> StructType:
    return StructType.fromDDL((SCHEMAS | EARLIER_SCHEMAS)[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source extract read with its declared schema."""
    return spark.read.schema(schema(name)).parquet(table_path(root, name))


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """The values of a stored table's partition column, from the names of its folders; none if there is no such folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path) if status.isDirectory()]
    return sorted(name.partition("=")[2] for name in names if name.startswith(f"{column}="))


class Tables:
    """Lazy access to the extracts under one folder: ``Tables(spark, root).engagements``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS | EARLIER_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)
