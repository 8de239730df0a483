"""People who are probably registered more than once: nearly the same name and a contact in common."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orgspark.config import DirectoryNames
from orgspark.operators.components import connected_components
from orgspark.session import materialize

# Most edits between two names, an edit being one character inserted, deleted or replaced.
MOST_EDITS = 2
# Different names with one contact that are compared with each other directly.
FEW_NAMES = 20
SPACE = r"(?U)\s+"


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def composed(text: Column) -> Column:
    """``text`` with composed letters (Unicode NFC), which Spark has no function for."""
    return _composed(text)


def _folded(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), SPACE, " "))


def shared_contacts(persons: DataFrame, addresses: DataFrame, names: DirectoryNames) -> DataFrame:
    """(contact, name, person_id) for contacts that several persons have: e-mail addresses, and phone and mobile numbers as one kind."""
    is_email = F.col("type_title") == names.email_type
    number = F.regexp_replace("value", SPACE, "")
    number = F.when(number.startswith(names.country_code), F.substr(number, F.lit(len(names.country_code) + 1))).otherwise(number)
    email = F.trim(F.regexp_replace(F.lower("value"), r"(?U)^\s+|\s+$", ""))
    rows = addresses.where(F.col("person_id").isNotNull() & F.col("type_title").isin(names.email_type, names.phone_type, names.mobile_type))
    rows = rows.select("person_id", is_email.alias("is_email"), F.when(is_email, email).otherwise(number).alias("value")).where("value <> ''")
    rows = rows.select("person_id", "is_email", composed(F.col("value")).alias("value")).distinct()
    several = rows.groupBy("is_email", "value").agg(F.min("person_id").alias("least"), F.max("person_id").alias("most")).where("least <> most")
    several = materialize(several.drop("least", "most").withColumn("contact", F.xxhash64("is_email", "value")), "shared-contacts")
    named = persons.select("person_id", composed(_folded(F.concat_ws(" ", "given", "family"))).alias("name"))
    return rows.join(several, ["is_email", "value"]).select("contact", "person_id").distinct().join(named, "person_id")


def near_names(names: DataFrame) -> DataFrame:
    """Pairs (contact, name, other) of the different names of one contact that are at most MOST_EDITS apart.

    A few names are compared directly. Of many, two are only compared if they become the same after at most MOST_EDITS
    letters are taken from each, which all near names do; so neither a busy contact nor a common family name makes
    everyone meet everyone.
    """
    counted = names.join(names.groupBy("contact").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "contact")
    few = counted.where(F.col("n") <= FEW_NAMES).select("contact", "name")
    direct = few.join(few.withColumnRenamed("name", "other"), "contact").where("name < other")

    def shorter(texts: Column) -> Column:
        cut = F.transform(texts, lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1))))
        return F.array_distinct(F.concat(texts, F.flatten(cut)))

    variants = F.array("name")
    for _ in range(MOST_EDITS):
        variants = shorter(variants)
    many = counted.where(F.col("n") > FEW_NAMES).select("contact", "name", F.explode(F.array_distinct(F.transform(variants, lambda v: F.xxhash64(v)))).alias("variant"))
    met = many.join(many.withColumnRenamed("name", "other"), ["contact", "variant"]).where("name < other").select("contact", "name", "other").distinct()
    return direct.unionByName(met).where(F.levenshtein("name", "other", MOST_EDITS) >= 0)


def duplicate_persons(persons: DataFrame, addresses: DataFrame, names: DirectoryNames) -> DataFrame:
    """Groups of persons linked by nearly equal names and a shared contact, directly or through others.

    Persons with the same name and contact are linked to the first of them, never pair by pair.
    """
    shared = materialize(shared_contacts(persons, addresses, names), "persons-by-contact")
    first = materialize(shared.groupBy("contact", "name").agg(F.min("person_id").alias("first"), F.count(F.lit(1)).alias("n")), "names-by-contact")
    same = shared.join(first.where("n > 1"), ["contact", "name"]).where("person_id <> first").select(F.col("first").alias("a"), F.col("person_id").alias("b"))
    other = first.select("contact", F.col("name").alias("other"), F.col("first").alias("b"))
    near = near_names(first.select("contact", "name")).join(first.select("contact", "name", F.col("first").alias("a")), ["contact", "name"]).join(other, ["contact", "other"])
    groups = connected_components(same.unionByName(near.select("a", "b")))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "root").select(F.col("node").alias("person_id"), F.col("root").alias("group_id"), "group_size")
