"""The staff directory: people, their engagements, managers and contacts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgspark.config import DirectoryNames, ScopeConfig
from orgspark.functions.columns import class_ids, preferred_name, rank_of
from orgspark.operators import hierarchy as H
from orgspark.operators.nesting import nest
from orgspark.operators.rows import top_rows
from orgspark.session import materialize

ENGAGEMENT_FIELDS = ["engagement_id", "is_primary", "unit_id", "unit_name", "unit_path", "manager_person_id"]


def preferred_names(persons: DataFrame) -> DataFrame:
    """Display names: the nickname where registered (not NULL, not ''), else the legal name, per part."""
    return persons.select(
        "person_id",
        preferred_name("preferred_given", "given").alias("given"),
        preferred_name("preferred_family", "family").alias("family"),
    )


def eligible_engagements(engagements: DataFrame, names: DirectoryNames, primary_only: bool = False) -> DataFrame:
    """Engagements of the directory's staff types (exact titles); optionally primary ones only."""
    cond = F.col("type_title").isin(*names.types)
    if primary_only:
        cond = cond & (F.col("is_primary") == F.lit(True))
    return engagements.where(cond).select("engagement_id", "person_id", "unit_id", "type_title", "is_primary")


def manager_levels(roles: DataFrame, persons: DataFrame, names: DirectoryNames) -> DataFrame:
    """Every role, vacant ones too, with the holder's legal names and the numeric rank of its level."""
    holders = persons.select("person_id", "given", "family")
    return roles.join(holders, "person_id", "left").select(
        "manager_id", "person_id", "given", "family", "level_title", rank_of("level_title", names.level_ranks).alias("rank")
    )


def person_top_manager_role(roles: DataFrame, names: DirectoryNames) -> DataFrame:
    """Per holder, the best-ranked role: smallest rank, unranked last, ties to the smallest manager id.

    A plain min over a sort key, so it aggregates partially before the shuffle.
    """
    ranked = roles.where(F.col("person_id").isNotNull()).select(
        "person_id", "manager_id", "level_title", rank_of("level_title", names.level_ranks).alias("rank")
    )
    sort_key = F.struct(F.col("rank").isNull(), F.col("rank"), F.col("manager_id"))
    best = ranked.groupBy("person_id").agg(
        F.min_by(F.struct("manager_id", "level_title", "rank"), sort_key).alias("best")
    )
    return best.select("person_id", "best.manager_id", "best.level_title", "best.rank")


def person_primary_email(addresses: DataFrame, names: DirectoryNames) -> DataFrame:
    """Per person, the value of the e-mail address with the smallest address id, unchanged."""
    return (
        addresses.where((F.col("type_title") == names.email_type) & F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.min_by("value", "address_id").alias("email"))
    )


@dataclass(frozen=True)
class ContactSpec:
    """One contact column: addresses of one type, optionally of one visibility class.

    ``first_only`` keeps one value per person (the smallest address id);
    otherwise every value is a row of its own, so several values multiply rows.
    """

    column: str
    type_title: str
    visibility: tuple[str, str] | None = None
    first_only: bool = False


def contact_columns(persons: DataFrame, addresses: DataFrame, classes: DataFrame, specs: list[ContactSpec]) -> DataFrame:
    """One column per contact spec for every person; all joins are on person_id, so the
    inputs are partitioned once and the joins run side by side."""
    out = persons.select("person_id")
    for spec in specs:
        rows = addresses.where((F.col("type_title") == spec.type_title) & F.col("person_id").isNotNull())
        if spec.visibility is not None:
            rows = rows.join(class_ids(classes, *spec.visibility, alias="visibility_id"), "visibility_id", "left_semi")
        if spec.first_only:
            values = rows.groupBy("person_id").agg(F.min_by("value", "address_id").alias(spec.column))
        else:
            values = rows.select("person_id", F.col("value").alias(spec.column))
        out = out.join(values, "person_id", "left")
    return out


def person_contacts(persons: DataFrame, addresses: DataFrame, classes: DataFrame, names: DirectoryNames) -> DataFrame:
    """E-mail, listed phone and mobile per person: one row per phone and mobile combination.

    A person with p phones and m mobiles yields max(p,1) * max(m,1) rows.
    """
    specs = [
        ContactSpec("email", names.email_type, first_only=True),
        ContactSpec("phone", names.phone_type, visibility=names.phone_visibility),
        ContactSpec("mobile", names.mobile_type),
    ]
    return contact_columns(persons, addresses, classes, specs).select("person_id", "email", "phone", "mobile")


def nearest_manager_by_unit(units: DataFrame, roles: DataFrame) -> DataFrame:
    """Per unit, the two candidates that decide every engagement's nearest manager.

    Walking up from a unit (itself at distance 0), the nearest holder wins and
    the smallest manager id breaks ties. An employee never manages themselves,
    so besides the best candidate (``m1``) the unit keeps the best one held by
    a different person (``m2``): an engagement takes ``m1`` unless ``m1`` is
    its own person, then ``m2``. That keeps the result exact with one row per
    unit instead of one per engagement.
    """
    held = (
        roles.where(F.col("person_id").isNotNull() & F.col("unit_id").isNotNull())
        .groupBy("unit_id", F.col("person_id").alias("holder"))
        .agg(F.min("manager_id").alias("manager_id"))
        .withColumn("_place", F.row_number().over(Window.partitionBy("unit_id").orderBy("manager_id", "holder")))
        .where("_place <= 2")
        .groupBy(F.col("unit_id").alias("node"))
        .agg(F.sort_array(F.collect_list(F.struct(F.lit(0).alias("distance"), "manager_id", "holder"))).alias("best"))
    )

    def nearer_two(span: int) -> dict[str, Column]:
        none = F.array().cast("array<struct<distance:int,manager_id:bigint,holder:bigint>>")
        far = F.transform("far_best", lambda m: F.struct((m["distance"] + span).alias("distance"), m["manager_id"].alias("manager_id"), m["holder"].alias("holder")))
        both = F.sort_array(F.concat(F.coalesce("best", none), F.coalesce(far, none)))
        other = F.filter(both, lambda m: m["holder"] != F.get(both, F.lit(0))["holder"])
        return {"best": F.concat(F.slice(both, 1, 1), F.slice(other, 1, 1))}

    nodes = units.select(F.col("unit_id").alias("node"), F.col("parent_id").alias("parent")).join(held, "node", "left")
    best = H.climb(nodes, nearer_two)
    return best.select(F.col("node").alias("unit_id"), F.get("best", F.lit(0)).alias("m1"), F.get("best", F.lit(1)).alias("m2"))


def pick_manager(rows: DataFrame) -> DataFrame:
    """Replaces the two candidates of each row's unit by the one that is not the row's own person:
    manager_id, manager_person_id and distance."""
    pick = F.when(F.col("m1.holder") != F.col("person_id"), F.col("m1")).otherwise(F.col("m2"))
    return (
        rows.withColumn("_m", pick)
        .withColumn("manager_id", F.col("_m.manager_id"))
        .withColumn("manager_person_id", F.col("_m.holder"))
        .withColumn("distance", F.col("_m.distance").cast("int"))
        .drop("_m", "m1", "m2")
    )


def attach_nearest_manager(engagements: DataFrame, by_unit: DataFrame) -> DataFrame:
    """Adds each engagement's nearest other manager. ``by_unit`` is a written table, so that the join can split a crowded unit."""
    return pick_manager(engagements.join(by_unit, "unit_id", "left"))


def engagement_nearest_manager(engagements: DataFrame, units: DataFrame, roles: DataFrame) -> DataFrame:
    """For each engagement, the manager of its unit or of the closest unit above it, never its own person."""
    by_unit = nearest_manager_by_unit(units, roles)
    return attach_nearest_manager(engagements.select("engagement_id", "person_id", "unit_id"), by_unit).select(
        "engagement_id", "person_id", "unit_id", "manager_id", "manager_person_id", "distance"
    )


def manager_span(engagements: DataFrame, units: DataFrame, roles: DataFrame) -> DataFrame:
    """Span of control: per manager role, the engagements and distinct persons whose nearest
    other manager up the tree it is, split into those on its own unit and those below.

    The candidates are found once per unit; persons are counted by Spark's
    partial aggregation per (manager, person) before the totals per manager.
    """
    nearest = attach_nearest_manager(
        engagements.select("engagement_id", "person_id", "unit_id"), nearest_manager_by_unit(units, roles)
    ).where(F.col("manager_id").isNotNull())
    return nearest.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("engagements"),
        F.count_distinct("person_id").alias("persons"),
        F.count_if(F.col("distance") == 0).alias("on_own_unit"),
        F.count_if(F.col("distance") > 0).alias("below"),
    )


def staff_directory_rows(
    persons: DataFrame,
    engagements: DataFrame,
    units: DataFrame,
    roles: DataFrame,
    addresses: DataFrame,
    classes: DataFrame,
    names: DirectoryNames,
    scope: ScopeConfig,
) -> DataFrame:
    """Flat staff directory: every salaried or hourly engagement on a unit of the organisation.

    Joined with the person's display names, a manager flag, the unit, the
    nearest other manager and the person's contact rows (several phones or
    mobiles multiply the rows). No row limit.
    """
    eng = eligible_engagements(engagements, names).select("engagement_id", "person_id", "unit_id", "is_primary")
    org = units.where(F.col("path").startswith(scope.prefix)).select(
        "unit_id", F.col("name").alias("unit_name"), F.col("path").alias("unit_path")
    )
    top = person_top_manager_role(roles, names).select(
        "person_id", F.when(F.col("level_title").isNotNull(), 1).otherwise(0).alias("is_manager")
    )
    # All that depends on the unit is written as one table first: engagements meet it in one join, which Spark can
    # split at a crowded unit. Joins keyed by person follow.
    by_unit = materialize(org.join(nearest_manager_by_unit(units, roles), "unit_id", "left"), "directory-units")
    with_manager = pick_manager(eng.join(by_unit, "unit_id"))
    contacts = person_contacts(persons, addresses, classes, names)
    return (
        with_manager.join(preferred_names(persons), "person_id")
        .join(top, "person_id", "left")
        .join(contacts, "person_id")
        .select(
            "person_id",
            "given",
            "family",
            F.coalesce("is_manager", F.lit(0)).cast("int").alias("is_manager"),
            "engagement_id",
            "is_primary",
            "unit_id",
            "unit_name",
            "unit_path",
            "manager_person_id",
            "email",
            "phone",
            "mobile",
        )
    )


def directory_order():
    """Person ascending, primary first (NULL last), then engagement, phone and mobile with NULL first."""
    return [
        F.col("person_id").asc(),
        F.col("is_primary").desc_nulls_last(),
        F.col("engagement_id").asc(),
        F.col("phone").asc_nulls_first(),
        F.col("mobile").asc_nulls_first(),
    ]


def directory_top_rows(rows: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` directory rows in directory order; cut before nesting, so a person's rows may be cut."""
    return top_rows(rows, directory_order(), n)


def nest_directory(rows: DataFrame) -> DataFrame:
    """One document per person: the person's fields from their first row, then the list of engagements."""
    renamed = rows.select(
        "person_id",
        "given",
        "family",
        "is_manager",
        "email",
        "phone",
        "mobile",
        *[F.col(f).alias(f"engagements@{f}") for f in ENGAGEMENT_FIELDS],
    )
    order = [
        F.col("`engagements@is_primary`").desc_nulls_last(),
        F.col("`engagements@engagement_id`").asc(),
        F.col("phone").asc_nulls_first(),
        F.col("mobile").asc_nulls_first(),
    ]
    return nest(renamed, ["person_id"], order)
