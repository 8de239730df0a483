"""Questions about the unit trees: scope, committee links, closure and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgspark.config import DirectoryNames, ScopeConfig
from orgspark.functions.columns import class_ids, preferred_name
from orgspark.operators import hierarchy as H


def scoped_units(units: DataFrame, scope: ScopeConfig) -> DataFrame:
    """Administrative units under the path prefix whose level is set and not excluded.

    The prefix has no separator boundary, and an out-of-scope unit does not
    remove its descendants here.
    """
    return units.where(
        F.col("path").startswith(scope.prefix)
        & F.col("level_title").isNotNull()
        & ~F.col("level_title").isin(*scope.excluded_levels)
    ).select("unit_id", "parent_id", "name", "path", "level_title")


def related_units(units: DataFrame, links: DataFrame, scope: ScopeConfig) -> DataFrame:
    """Each scoped unit with its directly linked committee, on whichever side the link is stored.

    Links stored forward (unit1 = unit) win; reverse links show only when there
    are no forward ones. A unit with m forward and n reverse links yields
    max(m,1) * max(n,1) rows, which is the bag the link table implies.
    """
    scoped = scoped_units(units, scope)
    forward = links.select(F.col("unit1_id").alias("unit_id"), F.col("unit2_id").alias("fwd"))
    reverse = links.select(F.col("unit2_id").alias("unit_id"), F.col("unit1_id").alias("rev"))
    return (
        scoped.join(forward, "unit_id", "left")
        .join(reverse, "unit_id", "left")
        .select("unit_id", "parent_id", "name", "path", F.coalesce("fwd", "rev").alias("committee_id"))
    )


def own_committees(units: DataFrame, links: DataFrame, scope: ScopeConfig) -> DataFrame:
    """(unit_id, committee_id): the committees linked directly to each scoped unit, forward links first."""
    scoped = scoped_units(units, scope).select("unit_id")
    forward = links.select(F.col("unit1_id").alias("unit_id"), F.col("unit2_id").alias("committee_id"))
    reverse = links.select(F.col("unit2_id").alias("unit_id"), F.col("unit1_id").alias("committee_id"))
    fwd = scoped.join(forward, "unit_id")
    rev = scoped.join(reverse, "unit_id").join(fwd.select("unit_id"), "unit_id", "left_anti")
    return fwd.unionByName(rev).distinct()


def committee_inheritance(units: DataFrame, links: DataFrame, scope: ScopeConfig) -> DataFrame:
    """The committee of every scoped unit reachable from a scoped root: its own, else the nearest ancestor's.

    One distinct row per (unit, committee); committee NULL when no unit up the
    chain has one. Fails when a unit lies deeper than ``scope.max_depth``.
    """
    scoped = scoped_units(units, scope)
    inherited = H.inherit_down(
        scoped,
        own_committees(units, links, scope),
        id_col="unit_id",
        parent_col="parent_id",
        value_col="committee_id",
        max_depth=scope.max_depth,
    )
    return inherited.join(scoped.select("unit_id", "name", "parent_id"), "unit_id").select(
        "unit_id", "name", "parent_id", "committee_id"
    )


def engagement_committees(engagements: DataFrame, inheritance: DataFrame) -> DataFrame:
    """Each engagement on an inherited unit, once per committee covering it."""
    return engagements.select("engagement_id", "person_id", "unit_id").join(
        inheritance.select("unit_id", "committee_id"), "unit_id"
    ).select("engagement_id", "person_id", "unit_id", "committee_id")


def committee_staff_counts(engagement_links: DataFrame) -> DataFrame:
    """Engagements and distinct persons per committee; NULL is the group of uncovered engagements."""
    return engagement_links.groupBy("committee_id").agg(
        F.count(F.lit(1)).alias("engagements"), F.count_distinct("person_id").alias("persons")
    )


def committee_without_units(units: DataFrame, links: DataFrame, inheritance: DataFrame, scope: ScopeConfig) -> DataFrame:
    """Staff committees (units of the committee tree below its root) that no administrative unit belongs to,
    by a link in either direction, whatever the unit's level, or by inheritance: committees nobody is represented in."""
    both = links.select(F.col("unit1_id").alias("unit_id"), F.col("unit2_id").alias("other_id"))
    both = both.unionByName(both.select(F.col("other_id").alias("unit_id"), F.col("unit_id").alias("other_id")))
    administrative = units.where(F.col("path").startswith(scope.prefix)).select(F.col("unit_id").alias("other_id"))
    linked = both.join(administrative, "other_id", "left_semi").select("unit_id")
    covered = inheritance.where(F.col("committee_id").isNotNull()).select(F.col("committee_id").alias("unit_id"))
    covered = covered.unionByName(linked).distinct()
    return (
        units.where(F.col("path").startswith(scope.committee_prefix) & F.col("parent_id").isNotNull())
        .join(covered, "unit_id", "left_anti")
        .select("unit_id", "name", "path", "level_title")
    )


def unit_labels(units: DataFrame) -> DataFrame:
    """Each unit with its parent's name and the label ``\\..\\parent\\unit``."""
    return H.label_with_parent(units).select("unit_id", "parent_id", "parent_name", "label")


def unit_ancestors(units: DataFrame) -> DataFrame:
    """Every unit paired with each ancestor and the least number of steps to it."""
    closure = H.ancestor_closure(units, "unit_id", "parent_id")
    return closure.pairs.select(
        F.col("node").alias("unit_id"), F.col("ancestor").alias("ancestor_id"), F.col("distance").cast("int")
    )


def unit_tree_anomalies(units: DataFrame) -> DataFrame:
    """Units that never reach a root: 'orphan' when the chain ends at a missing unit, 'cycle' when it loops."""
    closure = H.ancestor_closure(units, "unit_id", "parent_id")
    return (
        H.node_status(closure)
        .where(F.col("kind") != "root")
        .select(F.col("node").alias("unit_id"), "kind")
    )


def unit_path_check(units: DataFrame, sep: str = "\\") -> DataFrame:
    """Rooted units whose stored path is NULL or differs from the names joined from the root down."""
    closure = H.ancestor_closure(units, "unit_id", "parent_id")
    rebuilt = H.rebuilt_paths(closure, units.select(F.col("unit_id").alias("node"), "name"), sep)
    return (
        rebuilt.join(units.select(F.col("unit_id").alias("node"), F.col("path").alias("stored_path")), "node")
        .where(F.col("stored_path").isNull() | (F.col("stored_path") != F.col("rebuilt_path")))
        .select(F.col("node").alias("unit_id"), "stored_path", "rebuilt_path")
    )


def unit_headcount_rollup(units: DataFrame, engagements: DataFrame) -> DataFrame:
    """Engagements and persons per rooted unit, directly and over its whole subtree.

    Engagements are first reduced to counts per (unit, person), so the join
    with the closure carries one row per distinct unit, person and ancestor,
    never one per engagement. Summing per (ancestor, person) and then per
    ancestor gives both totals in one pass; the (ancestor, person) key also
    spreads the top unit, which every engagement reaches, over many tasks.
    """
    closure = H.ancestor_closure(units, "unit_id", "parent_id")
    status = H.rooted_nodes(closure)
    unit_persons = engagements.groupBy(F.col("unit_id").alias("node"), "person_id").agg(F.count(F.lit(1)).alias("n"))
    direct = unit_persons.groupBy(F.col("node").alias("unit_id")).agg(F.sum("n").alias("direct_engagements"))
    # A unit reaches a root exactly when all its ancestors do, so totals are taken over
    # all pairs and the rooted units kept at the end, by the left joins from ``status``.
    totals = (
        closure.with_self()
        .join(unit_persons, "node")
        .groupBy(F.col("ancestor").alias("unit_id"), "person_id")
        .agg(F.sum("n").alias("n"))
        .groupBy("unit_id")
        .agg(F.sum("n").alias("total_engagements"), F.count(F.lit(1)).alias("total_persons"))
    )
    return (
        status.select(F.col("node").alias("unit_id"))
        .join(direct, "unit_id", "left")
        .join(totals, "unit_id", "left")
        .select(
            "unit_id",
            F.coalesce("direct_engagements", F.lit(0)).cast("bigint").alias("direct_engagements"),
            F.coalesce("total_engagements", F.lit(0)).cast("bigint").alias("total_engagements"),
            F.coalesce("total_persons", F.lit(0)).cast("bigint").alias("total_persons"),
        )
    )


def unit_directory(
    units: DataFrame, roles: DataFrame, persons: DataFrame, addresses: DataFrame, classes: DataFrame, inheritance: DataFrame, names: DirectoryNames, scope: ScopeConfig
) -> DataFrame:
    """The organisation's units, each with its managers, its public contacts and its staff committees as lists.

    Managers are ordered by role id and contacts by address id; vacant roles and empty contacts are left out.
    """
    named = persons.select("person_id", preferred_name("preferred_given", "given").alias("given"), preferred_name("preferred_family", "family").alias("family"))
    held = roles.select("manager_id", "person_id", "unit_id", "level_title").join(named, "person_id")
    managers = held.groupBy("unit_id").agg(F.sort_array(F.collect_list(F.struct("manager_id", "given", "family", "level_title"))).alias("managers"))
    public = addresses.where(F.col("unit_id").isNotNull() & (F.col("value") != "")).join(class_ids(classes, *names.public_visibility, alias="visibility_id"), "visibility_id", "left_semi")
    listed = public.groupBy("unit_id").agg(F.sort_array(F.collect_list(F.struct("address_id", "type_title", "value"))).alias("contacts"))
    committees = inheritance.where("committee_id IS NOT NULL").groupBy("unit_id").agg(F.sort_array(F.collect_set("committee_id")).alias("committee_ids"))
    shown = F.transform("contacts", lambda c: F.struct(c["type_title"].alias("type_title"), c["value"].alias("value")))
    rows = units.where(F.col("path").startswith(scope.prefix)).select("unit_id", "parent_id", "name", "path")
    rows = rows.join(managers, "unit_id", "left").join(listed, "unit_id", "left").join(committees, "unit_id", "left")
    lists = {"managers": F.col("managers"), "contacts": shown, "committee_ids": F.col("committee_ids")}
    return rows.select("unit_id", "parent_id", "name", "path", *[F.coalesce(c, F.array()).alias(k) for k, c in lists.items()])
