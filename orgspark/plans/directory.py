"""Directory reconciliation: plans that put every account into its organisation's container.

Inputs are snapshots of the directory (accounts, containers, other objects);
outputs are change plans as tables, so applying them stays a separate,
auditable step. Every plan is a set of joins on lower-cased DNs:

* ``plan_moves``: per account, skip, leave or move, and where to;
* ``plan_creates``: missing containers on the way to the targets, parents first;
* ``plan_prunes``: containers left empty after the moves, deepest first.

All accounts of one unit share an organisation path. An account's target is worked
out from its own row, so accounts never travel by their path; they only meet the
containers, whose names are written first, so that a crowded one can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgspark.config import DirectoryConfig
from orgspark.functions import dn as D
from orgspark.functions.columns import blank_to_null
from orgspark.session import materialize

MOVE_ACTIONS = ("move_inactive", "move", "create_and_move")


def accounts_in_scope(accounts: DataFrame, cfg: DirectoryConfig, username: str | None = None) -> DataFrame:
    """Accounts whose DN lies below the managed root (a component boundary, ignoring case); optionally one user."""
    cond = D.is_below("dn", cfg.root)
    if username is not None:
        cond = cond & (F.lower(F.col("username")) == F.lit(username.lower()))
    return accounts.where(cond).select("account_id", "username", "dn", "enabled", "org_path")


def sanitized_paths(accounts: DataFrame) -> DataFrame:
    """Each distinct non-empty organisation path with its folded form (exact distinct: case and form count)."""
    paths = accounts.where(F.col("org_path").isNotNull() & (F.col("org_path") != "")).select("org_path").distinct()
    return paths.select("org_path", D.fold_name("org_path").alias("folded"))


def target_dns(accounts: DataFrame, cfg: DirectoryConfig) -> DataFrame:
    """The container each account with a path belongs in: its folded path as a DN under the root."""
    with_path = accounts.where(F.col("org_path").isNotNull() & (F.col("org_path") != ""))
    return with_path.select("account_id", "org_path", D.path_to_dn(D.fold_name("org_path"), cfg.root).alias("target_dn"))


def container_parents(containers: DataFrame) -> DataFrame:
    """Each container with its parent DN and whether that parent exists (ignoring case)."""
    parents = containers.select(F.lower("dn").alias("parent_key")).distinct().withColumn("parent_exists", F.lit(True))
    return (
        containers.select("dn", D.parent_dn("dn").alias("parent_dn"))
        .withColumn("parent_key", F.lower("parent_dn"))
        .join(parents, "parent_key", "left")
        .select("dn", "parent_dn", F.coalesce("parent_exists", F.lit(False)).alias("parent_exists"))
    )


def plan_moves(accounts: DataFrame, containers: DataFrame, cfg: DirectoryConfig, username: str | None = None) -> DataFrame:
    """Action and target container for every account in scope; the first matching case wins.

    skip_no_path (no organisation path), skip_inactive (disabled, in the
    inactive container), move_inactive (disabled, directly under the root),
    in_place (already in its target), move (target exists), create_and_move.
    Existence is judged on the snapshot before any change.
    """
    scoped = accounts_in_scope(accounts, cfg, username)
    existing = materialize(containers.select(F.lower("dn").alias("target_key")).distinct(), "container-names").withColumn("exists", F.lit(True))
    target = F.when(blank_to_null("org_path").isNotNull(), D.path_to_dn(D.fold_name("org_path"), cfg.root))
    rows = (
        scoped.withColumn("container", D.parent_dn("dn"))
        .withColumn("target", target)
        .withColumn("target_key", F.lower("target"))
        .join(existing, "target_key", "left")
    )
    no_path = blank_to_null("org_path").isNull()
    container = F.lower("container")
    disabled = F.col("enabled") == F.lit(False)
    action = (
        F.when(no_path, "skip_no_path")
        .when(disabled & (container == cfg.inactive.lower()), "skip_inactive")
        .when(disabled & (container == cfg.root.lower()), "move_inactive")
        .when(container == F.col("target_key"), "in_place")
        .when(F.col("exists").isNotNull(), "move")
        .otherwise("create_and_move")
    )
    target = (
        F.when(F.col("action").isin("skip_no_path", "skip_inactive"), F.lit(None).cast("string"))
        .when(F.col("action") == "move_inactive", F.lit(cfg.inactive))
        .otherwise(F.col("target"))
    )
    return (
        rows.withColumn("action", action)
        .withColumn("target_dn", target)
        .select("account_id", "username", "dn", "action", "target_dn")
    )


def plan_creates(moves: DataFrame, accounts: DataFrame, containers: DataFrame, cfg: DirectoryConfig) -> DataFrame:
    """Containers to create so every create_and_move target exists, with clean and display names.

    For each distinct path of those accounts, the target and each ancestor
    strictly below the root; DNs already in the snapshot (ignoring case) are
    left out, and one row is kept per DN ignoring case (the least spelling).
    ``depth`` counts components above the root, so creating in ascending depth
    puts parents first. The display name is the unfolded path segment.
    """
    paths = (
        moves.where(F.col("action") == "create_and_move")
        .select("account_id")
        .join(accounts.select("account_id", "org_path"), "account_id")
        .select("org_path")
        .distinct()
    )
    segments = F.split(D.fold_name("org_path"), r"\\", -1)
    shown = F.split(F.col("org_path"), r"\\", -1)
    levels = paths.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(segments)),
                lambda j: F.struct(
                    F.concat(
                        F.array_join(
                            F.transform(F.reverse(F.slice(segments, 1, j)), lambda s: F.concat(F.lit("OU="), s)), ","
                        ),
                        F.lit("," + cfg.root),
                    ).alias("dn"),
                    F.element_at(shown, j).alias("display_name"),
                    j.alias("depth"),
                ),
            )
        ).alias("c")
    ).select("c.*")
    existing = containers.select(F.lower("dn").alias("key")).distinct()
    return (
        levels.withColumn("key", F.lower("dn"))
        .join(existing, "key", "left_anti")
        .groupBy("key")
        .agg(F.min("dn").alias("dn"), F.min("display_name").alias("display_name"), F.min("depth").alias("depth"))
        .select(
            "dn",
            D.parent_dn("dn").alias("parent_dn"),
            D.first_value("dn").alias("name"),
            "display_name",
            F.col("depth").cast("int").alias("depth"),
        )
    )


def plan_prunes(moves: DataFrame, containers: DataFrame, objects: DataFrame, cfg: DirectoryConfig) -> DataFrame:
    """Containers left empty once the moves are done, cascading upward; deepest first.

    A container stays when anything occupies it or a container below it (its
    DN is a suffix of an occupied DN), when it is or lies below an exempt
    container, when it is the inactive container or above it, and when it is
    not strictly below the root. Occupied DNs are reduced to distinct values
    before their suffixes are expanded, so hot containers cost one row.
    """
    destination = F.when(F.col("action").isin(*MOVE_ACTIONS), F.col("target_dn")).otherwise(D.parent_dn("dn"))
    occupied = (
        moves.select(destination.alias("at"))
        .unionByName(objects.select(D.parent_dn("dn").alias("at")))
        .where(F.col("at").isNotNull())
        .select(F.lower("at").alias("at"))
        .unionByName(containers.sparkSession.createDataFrame([(cfg.inactive.lower(),)], "at string"))
        .distinct()
    )
    alive = occupied.select(F.explode(D.suffixes("at")).alias("key")).distinct()
    candidates = containers.where(
        D.is_below("dn", cfg.root) & ~F.lower("dn").contains(cfg.exempt_component.lower())
    ).select("dn", F.lower("dn").alias("key"))
    root_parts = len(cfg.root.split(","))
    return (
        candidates.join(alive, "key", "left_anti")
        .select("dn", (D.component_count("dn") - F.lit(root_parts)).cast("int").alias("depth"))
        .orderBy(F.col("depth").desc(), F.col("dn"))
    )


def stale_containers(
    units: DataFrame, containers: DataFrame, accounts: DataFrame, objects: DataFrame, cfg: DirectoryConfig, prefix: str
) -> DataFrame:
    """Containers below the root that match no unit of the organisation, occupied or not.

    Expected containers are the folded paths of the units under ``prefix`` as
    DNs, and their ancestors, computed once per distinct path. The inactive
    container (and those above it) and exempt subtrees are never stale.
    ``occupied`` tells whether an account or object sits in it or below it.
    """
    paths = units.where(F.col("path").startswith(prefix)).select("path").distinct()
    expected = paths.select(F.explode(D.suffixes(F.lower(D.path_to_dn(D.fold_name("path"), cfg.root)))).alias("key"))
    keep = expected.unionByName(
        containers.sparkSession.createDataFrame([(cfg.inactive.lower(),)], "key string").select(
            F.explode(D.suffixes("key")).alias("key")
        )
    ).distinct()
    occupied = (
        accounts.select(D.parent_dn("dn").alias("at"))
        .unionByName(objects.select(D.parent_dn("dn").alias("at")))
        .where(F.col("at").isNotNull())
        .select(F.lower("at").alias("at"))
        .distinct()
        .select(F.explode(D.suffixes("at")).alias("key"))
        .distinct()
        .withColumn("occupied", F.lit(True))
    )
    root_parts = len(cfg.root.split(","))
    return (
        containers.where(D.is_below("dn", cfg.root) & ~F.lower("dn").contains(cfg.exempt_component.lower()))
        .select("dn", F.lower("dn").alias("key"))
        .join(keep, "key", "left_anti")
        .join(occupied, "key", "left")
        .select(
            "dn",
            (D.component_count("dn") - F.lit(root_parts)).cast("int").alias("depth"),
            F.coalesce("occupied", F.lit(False)).alias("occupied"),
        )
    )


def directory_plan(moves: DataFrame, creates: DataFrame, prunes: DataFrame) -> DataFrame:
    """One change list: moves, then creations, then removals."""
    return (
        moves.where(F.col("action").isin(*MOVE_ACTIONS))
        .select(F.lit("move").alias("kind"), "dn", "target_dn")
        .unionByName(creates.select(F.lit("create").alias("kind"), "dn", F.col("parent_dn").alias("target_dn")))
        .unionByName(prunes.select(F.lit("remove").alias("kind"), "dn", F.lit(None).cast("string").alias("target_dn")))
    )


def reconcile_summary(scoped: DataFrame, moves: DataFrame, creates: DataFrame, prunes: DataFrame) -> DataFrame:
    """Accounts considered, accounts moved (create-then-move too), containers created and removed.

    One aggregation over the tagged union of the plans.
    """
    tagged = (
        scoped.select(F.lit("account").alias("kind"))
        .unionByName(moves.where(F.col("action").isin(*MOVE_ACTIONS)).select(F.lit("move").alias("kind")))
        .unionByName(creates.select(F.lit("create").alias("kind")))
        .unionByName(prunes.select(F.lit("remove").alias("kind")))
    )
    return tagged.agg(
        F.count_if(F.col("kind") == "account").alias("accounts"),
        F.count_if(F.col("kind") == "move").alias("moves"),
        F.count_if(F.col("kind") == "create").alias("creates"),
        F.count_if(F.col("kind") == "remove").alias("removed"),
    )
