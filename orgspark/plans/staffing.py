"""What changed between two extracts of the engagements: versions, turnover by unit, and the staff directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgspark.config import DirectoryNames
from orgspark.operators import hierarchy as H
from orgspark.session import materialize

DIRECTORY_FIELDS = ["given", "family", "is_manager", "email", "phone", "mobile", "engagements"]


def engagement_turnover(units: DataFrame, earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Engagements at both extracts, started, ended, and moved in or out, per rooted unit with everything below it.

    Engagements are counted once per pair of units (then and now). A move comes into every unit above the new place and
    leaves every one above the old place, except those above both, within which it stays; there it is taken off again.
    """
    closure = H.ancestor_closure(units, "unit_id", "parent_id")
    above = closure.with_self().select("node", "ancestor")
    then = earlier.select("engagement_id", F.col("unit_id").alias("then"), F.lit(1).alias("was"))
    now = current.select("engagement_id", F.col("unit_id").alias("now"), F.lit(1).alias("is"))
    pairs = then.join(now, "engagement_id", "full").groupBy("then", "now", "was", "is").agg(F.count(F.lit(1)).alias("n"))
    pairs = materialize(pairs, "unit-changes")
    zero, n = F.lit(0), F.col("n")
    stayed = F.col("was").isNotNull() & F.col("is").isNotNull()
    moved = stayed & ~F.col("then").eqNullSafe(F.col("now"))
    old = pairs.where("was = 1").select(
        F.col("then").alias("node"), n.alias("opening"), F.when(stayed, zero).otherwise(n).alias("ended"), F.when(moved, n).otherwise(zero).alias("moved_out")
    )
    new = pairs.where("is = 1").select(
        F.col("now").alias("node"), n.alias("closing"), F.when(stayed, zero).otherwise(n).alias("started"), F.when(moved, n).otherwise(zero).alias("moved_in")
    )
    counts = ["opening", "started", "ended", "moved_in", "moved_out", "closing"]
    per_unit = old.unionByName(new, allowMissingColumns=True).groupBy("node").agg(*[F.sum(c).alias(c) for c in counts])
    totals = per_unit.join(above, "node").drop("node")
    common = pairs.where(moved).join(above.withColumnRenamed("node", "then"), "then").join(above.withColumnRenamed("node", "now"), ["now", "ancestor"])
    inside = common.select("ancestor", (-n).alias("moved_in"), (-n).alias("moved_out"))
    summed = totals.unionByName(inside, allowMissingColumns=True).groupBy(F.col("ancestor").alias("unit_id")).agg(*[F.sum(c).alias(c) for c in counts])
    rooted = H.rooted_nodes(closure).select(F.col("node").alias("unit_id"))
    return rooted.join(summed, "unit_id", "left").select("unit_id", *[F.coalesce(c, zero).cast("long").alias(c) for c in counts])


def changed_staff(earlier: DataFrame, current: DataFrame, names: DirectoryNames) -> DataFrame:
    """(person_id) of everyone whose engagements, as far as the staff directory shows them, differ between the extracts."""
    shown = ["engagement_id", "person_id", "unit_id", "is_primary"]
    sides = [rows.where(F.col("type_title").isin(*names.types)).select(*shown, F.lit(side).alias("side")) for side, rows in ((1, earlier), (-1, current))]
    both = sides[0].unionByName(sides[1]).groupBy(*shown).agg(F.sum("side").alias("balance"))
    return both.where("balance <> 0").select("person_id").distinct()


def directory_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The rows of ``later`` that are new or differ, as added or changed, and the persons that it no longer has, as removed.

    Both hold one row per person. NULL equals NULL, and lists are equal if their entries are, in the same order.
    """
    old = earlier.select("person_id", F.struct(*DIRECTORY_FIELDS).alias("old"))
    new = later.select("person_id", F.struct(*DIRECTORY_FIELDS).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    rows = old.join(new, "person_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return rows.select("person_id", change.alias("change"), *[F.col(f"new.{c}").alias(c) for c in DIRECTORY_FIELDS])
