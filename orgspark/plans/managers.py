"""Managers above each employee and over time: reporting lines, vacancies, gaps, and who managed on a given day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgspark.functions.columns import iso_date
from orgspark.operators import hierarchy as H
from orgspark.plans.people import attach_nearest_manager, nearest_manager_by_unit, pick_manager
from orgspark.session import materialize

# Bounds of periods whose beginning or end is not known.
ALWAYS, FOREVER = "0001-01-01", "9999-12-31"


def main_engagements(engagements: DataFrame) -> DataFrame:
    """Each person's primary engagement, the one with the least id if there are several."""
    primary = engagements.where(F.col("is_primary") & F.col("person_id").isNotNull())
    return primary.groupBy("person_id").agg(F.min_by(F.struct("engagement_id", "unit_id"), "engagement_id").alias("main")).select("person_id", "main.*")


def reporting_lines(engagements: DataFrame, units: DataFrame, roles: DataFrame) -> DataFrame:
    """The length and the top of everyone's line of managers, and whether it runs in a circle.

    The reach is doubled in each step, so lines may have any length. On a circular line stand the people before the
    circle and all of the circle, each once.
    """
    main = attach_nearest_manager(main_engagements(engagements), nearest_manager_by_unit(units, roles))
    main = materialize(main.select("person_id", "manager_person_id"), "managers-of-persons")
    # Managers without a main engagement have no manager themselves.
    tops = main.select(F.col("manager_person_id").alias("person_id")).where("person_id IS NOT NULL").distinct().join(main, "person_id", "left_anti")
    people = main.unionByName(tops, allowMissingColumns=True).select(F.col("person_id").alias("node"), F.col("manager_person_id").alias("parent"))

    def ended(span: int) -> dict:
        return {"top": F.coalesce("top", "far_top"), "levels": F.coalesce(F.col("levels"), F.col("far_levels") + span)}

    is_top = F.col("parent").isNull()
    start = people.select("*", F.when(is_top, F.col("node")).alias("top"), F.when(is_top, 0).alias("levels"))
    reached = H.climb(start, ended, keep_hop=True)

    circular = materialize(reached.where("top IS NULL").select("node", "hop"), "circular-lines")
    result = reached.where("top IS NOT NULL").select("node", "levels", F.lit(False).alias("circular"), "top")
    if not circular.isEmpty():
        ring = circular.select(F.col("hop").alias("node")).distinct()
        around = people.join(ring, "node", "left_semi")
        least = H.climb(around.withColumn("least", F.col("node")), lambda span: {"least": F.least("least", "far_least")})
        size = least.groupBy("least").agg(F.count(F.lit(1)).alias("size"))
        rings = materialize(least.join(size, "least").select("node", "size"), "manager-circles")
        # The way to the circle ends at its first member.
        ways = people.join(circular.select("node"), "node", "left_semi").join(rings, "node", "left")
        ways = ways.select("node", F.when(F.col("size").isNull(), F.col("parent")).alias("parent"), F.when(F.col("size").isNotNull(), F.col("size") - 1).cast("int").alias("levels"))
        counted = H.climb(ways, lambda span: {"levels": F.coalesce(F.col("levels"), F.col("far_levels") + span)})
        result = result.unionByName(counted.select("node", "levels", F.lit(True).alias("circular"), F.lit(None).cast("long").alias("top")))
    return main.join(result, main["person_id"] == result["node"]).select(
        "person_id", "manager_person_id", F.col("levels").cast("int").alias("levels"), "circular", F.col("top").alias("top_person_id")
    )


def vacant_units(roles: DataFrame, responsible: DataFrame, periods: DataFrame, units: DataFrame, as_of: dt.date) -> DataFrame:
    """Units all of whose responsible roles are vacant, with the day on which the last holder left.

    ``responsible`` lists the manager_id of responsible roles, repeated ones counting once. The day is NULL if any holder's
    last day is unknown or ahead, or if no holder is recorded.
    """
    held = roles.join(responsible.select("manager_id").distinct(), "manager_id", "left_semi")
    everyone = held.groupBy("unit_id").agg(F.count(F.lit(1)).alias("vacant_roles"), F.count("person_id").alias("held"))
    vacant = everyone.where("held = 0").drop("held")
    left = iso_date("valid_to")
    known = periods.select("manager_id", "unit_id", F.when(left <= F.lit(as_of), left).alias("left")).distinct()
    since = known.join(held.select("manager_id", "unit_id").distinct(), ["manager_id", "unit_id"], "left_semi").groupBy("unit_id").agg(
        F.when(F.count(F.lit(1)) == F.count("left"), F.max("left")).alias("vacant_since")
    )
    named = units.select("unit_id", F.col("name").alias("unit_name"))
    return vacant.join(since, "unit_id", "left").join(named, "unit_id", "left").select("unit_id", "unit_name", "vacant_roles", "vacant_since")


def known_periods(periods: DataFrame) -> DataFrame:
    """Periods with ``since`` and ``until`` (excluded) as dates, open sides at the bounds; those without a day are left out."""
    since, until = F.coalesce(iso_date("valid_from"), F.lit(ALWAYS).cast("date")), F.coalesce(iso_date("valid_to"), F.lit(FOREVER).cast("date"))
    return periods.select("*", since.alias("since"), until.alias("until")).where("since < until")


def manager_gaps(periods: DataFrame, as_of: dt.date) -> DataFrame:
    """Days before ``as_of`` on which a unit had no manager after it had one, as whole gaps.

    Of the periods that begin on one day only the longest matters, so a unit has one row a day at most, however often
    its roles changed hands. A running maximum then tells up to when the unit was covered.
    """
    longest = known_periods(periods).where(F.col("since") < F.lit(as_of)).groupBy("unit_id", "since").agg(F.max("until").alias("until"))
    ordered = Window.partitionBy("unit_id").orderBy("since")
    swept = longest.select(
        "unit_id", F.max("until").over(ordered).alias("covered"), F.coalesce(F.lead("since").over(ordered), F.lit(as_of)).alias("next"), F.lead("since").over(ordered).alias("gap_to")
    )
    return swept.where("covered < next").select("unit_id", F.col("covered").alias("gap_from"), "gap_to", F.date_diff("next", "covered").alias("days"))


def start_managers(engagements: DataFrame, units: DataFrame, periods: DataFrame) -> DataFrame:
    """The nearest other manager of each engagement on the day on which it began.

    Work is done once per unit and day: its units upwards are joined with the periods of the same year, so that no
    unit's days meet all of its periods, and the two best managers are kept, since nobody manages themselves.
    """
    started = engagements.select("engagement_id", "person_id", "unit_id", iso_date("start_date").alias("day"))
    days = materialize(started.where("day IS NOT NULL").select("unit_id", "day").distinct(), "starting-days")
    range_ = days.agg(F.year(F.min("day")).alias("first"), F.year(F.max("day")).alias("last")).first()
    held = known_periods(periods).where("unit_id IS NOT NULL AND person_id IS NOT NULL").select("manager_id", "unit_id", "person_id", "since", "until").distinct()
    years = F.sequence(F.greatest(F.year("since"), F.lit(range_["first"] or 1)), F.least(F.year(F.date_sub("until", 1)), F.lit(range_["last"] or 0)))
    within = (F.year("since") <= F.lit(range_["last"] or 0)) & (F.year(F.date_sub("until", 1)) >= F.lit(range_["first"] or 1))
    held = held.where(within).select(F.col("unit_id").alias("ancestor"), "manager_id", F.col("person_id").alias("holder"), "since", "until", F.explode(years).alias("year"))
    held = materialize(held, "periods-by-year")
    # Only units that ever had a manager matter on the way up.
    closure = H.ancestor_closure(units, "unit_id", "parent_id").with_self().join(held.select("ancestor").distinct(), "ancestor", "left_semi")
    ways = days.withColumn("year", F.year("day")).join(closure.withColumnRenamed("node", "unit_id"), "unit_id")
    found = ways.join(held, ["ancestor", "year"]).where("since <= day AND day < until")
    best = found.groupBy("unit_id", "day", "holder").agg(F.min(F.struct("distance", "manager_id")).alias("m"))
    place = F.row_number().over(Window.partitionBy("unit_id", "day").orderBy("m.distance", "m.manager_id", "holder"))
    two = best.withColumn("place", place).where("place <= 2").select("unit_id", "day", "place", F.struct("m.distance", "m.manager_id", "holder").alias("m"))
    two = two.groupBy("unit_id", "day").agg(*[F.max(F.when(F.col("place") == k, F.col("m"))).alias(f"m{k}") for k in (1, 2)])
    two = materialize(two, "managers-by-day")
    return pick_manager(started.join(two, ["unit_id", "day"], "left")).select("engagement_id", "person_id", "unit_id", "manager_id", "manager_person_id", "distance")
