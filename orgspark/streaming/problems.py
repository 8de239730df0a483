"""When each registration problem opened and closed, kept up to date from a stream of deliveries.

A run's events follow from what it lists and what the run before it lists. Deliveries may come late and then change
both that run's events and those of the next one, so each micro-batch works out the events of these runs anew and
replaces them. What was listed is kept by run and batch. A batch that is replayed after a failure overwrites its own
rows and the same events, so each event is in the result once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgspark.sources.tables import partition_values

PROBLEM = ["rule", "manager_id", "person_id"]
_LISTED = "rule string, manager_id bigint, person_id bigint, run string, batch bigint"
_EVENTS = "rule string, manager_id bigint, person_id bigint, event string, run string"
# A run as the name of a folder.
_RUN = "yyyyMMdd'T'HHmmssSSSSSS"


def run_events(listed: DataFrame, before: dict[str, str | None]) -> DataFrame:
    """Events of the runs in ``before``, which names the run before each (None for the first).

    ``listed`` holds the problems (run, rule, manager_id, person_id) of all these runs, once or more often. Each problem
    counts for its own run and, if it is gone there, for the next one.
    """
    spark = listed.sparkSession
    steps = spark.createDataFrame([(run, run, True) for run in before] + [(b, run, False) for run, b in before.items() if b], "run string, at string, now boolean")
    seen = listed.join(F.broadcast(steps), "run").groupBy("at", *PROBLEM).agg(F.max("now").alias("now"), F.min("now").alias("only_now"))
    event = F.when(~F.col("now"), "closed").when(F.col("only_now"), "opened")
    return seen.select(*PROBLEM, event.alias("event"), F.col("at").alias("run")).where("event IS NOT NULL")


def follow(stream: DataFrame, state: str, checkpoint: str) -> None:
    """Runs the stream of stored findings over everything available now and brings the events under ``state`` up to date."""
    spark = stream.sparkSession

    def take(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("run_at IS NOT NULL").select(*PROBLEM, F.date_format("run_at", _RUN).alias("run")).distinct()
        # Rows of a run are written together, so that a run gets few files; one with very many rows is still split.
        own = rows.withColumn("batch", F.lit(batch_id)).hint("rebalance", "run")
        own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run", "batch").parquet(f"{state}/listed")
        # One row per run that the batch delivers.
        moments = batch.where("run_at IS NOT NULL").select("run_at").distinct()
        brought = {r.run for r in moments.select(F.date_format("run_at", _RUN).alias("run")).collect()}
        runs = partition_values(spark, f"{state}/listed", "run")
        before = dict(zip(runs, [None, *runs]))
        again = {run: b for run, b in before.items() if run in brought or b in brought}
        if not again:
            return
        needed = sorted(set(again) | {b for b in again.values() if b})
        listed = spark.read.schema(_LISTED).parquet(f"{state}/listed").where(F.col("run").isin(needed))
        events = run_events(listed, again)
        # A run whose events all went away still gets its folder emptied: it is written without them.
        kept = events.unionByName(spark.createDataFrame([(run,) for run in again], "run string"), allowMissingColumns=True)
        kept.hint("rebalance", "run").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(f"{state}/events")

    stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_events(spark: SparkSession, state: str) -> DataFrame:
    """Every opening and closing: run_at, the problem, and event."""
    if not partition_values(spark, f"{state}/events", "run"):
        return spark.createDataFrame([], "run_at timestamp_ntz, rule string, manager_id bigint, person_id bigint, event string")
    rows = spark.read.schema(_EVENTS).parquet(f"{state}/events").where("event IS NOT NULL")
    return rows.select(F.to_timestamp_ntz("run", F.lit(_RUN)).alias("run_at"), *PROBLEM, "event")
