"""Per-run totals of stored audit findings, kept up to date from a stream of deliveries.

Findings of a daily run may be delivered up to five days late. Each row is judged by its own delivery date, so
the order and number of the files do not matter. ``foreachBatch`` writes the counts of each micro-batch to a
folder named after the batch id, and reading adds them up: a batch replayed after a failure overwrites its own
folder, so a restart from the checkpoint never counts a delivery twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgspark.sources.tables import schema


def finding_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Stored findings as a stream of Parquet files under ``folder``, oldest file first.

    Without ``files_per_batch``, all files that are new form one batch.
    """
    reader = spark.readStream.schema(schema("finding_runs")).option("pathGlobFilter", glob)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_person_counts(rows: DataFrame, days_late: int = 5) -> DataFrame:
    """Rows per (run_at, person_id), without those delivered more than ``days_late`` whole days after their run."""
    late = F.datediff("loaded_at", "run_at") > days_late
    return rows.where(~F.coalesce(late, F.lit(False))).groupBy("run_at", "person_id").agg(F.count(F.lit(1)).alias("n"))


def update_state(stream: DataFrame, state: str, checkpoint: str) -> None:
    """Runs the stream over everything available now, writing each batch's own counts under ``state``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run_person_counts(batch).write.mode("overwrite").parquet(f"{state}/batch={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def total_counts(spark: SparkSession, state: str) -> DataFrame:
    """Rows per (run_at, person_id) over all written batches."""
    rows = spark.read.schema("run_at timestamp_ntz, person_id bigint, n bigint, batch bigint").parquet(state)
    return rows.groupBy("run_at", "person_id").agg(F.sum("n").alias("n"))


def run_totals(counts: DataFrame) -> DataFrame:
    """Per run: findings (rows), distinct persons, and persons not listed in the previous run.

    The previous run is the greatest earlier run moment. The run list holds one
    row per stored run (one per day), so ordering it needs no partitioning.
    """
    runs = counts.select("run_at").distinct()
    previous = runs.select("run_at", F.lag("run_at").over(Window.orderBy("run_at")).alias("prev_run_at"))
    persons = counts.where(F.col("person_id").isNotNull()).select("run_at", "person_id")
    earlier = persons.select(F.col("run_at").alias("prev_run_at"), "person_id")
    fresh = (
        persons.join(previous, "run_at")
        .join(earlier, ["prev_run_at", "person_id"], "left_anti")
        .groupBy("run_at")
        .agg(F.count(F.lit(1)).alias("new_persons"))
    )
    totals = counts.groupBy("run_at").agg(
        F.sum("n").cast("bigint").alias("findings"), F.count("person_id").alias("persons")
    )
    return totals.join(fresh, "run_at", "left").select(
        "run_at", "findings", "persons", F.coalesce("new_persons", F.lit(0)).cast("bigint").alias("new_persons")
    )


def audit_history(spark: SparkSession, folder: str, state: str, checkpoint: str, glob: str = "*.parquet") -> DataFrame:
    """Brings the per-run state up to date from the files under ``folder`` and returns the run totals."""
    update_state(finding_stream(spark, folder, glob), state, checkpoint)
    return run_totals(total_counts(spark, state))
