"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. A local session without that setting (tests,
a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import contextlib
import tempfile
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int = 8, app: str = "orgspark") -> SparkSession:
    """A session tuned for these jobs: adaptive execution with skew-join splitting, UTC, no web UI.

    ``master`` defaults to what the launcher configured (``spark-submit --master``), else local.
    On a cluster, size ``shuffle_partitions`` to the data (adaptive execution coalesces small ones).
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    spark = (
        builder.appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only a local session may run without it; it then gets a new folder under
    the system temp folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder on storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="orgspark-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for job outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/orgspark-work/{name}-{uuid.uuid4().hex[:12]}"


# Per thread: folders made while a scratch scope is open, innermost scope last.
# Jobs running in parallel threads of one session never see each other's scopes.
_LOCAL = threading.local()


def _scopes() -> list[list[str]]:
    if not hasattr(_LOCAL, "scopes"):
        _LOCAL.scopes = []
    return _LOCAL.scopes


def track(path: str) -> str:
    """Records a folder this run made, so the open scratch scope can remove it."""
    scopes = _scopes()
    if scopes:
        scopes[-1].append(path)
    return path


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Removes, on leaving, every intermediate folder materialized inside the scope.

    Use it around work whose result is written elsewhere before the scope
    ends; results that still read intermediate tables lazily must not be
    returned from inside it. Only folders made in this run are removed.
    """
    made: list[str] = []
    scopes = _scopes()
    scopes.append(made)
    try:
        yield made
    finally:
        scopes.pop()
        if scopes:
            scopes[-1].extend(made)
        else:
            remove_folders(spark, made)


def remove_folders(spark: SparkSession, paths: list[str]) -> None:
    """Deletes folders this run made, through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        path.getFileSystem(conf).delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder under the shared checkpoint folder and reads it back.

    This cuts the lineage like a checkpoint, in one job, and the read-back has
    exact file sizes, which adaptive execution uses to plan the next join. The
    known schema is applied on reading, which spares a schema-inference job.
    """
    spark = df.sparkSession
    path = track(work_path(spark, name))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame, name: str, counts: dict[str, Column]) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, also returning the given aggregates, observed during the same write.

    The aggregates come from the job's final stage, where Spark applies each
    task's contribution once, so retried tasks do not count twice.
    """
    spark = df.sparkSession
    obs = Observation(name)
    path = track(work_path(spark, name))
    df.observe(obs, *[c.alias(k) for k, c in counts.items()]).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), obs.get
