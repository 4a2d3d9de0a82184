"""Session helpers: a local session for tests and tools, and the shared folders.

Lineage is cut by tables written under ``spark.checkpoint.dir``; on a cluster that
setting names a shared folder, so it is read from the session. A local session
without one gets a temporary folder; a cluster session without one is an error,
since a folder of one machine is invisible to the others.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.stockcast.outputDir"

#: The most rows that a task takes where rows are spread by their keys, and the fewest that are
#: worth a task.
TASK_ROWS, FEW_ROWS = 250_000, 10_000


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("stockcast")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.MKL_NUM_THREADS", "1")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a temporary one only for a
    local session that has none."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        require_local(spark.sparkContext.master)
        current = tempfile.mkdtemp(prefix="stockcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return spark.sparkContext.getCheckpointDir() or current


def require_local(master: str) -> None:
    """Raise unless ``master`` runs everything in one process on this machine."""
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path of its own under the shared checkpoint folder, new on every call."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive any executor, work that several of
    them need is done once, and joins on the result shuffle both sides, so that
    adaptive execution can split a skewed key."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(rows: DataFrame) -> int:
    """How many tasks should share ``rows``, a table that is cheap to count.

    Days of series compress to a few bytes each. Adaptive execution sizes tasks by bytes, so
    it would give one task millions of days, and more with every series that is added."""
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return 1 + max(count // TASK_ROWS, min(count // FEW_ROWS, cores - 1))


def output_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Folder for written result tables: an explicit path, the session setting, or
    a ``results`` folder beside the checkpoints."""
    if explicit:
        return explicit
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(os.path.dirname(base.rstrip("/")), "stockcast-results")
