"""Spark session settings and the shared working folder.

Jobs that cut lineage or write result tables use the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only a local-mode session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.tessera.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tessera") -> SparkSession:
    """A local-mode session tuned for small inputs: AQE on, UI off, UTC clock."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.schemaInference", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir``).  Only a local-mode session
    without the setting gets its own new temporary folder; a cluster session
    without it is a configuration error, because executor-local folders do not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tessera jobs")
    folder = tempfile.mkdtemp(prefix="tessera-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def output_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where a job writes its tables: ``out_dir`` if given, else a new run folder.

    The default is ``spark.tessera.output.dir`` when set, otherwise a folder under
    the checkpoint root.  Each call names a fresh run folder so reruns never
    overwrite or delete earlier output.
    """
    if out_dir:
        return out_dir.rstrip("/")
    base = spark.conf.get(OUTPUT_CONF, None) or f"{checkpoint_root(spark)}/tables"
    return f"{base.rstrip('/')}/{job}/run-{uuid.uuid4().hex[:12]}"
