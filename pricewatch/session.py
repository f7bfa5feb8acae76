"""Session helpers: a configured local session for tests and tools, and the
shared work folder that jobs use for checkpoints and staged tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Keys under which jobs look for their work folder.  The cluster names a shared
# folder in spark.checkpoint.dir; nothing else is assumed.
CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "pricewatch") -> SparkSession:
    """A session for local runs and tests: AQE on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", os.environ.get("PRICEWATCH_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only when
    none is set in a local run does it make a private temporary folder and
    register it as the checkpoint folder; executors elsewhere could not read it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(f"{CHECKPOINT_KEY} must name a folder that driver and executors share")
        configured = tempfile.mkdtemp(prefix="pricewatch-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the work folder for one job run."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
