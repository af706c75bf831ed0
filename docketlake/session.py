"""Session helpers: building a session, and the folders jobs write to.

Jobs never pick a machine-local folder on a cluster. Lineage cuts and job outputs go
under the shared folder named by ``spark.checkpoint.dir`` (or the output root named by
``spark.docketlake.outputRoot``). Only a local-mode session without either setting gets
a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.docketlake.outputRoot"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "docketlake") -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh temporary folder; a cluster session must
    name one, because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="docketlake-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Root under which jobs write their tables, reports and stream state."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/docketlake-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"
