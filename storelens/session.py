"""Session helpers: building a session and locating shared working storage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "storelens") -> SparkSession:
    """Session for local runs; cluster runs should use their own submit config."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, stream checkpoints and sinks.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when no checkpoint
    folder is configured does it fall back to a folder under the SQL
    warehouse, and then it registers that folder as the checkpoint dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    local = warehouse.startswith("file:") or "://" not in warehouse
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    root = os.path.join(warehouse, "_storelens_checkpoints")
    if local and master_is_local(spark) and not _writable(warehouse):
        # A local session whose warehouse folder cannot be written (for
        # example when started from a read-only directory).
        import tempfile

        root = tempfile.mkdtemp(prefix="storelens-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def master_is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _writable(path: str) -> bool:
    probe = path
    while probe and not os.path.exists(probe):
        probe = os.path.dirname(probe.rstrip("/"))
    return bool(probe) and os.access(probe, os.W_OK)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work root for one run of a job."""
    base = work_root(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
