"""Session settings and the shared scratch folder.

Jobs that cut lineage or store intermediate tables write under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster). Only a local-mode session without that setting gets a fresh
folder of its own, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution with skew-join
# splitting and partition coalescing, UTC dates, and broadcast of small
# dimension tables only below a fixed size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
}

# Bytes of files and of shuffled rows that a task takes. Typed school records
# pack millions of rows into Spark's own defaults, several times as large, and an
# aggregation holds a task's groups in memory.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 * 1024,
}


def bound_tasks(spark: SparkSession) -> None:
    """Keep the tasks of a session small; sizes that it already names stay as they are."""
    named = spark.conf.getAll
    for key, size in TASK_BYTES.items():
        if key not in named:
            spark.conf.set(key, str(size))


def build_session(master: str | None = None, app_name: str = "schoolstar", conf: dict | None = None) -> SparkSession:
    """A SparkSession with the recommended settings (UI off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none.

    A cluster must name it in ``spark.checkpoint.dir``; a local-mode session
    without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running schoolstar jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="schoolstar-ckpt-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path, for local file checks."""
    return path[len("file:"):] if path.startswith("file:") else path


def is_local_folder(path: str) -> bool:
    """Whether ``path`` is an existing folder on this machine."""
    return os.path.isdir(local_path(path))
