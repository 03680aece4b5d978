"""Session settings and the shared folder that jobs write their tables under."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs rely on: adaptive execution re-plans joins by measured size
# (broadcast below the threshold, sort-merge above, skewed partitions split).
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app: str = "starforge",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's own session."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.ui.retainedExecutions", "50")
        # Checkpoints of the dense numbering go once no table refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in {**ADAPTIVE_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_runtime_settings(spark: SparkSession) -> None:
    """Switch on the adaptive settings in an existing session."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    It is read from the session. Only a local-mode session without the setting gets a
    fresh folder of its own, which then also becomes its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            root = current
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="starforge-")
            sc.setCheckpointDir(os.path.join(root, "checkpoints"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/starforge/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local-mode path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
