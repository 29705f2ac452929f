"""Session construction and the shared work folder.

Jobs that write (loads, snapshots, streams) put their output under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that is a
shared file system, so a lost executor never loses committed output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "hoopframe", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution stays on so that join strategies, partition counts
    and skewed partitions are decided from runtime statistics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: writing to a machine-local folder on a
    cluster would lose data with the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # Spark appends a per-application subfolder; its parent is shared.
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    if root.startswith("file:"):
        # A local folder: the plain path names the same place.
        root = "/" + root[len("file:"):].lstrip("/")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the work root for one run."""
    return f"{work_root(spark)}/hoopframe/{label}/{uuid.uuid4().hex}"
