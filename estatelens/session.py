"""Spark session and shared-folder helpers.

Jobs that write tables, and the helpers that cut lineage with `checkpoint()`,
place their files under the session's checkpoint folder
(`spark.checkpoint.dir`), which on a cluster must be a shared file system
that every executor can reach. Only a local session without that setting gets
a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "estatelens", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Without `shuffle_partitions` the cluster's own setting holds.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Stream state that outgrows an executor's heap stays on its disk.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Remove checkpoint files of frames that are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from `spark.checkpoint.dir` if needed.

    A local session without the setting gets a new temporary folder; any other
    session without it is an error, since executors need a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir"
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for this job's files"
            )
        configured = tempfile.mkdtemp(prefix="estatelens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run's output, under the checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "estatelens", f"{purpose}-{uuid.uuid4().hex}")


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
