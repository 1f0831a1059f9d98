"""Session construction and the shared working folder.

Jobs that cut lineage (iterative graph algorithms, ordered indexes) or keep streaming
progress need a folder every executor can reach. That folder is the one the cluster
names in ``spark.checkpoint.dir``; it is read from the session and never invented on a
cluster. Only a local-mode session without the setting gets a private folder, which is
what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session configured for these jobs: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming progress and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a fresh private folder; a cluster session without one is
    an error, because a machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set("spark.checkpoint.dir", path)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the working folder for one run of one job."""
    base = work_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of staged steps, which it does once its next garbage
    collection finds that nothing refers to them."""
    spark.sparkContext._jvm.System.gc()
