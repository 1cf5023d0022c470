"""Session settings and shared folders.

Jobs never invent machine-local scratch space: anything a job writes
(replayed feeds, stream checkpoints, sink tables) goes under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a
real cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job relies on. The session time zone only affects how timestamps
# print and parse as text; window alignment is computed on epoch time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "rillet", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises if neither is set: a job must not guess a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that checkpoint or stage data")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/rillet/{job}/{uuid.uuid4().hex}"
