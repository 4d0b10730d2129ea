"""Session settings and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for load dates and sentinel times, and
# microsecond Parquet timestamps so the year-9999 sentinel reads back intact.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Tasks write to the few partitions of their rows side by side, without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Load notices are read as standard JSON, where a repeated key is legal
    # and the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output, taken from ``spark.checkpoint.dir``.

    A folder set with ``SparkContext.setCheckpointDir`` serves where the setting
    is missing.  On a cluster it must be on a shared file system that every
    executor and the driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared work root."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def utc_now() -> _dt.datetime:
    """The current time as a timezone-aware UTC datetime.

    Aware values convert to Spark timestamps without depending on the
    machine's local zone.
    """
    return _dt.datetime.now(_dt.timezone.utc)
