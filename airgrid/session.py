"""Session helpers: the settings the jobs expect, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. Time zone: all times are naive local timestamps
# (TIMESTAMP_NTZ); pinning UTC keeps any conversion from shifting an hour.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above where they can be changed at runtime."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Staged tables, stream checkpoints and written reports go below it, never to
    a machine-local folder. The setting must be present on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for staged data")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work root for one run of `job`."""
    return f"{work_root(spark)}/airgrid/{job}/{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created itself in this run.

    Only for folders a job made and no longer needs (staged copies after a swap);
    never for paths that came from arguments, settings or the data."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)
