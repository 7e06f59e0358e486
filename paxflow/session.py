"""Spark session settings and the shared folder for checkpoints and durable state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "paxflow", master: str | None = None, **conf) -> SparkSession:
    """Session with the settings the jobs are written for.

    AQE re-plans joins and coalesces shuffle partitions at runtime and splits skewed
    shuffle partitions; the session zone is UTC so that printed timestamps are UTC
    (results themselves never depend on the session zone).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Durable intermediate tables, streaming checkpoints and lineage cuts live there, so
    that they survive the loss of any executor. Jobs never fall back to a machine-local
    folder: without the setting they fail.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/paxflow/{job}/{uuid.uuid4().hex}"
