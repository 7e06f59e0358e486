"""Keyed results kept as a log of changes: each step holds the keys that it changed.

The value of a key is that of the latest step that has it. Every ``SNAPSHOT_EVERY`` steps all
keys are written again, so readers never look further back than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.sources import versioned

SNAPSHOT_EVERY = 100
CHANGES = "output string, key string, value bigint, step bigint"


def append_changes(rows: DataFrame, path: str, step: int, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Write changed (output, key, value) rows as step ``step``, unless it has been written."""
    spark = rows.sparkSession
    if versioned.is_done(spark, path, step):
        return
    attempt = versioned.new_attempt(path, step)
    changed = rows.select("output", "key", "value", F.lit(step).cast("long").alias("step"))
    changed.write.parquet(f"{attempt}/changes")
    if step % snapshot_every == snapshot_every - 1:
        stored = spark.read.schema(CHANGES).parquet(f"{attempt}/changes")
        _latest(_steps(spark, path, snapshot_every).unionByName(stored)).write.parquet(f"{attempt}/snapshot")
    versioned.mark_done(spark, path, step, attempt)


def read_changes(spark: SparkSession, path: str, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """The current (output, key, value) rows, one per key."""
    return _latest(_steps(spark, path, snapshot_every)).select("output", "key", "value")


def _steps(spark: SparkSession, path: str, snapshot_every: int) -> DataFrame:
    """The latest snapshot and all changes after it."""
    latest = versioned.latest_batch(spark, path)
    if latest is None:
        return spark.createDataFrame([], CHANGES)
    base = (latest + 1) // snapshot_every * snapshot_every - 1
    folders = [f"{versioned.published_attempt(spark, path, base)}/snapshot"] if base >= 0 else []
    folders += [f"{versioned.published_attempt(spark, path, step)}/changes" for step in range(base + 1, latest + 1)]
    return spark.read.schema(CHANGES).parquet(*folders)


def _latest(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("value", "step"), "step").alias("last")
    return rows.groupBy("output", "key").agg(last).select("output", "key", "last.*")
