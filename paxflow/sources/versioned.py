"""Durable versioned tables for jobs that publish in steps (micro-batches, runs).

Step ``N`` of a table rooted at ``root`` writes into a fresh attempt folder
``{root}/batch=N/attempt=<id>/`` and then publishes it by creating the marker
``{root}/batch=N/_DONE``, which names the attempt. Readers only see published steps.
A step that failed before its marker is redone in a new attempt folder; a step that
already has a marker is not redone. Nothing is overwritten or deleted, so a retry or a
restart never applies a step twice and never removes what another attempt wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_DONE"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create folder ``path`` if it does not exist yet."""
    fs, hadoop_path = _fs(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def new_attempt(root: str, batch_id: int) -> str:
    """A fresh folder for one attempt at step ``batch_id``."""
    return f"{batch_dir(root, batch_id)}/attempt={uuid.uuid4().hex}"


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it doesn't exist."""
    fs, hadoop_path = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def _batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of all steps begun, ascending, from one listing."""
    return sorted(int(name.split("=", 1)[1]) for name in child_names(spark, root) if name.startswith("batch="))


def finished_batches(spark: SparkSession, root: str, after: int = -1) -> list[int]:
    """Ids of the published steps later than ``after``, ascending."""
    return [b for b in _batches(spark, root) if b > after and is_done(spark, root, b)]


def latest_batch(spark: SparkSession, root: str) -> int | None:
    """The newest published step, if any; older steps are not looked at."""
    return next((b for b in reversed(_batches(spark, root)) if is_done(spark, root, b)), None)


def is_done(spark: SparkSession, root: str, batch_id: int) -> bool:
    return exists(spark, f"{batch_dir(root, batch_id)}/{MARKER}")


def next_batch(spark: SparkSession, root: str) -> int:
    latest = latest_batch(spark, root)
    return 0 if latest is None else latest + 1


def previous_batch(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest published step before ``batch_id``, if any.

    Steps follow each other, so this is nearly always the step before: one look, however
    long the job has been running.
    """
    if batch_id > 0 and is_done(spark, root, batch_id - 1):
        return batch_id - 1
    earlier = (b for b in reversed(_batches(spark, root)) if b < batch_id)
    return next((b for b in earlier if is_done(spark, root, b)), None)


def mark_done(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    """Publish step ``batch_id`` as the content of folder ``attempt``."""
    fs, marker = _fs(spark, f"{batch_dir(root, batch_id)}/{MARKER}")
    out = fs.create(marker, False)
    out.write(bytearray(attempt.rsplit("/", 1)[-1].encode("utf-8")))
    out.close()


def published_attempt(spark: SparkSession, root: str, batch_id: int) -> str:
    """Folder holding the published content of step ``batch_id``."""
    fs, marker = _fs(spark, f"{batch_dir(root, batch_id)}/{MARKER}")
    stream = fs.open(marker)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        name = reader.readLine()
    finally:
        stream.close()
    return f"{batch_dir(root, batch_id)}/{name}"


def read_part(
    spark: SparkSession, root: str, batch_id: int | None, part: str, schema: T.StructType | str
) -> DataFrame:
    """Table ``part`` of a published step, or an empty table with ``schema``."""
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{published_attempt(spark, root, batch_id)}/{part}")


def read_latest(spark: SparkSession, root: str, part: str, schema: T.StructType | str) -> DataFrame:
    """Table ``part`` of the newest published step, or an empty table."""
    return read_part(spark, root, latest_batch(spark, root), part, schema)


def read_all_parts(spark: SparkSession, root: str, part: str, schema: T.StructType | str) -> DataFrame:
    """Union of table ``part`` over every published step (an append-only output)."""
    paths = [f"{published_attempt(spark, root, b)}/{part}" for b in finished_batches(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Move the complete folder ``source`` to ``target`` unless an earlier attempt of
    the same step already did (its content is the same: same input)."""
    fs, target_path = _fs(spark, target)
    if fs.exists(target_path):
        return
    fs.mkdirs(target_path.getParent())
    _, source_path = _fs(spark, source)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not publish {source} as {target}")
