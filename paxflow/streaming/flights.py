"""Finalizing flights continuously: the first streaming stage.

Each micro-batch of flight-log records is windowed by publish day; records whose
window already ended at their partition's stream time are dropped; the last record
per flight key and window is kept; and windows that the partition's clock has passed
are appended, once, to the finished-flight table. Open windows stay in a small
pending table until a later record closes them.

The state carried between micro-batches is the clock of each log partition (largest
publish time seen) and the pending last records of open windows, so it is bounded by
the open windows, not by history. A log partition is delivered in seq order across
micro-batches, as a log consumer sees it; within a micro-batch any order is fine.

Spark's own watermark cannot express this rule: it is one clock per query, while the
rule keeps one per log partition, so a late record in one partition would be judged
by another partition's time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paxflow.config import DIRECTIONS, FlowSettings
from paxflow.operators.joins import bounded_broadcast
from paxflow.operators.windows import (
    CLOCK_KEYS,
    FLIGHT_KEYS,
    accepted_condition,
    last_in_log_order,
    window_clock,
    with_day_window,
)
from paxflow.schemas import FINISHED_FLIGHT_COLUMNS
from paxflow.sources import versioned

PENDING_PAYLOAD = [
    "seq",
    "source_partition",
    "window_end",
    "number",
    "aircraft_type",
    "country",
    "remote_iata",
    "flight_ts",
    "record_ts",
]

CLOCK_SCHEMA = T.StructType(
    [
        T.StructField("direction", T.StringType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("partition_time", T.TimestampType()),
    ]
)

PENDING_SCHEMA = T.StructType(
    [
        T.StructField("direction", T.StringType()),
        T.StructField("flight_key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("number", T.StringType()),
        T.StructField("aircraft_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("remote_iata", T.StringType()),
        T.StructField("flight_ts", T.TimestampType()),
        T.StructField("record_ts", T.TimestampType()),
    ]
)

FINISHED_SCHEMA = T.StructType([f for f in PENDING_SCHEMA.fields if f.name in FINISHED_FLIGHT_COLUMNS])


def finalize_batch(records: DataFrame, batch_id: int, state_root: str, settings: FlowSettings) -> None:
    """Apply one micro-batch of canonical flight records to the finished-flight table."""
    spark = records.sparkSession
    if versioned.is_done(spark, state_root, batch_id):
        return
    previous = versioned.previous_batch(spark, state_root, batch_id)
    clock_before = versioned.read_part(spark, state_root, previous, "clock", CLOCK_SCHEMA)
    pending_before = versioned.read_part(spark, state_root, previous, "pending", PENDING_SCHEMA)
    limit = settings.broadcast_max_rows

    windowed = with_day_window(records, settings.window)
    clock = window_clock(windowed, limit)
    flagged = (
        windowed.join(clock, [*CLOCK_KEYS, "window_start"], "inner")
        .withColumn("accepted", accepted_condition())
        .join(
            bounded_broadcast(clock_before.withColumnRenamed("partition_time", "carried_time"), limit),
            CLOCK_KEYS,
            "left",
        )
    )
    accepted = flagged.filter(
        F.col("accepted")
        & (F.col("carried_time").isNull() | (F.col("window_end") > F.col("carried_time")))
    )
    # The batch's clock summary already holds each partition's latest publish time.
    clock_after = (
        clock_before.unionByName(clock.select(*CLOCK_KEYS, "partition_time"))
        .groupBy(*CLOCK_KEYS)
        .agg(F.max("partition_time").alias("partition_time"))
    )
    clock_table = bounded_broadcast(clock_after, limit)

    candidates = pending_before.unionByName(accepted.select(*PENDING_SCHEMA.fieldNames()))
    last = (
        last_in_log_order(candidates, FLIGHT_KEYS, PENDING_PAYLOAD)
        .join(clock_table, CLOCK_KEYS, "inner")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    target = versioned.new_attempt(state_root, batch_id)
    closed = last.filter(F.col("window_end") <= F.col("partition_time")).select(*FINISHED_FLIGHT_COLUMNS)
    for direction in DIRECTIONS:
        # One durable table per direction; the direction stays a column of the rows.
        closed.filter(F.col("direction") == direction).write.parquet(f"{target}/finished/{direction}")
    last.filter(F.col("window_end") > F.col("partition_time")).select(*PENDING_SCHEMA.fieldNames()).write.parquet(
        f"{target}/pending"
    )
    clock_table.write.parquet(f"{target}/clock")
    versioned.publish(spark, f"{target}/finished", f"{published_root(state_root)}/batch={batch_id}")
    versioned.mark_done(spark, state_root, batch_id, target)
    last.unpersist()


def published_root(state_root: str) -> str:
    """Folder of the finished-flight table: one folder per micro-batch, each moved in
    whole once complete, so a stream reading it sees every batch once."""
    return f"{state_root}/published"


def read_finished(spark, state_root: str) -> DataFrame:
    """Every flight appended so far."""
    root = published_root(state_root)
    if not versioned.exists(spark, root):
        return spark.createDataFrame([], FINISHED_SCHEMA)
    return (
        spark.read.schema(FINISHED_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(root)
        .select(*FINISHED_FLIGHT_COLUMNS)
    )


def finished_stream(spark, state_root: str) -> DataFrame:
    """The finished-flight table read as a stream of appended flights."""
    root = published_root(state_root)
    versioned.ensure_dir(spark, root)
    return (
        spark.readStream.schema(FINISHED_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(root)
        .select(*FINISHED_FLIGHT_COLUMNS)
    )
