"""The whole estimate as one continuous job, from board fetches to published results.

Four stages run side by side, each a streaming query with its own checkpoint. Each reads the
table that the stage before appends to, so any of them can stop, fail and start again alone:

1. Board fetches, as they land, become records of the two flight logs; what can't be read
   is put in quarantine.
2. For each direction, the last record of every flight and day waits in Spark's state store
   until the direction's clock, the watermark, reaches the end of the day. Then the flight is
   published once, with the capacity that its aircraft type has at that time. The capacity log
   is read again by every micro-batch, so a change counts as soon as it has landed, and never
   for flights published before.
3. Published flights are summed up by result key. A micro-batch writes the keys that it
   changed, with their new totals.
4. Flights of unknown capacity are appended to the missing-type log.

A micro-batch that is tried again replaces nothing and adds nothing: what it publishes appears
in one step, under its own number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paxflow import schemas
from paxflow.config import DEFAULT_SETTINGS, DIRECTIONS, FlowSettings
from paxflow.operators.aggregates import flow_metrics, result_contributions
from paxflow.operators.capacity import capacity_in_force, capacity_periods
from paxflow.plans.board_publish import batch_records, write_board_batch
from paxflow.session import new_run_dir
from paxflow.sources import versioned
from paxflow.sources.tables import read_table
from paxflow.streaming import aggregates as running
from paxflow.streaming.changes import append_changes, read_changes
from paxflow.streaming.sources import LandedTable, read_landed, read_stream, started

RECORDS = (
    "direction string, poll_id bigint, position int, flight_key string, record_ts timestamp, number string, "
    "aircraft_type string, remote_iata string, country string, flight_time int"
)
FLIGHTS = (
    "direction string, flight_key string, window_start timestamp, window_end timestamp, number string, "
    "aircraft_type string, country string, remote_iata string, capacity int"
)


def _publish(rows: DataFrame, job_dir: str, table: str, batch_id: int) -> None:
    """Add ``rows`` to a table of the job as the content of one batch, all at once.

    They are written outside of the table first, where the next stage doesn't look.
    """
    spark = rows.sparkSession
    target = f"{job_dir}/{table}/batch={batch_id}"
    if not versioned.exists(spark, target):
        attempt = versioned.new_attempt(f"{job_dir}/attempts/{table}", batch_id)
        rows.write.parquet(attempt)
        versioned.publish(spark, attempt, target)


def _appended(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table at ``folder`` as a stream of what is published."""
    versioned.ensure_dir(spark, folder)
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def start_board_log(
    spark: SparkSession, polls: LandedTable, airports: DataFrame, job_dir: str, settings: FlowSettings,
    every: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stage 1: turn landed board fetches into flight-log records."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        write_board_batch(batch, batch_id, f"{job_dir}/ingest", airports, settings)
        records = batch_records(spark, f"{job_dir}/ingest", batch_id)
        for direction in DIRECTIONS:
            _publish(records.filter(F.col("direction") == direction), job_dir, f"records/{direction}", batch_id)

    fetched = read_stream(spark, polls, schemas.BOARD_POLLS, max_files_per_trigger)
    return started(fetched.writeStream.foreachBatch(ingest), f"{job_dir}/checkpoints/ingest", every)


def start_closing_days(
    spark: SparkSession, direction: str, capacity_log: LandedTable, job_dir: str, settings: FlowSettings,
    every: str | None = None,
) -> StreamingQuery:
    """Stage 2: publish the flights of each day of a direction once the day has ended.

    Each direction has a query of its own, since a query has one watermark.
    """
    payload = ["number", "aircraft_type", "country", "remote_iata"]
    records = _appended(spark, f"{job_dir}/records/{direction}", RECORDS)
    newest = F.max_by(F.struct(*payload), F.struct("record_ts", "poll_id", "position"))
    last = (
        records.withWatermark("record_ts", "0 seconds")
        .groupBy(F.window("record_ts", settings.window).alias("day"), "flight_key")
        .agg(newest.alias("last"))
    )
    closed = last.select(
        F.lit(direction).alias("direction"),
        "flight_key",
        F.col("day.start").alias("window_start"),
        F.col("day.end").alias("window_end"),
        *[F.col(f"last.{name}").alias(name) for name in payload],
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        periods = capacity_periods(read_landed(spark, capacity_log, schemas.CAPACITY_LOG))
        flights = capacity_in_force(batch, periods, "window_end", settings.broadcast_max_rows)
        _publish(flights, job_dir, f"flights/{direction}", batch_id)

    writer = closed.writeStream.outputMode("append").foreachBatch(publish)
    return started(writer, f"{job_dir}/checkpoints/days-{direction}", every)


def start_totals(spark: SparkSession, job_dir: str, settings: FlowSettings, every: str | None = None) -> StreamingQuery:
    """Stage 3: keep the running total of every result key, and write those that change."""
    flights = _appended(spark, f"{job_dir}/flights", FLIGHTS)
    flights = flights.observe(running.OBSERVED, *flow_metrics())
    totals = result_contributions(flights, settings).groupBy("output", "key").agg(F.sum("value").alias("value"))
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: append_changes(batch, f"{job_dir}/results", batch_id)
    )
    return started(writer, f"{job_dir}/checkpoints/results", every)


def start_missing_log(spark: SparkSession, job_dir: str, every: str | None = None) -> StreamingQuery:
    """Stage 4: append a record to the missing-type log for each flight without a capacity."""
    return running.start_missing_type_log(
        _appended(spark, f"{job_dir}/flights", FLIGHTS),
        f"{job_dir}/missing_type_log",
        f"{job_dir}/checkpoints/missing_type_log",
        every,
    )


def run_live_estimate(
    spark: SparkSession,
    polls: LandedTable,
    capacity_log: LandedTable,
    airports: DataFrame,
    job_dir: str,
    settings: FlowSettings = DEFAULT_SETTINGS,
    every: str | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Run all stages on ``job_dir``, from where an earlier run on it stopped.

    With ``every`` (e.g. "1 minute") they keep running and are returned; stop them with
    ``stop()``. Otherwise each stage takes up what has landed, and the call returns when all
    are done.
    """
    stages = [
        lambda: start_board_log(spark, polls, airports, job_dir, settings, every, max_files_per_trigger),
        *[lambda d=d: start_closing_days(spark, d, capacity_log, job_dir, settings, every) for d in DIRECTIONS],
        lambda: start_totals(spark, job_dir, settings, every),
        lambda: start_missing_log(spark, job_dir, every),
    ]
    queries = []
    for start in stages:
        queries.append(start())
        if not every:
            queries[-1].awaitTermination()
    return queries


def live_results(spark: SparkSession, job_dir: str) -> DataFrame:
    """The keyed results as they stand: (output, key, value)."""
    return read_changes(spark, f"{job_dir}/results")


def live_board_estimate(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Run the continuous job over the stored board fetches and return its results."""
    job_dir = new_run_dir(spark, "live_board_estimate")
    tables = [LandedTable.stored(root, name) for name in ("board_polls", "capacity_log")]
    run_live_estimate(spark, *tables, read_table(spark, root, "airports"), job_dir, settings)
    return live_results(spark, job_dir)
