"""Streaming jobs: the passenger estimate run continuously with checkpointed state.

Each ``run_*`` function takes explicit sources and a durable job folder (checkpoints,
state and outputs, on the cluster's shared storage). It processes everything that has
landed and stops, or with ``every`` (e.g. "10 minutes") starts queries that run until they
are stopped, and returns them. Either way a restart resumes from the checkpoints without
counting anything twice.

The functions of (spark, root) run a job over the stored tables in ``root`` in a
fresh job folder under ``spark.checkpoint.dir`` and return its published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paxflow import schemas
from paxflow.config import DEFAULT_SETTINGS, FlowSettings
from paxflow.operators.capacity import capacity_latest
from paxflow.plans.board_publish import published_records, write_board_batch
from paxflow.plans.results import read_results
from paxflow.session import new_run_dir
from paxflow.sources.tables import read_table
from paxflow.streaming import aggregates as running
from paxflow.sources import versioned
from paxflow.streaming.flights import finalize_batch, finished_stream, read_finished
from paxflow.streaming.sources import LandedTable, flight_record_stream, read_stream, started

RESULT_SCHEMA = "output string, key string, value bigint"


def _ended(query: StreamingQuery, every: str | None) -> StreamingQuery:
    """``query``, once it has ended, or at once where it keeps running (``every``)."""
    if not every:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- stage 1: finished flights


def run_finalize(
    spark: SparkSession,
    arrivals: LandedTable,
    departures: LandedTable,
    job_dir: str,
    settings: FlowSettings = DEFAULT_SETTINGS,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append the flights of newly closed windows to the finished-flight table."""
    records = flight_record_stream(spark, arrivals, departures, max_files_per_trigger)
    writer = records.writeStream.foreachBatch(
        lambda batch, batch_id: finalize_batch(batch, batch_id, f"{job_dir}/flights", settings)
    )
    return _ended(started(writer, f"{job_dir}/checkpoints/finalize", every), every)


def finished_flights_table(spark: SparkSession, job_dir: str) -> DataFrame:
    return read_finished(spark, f"{job_dir}/flights")


# ---------------------------------------------------------------- stage 2: results


def run_results(
    spark: SparkSession,
    job_dir: str,
    capacities: DataFrame,
    settings: FlowSettings = DEFAULT_SETTINGS,
    include_missing: bool = True,
    missing_log: bool = True,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Fold newly finished flights into the running results (and the missing-type log).

    ``capacities`` is the capacity table for this run; it stays fixed while it runs.
    """
    enriched = running.enriched_stream(finished_stream(spark, f"{job_dir}/flights"), capacities, settings)
    queries = [
        running.start_running_results(
            enriched, f"{job_dir}/results", f"{job_dir}/checkpoints/results", settings, include_missing, every
        )
    ]
    if missing_log:
        queries.append(
            running.start_missing_type_log(
                enriched, f"{job_dir}/missing_type_log", f"{job_dir}/checkpoints/missing_type_log", every
            )
        )
    return [_ended(query, every) for query in queries]


def published_results(spark: SparkSession, job_dir: str) -> DataFrame:
    results = read_results(spark, f"{job_dir}/results")
    return results if results is not None else spark.createDataFrame([], RESULT_SCHEMA)


def run_missing_types(
    spark: SparkSession, job_dir: str, capacities: DataFrame, settings: FlowSettings, every: str | None = None
) -> StreamingQuery:
    """Emit each aircraft type lacking a capacity once, from the finished flights."""
    enriched = running.enriched_stream(finished_stream(spark, f"{job_dir}/flights"), capacities, settings)
    query = running.start_missing_types(
        enriched, f"{job_dir}/missing_types", f"{job_dir}/checkpoints/missing_types", every
    )
    return _ended(query, every)


# ---------------------------------------------------------------- board ingestion


def run_board_ingest(
    spark: SparkSession,
    polls: LandedTable,
    airports: DataFrame,
    job_dir: str,
    settings: FlowSettings = DEFAULT_SETTINGS,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Publish keyed flight records for every newly landed board fetch, once."""
    stream = read_stream(spark, polls, schemas.BOARD_POLLS, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_board_batch(batch, batch_id, f"{job_dir}/ingest", airports, settings)
    )
    return _ended(started(writer, f"{job_dir}/checkpoints/ingest", every), every)


def ingested_records(spark: SparkSession, job_dir: str) -> DataFrame:
    """Records published by the board ingestion so far, both directions, one table."""
    return published_records(spark, f"{job_dir}/ingest")


# ---------------------------------------------------------------- capacity table


def run_capacity_table(
    spark: SparkSession,
    capacity_log: LandedTable,
    job_dir: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the capacity table from the capacity log stream (upserts, deletes).

    The latest record per type is running state (``max_by`` over seq), so copies and
    records split over micro-batches apply in log order; each micro-batch writes the
    whole table, which is small.
    """
    stream = read_stream(spark, capacity_log, schemas.CAPACITY_LOG, max_files_per_trigger)
    latest = stream.groupBy("aircraft_type").agg(F.max_by(F.struct("capacity"), "seq").alias("_latest"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table = batch.select("aircraft_type", F.col("_latest.capacity").alias("capacity")).filter(
            F.col("capacity").isNotNull()
        )
        root = f"{job_dir}/capacity"
        if versioned.is_done(spark, root, batch_id):
            return
        attempt = versioned.new_attempt(root, batch_id)
        table.write.parquet(f"{attempt}/table")
        versioned.mark_done(spark, root, batch_id, attempt)

    writer = latest.writeStream.outputMode("complete").foreachBatch(publish)
    return _ended(started(writer, f"{job_dir}/checkpoints/capacity", every), every)


def capacity_table(spark: SparkSession, job_dir: str) -> DataFrame:
    return versioned.read_latest(spark, f"{job_dir}/capacity", "table", "aircraft_type string, capacity int")


# ---------------------------------------------------------------- jobs over stored tables


def _logs(root: str) -> tuple[LandedTable, LandedTable]:
    return LandedTable.stored(root, "arrival_log"), LandedTable.stored(root, "departure_log")


def deduped_flights_streaming(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stream both logs into the finished-flight table and return its content."""
    job_dir = new_run_dir(spark, "flight_stream")
    run_finalize(spark, *_logs(root), job_dir, settings)
    return finished_flights_table(spark, job_dir)


def passenger_flow_streaming(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stream both logs through both stages and return the published keyed results."""
    job_dir = new_run_dir(spark, "passenger_flow_stream")
    capacities = capacity_latest(read_table(spark, root, "capacity_log"))
    run_finalize(spark, *_logs(root), job_dir, settings)
    run_results(spark, job_dir, capacities, settings)
    return published_results(spark, job_dir)


def running_aggregates(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Running passenger sums and flight counts over the stream of finished flights."""
    job_dir = new_run_dir(spark, "running_aggregates")
    capacities = capacity_latest(read_table(spark, root, "capacity_log"))
    run_finalize(spark, *_logs(root), job_dir, settings)
    run_results(spark, job_dir, capacities, settings, include_missing=False, missing_log=False)
    return published_results(spark, job_dir)


def missing_types_streaming(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Aircraft types without a capacity, each emitted once by the stream."""
    job_dir = new_run_dir(spark, "missing_types_stream")
    capacities = capacity_latest(read_table(spark, root, "capacity_log"))
    run_finalize(spark, *_logs(root), job_dir, settings)
    run_missing_types(spark, job_dir, capacities, settings)
    return spark.read.schema("aircraft_type string").parquet(f"{job_dir}/missing_types")


def board_ingest_streaming(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stream board fetches into the two flight logs and return what was published."""
    job_dir = new_run_dir(spark, "board_ingest_stream")
    airports = read_table(spark, root, "airports")
    run_board_ingest(spark, LandedTable.stored(root, "board_polls"), airports, job_dir, settings)
    return ingested_records(spark, job_dir)


def capacity_table_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Stream the capacity log into the capacity table and return the table."""
    job_dir = new_run_dir(spark, "capacity_table_stream")
    run_capacity_table(spark, LandedTable.stored(root, "capacity_log"), job_dir)
    return capacity_table(spark, job_dir)


def log_cuts(spark: SparkSession, root: str) -> dict[str, int]:
    """Median seq of each flight log: a cut that splits every log partition into two
    contiguous seq ranges."""
    return {
        name: read_table(spark, root, name).agg(F.percentile_approx("seq", 0.5)).first()[0]
        for name in ("arrival_log", "departure_log")
    }


def land_part(spark: SparkSession, root: str, landing: str, cuts: dict[str, int], part: int):
    """Copy the records before (part 1) or from (part 2) each log's cut into the
    landing folder; returns the largest publish time landed."""
    latest = []
    for name, cut in cuts.items():
        log = read_table(spark, root, name)
        rows = log.filter(F.col("seq") < cut) if part == 1 else log.filter(F.col("seq") >= cut)
        rows.write.parquet(f"{landing}/{name}/part={part}")
        latest.append(rows.agg(F.max("record_ts")).first()[0])
    return max(t for t in latest if t is not None)


def capacity_change_restart(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Run the streaming estimate in two runs with a capacity table that changes between
    them; flights counted in the first run keep the capacity they were counted with.

    The logs land in two parts, each a contiguous seq range of every log partition.
    Run 1 sees the first part and the capacity table as published before that part
    ends; run 2 restarts from the checkpoints after the second part has landed and
    uses today's capacity table. The result is the published keyed results.
    """
    job_dir = new_run_dir(spark, "capacity_change_restart")
    landing = f"{job_dir}/landing"
    arrivals = LandedTable(f"{landing}/arrival_log", recursive=True)
    departures = LandedTable(f"{landing}/departure_log", recursive=True)
    capacity_log = read_table(spark, root, "capacity_log")
    cuts = log_cuts(spark, root)

    first_landed = land_part(spark, root, landing, cuts, 1)
    run_finalize(spark, arrivals, departures, job_dir, settings)
    run_results(spark, job_dir, capacity_latest(capacity_log.filter(F.col("record_ts") < F.lit(first_landed))), settings)

    land_part(spark, root, landing, cuts, 2)
    run_finalize(spark, arrivals, departures, job_dir, settings)
    run_results(spark, job_dir, capacity_latest(capacity_log), settings)
    return published_results(spark, job_dir)
