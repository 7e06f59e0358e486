"""Publishing board fetches to the flight logs, with a quarantine and resume.

A publish run writes, as step ``N`` of the versioned table at ``root``: the arrival
records, the departure records, the rejects (unreadable fetches and entries that cannot
become records) and the ids of the fetches it covered, then publishes the step. A run
covers only fetches whose id no published run covered, so a stopped or repeated run
never publishes a fetch twice; a run that died before publishing is redone.

The same writer serves each micro-batch of the streaming ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.config import DEFAULT_SETTINGS, FlowSettings
from paxflow.operators import board as ops
from paxflow.session import new_run_dir
from paxflow.sources.board import board_scan
from paxflow.sources.tables import read_table
from paxflow.sources import versioned

RECORD_PREFIX = "poll_id bigint, position int, flight_key string, record_ts timestamp, number string, aircraftType string, "
ARRIVAL_RECORDS = RECORD_PREFIX + "departureIata string, departureCountry string, arrivalIata string, arrivalTime int"
DEPARTURE_RECORDS = RECORD_PREFIX + "arrivalIata string, arrivalCountry string, departureIata string, departureTime int"
REJECTS = "poll_id bigint, position int, direction string, reason string"
COVERED = "poll_id bigint"


def write_board_batch(
    polls: DataFrame, batch_id: int, root: str, airports: DataFrame, settings: FlowSettings
) -> None:
    """Publish one batch of fetches: log records, quarantine rows, covered fetch ids."""
    spark = polls.sparkSession
    if versioned.is_done(spark, root, batch_id):
        return
    target = versioned.new_attempt(root, batch_id)
    # The parsed entries are stored once and feed both logs and the quarantine.
    parsed = ops.candidate_records(board_scan(polls), airports, settings)
    parsed.write.parquet(f"{target}/candidates")
    candidates = spark.read.schema(parsed.schema).parquet(f"{target}/candidates")
    records = ops.keyed_records(candidates, settings)
    ops.arrival_wire_records(records, settings).write.parquet(f"{target}/arrival_log")
    ops.departure_wire_records(records, settings).write.parquet(f"{target}/departure_log")
    ops.poll_rejects(polls).unionByName(ops.entry_rejects(candidates)).write.parquet(f"{target}/rejects")
    polls.select("poll_id").write.parquet(f"{target}/polls")
    versioned.mark_done(spark, root, batch_id, target)


def publish_board_fetches(
    spark: SparkSession, polls: DataFrame, airports: DataFrame, root: str, settings: FlowSettings = DEFAULT_SETTINGS
) -> None:
    """Publish every fetch in ``polls`` that no finished run has published yet."""
    batch_id = versioned.next_batch(spark, root)
    covered = versioned.read_all_parts(spark, root, "polls", COVERED)
    write_board_batch(polls.join(covered, "poll_id", "left_anti"), batch_id, root, airports, settings)


def published_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_all_parts(spark, root, "arrival_log", ARRIVAL_RECORDS)


def published_departures(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_all_parts(spark, root, "departure_log", DEPARTURE_RECORDS)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_all_parts(spark, root, "rejects", REJECTS)


def published_records(spark: SparkSession, root: str) -> DataFrame:
    """Published records of both logs as one table in canonical names."""
    return canonical_records(published_arrivals(spark, root), published_departures(spark, root))


def batch_records(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The records that one published batch added to both logs, in canonical names."""
    return canonical_records(
        versioned.read_part(spark, root, batch_id, "arrival_log", ARRIVAL_RECORDS),
        versioned.read_part(spark, root, batch_id, "departure_log", DEPARTURE_RECORDS),
    )


def canonical_records(arrival_log: DataFrame, departure_log: DataFrame) -> DataFrame:
    """Board records of both logs as one table with the same names for both directions."""
    common = ["poll_id", "position", "flight_key", "record_ts", "number"]
    arrivals = arrival_log.select(
        F.lit("arrival").alias("direction"),
        *common,
        F.col("aircraftType").alias("aircraft_type"),
        F.col("departureIata").alias("remote_iata"),
        F.col("departureCountry").alias("country"),
        F.col("arrivalTime").alias("flight_time"),
    )
    departures = departure_log.select(
        F.lit("departure").alias("direction"),
        *common,
        F.col("aircraftType").alias("aircraft_type"),
        F.col("arrivalIata").alias("remote_iata"),
        F.col("arrivalCountry").alias("country"),
        F.col("departureTime").alias("flight_time"),
    )
    return arrivals.unionByName(departures)


def _publish_stored(spark: SparkSession, root: str, settings: FlowSettings, direction: str | None) -> str:
    target = new_run_dir(spark, "board_publish")
    polls = read_table(spark, root, "board_polls")
    if direction is not None:
        polls = polls.filter(F.col("direction") == direction)
    publish_board_fetches(spark, polls, read_table(spark, root, "airports"), target, settings)
    return target


def arrival_board_ingest(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the arrival board's fetches to a fresh arrival log; return the log."""
    return published_arrivals(spark, _publish_stored(spark, root, settings, "arrival"))


def departure_board_ingest(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the departure board's fetches to a fresh departure log; return the log."""
    return published_departures(spark, _publish_stored(spark, root, settings, "departure"))


def board_rejects(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish both boards' fetches and return the quarantine table."""
    return quarantined(spark, _publish_stored(spark, root, settings, None))
