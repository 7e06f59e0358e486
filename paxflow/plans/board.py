"""Batch jobs over landed board fetches: scan, filter, look up, parse, publish, check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.config import DEFAULT_SETTINGS, FlowSettings
from paxflow.functions.timeparse import board_time_seconds
from paxflow.operators import aggregates as agg
from paxflow.operators import board as ops
from paxflow.operators.capacity import capacity_join, capacity_latest
from paxflow.operators.windows import finished_flights
from paxflow.session import new_run_dir
from paxflow.sources.board import BOARD_ROW_COLUMNS, board_scan
from paxflow.sources.tables import read_table


def scanned_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of every readable board fetch."""
    return board_scan(read_table(spark, root, "board_polls")).select(*BOARD_ROW_COLUMNS)


def completed_flights(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Board entries whose status says the flight is done."""
    return ops.completed_flights(scanned_entries(spark, root), settings)


def country_lookup(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every board entry with its lookup code and far airport country (null if unknown)."""
    airports = read_table(spark, root, "airports")
    return ops.country_lookup(scanned_entries(spark, root), airports, settings).select(
        "poll_id", "position", "remote_iata", "lookup_iata", "country"
    )


def international_flights(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Completed entries of flights to or from a known foreign country."""
    airports = read_table(spark, root, "airports")
    return ops.international_flights(completed_flights(spark, root, settings), airports, settings).select(
        "poll_id", "position", "direction", "number", "remote_iata", "country"
    )


def board_flight_outcomes(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every international flight over the fetches that show it, to find those that left
    the board before any fetch saw them completed and so are missing from the estimate."""
    entries = board_scan(read_table(spark, root, "board_polls"))
    return ops.flight_outcomes(ops.international_flights(entries, read_table(spark, root, "airports"), settings), settings)


def flight_time_parse(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Board time text of every entry that has one, as whole epoch seconds or null."""
    return (
        scanned_entries(spark, root)
        .filter(F.col("time_text").isNotNull())
        .select("poll_id", "position", "time_text", board_time_seconds(F.col("time_text"), settings.board_tz).alias("epoch_seconds"))
    )


def board_candidates(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Completed international entries with parsed time and reject reason."""
    airports = read_table(spark, root, "airports")
    return ops.candidate_records(scanned_entries(spark, root), airports, settings)


def board_records(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Keyed flight records of both boards in canonical names."""
    return ops.keyed_records(board_candidates(spark, root, settings), settings)


def arrival_records(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Arrival records as the arrivals scraper publishes them to the arrival log
    (the transformation only; ``board_publish`` writes them)."""
    return ops.arrival_wire_records(board_records(spark, root, settings), settings)


def departure_records(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Departure records as the departures scraper publishes them to the departure log
    (the transformation only; ``board_publish`` writes them)."""
    return ops.departure_wire_records(board_records(spark, root, settings), settings)


def reject_rows(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Unreadable fetches and completed international entries that cannot be published."""
    polls = read_table(spark, root, "board_polls")
    return ops.poll_rejects(polls).unionByName(ops.entry_rejects(board_candidates(spark, root, settings)))


def board_poll_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily fetch health per board."""
    return ops.poll_health(read_table(spark, root, "board_polls"))


def board_flight_log(records: DataFrame) -> DataFrame:
    """Board records as one clock per direction, ordered by fetch time, poll, position.

    Board records have no log partition; the fetch order is the log order, carried as
    a struct so that comparisons and ``max_by`` follow it.
    """
    return records.select(
        "direction",
        F.lit(0).alias("source_partition"),
        F.struct("record_ts", "poll_id", "position").alias("seq"),
        "flight_key",
        "number",
        "aircraft_type",
        "country",
        "remote_iata",
        F.timestamp_seconds(F.col("flight_time").cast("long")).alias("flight_ts"),
        "record_ts",
    )


def board_to_passenger_totals(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Passenger totals per direction straight from board fetches.

    The keyed records are published to a table in the shared folder first, as the
    scrapers publish them to the logs: the clock summary and the estimate both read
    that table, so board bodies are parsed once.
    """
    published = new_run_dir(spark, "board_records")
    board_records(spark, root, settings).write.parquet(published)
    records = board_flight_log(spark.read.parquet(published))
    flights = finished_flights(records, settings.broadcast_max_rows, settings.window, payload=["seq", "aircraft_type", "country"])
    capacities = capacity_latest(read_table(spark, root, "capacity_log"))
    enriched = capacity_join(flights, capacities, settings.broadcast_max_rows)
    return agg.total_passengers(agg.flow_summary(enriched), settings)


def passengers_from_board_records(
    records: DataFrame,
    airports: DataFrame,
    capacities: DataFrame,
    settings: FlowSettings = DEFAULT_SETTINGS,
    drop_late: bool = True,
) -> DataFrame:
    """Passengers per direction and country from raw board records.

    ``records`` has seq, record_ts, direction, number, aircraft_type, status and
    remote_iata, one clock per direction. Completed international flights are kept,
    the last record per direction, number and day window wins, windows still open are
    held back, and flights of known capacity are summed.
    """
    flights = ops.international_flights(ops.completed_flights(records, settings), airports, settings)
    log = flights.select(
        "direction",
        F.lit(0).alias("source_partition"),
        "seq",
        F.col("number").alias("flight_key"),
        "number",
        "aircraft_type",
        "country",
        "remote_iata",
        F.lit(None).cast("timestamp").alias("flight_ts"),
        "record_ts",
    )
    finished = finished_flights(log, settings.broadcast_max_rows, settings.window, drop_late=drop_late)
    enriched = capacity_join(finished, capacities, settings.broadcast_max_rows)
    return agg.passengers_by_direction_country(agg.flow_summary(enriched))
