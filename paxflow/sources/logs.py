"""The keyed flight logs: one per direction, as the board scrapers publish them.

Each log row is one published record: a log position (``source_partition``, ``seq``),
the publish time ``record_ts``, the key (flight number plus publish date) and the
wire fields of an arrival or a departure. Redelivery can store a record twice; such
copies agree in every column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.config import ARRIVAL, DEPARTURE
from paxflow.schemas import FLIGHT_RECORD_COLUMNS
from paxflow.sources.tables import read_table

# Wire field order of the two record types (key and log envelope excluded).
ARRIVAL_WIRE_FIELDS = [
    "number",
    "aircraftType",
    "departureIata",
    "departureCountry",
    "arrivalIata",
    "arrivalTime",
]
DEPARTURE_WIRE_FIELDS = [
    "number",
    "aircraftType",
    "arrivalIata",
    "arrivalCountry",
    "departureIata",
    "departureTime",
]


def arrivals_as_records(arrival_log: DataFrame) -> DataFrame:
    """Arrival log rows in the canonical flight-record shape; the far end is the origin."""
    return arrival_log.select(
        F.lit(ARRIVAL).alias("direction"),
        "source_partition",
        "seq",
        "flight_key",
        "number",
        F.col("aircraftType").alias("aircraft_type"),
        F.col("departureCountry").alias("country"),
        F.col("departureIata").alias("remote_iata"),
        F.col("arrivalIata").alias("home_iata"),
        epoch_to_timestamp(F.col("arrivalTime")).alias("flight_ts"),
        "record_ts",
    )


def departures_as_records(departure_log: DataFrame) -> DataFrame:
    """Departure log rows in the canonical shape; the far end is the destination."""
    return departure_log.select(
        F.lit(DEPARTURE).alias("direction"),
        "source_partition",
        "seq",
        "flight_key",
        "number",
        F.col("aircraftType").alias("aircraft_type"),
        F.col("arrivalCountry").alias("country"),
        F.col("arrivalIata").alias("remote_iata"),
        F.col("departureIata").alias("home_iata"),
        epoch_to_timestamp(F.col("departureTime")).alias("flight_ts"),
        "record_ts",
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """Flight times travel as whole epoch seconds."""
    return F.timestamp_seconds(seconds.cast("long"))


def flight_records(arrival_log: DataFrame, departure_log: DataFrame) -> DataFrame:
    """Both logs as one bag of canonical records, redelivered copies still included.

    Every aggregate downstream (last record per key, largest publish time) gives the
    same answer with or without identical copies, so the hot path skips the shuffle
    that removing them would cost.
    """
    return arrivals_as_records(arrival_log).unionByName(departures_as_records(departure_log))


RECORD_ID = ["direction", "source_partition", "seq"]


def distinct_records(records: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per log record, with its id and ``columns`` (all columns by default).

    Copies share direction, source partition and seq and agree in every other column,
    so a plain ``distinct`` removes them: it plans as a hash aggregate over the row
    (faster than keeping the first row per key, which needs a sort-based aggregate),
    and its partial aggregation collapses copies before the shuffle. Name the columns that
    are used, so that no others are read and shuffled.
    """
    if columns is not None:
        records = records.select(*RECORD_ID, *[c for c in columns if c not in RECORD_ID])
    return records.distinct()


def read_flight_records(spark: SparkSession, root: str, direction: str | None = None) -> DataFrame:
    """Canonical records of both logs under ``root``, or of one direction's log; copies included."""
    if direction == ARRIVAL:
        return arrivals_as_records(read_table(spark, root, "arrival_log"))
    if direction == DEPARTURE:
        return departures_as_records(read_table(spark, root, "departure_log"))
    return flight_records(read_table(spark, root, "arrival_log"), read_table(spark, root, "departure_log"))


def decode_flight_records(spark: SparkSession, root: str) -> DataFrame:
    """The typed flight table: one row per distinct record of either log."""
    return distinct_records(read_flight_records(spark, root)).select(*FLIGHT_RECORD_COLUMNS)
