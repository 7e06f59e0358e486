"""Batch jobs of the passenger estimate over the stored flight and capacity logs.

Every job takes a SparkSession and the folder holding the tables and returns a
DataFrame; nothing is collected. The shared plan is:

    flight logs -> canonical records -> day windows -> accepted, closed, last in log
    order (finished flights) -> capacity join -> summary -> results
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paxflow.config import ARRIVAL, DEFAULT_SETTINGS, DEPARTURE, FlowSettings
from paxflow.functions.keys import local_date, local_date_text
from paxflow.operators import aggregates as agg
from paxflow.operators.capacity import capacity_as_of, capacity_in_force, capacity_join, capacity_latest, capacity_periods
from paxflow.operators.capacity import split_by_capacity as split_by_capacity_branches
from paxflow.operators.windows import (
    PAYLOAD,
    finished_flights,
    last_in_log_order,
    replay_clock,
    with_day_window,
)
from paxflow.schemas import FINISHED_FLIGHT_COLUMNS
from paxflow.sources.logs import RECORD_ID, decode_flight_records, distinct_records, read_flight_records
from paxflow.sources.tables import read_table

# What the passenger estimate needs from each finished flight.
ESTIMATE_PAYLOAD = ["seq", "aircraft_type", "country"]

WINDOWED_COLUMNS = [
    "direction",
    "source_partition",
    "seq",
    "flight_key",
    "record_ts",
    "window_start",
    "window_end",
]


# ---------------------------------------------------------------- records and windows


def flight_records_decode(spark: SparkSession, root: str) -> DataFrame:
    """Both logs as one typed flight table, one row per distinct record."""
    return decode_flight_records(spark, root)


def tumbling_day_window(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each distinct record with the UTC-midnight-aligned day window of its publish time."""
    records = distinct_records(read_flight_records(spark, root), ["flight_key", "record_ts"])
    return with_day_window(records, settings.window).select(*WINDOWED_COLUMNS)


def dedup_last_wins(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Last record in log order per direction, flight key and day window, over every
    record and window (no late-record rejection, open windows included)."""
    windowed = with_day_window(read_flight_records(spark, root), settings.window)
    return last_in_log_order(windowed).select(*FINISHED_FLIGHT_COLUMNS)


def drop_late_records(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every distinct record with its partition's stream time and whether it is accepted."""
    records = read_flight_records(spark, root).select(*RECORD_ID, "record_ts")
    windowed = with_day_window(records, settings.window)
    return replay_clock(windowed, settings.broadcast_max_rows).select(
        "direction", "source_partition", "seq", "record_ts", "window_end", "stream_time", "accepted"
    )


def closed_flights(
    spark: SparkSession,
    root: str,
    settings: FlowSettings = DEFAULT_SETTINGS,
    payload=PAYLOAD,
    direction: str | None = None,
) -> DataFrame:
    """The finished flights: last accepted record per key and closed day window.

    With a ``direction``, only that direction's log is read.
    """
    records = read_flight_records(spark, root, direction)
    return finished_flights(records, settings.broadcast_max_rows, settings.window, payload=payload)


def emit_on_window_close(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Finished flights of closed windows, each once."""
    return closed_flights(spark, root, settings).select(*FINISHED_FLIGHT_COLUMNS)


def flight_key_check(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per direction: records, and records whose key is not number + publish date."""
    records = distinct_records(read_flight_records(spark, root), ["flight_key", "number", "record_ts"])
    expected = F.concat(F.col("number"), local_date_text(F.col("record_ts"), settings.key_tz))
    mismatch = ~F.col("flight_key").eqNullSafe(expected)
    return records.groupBy("direction").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(mismatch, 1)).alias("mismatched")
    )


def double_counted_flights(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Real flights (direction, number, flight time) held by two or more finished
    flights, because their sightings fell under different keys or day windows."""
    return (
        closed_flights(spark, root, settings, payload=["seq", "number", "flight_ts"])
        .groupBy("direction", "number", "flight_ts")
        .agg(F.count(F.lit(1)).alias("flights"))
        .filter(F.col("flights") >= 2)
    )


# ---------------------------------------------------------------- capacities


def current_capacities(spark: SparkSession, root: str) -> DataFrame:
    """The capacity table as it stands after the whole capacity log."""
    return capacity_latest(read_table(spark, root, "capacity_log"))


def enriched_flights(
    spark: SparkSession,
    root: str,
    settings: FlowSettings = DEFAULT_SETTINGS,
    payload=ESTIMATE_PAYLOAD,
    direction: str | None = None,
) -> DataFrame:
    """Finished flights with the current capacity of their aircraft type (or null).

    By default each flight carries only what the estimate reads (keys, type,
    country); pass ``payload=PAYLOAD`` for whole flight rows.
    """
    return capacity_join(
        closed_flights(spark, root, settings, payload, direction),
        current_capacities(spark, root),
        settings.broadcast_max_rows,
    )


def flight_capacities(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per finished flight with its capacity, null when the type has none."""
    return enriched_flights(spark, root, settings).select(
        "direction", "flight_key", "window_start", "aircraft_type", "country", "capacity"
    )


def split_by_capacity(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Finished flights per direction and branch: 'known' or 'missing' capacity."""
    branch = F.when(F.col("capacity").isNull(), F.lit("missing")).otherwise(F.lit("known"))
    return (
        enriched_flights(spark, root, settings)
        .groupBy("direction", branch.alias("branch"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def missing_type_records(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One record per finished flight whose aircraft type has no capacity, repeats kept."""
    _, missing = split_by_capacity_branches(enriched_flights(spark, root, settings))
    return missing.select("direction", "flight_key", "window_start", "aircraft_type")


def published_flights(
    spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS, payload=ESTIMATE_PAYLOAD
) -> DataFrame:
    """Finished flights as a live service counts them: with the capacity that their type had
    when their window closed, which later changes never touch."""
    closed = F.col("window_start") + F.expr(f"INTERVAL {settings.window}")
    flights = closed_flights(spark, root, settings, payload).withColumn("window_end", closed)
    periods = capacity_periods(read_table(spark, root, "capacity_log"))
    return capacity_in_force(flights, periods, "window_end", settings.broadcast_max_rows)


def missing_at_close(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One record per finished flight whose type had no capacity when its window closed."""
    _, missing = split_by_capacity_branches(published_flights(spark, root, settings))
    return missing.select("direction", "flight_key", "window_start", "aircraft_type")


def missing_types_distinct(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each aircraft type lacking a capacity, once, over both directions."""
    return agg.missing_types(agg.flow_summary(enriched_flights(spark, root, settings)))


def missing_types_by_flights(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per missing aircraft type, the finished flights it leaves uncounted."""
    return agg.missing_types_by_flights(missing_type_records(spark, root, settings))


def backfill_gain(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """What a batch rerun adds over the stream, per aircraft type.

    A stream joins a flight to the capacity table as it stands when the flight's
    window closes; a rerun uses today's table. Flights whose type had no capacity at
    window end but has one now are counted only by the rerun. Flights are first
    counted per (aircraft type, window end), in one pass over the logs; everything below
    works on those small counts.
    """
    capacity_log = read_table(spark, root, "capacity_log")
    counted = flights_by_close(spark, root, ["aircraft_type"], settings)
    missed = capacity_as_of(capacity_log, counted).filter(F.col("capacity").isNull()).drop("capacity")
    return (
        missed.join(capacity_latest(capacity_log), "aircraft_type")
        .groupBy("aircraft_type")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum(F.col("flights") * F.col("capacity").cast("long")).alias("passengers"),
        )
    )


def flights_by_close(
    spark: SparkSession, root: str, keys: list[str], settings: FlowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Finished flights counted per ``keys`` and ``as_of``, the end of their day window."""
    as_of = (F.col("window_start") + F.expr(f"INTERVAL {settings.window}")).alias("as_of")
    flights = closed_flights(spark, root, settings, ESTIMATE_PAYLOAD)
    return flights.groupBy(*keys, as_of).agg(F.count(F.lit(1)).alias("flights"))


def passenger_restatement(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Passengers per direction and country as a live service published them, and as a rerun gives them.

    The live service counts a flight at the capacity in force when its window closes; a
    rerun counts it at today's. Rows without either capacity are left out.
    """
    capacity_log = read_table(spark, root, "capacity_log")
    counted = flights_by_close(spark, root, ["direction", "country", "aircraft_type"], settings)
    then = capacity_as_of(capacity_log, counted).withColumnRenamed("capacity", "capacity_then")
    now = capacity_latest(capacity_log).withColumnRenamed("capacity", "capacity_now")

    def passengers(capacity: str) -> Column:
        return F.coalesce(F.sum(F.col("flights") * F.col(capacity).cast("long")), F.lit(0)).cast("long")

    return (
        then.join(now, "aircraft_type", "left")
        .filter(F.coalesce("capacity_then", "capacity_now").isNotNull())
        .groupBy("direction", "country")
        .agg(passengers("capacity_then").alias("published"), passengers("capacity_now").alias("rerun"))
        .withColumn("difference", F.col("rerun") - F.col("published"))
    )


def passengers_by_far_airport(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Estimated passengers per direction and far-end airport code, as published in the logs."""
    flights = enriched_flights(spark, root, settings, payload=["seq", "aircraft_type", "remote_iata"])
    return (
        flights.filter(F.col("capacity").isNotNull())
        .groupBy("direction", "remote_iata")
        .agg(F.sum(F.col("capacity").cast("long")).alias("passengers"))
    )


# ---------------------------------------------------------------- results


def flow_summary(
    spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS, direction: str | None = None
) -> DataFrame:
    """Passengers, known and all flights per direction, country and aircraft type."""
    return agg.flow_summary(enriched_flights(spark, root, settings, direction=direction))


def arrivals_by_country(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Estimated arriving passengers per origin country."""
    return agg.passengers_by_country(flow_summary(spark, root, settings, ARRIVAL), ARRIVAL)


def departures_by_country(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Estimated departing passengers per destination country."""
    return agg.passengers_by_country(flow_summary(spark, root, settings, DEPARTURE), DEPARTURE)


def total_passengers(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Estimated passengers per direction under the labels of the totals result."""
    return agg.total_passengers(flow_summary(spark, root, settings), settings)


def aircraft_type_counts(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Finished flights of known capacity per aircraft type, both directions together."""
    return agg.aircraft_type_counts(flow_summary(spark, root, settings))


def net_flow_by_country(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Arrivals from, departures to, and net passenger flow per foreign country."""
    return agg.net_flow_by_country(flow_summary(spark, root, settings))


def passenger_contributions(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each finished flight of known capacity as one contribution to its direction total."""
    known, _ = split_by_capacity_branches(enriched_flights(spark, root, settings))
    return known.select(
        "direction",
        "flight_key",
        "window_start",
        agg.direction_label(settings).alias("label"),
        "capacity",
    )


def daily_passengers(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Passengers and flights of known capacity per direction and closed day window."""
    return (
        enriched_flights(spark, root, settings)
        .filter(F.col("capacity").isNotNull())
        .groupBy("direction", "window_start")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.sum(F.col("capacity").cast("long")).alias("passengers"),
        )
    )


def flown_passengers(
    spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS, home_offset: str = "+03:00"
) -> DataFrame:
    """Passengers per direction, country and day of flight, each real flight counted once.

    A real flight is a direction, number and flight time, under however many keys and days it
    was published; late records and open days count. The latest publish time says which type
    and country it has. ``home_offset`` is the wall clock that flight days follow.
    """
    latest = F.max_by(F.struct("aircraft_type", "country"), F.struct("record_ts", "source_partition", "seq"))
    flights = (
        read_flight_records(spark, root)
        .groupBy("direction", "number", "flight_ts")
        .agg(latest.alias("_latest"))
        .select("direction", "flight_ts", "_latest.*")
    )
    known, _ = split_by_capacity_branches(
        capacity_join(flights, current_capacities(spark, root), settings.broadcast_max_rows)
    )
    return known.groupBy("direction", "country", local_date(F.col("flight_ts"), home_offset).alias("flight_date")).agg(
        F.count(F.lit(1)).alias("flights"), F.sum(F.col("capacity").cast("long")).alias("passengers")
    )


def open_window_preview(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Provisional passengers per direction and country, open day windows included."""
    flights = finished_flights(
        read_flight_records(spark, root),
        settings.broadcast_max_rows,
        settings.window,
        closed_only=False,
        payload=ESTIMATE_PAYLOAD,
    )
    enriched = capacity_join(flights, current_capacities(spark, root), settings.broadcast_max_rows)
    return agg.passengers_by_direction_country(agg.flow_summary(enriched))


def passenger_flow_batch(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The five keyed results of the estimate as (output, key, value) rows.

    Redelivered copies (same direction, log partition and seq) are dropped by the
    aggregates that pick each flight's last record and summarise each clock: copies
    tie on seq and carry the same values, so they collapse there (map-side) and no
    separate shuffle is spent on removing them.
    """
    return agg.keyed_results(flow_summary(spark, root, settings), settings)


def observed_flights(enriched: DataFrame, observation: Observation) -> DataFrame:
    """Enriched flights, unchanged, with per-direction metrics collected on the way.

    The metrics (flights, flights of missing capacity, passengers) become available
    in ``observation`` once an action has consumed the returned rows.
    """
    return enriched.observe(observation, *agg.flow_metrics())


def observation_rows(spark: SparkSession, observation: Observation) -> DataFrame:
    """Per-direction metrics of an observation as rows, for directions with flights."""
    rows = agg.metrics_by_direction(observation.get)
    return spark.createDataFrame(
        rows, "direction string, flights bigint, missing_flights bigint, passengers bigint"
    )


def passengers_by_direction_country(
    spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimated passengers per direction and far-end country: the minimum slice of
    the estimate, from both logs and the capacity log."""
    return agg.passengers_by_direction_country(flow_summary(spark, root, settings))
