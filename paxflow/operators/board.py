"""From board entries to keyed flight records, as the board scrapers publish them.

An entry becomes a record when its status says the flight is done and its far
airport lies in a known foreign country. Such an entry that lacks a number, an
aircraft type or a readable time is quarantined instead of stopping the run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.config import ARRIVAL, DEPARTURE, FlowSettings
from paxflow.functions.keys import flight_key, utc_date
from paxflow.functions.timeparse import board_time_seconds
from paxflow.operators.joins import bounded_broadcast
from paxflow.operators.windows import block_of
from paxflow.sources.board import array_length


def completed_condition(settings: FlowSettings) -> Column:
    """Status exactly equal to the completed status of the entry's board."""
    statuses = settings.completed_status
    return reduce(
        lambda acc, d: acc | ((F.col("direction") == d) & (F.col("status") == statuses[d])),
        [ARRIVAL, DEPARTURE],
        F.lit(False),
    )


def completed_flights(entries: DataFrame, settings: FlowSettings) -> DataFrame:
    """Entries whose flight is done; 'arrived', 'Arrived ' and null do not count."""
    return entries.filter(completed_condition(settings))


def lookup_code(remote_iata: Column, settings: FlowSettings) -> Column:
    """Airport code under which the far airport is looked up (aliases applied)."""
    result = remote_iata
    for alias, target in settings.iata_aliases.items():
        result = F.when(remote_iata == alias, F.lit(target)).otherwise(result)
    return result


def country_lookup(entries: DataFrame, airports: DataFrame, settings: FlowSettings) -> DataFrame:
    """Add ``lookup_iata`` and the far airport's ``country`` (null when unknown).

    The airport dictionary has one row per code; it is broadcast after its size is
    checked, so board entries are never shuffled for the lookup.
    """
    dictionary = airports.select(F.col("iata").alias("lookup_iata"), "country")
    with_code = entries.withColumn("lookup_iata", lookup_code(F.col("remote_iata"), settings))
    return with_code.join(bounded_broadcast(dictionary, settings.broadcast_max_rows), "lookup_iata", "left")


def international_condition(settings: FlowSettings) -> Column:
    """Far-end country known, not empty and not the home country."""
    return (
        F.col("country").isNotNull()
        & (F.col("country") != "")
        & (F.col("country") != settings.home_country)
    )


def international_flights(completed: DataFrame, airports: DataFrame, settings: FlowSettings) -> DataFrame:
    """Completed entries whose far airport is abroad, with its country attached."""
    return country_lookup(completed, airports, settings).filter(international_condition(settings))


def flight_outcomes(international: DataFrame, settings: FlowSettings) -> DataFrame:
    """One row per flight on the board: when it was seen, when it was done, how it was last shown.

    A flight is a direction, number, far airport and scheduled time. Entries without a
    number or a readable schedule belong to none. ``completed_at`` stays null for a flight
    that left the board before any fetch saw it completed.
    """
    scheduled = F.timestamp_seconds(board_time_seconds(F.col("schedule_text"), settings.board_tz))
    done = F.when(completed_condition(settings), F.col("polled_at"))
    newest = F.max_by(F.struct("status"), F.struct("polled_at", "poll_id", "position"))
    return (
        international.withColumn("scheduled_at", scheduled)
        .filter(F.col("number").isNotNull() & F.col("scheduled_at").isNotNull())
        .groupBy("direction", "number", "remote_iata", "scheduled_at")
        .agg(
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            F.min(done).alias("completed_at"),
            newest.alias("_last"),
        )
        .withColumn("last_status", F.col("_last.status"))
        .drop("_last")
    )


def candidate_records(entries: DataFrame, airports: DataFrame, settings: FlowSettings) -> DataFrame:
    """Completed international entries with their parsed time and a reject reason
    (null for entries that become records). Log records hold times as 32-bit seconds, so a
    time outside that range counts as a bad time."""
    flights = international_flights(completed_flights(entries, settings), airports, settings)
    seconds = board_time_seconds(F.col("time_text"), settings.board_tz)
    reason = F.when(
        F.col("number").isNull() | F.col("aircraft_type").isNull(), F.lit("missing_field")
    ).when(
        F.col("epoch_seconds").isNull() | ~F.col("epoch_seconds").between(-(2**31), 2**31 - 1), F.lit("bad_time")
    )
    return flights.withColumn("epoch_seconds", seconds).withColumn("reason", reason)


def keyed_records(candidates: DataFrame, settings: FlowSettings, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted candidates as log records in canonical column names, after the columns ``keep``."""
    return candidates.filter(F.col("reason").isNull()).select(
        *keep,
        "direction",
        "poll_id",
        "position",
        flight_key(F.col("number"), F.col("polled_at"), settings.key_tz).alias("flight_key"),
        F.col("polled_at").alias("record_ts"),
        "number",
        "aircraft_type",
        "remote_iata",
        "country",
        F.col("epoch_seconds").cast("int").alias("flight_time"),
    )


def arrival_wire_records(records: DataFrame, settings: FlowSettings) -> DataFrame:
    """Arrival records with the arrival log's field names: the far end is the origin."""
    return records.filter(F.col("direction") == ARRIVAL).select(
        "poll_id",
        "position",
        "flight_key",
        "record_ts",
        "number",
        F.col("aircraft_type").alias("aircraftType"),
        F.col("remote_iata").alias("departureIata"),
        F.col("country").alias("departureCountry"),
        F.lit(settings.home_iata).alias("arrivalIata"),
        F.col("flight_time").alias("arrivalTime"),
    )


def departure_wire_records(records: DataFrame, settings: FlowSettings) -> DataFrame:
    """Departure records with the departure log's field names: far end is the destination."""
    return records.filter(F.col("direction") == DEPARTURE).select(
        "poll_id",
        "position",
        "flight_key",
        "record_ts",
        "number",
        F.col("aircraft_type").alias("aircraftType"),
        F.col("remote_iata").alias("arrivalIata"),
        F.col("country").alias("arrivalCountry"),
        F.lit(settings.home_iata).alias("departureIata"),
        F.col("flight_time").alias("departureTime"),
    )


def poll_rejects(polls: DataFrame) -> DataFrame:
    """Fetches that cannot be read, with the reason; position is null."""
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("http_status").isNull(), F.lit("http_error"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(array_length(F.col("body")).isNull(), F.lit("bad_json"))
    )
    return (
        polls.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("poll_id", F.lit(None).cast("int").alias("position"), "direction", "reason")
    )


def entry_rejects(candidates: DataFrame) -> DataFrame:
    """Completed international entries that cannot become records, with the reason."""
    return candidates.filter(F.col("reason").isNotNull()).select("poll_id", "position", "direction", "reason")


def _fetch_blocks(ok: DataFrame, rows_per_block: int) -> DataFrame:
    """Add ``_block``: consecutive runs of a board's fetches in fetch-time order, of
    about ``rows_per_block`` fetches each.

    Block bounds are approximate quantiles of the fetch time per board, so blocks hold
    similar numbers of fetches however the fetches are spread over time. Fetches with
    the same time share a block, which keeps blocks contiguous in (time, poll id) order.
    """
    micros = F.unix_micros("polled_at")
    largest = ok.groupBy("direction").count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, -(-largest // rows_per_block))
    if blocks == 1:
        return ok.withColumn("_block", F.lit(0))
    fractions = [i / blocks for i in range(1, blocks)]
    bounds = ok.groupBy("direction").agg(
        F.percentile_approx(micros, fractions, max(10_000, 10 * blocks)).alias("_bounds")
    )
    # One row per board: a fixed, tiny table.
    return (
        ok.withColumn("_micros", micros)
        .join(F.broadcast(bounds), "direction")
        .withColumn("_block", block_of("_bounds", "_micros", blocks.bit_length() + 1))
        .drop("_bounds", "_micros")
    )


def poll_health(polls: DataFrame, rows_per_block: int = 1_000_000) -> DataFrame:
    """Daily fetch health per board: polls, failed, unreadable, entries, repeated.

    A successful fetch is "repeated" when its body equals, character for character
    (compared by SHA-256), the body of the previous successful fetch of that board,
    ordered by fetch time then poll id, across days. The previous fetch is found by
    ``lag`` within a block of consecutive fetches; the first fetch of a block looks
    at the last fetch of the nearest earlier block, from a small per-block table. No
    task holds more than one block, however the fetches cluster in time.
    """
    ok = polls.filter(F.col("http_status") == 200).select(
        "direction", "polled_at", "poll_id", F.sha2(F.col("body"), 256).alias("_digest")
    )
    ok = _fetch_blocks(ok, rows_per_block)
    order = F.struct("polled_at", "poll_id")
    by_block = Window.partitionBy("direction").orderBy("_block")
    last_in_block = (
        ok.groupBy("direction", "_block")
        .agg(F.max_by(F.struct("_digest"), order).alias("_last"))
        .select(
            "direction",
            "_block",
            F.lag(F.col("_last._digest")).over(by_block).alias("_carried"),
            F.lag(F.col("_block")).over(by_block).alias("_prev_block"),
        )
    )
    within = Window.partitionBy("direction", "_block").orderBy("polled_at", "poll_id")
    ok = (
        ok.withColumn("_prev", F.lag("_digest").over(within))
        .withColumn("_first", F.row_number().over(within) == 1)
        .join(last_in_block, ["direction", "_block"], "left")
    )
    previous = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_prev"))
    has_previous = ~F.col("_first") | F.col("_prev_block").isNotNull()
    repeats = ok.filter(has_previous & (F.col("_digest") == previous)).select(
        "direction", utc_date(F.col("polled_at")).alias("day")
    )
    repeated = repeats.groupBy("direction", "day").agg(F.count(F.lit(1)).alias("repeated"))

    length = array_length(F.col("body"))
    per_day = polls.groupBy("direction", utc_date(F.col("polled_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), 1)).alias("failed"),
        F.count(F.when((F.col("http_status") == 200) & length.isNull(), 1)).alias("unreadable"),
        F.coalesce(F.sum(F.when(F.col("http_status") == 200, length)), F.lit(0)).cast("long").alias("entries"),
    )
    return per_day.join(repeated, ["direction", "day"], "left").select(
        "direction",
        "day",
        "polls",
        "failed",
        "unreadable",
        "entries",
        F.coalesce(F.col("repeated"), F.lit(0)).cast("long").alias("repeated"),
    )
