"""Landed board responses: one row per fetch of a flight board.

A fetch that succeeded carries the board as a JSON array of entries; failed fetches
carry an error page or nothing. Bodies are parsed with a fixed entry schema, never
inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paxflow.config import ARRIVAL, DEPARTURE
from paxflow.functions.jsontext import is_one_value
from paxflow.schemas import ARRIVAL_ENTRY_FIELDS, BOARD_ENTRY, DEPARTURE_ENTRY_FIELDS

BOARD_ROW_COLUMNS = [
    "poll_id",
    "direction",
    "polled_at",
    "position",
    "number",
    "aircraft_type",
    "time_text",
    "remote_iata",
    "status",
]


def array_length(body: Column) -> Column:
    """Element count of a body that is one valid JSON array, else null."""
    return F.when(is_one_value(body), F.json_array_length(body))


def readable_condition() -> Column:
    """A fetch whose body can be read: HTTP 200 and a JSON array."""
    return (F.col("http_status") == 200) & array_length(F.col("body")).isNotNull()


def parse_entries(body: Column) -> Column:
    """Board entries of a body as an array of structs, array order kept.

    An array whose elements are not all objects fails the struct parse as a whole; it
    is parsed again element by element so that every element still yields a row
    (a non-object element gives an entry of nulls).
    """
    direct = F.from_json(body, T.ArrayType(BOARD_ENTRY))
    per_element = F.transform(
        F.from_json(body, T.ArrayType(T.StringType())), lambda e: F.from_json(e, BOARD_ENTRY)
    )
    return F.coalesce(direct, per_element)


def _entry_field(name: str) -> Column:
    return (
        F.when(F.col("direction") == ARRIVAL, F.col(f"_entry.{ARRIVAL_ENTRY_FIELDS[name]}"))
        .when(F.col("direction") == DEPARTURE, F.col(f"_entry.{DEPARTURE_ENTRY_FIELDS[name]}"))
    )


def board_scan(polls: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per board entry of every readable fetch, with its 0-based position.

    Repeated entries and repeated bodies are all kept; each board's own field names
    map to number, aircraft_type, time_text, schedule_text, remote_iata and status, as stored.
    ``keep`` names columns of the fetches to carry along.
    """
    readable = polls.filter(readable_condition()).select(
        *keep, "poll_id", "direction", "polled_at", F.posexplode(parse_entries(F.col("body"))).alias("position", "_entry")
    )
    return readable.select(
        *keep,
        "poll_id",
        "direction",
        "polled_at",
        F.col("position").cast("int").alias("position"),
        *[_entry_field(name).alias(name) for name in ARRIVAL_ENTRY_FIELDS],
    )
