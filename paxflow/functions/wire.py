"""Encoding keyed results as output records: UTF-8 keys and big-endian values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow import config

PASSENGER_OUTPUTS = (config.TOTAL_PASSENGER_COUNT, config.ARRIVALS_BY_COUNTRY, config.DEPARTURES_BY_COUNTRY)


def wire_encode(results: DataFrame) -> DataFrame:
    """Encode keyed results as output records: UTF-8 key bytes and big-endian values.

    Flight counts are 8-byte signed integers; passenger values are 4-byte signed
    integers, and a value outside that range gets no bytes and ``in_range`` false
    instead of being truncated. A missing-type record's value is its key.
    """
    key_hex = F.upper(F.hex(F.encode(F.col("key"), "UTF-8")))
    as_long = F.lpad(F.hex(F.col("value")), 16, "0")
    passenger = F.col("output").isin(*PASSENGER_OUTPUTS)
    fits_int = (F.col("value") >= -(2**31)) & (F.col("value") <= 2**31 - 1)
    value_hex = (
        F.when(F.col("output") == config.MISSING_AIRCRAFT_TYPES, key_hex)
        .when(F.col("output") == config.AIRCRAFT_TYPE_COUNTS, as_long)
        .when(passenger & fits_int, F.substring(as_long, 9, 8))
    )
    in_range = F.when(passenger, F.coalesce(fits_int, F.lit(False))).otherwise(F.lit(True))
    return results.select("output", "key", key_hex.alias("key_hex"), value_hex.alias("value_hex"), in_range.alias("in_range"))
