"""Calendar dates of instants in a given zone, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_date(ts: Column, tz: str | Column) -> Column:
    """The calendar date of instant ``ts`` on the wall clock of zone ``tz``.

    ``from_utc_timestamp`` shifts the raw instant by the zone's offset at that instant;
    whole days of the shifted epoch are then the local date. No step reads the session
    time zone.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(F.floor(shifted / F.lit(86_400_000_000)).cast("int"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of instant ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def local_date_text(ts: Column, tz: str | Column, pattern: str = "yyMMdd") -> Column:
    """``local_date`` formatted with ``pattern`` (a date has no zone, so neither does this)."""
    return F.date_format(local_date(ts, tz), pattern)


def flight_key(number: Column, published_at: Column, key_tz: str | Column) -> Column:
    """Log key of a flight record: the number followed by the publish date, no separator."""
    return F.concat(number, local_date_text(published_at, key_tz))
