"""Board time text to whole epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readable board time: date, 'T' or one space, HH:MM[:SS], optional fraction of a
# second, optional offset ('Z' or +HH:MM / -HH:MM). Anything else is unreadable.
BOARD_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}))?(?:\.\d+)?"
    r"(Z|([+-])(\d{2}):(\d{2}))?\z"
)
OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def _int(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def board_time_seconds(text: Column, board_tz: str | Column) -> Column:
    """Epoch seconds of board time ``text``; null when it is not readable.

    Text without an offset is wall-clock time in ``board_tz``; with an offset the
    offset rules. A fraction of a second is dropped, which rounds down. Impossible
    dates and times (Feb 30, 24:00, second 60) are unreadable. Once the pattern
    matches, every part sits at a fixed position, so one regular expression validates
    and one finds the offset. Session-zone free: the instant is built from its parts
    in an explicit zone.
    """
    has_seconds = F.substring(text, 17, 1) == ":"
    seconds = F.when(has_seconds, _int(text, 18, 2)).otherwise(F.lit(0))
    offset = F.regexp_extract(text, OFFSET_PATTERN, 1)
    numeric_offset = (offset != "") & (offset != "Z")
    wall = F.try_make_timestamp(
        _int(text, 1, 4),
        _int(text, 6, 2),
        _int(text, 9, 2),
        _int(text, 12, 2),
        _int(text, 15, 2),
        seconds,
        F.when(offset == "", F.lit(board_tz)).otherwise(F.lit("UTC")),
    )
    offset_hours, offset_minutes = _int(offset, 2, 2), _int(offset, 5, 2)
    offset_seconds = F.when(
        numeric_offset,
        F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (offset_hours * 3600 + offset_minutes * 60),
    ).otherwise(F.lit(0))
    valid_offset = ~numeric_offset | ((offset_hours <= 23) & (offset_minutes <= 59))
    readable = text.isNotNull() & text.rlike(BOARD_TIME_PATTERN) & (seconds <= 59) & valid_offset
    return F.when(readable, F.unix_seconds(wall) - offset_seconds.cast("long"))
