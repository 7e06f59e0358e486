"""Board time text against an independent reading with Python's datetime, on
generated texts: valid forms, impossible dates and times, offsets and junk."""

import datetime as dt
import re
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paxflow.functions.timeparse import board_time_seconds

FORM = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}))?(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?", re.ASCII)


def python_reading(text, zone="Europe/Moscow"):
    if text is None:
        return None
    m = FORM.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, off = m.groups()
    try:
        if off is None:
            tz = ZoneInfo(zone)
        elif off == "Z":
            tz = dt.timezone.utc
        else:
            sign = -1 if off[0] == "-" else 1
            hours, minutes = int(off[1:3]), int(off[4:6])
            if hours > 23 or minutes > 59:
                return None
            tz = dt.timezone(sign * dt.timedelta(hours=hours, minutes=minutes))
        stamp = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), tzinfo=tz)
    except ValueError:
        return None
    return int(stamp.timestamp() // 1)


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


texts = st.one_of(
    st.tuples(
        st.integers(1971, 2099).map(str),
        two(0, 13),
        two(0, 32),
        st.sampled_from(["T", " ", "t", "  "]),
        two(0, 25),
        two(0, 61),
        st.one_of(st.just(""), two(0, 61).map(lambda v: ":" + v)),
        st.sampled_from(["", ".9", ".123", ".123456789", "."]),
        st.sampled_from(["", "Z", "+03:00", "-05:30", "+24:00", "+03:60", "+0300", " +03:00"]),
    ).map("".join),
    st.text(max_size=25),
    st.sampled_from(["--:--", "", " ", "2024-10-03T12:30:00 ", "2024-10-03"]),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_spark_reading_equals_python_reading(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(board_time_seconds(F.col("t"), "Europe/Moscow")).collect()]
    assert got == [python_reading(t) for t in batch]
