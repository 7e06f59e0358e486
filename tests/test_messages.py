"""Topic messages decoded from their bytes; all messages are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from paxflow.operators.capacity import capacity_latest
from paxflow.sources import messages
from tests.helpers import ts

SCHEMA = "topic string, source_partition int, seq bigint, record_ts timestamp, key binary, value binary"


def number(n):
    raw, out = (2 * n if n >= 0 else -2 * n - 1), bytearray()
    while raw > 127:
        out.append(raw & 127 | 128)
        raw >>= 7
    return bytes([*out, raw])


def text(t):
    return number(len(t.encode())) + t.encode()


def flight(*fields):
    return b"".join(number(f) if isinstance(f, int) else text(f) for f in fields)


FLIGHTS = [
    ("Q4 702", "B738", "VXA", "XA", "LED", 1_727_900_000),
    ("", "", "", "", "", 0),
    ("Рейс/" * 3000, "a b", "\x00", "🙂", "LED", -1),
    ("x" * 64, "y" * 63, "z" * 8192, "w" * 8191, "LED", -(2**31)),
    ("n", "t", "r", "c", "h", 2**31 - 1),
]
BROKEN = [
    b"", flight(*FLIGHTS[0])[:-1], flight(*FLIGHTS[0]) + b"\x00", number(-3) + b"abc", b"\xff" * 30, number(2**62) + b"abc",
    flight("a", "b", "c", "d", "e", 1).replace(b"c", b"\xe9"),
]


def decoded(spark, rows):
    full = [(topic, 3, seq, ts("2024-10-01"), key, value) for seq, (topic, key, value) in enumerate(rows)]
    return messages.decode_messages(spark.createDataFrame(full, SCHEMA)).orderBy("seq")


@pytest.mark.parametrize("topic", [messages.ARRIVALS_TOPIC, messages.DEPARTURES_TOPIC])
def test_flight_messages(spark, topic):
    rows = decoded(spark, [(topic, b"key", flight(*fields)) for fields in FLIGHTS]).collect()
    assert [tuple(row[name] for name in messages.FLIGHT_FIELDS) for row in rows] == FLIGHTS
    assert {(row["key"], row["capacity"], row["unreadable"], row["source_partition"]) for row in rows} == {("key", None, False, 3)}


def test_unreadable_messages_give_no_fields(spark):
    rows = decoded(spark, [(messages.ARRIVALS_TOPIC, None, value) for value in [*BROKEN, None]]).collect()
    assert all(row[name] is None for row in rows for name in messages.FLIGHT_FIELDS)
    assert [row["unreadable"] for row in rows] == [True] * len(BROKEN) + [False]


def test_capacity_messages_set_and_delete_types(spark):
    topic = messages.CAPACITIES_TOPIC
    rows = [(topic, b"B738", bytes.fromhex("C4020842373338")), (topic, b"A320", number(170) + text("A320")), (topic, b"B738", None)]
    found = decoded(spark, rows)
    assert [(r["aircraft_type"], r["capacity"]) for r in found.collect()] == [("B738", 162), ("A320", 170), (None, None)]
    assert [tuple(r) for r in capacity_latest(messages.message_capacity_log(found)).collect()] == [("A320", 170)]


def test_messages_become_flight_records(spark):
    rows = [(messages.DEPARTURES_TOPIC, b"Q4 702241001", flight(*FLIGHTS[0])), (messages.ARRIVALS_TOPIC, b"k", None)]
    (row,) = messages.message_flight_records(decoded(spark, rows)).select("*", F.unix_seconds("flight_ts").alias("s")).collect()
    assert (row["direction"], row["flight_key"], row["number"], row["country"], row["s"]) == (
        "departure", "Q4 702241001", "Q4 702", "XA", 1_727_900_000
    )


def test_short_flight_messages_are_read_by_compiled_expressions(spark, monkeypatch):
    monkeypatch.setattr(messages, "_fields", lambda value, kinds: F.lit(None).cast("array<string>"))
    short = [FLIGHTS[0], ("x" * 63, "", "é" * 31, "🙂", "LED", -(2**31)), ("n", "t", "r", "c", "h", 2**31 - 1)]
    rows = decoded(spark, [(messages.ARRIVALS_TOPIC, b"key", flight(*fields)) for fields in short]).collect()
    assert [tuple(row[name] for name in messages.FLIGHT_FIELDS) for row in rows] == short
    assert not any(row["unreadable"] for row in rows)
