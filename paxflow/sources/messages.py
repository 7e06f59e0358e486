"""Raw messages of the three input topics, decoded into typed records.

A message is a key and a value of bytes. The value has no header: its fields follow each
other, whole numbers in a variable number of bytes and texts with their length before them.
Flight topics hold the wire fields of a flight record, the capacity topic a capacity and its
aircraft type; a capacity message without a value deletes the type of its key.

Numbers n are stored as 2n, or -2n-1 where negative, seven bits a byte, lowest first; the
high bit is set on all bytes but the last. Everything is decoded in built-in expressions, so
messages never leave the JVM. Flight messages with short texts, which nearly all are, are read by
compiled expressions; higher-order functions read the others, at many times the cost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxflow.config import ARRIVAL, DEPARTURE
from paxflow.schemas import FLIGHT_RECORD_COLUMNS
from paxflow.sources.logs import epoch_to_timestamp

ARRIVALS_TOPIC = "raw-arrivals"
DEPARTURES_TOPIC = "raw-departures"
CAPACITIES_TOPIC = "aircraft-capacities"

TEXT, NUMBER = "text", "number"
#: Fields of a flight message. Both topics name the far airport, its country and the home airport in this order.
FLIGHT_FIELDS = {
    "number": TEXT,
    "aircraft_type": TEXT,
    "remote_iata": TEXT,
    "country": TEXT,
    "home_iata": TEXT,
    "flight_time": NUMBER,
}
CAPACITY_FIELDS = {"capacity": NUMBER, "aircraft_type": TEXT}
#: Bytes that a 64-bit number takes at most, and a 32-bit number.
LONGEST_NUMBER = 10
LONGEST_INT = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _number_at(data: Column, position: Column) -> Column:
    """(value, end) of the number at ``position``; ``data`` has one character for each byte."""

    def byte_at(place: Column) -> Column:
        return F.ascii(F.substr(data, place, F.lit(1))).cast("long")

    def add_byte(read: Column, k: Column) -> Column:
        def added(byte: Column) -> Column:
            low_bits = F.call_function("shiftleft", byte.bitwiseAND(127), 7 * k)
            return F.struct(
                read["raw"].bitwiseOR(low_bits).alias("raw"), (position + k + 1).alias("end"), (byte >= 128).alias("open")
            )

        return F.when(read["open"], _let(byte_at(position + k), added)).otherwise(read)

    def result(raw: Column, end: Column) -> Column:
        value = F.call_function("shiftrightunsigned", raw, F.lit(1)).bitwiseXOR(-raw.bitwiseAND(1))
        return F.struct(value.alias("value"), end.alias("end"))

    start = F.struct(F.lit(0).cast("long").alias("raw"), position.alias("end"), F.lit(True).alias("open"))
    several = F.aggregate(
        F.sequence(F.lit(0), F.lit(LONGEST_NUMBER - 1)), start, add_byte, lambda read: result(read["raw"], read["end"])
    )
    # Nearly all lengths take one byte.
    return _let(byte_at(position), lambda first: F.when(first < 128, result(first, position + 1)).otherwise(several))


def _fields(value: Column, kinds: list[str]) -> Column:
    """The fields of a value as an array of texts, or null unless they fill it exactly."""
    size = F.octet_length(value)

    def read_field(read: Column, kind: Column) -> Column:
        def field(number: Column) -> Column:
            # A text has no negative length; lengths beyond the value leave no end to go on from.
            end = F.when(kind == NUMBER, number["end"]).when(
                number["value"].between(0, size), number["end"] + number["value"].cast("int")
            )
            data = F.encode(F.substr(read["data"], number["end"], number["value"].cast("int")), "ISO-8859-1")
            text = F.try_validate_utf8(data.cast("string"))
            found = F.when(kind == NUMBER, number["value"].cast("string")).when(end.isNotNull(), text)
            return F.struct(
                read["data"].alias("data"), end.alias("end"), F.concat(read["fields"], F.array(found)).alias("fields")
            )

        return _let(_number_at(read["data"], read["end"]), field)

    start = F.struct(
        F.decode(value, "ISO-8859-1").alias("data"), F.lit(1).alias("end"), F.array().cast("array<string>").alias("fields")
    )
    complete = lambda read: (read["end"] == size + 1) & F.forall(read["fields"], lambda field: field.isNotNull())
    return F.aggregate(
        F.array(*map(F.lit, kinds)), start, read_field, lambda read: F.when(complete(read), read["fields"])
    )


def _with_short_flights(messages: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``messages`` with ``_short``, true for readable flight messages of short texts; and the fields of those.

    The length of a text under 64 bytes is one byte, an even number under 128. Each length is a
    column of its own, since the place of the next one follows from it.
    """
    *texts, time = FLIGHT_FIELDS
    sizes = [F.col(f"_size_{name}") for name in texts]
    time_bytes = [F.col(f"_time_{k}") for k in range(LONGEST_INT)]

    def place(k: int) -> Column:
        return sum((F.shiftright(size, 1) for size in sizes[:k]), F.lit(k + 1))

    def byte_at(place: Column) -> Column:  # 0 beyond the end
        return F.ascii(F.substr(F.col("_data"), place, F.lit(1)))

    is_flight = F.col("topic") != CAPACITIES_TOPIC
    read = messages.withColumn("_data", F.when(is_flight, F.decode("value", "ISO-8859-1")))
    for k, name in enumerate(texts):
        read = read.withColumn(f"_size_{name}", byte_at(place(k)))
    last = place(len(texts))
    read = read.withColumns({f"_time_{k}": byte_at(last + k) for k in range(LONGEST_INT)})

    for k, name in enumerate(texts):
        text = F.substr(F.col("value"), place(k) + 1, F.shiftright(sizes[k], 1)).cast("string")
        read = read.withColumn(f"_short_{name}", F.try_validate_utf8(text))
    fields = {name: F.col(f"_short_{name}") for name in texts}
    raw = sum((F.shiftleft(byte.bitwiseAND(127).cast("long"), 7 * k) for k, byte in enumerate(time_bytes)), F.lit(0))
    fields[time] = F.shiftrightunsigned(raw, 1).bitwiseXOR(-raw.bitwiseAND(1))

    time_size = F.coalesce(*[F.when(byte < 128, k + 1) for k, byte in enumerate(time_bytes)])
    readable = last + time_size == F.octet_length("value") + 1
    for name, size in zip(texts, sizes):
        readable &= (size.bitwiseAND(129) == 0) & fields[name].isNotNull()
    return read.withColumn("_short", F.coalesce(readable, F.lit(False))), fields


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed fields of ``messages`` (topic, source_partition, seq, record_ts, key, value).

    ``source_partition`` and ``seq`` are a message's partition and offset, ``record_ts`` is
    its time; ``value`` stays as it is. Fields that a topic lacks are null, and so are all fields
    of a null value. ``unreadable`` marks values that are cut off, go on after the last field
    or hold text that is not UTF-8; their fields are null as well.
    """
    is_capacity, is_short = F.col("topic") == CAPACITIES_TOPIC, F.col("_short")
    messages, short_fields = _with_short_flights(messages)
    fields = F.when(is_short, None).when(is_capacity, _fields(F.col("value"), list(CAPACITY_FIELDS.values()))).otherwise(
        _fields(F.col("value"), list(FLIGHT_FIELDS.values()))
    )

    def field(name: str) -> Column:
        places = [(is_capacity, list(CAPACITY_FIELDS)), (~is_capacity, list(FLIGHT_FIELDS))]
        found = [F.when(topic, F.get("_fields", F.lit(names.index(name)))) for topic, names in places if name in names]
        kind = (CAPACITY_FIELDS | FLIGHT_FIELDS)[name]
        text = F.coalesce(*found)
        short = short_fields.get(name, F.lit(None))
        if kind == NUMBER:
            text, short = text.try_cast("int"), short.try_cast("int")
        return F.when(is_short, short).otherwise(text).alias(name)

    return messages.withColumn("_fields", fields).select(
        "topic",
        "source_partition",
        "seq",
        "record_ts",
        F.col("key").cast("string").alias("key"),
        "value",
        *[field(name) for name in (*FLIGHT_FIELDS, "capacity")],
        (F.col("value").isNotNull() & ~is_short & F.col("_fields").isNull()).alias("unreadable"),
    )


def message_flight_records(decoded: DataFrame) -> DataFrame:
    """Decoded flight messages as canonical flight records, which every estimate takes."""
    direction = F.when(F.col("topic") == ARRIVALS_TOPIC, F.lit(ARRIVAL)).when(F.col("topic") == DEPARTURES_TOPIC, F.lit(DEPARTURE))
    flights = decoded.filter(direction.isNotNull() & F.col("number").isNotNull())
    return (
        flights.withColumn("direction", direction)
        .withColumn("flight_ts", epoch_to_timestamp(F.col("flight_time")))
        .withColumnRenamed("key", "flight_key")
        .select(*FLIGHT_RECORD_COLUMNS)
    )


def message_capacity_log(decoded: DataFrame) -> DataFrame:
    """Decoded capacity messages as a capacity log; a message without a value deletes its key."""
    capacities = decoded.filter((F.col("topic") == CAPACITIES_TOPIC) & ~F.col("unreadable"))
    return capacities.select("seq", "record_ts", F.col("key").alias("aircraft_type"), "capacity")
