"""A keyed archive of flight records in the wire field order, per direction.

Records are stored as Avro container files when Spark's Avro format is on the
classpath (Parquet otherwise), per direction. Every write adds a step to what is stored,
and readers take each record once, so adding the same input again leaves the archive's
content unchanged. Compaction keeps the latest record of each key; nothing is overwritten.

Compacted records are stored in buckets by flight key. A later compaction or read brings only
what was added since to those buckets, and never shuffles the stored records again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.config import ARRIVAL, DEPARTURE, DIRECTIONS
from paxflow.operators.windows import last_in_log_order
from paxflow.schemas import ARRIVAL_LOG, DEPARTURE_LOG, FLIGHT_RECORD_COLUMNS
from paxflow.sources import buckets as bucketed
from paxflow.sources import versioned
from paxflow.sources.logs import (
    ARRIVAL_WIRE_FIELDS,
    DEPARTURE_WIRE_FIELDS,
    arrivals_as_records,
    departures_as_records,
    distinct_records,
)

WIRE_FIELDS = {ARRIVAL: ARRIVAL_WIRE_FIELDS, DEPARTURE: DEPARTURE_WIRE_FIELDS}
LOGS = {ARRIVAL: ARRIVAL_LOG, DEPARTURE: DEPARTURE_LOG}
AS_RECORDS = {ARRIVAL: arrivals_as_records, DEPARTURE: departures_as_records}
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def archive_format(spark: SparkSession) -> str:
    """Avro when the Avro file format can be loaded, else Parquet."""
    try:
        spark._jvm.java.lang.Class.forName(AVRO_FORMAT)
        return AVRO_FORMAT
    except Exception:
        return "parquet"


def wire_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical records as (arrival, departure) wire rows: key, wire fields, envelope."""
    arrivals = records.filter(F.col("direction") == ARRIVAL).select(
        "flight_key",
        "number",
        F.col("aircraft_type").alias("aircraftType"),
        F.col("remote_iata").alias("departureIata"),
        F.col("country").alias("departureCountry"),
        F.col("home_iata").alias("arrivalIata"),
        F.unix_seconds("flight_ts").cast("int").alias("arrivalTime"),
        "record_ts",
        "source_partition",
        "seq",
    )
    departures = records.filter(F.col("direction") == DEPARTURE).select(
        "flight_key",
        "number",
        F.col("aircraft_type").alias("aircraftType"),
        F.col("remote_iata").alias("arrivalIata"),
        F.col("country").alias("arrivalCountry"),
        F.col("home_iata").alias("departureIata"),
        F.unix_seconds("flight_ts").cast("int").alias("departureTime"),
        "record_ts",
        "source_partition",
        "seq",
    )
    return arrivals, departures


def _steps(path: str, direction: str) -> str:
    return f"{path}/direction={direction}/added"


def _compacted(path: str, direction: str) -> str:
    """Compacted tables; the number of each is that of the last step it covers."""
    return f"{path}/direction={direction}/by_key"


def write_archive(spark: SparkSession, records: DataFrame, path: str, directions: Iterable[str] = DIRECTIONS) -> None:
    """Add canonical records to the archive at ``path``.

    Readers see everything added so far. Records that the archive already holds may be
    added again, by a retry or a repeated delivery: its content stays the same. Name the
    ``directions`` that the records cover to leave out the other's write.
    """
    wire = dict(zip((ARRIVAL, DEPARTURE), wire_records(records)))
    for direction in directions:
        root = _steps(path, direction)
        step = versioned.next_batch(spark, root)
        attempt = versioned.new_attempt(root, step)
        wire[direction].write.format(archive_format(spark)).save(f"{attempt}/records")
        versioned.mark_done(spark, root, step, attempt)


def _latest_per_key(rows: DataFrame) -> DataFrame:
    return last_in_log_order(rows, ["flight_key"], [c for c in rows.columns if c != "flight_key"])


def compact_archive(spark: SparkSession, path: str, buckets: int | None = None) -> None:
    """Reduce the archive to the latest record (greatest ``seq``) of each flight key.

    From then on the archive holds one record per key: what is added later replaces an older
    record and is passed over where it is no newer, as when an old increment comes again.

    One task writes or reads a bucket, so choose ``buckets`` for a few hundred megabytes each.
    By default the number stays as it is, at first 32; another number deals all records anew.
    """
    for direction in DIRECTIONS:
        last_step = versioned.latest_batch(spark, _steps(path, direction))
        root = _compacted(path, direction)
        if last_step is None or versioned.is_done(spark, root, last_step):
            continue
        count = buckets or _bucket_count(spark, path, direction) or 32
        attempt = versioned.new_attempt(root, last_step)
        latest = latest_by_key(spark, path, direction, count, last_step)
        bucketed.write(latest, f"{attempt}/buckets={count}", archive_format(spark), "flight_key", count)
        versioned.mark_done(spark, root, last_step, attempt)


def _bucket_count(spark: SparkSession, path: str, direction: str) -> int | None:
    """The number of buckets of the newest compacted table, or None before the first compaction."""
    root = _compacted(path, direction)
    base = versioned.latest_batch(spark, root)
    if base is None:
        return None
    names = versioned.child_names(spark, versioned.published_attempt(spark, root, base))
    return next(int(name.split("=", 1)[1]) for name in names if name.startswith("buckets="))


def _added(spark: SparkSession, path: str, direction: str, after: int, up_to: int | None = None) -> DataFrame | None:
    """What the steps after ``after`` added, repeated records included, or None without such steps."""
    root = _steps(path, direction)
    steps = [step for step in versioned.finished_batches(spark, root, after) if up_to is None or step <= up_to]
    if not steps:
        return None
    folders = [f"{versioned.published_attempt(spark, root, step)}/records" for step in steps]
    rows = spark.read.format(archive_format(spark)).load(folders)
    return rows.select("flight_key", *WIRE_FIELDS[direction], "record_ts", "source_partition", "seq")


def latest_by_key(spark: SparkSession, path: str, direction: str, buckets: int, up_to: int | None = None) -> DataFrame:
    """The latest wire row of each flight key of a direction, dealt into buckets by key.

    Added rows are reduced to one a key before they go to their bucket, so a key with very many
    records doesn't fill one task. Both sides keep the columns in stored order: Spark takes the
    union as dealt by key only where nothing stands between it and the buckets.
    """
    root = _compacted(path, direction)
    base = versioned.latest_batch(spark, root)
    added = _added(spark, path, direction, -1 if base is None else base, up_to)
    if added is not None:
        added = _latest_per_key(added).select(*LOGS[direction].names).repartition(buckets, "flight_key")
    if base is None:
        return added
    count = _bucket_count(spark, path, direction)
    folder = f"{versioned.published_attempt(spark, root, base)}/buckets={count}"
    stored = bucketed.read(spark, folder, LOGS[direction], archive_format(spark), "flight_key", count)
    if count != buckets:
        stored = stored.repartition(buckets, "flight_key")
    return stored if added is None else _latest_per_key(stored.unionAll(added))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive back as canonical flight records: each once, or after a compaction the
    latest of each key."""
    held = []
    for direction in DIRECTIONS:
        count = _bucket_count(spark, path, direction)
        if count is not None:
            held.append(AS_RECORDS[direction](latest_by_key(spark, path, direction, count)))
        elif (added := _added(spark, path, direction, -1)) is not None:
            held.append(distinct_records(AS_RECORDS[direction](added)))
    if not held:
        raise FileNotFoundError(f"no archived flight records under {path}")
    return reduce(DataFrame.unionByName, [rows.select(*FLIGHT_RECORD_COLUMNS) for rows in held])
