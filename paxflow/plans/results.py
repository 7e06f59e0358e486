"""Publishing results: keyed result tables, the missing-type log, wire encoding,
and the jobs that write durable tables (archive, capacity publish, observation).

Result tables hold absolute values per key, so a rerun or a retried write replaces
values instead of adding to them. Every write goes under a folder the caller names.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from paxflow.config import DEFAULT_SETTINGS, FlowSettings
from paxflow.operators import aggregates as agg
from paxflow.operators.capacity import capacity_latest, capacity_periods
from paxflow.operators.windows import PAYLOAD
from paxflow.plans import flow
from paxflow.schemas import CAPACITY_LOG, FLIGHT_RECORD_COLUMNS
from paxflow.functions.wire import wire_encode
from paxflow.session import new_run_dir
from paxflow.sources import versioned
from paxflow.sources.airports import airport_dimension as validated_airports
from paxflow.sources.archive import compact_archive, read_archive, write_archive
from paxflow.sources.capacity import capacity_publish_records, capacity_seed_load
from paxflow.sources.logs import decode_flight_records
from paxflow.sources.tables import read_table

# ---------------------------------------------------------------- keyed result tables


def upsert_results(results: DataFrame, path: str) -> None:
    """Merge (output, key, value) rows into the keyed result tables at ``path``.

    One table per output (a partition folder). Rows of a key replace its previous
    row; keys of the current table not in ``results`` are kept. The merged table is a
    new version, published only once complete, so a failed write never leaves a
    half-updated table and a retry writes the same content again.
    """
    current = read_results(results.sparkSession, path)
    _upsert(results.select("output", "key", "value"), current, ["output", "key"], path, "results")


def _upsert(rows: DataFrame, current: DataFrame | None, keys: list[str], path: str, part: str) -> None:
    """Publish a new version of a table: ``rows``, and the current rows of all other keys."""
    spark = rows.sparkSession
    if current is not None:
        rows = current.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
    version = versioned.next_batch(spark, path)
    attempt = versioned.new_attempt(path, version)
    rows.write.partitionBy("output").parquet(f"{attempt}/{part}")
    versioned.mark_done(spark, path, version, attempt)


def read_results(spark: SparkSession, path: str) -> DataFrame | None:
    """The current content of the keyed result tables, or None before the first write."""
    if not versioned.finished_batches(spark, path):
        return None
    table = versioned.read_latest(spark, path, "results", "key string, value bigint, output string")
    return table.select("output", "key", "value")


def publish_passenger_flow(spark: SparkSession, root: str, out_dir: str, settings: FlowSettings = DEFAULT_SETTINGS) -> None:
    """Run the batch estimate once and publish it: the five results upserted into the
    keyed result tables under ``out_dir/results`` and one record per flight of unknown
    capacity appended to ``out_dir/missing_type_log``.

    The enriched flights (one slim row per finished flight) are materialised once and
    feed both outputs, so the logs are read and shuffled once.
    """
    enriched = flow.enriched_flights(spark, root, settings).persist(StorageLevel.MEMORY_AND_DISK)
    upsert_results(agg.keyed_results(agg.flow_summary(enriched), settings), f"{out_dir}/results")
    append_missing_types(
        enriched.filter(F.col("capacity").isNull()).select("direction", "flight_key", "window_start", "aircraft_type"),
        f"{out_dir}/missing_type_log",
    )
    enriched.unpersist()


def passenger_flow_batch_job(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the batch estimate to fresh keyed tables and return the tables' rows."""
    out_dir = new_run_dir(spark, "passenger_flow")
    publish_passenger_flow(spark, root, out_dir, settings)
    return read_results(spark, f"{out_dir}/results")


def results_upsert(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the batch results into fresh keyed result tables and read them back."""
    path = new_run_dir(spark, "results")
    results = flow.passenger_flow_batch(spark, root, settings)
    upsert_results(results, path)
    return read_results(spark, path)


# ---------------------------------------------------------------- history and takeover


def daily_running_results(flights: DataFrame, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(output, key, window_start, value): each result's running value after each day it changed.

    ``flights`` are finished flights with their capacity. They are summed up by day first, so
    the running sums go over one row for each key and day. Missing types have no value and no row.
    """
    by_day = ["window_start"]
    daily = agg.keyed_results(agg.flow_summary(flights, by_day), settings, by_day)
    so_far = Window.partitionBy("output", "key").orderBy("window_start")
    return daily.filter(F.col("value").isNotNull()).select(
        "output", "key", "window_start", F.sum("value").over(so_far).alias("value")
    )


def store_history(history: DataFrame, path: str) -> None:
    """Merge running values into the history table at ``path``: one row per result, key and day."""
    keys = ["output", "key", "window_start"]
    _upsert(history.select(*keys, "value"), read_history(history.sparkSession, path), keys, path, "history")


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored history, or None before the first write."""
    if not versioned.finished_batches(spark, path):
        return None
    table = versioned.read_latest(
        spark, path, "history", "key string, window_start timestamp, value bigint, output string"
    )
    return table.select("output", "key", "window_start", "value")


def results_history(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Store how the published results grew day by day, in a fresh history table; return the table.

    The value of a key on any day is that of its latest row up to then.
    """
    path = new_run_dir(spark, "results_history")
    store_history(daily_running_results(flow.published_flights(spark, root, settings), settings), path)
    return read_history(spark, path)


def take_over(
    earlier: DataFrame, flights: DataFrame, cutover: datetime, path: str, settings: FlowSettings = DEFAULT_SETTINGS
) -> None:
    """Go on counting from the results of another service, into the keyed result tables at ``path``.

    ``earlier`` holds its results (output, key, value) at the cutover, which count every flight whose
    day had ended by then; of ``flights``, finished flights with their capacity and ``window_end``, only
    those of later days are added. ``earlier`` is left as it is, so a rerun gives the same tables.
    """
    later = flights.filter(F.col("window_end") > F.lit(cutover))
    added = agg.keyed_results(agg.flow_summary(later), settings)
    totals = earlier.select("output", "key", "value").unionByName(added).groupBy("output", "key")
    upsert_results(totals.agg(F.sum("value").alias("value")), path)


# ---------------------------------------------------------------- wire encoding


def results_wire_encode(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The batch results as encoded output records."""
    return wire_encode(flow.passenger_flow_batch(spark, root, settings))


# ---------------------------------------------------------------- missing-type log


def append_missing_types(records: DataFrame, path: str) -> None:
    """Append per-flight missing-type records, keyed by aircraft type, to the log.

    Flights that the log already holds are not written again, so a retried or repeated
    publish leaves one record per flight.
    """
    rows = records.select(
        F.col("aircraft_type").alias("key"), "aircraft_type", "direction", "flight_key", "window_start"
    )
    if versioned.exists(records.sparkSession, path):
        flight = ["direction", "flight_key", "window_start"]
        logged = read_missing_type_log(records.sparkSession, path).select(*flight)
        same = reduce(Column.__and__, [rows[c].eqNullSafe(logged[c]) for c in flight])
        rows = rows.join(logged, same, "left_anti")
    rows.write.mode("append").parquet(path)


def read_missing_type_log(spark: SparkSession, path: str) -> DataFrame:
    """Every flight record of the missing-type log, from the first, deleted ones included."""
    return spark.read.schema(
        "key string, aircraft_type string, direction string, flight_key string, window_start timestamp"
    ).parquet(path)


def _deletions(path: str) -> str:
    """Deletions lie beside the log: a stream that writes the log alone decides on its files."""
    return f"{path.rstrip('/')}-deletions"


def read_missing_type_deletions(spark: SparkSession, path: str) -> DataFrame:
    """Every deletion of the missing-type log: its key, and how many flight records it deletes."""
    if not versioned.exists(spark, _deletions(path)):
        return spark.createDataFrame([], "key string, deletes bigint")
    return spark.read.schema("key string, deletes bigint").parquet(_deletions(path))


def missing_type_status(spark: SparkSession, path: str) -> DataFrame:
    """(aircraft_type, records, cleared) of every type in the missing-type log.

    ``cleared`` types have been deleted since their last flight record. The files of the log
    have no order among them, so a deletion says how many flight records of its key it deletes:
    a type is missing again as soon as it has more.
    """
    records = read_missing_type_log(spark, path).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    deleted = read_missing_type_deletions(spark, path).groupBy("key").agg(F.max("deletes").alias("deleted"))
    return records.join(deleted, "key", "left").select(
        F.col("key").alias("aircraft_type"), "records", (F.coalesce("deleted", F.lit(0)) >= F.col("records")).alias("cleared")
    )


def clear_missing_types(capacities: DataFrame, path: str) -> None:
    """Append a deletion for each type of the missing-type log that now has a capacity.

    A deletion has the type as its key and no value. Types deleted before are left alone, so
    a second run appends nothing.
    """
    spark = capacities.sparkSession
    open_types = missing_type_status(spark, path).filter(~F.col("cleared"))
    # A row for each aircraft type at most.
    found = open_types.join(capacities.select("aircraft_type"), "aircraft_type", "left_semi").collect()
    if found:
        deletions = spark.createDataFrame([(row["aircraft_type"], row["records"]) for row in found], "key string, deletes bigint")
        deletions.coalesce(1).write.mode("append").parquet(_deletions(path))


def missing_types_cleanup(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the missing-type log as a live service does, then clear it of the types that have
    been given a capacity since; one row per type of the log."""
    path = new_run_dir(spark, "missing_type_log")
    append_missing_types(flow.missing_at_close(spark, root, settings), path)
    clear_missing_types(flow.current_capacities(spark, root), path)
    return missing_type_status(spark, path)


def capacity_history(spark: SparkSession, root: str) -> DataFrame:
    """When each aircraft type had which capacity, from the capacity log."""
    return capacity_periods(read_table(spark, root, "capacity_log"))


def missing_type_records_job(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Append the batch's per-flight missing-type records to a fresh log; return the log."""
    path = new_run_dir(spark, "missing_type_log")
    append_missing_types(flow.missing_type_records(spark, root, settings), path)
    return read_missing_type_log(spark, path).select("direction", "flight_key", "window_start", "aircraft_type")


def review_missing_types(spark: SparkSession, path: str) -> DataFrame:
    """Read the missing-type log from its first record and list each type that is still missing once."""
    return missing_type_status(spark, path).filter(~F.col("cleared")).select("aircraft_type")


def missing_types_review(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Append the batch's missing-type records to a fresh log, then review the log."""
    path = new_run_dir(spark, "missing_types_log")
    append_missing_types(flow.missing_type_records(spark, root, settings), path)
    return review_missing_types(spark, path)


# ---------------------------------------------------------------- observed flow


def flow_observe(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pass the enriched flights on unchanged (to a flight table) and report the
    per-direction metrics observed while they were written."""
    observation = Observation("flow")
    enriched = flow.enriched_flights(spark, root, settings, payload=PAYLOAD)
    flights = flow.observed_flights(enriched, observation)
    flights.write.parquet(new_run_dir(spark, "enriched_flights"))
    return flow.observation_rows(spark, observation)


# ---------------------------------------------------------------- capacities and airports


def capacity_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """The capacity table folded from the capacity log."""
    return capacity_latest(read_table(spark, root, "capacity_log"))


def capacity_seed_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Every saved capacity file as (file_id, aircraft_type, capacity) rows."""
    return capacity_seed_load(read_table(spark, root, "capacity_files")).select(
        "file_id", "aircraft_type", "capacity"
    )


def capacity_seed_publish(spark: SparkSession, root: str, log_extension: str | None = None) -> DataFrame:
    """Publish the current capacity file to the capacity log and return the table.

    Appended records go to ``log_extension`` (a fresh folder of the shared folder by
    default), which extends the stored log. Pairs that are not integers are written
    beside it as rejects. Running the job again with the same extension appends the
    same values again and gives the same table.
    """
    extension = log_extension or new_run_dir(spark, "capacity_log_appended")
    files = read_table(spark, root, "capacity_files")
    stored = read_table(spark, root, "capacity_log")
    log = stored.unionByName(_read_extension(spark, extension))
    appended, rejects = capacity_publish_records(spark, files, log)
    appended.write.mode("append").parquet(f"{extension}/records")
    rejects.write.parquet(f"{extension}/rejects/run={uuid.uuid4().hex}")
    log = stored.unionByName(_read_extension(spark, extension))
    return capacity_latest(log)


def _read_extension(spark: SparkSession, extension: str) -> DataFrame:
    path = f"{extension}/records"
    if not versioned.exists(spark, path):
        return spark.createDataFrame([], CAPACITY_LOG)
    return spark.read.schema(CAPACITY_LOG).parquet(path)


def airport_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The validated airport dictionary."""
    return validated_airports(read_table(spark, root, "airports"))


# ---------------------------------------------------------------- archive


def flight_records_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write both logs' records to a fresh keyed archive and read the archive back."""
    path = new_run_dir(spark, "flight_archive")
    records = decode_flight_records(spark, root)
    write_archive(spark, records, path)
    return read_archive(spark, path)


def flight_archive_append(spark: SparkSession, root: str) -> DataFrame:
    """Build the archive from the logs one direction and UTC day at a time, then compact it.

    The records are laid out by direction and day first, so that each addition reads only
    its own files. Returns the latest record per direction and flight key.
    """
    by_day, path = new_run_dir(spark, "records_by_day"), new_run_dir(spark, "flight_archive")
    day = F.floor(F.unix_seconds("record_ts") / 86400).cast("int")
    records = decode_flight_records(spark, root).withColumn("log", F.col("direction")).withColumn("day", day)
    records.write.partitionBy("log", "day").parquet(by_day)
    delivered = spark.read.schema(records.schema).parquet(by_day)
    for log, number in sorted(delivered.select("log", "day").distinct().collect(), key=str):
        rows = delivered.filter((F.col("log") == log) & F.col("day").eqNullSafe(F.lit(number)))
        write_archive(spark, rows, path, [log])
    compact_archive(spark, path)
    keys = ["direction", "flight_key"]
    return read_archive(spark, path).select(*keys, *[c for c in FLIGHT_RECORD_COLUMNS if c not in keys])
