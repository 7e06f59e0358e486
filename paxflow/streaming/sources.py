"""Stream sources over landed tables: the flight logs, the capacity log, board fetches.

A source is a folder plus a file-name glob, so that one folder may hold several
tables; new files matching the glob are picked up by later micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paxflow import schemas
from paxflow.sources.logs import arrivals_as_records, departures_as_records
from paxflow.sources.versioned import is_folder


@dataclass(frozen=True)
class LandedTable:
    """Files of one table: ``folder`` (searched recursively if ``recursive``) and the
    glob their names match."""

    folder: str
    glob: str = "*.parquet"
    recursive: bool = False

    @classmethod
    def stored(cls, root: str, name: str) -> "LandedTable":
        """The table ``name`` kept as ``{root}/{name}.parquet``."""
        return cls(root.rstrip("/"), f"{name}.parquet")


def read_stream(
    spark: SparkSession, table: LandedTable, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of ``table`` with an explicit schema, oldest files first.

    A stored table may be one file or a folder of files. Files are taken whatever their
    age: by default Spark would skip those a week older than the newest.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    stored = f"{table.folder}/{table.glob}"
    if "*" not in table.glob and is_folder(spark, stored):
        table = LandedTable(stored)
    reader = reader.option("pathGlobFilter", table.glob)
    if table.recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table.folder)


def read_landed(spark: SparkSession, table: LandedTable, schema: T.StructType) -> DataFrame:
    """All files of ``table`` that have landed by now, as a batch."""
    stored = f"{table.folder}/{table.glob}"
    if "*" not in table.glob:
        return spark.read.schema(schema).parquet(stored)
    recursive = "true" if table.recursive else "false"
    reader = spark.read.schema(schema).option("pathGlobFilter", table.glob).option("recursiveFileLookup", recursive)
    return reader.parquet(table.folder)


def started(writer: DataStreamWriter, checkpoint: str, every: str | None) -> StreamingQuery:
    """Start a streaming query: with a micro-batch ``every`` so often (e.g. "10 minutes") until
    it is stopped, or (None) over what has landed."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def flight_record_stream(
    spark: SparkSession,
    arrivals: LandedTable,
    departures: LandedTable,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Both flight logs as one stream of canonical records."""
    arrival_rows = read_stream(spark, arrivals, schemas.ARRIVAL_LOG, max_files_per_trigger)
    departure_rows = read_stream(spark, departures, schemas.DEPARTURE_LOG, max_files_per_trigger)
    return arrivals_as_records(arrival_rows).unionByName(departures_as_records(departure_rows))
