"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.session import new_run_dir


def bounded_broadcast(lookup: DataFrame, max_rows: int) -> DataFrame:
    """``lookup`` marked for broadcast when it holds at most ``max_rows`` rows.

    The table is written to a fresh folder below ``spark.checkpoint.dir`` and counted; a
    table over the bound is returned unmarked, so the join falls back to a shuffle join
    and AQE can still split skewed partitions. Lookup tables here are aggregates (one row
    per aircraft type, airport, log partition or day), so they are small to store, and the
    stored copy spares the join a second pass over the aggregate's input. Nothing is kept
    between calls: each reads the input as it is now.
    """
    spark = lookup.sparkSession
    folder = new_run_dir(spark, "lookups")
    lookup.write.parquet(folder)
    stored = spark.read.schema(lookup.schema).parquet(folder)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
