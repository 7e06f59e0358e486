"""The aircraft capacity table and the enrichment of finished flights with it.

Capacities arrive as a keyed log: each record sets the average passenger count of one
aircraft type, a null capacity deletes the type, and the record with the greatest seq
wins. Types are exact text: " A320", "a320" and "A320" are three different types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxflow.operators.joins import bounded_broadcast


def capacity_latest(capacity_log: DataFrame) -> DataFrame:
    """Current table: per aircraft type the capacity of its latest record, if not null.

    The value is carried inside a struct so that a null capacity on the latest record
    wins (and deletes the type) instead of being skipped. Publish time plays no part.
    """
    return (
        capacity_log.groupBy("aircraft_type")
        .agg(F.max_by(F.struct("capacity"), "seq").alias("_latest"))
        .select("aircraft_type", F.col("_latest.capacity").alias("capacity"))
        .filter(F.col("capacity").isNotNull())
    )


def capacity_as_of(capacity_log: DataFrame, probes: DataFrame) -> DataFrame:
    """``probes`` with the capacity that their aircraft type had at ``as_of``.

    The capacity at T is that of the record with the greatest seq among those with
    record_ts before T, or null when there is none or its capacity is null. Probes and
    records of a type form one timeline ordered by time (a probe before a record of the
    same time, as only earlier records count); a running maximum of (seq, capacity)
    over it gives each probe its answer without pairing probes with records. All columns of
    the probes stay, so no join back to them is needed; a null type has no capacity.
    """
    records = capacity_log.filter(F.col("aircraft_type").isNotNull()).select(
        "aircraft_type",
        F.col("record_ts").alias("_time"),
        F.lit(1).alias("_kind"),
        F.struct(F.col("seq"), F.col("capacity")).alias("_record"),
    )
    asks = probes.select(
        "aircraft_type",
        F.col("as_of").alias("_time"),
        F.lit(0).alias("_kind"),
        F.struct(*probes.columns).alias("_probe"),
    )
    timeline = Window.partitionBy("aircraft_type").orderBy("_time", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        records.unionByName(asks, allowMissingColumns=True)
        .withColumn("_latest", F.max("_record").over(timeline))
        .filter(F.col("_kind") == 0)
        .select("_probe.*", F.col("_latest.capacity").alias("capacity"))
    )


def capacity_periods(capacity_log: DataFrame) -> DataFrame:
    """(aircraft_type, capacity, valid_from, valid_to): when each type had which capacity.

    The capacity at T is that of the record with the greatest seq among those with record_ts
    before T. A row is the longest period of one capacity: it holds every T later than
    ``valid_from`` up to and including ``valid_to``, which is null while the period lasts.
    Deleted types have no row for the time of their deletion.
    """
    by_time = Window.partitionBy("aircraft_type").orderBy("record_ts")
    times = capacity_log.groupBy("aircraft_type", "record_ts").agg(F.max(F.struct("seq", "capacity")).alias("_record"))
    # After each time of publishing, the record with the greatest seq so far is in force.
    in_force = times.withColumn("capacity", F.max("_record").over(by_time)["capacity"])
    before = F.lag("capacity").over(by_time)
    changes = in_force.filter(F.col("aircraft_type").isNotNull()).withColumn(
        "_same", (F.row_number().over(by_time) > 1) & F.col("capacity").eqNullSafe(before)
    )
    periods = changes.filter(~F.col("_same")).withColumn("valid_to", F.lead("record_ts").over(by_time))
    return periods.filter(F.col("capacity").isNotNull()).select(
        "aircraft_type", "capacity", F.col("record_ts").alias("valid_from"), "valid_to"
    )


def capacity_in_force(flights: DataFrame, periods: DataFrame, at: str, max_rows: int) -> DataFrame:
    """Left-join each flight to the capacity that its exact aircraft type had at time ``at``.

    Periods of a type never overlap, so each flight stays one row. There are a few periods for
    each aircraft type; they are broadcast after their size is checked.
    """
    table = bounded_broadcast(periods.withColumnRenamed("aircraft_type", "_type"), max_rows)
    held = (
        (F.col("aircraft_type") == F.col("_type"))
        & (F.col(at) > F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col(at) <= F.col("valid_to")))
    )
    return flights.join(table, held, "left").drop("_type", "valid_from", "valid_to")


def capacity_join(flights: DataFrame, capacities: DataFrame, max_rows: int) -> DataFrame:
    """Left-join each flight to the capacity of its exact aircraft type.

    The capacity table has one row per aircraft type; it is broadcast after its size
    is checked, so the flights are never shuffled for the enrichment.
    """
    table = capacities.select("aircraft_type", "capacity")
    return flights.join(bounded_broadcast(table, max_rows), "aircraft_type", "left")


def split_by_capacity(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route each flight to exactly one branch: (known, missing). Capacity 0 is known."""
    return enriched.filter(F.col("capacity").isNotNull()), enriched.filter(F.col("capacity").isNull())
