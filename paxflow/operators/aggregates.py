"""Passenger and flight aggregates over enriched finished flights.

"Passengers" is the sum of the average capacity of each flight's aircraft type;
nobody is counted. Flights of unknown capacity are left out of every aggregate and
reported as missing aircraft types instead. Sums are 64-bit and never wrap.

All results roll up from one small summary at the grain (direction, country,
aircraft type), so a job that publishes several results shuffles the flights once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow import config
from paxflow.config import ARRIVAL, DEPARTURE, DIRECTIONS, FlowSettings


def flow_summary(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per direction, country and aircraft type: passengers (sum of known capacities),
    known_flights (flights with a capacity) and flights (all). ``by`` names further keys."""
    return enriched.groupBy(*by, "direction", "country", "aircraft_type").agg(
        F.sum(F.col("capacity").cast("long")).alias("passengers"),
        F.count("capacity").alias("known_flights"),
        F.count(F.lit(1)).alias("flights"),
    )


def _known(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("known_flights") > 0)


def passengers_by_country(summary: DataFrame, direction: str) -> DataFrame:
    """Passengers per far-end country for one direction (origin for arrivals,
    destination for departures). Countries without a flight of known capacity have
    no row."""
    return (
        _known(summary)
        .filter(F.col("direction") == direction)
        .groupBy("country")
        .agg(F.sum("passengers").alias("passengers"))
    )


def passengers_by_direction_country(summary: DataFrame) -> DataFrame:
    """Passengers per direction and far-end country."""
    return _known(summary).groupBy("direction", "country").agg(F.sum("passengers").alias("passengers"))


def direction_label(settings: FlowSettings) -> F.Column:
    labels = settings.total_labels
    return F.when(F.col("direction") == ARRIVAL, F.lit(labels[ARRIVAL])).when(
        F.col("direction") == DEPARTURE, F.lit(labels[DEPARTURE])
    )


def total_passengers(summary: DataFrame, settings: FlowSettings) -> DataFrame:
    """Total passengers per direction under its label; no flights give no rows."""
    return (
        _known(summary)
        .groupBy("direction")
        .agg(F.sum("passengers").alias("passengers"))
        .select(direction_label(settings).alias("label"), "passengers")
    )


def aircraft_type_counts(summary: DataFrame) -> DataFrame:
    """Flights of known capacity per aircraft type, both directions as one bag."""
    return _known(summary).groupBy("aircraft_type").agg(F.sum("known_flights").alias("flights"))


def missing_types(summary: DataFrame) -> DataFrame:
    """Each aircraft type that some flight carried without a capacity, once."""
    return (
        summary.filter(F.col("flights") > F.col("known_flights"))
        .select("aircraft_type")
        .distinct()
    )


def missing_types_by_flights(missing_records: DataFrame) -> DataFrame:
    """Per missing aircraft type: uncounted flights in total and per direction."""
    return missing_records.groupBy("aircraft_type").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("direction") == ARRIVAL, 1)).alias("arrivals"),
        F.count(F.when(F.col("direction") == DEPARTURE, 1)).alias("departures"),
    )


def net_flow_by_country(summary: DataFrame) -> DataFrame:
    """Arrivals from, departures to and net flow (arrivals - departures) per country."""
    return (
        _known(summary)
        .groupBy("country")
        .agg(
            F.coalesce(F.sum(F.when(F.col("direction") == ARRIVAL, F.col("passengers"))), F.lit(0))
            .cast("long")
            .alias("arrivals"),
            F.coalesce(F.sum(F.when(F.col("direction") == DEPARTURE, F.col("passengers"))), F.lit(0))
            .cast("long")
            .alias("departures"),
        )
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def keyed_results(summary: DataFrame, settings: FlowSettings, by: Sequence[str] = ()) -> DataFrame:
    """The five keyed results as (output, key, value) rows, in one aggregation pass.

    One GROUPING SETS aggregate over the summary yields direction totals, passengers
    per direction and country, and per aircraft type its known and uncounted flights;
    each grouping row maps to one result row, but for aircraft types: in running results a
    type can lose its capacity, and then has a count and is missing as well. Missing
    aircraft types carry a null value: the key is the record. With ``by``, further keys of
    the summary, there are results for each of their values.
    """
    grouped = summary.groupingSets(
        [[*by, "direction"], [*by, "direction", "country"], [*by, "aircraft_type"]],
        *by, "direction", "country", "aircraft_type",
    ).agg(
        F.sum(F.when(F.col("known_flights") > 0, F.col("passengers"))).alias("passengers"),
        F.sum("known_flights").alias("known_flights"),
        F.sum(F.col("flights") - F.col("known_flights")).alias("missing_flights"),
        F.grouping_id().alias("_set"),
    )
    # grouping_id bits end with (direction, country, aircraft_type); a set bit is rolled up.
    level = F.col("_set")
    per_direction, per_country, per_type = level == 0b011, level == 0b001, level == 0b110
    known = F.col("known_flights") > 0
    output = (
        F.when(per_direction & known, F.lit(config.TOTAL_PASSENGER_COUNT))
        .when(per_country & known & (F.col("direction") == ARRIVAL), F.lit(config.ARRIVALS_BY_COUNTRY))
        .when(per_country & known & (F.col("direction") == DEPARTURE), F.lit(config.DEPARTURES_BY_COUNTRY))
        .when(per_type & known, F.lit(config.AIRCRAFT_TYPE_COUNTS))
    )
    missing = F.when(per_type & (F.col("missing_flights") > 0), F.lit(config.MISSING_AIRCRAFT_TYPES))
    key = (
        F.when(per_direction, direction_label(settings))
        .when(per_country, F.col("country"))
        .otherwise(F.col("aircraft_type"))
    )
    value = F.when(per_type, F.col("known_flights")).otherwise(F.col("passengers")).cast("long")
    counted = F.struct(output.alias("output"), key.alias("key"), value.alias("value"))
    uncounted = F.struct(missing.alias("output"), key.alias("key"), F.lit(None).cast("long").alias("value"))
    return grouped.select(*by, F.inline(F.array(counted, uncounted))).filter(F.col("output").isNotNull())


def result_contributions(enriched: DataFrame, settings: FlowSettings) -> DataFrame:
    """What each enriched flight adds to the keyed results: (output, key, value) rows.

    A flight of known capacity adds its passengers to its direction and its country, and one
    flight to its type; any other flight makes its type a missing one, which has no value.
    Summed up by output and key, these rows are the keyed results.
    """
    passengers = F.col("capacity").cast("long")
    by_country = F.when(F.col("direction") == ARRIVAL, F.lit(config.ARRIVALS_BY_COUNTRY)).otherwise(
        F.lit(config.DEPARTURES_BY_COUNTRY)
    )

    def row(output: F.Column, key: F.Column, value: F.Column) -> F.Column:
        return F.struct(output.alias("output"), key.alias("key"), value.alias("value"))

    aircraft_type, none = F.col("aircraft_type"), F.lit(None).cast("long")
    counted = F.array(
        row(F.lit(config.TOTAL_PASSENGER_COUNT), direction_label(settings), passengers),
        row(by_country, F.col("country"), passengers),
        row(F.lit(config.AIRCRAFT_TYPE_COUNTS), aircraft_type, F.lit(1).cast("long")),
    )
    missing = F.array(row(F.lit(config.MISSING_AIRCRAFT_TYPES), aircraft_type, none))
    return enriched.select(F.explode(F.when(passengers.isNotNull(), counted).otherwise(missing)).alias("_row")).select("_row.*")


def flow_metrics() -> list[F.Column]:
    """Metrics to observe on enriched flights: per direction all flights, those of missing
    capacity, and passengers."""
    metrics = []
    for direction in DIRECTIONS:
        mine = F.col("direction") == direction
        metrics += [
            F.count(F.when(mine, 1)).alias(f"{direction}_flights"),
            F.count(F.when(mine & F.col("capacity").isNull(), 1)).alias(f"{direction}_missing_flights"),
            F.coalesce(F.sum(F.when(mine, F.col("capacity").cast("long"))), F.lit(0)).alias(f"{direction}_passengers"),
        ]
    return metrics


def metrics_by_direction(*observed: Mapping[str, int]) -> list[tuple[str, int, int, int]]:
    """Observed metrics, added up, as (direction, flights, missing flights, passengers) for
    directions with flights."""
    names = ("flights", "missing_flights", "passengers")
    totals = [(d, *(sum(seen[f"{d}_{name}"] for seen in observed) for name in names)) for d in DIRECTIONS]
    return [row for row in totals if row[1] > 0]
