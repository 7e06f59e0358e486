"""The passenger estimate over the boards of several home airports, in one job.

Every airport has boards, a wall clock and a stream time of its own: flights of one airport
never replace those of another, and its fetches never close another's days.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.config import DEFAULT_SETTINGS, FlowSettings
from paxflow.operators import aggregates as agg
from paxflow.operators import board as ops
from paxflow.operators.capacity import capacity_join
from paxflow.operators.windows import finished_flights
from paxflow.plans.board import board_flight_log
from paxflow.sources.board import board_scan

# What each fetch says about its home airport; ``home_zone`` is a zone name or an offset like +05:00.
HOME_COLUMNS = ["home_iata", "home_country", "home_zone"]


def publish_home_records(
    polls: DataFrame, airports: DataFrame, folder: str, settings: FlowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the flight records and the rejects of all airports' fetches to a new ``folder``.

    ``polls`` are board fetches with ``HOME_COLUMNS``, which take the place of the home airport in
    ``settings``. Bodies are parsed once, whatever the number of airports. Returns the records.
    """
    spark = polls.sparkSession
    zone = F.col("home_zone")
    of_each_home = replace(settings, home_country=F.col("home_country"), board_tz=zone, key_tz=zone)
    parsed = ops.candidate_records(board_scan(polls, HOME_COLUMNS), airports, of_each_home)
    parsed.write.parquet(f"{folder}/candidates")
    candidates = spark.read.schema(parsed.schema).parquet(f"{folder}/candidates")
    ops.poll_rejects(polls).unionByName(ops.entry_rejects(candidates)).write.parquet(f"{folder}/rejects")
    records = ops.keyed_records(candidates, of_each_home, ["home_iata"])
    records.write.partitionBy("home_iata").parquet(f"{folder}/records")
    return spark.read.schema(records.schema).parquet(f"{folder}/records")


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine that ``publish_home_records`` wrote."""
    return spark.read.schema("poll_id bigint, position int, direction string, reason string").parquet(f"{folder}/rejects")


def passengers_by_home_airport(
    records: DataFrame, capacities: DataFrame, settings: FlowSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimated passengers per home airport, direction and country from published records.

    The home airport takes the place of the log partition, as each has its own clock, and is
    part of the flight key.
    """
    log = board_flight_log(records.withColumn("flight_key", F.struct("home_iata", "flight_key")))
    log = log.withColumn("source_partition", F.col("flight_key.home_iata"))
    flights = finished_flights(
        log, settings.broadcast_max_rows, settings.window, payload=["seq", "aircraft_type", "country"]
    ).withColumn("home_iata", F.col("flight_key.home_iata"))
    known = capacity_join(flights, capacities, settings.broadcast_max_rows).filter(F.col("capacity").isNotNull())
    return agg.flow_summary(known, ["home_iata"]).groupBy("home_iata", "direction", "country").agg(
        F.sum("passengers").alias("passengers")
    )
