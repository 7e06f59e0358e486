"""Recovery of flights that the boards show completed but the flight logs never received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.config import DEFAULT_SETTINGS, FlowSettings
from paxflow.operators.capacity import capacity_join
from paxflow.plans import board, flow
from paxflow.session import new_run_dir
from paxflow.sources.logs import read_flight_records

LOG_KEYS = ["direction", "flight_key"]


def lost_flights(board_records: DataFrame, logged: DataFrame) -> DataFrame:
    """The latest board record of every flight key that its direction's log doesn't hold.

    Both sides shrink to one row per key before they are shuffled to each other, so a flight that
    was fetched or published very often costs no more than any other.
    """
    order = F.struct("record_ts", "poll_id", "position")
    fields = [name for name in board_records.columns if name not in LOG_KEYS]
    latest = board_records.groupBy(*LOG_KEYS).agg(F.max_by(F.struct(*fields), order).alias("_latest"))
    return latest.join(logged.select(*LOG_KEYS).distinct(), LOG_KEYS, "left_anti").select(*LOG_KEYS, "_latest.*")


def outage_recovery(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the lost flights to a table of their own, and add their passengers to the estimate.

    One row per direction and country: passengers of logged and of recovered flights, and their sum.
    """
    folder = new_run_dir(spark, "recovered_flights")
    lost = lost_flights(board.board_records(spark, root, settings), read_flight_records(spark, root))
    lost.write.parquet(folder)
    recovered = capacity_join(
        spark.read.schema(lost.schema).parquet(folder), flow.current_capacities(spark, root), settings.broadcast_max_rows
    ).filter(F.col("capacity").isNotNull())
    none = F.lit(0).cast("long")
    parts = flow.passengers_by_direction_country(spark, root, settings).select(
        "direction", "country", F.col("passengers").alias("logged"), none.alias("recovered")
    ).unionByName(
        recovered.select("direction", "country", none.alias("logged"), F.col("capacity").cast("long").alias("recovered"))
    )
    sums = parts.groupBy("direction", "country").agg(F.sum("logged").alias("logged"), F.sum("recovered").alias("recovered"))
    return sums.withColumn("total", F.col("logged") + F.col("recovered"))
