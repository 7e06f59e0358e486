"""Monitoring jobs: how complete the estimate is, and whether board and logs agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.config import DEFAULT_SETTINGS, FlowSettings
from paxflow.plans import board, flow
from paxflow.operators.board import lookup_code
from paxflow.operators.joins import bounded_broadcast
from paxflow.operators.windows import with_day_window, with_window_clock
from paxflow.sources import tables as stored
from paxflow.sources.logs import distinct_records, read_flight_records


def capacity_coverage_daily(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per direction and closed day window: finished flights, those of known capacity,
    and the share they make up, to follow how fast missing aircraft types get filled."""
    return (
        flow.enriched_flights(spark, root, settings)
        .groupBy("direction", "window_start")
        .agg(F.count(F.lit(1)).alias("flights"), F.count("capacity").alias("known_flights"))
        .withColumn("coverage", F.col("known_flights") / F.col("flights"))
    )


def late_records_by_partition(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per direction, log partition and day window of publish time: distinct records and
    records dropped as late, to spot scraper instances that publish behind the others.

    Uses the per-partition clock summary, so no record is sorted or replayed.
    """
    records = with_day_window(distinct_records(read_flight_records(spark, root), ["record_ts"]), settings.window)
    flagged = with_window_clock(records, settings.broadcast_max_rows)
    return flagged.groupBy("direction", "source_partition", "window_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("accepted"), 1)).alias("late"),
    )


def log_record_quality(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per direction: distinct records, records whose far-end country differs from the
    airport dictionary (stale lookups), records whose far airport is not in it, and
    records whose flight time lies after their publish time (a clock read in the wrong
    zone), to watch the scrapers' lookups and time handling.
    """
    used = ["remote_iata", "country", "flight_ts", "record_ts"]
    records = distinct_records(read_flight_records(spark, root), used).withColumn(
        "lookup_iata", lookup_code(F.col("remote_iata"), settings)
    )
    dictionary = stored.read_table(spark, root, "airports").select(
        F.col("iata").alias("lookup_iata"), F.col("country").alias("dictionary_country")
    )
    joined = records.join(bounded_broadcast(dictionary, settings.broadcast_max_rows), "lookup_iata", "left")
    known = F.col("dictionary_country").isNotNull()
    return joined.groupBy("direction").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(known & ~F.col("country").eqNullSafe(F.col("dictionary_country")), 1)).alias("stale_country"),
        F.count(F.when(~known, 1)).alias("unknown_airport"),
        F.count(F.when(F.col("flight_ts") > F.col("record_ts"), 1)).alias("future_flight_time"),
    )


def board_log_reconciliation(spark: SparkSession, root: str, settings: FlowSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per direction and key date: flight keys in the logs, keys the board fetches yield,
    and keys in both, to spot scraper gaps or records published from elsewhere.

    Both sides are reduced to distinct keys first (partial aggregation collapses the
    many sightings of a flight), so the outer join moves one row per key.
    """
    logged = read_flight_records(spark, root).select("direction", "flight_key").distinct()
    boarded = board.board_records(spark, root, settings).select("direction", "flight_key").distinct()
    joined = logged.withColumn("_logged", F.lit(1)).join(
        boarded.withColumn("_boarded", F.lit(1)), ["direction", "flight_key"], "full_outer"
    )
    return joined.groupBy("direction", F.substring(F.col("flight_key"), -6, 6).alias("key_date")).agg(
        F.count("_logged").alias("logged"),
        F.count("_boarded").alias("boarded"),
        F.count(F.when(F.col("_logged").isNotNull() & F.col("_boarded").isNotNull(), 1)).alias("both"),
    )
