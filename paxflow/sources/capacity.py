"""Capacity sources: saved versions of the capacity table file, and publishing one
of them to the keyed capacity log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.functions.jsontext import is_one_value


def _pairs(body: Column) -> Column:
    """The pairs of a body that is one JSON object: (key, value, text), else null.

    ``value`` keeps its JSON type, which tells 180 from "180" and 120 from 120.0; ``text`` is the
    value as written. A repeated key gives a pair for each of its values.
    """
    typed = F.from_json(body, "map<string,variant>")
    written = F.from_json(body, "map<string,string>")
    pairs = F.arrays_zip(
        F.map_keys(typed).alias("key"), F.map_values(typed).alias("value"), F.map_values(written).alias("text")
    )
    return F.when(is_one_value(body), pairs)


def capacity_seed_load(capacity_files: DataFrame) -> DataFrame:
    """One row per saved file and distinct key: (file_id, saved_at, position, aircraft_type, capacity, raw_value).

    A repeated key keeps its last value, and a file that is stored twice counts once. A value is
    a capacity only when it is a JSON integer within 32 bits: not "180", 120.0 or true. Bodies
    that are not one JSON object give no rows, nor do those that repeat a name in a nested object.
    """
    pairs = capacity_files.select("file_id", "saved_at", F.posexplode(_pairs(F.col("body"))).alias("position", "_pair"))
    value = F.col("_pair.value")
    kind = F.schema_of_variant(value)
    pair = F.struct(
        "position",
        F.when(kind == "BIGINT", F.try_variant_get(value, "$", "int")).alias("capacity"),
        F.when(kind.isin("STRING", "VOID"), F.to_json(value)).otherwise(F.col("_pair.text")).alias("raw_value"),
    )
    last = pairs.groupBy("file_id", "saved_at", F.col("_pair.key").alias("aircraft_type")).agg(F.max(pair).alias("_last"))
    return last.select("file_id", "saved_at", "_last.position", "aircraft_type", "_last.capacity", "_last.raw_value")


def current_capacity_file(capacity_files: DataFrame) -> DataFrame:
    """The saved version with the latest ``saved_at`` (ties: the larger file id)."""
    latest = capacity_files.agg(
        F.max_by(F.struct("file_id", "saved_at", "file_name", "body"), F.struct("saved_at", "file_id")).alias("_f")
    )
    return latest.select("_f.*").filter(F.col("file_id").isNotNull())


def capacity_publish_records(
    spark: SparkSession, capacity_files: DataFrame, capacity_log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Records that publishing the current capacity file appends, and its rejected pairs.

    Every valid pair (integer capacity) becomes a record keyed by aircraft type, with
    seq after every existing record, in file order, stamped with the file's save time.
    Publishing again appends the same values again, which leaves the capacity table
    unchanged. Pairs whose value is not an integer are returned as rejects and delete
    nothing; types absent from the file are not touched.
    """
    pairs = capacity_seed_load(current_capacity_file(capacity_files))
    last_seq = capacity_log.agg(F.max("seq")).first()[0]
    base = -1 if last_seq is None else int(last_seq)
    appended = pairs.filter(F.col("capacity").isNotNull()).select(
        (F.lit(base + 1) + F.col("position")).cast("long").alias("seq"),
        F.col("saved_at").alias("record_ts"),
        "aircraft_type",
        "capacity",
    )
    rejects = pairs.filter(F.col("capacity").isNull()).select("file_id", "aircraft_type", "raw_value")
    return appended, rejects
