"""Keyed results as Kafka records: topic, key bytes, value bytes.

Each result goes to the topic named after it; keys are UTF-8, passenger values 4-byte
and flight counts 8-byte big-endian integers, and a missing aircraft type is its own
value. A value that does not fit in 4 bytes fails the write, so that no result is left out
unnoticed. Writing needs Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.functions.wire import wire_encode


def kafka_records(results: DataFrame) -> DataFrame:
    """(output, key, value) rows as (topic, key, value) binary Kafka records."""
    too_large = F.concat(F.lit("passenger value over 4 bytes: "), F.col("output"), F.lit(" "), F.col("key"))
    return wire_encode(results).select(
        F.col("output").alias("topic"),
        F.unhex("key_hex").alias("key"),
        F.when(F.col("in_range"), F.unhex("value_hex")).otherwise(F.raise_error(too_large)).alias("value"),
    )


def write_to_kafka(results: DataFrame, bootstrap_servers: str) -> None:
    """Send the keyed results to their topics (a compacted topic keeps the latest)."""
    kafka_records(results).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
