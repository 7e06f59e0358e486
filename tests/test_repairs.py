"""Cases that once gave wrong results; all rows are made up for the tests."""

import shutil

import pytest
from pyspark.sql import functions as F

from paxflow.config import DEFAULT_SETTINGS as SETTINGS
from paxflow.functions.timeparse import board_time_seconds
from paxflow.operators import windows
from paxflow.operators.aggregates import keyed_results
from paxflow.plans import flow
from paxflow.sources import archive
from paxflow.sources.board import array_length
from paxflow.sources.kafka import kafka_records
from paxflow.streaming import jobs
from tests.helpers import as_set, records, ts


def test_replay_with_one_block_and_many_block_partitions(spark):
    records = spark.range(1400).select(
        F.lit("arrival").alias("direction"),
        F.when(F.col("id") < 1200, 1).otherwise(2).alias("source_partition"),
        F.col("id").alias("seq"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 37 % 911 * 600).alias("record_ts"),
    )
    blocks = windows.replay_clock(windows.with_day_window(records, "24 hours"), 1000, rows_per_block=300)
    whole = windows.replay_clock(windows.with_day_window(records, "24 hours"), 1000)
    columns = ["source_partition", "seq", "stream_time", "accepted"]
    assert sorted(map(tuple, blocks.select(columns).collect()), key=str) == sorted(
        map(tuple, whole.select(columns).collect()), key=str
    )


@pytest.mark.parametrize("after", ["}", "} <html>", "]", "] <html>", ", 1", ', "b": 2', "]}", "}]", " x"])
def test_text_after_an_array_is_rejected_whatever_it_closes(spark, after):
    row = spark.range(1).select(array_length(F.lit('[{"a": 1}]' + after)), array_length(F.lit(' [{"a": 1}, 2]\n')))
    assert tuple(row.first()) == (None, 2)


def test_old_increment_added_after_compaction_changes_nothing(spark, scratch):
    path = f"{scratch}/archive"
    days = [
        records(spark, [{"flight_key": key, "seq": 10 * day + k, "record_ts": ts(f"2024-10-0{day}")} for k, key in enumerate("aab")])
        for day in (1, 2)
    ]
    for day in days:
        archive.write_archive(spark, day, path)
    archive.compact_archive(spark, path)
    before = as_set(archive.read_archive(spark, path), "flight_key", "seq")
    assert before == {("a", 21), ("b", 22)}
    archive.write_archive(spark, days[0], path)
    assert archive.read_archive(spark, path).count() == 2
    assert as_set(archive.read_archive(spark, path), "flight_key", "seq") == before
    newer = records(spark, [{"flight_key": "b", "seq": 40, "record_ts": ts("2024-10-04")}])
    archive.write_archive(spark, newer, path)
    archive.compact_archive(spark, path)
    assert as_set(archive.read_archive(spark, path), "flight_key", "seq") == {("a", 21), ("b", 40)}


def test_text_after_an_array_or_a_time_is_rejected(spark):
    row = spark.range(1).select(
        array_length(F.lit('[{"a": 1}] <html>')),
        array_length(F.lit('[{"a": 1}]')),
        board_time_seconds(F.lit("2024-10-03T12:30:00\n"), "UTC"),
    )
    assert tuple(row.first()) == (None, 1, None)


def test_type_with_known_and_missing_flights_has_both_rows(spark):
    summary = spark.createDataFrame(
        [("arrival", "FR", "A320", 1, 1, 150), ("arrival", "FR", "A320", 1, 0, None)],
        "direction string, country string, aircraft_type string, flights long, known_flights long, passengers long",
    )
    rows = {(r["output"], r["key"]) for r in keyed_results(summary, SETTINGS).collect()}
    assert {("aircraft-type-counts", "A320"), ("missing-aircraft-types", "A320")} <= rows


def test_kafka_write_fails_on_values_that_do_not_fit(spark):
    results = spark.createDataFrame([("arrivals-by-country", "FR", 2**40)], "output string, key string, value long")
    with pytest.raises(Exception, match="over 4 bytes"):
        kafka_records(results).collect()


def test_folder_tables_stream_and_new_files_count(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    names = ("arrival_log", "departure_log", "capacity_log")
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    streamed = jobs.deduped_flights_streaming(spark, scratch)
    assert streamed.count() == jobs.deduped_flights_streaming(spark, source).count() > 0
    before = flow.flight_capacities(spark, scratch).where("capacity is null").count()
    removed = spark.read.parquet(f"{source}/capacity_log.parquet").select(
        (F.col("seq") + 10_000).alias("seq"), "record_ts", "aircraft_type", F.lit(None).cast("int").alias("capacity")
    )
    removed.write.parquet(f"{scratch}/later")
    for k, file in enumerate(row[0] for row in spark.read.parquet(f"{scratch}/later").select(F.input_file_name()).distinct().collect()):
        shutil.copy(file.removeprefix("file://"), f"{scratch}/capacity_log.parquet/later-{k}.parquet")
    assert flow.flight_capacities(spark, scratch).where("capacity is null").count() > before
