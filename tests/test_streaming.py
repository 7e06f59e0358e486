"""Streaming jobs over logs that land in several files and runs: they must end with
exactly the batch results, never counting a record twice across micro-batches,
retries or restarts."""

from pyspark.sql import functions as F

from paxflow.config import DEFAULT_SETTINGS
from paxflow.operators import aggregates as agg
from paxflow.operators.capacity import capacity_join, capacity_latest
from paxflow.operators.windows import finished_flights
from paxflow.plans import board, flow
from paxflow.sources.tables import read_table
from paxflow.streaming import jobs
from paxflow.streaming.sources import LandedTable
from tests.helpers import as_set, capacities, records, spark_rows, ts


def land_in_parts(spark, root, landing, parts):
    """Copy each log into ``parts`` files of contiguous seq ranges (log order)."""
    for name in ("arrival_log", "departure_log"):
        log = read_table(spark, root, name)
        cuts = log.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
        bounds = [None, *cuts, None]
        for i in range(parts):
            part = log
            if bounds[i] is not None:
                part = part.filter(F.col("seq") >= bounds[i])
            if bounds[i + 1] is not None:
                part = part.filter(F.col("seq") < bounds[i + 1])
            part.coalesce(1).write.parquet(f"{landing}/{name}/part-{i:03d}")


def test_multi_batch_restarted_stream_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    landing, job = f"{scratch}/landing", f"{scratch}/job"
    land_in_parts(spark, root, landing, 4)
    arrivals = LandedTable(f"{landing}/arrival_log", recursive=True)
    departures = LandedTable(f"{landing}/departure_log", recursive=True)
    capacities = capacity_latest(read_table(spark, root, "capacity_log"))
    # First run sees two files per trigger, is stopped, and a second run picks up the rest.
    jobs.run_finalize(spark, arrivals, departures, job, max_files_per_trigger=2)
    jobs.run_results(spark, job, capacities)
    jobs.run_finalize(spark, arrivals, departures, job, max_files_per_trigger=1)
    jobs.run_results(spark, job, capacities)

    assert spark_rows(jobs.finished_flights_table(spark, job)) == spark_rows(flow.emit_on_window_close(spark, root))
    assert as_set(jobs.published_results(spark, job)) == as_set(flow.passenger_flow_batch(spark, root))
    log = spark.read.parquet(f"{job}/missing_type_log")
    assert log.count() == flow.missing_type_records(spark, root).count()


def test_restarting_without_new_input_changes_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    landing, job = f"{scratch}/landing", f"{scratch}/job"
    land_in_parts(spark, root, landing, 2)
    arrivals = LandedTable(f"{landing}/arrival_log", recursive=True)
    departures = LandedTable(f"{landing}/departure_log", recursive=True)
    capacities = capacity_latest(read_table(spark, root, "capacity_log"))
    for _ in range(2):
        jobs.run_finalize(spark, arrivals, departures, job)
        jobs.run_results(spark, job, capacities)
        jobs.run_missing_types(spark, job, capacities, flow.DEFAULT_SETTINGS)
    assert as_set(jobs.published_results(spark, job)) == as_set(flow.passenger_flow_batch(spark, root))
    emitted = spark.read.parquet(f"{job}/missing_types")
    assert emitted.count() == emitted.distinct().count() == flow.missing_types_distinct(spark, root).count()


def test_capacity_table_stream_applies_upserts_and_deletes(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    log = read_table(spark, root, "capacity_log")
    cut = log.approxQuantile("seq", [0.5], 0.0)[0]
    log.filter(F.col("seq") < cut).write.parquet(f"{scratch}/landing/part-0")
    job = f"{scratch}/job"
    jobs.run_capacity_table(spark, LandedTable(f"{scratch}/landing", recursive=True), job)
    log.filter(F.col("seq") >= cut).write.parquet(f"{scratch}/landing/part-1")
    jobs.run_capacity_table(spark, LandedTable(f"{scratch}/landing", recursive=True), job)
    assert as_set(jobs.capacity_table(spark, job)) == as_set(capacity_latest(log))


def test_board_ingest_stream_publishes_each_poll_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    polls = read_table(spark, root, "board_polls")
    cut = polls.approxQuantile("poll_id", [0.5], 0.0)[0]
    polls.filter(F.col("poll_id") < cut).write.parquet(f"{scratch}/landing/part-0")
    job = f"{scratch}/job"
    airports = read_table(spark, root, "airports")
    source = LandedTable(f"{scratch}/landing", recursive=True)
    jobs.run_board_ingest(spark, source, airports, job)
    polls.filter(F.col("poll_id") >= cut).write.parquet(f"{scratch}/landing/part-1")
    jobs.run_board_ingest(spark, source, airports, job)
    jobs.run_board_ingest(spark, source, airports, job)
    assert spark_rows(jobs.ingested_records(spark, job)) == spark_rows(board.board_records(spark, root))


def test_flights_keep_the_capacity_they_were_counted_with(spark, scratch):
    """B738 on day 1, counted at 162; the capacity becomes 170; B738 on day 2. The
    stream reports 162 + 170; a batch rerun applies 170 to both."""
    def arrivals(rows):
        return records(spark, rows).selectExpr(
            "seq", "source_partition", "record_ts", "flight_key", "number", "aircraft_type AS aircraftType",
            "remote_iata AS departureIata", "country AS departureCountry", "home_iata AS arrivalIata",
            "CAST(0 AS INT) AS arrivalTime",
        )

    day1 = [dict(seq=1, number="TK 1", record_ts=ts("2024-01-01 10:00"))]
    day2 = [dict(seq=2, number="TK 2", record_ts=ts("2024-01-02 10:00"))]
    day3 = [dict(seq=3, number="ZZ 9", aircraft_type="ZZZZ", record_ts=ts("2024-01-03 10:00"))]
    landing, job = f"{scratch}/landing", f"{scratch}/job"
    empty_departures = arrivals(day1).limit(0).selectExpr(
        "seq", "source_partition", "record_ts", "flight_key", "number", "aircraftType",
        "departureIata AS arrivalIata", "departureCountry AS arrivalCountry", "arrivalIata AS departureIata",
        "arrivalTime AS departureTime",
    )
    empty_departures.write.parquet(f"{landing}/departures/part-0")
    source = LandedTable(f"{landing}/arrivals", recursive=True)
    departures = LandedTable(f"{landing}/departures", recursive=True)

    arrivals(day1 + day2).write.parquet(f"{landing}/arrivals/part-0")
    jobs.run_finalize(spark, source, departures, job)
    jobs.run_results(spark, job, capacities(spark, {"B738": 162}))
    arrivals(day3).write.parquet(f"{landing}/arrivals/part-1")
    jobs.run_finalize(spark, source, departures, job)
    jobs.run_results(spark, job, capacities(spark, {"B738": 170}))
    totals = {k: v for o, k, v in as_set(jobs.published_results(spark, job)) if o == "total-passenger-count"}
    assert totals == {"total-arrivals": 332}

    rerun = capacity_join(finished_flights(records(spark, day1 + day2 + day3), 1000), capacities(spark, {"B738": 170}), 1000)
    assert as_set(agg.total_passengers(agg.flow_summary(rerun), DEFAULT_SETTINGS)) == {("total-arrivals", 340)}


def test_continuous_finalization_keeps_running_until_stopped(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    landing, job = f"{scratch}/landing", f"{scratch}/job"
    land_in_parts(spark, root, landing, 2)
    query = jobs.run_finalize(
        spark,
        LandedTable(f"{landing}/arrival_log", recursive=True),
        LandedTable(f"{landing}/departure_log", recursive=True),
        job,
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark_rows(jobs.finished_flights_table(spark, job)) == spark_rows(flow.emit_on_window_close(spark, root))
