"""The continuous job, from board fetches to results, while input lands and after restarts."""

import time

from pyspark.sql import functions as F

from paxflow.config import DEFAULT_SETTINGS as SETTINGS
from paxflow.operators.capacity import capacity_in_force, capacity_periods
from paxflow.plans import results
from paxflow.sources.tables import read_table
from paxflow.streaming import changes, jobs, live
from paxflow.streaming import aggregates as running
from paxflow.streaming.sources import LandedTable
from tests.helpers import as_set, capacities, spark_rows, ts


def grown_total(spark, job, before):
    """The sum of all result values, once it is above ``before``; a day is published by the
    micro-batch after the one that ends it."""
    end = time.monotonic() + 120
    while time.monotonic() < end:
        total = live.live_results(spark, job).agg(F.sum("value")).first()[0] or 0
        if total > before:
            return total
        time.sleep(1)
    raise AssertionError("nothing was published in time")


def test_live_estimate_takes_up_what_lands_and_resumes(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    polls, capacity_log, airports = (read_table(spark, root, name) for name in ("board_polls", "capacity_log", "airports"))
    cuts = [ts("2024-09-01"), ts("2024-10-09 13:00"), ts("2024-10-17 02:30"), ts("2025-01-01")]

    def land(part):
        for table, stamp, name in ((capacity_log, "record_ts", "capacity_log"), (polls, "polled_at", "board_polls")):
            rows = table.filter((F.col(stamp) >= cuts[part]) & (F.col(stamp) < cuts[part + 1]))
            rows.coalesce(1).write.parquet(f"{scratch}/{name}/part={part}")

    sources = [LandedTable(f"{scratch}/{name}", recursive=True) for name in ("board_polls", "capacity_log")]
    job = f"{scratch}/job"
    land(0)
    queries = live.run_live_estimate(spark, *sources, airports, job, every="1 second")
    try:
        total = grown_total(spark, job, 0)
        land(1)
        assert grown_total(spark, job, total) > total
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()

    land(2)
    for _ in range(2):  # the second run finds nothing new
        live.run_live_estimate(spark, *sources, airports, job)
        assert spark_rows(live.live_results(spark, job)) == spark_rows(live.live_board_estimate(spark, root))
    missing = results.read_missing_type_log(spark, f"{job}/missing_type_log")
    flights = spark.read.schema(live.FLIGHTS).option("recursiveFileLookup", "true").parquet(f"{job}/flights")
    assert missing.count() == flights.filter("capacity is null").count() > 0
    assert flights.count() == flights.select("direction", "flight_key", "window_start").distinct().count()


def test_a_micro_batch_writes_only_the_keys_it_changes(spark, scratch):
    def publish(batch_id, *rows):
        flights = [("arrival", key, ts("2024-10-01"), ts("2024-10-02"), "n", kind, country, "IST", capacity) for key, kind, country, capacity in rows]
        live._publish(spark.createDataFrame(flights, live.FLIGHTS), scratch, "flights/arrival", batch_id)
        query = live.start_totals(spark, scratch, SETTINGS)
        query.awaitTermination()
        return query

    publish(0, ("a", "B738", "TR", 162), ("b", "A320", "FR", 170), ("c", "ZZ", "FR", None))
    query = publish(1, ("d", "B738", "TR", 162))
    assert running.observed_flow(query) == [("arrival", 1, 0, 162)]
    latest = changes._steps(spark, f"{scratch}/results", 100).filter("step = (select 1)")
    assert as_set(latest, "output", "key", "value") == {
        ("total-passenger-count", "total-arrivals", 494), ("arrivals-by-country", "TR", 324), ("aircraft-type-counts", "B738", 2)
    }
    assert as_set(live.live_results(spark, scratch)) >= {("arrivals-by-country", "FR", 170), ("missing-aircraft-types", "ZZ", None)}


def test_changes_are_read_from_the_last_snapshot(spark, scratch):
    for step in range(8):
        rows = spark.createDataFrame([("o", f"k{step % 3}", step), ("o", "null", None)], "output string, key string, value bigint")
        for _ in range(2):  # a repeated step is not written again
            changes.append_changes(rows, scratch, step, snapshot_every=3)
        expected = {("o", f"k{k}", max(s for s in range(step + 1) if s % 3 == k)) for k in range(min(3, step + 1))}
        assert as_set(changes.read_changes(spark, scratch, snapshot_every=3)) == expected | {("o", "null", None)}


def test_capacity_periods_by_hand(spark):
    day = lambda n: ts(f"2024-10-{n:02}")
    log = [
        (1, day(1), "A", 100), (2, day(2), "A", 100), (3, day(4), "A", 120), (4, day(3), "A", 110),  # 4 came late and overrules 3
        (5, day(6), "A", None), (6, day(8), "A", 0), (6, day(8), "A", 0), (7, day(1), "B", None),
    ]
    periods = capacity_periods(spark.createDataFrame(log, "seq bigint, record_ts timestamp, aircraft_type string, capacity int"))
    seconds = periods.select("aircraft_type", "capacity", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"))
    at = lambda n: int(day(n).timestamp())
    assert as_set(seconds) == {("A", 100, at(1), at(3)), ("A", 110, at(3), at(6)), ("A", 0, at(8), None)}
    asked = spark.createDataFrame([(kind, day(n), n) for kind in "AB" for n in range(1, 10)], "aircraft_type string, at timestamp, n int")
    for limit in (1000, 0):  # with and without a broadcast
        found = capacity_in_force(asked, periods, "at", limit).filter("aircraft_type = 'A'")
        assert dict(as_set(found, "n", "capacity")) == {1: None, 2: 100, 3: 100, 4: 110, 5: 110, 6: 110, 7: None, 8: None, 9: 0}


def test_cleared_types_stay_cleared_until_they_are_missing_again(spark, scratch):
    path = f"{scratch}/log"

    def append(*flights):
        rows = [("arrival", key, ts("2024-10-01"), kind) for key, kind in flights]
        results.append_missing_types(spark.createDataFrame(rows, "direction string, flight_key string, window_start timestamp, aircraft_type string"), path)

    append(("a", "X"), ("b", "X"), ("c", "Y"))
    for _ in range(2):
        results.clear_missing_types(capacities(spark, {"X": 0, "W": 5}), path)
        assert results.read_missing_type_deletions(spark, path).count() == 1
    assert as_set(results.missing_type_status(spark, path)) == {("X", 2, True), ("Y", 1, False)}
    assert as_set(results.review_missing_types(spark, path)) == {("Y",)}
    append(("a", "X"), ("d", "X"))
    assert as_set(results.missing_type_status(spark, path)) == {("X", 3, False), ("Y", 1, False)}


def test_metrics_of_a_stream_add_up_to_those_of_a_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    jobs.run_finalize(spark, *jobs._logs(root), scratch, max_files_per_trigger=1)
    queries = jobs.run_results(spark, scratch, results.capacity_latest_job(spark, root))
    assert set(running.observed_flow(queries[0])) == as_set(results.flow_observe(spark, root))
