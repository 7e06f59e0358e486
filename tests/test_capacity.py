"""The capacity table: folding the log, loading saved files, publishing a file."""

import json

from pyspark.sql import functions as F

from paxflow.operators.capacity import capacity_as_of, capacity_latest
from paxflow.plans.results import capacity_seed_publish
from paxflow.sources.capacity import capacity_publish_records, capacity_seed_load
from tests.helpers import as_set, ts

LOG_DDL = "seq bigint, record_ts timestamp, aircraft_type string, capacity int"


def log(spark, rows):
    return spark.createDataFrame(rows, LOG_DDL)


def test_latest_value_wins_and_null_deletes(spark):
    t = ts("2024-01-01 00:00")
    rows = [(1, t, "B738", 162), (2, t, "B738", 170)]
    assert as_set(capacity_latest(log(spark, rows))) == {("B738", 170)}
    assert as_set(capacity_latest(log(spark, rows + [(3, t, "B738", None)]))) == set()


def test_seq_decides_not_publish_time_and_keys_are_exact(spark):
    rows = [
        (1, ts("2024-01-02 00:00"), "A320", 180),
        (2, ts("2024-01-01 00:00"), "A320", 170),
        (3, ts("2024-01-01 00:00"), " A320", 1),
        (4, ts("2024-01-01 00:00"), "a320", 2),
        (5, ts("2024-01-01 00:00"), "K11M", 0),
        (5, ts("2024-01-01 00:00"), "K11M", 0),
    ]
    assert as_set(capacity_latest(log(spark, rows))) == {("A320", 170), (" A320", 1), ("a320", 2), ("K11M", 0)}


def test_saved_file_pairs_follow_json_rules(spark):
    bodies = [
        '{"A": 98, "B": "180", "C": 120.0, "D": null, "A": 99, "E ": 3000000000, "F": true, "G": -5, "H": 1e2}',
        "{not json",
        "[1, 2]",
        '{"A": 1} {"B": 2}',
        "{}",
        "",
        None,
    ]
    files = spark.createDataFrame(
        [(k, ts("2024-01-01 00:00"), body) for k, body in enumerate(bodies)], "file_id bigint, saved_at timestamp, body string"
    )
    rows = capacity_seed_load(files.union(files)).collect()
    assert len(rows) == 8 and {r["file_id"] for r in rows} == {0}
    assert {r["aircraft_type"]: r["capacity"] for r in rows} == {
        "A": 99, "B": None, "C": None, "D": None, "E ": None, "F": None, "G": -5, "H": None
    }
    written = {r["aircraft_type"]: r["raw_value"] for r in rows}
    assert (written["B"], written["C"], written["D"], written["F"]) == ('"180"', "120.0", "null", "true")


def test_seed_load_gives_one_row_per_file_and_key(spark):
    files = spark.createDataFrame(
        [(1, ts("2024-01-01 00:00"), "a.json", json.dumps({"A": 1, "B": 2})), (2, ts("2024-01-02 00:00"), "b.json", '{"A": 3, "A": 4}')],
        "file_id bigint, saved_at timestamp, file_name string, body string",
    )
    rows = as_set(capacity_seed_load(files), "file_id", "aircraft_type", "capacity")
    assert rows == {(1, "A", 1), (1, "B", 2), (2, "A", 4)}


def test_publish_appends_after_the_log_and_a_rerun_leaves_the_table(spark):
    files = spark.createDataFrame(
        [(1, ts("2024-01-01 00:00"), "old.json", '{"A": 1}'), (2, ts("2024-01-02 00:00"), "new.json", '{"A": 5, "B": "7", "C": 8}')],
        "file_id bigint, saved_at timestamp, file_name string, body string",
    )
    existing = log(spark, [(10, ts("2023-12-31 00:00"), "A", 1), (11, ts("2023-12-31 00:00"), "Z", 9)])
    appended, rejects = capacity_publish_records(spark, files, existing)
    assert as_set(rejects, "aircraft_type") == {("B",)}
    assert {r["seq"] for r in appended.collect()} == {11 + 1 + 0, 11 + 1 + 2}
    after = existing.unionByName(appended)
    assert as_set(capacity_latest(after)) == {("A", 5), ("C", 8), ("Z", 9)}
    again, _ = capacity_publish_records(spark, files, after)
    assert min(r["seq"] for r in again.collect()) > 13
    assert as_set(capacity_latest(after.unionByName(again))) == as_set(capacity_latest(after))


def test_publish_job_over_stored_tables_is_idempotent(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = as_set(capacity_seed_publish(spark, root, f"{scratch}/ext"))
    second = as_set(capacity_seed_publish(spark, root, f"{scratch}/ext"))
    assert first == second
    appended = spark.read.parquet(f"{scratch}/ext/records")
    assert appended.filter(F.col("seq") <= 0).count() == 0


def test_capacity_as_of_takes_the_greatest_seq_published_before(spark):
    rows = [
        (1, ts("2024-01-01 00:00"), "A", 100),
        (2, ts("2024-01-03 00:00"), "A", 120),
        (3, ts("2024-01-02 00:00"), "A", 110),  # appended later with an earlier time
        (4, ts("2024-01-04 00:00"), "A", None),
        (5, ts("2024-01-02 00:00"), "B", 50),
    ]
    probes = spark.createDataFrame(
        [("A", ts("2024-01-01 00:00")), ("A", ts("2024-01-02 12:00")), ("A", ts("2024-01-03 12:00")),
         ("A", ts("2024-01-05 00:00")), ("B", ts("2024-01-02 00:00")), ("C", ts("2024-01-09 00:00"))],
        "aircraft_type string, as_of timestamp",
    )
    got = {(r["aircraft_type"], r["as_of"].isoformat()[:10], r["capacity"]) for r in capacity_as_of(log(spark, rows), probes).collect()}
    assert got == {("A", "2024-01-01", None), ("A", "2024-01-02", 110), ("A", "2024-01-03", 110),
                   ("A", "2024-01-05", None), ("B", "2024-01-02", None), ("C", "2024-01-09", None)}
