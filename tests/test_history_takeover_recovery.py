"""History of results, taking over from another service, several home airports and lost flights,
on a few rows made up for the test."""

import json
from datetime import timedelta

import pytest

from paxflow import schemas
from paxflow.plans import home_airports, recovery, results
from tests.helpers import as_set, capacities, ts

DAYS = ["2024-10-02", "2024-10-03", "2024-10-04"]


@pytest.fixture(scope="module")
def flights(spark):
    rows = [
        ("arrival", "TR", "B738", DAYS[0], 162),
        ("arrival", "TR", "B738", DAYS[0], 162),
        ("departure", "TR", "B738", DAYS[1], 170),
        ("arrival", "TR", "ZZ", DAYS[1], None),
        ("arrival", "GR", "ZZ", DAYS[2], 0),
    ]
    return spark.createDataFrame(
        [(d, c, t, ts(end) - timedelta(days=1), ts(end), n) for d, c, t, end, n in rows],
        "direction string, country string, aircraft_type string, window_start timestamp, window_end timestamp, capacity int",
    )


RESULTS = {
    ("total-passenger-count", "total-arrivals", 324), ("total-passenger-count", "total-departures", 170),
    ("arrivals-by-country", "TR", 324), ("arrivals-by-country", "GR", 0), ("departures-by-country", "TR", 170),
    ("aircraft-type-counts", "B738", 3), ("aircraft-type-counts", "ZZ", 1), ("missing-aircraft-types", "ZZ", None),
}


def test_history_has_a_row_for_each_day_of_change_and_reruns_add_none(spark, flights, tmp_path):
    path = str(tmp_path / "history")
    first_days = flights.filter(f"window_end < '{DAYS[2]}'")
    for known in (first_days, flights, flights):
        results.store_history(results.daily_running_results(known), path)
    stored = [(r["output"], r["key"], r["window_start"].day, r["value"]) for r in results.read_history(spark, path).collect()]
    assert len(stored) == len(set(stored)) == 9
    assert {row[1:] for row in stored if row[0] == "total-passenger-count"} == {
        ("total-arrivals", 1, 324), ("total-departures", 2, 170), ("total-arrivals", 3, 324)
    }
    assert {row[1:] for row in stored if row[0] == "aircraft-type-counts"} == {("B738", 1, 2), ("B738", 2, 3), ("ZZ", 3, 1)}


@pytest.mark.parametrize("cutover", ["2024-10-01", *DAYS, "2024-11-01"])
def test_any_cutover_gives_the_same_results(spark, flights, tmp_path, cutover):
    earlier, own = str(tmp_path / "earlier"), str(tmp_path / "own")
    everything = results.agg.flow_summary(flights.filter(f"window_end <= '{cutover}'"))
    results.upsert_results(results.agg.keyed_results(everything, results.DEFAULT_SETTINGS), earlier)
    for _ in range(2):  # a rerun starts from the same stored results
        results.take_over(results.read_results(spark, earlier), flights, ts(cutover), own)
    stored = results.read_results(spark, own)
    assert as_set(stored) == RESULTS and stored.count() == len(RESULTS)


def arrivals(*entries):
    names = ("OA_FLIGHT_NUMBER", "OA_RACT_ICAO_CODE", "OA_ATA", "OA_RAP_CODE_ORIGIN", "OA_STATUS_EN")
    return json.dumps([dict(zip(names, (*entry, "Arrived"))) for entry in entries])


def test_each_home_airport_has_its_own_clock_and_keys(spark, tmp_path):
    seen = ("TK 1", "B738", "2024-10-01T12:00:00", "IST")
    polls = spark.createDataFrame(
        [
            (1, "arrival", ts("2024-10-01 10:00"), 200, arrivals(seen), "LED", "RU", "+03:00"),
            (2, "arrival", ts("2024-10-01 11:00"), 200, arrivals(seen), "SVX", "RU", "+05:00"),
            # 20:00 UTC is the next day at the second airport, so its flight has a second key there.
            (3, "arrival", ts("2024-10-01 20:00"), 200, arrivals(seen), "LED", "RU", "+03:00"),
            (4, "arrival", ts("2024-10-01 20:00"), 200, arrivals(seen), "SVX", "RU", "+05:00"),
            # Only the first two airports see a later day; the third one's flight stays open.
            (5, "arrival", ts("2024-10-02 00:00"), 200, arrivals(("TK 2", "B738", "--:--", "IST"), seen), "LED", "RU", "+03:00"),
            (6, "arrival", ts("2024-10-02 00:00"), 200, arrivals(seen), "SVX", "RU", "+05:00"),
            (7, "arrival", ts("2024-10-01 10:00"), 200, arrivals(seen), "OVB", "RU", "+07:00"),
            (8, "arrival", ts("2024-10-01 10:00"), 502, "<html>", "OVB", "RU", "+07:00"),
        ],
        "poll_id long, direction string, polled_at timestamp, http_status int, body string, "
        "home_iata string, home_country string, home_zone string",
    )
    airports = spark.createDataFrame([("IST", "LTFM", "Istanbul", None, "TR", None)], schemas.AIRPORTS)
    records = home_airports.publish_home_records(polls, airports, str(tmp_path / "homes"))
    times = {(r["home_iata"], r["flight_time"]) for r in records.collect()}
    assert times == {(home, int(ts(f"2024-10-01 {hour}:00").timestamp())) for home, hour in (("LED", "09"), ("SVX", "07"), ("OVB", "05"))}
    found = home_airports.passengers_by_home_airport(records, capacities(spark, {"B738": 100}))
    assert as_set(found) == {("LED", "arrival", "TR", 100), ("SVX", "arrival", "TR", 200)}
    rejects = home_airports.read_rejects(spark, str(tmp_path / "homes"))
    assert as_set(rejects) == {(5, 0, "arrival", "bad_time"), (8, None, "arrival", "http_error")}


def test_lost_flights_are_the_latest_record_of_keys_the_log_lacks(spark):
    seen = [
        ("arrival", "TK 1241001", ts("2024-10-01 10:00"), 1, 0, "B738"),
        ("arrival", "TK 1241001", ts("2024-10-01 10:00"), 1, 1, "A320"),
        ("arrival", "TK 2241001", ts("2024-10-01 10:00"), 1, 2, "B738"),
        ("departure", "TK 2241001", ts("2024-10-01 10:00"), 2, 0, "A321"),
    ]
    board = spark.createDataFrame(
        seen, "direction string, flight_key string, record_ts timestamp, poll_id long, position int, aircraft_type string"
    )
    logged = spark.createDataFrame([("arrival", "TK 2241001")] * 2, "direction string, flight_key string")
    lost = recovery.lost_flights(board, logged)
    assert as_set(lost, "direction", "flight_key", "aircraft_type") == {
        ("arrival", "TK 1241001", "A320"), ("departure", "TK 2241001", "A321")
    }
    assert recovery.lost_flights(board, board).count() == 0
