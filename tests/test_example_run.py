"""The end-to-end example: six arrivals (five identical sightings of one flight), four
departures, two capacities, and one later record per direction that closes the day.
Expected values are the published results of that example."""

import datetime as dt

import pytest

from paxflow.config import DEFAULT_SETTINGS
from paxflow.operators import aggregates as agg
from paxflow.operators.capacity import capacity_join
from paxflow.operators.windows import finished_flights
from paxflow.streaming import jobs
from paxflow.streaming.sources import LandedTable
from tests.helpers import as_set, capacities, records, ts

T0 = ts("2024-01-01 12:00:00")


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


def example_rows():
    """Flights of the worked example whose totals the estimate must give; the last arrival only moves the clock on."""
    rows = []
    for i in range(5):
        rows.append(dict(direction="arrival", seq=i, number="TK 403", aircraft_type="B738", country="TK", record_ts=minutes(i)))
    rows.append(dict(direction="arrival", seq=5, number="U6 288", aircraft_type="A319", country="UK", record_ts=minutes(5)))
    rows.append(dict(direction="arrival", seq=6, number="dummy", aircraft_type="dummy", country="dummy", record_ts=T0 + dt.timedelta(hours=24)))
    departures = [("HY 633", "missing", "AZ"), ("FV 6972", "A319", "AZ"), ("PC 396", "B738", "AZ"), ("B2 939", "B738", "US")]
    for i, (number, kind, country) in enumerate(departures):
        rows.append(dict(direction="departure", seq=i, number=number, aircraft_type=kind, country=country, record_ts=minutes(i)))
    rows.append(dict(direction="departure", seq=4, number="dummy", aircraft_type="dummy", country="dummy", record_ts=T0 + dt.timedelta(hours=24)))
    for r in rows:
        r["flight_ts"] = T0
        r["remote_iata"] = "GNJ"
    return rows


EXPECTED = {
    ("total-passenger-count", "total-arrivals", 302),
    ("total-passenger-count", "total-departures", 464),
    ("arrivals-by-country", "TK", 162),
    ("arrivals-by-country", "UK", 140),
    ("departures-by-country", "AZ", 302),
    ("departures-by-country", "US", 162),
    ("aircraft-type-counts", "B738", 3),
    ("aircraft-type-counts", "A319", 2),
    ("missing-aircraft-types", "missing", None),
}


def test_batch_reproduces_the_example(spark):
    flights = finished_flights(records(spark, example_rows()), 1000)
    enriched = capacity_join(flights, capacities(spark, {"B738": 162, "A319": 140}), 1000)
    results = agg.keyed_results(agg.flow_summary(enriched), DEFAULT_SETTINGS)
    assert as_set(results, "output", "key", "value") == EXPECTED


def test_streaming_reproduces_the_example(spark, scratch):
    rows = records(spark, example_rows())
    arrivals = rows.filter("direction = 'arrival'").selectExpr(
        "seq", "source_partition", "record_ts", "flight_key", "number", "aircraft_type AS aircraftType",
        "remote_iata AS departureIata", "country AS departureCountry", "home_iata AS arrivalIata",
        "CAST(unix_seconds(flight_ts) AS INT) AS arrivalTime",
    )
    departures = rows.filter("direction = 'departure'").selectExpr(
        "seq", "source_partition", "record_ts", "flight_key", "number", "aircraft_type AS aircraftType",
        "remote_iata AS arrivalIata", "country AS arrivalCountry", "home_iata AS departureIata",
        "CAST(unix_seconds(flight_ts) AS INT) AS departureTime",
    )
    arrivals.write.parquet(f"{scratch}/landing/arrivals")
    departures.write.parquet(f"{scratch}/landing/departures")
    job = f"{scratch}/job"
    jobs.run_finalize(spark, LandedTable(f"{scratch}/landing/arrivals"), LandedTable(f"{scratch}/landing/departures"), job)
    jobs.run_results(spark, job, capacities(spark, {"B738": 162, "A319": 140}))
    assert as_set(jobs.published_results(spark, job), "output", "key", "value") == EXPECTED


def test_start_just_before_midnight_splits_the_example(spark):
    """The example depends on its clock: started at 23:57 it spans two windows."""
    shifted = example_rows()
    offset = ts("2024-01-01 23:57:00") - T0
    for r in shifted:
        r["record_ts"] = r["record_ts"] + offset
    flights = finished_flights(records(spark, shifted), 1000)
    enriched = capacity_join(flights, capacities(spark, {"B738": 162, "A319": 140}), 1000)
    totals = as_set(agg.total_passengers(agg.flow_summary(enriched), DEFAULT_SETTINGS))
    assert ("total-arrivals", 162) in totals


@pytest.mark.parametrize("closed_only, expected", [(True, set()), (False, {"dummy"})])
def test_sentinels_stay_in_open_windows(spark, closed_only, expected):
    flights = finished_flights(records(spark, example_rows()), 1000, closed_only=closed_only)
    assert {r for (r,) in as_set(flights.filter("number = 'dummy'"), "number")} == expected
