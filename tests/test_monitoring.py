"""The monitoring jobs on a few rows made up for the test, with results worked out by hand."""

import json

import pytest

from paxflow import schemas
from paxflow.plans import coverage
from tests.helpers import as_set, ts


def epoch(text):
    return int(ts(text).timestamp())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("monitoring"))
    day1, day2, day3 = "2024-10-01", "2024-10-02", "2024-10-03"

    def arrival(seq, partition, at, key, kind="B738", far="IST", country="TR", flown=None):
        return (seq, partition, ts(at), key, key[:-6], kind, far, country, "LED", epoch(flown or at))

    arrivals = [
        arrival(1, 0, f"{day1} 10:00", "TK 1241001"),
        arrival(2, 0, f"{day1} 10:10", "TK 1241001"),  # the same flight, seen again
        arrival(2, 0, f"{day1} 10:10", "TK 1241001"),  # and delivered twice
        arrival(3, 0, f"{day1} 11:00", "XX 9241001", kind="ZZ", country="GR"),  # no capacity, stale country
        arrival(4, 0, f"{day2} 09:00", "TK 1241002", flown=f"{day2} 12:00"),  # flown after it was published
        arrival(5, 0, f"{day1} 12:00", "TK 5241001", far="???"),  # late: a record of the next day came before it
        arrival(6, 0, f"{day3} 00:00", "TK 1241003"),
        arrival(1, 1, f"{day1} 08:00", "FR 7241001"),  # the only record of its partition: its day stays open
    ]
    boards = [
        (1, "arrival", ts(f"{day1} 10:00"), 200, json.dumps([
            {"OA_FLIGHT_NUMBER": number, "OA_RACT_ICAO_CODE": "B738", "OA_ATA": f"{day1}T09:00:00", "OA_RAP_CODE_ORIGIN": "IST", "OA_STATUS_EN": status}
            for number, status in (("TK 1", "Arrived"), ("TK 1", "Arrived"), ("LO 3", "Arrived"), ("LO 4", "Expected"))
        ])),
    ]
    stored = {
        "arrival_log": (arrivals, schemas.ARRIVAL_LOG),
        "departure_log": ([], schemas.DEPARTURE_LOG),
        "capacity_log": ([(1, ts(day1), "B738", 162)], schemas.CAPACITY_LOG),
        "airports": ([("IST", "LTFM", "Istanbul", None, "TR", None)], schemas.AIRPORTS),
        "board_polls": (boards, schemas.BOARD_POLLS),
    }
    for name, (rows, schema) in stored.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_capacity_coverage(spark, tables):
    found = coverage.capacity_coverage_daily(spark, tables)
    assert as_set(found) == {("arrival", *row) for row in day_rows(found, [(2, 1, 0.5), (1, 1, 1.0)])}


def day_rows(found, values):
    """``values`` in day order, each after its window's start."""
    return [(start, *value) for start, value in zip(sorted({row["window_start"] for row in found.collect()}), values, strict=True)]


def test_late_records(spark, tables):
    found = coverage.late_records_by_partition(spark, tables)
    first_partition = found.filter("source_partition = 0")
    assert as_set(first_partition) == {("arrival", 0, *row) for row in day_rows(first_partition, [(4, 1), (1, 0), (1, 0)])}
    assert as_set(found.filter("source_partition = 1"), "records", "late") == {(1, 0)}


def test_record_quality(spark, tables):
    assert as_set(coverage.log_record_quality(spark, tables)) == {("arrival", 7, 1, 1, 1)}


def test_board_and_log_reconciliation(spark, tables):
    assert as_set(coverage.board_log_reconciliation(spark, tables)) == {
        ("arrival", "241001", 4, 2, 1), ("arrival", "241002", 1, 0, 0), ("arrival", "241003", 1, 0, 0)
    }
