"""Board fetches to flight records: parsing, filters, lookup, time text, rejects, health."""

import json

from pyspark.sql import functions as F

from paxflow.config import DEFAULT_SETTINGS
from paxflow.functions.timeparse import board_time_seconds
from paxflow.operators import board as ops
from paxflow.sources.board import board_scan
from paxflow.plans import board as board_jobs
from paxflow.plans.board_publish import publish_board_fetches, published_records, quarantined
from paxflow.sources.tables import read_table
from tests.helpers import as_set, spark_rows, ts

# Board entries and fetches below are made up for the tests.
POLL_DDL = "poll_id bigint, direction string, polled_at timestamp, http_status int, body string"
AIRPORTS = [("IST", "TR"), ("KVD", "AZ"), ("SVO", "RU"), ("XXX", "")]


def entry(number="TK 1", kind="B738", time="2024-01-01T12:30:00", far="IST", status="Arrived"):
    return {"OA_FLIGHT_NUMBER": number, "OA_RACT_ICAO_CODE": kind, "OA_ATA": time, "OA_RAP_CODE_ORIGIN": far,
            "OA_STATUS_EN": status, "OA_REMARK": "x" * 50}


def polls(spark, rows):
    return spark.createDataFrame(rows, POLL_DDL)


def airports(spark):
    return spark.createDataFrame(AIRPORTS, "iata string, country string")


def test_time_text_forms(spark):
    texts = [
        ("2023-04-07T12:30:00", 1680859800),
        ("2023-04-07T12:30:00.900", 1680859800),
        ("2023-04-07T12:30:00+03:00", 1680859800),
        ("2023-04-07 12:30", 1680859800),
        ("2023-04-07T09:30:00Z", 1680859800),
        ("2023-04-07T06:30:00-03:00", 1680859800),
        ("--:--", None), ("", None), (" 2023-04-07T12:30:00", None), ("2023-04-07T12:30:00 ", None),
        ("2023-02-30T12:30:00", None), ("2023-04-07T24:00:00", None), ("2023-04-07T12:30:60", None),
        ("2023-04-07", None), (None, None), ("abcdefghijklmnop:zz", None), ("2023-04-07T12:30:ab", None),
        ("2023-04-07T12:30+25:00", None), ("2023-04-07T12:30.5Z", 1680870600),
    ]
    df = spark.createDataFrame(texts, "t string, expected long")
    got = df.select("t", "expected", board_time_seconds(F.col("t"), "Europe/Moscow").alias("s")).collect()
    assert [(r["t"], r["s"]) for r in got] == [(r["t"], r["expected"]) for r in got]


def test_scan_keeps_positions_repeats_and_skips_unreadable_polls(spark):
    # Made-up fetches for the test: a good body, an error page, no body, a body cut
    # off mid-array and an object instead of an array.
    body = json.dumps([entry(), entry(), {"OD_FLIGHT_NUMBER": "ignored"}])
    rows = [
        (1, "arrival", ts("2024-01-01 10:00"), 200, body),
        (2, "arrival", ts("2024-01-01 10:10"), 502, "<html>bad gateway</html>"),
        (3, "arrival", ts("2024-01-01 10:20"), 504, None),
        (4, "arrival", ts("2024-01-01 10:30"), 200, body[:40]),
        (5, "arrival", ts("2024-01-01 10:40"), 200, json.dumps({"OA_FLIGHT_NUMBER": "not an array"})),
        (6, "arrival", ts("2024-01-01 10:50"), 200, "[]"),
    ]
    scanned = board_scan(polls(spark, rows))
    assert as_set(scanned, "poll_id", "position", "number") == {(1, 0, "TK 1"), (1, 1, "TK 1"), (1, 2, None)}
    rejects = as_set(ops.poll_rejects(polls(spark, rows)), "poll_id", "reason")
    assert rejects == {(2, "http_error"), (3, "http_error"), (4, "bad_json"), (5, "bad_json")}


def test_status_is_exact_and_far_airport_must_be_abroad(spark):
    entries = [
        entry(number="A", status="Arrived"), entry(number="B", status="arrived"), entry(number="C", status="Arrived "),
        entry(number="D", status=None), entry(number="E", far="GNJ"), entry(number="F", far="SVO"),
        entry(number="G", far="ist"), entry(number="H", far=None), entry(number="I", far="XXX"),
    ]
    rows = [(1, "arrival", ts("2024-01-01 10:00"), 200, json.dumps(entries))]
    kept = ops.international_flights(ops.completed_flights(board_scan(polls(spark, rows)), DEFAULT_SETTINGS), airports(spark), DEFAULT_SETTINGS)
    assert as_set(kept, "number", "remote_iata", "country") == {("A", "IST", "TR"), ("E", "GNJ", "AZ")}


def test_records_are_keyed_by_number_and_local_publish_date_and_bad_entries_rejected(spark):
    entries = [
        entry(number="TK 1"), entry(number=None), entry(kind=None), entry(time="--:--"), entry(time=None),
        entry(status="Expected", time="--:--"),
    ]
    # 21:30 UTC is already the next day on the board's wall clock (UTC+3).
    rows = [(7, "arrival", ts("2024-01-01 21:30"), 200, json.dumps(entries))]
    candidates = ops.candidate_records(board_scan(polls(spark, rows)), airports(spark), DEFAULT_SETTINGS)
    records = ops.arrival_wire_records(ops.keyed_records(candidates, DEFAULT_SETTINGS), DEFAULT_SETTINGS)
    assert as_set(records, "flight_key", "arrivalTime", "arrivalIata") == {("TK 1240102", 1704101400, "LED")}
    assert as_set(ops.entry_rejects(candidates), "position", "reason") == {
        (1, "missing_field"), (2, "missing_field"), (3, "bad_time"), (4, "bad_time")
    }


def brute_force_health(rows):
    ok = sorted((r for r in rows if r[3] == 200), key=lambda r: (r[0], r[2], r[1]))
    repeated = {}
    last = {}
    for direction, poll_id, polled_at, status, body in ok:
        if direction in last and body is not None and last[direction] == body:
            repeated[(direction, polled_at.date())] = repeated.get((direction, polled_at.date()), 0) + 1
        last[direction] = body
    return repeated


def test_poll_health_counts_repeats_across_buckets_and_days(spark):
    a, b = json.dumps([entry()]), json.dumps([entry(), entry(number="X")])
    stamps = ["2024-01-01 10:00", "2024-01-01 10:10", "2024-01-01 13:00", "2024-01-01 23:59", "2024-01-02 00:01",
              "2024-01-02 05:00", "2024-01-02 05:01", "2024-01-02 05:02"]
    bodies = [(200, a), (200, a), (502, "<html>"), (200, a), (200, a), (200, None), (200, None), (200, b)]
    rows = [(i, "arrival", ts(s), st, body) for i, (s, (st, body)) in enumerate(zip(stamps, bodies))]
    for rows_per_block in (1, 2, 3, 1_000_000):
        health = {(r["day"].isoformat(), r["polls"], r["failed"], r["unreadable"], r["entries"], r["repeated"])
                  for r in ops.poll_health(polls(spark, rows), rows_per_block=rows_per_block).collect()}
        assert health == {("2024-01-01", 4, 1, 0, 3, 2), ("2024-01-02", 4, 0, 2, 3, 1)}
    expected = brute_force_health([("arrival", r[0], r[2], r[3], r[4]) for r in rows])
    assert {k[1].isoformat(): v for k, v in expected.items()} == {"2024-01-01": 2, "2024-01-02": 1}


def test_publishing_resumes_without_publishing_a_fetch_twice(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    fetches = read_table(spark, root, "board_polls")
    dictionary = read_table(spark, root, "airports")
    cut = fetches.approxQuantile("poll_id", [0.5], 0.0)[0]
    target = f"{scratch}/logs"
    publish_board_fetches(spark, fetches.filter(F.col("poll_id") < cut), dictionary, target)
    publish_board_fetches(spark, fetches, dictionary, target)
    publish_board_fetches(spark, fetches, dictionary, target)
    assert spark_rows(published_records(spark, target)) == spark_rows(board_jobs.board_records(spark, root))
    assert spark_rows(quarantined(spark, target)) == spark_rows(board_jobs.reject_rows(spark, root))
