"""Keyed result tables, wire encoding, the missing-type log and the flight archive."""

import pytest

from paxflow.plans import flow
from paxflow.plans.results import (
    append_missing_types,
    publish_passenger_flow,
    read_missing_type_log,
    read_results,
    review_missing_types,
    upsert_results,
)
from paxflow.functions.wire import wire_encode
from paxflow.sources.airports import InvalidAirportDictionary, airport_dimension
from paxflow.sources.archive import compact_archive, latest_by_key, read_archive, write_archive
from paxflow.sources.kafka import kafka_records
from paxflow.sources.logs import decode_flight_records
from tests.helpers import as_set, records, spark_rows, ts

RESULT_DDL = "output string, key string, value bigint"


def test_upsert_keeps_one_absolute_value_per_key(spark, scratch):
    path = f"{scratch}/results"
    first = spark.createDataFrame([("aircraft-type-counts", "B738", 3), ("arrivals-by-country", "TR", 10)], RESULT_DDL)
    upsert_results(first, path)
    upsert_results(first, path)
    assert as_set(read_results(spark, path)) == as_set(first)
    update = spark.createDataFrame([("aircraft-type-counts", "B738", 5)], RESULT_DDL)
    upsert_results(update, path)
    assert as_set(read_results(spark, path)) == {("aircraft-type-counts", "B738", 5), ("arrivals-by-country", "TR", 10)}


def test_wire_encoding_is_big_endian_and_never_truncates(spark):
    rows = spark.createDataFrame(
        [
            ("aircraft-type-counts", "B738", 3),
            ("total-passenger-count", "total-arrivals", 302),
            ("arrivals-by-country", "TR", 4_000_000_000),
            ("departures-by-country", "Тест", -1),
            ("missing-aircraft-types", "ZZ", None),
        ],
        RESULT_DDL,
    )
    got = {r["key"]: (r["key_hex"], r["value_hex"], r["in_range"]) for r in wire_encode(rows).collect()}
    assert got["B738"] == ("42373338", "0000000000000003", True)
    assert got["total-arrivals"][1:] == ("0000012E", True)
    assert got["TR"][1:] == (None, False)
    assert got["Тест"] == ("D0A2D0B5D181D182", "FFFFFFFF", True)
    assert got["ZZ"] == ("5A5A", "5A5A", True)


def test_missing_type_log_is_replayed_from_the_start(spark, scratch):
    records = spark.createDataFrame(
        [("arrival", "A 1", ts("2024-01-01 00:00"), "XX"), ("departure", "B 1", ts("2024-01-01 00:00"), "XX"),
         ("arrival", "C 1", ts("2024-01-02 00:00"), "")],
        "direction string, flight_key string, window_start timestamp, aircraft_type string",
    )
    append_missing_types(records, f"{scratch}/log")
    append_missing_types(records.limit(1), f"{scratch}/log")
    assert as_set(review_missing_types(spark, f"{scratch}/log")) == {("XX",), ("",)}


def test_archive_round_trip_is_exact_and_rewrites_are_idempotent(spark, data_dir, scratch):
    records = decode_flight_records(spark, f"{data_dir}/sf0.001")
    write_archive(spark, records, f"{scratch}/archive")
    write_archive(spark, records, f"{scratch}/archive")
    assert spark_rows(read_archive(spark, f"{scratch}/archive")) == spark_rows(records)


def test_archive_keeps_what_was_added_before(spark, scratch):
    path, t = f"{scratch}/archive", ts("2024-10-01 00:00")
    first = records(spark, [{"seq": 1, "flight_key": "A", "record_ts": t}, {"seq": 2, "flight_key": "B", "record_ts": t},
                            {"seq": 1, "flight_key": "D", "record_ts": t, "direction": "departure"}])
    second = records(spark, [{"seq": 3, "flight_key": "A", "record_ts": t}])
    for increment in (first, second, second):
        write_archive(spark, increment, path)
    held = {("arrival", "A", 1), ("arrival", "B", 2), ("departure", "D", 1), ("arrival", "A", 3)}
    assert as_set(read_archive(spark, path), "direction", "flight_key", "seq") == held
    assert read_archive(spark, path).count() == 4
    compact_archive(spark, path)
    compact_archive(spark, path)
    assert as_set(read_archive(spark, path), "direction", "flight_key", "seq") == held - {("arrival", "A", 1)}
    write_archive(spark, records(spark, [{"seq": 4, "flight_key": "C", "record_ts": t}]), path, ["arrival"])
    assert as_set(read_archive(spark, path), "flight_key", "seq") == {("A", 3), ("B", 2), ("D", 1), ("C", 4)}


def test_compaction_shuffles_only_what_was_added(spark, scratch):
    path, t = f"{scratch}/archive", ts("2024-10-01 00:00")
    day = [records(spark, [{"seq": 100 * n + k, "flight_key": f"F{k * (n + 1)}", "record_ts": t} for k in range(40)]) for n in range(3)]
    latest = {f"F{k * (n + 1)}": 100 * n + k for n in range(3) for k in range(40)}
    write_archive(spark, day[0], path)
    compact_archive(spark, path, buckets=4)
    write_archive(spark, day[1], path)
    write_archive(spark, day[2], path)
    merged = latest_by_key(spark, path, "arrival", 4)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    stored, added = plan.split("Union", 1)[1].split("Bucketed: true", 1)
    assert "Exchange" not in plan.split("Union", 1)[0] + stored and "Exchange" in added
    compact_archive(spark, path)
    assert {r["flight_key"]: r["seq"] for r in read_archive(spark, path).collect()} == latest
    write_archive(spark, day[0], path)
    compact_archive(spark, path, buckets=3)
    held = read_archive(spark, path)
    assert held.count() == len(latest) and {r["flight_key"]: r["seq"] for r in held.collect()} == latest
    assert not [table for table in spark.catalog.listTables() if table.name.startswith("paxflow_")]


def test_airport_dictionary_with_repeated_or_missing_codes_fails(spark):
    ddl = "iata string, icao string, name string, city string, country string, tz string"
    good = spark.createDataFrame([("IST", "LTFM", "Istanbul", None, "TR", None), ("XXX", "XXXX", "Nowhere", None, "", None)], ddl)
    assert as_set(airport_dimension(good)) == {("IST", "TR"), ("XXX", "")}
    repeated = good.unionByName(good.limit(1))
    with pytest.raises(InvalidAirportDictionary):
        airport_dimension(repeated)
    missing = good.unionByName(spark.createDataFrame([(None, "ZZZZ", "No code", None, "RU", None)], ddl))
    with pytest.raises(InvalidAirportDictionary):
        airport_dimension(missing)


def test_batch_publish_writes_results_and_missing_type_log(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    publish_passenger_flow(spark, root, scratch)
    publish_passenger_flow(spark, root, scratch)
    assert as_set(read_results(spark, f"{scratch}/results")) == as_set(flow.passenger_flow_batch(spark, root))
    log = read_missing_type_log(spark, f"{scratch}/missing_type_log")
    assert log.count() == flow.missing_type_records(spark, root).count() > 0


def test_kafka_records_carry_big_endian_bytes(spark):
    rows = spark.createDataFrame(
        [("aircraft-type-counts", "B738", 3), ("total-passenger-count", "total-arrivals", 302),
         ("missing-aircraft-types", "ZZ", None)],
        RESULT_DDL,
    )
    got = {(r["topic"], bytes(r["key"]), bytes(r["value"])) for r in kafka_records(rows).collect()}
    assert got == {
        ("aircraft-type-counts", b"B738", (3).to_bytes(8, "big")),
        ("total-passenger-count", b"total-arrivals", (302).to_bytes(4, "big")),
        ("missing-aircraft-types", b"ZZ", b"ZZ"),
    }
