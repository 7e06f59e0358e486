"""Every job with a SQL definition returns exactly the rows DuckDB computes from the
same stored tables, at the small scales and on the table copy with odd rows
(nulls, repeated rows, repeated keys)."""

import os

import duckdb
import pytest

from paxflow.plans import board, board_publish, board_sql, capacity_sql, coverage, coverage_sql, flow, flow_sql, recovery, results
from paxflow.streaming import jobs, live
from tests.helpers import normalised, spark_rows

TABLES = ["arrival_log", "departure_log", "capacity_log", "capacity_files", "airports", "board_polls"]

CASES = {
    "flight_records_decode": (flow.flight_records_decode, flow_sql.FLIGHT_RECORDS_SQL),
    "tumbling_day_window": (flow.tumbling_day_window, flow_sql.DAY_WINDOWS_SQL),
    "dedup_last_wins": (flow.dedup_last_wins, flow_sql.LAST_PER_WINDOW_SQL),
    "drop_late_records": (flow.drop_late_records, flow_sql.LATE_RECORDS_SQL),
    "emit_on_window_close": (flow.emit_on_window_close, flow_sql.FINISHED_FLIGHTS_SQL),
    "flight_key_check": (flow.flight_key_check, flow_sql.FLIGHT_KEY_CHECK_SQL),
    "double_counted_flights": (flow.double_counted_flights, flow_sql.DOUBLE_COUNTED_FLIGHTS_SQL),
    "capacity_latest": (results.capacity_latest_job, flow_sql.CAPACITY_LATEST_SQL),
    "capacity_seed_load": (results.capacity_seed_load_job, capacity_sql.CAPACITY_FILE_PAIRS_SQL),
    "capacity_seed_publish": (results.capacity_seed_publish, capacity_sql.CAPACITY_AFTER_PUBLISH_SQL),
    "capacity_join": (flow.flight_capacities, flow_sql.FLIGHT_CAPACITIES_SQL),
    "split_by_capacity": (flow.split_by_capacity, flow_sql.SPLIT_BY_CAPACITY_SQL),
    "missing_type_records": (results.missing_type_records_job, flow_sql.MISSING_TYPE_RECORDS_SQL),
    "missing_types_distinct": (flow.missing_types_distinct, flow_sql.MISSING_TYPES_SQL),
    "missing_types_by_flights": (flow.missing_types_by_flights, flow_sql.MISSING_TYPES_BY_FLIGHTS_SQL),
    "missing_types_review": (results.missing_types_review, flow_sql.MISSING_TYPES_SQL),
    "backfill_gain": (flow.backfill_gain, flow_sql.BACKFILL_GAIN_SQL),
    "arrivals_by_country": (flow.arrivals_by_country, flow_sql.ARRIVALS_BY_COUNTRY_SQL),
    "departures_by_country": (flow.departures_by_country, flow_sql.DEPARTURES_BY_COUNTRY_SQL),
    "total_passengers": (flow.total_passengers, flow_sql.TOTAL_PASSENGERS_SQL),
    "aircraft_type_counts": (flow.aircraft_type_counts, flow_sql.AIRCRAFT_TYPE_COUNTS_SQL),
    "passenger_contributions": (flow.passenger_contributions, flow_sql.PASSENGER_CONTRIBUTIONS_SQL),
    "net_flow_by_country": (flow.net_flow_by_country, flow_sql.NET_FLOW_BY_COUNTRY_SQL),
    "daily_passengers": (flow.daily_passengers, flow_sql.DAILY_PASSENGERS_SQL),
    "open_window_preview": (flow.open_window_preview, flow_sql.OPEN_WINDOW_PASSENGERS_SQL),
    "passenger_flow_batch": (results.passenger_flow_batch_job, flow_sql.KEYED_RESULTS_SQL),
    "passenger_flow_rows": (flow.passenger_flow_batch, flow_sql.KEYED_RESULTS_SQL),
    "passengers_by_direction_country": (flow.passengers_by_direction_country, flow_sql.PASSENGERS_BY_DIRECTION_COUNTRY_SQL),
    "airport_dimension": (results.airport_dimension, flow_sql.AIRPORT_DIMENSION_SQL),
    "flow_observe": (results.flow_observe, flow_sql.FLOW_METRICS_SQL),
    "results_upsert": (results.results_upsert, flow_sql.KEYED_RESULTS_SQL),
    "results_wire_encode": (results.results_wire_encode, flow_sql.WIRE_RECORDS_SQL),
    "flight_records_archive": (results.flight_records_archive, flow_sql.FLIGHT_RECORDS_SQL),
    "flight_archive_append": (results.flight_archive_append, flow_sql.LATEST_RECORD_PER_KEY_SQL),
    "passenger_restatement": (flow.passenger_restatement, flow_sql.PASSENGER_RESTATEMENT_SQL),
    "passengers_by_far_airport": (flow.passengers_by_far_airport, flow_sql.PASSENGERS_BY_FAR_AIRPORT_SQL),
    "board_flight_outcomes": (board.board_flight_outcomes, board_sql.FLIGHT_OUTCOMES_SQL),
    "board_scan": (board.scanned_entries, board_sql.BOARD_ENTRIES_SQL),
    "completed_flights": (board.completed_flights, board_sql.COMPLETED_ENTRIES_SQL),
    "country_lookup": (board.country_lookup, board_sql.COUNTRY_LOOKUP_SQL),
    "international_flights": (board.international_flights, board_sql.INTERNATIONAL_ENTRIES_SQL),
    "flight_time_parse": (board.flight_time_parse, board_sql.FLIGHT_TIME_SQL),
    "arrival_board_ingest": (board_publish.arrival_board_ingest, board_sql.ARRIVAL_RECORDS_SQL),
    "departure_board_ingest": (board_publish.departure_board_ingest, board_sql.DEPARTURE_RECORDS_SQL),
    "board_rejects": (board_publish.board_rejects, board_sql.BOARD_REJECTS_SQL),
    "board_poll_health": (board.board_poll_health, board_sql.POLL_HEALTH_SQL),
    "board_to_passenger_totals": (board.board_to_passenger_totals, board_sql.BOARD_PASSENGER_TOTALS_SQL),
    "deduped_flights_streaming": (jobs.deduped_flights_streaming, flow_sql.FINISHED_FLIGHTS_SQL),
    "passenger_flow_streaming": (jobs.passenger_flow_streaming, flow_sql.KEYED_RESULTS_SQL),
    "running_aggregates": (jobs.running_aggregates, flow_sql.RUNNING_RESULTS_SQL),
    "missing_types_streaming": (jobs.missing_types_streaming, flow_sql.MISSING_TYPES_SQL),
    "capacity_table_streaming": (jobs.capacity_table_streaming, flow_sql.CAPACITY_LATEST_SQL),
    "board_ingest_streaming": (jobs.board_ingest_streaming, board_sql.BOARD_RECORDS_SQL),
    "live_board_estimate": (live.live_board_estimate, board_sql.LIVE_RESULTS_SQL),
    "capacity_history": (results.capacity_history, capacity_sql.CAPACITY_PERIODS_SQL),
    "missing_types_cleanup": (results.missing_types_cleanup, flow_sql.MISSING_TYPES_CLEARED_SQL),
    "flown_passengers": (flow.flown_passengers, flow_sql.FLOWN_PASSENGERS_SQL),
    "results_history": (results.results_history, flow_sql.RESULTS_HISTORY_SQL),
    "outage_recovery": (recovery.outage_recovery, board_sql.PASSENGERS_WITH_RECOVERED_SQL),
    "capacity_coverage_daily": (coverage.capacity_coverage_daily, coverage_sql.CAPACITY_COVERAGE_DAILY_SQL),
    "board_log_reconciliation": (coverage.board_log_reconciliation, coverage_sql.BOARD_LOG_RECONCILIATION_SQL),
    "late_records_by_partition": (coverage.late_records_by_partition, coverage_sql.LATE_RECORDS_BY_PARTITION_SQL),
    "log_record_quality": (coverage.log_record_quality, coverage_sql.LOG_RECORD_QUALITY_SQL),
}

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_dir):
    root = f"{data_dir}/{request.param}"
    if not os.path.isdir(root):
        pytest.skip(f"{root} is not available")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql_definition(spark, dataset, name):
    root, con = dataset
    job, sql = CASES[name]
    got = job(spark, root)
    expected = con.sql(sql).df()
    assert got.columns == list(expected.columns)
    assert spark_rows(got) == normalised(expected)
