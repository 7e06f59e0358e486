"""Relations that must hold between the results, on the stored tables."""

import pytest
from pyspark.sql import functions as F

from paxflow.plans import board, flow
from paxflow.sources import tables as stored
from tests.helpers import as_set


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def totals(spark, root):
    return {k: v for k, v in as_set(flow.total_passengers(spark, root))}


def test_country_rows_and_day_rows_add_up_to_the_totals(spark, root):
    expected = totals(spark, root)
    arrivals = flow.arrivals_by_country(spark, root).agg(F.sum("passengers")).first()[0]
    departures = flow.departures_by_country(spark, root).agg(F.sum("passengers")).first()[0]
    assert {"total-arrivals": arrivals, "total-departures": departures} == expected
    daily = {d: v for d, v in as_set(flow.daily_passengers(spark, root).groupBy("direction").agg(F.sum("passengers")))}
    assert {"total-arrivals": daily["arrival"], "total-departures": daily["departure"]} == expected
    net = flow.net_flow_by_country(spark, root).agg(F.sum("net")).first()[0]
    assert net == expected["total-arrivals"] - expected["total-departures"]


def test_known_and_missing_flights_add_up_to_the_finished_flights(spark, root):
    finished = {d: n for d, n in as_set(flow.emit_on_window_close(spark, root).groupBy("direction").count())}
    split = as_set(flow.split_by_capacity(spark, root))
    for direction, count in finished.items():
        assert sum(n for d, _, n in split if d == direction) == count
    type_counts = flow.aircraft_type_counts(spark, root).agg(F.sum("flights")).first()[0]
    assert type_counts == sum(n for _, branch, n in split if branch == "known")


def test_fetching_a_board_again_in_the_same_window_changes_nothing(spark, root, scratch):
    polls = stored.read_table(spark, root, "board_polls")
    last = polls.groupBy("direction").agg(F.max_by("poll_id", F.struct("polled_at", "poll_id")).alias("poll_id"))
    offset = polls.agg(F.max("poll_id")).first()[0] + 1
    again = polls.join(last, ["direction", "poll_id"]).select(
        (F.col("poll_id") + offset).alias("poll_id"),
        "direction",
        (F.col("polled_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("polled_at"),
        "http_status",
        "body",
    )
    copy = f"{scratch}/tables"
    for name in ("airports", "capacity_log"):
        stored.read_table(spark, root, name).write.parquet(stored.table_path(copy, name))
    polls.unionByName(again).write.parquet(stored.table_path(copy, "board_polls"))
    assert as_set(board.board_to_passenger_totals(spark, copy)) == as_set(board.board_to_passenger_totals(spark, root))
