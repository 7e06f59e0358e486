"""The physical plan of the estimate keeps the shape it is designed for."""

import contextlib
import io
import os

from paxflow.plans import coverage, flow
from tests.helpers import as_set


def formatted_plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_estimate_broadcasts_its_lookups_and_prunes_log_columns(spark, data_dir):
    plan = formatted_plan(flow.passengers_by_direction_country(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    log_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "aircraftType" in line]
    assert log_scans, plan
    for line in log_scans:
        # Only type and far-end country ride along to the last-wins shuffle.
        assert "arrivalTime" not in line and "departureTime" not in line
        assert "number" not in line


def test_last_wins_combines_map_side_before_its_shuffle(spark, data_dir):
    plan = formatted_plan(flow.emit_on_window_close(spark, f"{data_dir}/sf0.001"))
    # Partial aggregation is what keeps a hot flight key from landing whole in one task.
    assert "partial_max_by" in plan


def test_backfill_gain_reads_the_flights_once(spark, data_dir):
    plan = formatted_plan(flow.backfill_gain(spark, f"{data_dir}/sf0.001"))
    log_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "aircraftType" in line]
    assert len(log_scans) == 2  # one scan of each log


def test_one_direction_reads_one_log(spark, data_dir, scratch):
    for table in ("arrival_log", "capacity_log"):
        os.symlink(f"{data_dir}/sf0.001/{table}.parquet", f"{scratch}/{table}.parquet")
    alone = flow.arrivals_by_country(spark, scratch)
    assert as_set(alone) == as_set(flow.arrivals_by_country(spark, f"{data_dir}/sf0.001"))


def test_copies_are_removed_over_the_columns_in_use(spark, data_dir):
    for job in (flow.drop_late_records, flow.tumbling_day_window, coverage.late_records_by_partition):
        plan = formatted_plan(job(spark, f"{data_dir}/sf0.001"))
        log_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "record_ts" in line]
        assert log_scans
        assert not any("aircraftType" in line or "arrivalTime" in line for line in log_scans)
