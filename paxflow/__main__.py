"""Run one paxflow job over a folder of tables and write or show its result.

    spark-submit --py-files paxflow.zip --conf spark.checkpoint.dir=hdfs:///shared/ckpt \\
        paxflow/__main__.py passenger_flow_batch /data/flights --out /data/out/passenger_flow

    python -m paxflow net_flow_by_country /data/flights --show 20
"""

from __future__ import annotations

import argparse

from paxflow.plans import board, board_publish, coverage, flow, recovery, results
from paxflow.session import build_session
from paxflow.streaming import jobs as streaming
from paxflow.streaming import live

JOBS = {
    "passenger_flow_batch": flow.passenger_flow_batch,
    "publish_passenger_flow": results.passenger_flow_batch_job,
    "arrivals_by_country": flow.arrivals_by_country,
    "departures_by_country": flow.departures_by_country,
    "total_passengers": flow.total_passengers,
    "aircraft_type_counts": flow.aircraft_type_counts,
    "missing_types": flow.missing_types_distinct,
    "missing_types_by_flights": flow.missing_types_by_flights,
    "net_flow_by_country": flow.net_flow_by_country,
    "daily_passengers": flow.daily_passengers,
    "flown_passengers": flow.flown_passengers,
    "results_history": results.results_history,
    "outage_recovery": recovery.outage_recovery,
    "open_window_preview": flow.open_window_preview,
    "double_counted_flights": flow.double_counted_flights,
    "backfill_gain": flow.backfill_gain,
    "finished_flights": flow.emit_on_window_close,
    "late_records": flow.drop_late_records,
    "flight_key_check": flow.flight_key_check,
    "capacity_table": flow.current_capacities,
    "capacity_coverage_daily": coverage.capacity_coverage_daily,
    "board_log_reconciliation": coverage.board_log_reconciliation,
    "late_records_by_partition": coverage.late_records_by_partition,
    "log_record_quality": coverage.log_record_quality,
    "board_poll_health": board.board_poll_health,
    "board_to_passenger_totals": board.board_to_passenger_totals,
    "arrival_records": board.arrival_records,
    "departure_records": board.departure_records,
    "arrival_board_ingest": board_publish.arrival_board_ingest,
    "departure_board_ingest": board_publish.departure_board_ingest,
    "board_rejects": board_publish.board_rejects,
    "capacity_history": results.capacity_history,
    "missing_types_cleanup": results.missing_types_cleanup,
    "live_board_estimate": live.live_board_estimate,
    "passenger_flow_streaming": streaming.passenger_flow_streaming,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paxflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the stored tables (<name>.parquet)")
    parser.add_argument("--out", help="write the result here as Parquet (the folder must not exist)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = build_session(f"paxflow-{args.job}")
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
