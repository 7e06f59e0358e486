"""Day windows, late records, last-wins dedup and closing: small cases and a
brute-force replay of random logs with late records, copies and hot partitions."""

import datetime as dt
import random

from paxflow.config import DEFAULT_SETTINGS
from paxflow.operators import aggregates as agg
from paxflow.operators.capacity import capacity_join
from paxflow.operators.windows import block_of, finished_flights, replay_clock, seq_blocks, with_day_window
from tests.helpers import as_set, capacities, records, ts

CAPS = {"B738": 162, "A319": 140}


def passengers(spark, rows, caps=CAPS, **kwargs):
    flights = finished_flights(records(spark, rows), 1000, **kwargs)
    enriched = capacity_join(flights, capacities(spark, caps), 1000)
    return as_set(agg.total_passengers(agg.flow_summary(enriched), DEFAULT_SETTINGS))


SENTINEL = dict(number="ZZ 0", aircraft_type="ZZZZ", record_ts=ts("2024-01-05 00:00:00"))


def test_last_in_log_order_wins_even_with_an_earlier_timestamp(spark):
    rows = [
        dict(seq=1, aircraft_type="B738", record_ts=ts("2024-01-01 10:00")),
        dict(seq=2, aircraft_type="A319", record_ts=ts("2024-01-01 09:00")),
        dict(seq=3, **SENTINEL),
    ]
    assert passengers(spark, rows) == {("total-arrivals", 140)}


def test_dedup_happens_before_the_capacity_split(spark):
    rows = [
        dict(seq=1, aircraft_type="B738", record_ts=ts("2024-01-01 10:00")),
        dict(seq=2, aircraft_type="XXXX", record_ts=ts("2024-01-01 11:00")),
        dict(seq=3, **SENTINEL),
    ]
    flights = finished_flights(records(spark, rows), 1000)
    enriched = capacity_join(flights, capacities(spark, CAPS), 1000)
    summary = agg.flow_summary(enriched)
    assert as_set(agg.total_passengers(summary, DEFAULT_SETTINGS)) == set()
    assert as_set(agg.missing_types(summary)) == {("XXXX",)}


def test_midnight_splits_one_key_into_two_flights(spark):
    rows = [
        dict(seq=1, record_ts=ts("2024-01-01 23:59:59")),
        dict(seq=2, record_ts=ts("2024-01-02 00:00:00")),
        dict(seq=3, **SENTINEL),
    ]
    assert passengers(spark, rows) == {("total-arrivals", 324)}


def test_newest_window_stays_open_until_a_later_record(spark):
    rows = [dict(seq=1, record_ts=ts("2024-01-01 10:00"))]
    assert passengers(spark, rows) == set()
    assert passengers(spark, rows, closed_only=False) == {("total-arrivals", 162)}


def test_a_record_exactly_at_the_window_end_closes_it(spark):
    rows = [dict(seq=1, record_ts=ts("2024-01-01 10:00")), dict(seq=2, number="X", aircraft_type="ZZZZ", record_ts=ts("2024-01-02 00:00:00"))]
    assert passengers(spark, rows) == {("total-arrivals", 162)}


def test_each_direction_keeps_its_own_clock(spark):
    rows = [
        dict(seq=1, direction="arrival", record_ts=ts("2024-01-01 10:00")),
        dict(seq=2, direction="arrival", **SENTINEL),
        dict(seq=1, direction="departure", record_ts=ts("2024-01-01 10:00")),
    ]
    assert passengers(spark, rows) == {("total-arrivals", 162)}


def test_a_record_of_a_closed_window_is_dropped_as_late(spark):
    rows = [
        dict(seq=1, number="A 1", record_ts=ts("2024-01-02 10:00")),
        dict(seq=2, number="B 2", aircraft_type="A319", record_ts=ts("2024-01-01 10:00")),
        dict(seq=3, **SENTINEL),
    ]
    assert passengers(spark, rows) == {("total-arrivals", 162)}
    assert passengers(spark, rows, drop_late=False) == {("total-arrivals", 302)}


def test_one_number_in_both_directions_counts_twice(spark):
    rows = [
        dict(seq=1, direction="arrival", record_ts=ts("2024-01-01 10:00")),
        dict(seq=2, direction="arrival", **SENTINEL),
        dict(seq=1, direction="departure", record_ts=ts("2024-01-01 11:00")),
        dict(seq=2, direction="departure", **SENTINEL),
    ]
    flights = finished_flights(records(spark, rows), 1000)
    enriched = capacity_join(flights, capacities(spark, CAPS), 1000)
    assert as_set(agg.aircraft_type_counts(agg.flow_summary(enriched))) == {("B738", 2)}


def test_capacity_zero_is_known_and_large_sums_do_not_wrap(spark):
    rows = [
        dict(seq=1, number="F 1", aircraft_type="FRTR", record_ts=ts("2024-01-01 10:00")),
        dict(seq=2, number="H 1", aircraft_type="HUGE", record_ts=ts("2024-01-01 11:00")),
        dict(seq=3, number="H 2", aircraft_type="HUGE", record_ts=ts("2024-01-01 12:00")),
        dict(seq=4, **SENTINEL),
    ]
    caps = {"FRTR": 0, "HUGE": 2_000_000_000}
    flights = finished_flights(records(spark, rows), 1000)
    enriched = capacity_join(flights, capacities(spark, caps), 1000)
    summary = agg.flow_summary(enriched)
    assert as_set(agg.total_passengers(summary, DEFAULT_SETTINGS)) == {("total-arrivals", 4_000_000_000)}
    assert ("FRTR", 1) in as_set(agg.aircraft_type_counts(summary))
    assert ("FRTR",) not in as_set(agg.missing_types(summary))


def test_no_flights_give_no_rows(spark):
    empty = records(spark, [dict(seq=1, record_ts=ts("2024-01-01 10:00"))]).limit(0)
    flights = finished_flights(empty, 1000)
    enriched = capacity_join(flights, capacities(spark, CAPS), 1000)
    assert agg.total_passengers(agg.flow_summary(enriched), DEFAULT_SETTINGS).count() == 0


def random_log(seed, partitions=3, n=400):
    """A made-up log: per partition, seq increases while publish time mostly does too;
    some records are hours or days late, a few are delivered twice, and partition 0
    holds most of the rows."""
    rng = random.Random(seed)
    rows = []
    for p in range(partitions):
        clock = ts("2024-03-01 00:00")
        count = n * 3 if p == 0 else n // 2
        seq = 1000 * p
        for _ in range(count):
            seq += rng.randint(1, 5)
            clock += dt.timedelta(minutes=rng.randint(0, 40))
            stamp = clock - dt.timedelta(hours=rng.randint(1, 50)) if rng.random() < 0.05 else clock
            row = dict(seq=seq, source_partition=p, number=f"P{p} {rng.randint(0, 30)}", record_ts=stamp,
                       aircraft_type=rng.choice(["B738", "A319", "ZZZZ"]))
            rows.append(row)
            if rng.random() < 0.03:
                rows.append(dict(row))
    return rows


def brute_force(rows):
    """Replay each partition in seq order, record by record."""
    day = dt.timedelta(days=1)
    out = {}
    by_part = {}
    for r in rows:
        by_part.setdefault(r["source_partition"], {})[r["seq"]] = r
    for p, recs in by_part.items():
        clock = None
        for seq in sorted(recs):
            r = recs[seq]
            start = r["record_ts"].replace(hour=0, minute=0, second=0, microsecond=0)
            end = start + day
            accepted = clock is None or end > clock
            out[(p, seq)] = (clock, accepted, start, end)
            clock = r["record_ts"] if clock is None else max(clock, r["record_ts"])
    return out


def test_blocked_replay_matches_a_record_by_record_replay(spark):
    rows = random_log(7)
    expected = brute_force(rows)
    for rows_per_block in (7, 50, 10_000):
        replayed = replay_clock(with_day_window(records(spark, rows)), 1000, rows_per_block=rows_per_block)
        got = {
            (r["source_partition"], r["seq"]): (
                r["stream_time"].astimezone(dt.timezone.utc) if r["stream_time"] else None,
                r["accepted"],
            )
            for r in replayed.collect()
        }
        assert got == {k: (v[0], v[1]) for k, v in expected.items()}


def test_finished_flights_match_a_record_by_record_replay(spark):
    rows = random_log(11)
    replay = brute_force(rows)
    last = {}
    part_time = {}
    for r in rows:
        p = r["source_partition"]
        part_time[p] = max(part_time.get(p, r["record_ts"]), r["record_ts"])
    for r in rows:
        clock, accepted, start, end = replay[(r["source_partition"], r["seq"])]
        if not accepted or end > part_time[r["source_partition"]]:
            continue
        key = (r["number"], start)
        if key not in last or last[key]["seq"] < r["seq"]:
            last[key] = r
    expected = {(k[0], k[1], v["seq"], v["aircraft_type"]) for k, v in last.items()}
    flights = finished_flights(records(spark, rows), 1000)
    got = {(r["flight_key"], r["window_start"].astimezone(dt.timezone.utc), r["seq"], r["aircraft_type"]) for r in flights.collect()}
    assert got == expected


def test_results_do_not_depend_on_broadcasting_the_lookups(spark):
    """With a bound of zero rows no lookup is broadcast: every join shuffles instead."""
    rows = random_log(5)
    recs = records(spark, rows)
    caps = capacities(spark, {"B738": 162, "A319": 140})
    broadcast = capacity_join(finished_flights(recs, 1000), caps, 1000)
    shuffled = capacity_join(finished_flights(recs, 0), caps, 0)
    assert as_set(shuffled) == as_set(broadcast)
    replayed = replay_clock(with_day_window(recs), 0, rows_per_block=25)
    assert as_set(replayed, "source_partition", "seq", "accepted") == as_set(
        replay_clock(with_day_window(recs), 1000, rows_per_block=25), "source_partition", "seq", "accepted"
    )


def test_blocks_stay_balanced_when_seq_values_cluster(spark):
    """Made-up log partition: 90 % of the seq values sit in a narrow burst."""
    rng = random.Random(3)
    seqs = sorted({rng.randint(0, 10**12) for _ in range(200)} | {5 * 10**11 + i for i in range(1800)})
    rows = [dict(seq=s, source_partition=0, record_ts=ts("2024-03-01 00:00")) for s in seqs]
    windowed = with_day_window(records(spark, rows))
    cuts, most = seq_blocks(windowed, 1000, rows_per_block=200)
    assert most == 10
    steps = most.bit_length() + 1
    sizes = (
        windowed.join(cuts, ["direction", "source_partition"])
        .withColumn("block", block_of("_cuts", "seq", steps))
        .groupBy("block")
        .count()
        .collect()
    )
    assert len(sizes) >= 8
    assert max(r["count"] for r in sizes) <= 2 * 200
