"""Day windows over publish time, late-record rejection, last-wins dedup and emission
of closed windows.

A board is polled many times while a flight is on it, so every flight is published
many times. The log is cut into tumbling windows of publish time (``record_ts``, never
the flight time); within one window the last record in log order of a flight key is
the flight. Log order is ``seq`` within a ``source_partition``; a key always lives in
one partition.

Each (direction, source partition) is a clock. Replaying a partition in ``seq`` order,
the stream time of a record is the largest publish time of the records before it. A
record is late, and dropped, when its window already ended at that stream time; a
window is closed, and its flights final, once the partition's stream time reaches its
end. The newest window of a partition therefore stays open until a later record comes.

Two plans compute this at scale:

* ``window_clock`` summarises each partition per window (first ``seq``, last publish
  time). Because windows are aligned, "some earlier record reached my window's end" is
  "some record of a later window has a smaller seq than mine", so acceptance and
  closing need only that small summary, joined back by broadcast. No per-record scan.
* ``replay_clock`` yields the stream time of every record. It is a prefix maximum,
  computed as a two-level scan: seq ranges ("blocks") of similar size per partition,
  cut at sampled quantiles, the running maximum inside each block, plus the maximum of
  all earlier blocks. A hot partition simply gets more blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.operators.joins import bounded_broadcast

CLOCK_KEYS = ["direction", "source_partition"]
FLIGHT_KEYS = ["direction", "flight_key", "window_start"]
PAYLOAD = ["seq", "number", "aircraft_type", "country", "remote_iata", "flight_ts", "record_ts"]


def with_day_window(records: DataFrame, window: str = "24 hours", ts: str = "record_ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``ts``.

    ``F.window`` aligns windows to the epoch, so day windows start at UTC midnight in
    any session time zone.
    """
    return (
        records.withColumn("_window", F.window(ts, window))
        .withColumn("window_start", F.col("_window.start"))
        .withColumn("window_end", F.col("_window.end"))
        .drop("_window")
    )


def window_clock(records_w: DataFrame, max_rows: int) -> DataFrame:
    """Per direction, source partition and window: what acceptance and closing need.

    Columns: direction, source_partition, window_start, later_first_seq (smallest seq
    of any record in a later window of the partition; a record with a larger seq is
    late), partition_time (largest publish time of the partition; windows ending at
    or before it are closed). The table has one row per partition and day, so it is
    broadcast once its size is checked.
    """
    summary = records_w.groupBy(*CLOCK_KEYS, "window_start").agg(
        F.min("seq").alias("first_seq"), F.max("record_ts").alias("last_ts")
    )
    per_partition = Window.partitionBy(*CLOCK_KEYS)
    later = per_partition.orderBy("window_start").rowsBetween(1, Window.unboundedFollowing)
    clock = summary.select(
        *CLOCK_KEYS,
        "window_start",
        F.min("first_seq").over(later).alias("later_first_seq"),
        F.max("last_ts").over(per_partition).alias("partition_time"),
    )
    return bounded_broadcast(clock, max_rows)


def accepted_condition() -> Column:
    """True unless a record of a later window was appended before this one."""
    return F.col("later_first_seq").isNull() | (F.col("seq") < F.col("later_first_seq"))


def closed_condition() -> Column:
    """True once the partition's stream time reached the end of the window."""
    return F.col("window_end") <= F.col("partition_time")


def with_window_clock(records_w: DataFrame, max_rows: int) -> DataFrame:
    """Attach ``accepted`` and ``closed`` flags to windowed records."""
    clock = window_clock(records_w, max_rows)
    return (
        records_w.join(clock, [*CLOCK_KEYS, "window_start"], "inner")
        .withColumn("accepted", accepted_condition())
        .withColumn("closed", closed_condition())
    )


def last_in_log_order(records: DataFrame, keys=FLIGHT_KEYS, payload=PAYLOAD) -> DataFrame:
    """Per key, the values of the record with the greatest ``seq``.

    ``max_by`` aggregates partially before the shuffle, so a key seen thousands of
    times (a hot flight number) reaches its reducer as one row per map task. Identical
    redelivered copies tie on seq and carry the same values, so either may win.
    """
    fields = [c for c in payload if c != "seq"]
    last = records.groupBy(*keys).agg(
        F.max_by(F.struct(*fields), "seq").alias("_last"), F.max("seq").alias("seq")
    )
    return last.select(*keys, *[F.col(c) if c == "seq" else F.col(f"_last.{c}") for c in payload])


def finished_flights(
    records: DataFrame,
    max_rows: int,
    window: str = "24 hours",
    closed_only: bool = True,
    drop_late: bool = True,
    payload=PAYLOAD,
) -> DataFrame:
    """The flights the pipeline publishes: per direction, flight key and day window,
    the last accepted record in log order, for closed windows only.

    ``records`` is the canonical record bag; redelivered copies may be present.
    ``closed_only=False`` also returns provisional flights of windows still open;
    ``drop_late=False`` skips the rejection of late records. ``payload`` names the
    columns carried from the winning record (always with ``seq``); consumers that only
    aggregate pass fewer, which shrinks the shuffle and lets the scan skip columns.
    """
    flagged = with_window_clock(with_day_window(records, window), max_rows)
    if drop_late:
        flagged = flagged.filter("accepted")
    if closed_only:
        flagged = flagged.filter("closed")
    return last_in_log_order(flagged, FLIGHT_KEYS, payload)


# Sampled seq values per block when cutting a log partition into blocks.
SAMPLES_PER_BLOCK = 64


def block_of(cuts: str, seq: str, steps: int) -> Column:
    """Index of the block holding ``seq``: how many of the sorted ``cuts`` are <= it,
    found by a binary search of ``steps`` halvings."""
    return F.expr(
        f"""aggregate(sequence(1, {steps}), named_struct('lo', 0, 'hi', size({cuts})),
            (acc, i) -> IF(acc.lo < acc.hi,
                IF(element_at({cuts}, CAST((acc.lo + acc.hi) div 2 AS INT) + 1) <= {seq},
                   named_struct('lo', CAST((acc.lo + acc.hi) div 2 AS INT) + 1, 'hi', acc.hi),
                   named_struct('lo', acc.lo, 'hi', CAST((acc.lo + acc.hi) div 2 AS INT))),
                acc),
            acc -> acc.lo)"""
    )


def seq_blocks(records_w: DataFrame, max_rows: int, rows_per_block: int) -> tuple[DataFrame | None, int]:
    """Cut points that split each log partition into seq ranges of about
    ``rows_per_block`` records, and the largest number of blocks of any partition.

    The cuts are quantiles of a sample of each partition's seq values (about
    ``SAMPLES_PER_BLOCK`` per block), so blocks hold similar numbers of records however
    the seq values are spread, as Spark's range partitioner does. A partition of one block
    has no cuts. Returns (None, 1)
    when every partition fits in one block.
    """
    counts = bounded_broadcast(records_w.groupBy(*CLOCK_KEYS).agg(F.count(F.lit(1)).alias("_n")), max_rows)
    largest = counts.agg(F.max("_n")).first()[0] or 0
    most_blocks = max(1, -(-largest // rows_per_block))
    if most_blocks == 1:
        return None, 1
    fraction = min(1.0, SAMPLES_PER_BLOCK / rows_per_block)
    sample = records_w.select(*CLOCK_KEYS, "seq").sample(fraction=fraction, seed=17)
    blocks = F.expr(f"greatest(1, CAST(ceil(_n / {rows_per_block}) AS INT))")
    cuts = (
        sample.groupBy(*CLOCK_KEYS)
        .agg(F.sort_array(F.collect_list("seq")).alias("_sorted"))
        .join(counts, CLOCK_KEYS)
        .withColumn("_blocks", blocks)
        .select(
            *CLOCK_KEYS,
            F.expr(
                "IF(_blocks = 1, slice(_sorted, 1, 0), transform(sequence(1, greatest(_blocks - 1, 1)), "
                "k -> element_at(_sorted, CAST(k * size(_sorted) div greatest(_blocks, 2) AS INT) + 1)))"
            ).alias("_cuts"),
        )
    )
    return bounded_broadcast(cuts, max_rows), most_blocks


def replay_clock(records_w: DataFrame, max_rows: int, rows_per_block: int = 4_000_000) -> DataFrame:
    """One row per distinct record with its ``stream_time`` and ``accepted`` flag.

    stream_time is the largest publish time among records of the same direction and
    source partition with a smaller seq (null for the first record). It is computed as
    a blocked prefix maximum so that no task holds much more than ``rows_per_block``
    records of a partition, however hot the partition is:

    1. per partition, sampled cut points that split its seq range into blocks of
       similar size (``seq_blocks``);
    2. per block, the largest publish time, and over the (small) block table the
       maximum of all earlier blocks;
    3. per block, the running maximum over strictly smaller seq, combined with (2).

    Redelivered copies (identical rows) are collapsed first by a distinct with map-side
    partial aggregation, so even a record delivered a huge number of times reaches the
    blocked window as one row; block maxima need no distinct (copies do not change a
    maximum), and copies share seq and therefore block.
    """
    cuts, most_blocks = seq_blocks(records_w, max_rows, rows_per_block)
    distinct = records_w.distinct()
    if cuts is None:
        # Every partition fits in one block: nothing is carried between blocks.
        blocked = distinct.withColumn("_block", F.lit(0)).withColumn("_carried", F.lit(None).cast("timestamp"))
    else:
        steps = max(1, most_blocks.bit_length() + 1)

        def with_block(df: DataFrame) -> DataFrame:
            return (
                df.join(cuts, CLOCK_KEYS, "left")
                .withColumn("_block", F.coalesce(block_of("_cuts", "seq", steps), F.lit(0)))
                .drop("_cuts")
            )

        earlier_blocks = Window.partitionBy(*CLOCK_KEYS).orderBy("_block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        carried = (
            with_block(records_w)
            .groupBy(*CLOCK_KEYS, "_block")
            .agg(F.max("record_ts").alias("_block_time"))
            .select(*CLOCK_KEYS, "_block", F.max("_block_time").over(earlier_blocks).alias("_carried"))
        )
        blocked = with_block(distinct).join(bounded_broadcast(carried, max_rows), [*CLOCK_KEYS, "_block"], "inner")

    in_block = Window.partitionBy(*CLOCK_KEYS, "_block")
    before = in_block.orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    replayed = (
        blocked.withColumn("_local", F.max("record_ts").over(before))
        .withColumn("stream_time", F.greatest("_carried", "_local"))
        .withColumn(
            "accepted",
            F.col("stream_time").isNull() | (F.col("window_end") > F.col("stream_time")),
        )
    )
    return replayed.drop("_block", "_carried", "_local")
