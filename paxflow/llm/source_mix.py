"""Mixing sources to target weights by balanced sampling with the cube method.

Sources share the size of the whole corpus by weight. No source is repeated more than
``most_copies`` times: what it can't take goes to the others, again by weight. A document
of a source is then taken ``target / source size`` times: the whole part always, the
fraction as a probability of one more copy.

The cube method turns the fractions into yes or no. It looks at three documents at a time
and moves their probabilities along the one direction that changes neither the words nor
the documents expected from the three, until one of them is 0 or 1. So the totals of a
source stay at their targets while its documents are settled one by one, in one pass that
remembers at most two of them.

A source is dealt into cells of bounded size, settled side by side. The two documents that
each cell leaves open meet in larger cells, until two a source are left: a landing problem
of four outcomes, where the one nearest to the totals is taken.

Every choice follows from ids and sizes, so a rerun takes the same documents, however the
work is split. Defined results for odd input: a null or empty text has size 0 and nothing is
taken of it; null is a source of its own, the last one; repeated rows are documents of their
own; an empty table gives an empty result. Other columns play no part.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.llm.tables import RunTables

CELL_ROWS = 10_000
SETTLED = 1e-9


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(text.split()) if text else 0 for text in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return count(text)


def source_targets(sized: DataFrame, most_copies: int = 3, weights: int = 3) -> DataFrame:
    """(source, source_number, source_size, source_rows, target), one row per source.

    Sources weigh 1 to ``weights`` in turn, in code-point order. The shares are those of
    water poured over all sources: each gets its weight times one common level, or its
    limit where that is less. With the sources in the order in which they reach their limits,
    the level is the greatest of what is left to share for each weight still open.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_level", "source_number")
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    limits = (
        totals.withColumn("source_number", F.row_number().over(by_name))
        .withColumn("weight", (F.col("source_number") - 1) % weights + 1)
        .withColumn("limit", F.col("source_size") * most_copies)
        .withColumn("limit_level", F.col("limit") / F.col("weight"))
    )
    # All sizes less the limits reached before this source.
    unshared = F.sum("source_size").over(everything) - F.sum("limit").over(by_limit) + F.col("limit")
    levels = limits.withColumn("level", unshared / F.sum("weight").over(rest))
    target = F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_number", "source_size", "source_rows", target.alias("target"))


class Flight:
    """Settles documents one after another, keeping the expected words and documents."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.open: list[list] = []  # [row, size, probability] of at most two documents between calls

    def add(self, row: object, size: int, probability: float) -> Iterator[tuple[object, float]]:
        """Take in one document; yield what gets settled, as (row, 0 or 1)."""
        self.open.append([row, size, probability])
        while True:
            for unit in [unit for unit in self.open if not SETTLED < unit[2] < 1 - SETTLED]:
                self.open.remove(unit)
                yield unit[0], float(round(unit[2]))
            if len(self.open) < 3:
                return
            self._move()

    def _move(self) -> None:
        a, b, c = (unit[1] for unit in self.open)
        direction = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        forth = back = float("inf")
        for (_, _, p), d in zip(self.open, direction):
            if d:
                to_one, to_zero = (1 - p) / abs(d), p / abs(d)
                forth, back = min(forth, to_one if d > 0 else to_zero), min(back, to_zero if d > 0 else to_one)
        step = forth if self._random.random() * (forth + back) < back else -back
        for unit, d in zip(self.open, direction):
            unit[2] += step * d


def landed(units: list[list]) -> list[tuple[object, float]]:
    """Settle the last documents of a source: the outcome nearest to the expected totals."""
    def miss(outcome: tuple[int, ...]) -> tuple[float, float]:
        gaps = [x - p for x, (_, _, p) in zip(outcome, units)]
        return abs(sum(gap * unit[1] for gap, unit in zip(gaps, units))), abs(sum(gaps))

    best = min(product((0, 1), repeat=len(units)), key=miss)
    return [(unit[0], float(x)) for unit, x in zip(units, best)]


def _flown(rows: DataFrame, last: bool) -> DataFrame:
    """Settle the rows of each (source_number, cell); only the last flight lands as well."""

    def fly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, flight, carried = None, Flight(0), {}  # rows still open, by their number in the task

        def ended() -> Iterator[tuple[int, float]]:
            yield from landed(flight.open) if last else ((unit[0], unit[2]) for unit in flight.open)

        number = 0
        for batch in batches:
            begin, settled = number, []
            for source, cell, size, probability in zip(
                *(batch.column(name).to_pylist() for name in ("source_number", "cell", "size", "probability"))
            ):
                if (source, cell) != key:
                    settled += ended()
                    key, flight = (source, cell), Flight(source * 1_000_003 + cell)
                settled += flight.add(number, size, probability)
                number += 1
            yield from _results(batch, begin, settled, carried)
            for unit in flight.open:
                if unit[0] >= begin:
                    carried[unit[0]] = batch.slice(unit[0] - begin, 1)
        yield from _results(None, number, list(ended()), carried)

    dealt = rows.repartition("source_number", "cell")
    ordered = dealt.sortWithinPartitions("source_number", "cell", F.desc("size"), "order", "doc_id")
    return ordered.mapInArrow(fly, rows.schema)


def _results(
    batch: pa.RecordBatch | None, begin: int, settled: list[tuple[int, float]], carried: dict[int, pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The rows of ``settled`` with their new probabilities, from this batch or earlier ones."""
    earlier = [(carried.pop(row), p) for row, p in settled if row < begin]
    here = [(row - begin, p) for row, p in settled if row >= begin]
    parts = [(part, [p]) for part, p in earlier]
    if here:
        places, probabilities = zip(*here)
        parts.append((batch.take(pa.array(places, pa.int64())), probabilities))
    for part, probabilities in parts:
        at = part.schema.get_field_index("probability")
        yield part.set_column(at, "probability", pa.array(probabilities, pa.float64()))


def mix_sources(documents: DataFrame, run: RunTables, most_copies: int = 3, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every document.

    ``copies`` is how often the mix takes the document. Texts are only read to be measured.
    """
    sized = run.save("sizes", documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = run.save("targets", source_targets(sized, most_copies)).withColumnRenamed("source", "target_source")
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "source_number", "source_rows",
        F.floor(share).alias("whole"),
        F.xxhash64("doc_id", "size").alias("order"),
        (share - F.floor(share)).alias("probability"),
    )
    largest = targets.agg(F.max("source_rows")).first()[0] or 0
    settled, still_open = [], rows
    cells = F.ceil(F.col("source_rows") / cell_rows)
    for flight in range(64):
        last = largest <= cell_rows
        dealt = still_open.withColumn("cell", F.pmod("order", F.lit(1) if last else F.greatest(cells, F.lit(1))))
        flown = run.save(f"flight-{flight}", _flown(dealt, last)).drop("cell")
        if last:
            settled.append(flown)
            break
        decided = F.col("probability").isin(0.0, 1.0)
        settled.append(flown.where(decided))
        still_open = flown.where(~decided)
        # Each cell leaves two rows at most.
        largest = 2 * -(-largest // cell_rows)
        cells = F.ceil(cells * 2 / cell_rows)
    mixed = settled[0]
    for part in settled[1:]:
        mixed = mixed.unionByName(part)
    copies = (F.col("whole") + F.col("probability")).cast("long")
    return mixed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
