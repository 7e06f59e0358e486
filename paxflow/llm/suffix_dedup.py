"""Removal of long repeated strings, by blockwise suffix sorting with a difference cover.

A string of ``length`` bytes is repeated if it starts at two places of the corpus; every
byte covered by a repeated string is removed. Strings never cross documents.

1. Anchors. Every string has an anchor: the place inside it whose ``GRAM`` bytes have the
   lowest hash. Equal strings have equal anchors at equal distances, so strings whose
   anchor occurs only once in the corpus are not repeated. This leaves the stretches of
   text around repeated anchors.
2. Suffix buckets. Equal stretches are merged and counted, and stretches are dealt out by
   their anchor, so all copies of a string lie in one bucket. A task sorts its buckets one
   block at a time, which bounds its memory: suffixes are compared by their first ``COVER``
   bytes, and longer ties are resolved by ranks computed before for the suffixes at a
   difference cover's residues. Any two suffixes reach such ranked places after the same
   number of bytes, fewer than ``COVER``.
   An anchor that is very frequent, like one in a common phrase, would make one huge bucket.
   Its stretches are cut into ``HOT_PARTS`` by the distance between string and anchor, and each
   part goes to a bucket named by all the bytes that its strings share, far more than the
   anchor. What still exceeds a block is first dealt out by the strings' hashes, so that only
   strings with an equal hash are sorted together.
3. Neighbours in sorted order that agree on ``length`` bytes are repeated strings. Their
   places go back to the documents, where the bytes are cut out.

Defined results for odd input: a null text is an empty one; texts shorter than ``length``
lose nothing; repeated rows are copies of each other; other columns play no part.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.llm.hashing import SpanHashes, runs
from paxflow.llm.tables import RunTables

GRAM = 32
COVER = 40
BLOCK_BYTES = 2_000_000
FLUSH_ROWS = 50_000
#: Anchors that occur more often have their stretches cut into so many parts.
HOT_ANCHOR = 1_000
HOT_PARTS = 4


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes: hash, place, first and last start they serve."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    grams = SpanHashes(data).windows(GRAM) * np.uint64(0xD6E8FEB86659FD93)
    # The upper half of each hash, above its place: of equal hashes the leftmost is the lowest.
    lowest = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    window, width = length - GRAM + 1, 1
    while width < window:  # minima of windows twice as wide
        step = min(width, window - width)
        lowest = np.minimum(lowest[step:], lowest[:-step])
        width += step
    place = lowest.astype(np.uint32)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    last = np.append(first[1:], len(place)) - 1
    return grams[place[first]].view(np.int64), place[first].astype(np.int64), first, last


@lru_cache(maxsize=4)
def difference_cover(modulus: int) -> tuple[np.ndarray, np.ndarray]:
    """Residues whose differences cover all of 0..modulus-1, and the steps that they allow.

    ``steps[i, j]`` is the smallest number of places after which suffixes at residues i and
    j both stand on a residue of the cover.
    """
    cover, missing = [0, 1], set(range(2, modulus - 1))
    while missing:
        gain = lambda r: len(missing & {(r - c) % modulus for c in cover} | missing & {(c - r) % modulus for c in cover})
        cover.append(max((r for r in range(modulus) if r not in cover), key=gain))
        missing -= {(a - b) % modulus for a in cover for b in cover}
    member = np.zeros(2 * modulus, bool)
    member[cover] = member[np.array(cover) + modulus] = True
    steps = np.zeros((modulus, modulus), np.int64)
    for i in range(modulus):
        for j in range(modulus):
            steps[i, j] = next(d for d in range(modulus) if member[i + d] and member[j + d])
    return np.array(sorted(cover)), steps


def _order_of_numbers(numbers: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 2**32, by their halves, as NumPy sorts 16-bit numbers in linear time."""
    order = np.argsort(numbers.astype(np.uint16), kind="stable")
    return order[np.argsort((numbers[order] >> 16).astype(np.uint16), kind="stable")]


class SuffixBlock:
    """A block of text whose suffixes are sorted by their first ``length`` bytes."""

    def __init__(self, text: np.ndarray, stops: np.ndarray, length: int):
        """``stops[i]`` is the end of the stretch that place i belongs to."""
        if length < 2 * COVER:
            raise ValueError(f"strings of {length} bytes are too short, {2 * COVER} is the least")
        self._length = length
        # Ranks stand for strings of whole covers, as only those lead from residue to residue.
        self._ranked = (length - COVER) // COVER * COVER
        padded = np.concatenate((text, np.zeros(length + 8, np.uint8))).astype(np.uint64)
        words = padded[: len(text) + length].copy()
        for k in range(1, 8):
            words = (words << np.uint64(8)) | padded[k : len(text) + length + k]
        self._words = words
        self._stops = stops
        self._ranks: np.ndarray | None = None

    def _classes(self, places: np.ndarray, groups: np.ndarray, offsets: range) -> tuple[np.ndarray, np.ndarray]:
        """``places`` in sorted order by group, then by the 8-byte words at ``offsets``; and new group numbers.

        Groups of a single place are left out as soon as they arise.
        """
        for offset in offsets:
            if not len(places):
                break
            words = self._words[places + offset]
            order = np.argsort(words)
            order = order[_order_of_numbers(groups[order])]
            places, groups, words = places[order], groups[order], words[order]
            new = np.ones(len(places), bool)
            new[1:] = (words[1:] != words[:-1]) | (groups[1:] != groups[:-1])
            groups = np.cumsum(new)
            tied = ~new
            tied[:-1] |= ~new[1:]
            places, groups = places[tied], groups[tied]
        return places, groups

    def _rank_cover(self) -> np.ndarray:
        """Ranks of the strings of ``_ranked`` bytes at the cover's residues, by place."""
        cover, _ = difference_cover(COVER)
        everywhere = np.arange(len(self._stops))
        sampled = everywhere[np.isin(everywhere % COVER, cover)]
        ranks = np.zeros(len(self._words) + self._length, np.int64)
        keys = np.zeros(len(sampled), np.int64)
        for offset in range(0, COVER, 8):
            _, word = np.unique(self._words[sampled + offset], return_inverse=True)
            _, keys = np.unique(keys * (len(sampled) + 1) + word, return_inverse=True)
        ranks[sampled] = keys + 1
        known = COVER
        while known < self._ranked:  # ranks of longer strings from two shorter ones
            step = min(known, self._ranked - known)
            _, keys = np.unique(ranks[sampled] * (len(sampled) + 2) + ranks[sampled + step], return_inverse=True)
            ranks[sampled] = keys + 1
            known += step
        return ranks

    def _compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for suffixes that agree on their first ``COVER`` bytes."""
        if self._ranks is None:
            self._ranks = self._rank_cover()
        step = difference_cover(COVER)[1][a % COVER, b % COVER]
        result = np.sign(self._ranks[a + step] - self._ranks[b + step])
        for offset in (*range(self._ranked, self._length - 8, 8), self._length - 8):
            tied = np.flatnonzero(result == 0)
            x, y = self._words[a[tied] + offset], self._words[b[tied] + offset]
            result[tied] = (x > y).astype(np.int64) - (x < y)
        return result

    def repeated(self, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Which ``starts`` begin a string that starts there at least twice, by weight."""
        found = np.zeros(len(self._stops), bool)
        found[starts[weights > 1]] = True
        places, groups = self._classes(starts, np.zeros(len(starts), np.int64), range(0, COVER, 8))
        # Quicksort of all ties at once: each group is split around its middle suffix.
        while len(places):
            first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
            sizes = np.diff(np.append(first, len(places)))
            pivot = np.repeat(places[first + sizes // 2], sizes)
            side = self._compare(places, pivot)
            equal = side == 0
            alone = np.repeat(np.add.reduceat(equal, first) == 1, sizes)
            found[places[equal & ~alone]] = True
            places, groups, side = places[~equal], groups[~equal], side[~equal]
            order = np.argsort(groups * 2 + (side > 0))
            places, groups = places[order], (groups * 2 + (side > 0))[order]
            tied = np.zeros(len(places), bool)
            tied[1:] = groups[1:] == groups[:-1]
            tied[:-1] |= tied[1:]
            places = places[tied]
            groups = np.unique(groups[tied], return_inverse=True)[1]
        return found[starts]


def _runs_by_stretch(
    rows: list[tuple[int, int, int, bytes]], repeated: np.ndarray, edges: np.ndarray
) -> Iterator[tuple[int, int, bytes]]:
    """(key, second key, runs of repeated starts) of each stretch that has any; its starts begin at its edge."""
    ends_here = repeated & np.append(~repeated[1:], True)
    ends_here[edges[1:] - 1] = repeated[edges[1:] - 1]
    begins_here = repeated & np.append(True, ~repeated[:-1])
    begins_here[edges] = repeated[edges]
    begins, ends = np.flatnonzero(begins_here), np.flatnonzero(ends_here) + 1
    first = np.searchsorted(begins, np.append(edges, len(repeated)))
    offsets = np.repeat(edges, np.diff(first))
    spans = np.stack((begins - offsets, ends - offsets), axis=1).astype("<i4").tobytes()
    for row, begin, end in zip(rows, (first[:-1] * 8).tolist(), (first[1:] * 8).tolist()):
        if begin < end:
            yield row[0], row[1], spans[begin:end]


def _sorted_block(rows: list[tuple[int, int, int, bytes]], length: int) -> Iterator[tuple[int, int, bytes]]:
    """For stretches (key, second key, copies, bytes): the repeated starts of each, as runs."""
    sizes = np.array([len(row[3]) for row in rows])
    text = np.frombuffer(b"".join(row[3] for row in rows), np.uint8)
    begins = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    edges = np.cumsum(counts) - counts
    starts = np.arange(counts.sum()) - np.repeat(edges - begins, counts)
    block = SuffixBlock(text, np.repeat(begins + sizes, sizes), length)
    repeated = block.repeated(starts, np.repeat([row[2] for row in rows], counts))
    yield from _runs_by_stretch(rows, repeated, edges)


def _dealt_block(rows: list[tuple[int, int, int, bytes]], length: int) -> Iterator[tuple[int, int, bytes]]:
    """What ``_sorted_block`` finds, for more text than fits a block.

    Equal strings have equal hashes. So strings whose hash is unique are not repeated, and the
    others are sorted a block at a time, in the order of their hashes.
    """
    counts = np.array([len(row[3]) - length + 1 for row in rows])
    edges = np.cumsum(counts) - counts
    hashes = np.concatenate([SpanHashes(np.frombuffer(row[3], np.uint8)).windows(length) for row in rows])
    order = np.argsort(hashes)
    hashes = hashes[order]
    same = hashes[1:] == hashes[:-1]
    shared = np.append(same, False) | np.append(False, same)
    order, hashes = order[shared], hashes[shared]
    firsts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(order) else order
    repeated = np.repeat(np.array([row[2] for row in rows]) > 1, counts)
    at_once, begin = max(2, BLOCK_BYTES // length), 0
    while begin < len(order):
        end = min(begin + at_once, len(order))
        group = firsts[np.searchsorted(firsts, begin, "right") - 1]
        last = firsts[np.searchsorted(firsts, end, "right") - 1]
        if end < len(order) and last > begin:  # a group is only cut where it is longer than a block
            end = last
        chosen = order[begin:end] if group == begin else np.append(order[group], order[begin:end])
        row_of = np.searchsorted(edges, chosen, "right") - 1
        texts = [rows[row][3][start : start + length] for row, start in zip(row_of.tolist(), (chosen - edges[row_of]).tolist())]
        starts = np.arange(len(texts)) * length
        block = SuffixBlock(np.frombuffer(b"".join(texts), np.uint8), np.repeat(starts + length, length), length)
        repeated[chosen] |= block.repeated(starts, np.ones(len(texts), np.int64))
        begin = end
    yield from _runs_by_stretch(rows, repeated, edges)


def _parts(place: int, first: int, last: int, length: int, hot: bool) -> Iterator[tuple[int, int, int, int]]:
    """Cut the starts ``first`` to ``last`` that an anchor serves: (first, last, and the bytes that
    all strings of the part share, from and to). Equal strings fall into the same part."""
    if not hot:
        yield first, last, place, place + GRAM
        return
    farthest = length - GRAM
    cuts = [k * (farthest + 1) // HOT_PARTS for k in range(HOT_PARTS + 1)]
    for nearest, beyond in zip(cuts, cuts[1:]):
        begin, end = max(first, place - beyond + 1), min(last, place - nearest)
        if begin <= end:
            yield begin, end, place - nearest, place - beyond + 1 + length


def _anchor_rows(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, row, place) of every anchor of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, numbers = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                hashes, places, *_ = anchors(np.frombuffer(text or b"", np.uint8), length)
                parts.append((hashes, places))
                numbers.append(len(hashes))
            rows = np.repeat(batch.column("row").to_numpy(), numbers)
            columns = [np.concatenate([part[k] for part in parts]) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), pa.array(rows), pa.array(columns[1].astype(np.int32))], ["anchor", "row", "place"]
            )

    return texts.select("row", "text").mapInArrow(find, "anchor long, row long, place int")


def _stretches(texts: DataFrame, length: int, with_bytes: bool) -> DataFrame:
    """The stretches of text around each repeated anchor, named by a 128-bit digest.

    Without bytes: (row, start, key, key2) of every stretch. With bytes: (bucket, key,
    key2, copies, bytes), equal stretches of a task merged, so that a text with a million
    copies is sent once by each task.
    """
    schema = "bucket long, key long, key2 long, copies long, bytes binary" if with_bytes else "row long, start int, key long, key2 long"
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [(name, types[kind]) for name, kind in (field.split() for field in schema.split(", "))]

    def filled(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields]
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, copies, rows = {}, Counter(), []
        for batch in batches:
            columns = (batch.column("row"), batch.column("text").cast(pa.binary()), batch.column("places"))
            for row, text, wanted in zip(*(column.to_pylist() for column in columns)):
                text = text or b""
                _, places, first, last = anchors(np.frombuffer(text, np.uint8), length)
                chosen = np.searchsorted(places, [found["place"] for found in wanted])
                for found, place, begin, end in zip(wanted, *(x[chosen].tolist() for x in (places, first, last))):
                    for start, stop, common, common_end in _parts(place, begin, end, length, found["hot"]):
                        part = text[start : stop + length]
                        key = struct.unpack("<qq", xxhash.xxh3_128_digest(part, seed=place - start))
                        if with_bytes:
                            bucket = xxhash.xxh3_64_intdigest(text[common:common_end], seed=place - common) - (1 << 63)
                            parts[key] = (bucket, part)
                            copies[key] += 1
                        else:
                            rows.append((row, start, *key))
                if len(rows) > FLUSH_ROWS:
                    yield filled(rows)
                    rows = []
                if len(copies) > FLUSH_ROWS:
                    yield filled([(bucket, *key, copies[key], part) for key, (bucket, part) in parts.items()])
                    parts, copies = {}, Counter()
        if copies:
            rows = [(bucket, *key, copies[key], part) for key, (bucket, part) in parts.items()]
        if rows:
            yield filled(rows)

    return texts.mapInArrow(cut, schema)


def _repeated_starts(stretches: DataFrame, length: int) -> DataFrame:
    """(key, key2, runs): the repeated starts in each distinct stretch, bucket by bucket."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[list[list]]:
            rows, size, latest = [], 0, None
            for batch in batches:
                for bucket, *row in zip(*(column.to_pylist() for column in batch.columns)):
                    if bucket == latest and rows[-1][:2] == row[:2]:  # the same stretch from another task
                        rows[-1][2] += row[2]
                        continue
                    if size > BLOCK_BYTES and bucket != latest:  # a block holds whole buckets
                        yield rows
                        rows, size = [], 0
                    rows.append(row)
                    size += len(row[3])
                    latest = bucket
            if rows:
                yield rows

        for rows in blocks():
            large = sum(len(row[3]) for row in rows) > 4 * BLOCK_BYTES
            found = list((_dealt_block if large else _sorted_block)(rows, length))
            if found:
                kinds = (pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], ["key", "key2", "runs"])

    dealt = stretches.repartition("bucket").sortWithinPartitions("bucket", "key", "key2")
    return dealt.mapInArrow(sort, "key long, key2 long, runs binary")


def repeated_spans(documents: DataFrame, run: RunTables, length: int = 200) -> DataFrame:
    """``documents`` (row, text) with ``repeats``: starts and runs of repeated strings, or null.

    ``row`` must identify the rows and stay the same when the table is read again. The
    texts are dealt out by row once; all joins below share that exchange.
    """
    found = run.save("anchors", _anchor_rows(documents, length))
    # Stored, so that the join deals out both sides itself and can split a frequent anchor.
    repeated = run.save("repeated-anchors", found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    wanted = F.struct("place", (F.col("n") > HOT_ANCHOR).alias("hot"))
    places = run.save("places", found.join(repeated, "anchor").groupBy("row").agg(F.collect_list(wanted).alias("places")))
    suspects = documents.join(places, "row")
    starts = _repeated_starts(_stretches(suspects, length, with_bytes=True), length)
    spans = (
        _stretches(suspects, length, with_bytes=False)
        .join(starts, ["key", "key2"])
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "runs")).alias("repeats"))
    )
    return documents.join(spans, "row", "left")


def cut_out(text: bytes, repeats: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """The text without its repeated strings, the bytes removed, and in how many runs."""
    if not repeats:
        return text, 0, 0
    spans = np.frombuffer(b"".join([repeat["runs"] for repeat in repeats]), "<i4").reshape(-1, 2)
    spans = spans + np.repeat([repeat["start"] for repeat in repeats], [len(repeat["runs"]) // 8 for repeat in repeats])[:, None]
    size = len(text) + 1
    change = np.bincount(spans[:, 0], minlength=size) - np.bincount(spans[:, 1] + length - 1, minlength=size)
    removed = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
    return kept, len(text) - len(kept), len(runs(removed)[0])


def without_repeats(spans: DataFrame, length: int = 200) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` to repeated spans."""

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = [
            cut_out(text or b"", repeat, length)
            for text, repeat in zip(texts.cast(pa.binary()).to_pylist(), repeats.to_pylist())
        ]
        kinds = (pa.binary(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["kept", "n_removed", "n_spans"])

    return spans.withColumn("cut", cut("text", "repeats"))
