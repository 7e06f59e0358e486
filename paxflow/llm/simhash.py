"""Near-duplicate documents by SimHash, searched with BK-trees.

A document's fingerprint has a bit for each of the 64 bits of its shingles' hashes: 1 if
over half of the hashes have it. Documents whose fingerprints differ in few bits are
linked, and linked documents form a group.

Links are found without comparing all fingerprints: the 64 bits are cut into
``radius + 2`` blocks, and two fingerprints within the radius agree on two blocks at
least. So fingerprints are dealt into shards by every pair of blocks; each shard holds a
BK-tree, whose children are keyed by their Hamming distance to the parent, and a lookup
follows only the edges that the radius allows. Equal fingerprints are merged before, so a
text with a million copies enters the trees once.

Defined results for odd input: a null text or one without words has fingerprint zero,
which links like any other; a text with fewer words than a shingle is one shingle;
repeated rows fall into one group; a row with a null id gets the group's smallest id, or
null where the group has no id at all. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxflow.llm.graph import connected_components
from paxflow.llm.tables import RunTables

BITS = 64
HASH_SEED = 42
SLICE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: max(0, len(words) - shingle_words)] + 1).tolist()]
    stops = ends[shingle_words - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(stops), SLICE):
        pairs = zip(starts[k : k + SLICE], stops[k : k + SLICE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in pairs], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.nonzero(2 * ones > len(stops))[0].tolist())


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Column of fingerprints, as signed 64-bit integers."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        prints = [fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(prints, dtype=np.uint64).view(np.int64))

    return compute(text)


class BKTree:
    """Fingerprints under edges keyed by Hamming distance."""

    def __init__(self) -> None:
        self._values: list[int] = []
        self._children: list[dict[int, int]] = []

    def add(self, value: int, radius: int) -> list[int]:
        """Insert ``value``; return the numbers of the earlier members within ``radius``."""
        near: list[int] = []
        values, children = self._values, self._children
        todo = [0] if values else []
        while todo:
            node = todo.pop()
            distance = (values[node] ^ value).bit_count()
            if distance <= radius:
                near.append(node)
            todo += [child for d, child in children[node].items() if abs(d - distance) <= radius]
        number, node = len(values), 0
        values.append(value)
        children.append({})
        while number:
            edges = children[node]
            distance = (values[node] ^ value).bit_count()
            if distance not in edges:
                edges[distance] = number
                break
            node = edges[distance]
        return near


def _linked(members: Iterator[tuple[int, int]], radius: int) -> Iterator[tuple[int, int]]:
    """For (value, id) pairs of one shard: each id with the id that stands for its group."""
    tree, ids, above = BKTree(), [], []

    def top(k: int) -> int:
        while above[k] != k:
            above[k] = above[above[k]]
            k = above[k]
        return k

    for value, name in members:
        number = len(ids)
        ids.append(name)
        above.append(number)
        for other in tree.add(value, radius):
            above[top(other)] = number
    for k, name in enumerate(ids):
        if ids[top(k)] != name:
            yield name, ids[top(k)]


def _shard_keys(value: Column, radius: int) -> Column:
    """The bits of every pair of blocks, each tagged with the number of its pair."""
    cuts = [BITS * k // (radius + 2) for k in range(radius + 3)]
    blocks = [F.shiftrightunsigned(value, lo).bitwiseAND((1 << (hi - lo)) - 1) for lo, hi in zip(cuts, cuts[1:])]
    return F.array(*[F.struct(F.lit(k).alias("pair"), a.alias("x"), b.alias("y")) for k, (a, b) in enumerate(combinations(blocks, 2))])


def similar_fingerprints(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` (id, value) within ``radius`` bits.

    Each shard returns at most one link per member, enough to join what belongs together.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        found: list[tuple[int, int]] = []
        for _, shard in groupby(rows(), key=lambda row: row[:3]):
            found += _linked(((value % (1 << BITS), name) for *_, value, name in shard), radius)
            if len(found) >= SLICE:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    dealt = nodes.select(F.explode(_shard_keys(F.col("value"), radius)).alias("shard"), "value", "id").select("shard.*", "value", "id")
    return dealt.repartition("pair", "x", "y").sortWithinPartitions("pair", "x", "y").mapInArrow(search, "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, run: RunTables, radius: int = 2, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, value (signed fingerprint), component_id (smallest id of its group)."""
    prints = run.save(
        "fingerprints", documents.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("value"))
    )
    nodes = prints.groupBy("value").agg(F.min("doc_id").alias("id"))
    links = similar_fingerprints(nodes.where("id is not null"), radius)
    roots = connected_components(links, run)
    groups = nodes.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("value").alias("group_value"), F.coalesce("root", "id").alias("component_id")
    )
    return prints.join(groups, F.col("value") == F.col("group_value")).select("doc_id", "value", "component_id")
