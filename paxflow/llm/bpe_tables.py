"""Byte-level BPE as queries over token tables, run by DuckDB inside each Spark task.

Encoding: a text is split by a pattern, and every piece becomes rows of (stretch, position,
token), one for each byte at first. A query joins neighbouring tokens with the merge table,
the pairs of the lowest rank are contracted, and the query runs again over what is left,
until no piece has a pair. Only the latest tokens are stored.

No merge can make a pair of a lower rank, and what happens further away than the longest
token can't reach a pair before its turn. So long pieces are looked at in stretches, and all
pairs that are the lowest in their surroundings are contracted at once. In a run of pairs
that overlap, like those of one repeated letter, that is every second one from the first.
The result is that of one contraction at a time, leftmost first, in far fewer steps.

Decoding: ids join the vocabulary, and an ordered aggregate puts each text together.

Each worker keeps the ids of the pieces it has met, so only new pieces are queried.

Defined results for odd input: a null text is an empty one and has no ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from paxflow.llm.encoding import groups_of

#: How texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bounds of a worker's memory: remembered pieces, characters looked at together, bytes merged together.
CACHED_PIECES = 1_000_000
GROUP_CHARS = 2_000_000
MERGE_BYTES = 500_000
DATABASE_MEMORY = "200MB"

#: Stands for the rank of two tokens that don't merge.
NO_PAIR = 2**31 - 1

#: Every way to put a token together from two others.
MERGES_SQL = """
CREATE TABLE merges AS
SELECT a.id AS first, b.id AS second, whole.id AS merged
FROM (SELECT id, token, unnest(range(1, octet_length(token))) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS a ON a.token = array_slice(whole.token, 1, whole.cut)
JOIN vocabulary AS b ON b.token = array_slice(whole.token, whole.cut + 1, octet_length(whole.token))
"""

#: What each of ``tokens(stretch, position, id)`` makes with the next one. Stretches of one piece
#: have consecutive numbers, and a number is left out between pieces. Positions number the bytes
#: of all pieces in one sequence, so neighbours are found without sorting piece by piece.
PAIRS_SQL = f"""
SELECT stretch, position, id, coalesce(merged, {NO_PAIR}) AS merged
FROM (
    SELECT *, lead(id) OVER by_position AS next, lead(stretch) OVER by_position AS next_stretch
    FROM tokens WINDOW by_position AS (ORDER BY position)
)
LEFT JOIN merges ON first = id AND second = next AND next_stretch <= stretch + 1
ORDER BY position
"""

DECODE_SQL = """
SELECT text, list(token ORDER BY position) AS tokens
FROM ids JOIN vocabulary USING (id)
GROUP BY text
"""


def contracted(stretch: np.ndarray, merged: np.ndarray) -> np.ndarray:
    """Which pairs to contract: those of the lowest rank in their stretch and the two beside it.

    Overlapping pairs of a run make the same token. Where the first of a run has to wait for
    a lower one, so does the whole run, as it may begin elsewhere by then.
    """
    starts = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1]))
    within = np.minimum.reduceat(merged, starts)
    beside = np.where(np.diff(stretch[starts]) == 1, [within[:-1], within[1:]], NO_PAIR)
    around = within.copy()
    around[1:] = np.minimum(around[1:], beside[0])
    around[:-1] = np.minimum(around[:-1], beside[1])
    lowest = (merged == np.repeat(around, np.diff(starts, append=len(merged)))) & (merged != NO_PAIR)
    number = np.arange(len(merged))
    first = np.maximum.accumulate(np.where(np.append(True, merged[1:] != merged[:-1]), number, 0))
    return lowest & lowest[first] & ((number - first) % 2 == 0)


class TableBpe:
    """One worker's DuckDB tables for a vocabulary, and its cache of encoded pieces."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_path, "rb") as lines:
            ranks = [line.split() for line in lines if line.strip()]
        tokens, ids = [base64.b64decode(token) for token, _ in ranks], [int(rank) for _, rank in ranks]
        self._whole = dict(zip(tokens, ids))
        self._byte_ids = np.array([self._whole[bytes([b])] for b in range(256)], np.int32)
        self._pattern = regex.compile(pattern)
        self._known: dict[str, bytes] = {}
        self._stretch = 2 * max(map(len, tokens))
        # DuckDB makes this folder when a query outgrows the memory, and removes it again.
        spill = os.path.join(tempfile.gettempdir(), f"bpe-tables-{uuid.uuid4().hex}")
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": DATABASE_MEMORY, "temp_directory": spill})
        loaded = pa.table({"id": pa.array(ids, pa.int32()), "token": pa.array(tokens, pa.binary())})
        self._db.register("loaded", loaded)
        self._db.execute("CREATE TABLE vocabulary AS SELECT * FROM loaded")
        self._db.unregister("loaded")
        self._db.execute(MERGES_SQL)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        for group in groups_of(texts, GROUP_CHARS):
            pieces = [self._pattern.findall(text) for text in group]
            known = self._known
            if len(known) > CACHED_PIECES:  # keep what is in use
                self._known = known = {piece: known[piece] for text in pieces for piece in text if piece in known}
            self._learn(list({piece for text in pieces for piece in text if piece not in known}))
            for text in pieces:
                yield b"".join(map(known.__getitem__, text))

    def _learn(self, pieces: list[str], bytes_at_once: int = MERGE_BYTES) -> None:
        merging: list[tuple[str, bytes]] = []
        waiting = 0
        for piece in pieces:
            data = piece.encode()
            if data in self._whole:  # a piece that is a token as it stands is not merged
                self._known[piece] = self._whole[data].to_bytes(4, "little")
                continue
            merging.append((piece, data))
            waiting += len(data)
            if waiting >= bytes_at_once:
                self._merge(merging)
                merging, waiting = [], 0
        if merging:
            self._merge(merging)

    def _merge(self, pieces: list[tuple[str, bytes]]) -> None:
        sizes = np.array([len(data) for _, data in pieces])
        ends = np.cumsum(sizes)
        piece_of = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        position = np.arange(ends[-1], dtype=np.int32)
        within = (position - np.repeat(ends - sizes, sizes)) // self._stretch
        first_stretch = np.cumsum((sizes - 1) // self._stretch + 2)
        stretch = (first_stretch[piece_of] - (sizes[piece_of] - 1) // self._stretch + within).astype(np.int32)
        ids = self._byte_ids[np.frombuffer(b"".join(data for _, data in pieces), np.uint8)]
        merged_ids = np.full(len(ids), -1, np.int32)
        while len(ids):
            self._db.register("tokens", pa.table({"stretch": stretch, "position": position, "id": ids}))
            found = self._db.sql(PAIRS_SQL).to_arrow_table()
            self._db.unregister("tokens")
            stretch, position, ids, merged = (column.to_numpy() for column in found.columns)
            unfinished = np.zeros(len(pieces), bool)
            unfinished[piece_of[position[merged != NO_PAIR]]] = True
            going_on = unfinished[piece_of[position]]
            merged_ids[position[~going_on]] = ids[~going_on]
            taken = contracted(stretch, merged)
            ids = np.where(taken, merged, ids)
            going_on[1:] &= ~taken[:-1]
            stretch, position, ids = stretch[going_on], position[going_on], ids[going_on]
        left = merged_ids >= 0
        stops = np.cumsum(np.bincount(piece_of[left], minlength=len(pieces))).tolist()
        values, begin = merged_ids[left].astype("<u4"), 0
        for (piece, _), stop in zip(pieces, stops):
            self._known[piece] = values[begin:stop].tobytes()
            begin = stop

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        sizes = np.array([len(ids) // 4 for ids in encoded], np.int64)
        rows = pa.table(
            {
                "text": np.repeat(np.arange(len(encoded), dtype=np.int32), sizes),
                "position": np.arange(sizes.sum(), dtype=np.int32),
                "id": np.frombuffer(b"".join(encoded), "<i4"),
            }
        )
        self._db.register("ids", rows)
        found = self._db.sql(DECODE_SQL).to_arrow_table()
        self._db.unregister("ids")
        decoded = [b""] * len(encoded)
        for batch in found.to_batches():
            # A text's tokens lie side by side in the column's buffer: one slice is the text.
            lists = batch.column("tokens")
            tokens = lists.flatten()
            data = tokens.buffers()[2].to_pybytes()
            starts = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1, 4 * tokens.offset)
            edges = starts[np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))].tolist()
            for number, begin, end in zip(batch.column("text").to_pylist(), edges, edges[1:]):
                decoded[number] = data[begin:end]
        return decoded


@lru_cache(maxsize=1)
def table_bpe(ranks_path: str, pattern: str) -> TableBpe:
    """The worker's tables for a vocabulary."""
    return TableBpe(ranks_path, pattern)


def encode_and_decode(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids, ids_sha256, decoded) of every document.

    ``ids`` are little-endian 32-bit integers, ``ids_sha256`` is the digest of their decimal
    forms, joined by commas.
    """

    def digest(ids: bytes) -> str:
        return hashlib.sha256(",".join(map(str, np.frombuffer(ids, "<u4").tolist())).encode()).hexdigest()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = table_bpe(ranks_path, pattern)
        for batch in batches:
            start, names = 0, batch.column("doc_id")
            for group in groups_of((text.as_py() for text in batch.column("text")), GROUP_CHARS):
                ids = list(bpe.encode(group))
                columns = [
                    names.slice(start, len(group)),
                    pa.array(ids, pa.binary()),
                    pa.array(map(digest, ids), pa.string()),
                    pa.array(bpe.decode(ids), pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "ids_sha256", "decoded"])
                start += len(group)

    return documents.select("doc_id", "text").mapInArrow(convert, "doc_id long, ids binary, ids_sha256 string, decoded binary")
