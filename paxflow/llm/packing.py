"""Vector bin packing of documents into training sequences.

A sequence has three limits at once: tokens, segments (pieces of documents in it) and
loss-bearing tokens. Whole runs of ``max_tokens`` are cut off long documents first. What
is left over waits in a pool, and each sequence is filled by the dot-product heuristic: of
the pieces that fit, take the one whose needs point most in the direction of the room that
is left. Where no piece fits, one is cut to fill the gap. A sequence that a limit closes
early is split into lengths that are powers of two, so it needs no padding either.

Every task packs its own partition and keeps a pool of bounded size; nothing is shuffled.

Loss-bearing tokens are the last ones of an example (an answer after its prompt); for
plain text they are all of them.

Defined results for odd input: a null text is an empty one, which has its end token only;
repeated rows and ids are packed like any others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.llm.encoding import piece_encoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
#: Few, as idle workers of earlier stages take turns at packing, and each keeps its own.
CACHED_PIECES = 300_000


@dataclass(frozen=True)
class PackingLimits:
    """``max_tokens`` must be a power of two."""

    max_tokens: int = 1024
    max_segments: int = 128
    max_loss_tokens: int = 1024
    pool: int = 1024


@dataclass
class Piece:
    """Tokens ``start`` to ``stop`` of an example of ``total`` tokens; ``ids`` are theirs alone."""

    doc_id: int | None
    ids: bytes | memoryview = field(repr=False)
    start: int
    stop: int
    total: int
    loss: int

    def needs(self) -> tuple[int, int, int]:
        return self.stop - self.start, 1, max(0, self.stop - max(self.start, self.total - self.loss))

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        """The first ``tokens`` of this piece, and the rest."""
        at = self.start + tokens
        return (
            Piece(self.doc_id, self.ids[: 4 * tokens], self.start, at, self.total, self.loss),
            Piece(self.doc_id, self.ids[4 * tokens :], at, self.stop, self.total, self.loss),
        )


class Packer:
    """Turns a stream of examples into sequences, each a list of pieces."""

    def __init__(self, limits: PackingLimits):
        self._limits = limits
        self._room = np.array([limits.max_tokens, limits.max_segments, limits.max_loss_tokens], np.float64)
        self._pool: list[Piece] = []
        self._needs = np.zeros((3, 2 * limits.pool))  # one row per limit

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        size = self._limits.max_tokens
        piece.ids = memoryview(piece.ids)  # cut without copies
        while piece.stop - piece.start >= size and self._limits.max_loss_tokens >= size:
            whole, piece = piece.cut(size)
            yield [whole]
        if piece.stop > piece.start:
            piece.ids = bytes(piece.ids)  # what waits in the pool must not hold the whole example
            self._keep(piece)
        while len(self._pool) >= self._limits.pool:
            yield from self._fill()

    def finish(self) -> Iterator[list[Piece]]:
        while self._pool:
            yield from self._fill()

    def _keep(self, piece: Piece) -> None:
        if len(self._pool) == self._needs.shape[1]:
            self._needs = np.concatenate((self._needs, np.zeros_like(self._needs)), axis=1)
        self._needs[:, len(self._pool)] = piece.needs()
        self._pool.append(piece)

    def _take(self, k: int) -> Piece:
        piece, last = self._pool[k], self._pool.pop()
        if k < len(self._pool):
            self._pool[k] = last
            self._needs[:, k] = self._needs[:, len(self._pool)]
        return piece

    def _fill(self) -> Iterator[list[Piece]]:
        """One sequence from the pool, or several shorter ones where a limit closes it early."""
        room, sequence = self._room.copy(), []
        while self._pool and room.min() > 0:
            needs = self._needs[:, : len(self._pool)]
            best = None
            # On the last free segment only an exact fill is good: cut the longest piece.
            if room[1] > 1:
                pull = (room / self._room**2) @ needs
                pull[(needs[0] > room[0]) | (needs[2] > room[2])] = -1
                best = int(pull.argmax())
            if best is not None and pull[best] >= 0:
                piece = self._take(best)
            else:
                piece = self._take(int(needs[0].argmax()))
                tokens = int(min(room[0], piece.stop - piece.start, self._loss_bound(piece, int(room[2]))))
                if tokens < piece.stop - piece.start:
                    piece, rest = piece.cut(tokens)
                    self._keep(rest)
            sequence.append(piece)
            room -= piece.needs()
        yield from self._without_padding(sequence)

    @staticmethod
    def _loss_bound(piece: Piece, loss: int) -> int:
        """Most tokens from the piece's start that hold at most ``loss`` loss-bearing ones."""
        return max(piece.start, piece.total - piece.loss) + loss - piece.start

    def _without_padding(self, sequence: list[Piece]) -> Iterator[list[Piece]]:
        left = sum(piece.stop - piece.start for piece in sequence)
        while left:
            want = 1 << (left.bit_length() - 1)
            left -= want
            part: list[Piece] = []
            while want:
                piece = sequence.pop(0)
                if piece.stop - piece.start > want:
                    piece, rest = piece.cut(want)
                    sequence.insert(0, rest)
                want -= piece.stop - piece.start
                part.append(piece)
            yield part


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, limits: PackingLimits = PackingLimits(), loss_tokens: str | None = None
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    ``documents`` has doc_id and text. Each is encoded whole and closed with ``end_id``.
    ``ids_crc32`` covers the piece's ids as little-endian 32-bit integers.

    ``loss_tokens`` names a column with the number of loss-bearing tokens at the end of each
    example, its end token included. Without it, or where it is null, all tokens bear loss.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        packer, end, rows = Packer(limits), np.array([end_id], "<u4").tobytes(), []

        def place(sequences: Iterator[list[Piece]]) -> None:
            nonlocal number
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    length = piece.stop - piece.start
                    rows.append((piece.doc_id, piece.start, length, zlib.crc32(piece.ids), piece.total, number, offset))
                    offset += length
                number += 1

        def placed() -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
            rows.clear()
            return batch

        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))  # one at a time, as they may be long
            encoded = piece_encoder(tokenizer_path, CACHED_PIECES).encode(texts)
            for doc_id, ids, bearing in zip(batch.column("doc_id").to_pylist(), encoded, batch.column("loss").to_pylist()):
                total = len(ids) // 4 + 1
                loss = total if bearing is None else min(max(bearing, 0), total)
                place(packer.add(Piece(doc_id, ids + end, 0, total, total, loss)))
            if rows:
                yield placed()
        place(packer.finish())
        if rows:
            yield placed()

    loss = F.lit(None) if loss_tokens is None else F.col(loss_tokens)
    return documents.select("doc_id", "text", loss.cast("long").alias("loss")).mapInArrow(pack, PIECE_SCHEMA)
