"""Alignment of two tokenizers over a corpus: which of their tokens cover the same text.

Both tokenizers cut a text into tokens, each a run of bytes. Two tokens are linked where
their bytes overlap. Where tokens of both end at the same byte, the text falls into groups
that can be translated one by one. The count of a pair of ids says how many links of the
whole corpus hold it; the pairs with the highest count are a dictionary between vocabularies.

Texts are handled in blocks, as Arrow tables:

1. The token lists of a block are flattened, with each token's document beside it. Running
   sums of token lengths, begun anew for each document, are the places where tokens end.
2. A full hash join of both tokenizers' tokens on (document, end) yields one row for each place
   where a token ends, and each row is one link: the tokens that end there or next.
3. The links of a block are counted by pair. Spark adds the counts up, finds the best pair of
   every id, and sends each block only the counts of its own pairs. A pair occurs once in a
   block, however frequent it is, so no key is much heavier than others.

Defined results for odd input: a text that is null or empty, or that a tokenizer doesn't give
back byte by byte, has no tokens and only zeros; repeated rows count again; an empty table
gives an empty result. A very long text is a block of its own. Other columns play no part.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paxflow.llm.encoding import PieceEncoder, byte_values
from paxflow.llm.tables import RunTables

BLOCK_CHARS = 500_000
CACHED_PIECES = 200_000
SPACE_MARK = "▁"
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class ByteLevel:
    """Tokens of a byte-level BPE tokenizer; a space is put before each text."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        values = byte_values()
        tokens = [tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size())]
        self.tokens = [bytes(values[c] for c in token) if all(c in values for c in token) else b"" for token in tokens]
        self._encoder = PieceEncoder(path, CACHED_PIECES)

    def encode(self, texts: list[str]) -> list[bytes]:
        return list(self._encoder.encode(" " + text for text in texts))


class Pieces(dict):
    """Tokens of a SentencePiece model that puts a space before each text.

    No piece holds a space after another character, so words are encoded apart from each
    other, and each word only once.
    """

    def __init__(self, path: str):
        super().__init__()
        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())]
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            raise ValueError(f"{path} has pieces that go beyond a word")
        self._space = self._model.piece_to_id(SPACE_MARK)
        self.tokens = [self._bytes(k, piece) for k, piece in enumerate(pieces)]

    def _bytes(self, number: int, piece: str) -> bytes:
        if self._model.is_control(number) or self._model.is_unknown(number):
            return b""
        if self._model.is_byte(number):
            return bytes([int(_BYTE_PIECE.fullmatch(piece)[1], 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    def __missing__(self, word: str) -> bytes:
        # The model adds the first space itself, but gives nothing at all for an empty text.
        ids = self._model.encode(word[1:], num_threads=1) if word != " " else [self._space]
        self[word] = encoded = array("I", ids).tobytes()
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        encoded = []
        for text in texts:
            if len(self) > CACHED_PIECES:
                self.clear()
            encoded.append(b"".join(map(self.__getitem__, re.findall(" +[^ ]*", " " + text))))
        return encoded


class Side:
    """One tokenizer's vocabulary as Arrow arrays."""

    def __init__(self, tokenizer: ByteLevel | Pieces, group_end: str):
        self.encode = tokenizer.encode
        self.bytes = pa.array(tokenizer.tokens, pa.binary())
        self.lengths = pa.array([len(token) for token in tokenizer.tokens], pa.int64())
        # How a token is written down: inside its group, and as the last one of its side.
        self.labels = [f"{k}{mark}" for k in range(len(tokenizer.tokens)) for mark in (",", group_end)]

    def whole(self, ids: list[bytes], texts: list[bytes]) -> list[bool]:
        """Which texts their tokens give back byte by byte."""
        joined = self.bytes.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
        ends = np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1) if len(joined) else np.zeros(1, np.int32)
        data = memoryview(joined.buffers()[2] or b"").cast("B")
        edges = ends[np.cumsum([0, *(len(i) // 4 for i in ids)])].tolist()
        return [data[a:b] == text for a, b, text in zip(edges, edges[1:], texts)]

    def ends(self, ids: list[bytes], name: str) -> pa.Table:
        """(at, <name>): the place where each token ends, document and byte in one number."""
        offsets = np.cumsum([0, *(len(i) // 4 for i in ids)])
        tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<u4")))
        flat, document = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
        ends = pc.cumulative_sum(self.lengths.take(flat))
        before = pa.array(np.append(0, ends.to_numpy())[offsets[:-1]])
        within = pc.subtract(ends, before.take(document))
        return pa.table({"at": pc.add(pc.shift_left(document.cast(pa.int64()), 32), within), name: flat})


@lru_cache(maxsize=1)
def _sides(byte_level_path: str, pieces_path: str) -> tuple[Side, Side, pa.Array]:
    """The worker's tokenizers, and the labels of both vocabularies."""
    first, second = Side(ByteLevel(byte_level_path), "|"), Side(Pieces(pieces_path), ";")
    return first, second, pa.array(first.labels + second.labels, pa.binary())


def _group_digests(links: pa.Table, common: np.ndarray, documents: int, sides: tuple[Side, Side, pa.Array]) -> list[str]:
    """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    group = np.cumsum(common) - common
    codes, groups, owners = [], [], []
    for side, name in enumerate(("first", "second")):
        ends = links.column(f"{name}_ends").to_numpy()
        ids = links.column(name).to_numpy()[ends].astype(np.int64)
        codes.append(2 * ids + common[ends] + side * len(sides[0].labels))
        groups.append(2 * group[ends] + side)
        owners.append(links.column("document").to_numpy()[ends])
    order = np.argsort(np.concatenate(groups), kind="stable")  # two sorted runs, merged
    written = sides[2].take(pa.array(np.concatenate(codes)[order]))
    if not len(written):
        return [""] * documents
    counts = np.bincount(np.concatenate(owners), minlength=documents)
    edges = np.frombuffer(written.buffers()[1], np.int32, len(written) + 1)[np.cumsum(np.append(0, counts))].tolist()
    data = memoryview(written.buffers()[2])
    return [hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(edges, edges[1:])]


def aligned_block(names: pa.Array, texts: list[str | None], sides: tuple[Side, Side, pa.Array]) -> dict[str, pa.Array]:
    """The alignment of a block of texts: columns of one row for each document, and its pairs.

    ``links`` holds the number of each link's pair among the block's pairs, documents in order.
    """
    texts = [text or "" for text in texts]
    spaced = [f" {text}".encode() for text in texts]
    ids = [side.encode(texts) for side in sides[:2]]
    whole = [a and b and text != "" for a, b, text in zip(*(side.whole(i, spaced) for side, i in zip(sides, ids)), texts)]
    first, second = ([i if good else b"" for i, good in zip(side, whole)] for side in ids)

    tokens = sides[0].ends(first, "first").join(
        sides[1].ends(second, "second"), "at", join_type="full outer", use_threads=False
    ).sort_by("at")
    ends = {f"{name}_ends": pc.is_valid(tokens.column(name)).combine_chunks() for name in ("first", "second")}
    links = pa.table(
        {
            "document": pc.shift_right(tokens.column("at"), 32),
            "first": pc.fill_null_backward(tokens.column("first").combine_chunks()),
            "second": pc.fill_null_backward(tokens.column("second").combine_chunks()),
            **ends,
        }
    )
    common = (ends["first_ends"].to_numpy(zero_copy_only=False) & ends["second_ends"].to_numpy(zero_copy_only=False)).astype(np.int64)
    both = pc.bit_wise_or(pc.shift_left(links.column("first").cast(pa.int64()), 32), links.column("second").cast(pa.int64()))
    pair = both.combine_chunks().dictionary_encode()
    counted = pa.table({"pair": pair.indices}).group_by("pair", use_threads=False).aggregate([("pair", "count")]).sort_by("pair")
    document = links.column("document").to_numpy()
    per_document = {
        "doc_id": names,
        "n_a": np.array([len(i) // 4 for i in first]),
        "n_b": np.array([len(i) // 4 for i in second]),
        "n_groups": np.bincount(document, common, len(texts)).astype(np.int64),
        "n_links": np.bincount(document, minlength=len(texts)),
        "groups_sha256": _group_digests(links, common, len(texts), sides),
    }
    return {
        **per_document,
        "links": pair.indices.to_numpy(),
        "a": pc.shift_right(pair.dictionary, 32),
        "b": pc.bit_wise_and(pair.dictionary, (1 << 32) - 1),
        "n": counted.column("pair_count").combine_chunks(),
    }


DOCUMENT_COLUMNS = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}
PAIR_COLUMNS = {"a": pa.int64(), "b": pa.int64(), "n": pa.int64()}
_BLOCK_SCHEMA = (
    "block long, links binary, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, "
    "n_links array<long>, groups_sha256 array<string>, a array<long>, b array<long>, n array<long>"
)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``BLOCK_CHARS`` characters each."""
    begin, size = 0, 0
    for row, length in enumerate(pc.fill_null(pc.utf8_length(texts), 0).to_pylist()):
        if size and size + length > BLOCK_CHARS:
            yield begin, row
            begin, size = row, 0
        size += length
    if begin < len(texts):
        yield begin, len(texts)


def align_tokens(documents: DataFrame, byte_level_path: str, pieces_path: str, run: RunTables) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document.

    a are the tokens of the byte-level tokenizer, b those of the SentencePiece model.
    ``n_best`` counts the links whose pair is the most frequent one of its b id in the corpus
    (ties included), and ``count_sum`` adds up the corpus-wide counts of all links.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(byte_level_path, pieces_path)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            names, texts = batch.column("doc_id"), batch.column("text")
            for begin, end in _blocks(texts):
                found = aligned_block(names.slice(begin, end - begin), texts.slice(begin, end - begin).to_pylist(), sides)
                # Bytes of equal weight side by side: most pair numbers are small, and zeros take no space.
                links = found["links"].astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
                lists = [pa.array([found[name]], pa.list_(kind)) for name, kind in (DOCUMENT_COLUMNS | PAIR_COLUMNS).items()]
                columns = [pa.array([number], pa.int64()), pa.array([links], pa.binary()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["block", "links", *DOCUMENT_COLUMNS, *PAIR_COLUMNS])
                number += 1

    blocks = run.save("blocks", documents.select("doc_id", "text").mapInArrow(align, _BLOCK_SCHEMA))
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "n")).alias("number", "pair")).select(
        "block", "number", "pair.*"
    )
    counts = run.save("pair-counts", pairs.groupBy("a", "b").agg(F.sum("n").alias("count")))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    # A block's counts are no more than its links, which its size bounds.
    answers = pairs.join(judged, ["a", "b"]).groupBy("block").agg(
        F.collect_list(F.struct("number", "count", "best")).alias("counts")
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                documents = {name: batch.column(name)[row].values for name in DOCUMENT_COLUMNS}
                links = np.frombuffer(batch.column("links")[row].as_py(), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
                of_document = np.repeat(np.arange(len(documents["doc_id"])), documents["n_links"].to_numpy())
                answer = batch.column("counts")[row].values
                counts, best = np.zeros((2, 0 if answer is None else len(answer)), np.int64)
                if len(links):
                    number, count, is_best = answer.flatten()
                    counts[number.to_numpy()] = count.to_numpy()
                    best[number.to_numpy()] = is_best.to_numpy(zero_copy_only=False)
                sums = np.zeros((2, len(documents["doc_id"])), np.int64)
                np.add.at(sums[0], of_document, best[links])
                np.add.at(sums[1], of_document, counts[links])
                yield pa.RecordBatch.from_arrays(
                    [*documents.values(), pa.array(sums[0]), pa.array(sums[1])], [*documents, "n_best", "count_sum"]
                )

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    summed = blocks.select("block", "links", *DOCUMENT_COLUMNS).join(answers, "block", "left").drop("block").mapInArrow(add_up, schema)
    return summed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
