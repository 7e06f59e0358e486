"""Token ids in files of checksummed binary records, with an index for random access.

File format. A file starts with the 4 bytes ``PXTR`` and the bytes per id (2 or 4) as a
32-bit integer. Each document is one record:

    length    8 bytes   bytes of the payload
    checksum  4 bytes   masked CRC-32 of the 8 length bytes
    payload             the document's ids
    checksum  4 bytes   masked CRC-32 of the payload

All numbers are little-endian. Checksums are masked (rotated and shifted by a constant),
so that a checksum stored inside checksummed data does not weaken the check.

Files hold the documents in ascending order of id, and so do the files among themselves.
The index is a table with one row per record: file, offset, length, first token. Only
files named there count: a task that is run again writes a new file, and what a lost
attempt left behind is never read.

Defined results for odd input: a null text is encoded as an empty one; documents with the
same id keep one record each; null ids come first.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from paxflow.llm.encoding import piece_encoder
from paxflow.llm.tables import RunTables

MAGIC = b"PXTR"
INDEX_SCHEMA = "doc_id long, part int, file string, offset long, length long, n_tokens long, first_token long"
BUFFER_BYTES = 1 << 23


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one record; fails if a checksum or the length does not hold."""
    (size,) = struct.unpack_from("<Q", record)
    if masked_crc(record[:8]) != struct.unpack_from("<I", record, 8)[0] or size != len(record) - 16:
        raise ValueError("damaged record: its length does not match its checksum or the index")
    payload = record[12:-4]
    if masked_crc(payload) != struct.unpack_from("<I", record, len(record) - 4)[0]:
        raise ValueError("damaged record: its content does not match its checksum")
    return payload



def write_records(documents: DataFrame, tokenizer_path: str, end_id: int, run: RunTables, wide_ids: bool = False) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into record files; return their index.

    ``wide_ids`` stores 4 bytes per id, which vocabularies over 65,536 entries need. The
    run's folder must be on a store that pyarrow reaches (local, HDFS, S3, GCS).
    """
    folder, width = f"{run.folder}/records", 4 if wide_ids else 2

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        file = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.bin"
        store, path = fs.FileSystem.from_uri(file)
        store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        end = np.array([end_id], "<u4").tobytes()
        out, offset, first = None, 8, 0
        try:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                rows, buffer = [], []
                if out is None:
                    out = store.open_output_stream(path, buffer_size=BUFFER_BYTES)
                    out.write(MAGIC + struct.pack("<I", width))
                for name, tokens in zip(ids, piece_encoder(tokenizer_path).encode(batch.column("text").to_pylist())):
                    wide = np.frombuffer(tokens + end, "<u4")
                    if width == 2 and int(wide.max()) > 0xFFFF:
                        raise ValueError("token ids over 65,535 need wide_ids=True")
                    record = frame(wide.astype(f"<u{width}").tobytes())
                    out.write(record)
                    rows.append((name, part, file, offset, len(record), len(wide), first))
                    offset += len(record)
                    first += len(wide)
                if rows:
                    kinds = (pa.int64(), pa.int32(), pa.string(), *[pa.int64()] * 4)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                        ["doc_id", "part", "file", "offset", "length", "n_tokens", "first_token"],
                    )
        finally:
            if out is not None:
                out.close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return run.save("index", ordered.mapInArrow(write, INDEX_SCHEMA))


def corpus_starts(index: DataFrame) -> DataFrame:
    """``index`` with ``start``: the tokens of all documents before each record.

    Files are summed up first; there is one row per file, so that table is small whatever
    the number of documents.
    """
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"))
    return index.join(F.broadcast(files), "file").withColumn("start", F.col("file_start") + F.col("first_token"))


def read_records(index: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of the records that ``index`` names, in any order.

    ``ids`` are little-endian 32-bit integers. Needs the columns of ``corpus_starts``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source, width = None, None, 0
        for batch in batches:
            tokens = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    store, path = fs.FileSystem.from_uri(file)
                    name, source = file, store.open_input_file(path)
                    head = source.read_at(8, 0)
                    if head[:4] != MAGIC:
                        raise ValueError(f"{file} is not a token record file")
                    (width,) = struct.unpack_from("<I", head, 4)
                tokens.append(np.frombuffer(unframe(source.read_at(length, offset)), f"<u{width}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(tokens, pa.binary())], ["doc_id", "start", "ids"]
            )

    columns = index.select("doc_id", "start", "file", "offset", "length")
    return columns.mapInArrow(read, "doc_id long, start long, ids binary")
