"""Language-model scores from a lattice of subword segmentations.

The model generates a text as a sequence of pieces of an existing subword vocabulary. A
word can be cut into pieces in many ways; its probability is the sum over all of them,
found by a forward recursion over the word's characters in log space. A document's
probability is the product over its words and one end mark.

Piece probabilities come from the training documents: words are counted, and each
distinct word hands its count to the pieces that the vocabulary's own segmentation gives.

Next to it stands a plain word model with add-one smoothing. Both models' values are
computed once for each distinct word and then added up over the documents. Frequent words
(over 1 in ``frequent_words`` training tokens, so there are at most that many) are looked
up in a broadcast table; all others are joined.

Defined results for odd input: a null text is an empty one, which is its end mark only;
characters outside the vocabulary are spelled in bytes; repeated rows are scored one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import fsum, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paxflow.llm.tables import RunTables

WORD_START = "▁"
SMOOTHING = 0.1
GROUP_BYTES = 8_000_000


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def _words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or b"").lower().split()


class SegmentationLattice:
    """Log10 probabilities of words under piece probabilities."""

    def __init__(self, model_path: str, log_probabilities: np.ndarray):
        vocabulary = _vocabulary(model_path)
        self._pieces: dict[str, float] = {}
        self._bytes = [0.0] * 256
        for number, value in enumerate(log_probabilities[: vocabulary.vocab_size()].tolist()):
            piece = vocabulary.id_to_piece(number)
            if vocabulary.is_byte(number):
                self._bytes[int(piece[3:5], 16)] = value
            elif not vocabulary.is_control(number) and not vocabulary.is_unknown(number):
                self._pieces[piece] = value
        # The longest piece by its first two characters bounds the search from each start.
        self._reach: dict[str, int] = {}
        for piece in self._pieces:
            self._reach[piece[:2]] = max(len(piece), self._reach.get(piece[:2], 1))

    def word(self, word: bytes) -> float:
        """Log10 of the summed probability of all segmentations of a word."""
        text = WORD_START + word.decode("utf-8", "replace")
        pieces, reach = self._pieces, self._reach
        ways: list[list[float]] = [[] for _ in range(len(text) + 1)]
        ways[0].append(0.0)
        for start in range(len(text)):
            arrived = ways[start]
            best = max(arrived)
            reached = best if len(arrived) == 1 else best + log10(sum([10 ** (way - best) for way in arrived]))
            ways[start] = []
            if text[start] not in pieces:
                ways[start + 1].append(reached + sum(self._bytes[b] for b in text[start].encode("utf-8", "replace")))
            for end in range(start + 1, min(start + reach.get(text[start : start + 2], 1), len(text)) + 1):
                value = pieces.get(text[start:end])
                if value is not None:
                    ways[end].append(reached + value)
        best = max(ways[-1])
        return best + log10(sum([10 ** (way - best) for way in ways[-1]]))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): every word of ``text`` and its count where ``trained`` is true.

    Each task adds up its own words first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        size = 0

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
            )

        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for text, trained in zip(texts, batch.column("trained").to_pylist()):
                words = _words(text)
                counts.update(words if trained else dict.fromkeys(words, 0))
                size += len(text or b"")
                if size > GROUP_BYTES:
                    yield counted()
                    counts.clear()
                    size = 0
        if counts:
            yield counted()

    return texts.select("text", "trained").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_log_probabilities(words: DataFrame, model_path: str, n_ends: int) -> np.ndarray:
    """Log10 probability of every piece of the vocabulary, and last of the end mark."""

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_path)
        totals = np.zeros(vocabulary.vocab_size())
        for batch in batches:
            texts = [word.decode("utf-8", "replace") for word in batch.column("word").to_pylist()]
            cut = vocabulary.encode(texts, num_threads=1)
            sizes = np.array([len(ids) for ids in cut])
            ids = np.fromiter((i for word in cut for i in word), np.int64, sizes.sum())
            totals += np.bincount(ids, np.repeat(batch.column("n").to_numpy(), sizes), len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["piece", "n"])

    counts = np.zeros(_vocabulary(model_path).vocab_size() + 1)
    counts[-1] = n_ends
    for row in words.mapInArrow(segment, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row["piece"]] = row["n"]
    counts += SMOOTHING
    return np.log10(counts / counts.sum())


def _lattice_column(word: Column, model_path: str, log_probabilities: np.ndarray) -> Column:
    """Log10 probability of every word of a column."""

    @F.arrow_udf("double")
    def compute(words: pa.Array) -> pa.Array:
        lattice = _lattice(model_path, log_probabilities.tobytes())
        return pa.array([lattice.word(word) for word in words.to_pylist()], pa.float64())

    return compute(word)


@lru_cache(maxsize=1)
def _lattice(model_path: str, log_probabilities: bytes) -> SegmentationLattice:
    return SegmentationLattice(model_path, np.frombuffer(log_probabilities))


def score_documents(
    documents: DataFrame, in_training: Column, model_path: str, run: RunTables, frequent_words: int = 200_000
) -> DataFrame:
    """Scores of every document (doc_id, text), learned from those where ``in_training`` holds.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (word model) and score (lattice), both log10 probabilities of the whole text.
    """
    spark = documents.sparkSession
    words = run.save("counts", count_words(documents.select("text", in_training.alias("trained"))))
    n_ends = documents.where(in_training).count()
    total = words.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    train_tokens, distinct = (total["n"] or 0) + n_ends, total["v"] + (n_ends > 0)
    log_probabilities = piece_log_probabilities(words, model_path, n_ends)
    words = run.save("words", words.withColumn("log_p", _lattice_column(F.col("word"), model_path, log_probabilities)))
    frequent = words.where(F.col("n") * frequent_words > train_tokens).collect()
    shared = spark.sparkContext.broadcast({bytes(row["word"]): (log10(row["n"] + 1), row["log_p"]) for row in frequent})
    per_token, end = log10(train_tokens + distinct + 1), float(log_probabilities[-1])
    schema = (
        "doc_id long, n_tokens long, known long, seen double, score double, rare array<struct<word: binary, times: long>>"
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        pair = [pa.field("word", pa.binary()), pa.field("times", pa.int64())]
        for batch in batches:
            rows, rare_words, rare_times, edges = [], [], [], [0]
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                tokens = Counter(_words(text))
                known, seen, scores = int(n_ends > 0), [log10(n_ends + 1)], [end]
                for word, times in tokens.items():
                    values = frequent.get(word)
                    if values is None:
                        rare_words.append(word)
                        rare_times.append(times)
                    else:
                        known += times
                        seen.append(times * values[0])
                        scores.append(times * values[1])
                edges.append(len(rare_words))
                rows.append((tokens.total() + 1, known, fsum(seen), fsum(scores)))
            rare = pa.StructArray.from_arrays([pa.array(rare_words, pa.binary()), pa.array(rare_times, pa.int64())], fields=pair)
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), rare),
                ],
                ["doc_id", "n_tokens", "known", "seen", "score", "rare"],
            )

    scored = documents.select("doc_id", "text").mapInArrow(score, schema)
    scored = run.save("scored", scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.*")
    looked_up = (
        rare.join(words, "word")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_seen"),
            F.sum(F.col("times") * F.col("log_p")).alias("more_score"),
        )
    )
    return scored.drop("rare").join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("seen") + F.coalesce("more_seen", F.lit(0.0)) - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
