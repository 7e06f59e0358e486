"""Exact top-k search by inner product, with a uniform threshold in three phases.

A vector is cut into blocks of dimensions. Each block gives every candidate a partial
score, and the partial scores add up to the total. For every query:

1. Each task scores its candidates by the first block alone, lists the best of them, and
   works out the totals of just these. The k-th highest total found this way is a safe
   cutoff: the true k-th result can't score less.
2. The cutoff, divided evenly by the number of blocks, goes back to the tasks. A total at or
   above the cutoff needs at least one partial score at or above that share, so all other
   candidates are passed over.
3. The totals of what is left are resolved exactly, those under the cutoff are dropped, and
   the k best are kept, equal scores by smaller id.

Only phase 2 multiplies whole vectors, so the search costs little more than one pass over
all scores. Queries are a stated set of rows. They are dealt into blocks of bounded size, and
every block meets every chunk of candidates, so no table is ever held whole.

Defined results for odd input: vectors that are null or empty, or that hold a null or
non-finite component, take no part; vectors only meet others of their length; a query is
never its own candidate (by id); fewer than k candidates are all returned; rows that
repeat an id are candidates of their own. Scores are 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxflow.llm.tables import RunTables

SCORES = "query_id long, vec_id long, score long"
QUERIES_AT_ONCE = 256  # scores of this many queries with one chunk are held at a time


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, or null where the vector can't take part."""
    usable = F.size(vector) > 0
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(rows: DataFrame, names: list[str]) -> DataFrame:
    """Rows (vec_id, numbers, ...) as matrices: one row for each batch and vector length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("numbers").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                columns = [part.column("numbers").flatten(), *(part.column(name) for name in names)]
                data = [pa.array([np.asarray(column, np.int64).tobytes()], pa.binary()) for column in columns]
                yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *data], ["size", "numbers", *names])

    return rows.mapInArrow(pack, ", ".join(["size int", "numbers binary", *(f"{name} binary" for name in names)]))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of every query with every vector, over the dimensions given."""
    return queries @ vectors.T


def _listed(queries: np.ndarray, vectors: np.ndarray, blocks: int, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phase 1: for each query, places and totals of the best vectors by the first block.

    One more than k are listed, as the query itself may be among them.
    """
    width = -(-queries.shape[1] // blocks)
    for query, partial in zip(queries, _scores(queries[:, :width], vectors[:, :width])):
        places = np.argpartition(-partial, min(k, len(partial) - 1))[: k + 1]
        yield places, vectors[places] @ query


def _reaching(
    queries: np.ndarray, vectors: np.ndarray, blocks: int, cutoffs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phases 2 and 3: for each query, places and totals of the vectors that reach its cutoff."""
    cuts = np.linspace(0, queries.shape[1], blocks + 1).astype(int)
    partial = [_scores(queries[:, a:b], vectors[:, a:b]) for a, b in zip(cuts, cuts[1:])]
    for row, cutoff in enumerate(cutoffs):
        share_reached = np.logical_or.reduce([scores[row] * blocks >= cutoff for scores in partial])
        places = np.flatnonzero(share_reached)
        totals = sum(scores[row, places] for scores in partial)
        yield places[totals >= cutoff], totals[totals >= cutoff]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by smaller id."""
    if len(scores) > 4 * k:
        bar = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= bar)
        return places[np.lexsort((ids[places], -scores[places]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _search_pair(pair: dict, k: int, blocks: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k best (query ids, vector ids, scores) of one chunk for each query of one block.

    With cutoffs this is phase 2, without them phase 1.
    """
    array = {name: np.frombuffer(data, np.int64) for name, data in pair.items() if isinstance(data, bytes)}
    ids, query_ids = array["vec_id"], array["query_id"]
    vectors, queries = array["numbers"].reshape(-1, pair["size"]), array["query_numbers"].reshape(-1, pair["size"])
    largest = int(np.abs(queries).max()) * int(np.abs(vectors).max()) * pair["size"]
    kind = np.float64 if largest < 1 << 53 else np.int64  # doubles are exact up to 2**53, and much faster
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    for first in range(0, len(query_ids), QUERIES_AT_ONCE):
        some = slice(first, first + QUERIES_AT_ONCE)
        if "cutoff" in array:
            found = _reaching(queries[some], vectors, blocks, array["cutoff"][some])
        else:
            found = _listed(queries[some], vectors, blocks, k)
        for query, (places, totals) in zip(query_ids[some], found):
            other = ids[places] != query
            places, totals = places[other], totals[other]
            best = _best(ids[places], totals, k)
            yield np.full(len(best), query), ids[places[best]], totals[best].astype(np.int64)


def _searched(chunks: DataFrame, queries: DataFrame, k: int, blocks: int) -> DataFrame:
    """The k best of what each task finds for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                if pair["size"] == pair["query_size"]:
                    columns = zip(*_search_pair(pair, k, blocks))
                    arrays = [pa.array(np.concatenate(column), pa.int64()) for column in columns]
                    yield pa.RecordBatch.from_arrays(arrays, ["query_id", "vec_id", "score"])

    return chunks.crossJoin(queries).mapInArrow(search, SCORES)


def top_k(vectors: DataFrame, is_query: Column, run: RunTables, k: int = 5, blocks: int = 4) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k highest inner products of every query.

    ``vectors`` has vec_id and ``numbers`` (whole numbers; null rows take no part);
    ``is_query`` is a condition on vec_id.
    """
    usable = vectors.where("numbers is not null and vec_id is not null").select("vec_id", "numbers")
    queries = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "numbers")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def dealt(rows: DataFrame, names: list[str]) -> DataFrame:
        packed = _packed(rows, names)
        return packed.withColumnsRenamed({"size": "query_size", "numbers": "query_numbers"})

    chunks = run.save("chunks", _packed(usable, ["vec_id"]))
    first = _searched(chunks, run.save("queries", dealt(queries, ["query_id"])), k, blocks)
    kth = first.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k)
    cutoffs = run.save("cutoffs", kth.groupBy("query_id").agg(F.max("score").alias("cutoff")))
    bounded = queries.join(cutoffs, "query_id", "left").select(
        "query_id", "numbers", F.coalesce("cutoff", F.lit(-(1 << 62))).alias("cutoff")
    )
    second = _searched(chunks, run.save("bounded", dealt(bounded, ["query_id", "cutoff"])), k, blocks)
    best = second.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
