"""Nearest neighbours of a set of query vectors among all rows, by blocks of matrix products.

Queries and candidates are cut into blocks, and each pair of blocks is one product of matrices
rounded to 8-bit integers.  The rounding errors' lengths are known, which bounds each distance
from both sides.  Candidates whose lower bound exceeds the k-th smallest upper bound can't be
among the k nearest; the others are measured again in double precision, so the result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.scratch import Scratch
from lakezones.llm.vectors import comparable, in_blocks, matrix
from lakezones.sources.tables import read_table

NEIGHBOURS = 10
CANDIDATE_ROWS = 4096
QUERY_ROWS = 512


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, their scales, and the lengths of the rounded vectors and of the errors."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    back = small * scale[:, None]
    return small, scale, np.linalg.norm(back, axis=1), np.linalg.norm(vectors - back, axis=1)


def _tile(queries: np.ndarray, candidates: np.ndarray, same: np.ndarray, ids: np.ndarray, k: int):
    """For each query its k nearest candidates as (places, distances), ties to smaller ids."""
    a, a_scale, a_length, a_error = _rounded(queries)
    b, b_scale, b_length, b_error = _rounded(candidates)
    # sums of products of 8-bit integers are exact in single precision up to 1040 components
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    dots = (a.astype(exact) @ b.astype(exact).T).astype(np.float64) * a_scale[:, None] * b_scale
    slack = a_length[:, None] * b_error + a_error[:, None] * (b_length + b_error)
    squares = (queries**2).sum(axis=1)[:, None] + (candidates**2).sum(axis=1)
    slack = 2 * slack + 1e-9 * squares
    near = squares - 2 * dots
    near[same] = np.inf
    upper = near + slack
    limit = np.partition(upper, k - 1, axis=1)[:, k - 1] if upper.shape[1] > k else np.full(len(a), np.inf)
    for row, keep in enumerate((near - slack <= limit[:, None]) & ~same):
        places = np.flatnonzero(keep)
        distances = np.sqrt(((candidates[places] - queries[row]) ** 2).sum(axis=1))
        order = np.lexsort((ids[places], distances))[:k]
        yield places[order], distances[order]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, candidates in zip(batch.column(0), batch.column(1), strict=True):
                query_ids = queries.values.field(0).to_numpy()
                ids = candidates.values.field(0).to_numpy()
                found = list(_tile(matrix(queries.values.field(1)), matrix(candidates.values.field(1)),
                                   query_ids[:, None] == ids, ids, k))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_ids, [len(places) for places, _ in found])),
                    pa.array(np.concatenate([ids[places] for places, _ in found])),
                    pa.array(np.concatenate([distances for _, distances in found]))],
                    names=["query_id", "vec_id", "score"])
    return search


def _merge(k: int):
    """Keep each query's k nearest in a heap; all rows of a query come to one task."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, vector, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                heap = heaps.setdefault(query, [])
                if len(heap) < k:
                    heapq.heappush(heap, (-score, -vector))
                else:
                    heapq.heappushpop(heap, (-score, -vector))
        for query, heap in heaps.items():
            ranked = sorted((-score, -vector) for score, vector in heap)
            yield pa.RecordBatch.from_arrays([
                pa.array([query] * len(ranked), pa.int64()), pa.array(range(1, len(ranked) + 1), pa.int32()),
                pa.array([vector for _, vector in ranked], pa.int64()),
                pa.array([score for score, _ in ranked], pa.float64())],
                names=["query_id", "rank", "vec_id", "score"])
    return merge


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of ``vectors`` nearest to each query.

    The score is the Euclidean distance; ties go to the smaller id.  Both frames have an id and a
    vector; rows with the query's own id are no candidates.  Vectors that are null, zero or hold null
    or non-finite components take no part, nor do rows without an id; only vectors of equal length
    are compared.  With fewer than k candidates all are returned.
    """
    def usable(frame: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        return frame.where(comparable(vector) & F.col(id_column).isNotNull()).select(
            F.size(vector).alias("length"), F.col(id_column).cast("long").alias("id"), vector.alias("vector"))

    with Scratch(vectors.sparkSession, "nearest") as scratch:
        candidates = scratch.table(
            in_blocks(usable(vectors), ["length"], ["id", "vector"], "candidates", CANDIDATE_ROWS))
        asked = in_blocks(usable(queries).distinct(), ["length"], ["id", "vector"], "queries", QUERY_ROWS)
        # each block of the few queries visits each block of candidates; these move only once
        visits = asked.join(candidates.select("length", "_block").withColumnRenamed("_block", "visited"), "length")
        tiles = visits.select("length", F.col("visited").alias("_block"), "queries").join(
            candidates, ["length", "_block"])
        found = tiles.select("queries", "candidates").mapInArrow(_search(k), "query_id long, vec_id long, score double")
        return scratch.result(found.repartition("query_id").mapInArrow(
            _merge(k), "query_id long, rank int, vec_id long, score double"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
