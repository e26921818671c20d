"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskstar.session import materialize

#: Queries per pass over the vectors, and pairs of query and vector that a task looks at together.
QUERIES_PER_PASS, PAIRS_AT_ONCE = 4096, 250_000
#: Segments per vector in each resolution, from coarse to fine.
RESOLUTIONS = 1, 4, 16


def quantized(vector: Column, scale: int = 1024) -> Column:
    """Components as whole numbers: the floor of ``scale`` times each."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _segment_statistics(x: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each segment times the root of its length, and the norm of what deviates from it."""
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)[:-1]
    sizes = np.diff(np.append(edges, x.shape[1]))
    means = np.add.reduceat(x, edges, axis=1) / np.sqrt(sizes)
    squares = np.add.reduceat(x * x, edges, axis=1)
    return means, np.sqrt(np.maximum(squares - means * means, 0))


class _Best:
    """The k best candidates so far of each query of a pass."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.levels = [np.hstack(_segment_statistics(queries.astype(np.float64), s)) for s in RESOLUTIONS]
        self.found = np.empty((0, 3), dtype=np.int64)  # query's row, score, vector's id
        self.least = np.full(len(ids), -np.inf)
        self.largest = float(np.abs(queries).max(initial=0))

    def look_at(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """By the Cauchy-Schwarz inequality on each segment, no inner product is above the product
        of the means plus the product of the deviations. At each resolution in turn, vectors that
        cannot reach the k-th best score so far of any query drop out, and so do queries that none
        of them can serve; all scores of the rest are computed exactly, in one matrix product."""
        x = vectors.astype(np.float64)
        highest = self.largest * float(np.abs(x).max(initial=0)) * x.shape[1]
        least = self.least - 1 - 1e-9 * highest
        q, v = np.arange(len(self.ids)), np.arange(len(ids))
        for level, segments in zip(self.levels, RESOLUTIONS):
            near = level[q] @ np.hstack(_segment_statistics(x[v], segments)).T >= least[q, None]
            q, v = q[near.any(axis=1)], v[near.any(axis=0)]
        # Doubles multiply much faster than whole numbers, and are exact up to 2 ** 53.
        number = np.float64 if highest < 2 ** 53 else np.int64
        scores = self.queries[q].astype(number) @ vectors[v].astype(number).T
        better = np.nonzero(scores >= self.least[q, None])
        scores, q, v = scores[better].astype(np.int64), q[better[0]], v[better[1]]
        new = np.column_stack([q, scores, ids[v]])[self.ids[q] != ids[v]]
        changed = np.isin(self.found[:, 0], new[:, 0])
        rows = np.vstack([self.found[changed], new])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.found = np.vstack([self.found[~changed], rows[rank < self.k]])
        last = rows[rank == self.k - 1]
        self.least[last[:, 0]] = last[:, 1]


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
    return ids, batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each row of ``vectors`` (``vec_id, vector`` of whole numbers) where ``is_query`` holds, the
    ``k`` other rows with the highest inner product, ties to the smaller ``vec_id``.

    Returns ``query_id, rank, vec_id, score`` with ranks from 1; a query with fewer others has fewer
    rows. Rows with a NULL id, vector or component take no part, and vectors meet only others of
    their length. A row that repeats is a candidate as often as it is there, but queries once, and
    never finds rows of its own id. Queries are compared in passes of bounded size with all rows;
    each task keeps ``k`` candidates per query, from which the best are chosen.
    """
    whole = vectors.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    stored = materialize(whole.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), F.size("vector").alias("dim"),
                                      is_query.alias("is_query")), "vectors")
    queries = stored.where("is_query").dropDuplicates(["vec_id"])
    passes = []
    for dim, n in sorted((r[0], r[1]) for r in queries.groupBy("dim").count().collect()):
        n_passes = -(-n // QUERIES_PER_PASS)
        for i in range(n_passes):
            block = queries.where((F.col("dim") == dim) & (F.pmod(F.xxhash64("vec_id"), F.lit(n_passes)) == i))
            rows = sorted(block.select("vec_id", "vector").collect())
            if rows:
                best = _Best(np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.int64), k)
                best.look_at(best.ids, best.queries) if len(rows) ** 2 <= PAIRS_AT_ONCE else None
                passes.append(_search(stored.where(F.col("dim") == dim), best, n_passes > 1))
    if not passes:
        return stored.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, passes).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(stored: DataFrame, best: _Best, store: bool) -> DataFrame:
    """The k best of each task's rows for each query; queries start from the bounds that comparing
    them with each other gave."""
    best.found = best.found[:0]
    shared = stored.sparkSession.sparkContext.broadcast(best)

    def search(batches):
        own = _Best(shared.value.ids, shared.value.queries, shared.value.k)
        start = shared.value.least
        own.least = start.copy()
        rows = max(1, PAIRS_AT_ONCE // len(own.ids))
        for batch in batches:
            ids, vectors = _arrays(batch)
            for at in range(0, len(ids), rows):
                own.look_at(ids[at:at + rows], vectors[at:at + rows])
                own.least = np.maximum(own.least, start)
        q, scores, ids = own.found.T
        yield pa.RecordBatch.from_arrays([pa.array(own.ids[q]), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"])

    found = stored.select("vec_id", "vector").mapInArrow(search, "query_id long, vec_id long, score long")
    return materialize(found, "nearest") if store else found
