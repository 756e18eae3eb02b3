"""Exact top-k inner-product search with MaxScore.

A vector is treated like a text: each dimension with a positive or a negative
value is a term. For a query, a term's bound is the most it can add to a score.
Terms are taken from the largest bound on; as soon as the bounds of the rest add
up to less than the k-th best score so far, the rest is non-essential: a vector
whose essential terms do not bring it near enough to that score cannot get into
the result. Only the other vectors are scored in full.

Vectors hold a value in most dimensions, so the essential terms of many queries
are summed up by one matrix product instead of list by list.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard and queries of a block, about.
SHARD_ROWS, BLOCK_ROWS = 20_000, 1_000


#: Partial scores held at a time, about.
PARTIAL_SCORES = 4_000_000


class Shard:
    """Some vectors, ``matrix`` holding one a row, and the largest values of each term."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.matrix = ids[order], matrix[order]
        self.highest, self.lowest = self.matrix.max(axis=0, initial=0), self.matrix.min(axis=0, initial=0)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of the ``k`` best vectors other than its
        own; of equal scores, smaller ids come first."""
        matrix = self.matrix
        if float(np.abs(matrix).max(initial=0)) * float(np.abs(queries).max(initial=0)) * matrix.shape[1] < 2 ** 53:
            # Sums are exact in floating point too, which has the faster product.
            matrix, queries = matrix.astype(np.float64), queries.astype(np.float64)
        step = max(1, PARTIAL_SCORES // max(1, len(matrix)))
        for start in range(0, len(queries), step):
            block, own = queries[start:start + step], query_ids[start:start + step]
            essential, rest = self._essential(block, self._least(matrix, block, own, k))
            partial = (block * essential) @ matrix.T
            for row, query_id in enumerate(own):
                yield self._best(matrix, query_id, partial[row], block[row] * ~essential[row], rest[row], k)

    def _least(self, matrix: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """A score that ``k`` vectors reach, for each query; 0 if that is not known."""
        first = (queries @ matrix[:4 * k].T).astype(np.float64)
        first[own[:, None] == self.ids[:4 * k]] = -np.inf
        return np.maximum(np.partition(first, -k, axis=1)[:, -k], 0) if first.shape[1] >= k else np.zeros(len(queries))

    def _essential(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each query's essential terms, and the most that its others can add."""
        bounds = np.maximum(queries * self.highest, queries * self.lowest)
        order = np.argsort(bounds, axis=1, kind="stable")
        upto = np.cumsum(np.take_along_axis(bounds, order, axis=1), axis=1)
        essential = np.empty(bounds.shape, bool)
        np.put_along_axis(essential, order, upto >= least[:, None], axis=1)
        return essential, np.where(essential, 0, bounds).sum(axis=1)

    def _best(self, matrix: np.ndarray, query_id: int, partial: np.ndarray, others: np.ndarray, rest: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        found = np.flatnonzero(self.ids != query_id)
        if len(found) > k:
            # The best by their essential terms show which score is needed.
            leading = found[np.argpartition(partial[found], -k)[-k:]]
            needed = (partial[leading] + matrix[leading] @ others).min()
            found = found[partial[found] + rest >= needed]
        scores = (partial[found] + matrix[found] @ others).astype(np.int64)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def _packed(frame: DataFrame, group: str) -> DataFrame:
    """One row for each group, with its ids and vectors as bytes. Vectors that
    are shorter than others of the group are filled up with zeros."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        vectors = table.column("vector").to_pylist()
        matrix = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
        for row, vector in zip(matrix, vectors):
            row[:len(vector)] = vector
        return pa.table({group: pa.array([key[0].as_py()], pa.int64()),
                         f"{group}_ids": [table.column("vec_id").to_numpy().astype("<i8").tobytes()],
                         f"{group}_matrix": [matrix.astype("<i8").tobytes()]})

    return frame.groupBy(group).applyInArrow(pack, f"{group} long, {group}_ids binary, {group}_matrix binary")


def _unpacked(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(matrix, "<i8").reshape(len(ids), -1)


def scaled(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``(vec_id, vector)`` with every component as ``floor(scale * x)``.
    Vectors that are null or hold a null or non-finite component are left out."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(math.inf)))
    return (embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0))
            .where(finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector")))


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 20,
                       shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each of ``queries`` the ``k``
    rows of ``vectors`` with the highest inner product, ties to the smaller id.

    Both tables are ``(vec_id, vector)`` with whole numbers. A query is never
    its own result. Each shard of vectors answers each block of queries.
    """
    shards = 1 + vectors.count() // shard_rows
    blocks = 1 + queries.count() // block_rows
    by_shard = _packed(vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))), "shard")
    by_block = _packed(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "block")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pair = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids, matrix = _unpacked(pair["shard_ids"], pair["shard_matrix"])
                query_ids, query_matrix = _unpacked(pair["block_ids"], pair["block_matrix"])
                width = max(matrix.shape[1], query_matrix.shape[1])
                matrix, query_matrix = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (matrix, query_matrix))
                found = list(Shard(ids, matrix).search(query_ids, query_matrix, k))
                yield pa.record_batch([
                    pa.array(np.repeat(query_ids, [len(f[0]) for f in found])),
                    pa.array(np.concatenate([f[0] for f in found])),
                    pa.array(np.concatenate([f[1] for f in found]))], ["query_id", "vec_id", "score"])

    pairs = by_shard.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).join(by_block, "block")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
