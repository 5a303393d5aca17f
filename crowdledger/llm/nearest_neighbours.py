"""Nearest neighbours by inner product with cells and randomly rotated one-bit codes.

Vectors lie in cells around centres that a bounded sample was divided by. A query visits the
cells whose centres are nearest to it, as many as the sample's own neighbours need for the
recall asked for. Vectors with clear clusters need few cells, evenly spread ones most of them.

Within a cell every vector is rotated at random and reduced to the signs of its components,
packed into bits, with its length and the agreement between code and vector as correction.
A query's inner product with a code, divided by that agreement, estimates the inner product
with the vector, and its error has a known bound. Only vectors whose upper bound reaches the
k-th best lower bound are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdledger.stage_tables import stored

# Most queries and vectors that a task holds; larger cells are divided.
QUERY_BLOCK, VECTOR_BLOCK = 32768, 16384
# Queries that are estimated at a time within a task.
STEP = 256
# Bits per component of a vector.
CODE_BITS = 4
# Standard errors that the bound allows for.
SURE = 2.0
# Vectors that the cells are fitted on, about, and the most cells there are.
SAMPLE, MOST_CELLS = 20_000, 1024


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def rotation(size: int, bits: int, seed: int = 0) -> np.ndarray:
    """``size`` orthonormal rows with ``bits`` components, at random but always the same."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, size)))[0].T.astype(np.float32)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, their lengths, and the agreement of code and vector."""
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]).astype(np.float32) @ turn
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, inner product) of each query's k nearest vectors and all ties with the last."""
    bits = CODE_BITS * -(-vectors.shape[1] // 8) * 8
    turn = rotation(vectors.shape[1], bits)
    codes, length, agreement = encode(vectors, turn)
    signs = (np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1) / np.sqrt(bits)
    scale = (length / agreement).astype(np.float32)
    error = (length * np.sqrt(np.maximum(0, 1 - agreement**2)) / agreement * SURE / np.sqrt(bits - 1)).astype(np.float32)
    found = []
    for at in range(0, len(queries), STEP):
        part = queries[at : at + STEP]
        size = np.linalg.norm(part, axis=1).astype(np.float32)
        estimate = (part.astype(np.float32) @ turn) @ signs.T * scale
        slack = size[:, None] * error
        own = query_ids[at : at + STEP, None] == ids
        lower = np.where(own, -np.inf, estimate - slack)
        last = max(0, lower.shape[1] - k - 1)
        least = np.partition(lower, last, axis=1)[:, last] if lower.shape[1] > k else np.full(len(part), -np.inf)
        q, v = np.nonzero((estimate + slack >= least[:, None]) & ~own)
        score = np.empty(len(q))
        for i in range(0, len(q), 100_000):
            score[i : i + 100_000] = np.einsum("ij,ij->i", part[q[i : i + 100_000]], vectors[v[i : i + 100_000]])
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((q[rank < k] + at, v[rank < k], score[rank < k]))
    return tuple(np.concatenate(x) for x in zip(*found))


def usable(vector: str) -> Column:
    """Not null or empty, all components finite numbers, and not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


class Cells:
    """Centres of the cells, and how many of them a query visits.

    Vectors are shortened to length 1 at most and filled up to it with one more component. Then the
    largest inner products are the smallest angles, also for vectors of different lengths.
    """

    def __init__(self, sample: np.ndarray, count: int, longest: float, k: int, recall: float):
        self._longest = longest
        lifted = self._lift(sample)
        rng = np.random.default_rng(0)
        self.centres = lifted[rng.permutation(len(lifted))[:count]]
        for _ in range(10):
            cell = (lifted @ self.centres.T).argmax(axis=1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, cell, lifted)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centres = np.where(length > 0, sums / np.maximum(length, 1e-30), self.centres)
        # In the sample neighbours are farther away than among all vectors, so this is on the safe side.
        cell, asked = self.of(sample), sample[:: max(1, len(sample) // 500)]
        near = np.argsort(-(asked @ sample.T), axis=1)[:, 1 : k + 1]
        place = np.argsort(self._order(asked), axis=1)
        self.visits = int(np.quantile(np.take_along_axis(place, cell[near], axis=1), recall)) + 1 if near.size else len(self.centres)

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        short = (vectors / self._longest).astype(np.float32)
        return np.column_stack([short, np.sqrt(np.maximum(0, 1 - (short * short).sum(axis=1)))])

    def _order(self, queries: np.ndarray) -> np.ndarray:
        return np.argsort(-(queries.astype(np.float32) @ self.centres[:, :-1].T), axis=1, kind="stable")

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return (self._lift(vectors) @ self.centres.T).argmax(axis=1)

    def visited(self, queries: np.ndarray) -> np.ndarray:
        """The cells that each query visits, nearest first."""
        return self._order(queries)[:, : self.visits]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector: str = "embedding", recall: float = 0.96) -> DataFrame:
    """query_id, rank, ``id_col`` and score of the k rows nearest to each query row, itself excluded.

    About ``recall`` of the true neighbours lie in the cells that are visited; 1 compares every pair. Scores are
    exact. Ties go to the smaller id. Rows without an id or a usable vector take no part, nor do
    vectors of another size than most. Equal rows count once; a query id that has several
    vectors gets one list for each.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(vector)).select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks")).distinct()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("longest")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score")).limit(0)
    rows = rows.where(F.size("vector") == sizes.size)
    sample = rows.where(F.pmod(F.xxhash64("id", "vector"), F.lit(sizes.n // SAMPLE + 1)) == 0).select("vector").toArrow()["vector"]
    cells = Cells(_matrix(sample), min(MOST_CELLS, int(sizes.n**0.5 / 8) + 1), sizes.longest, k, recall) if len(sample) else None
    shared = rows.sparkSession.sparkContext.broadcast(cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            matrix, asks = _matrix(table["vector"]), batch.column("asks").fill_null(False).to_numpy(zero_copy_only=False)
            visited = shared.value.visited(matrix[asks]).astype(np.int32)
            bounds = np.concatenate([[0], np.cumsum(np.where(asks, visited.shape[1], 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(shared.value.of(matrix).astype(np.int32)), pa.ListArray.from_arrays(pa.array(bounds), pa.array(visited.ravel()))], names=["id", "vector", "cell", "visited"])

    placed = rows.mapInArrow(place, "id long, vector array<double>, cell int, visited array<int>") if cells else rows.selectExpr("id", "vector", "0 AS cell", "IF(asks, array(0), array()) AS visited")
    placed = stored(placed)
    asked = placed.select("id", "vector", F.xxhash64("vector").alias("key"), F.explode("visited").alias("cell"))
    # One row per cell: how many parts its vectors and its visitors are dealt to.
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / VECTOR_BLOCK).alias("v_parts")).join(
        asked.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("q_parts")), "cell"
    )
    own = lambda count: F.pmod(F.xxhash64("id", "vector"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    asked = asked.join(F.broadcast(parts), "cell").withColumn("q", own("q_parts")).withColumn("v", every("v_parts")).drop("v_parts", "q_parts")
    searched = placed.join(F.broadcast(parts), "cell").withColumn("v", own("v_parts")).withColumn("q", every("q_parts")).select("id", "vector", "cell", "v", "q").toDF("found", "vector", "cell", "v", "q")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            a, b, score = search_block(_matrix(left["vector"]), left["id"].to_numpy(), _matrix(right["vector"]), right["found"].to_numpy(), k)
        else:
            a, b, score = np.empty(0, int), np.empty(0, int), np.empty(0)
        return pa.table({"query_id": left["id"].take(pa.array(a)), "key": left["key"].take(pa.array(a)), "found": right["found"].take(pa.array(b)), "score": pa.array(score)})

    block = ["cell", "v", "q"]
    best = asked.groupBy(*block).cogroup(searched.groupBy(*block)).applyInArrow(search, "query_id long, key long, found long, score double")
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "found")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("found").alias(id_col), "score")
