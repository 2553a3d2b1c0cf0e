"""Approximate nearest neighbours with a forest of hash-prefix trees.

Every tree gives a vector a long string of bits, the sides of random
hyperplanes on which it lies, and keeps the strings in a sorted array, so that
the rows sharing a prefix with a query are one slice. A query starts at the
longest prefixes in all trees and ascends in all of them together, one bit at
a time, until the slices hold enough candidates, which are then scored
exactly. Every row is indexed: each block of rows has its own forest, and each
query visits every block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import corpus_table, finite
from meterflow.llm.vector_blocks import best_k, search_blocks


def hyperplanes(width: int, trees: int, bits: int, seed: int) -> np.ndarray:
    """Random directions in sets of mutually orthogonal ones, `trees * bits` in all."""
    rng = np.random.default_rng(seed)
    sets = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(-(-trees * bits // width))]
    return np.concatenate(sets)[:trees * bits]


class PrefixForest:
    """Sorted hash strings of one block of rows, one array per tree.

    Vectors get one more component that makes all lengths equal, with which
    the largest inner product is the smallest angle.
    """

    def __init__(self, matrix: np.ndarray, trees: int, bits: int, seed: int):
        self.trees, self.bits = trees, bits
        self.planes = hyperplanes(matrix.shape[1] + 1, trees, bits, seed)
        squares = np.einsum("nd,nd->n", matrix, matrix)
        level = np.sqrt(np.maximum(squares.max() - squares, 0))
        strings = self.strings(np.column_stack([matrix, level]))
        self.rows = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.rows, axis=1)

    def strings(self, matrix: np.ndarray) -> np.ndarray:
        """Hash strings as integers, one row per tree."""
        sides = (matrix @ self.planes.T > 0).reshape(len(matrix), self.trees, self.bits)
        return (sides @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))).T

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query its index and the rows found by ascending until the slices hold `enough` rows."""
        strings = self.strings(np.column_stack([queries, np.zeros(len(queries))]))
        pending = np.arange(len(queries))
        for free in range(self.bits + 1):  # bits no longer compared
            low = strings[:, pending] >> free << free
            first = np.stack([np.searchsorted(s, x) for s, x in zip(self.sorted, low)])
            last = np.stack([np.searchsorted(s, x) for s, x in zip(self.sorted, low + (1 << free))])
            done = (last - first).sum(axis=0) >= enough if free < self.bits else np.ones(len(pending), dtype=bool)
            for i in np.flatnonzero(done):
                found = np.zeros(self.rows.shape[1], dtype=bool)
                found[np.concatenate([r[a:b] for r, a, b in zip(self.rows, first[:, i], last[:, i])])] = True
                yield pending[i], np.flatnonzero(found)
            pending = pending[~done]
            if not len(pending):
                return


def approximate_neighbours(df: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 20,
                           trees: int = 96, bits: int = 16, share: float = 0.5, seed: int = 1) -> DataFrame:
    """For every query row, nearly the `k` other rows with the largest inner product.

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`, the inner
    product in double precision of the vectors as given; equal scores rank by
    smaller id. `is_query` is a condition on the column `_id`. `share` is the
    size of the slices at which a query stops ascending, counted over all
    trees and relative to the rows of a block; 0.5 finds over nine in ten of the
    true neighbours even when vectors point in all directions evenly, the
    hardest case, and clustered vectors need less. Identical vectors share all
    their hash strings, so they're found together.

    Rows with a null id and vectors that are null, empty, all zero or hold null
    or non-finite components take no part; vectors of different lengths aren't
    compared. No row is compared with one of its own id. Other columns are
    ignored. An empty table gives no rows.
    """
    vector = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)
              & F.exists(vector, lambda x: x != 0))
    vectors = df.where(usable).select(
        F.col(id_col).cast("long").alias("_id"), vector.cast("array<double>").alias("_vector"))

    def search(ids, matrix, query_ids, queries):
        forest = PrefixForest(matrix, trees, bits, seed)
        found = []
        for i, rows in forest.candidates(queries, max(2 * k, int(share * len(ids)))):
            rows = rows[ids[rows] != query_ids[i]]
            scores = np.einsum("nd,d->n", matrix[rows], queries[i])
            found.append((query_ids[i], *best_k(ids[rows], scores, k)))
        return found

    return search_blocks(vectors, is_query, k, "double", search)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, found among all embeddings."""
    return approximate_neighbours(corpus_table(spark, root, "embeddings"), "vec_id", "embedding", F.col("_id") % 20 == 0)
