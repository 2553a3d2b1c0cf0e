"""Exact top-k inner-product search by columnar branch and bound.

A block of candidates is stored vertically, one array per dimension. For each
query the dimensions are visited in slabs, those with the largest query
component first. After a slab, the part of the score still to come is bounded
by the remaining mass of query and candidate (Cauchy-Schwarz), candidates
whose best possible score lies below the k-th best assured score are dropped,
and the arrays are compacted to the survivors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.storage import corpus_table, finite
from meterflow.llm.vector_blocks import best_k, search_blocks

#: Dimensions accumulated between two rounds of pruning.
SLAB = 8


def branch_and_bound(ids: np.ndarray, columns: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the `k` rows with the highest inner product with `query`, ties to smaller ids.

    `columns` holds one integer array per dimension.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    alive = np.arange(len(ids))
    score = np.zeros(len(ids), dtype=np.int64)
    mass = np.einsum("dn,dn->n", columns, columns, dtype=np.float64)
    query_mass = float(np.dot(query.astype(np.float64), query))
    for start in range(0, len(order), SLAB):
        slab = order[start:start + SLAB]
        part = columns[slab][:, alive]
        score += query[slab] @ part
        if start + SLAB >= len(order) or len(alive) <= k:
            continue
        mass -= np.einsum("dn,dn->n", part, part, dtype=np.float64)
        query_mass -= float(np.dot(query[slab].astype(np.float64), query[slab]))
        to_come = np.sqrt(np.maximum(mass, 0) * max(query_mass, 0)) * (1 + 1e-9) + 1
        assured = np.partition(score - to_come, len(score) - k)[len(score) - k]
        keep = score + to_come >= assured
        alive, score, mass = alive[keep], score[keep], mass[keep]
    return best_k(ids[alive], score, k)


def top_k_inner_product(df: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 5,
                        scale: float = 256.0) -> DataFrame:
    """For every query row, the `k` other rows with the highest integer inner product.

    Each component x becomes floor(scale * x). Returns `query_id`, `rank` (from
    1), `vec_id` and `score`; equal scores rank by smaller id, and a query
    with fewer than `k` other rows gets them all. `is_query` is a condition on
    the column `_id`. Rows with a null id and vectors that are null, empty or
    hold null or non-finite components take no part; vectors of different
    lengths aren't compared. Repeated rows are candidates of their own, except
    that no row is compared with one of its own id. Other columns are ignored.
    An empty table gives no rows.
    """
    vector = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)
    vectors = df.where(usable).select(
        F.col(id_col).cast("long").alias("_id"),
        F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("_vector"))

    def search(ids, matrix, query_ids, queries):
        columns = np.ascontiguousarray(matrix.T)
        found = []
        for own, query in zip(query_ids, queries):
            # The query's own row may be among the best, so one more is asked for and then left out.
            extra = int(np.searchsorted(ids, own, "right") - np.searchsorted(ids, own, "left"))
            near, scores = branch_and_bound(ids, columns, query, k + extra)
            other = near != own
            found.append((own, near[other][:k], scores[other][:k]))
        return found

    return search_blocks(vectors, is_query, k, "long", search)


def nearest_by_inner_product(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all embeddings."""
    return top_k_inner_product(corpus_table(spark, root, "embeddings"), "vec_id", "embedding", F.col("_id") % 50 == 0)
