"""Searching all vectors for a set of query vectors, block against block.

Queries and candidates are both dealt into blocks of bounded size, and each
pair of blocks is one group of a cogrouped task. Memory per task is bounded,
no key can become hot, and candidates are replicated only once per block of
queries. The per-block winners are merged by rank.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import blocks_for

#: Rows of a candidate block and of a query block.
CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048

PAIRED = ["_width", "_candidates", "_queries"]


def as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and the matrix of vectors (one per row) of a block, ordered by id."""
    ids = table.column("_id").to_numpy()
    flat = pa.concat_arrays([c.flatten() for c in table.column("_vector").chunks])
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.to_numpy().reshape(len(ids), -1)[order]


def search_blocks(vectors: DataFrame, is_query: Column, k: int, score_type: str,
                  search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list]) -> DataFrame:
    """The `k` best candidates of every query: `query_id`, `rank`, `vec_id`, `score`.

    `vectors` has `_id` (long) and `_vector` (array without nulls). Vectors of
    different lengths are never compared. `search(ids, matrix, query_ids,
    queries)` returns `(query_id, candidate ids, scores)` for each query of a
    block, leaving out the query's own row. Equal scores rank by smaller id.
    """
    counts = vectors.agg(F.count("*").alias("rows"), F.count(F.when(is_query, 1)).alias("queries")).first()
    n_candidates = blocks_for(counts["rows"], CANDIDATES_PER_BLOCK)
    n_queries = blocks_for(counts["queries"], QUERIES_PER_BLOCK)
    dealt = vectors.withColumn("_width", F.size("_vector"))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = dealt.withColumn("_candidates", block(n_candidates)).withColumn("_queries", every(n_queries))
    queries = (dealt.where(is_query)
               .withColumn("_queries", block(n_queries)).withColumn("_candidates", every(n_candidates)))
    schema = f"query_id long, vec_id long, score {score_type}"
    arrow_score = pa.int64() if score_type == "long" else pa.float64()

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = search(*as_matrix(left), *as_matrix(right))
        columns = [np.concatenate([np.full(len(ids), q, dtype="i8") for q, ids, _ in found] or [np.empty(0, "i8")]),
                   np.concatenate([ids for _, ids, _ in found] or [np.empty(0, "i8")]),
                   np.concatenate([scores for *_, scores in found] or [np.empty(0)])]
        return pa.table([pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.int64(), arrow_score))],
                        names=["query_id", "vec_id", "score"])

    best = candidates.groupBy(PAIRED).cogroup(queries.groupBy(PAIRED)).applyInArrow(run, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_k(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` highest scores, ties to the smaller id, best first."""
    if len(ids) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = scores >= least
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
