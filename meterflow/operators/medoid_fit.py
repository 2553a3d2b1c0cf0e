"""Fitting k-medoids under Manhattan distance, several models in the same passes over the points.

A medoid is the member with the least cost, its sum of distances to its
cluster's members. Manhattan distance separates by feature, so counts and sums
of a cluster's values at and between cuts of each feature give every member a
lower bound of its cost, which is exact if its values are cuts. The values of
the members with the least bounds become cuts until the least bound is exact.
No pass shuffles points or forms pairs of them; what leaves a task grows with
the number of medoids, features and cuts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Medoids = list[tuple[int, tuple[float, ...]]]

# Relative cost improvement below which a medoid stays put: equal costs
# summed in a different order differ only by rounding.
MOVE_TOLERANCE = 1e-9
#: Cuts per feature at the start, and members of each cluster whose values are added to them at a time.
CUTS, COMPARED = 128, 16

Cuts = list[np.ndarray]


def distances(x: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """(points, vectors): Manhattan distances, added up feature by feature."""
    total = np.zeros((len(x), len(vectors)))
    for values, constants in zip(x.T, vectors.T):
        total += np.abs(values[:, None] - constants)
    return total


def places(x: np.ndarray, cuts: Cuts) -> np.ndarray:
    """(features, points): where each value lies among the cuts, odd if it equals one and even if between two."""
    below = [np.searchsorted(c, v) for c, v in zip(cuts, x.T)]
    return np.stack([2 * n + (c[np.minimum(n, len(c) - 1)] == v) for n, c, v in zip(below, cuts, x.T)])


def with_values(cuts: Cuts, vectors: list[tuple[float, ...]]) -> Cuts:
    return [np.union1d(c, v) for c, v in zip(cuts, np.array(vectors).T)]


def clustered(models: dict[int, Medoids]) -> Callable:
    """A function from Arrow batches of points to their ids and vectors, and their cluster numbers in each model."""
    vectors = {k: np.array([v for _, v in m]) for k, m in models.items()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                # Medoids are in order of their ids, so ties go to the smaller id.
                yield batch.column("id").to_numpy(), x, {k: distances(x, v).argmin(axis=1) for k, v in vectors.items()}
    return read


def feature_cuts(points: DataFrame, dims: int) -> Cuts:
    """Different values of each feature, at about equal shares of the points."""
    shares = [i / (CUTS - 1) for i in range(CUTS)]
    found = points.agg(*[F.percentile_approx(F.get("vector", j), shares, 10 * CUTS).alias(f"f{j}") for j in range(dims)]).first()
    return [np.unique(np.array(values)) for values in found]


def value_tables(points: DataFrame, models: dict[int, Medoids], cuts: dict[int, Cuts]) -> dict[int, np.ndarray]:
    """Per model (4, features, clusters, places): what `cost_bounds` needs of the clusters' values.

    Values count from their cluster's medoid, as sums of large ones would lose the small differences.
    """
    read, dims = clustered(models), len(next(iter(cuts.values())))
    centres = {k: np.array([v for _, v in m]) for k, m in models.items()}
    widths = {k: 2 * max(map(len, cuts[k])) + 1 for k in models}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {k: np.zeros((2, dims, len(m) * widths[k])) for k, m in models.items()}
        for _, x, clusters in read(batches):
            for k, cluster in clusters.items():
                centred = x - centres[k][cluster]
                for j, at in enumerate(places(x, cuts[k])):
                    cell = cluster * widths[k] + at
                    found[k][0, j] += np.bincount(cell, minlength=found[k].shape[2])
                    found[k][1, j] += np.bincount(cell, weights=centred[:, j], minlength=found[k].shape[2])
        for k, (n, total) in found.items():
            feature, cell = np.nonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(cell), k, np.int32)), pa.array(feature), pa.array(cell), pa.array(n[feature, cell]),
                 pa.array(total[feature, cell])], names=["k", "feature", "cell", "n", "total"])

    cells = points.mapInArrow(run, "k int, feature long, cell long, n double, total double")
    rows = cells.groupBy("k", "feature", "cell").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow()
    k_of, feature, cell, n, total = (rows.column(c).to_numpy() for c in ("k", "feature", "cell", "n", "total"))
    out = {}
    for k, m in models.items():
        mine = k_of == k
        own = np.zeros((2, dims, len(m) * widths[k]))
        own[:, feature[mine], cell[mine]] = n[mine], total[mine]
        inside, added = own.reshape(2, dims, len(m), widths[k])
        (n_upto, n_all), (upto, everything) = ((a.cumsum(axis=2), a.sum(axis=2, keepdims=True)) for a in (inside, added))
        out[k] = np.stack([n_upto - inside - (n_all - n_upto), everything - upto - (upto - added), inside, added])
    return out


def cost_bounds(x: np.ndarray, cuts: Cuts, cluster: np.ndarray, medoids: Medoids, table: np.ndarray) -> np.ndarray:
    """A lower bound of each point's cost in its cluster, exact in features where it equals a cut.

    Distances to values at other places add up exactly. The sum of |v - x| over
    the n values x at v's own place is at least |n * v - sum of x|.
    """
    bound, at = np.zeros(len(x)), places(x, cuts)
    for j, v in enumerate((x - np.array([v for _, v in medoids])[cluster]).T):
        slope, base, n, total = table[:, j, cluster, at[j]]
        bound += slope * v + base + np.abs(n * v - total)
    return bound


def promising_members(points: DataFrame, models: dict[int, Medoids], cuts: dict[int, Cuts], tables: dict[int, np.ndarray],
                      most: int = COMPARED) -> dict[tuple[int, int], list]:
    """For each model and cluster, up to `most` members with different vectors and the least bounds, in that order."""
    read = clustered(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for ids, x, clusters in read(batches):
            for k, cluster in clusters.items():
                bounds = cost_bounds(x, cuts[k], cluster, models[k], tables[k])
                for c in range(len(models[k])):
                    mine, kept = cluster == c, least.get((k, c))
                    if kept and len(kept[0]) == most:
                        mine &= bounds <= kept[0][-1]
                    if not mine.any():
                        continue
                    new = bounds[mine], ids[mine], x[mine]
                    found = [np.concatenate(pair) for pair in zip(kept, new)] if kept else new
                    order = np.lexsort((found[1], found[0]))
                    _, first = np.unique(found[2][order], axis=0, return_index=True)
                    least[k, c] = tuple(a[order[np.sort(first)[:most]]] for a in found)
        for (k, c), (bounds, ids, x) in least.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), k, np.int32)), pa.array(np.full(len(ids), c, np.int32)), pa.array(bounds),
                 pa.array(ids), pa.array(list(x), pa.list_(pa.float64()))], names=["k", "cluster", "bound", "id", "vector"])

    found = points.mapInArrow(run, "k int, cluster int, bound double, id long, vector array<double>")
    found = found.groupBy("k", "cluster", "vector").agg(F.min("bound").alias("bound"), F.min("id").alias("id"))
    rank = F.row_number().over(Window.partitionBy("k", "cluster").orderBy("bound", "id"))
    members: dict[tuple[int, int], list] = {}
    for r in found.withColumn("rank", rank).where(F.col("rank") <= most).orderBy("k", "cluster", "rank").collect():
        members.setdefault((r["k"], r["cluster"]), []).append((r["bound"], r["id"], tuple(r["vector"])))
    return members


def best_members(points: DataFrame, models: dict[int, Medoids], cuts: dict[int, Cuts]) -> tuple[dict[int, Medoids], dict[int, list]]:
    """Each model with every medoid moved to its cluster's member with the least cost, and the vectors of members close to that.

    A medoid stays unless another member is cheaper beyond rounding.
    """
    moved: dict[int, Medoids] = {}
    close: dict[int, list] = {}
    left, cuts = models, {k: with_values(cuts[k], [v for _, v in m]) for k, m in models.items()}
    while left:
        tables = value_tables(points, left, cuts)
        members = promising_members(points, left, cuts, tables)
        for k, medoids in left.items():
            vectors = np.array([v for _, v in medoids])
            costs = cost_bounds(vectors, cuts[k], np.arange(len(medoids)), medoids, tables[k])
            close[k], best = [v for c in range(len(medoids)) for _, _, v in members[k, c]], []
            for c, (medoid, cost) in enumerate(zip(medoids, costs)):
                bound, i, vector = members[k, c][0]
                if bound >= cost - MOVE_TOLERANCE * max(1.0, abs(cost)):
                    best.append(medoid)
                elif (places(np.array([vector]), cuts[k]) % 2).all():
                    best.append((i, vector))
            if len(best) == len(medoids):
                moved[k] = sorted(best)
            else:
                cuts[k] = with_values(cuts[k], close[k])
        left = {k: m for k, m in left.items() if k not in moved}
    return moved, close


def fit_medoids(points: DataFrame, models: dict[int, Medoids], max_iter: int = 200) -> dict[int, Medoids]:
    """k-medoids from each of the given starts, whose medoids are in order of their ids.

    `points` has `id` and `vector`, is read several times a pass and so should be a
    stored table. Every pass gives the points to their nearest medoid in each model
    and moves each medoid to the member with the least cost; the total cost never
    rises, so this ends at a fixed point. A model that has settled takes no part in
    further passes. Raises if some still move after `max_iter` passes.
    """
    moving = {k: m for k, m in models.items() if m}
    if not moving:
        return models
    points = points.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    shared = feature_cuts(points, len(next(iter(moving.values()))[0][1]))
    cuts = dict.fromkeys(moving, shared)
    for _ in range(max_iter):
        moved, close = best_members(points, moving, cuts)
        moving = {k: m for k, m in moved.items() if m != moving[k]}
        models = models | moving
        if not moving:
            return models
        # Medoids move little from pass to pass, so the next best members are likely to lie close to these.
        cuts = {k: with_values(shared, close[k]) for k in moving}
    raise RuntimeError(f"medoids still moved after {max_iter} passes")
