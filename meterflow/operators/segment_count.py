"""How many consumption segments to keep: k-medoids for several counts, fitted side by side.

All counts share every pass over the points, so fitting seven models takes as
many passes as the slowest of them. How well a count separates the installations
is judged by each point's distances to its nearest and second-nearest medoid,
which needs no pairs of points.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import distance as D
from meterflow.operators.centroids import consumption_points
from meterflow.operators.medoid_fit import Medoids, fit_medoids
from meterflow.session import new_run_dir
from meterflow.sources.medoids import MedoidModel

SEGMENT_COUNTS = range(2, 9)
# A new seed lies farther from the others than this share of the points, but is no outlier.
SEED_QUANTILE = 0.9


def as_model(medoids: Medoids) -> MedoidModel:
    """Medoids as constants, labelled by their point's id."""
    return MedoidModel("k", tuple(str(i) for i in range(len(medoids[0][1]))), tuple(i for i, _ in medoids),
                       tuple(v for _, v in medoids))


def seed_points(points: DataFrame, dims: int, most: int) -> Medoids:
    """Up to `most` points with different vectors, each far from those before it; fewer if there are no more.

    The first is the point with the smallest id. So the seeds of a smaller
    count are the first of a larger one's.
    """
    columns = D.vector_columns(F.col("vector"), dims)
    seeds: Medoids = []
    while len(seeds) < most:
        if seeds:
            away = points.select("id", "vector", D.nearest(columns, as_model(seeds))["distance"].alias("d")).where("d > 0")
            far = away.agg(F.percentile_approx("d", SEED_QUANTILE)).first()[0]
            found = away.where(F.col("d") >= far).orderBy("d", "id").limit(1).collect() if far is not None else []
        else:
            found = points.orderBy("id").limit(1).collect()
        if not found:
            break
        seeds.append((found[0]["id"], tuple(found[0]["vector"])))
    return seeds


def compare_counts(points: DataFrame, counts: range, work_dir: str) -> DataFrame:
    """A row per count `k`: its medoids' ids, their `cost` and `silhouette`, and whether it is `chosen`.

    `points` has `id` and `vector`, and is written to `work_dir` once. A count above the number of
    different vectors has no row; the chosen one has the greatest silhouette, the smallest k among equals.
    """
    spark, path = points.sparkSession, os.path.join(work_dir, "points")
    points.select("id", "vector").write.mode("overwrite").parquet(path)
    points = spark.read.parquet(path)
    schema = "k int, medoid_ids array<bigint>, cost double, silhouette double, chosen boolean"
    first = points.first()
    seeds = seed_points(points, len(first["vector"]), max(counts)) if first else []
    starts = {k: sorted(seeds[:k]) for k in counts if k <= len(seeds)}
    if not starts:
        return spark.createDataFrame([], schema)
    dims = len(first["vector"])
    models = fit_medoids(points, starts)

    columns = D.vector_columns(F.col("vector"), dims)
    ranked = points.select(*[D.ranked(columns, as_model(m)).alias(f"r{k}") for k, m in models.items()])
    measures = []
    for k in models:
        near, next_near = F.get(f"r{k}", 0)["distance"], F.get(f"r{k}", 1)["distance"]
        apart = F.when(next_near > 0, (next_near - near) / next_near).otherwise(0.0)
        measures += [F.sum(near).alias(f"cost{k}"), F.avg(apart).alias(f"apart{k}")]
    found = ranked.agg(*measures).first()
    best = max(models, key=lambda k: (found[f"apart{k}"], -k))
    return spark.createDataFrame(
        [(k, [i for i, _ in m], found[f"cost{k}"], found[f"apart{k}"], k == best) for k, m in sorted(models.items())], schema)


def choose_segment_count(spark: SparkSession, root: str) -> DataFrame:
    """Two to eight consumption segments compared, over all complete feature vectors."""
    points = consumption_points(spark, root)
    return compare_counts(points, SEGMENT_COUNTS, new_run_dir(spark, "segment-count"))
