"""Refitting segment models: per-label median centroids and k-medoids.

Both work on long (point, feature, value) rows so that the per-feature work
is spread over the cluster; only k medoid vectors (a bounded model) ever
reach the driver, to be used as constants in the next assignment pass.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.config import CONSUMPTION_FEATURES, MODEL_FEATURES
from meterflow.functions import distance as D
from meterflow.operators.correlation import correlation_frame
from meterflow.operators.medoid_fit import fit_medoids
from meterflow.operators.segments import CENSUS_COLUMNS, census_checked, complete_features, consumption_segments
from meterflow.session import new_run_dir
from meterflow.sources import tables
from meterflow.sources.medoids import MAX_MEDOIDS, MedoidModel, load_medoids, medoid_model


def long_values(points: DataFrame, keys: list[str], vector: str) -> DataFrame:
    """(keys..., feature, v): one row per point and vector position."""
    return points.select(*keys, F.posexplode(vector).alias("feature", "v"))


def group_medians(values: DataFrame, keys: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact median of `v` per `keys` (mean of the two middle values for an even count).

    Equal values are counted first, so a value that most rows share is one
    row from then on. A percentile sketch brackets the middle rank, whose
    rank error is at most n / accuracy; running counts over the distinct
    values inside the bracket, on top of the number of values below it, give
    the exact middle. Fails if the bracket misses the middle rank.
    """
    eps = 3.0 / accuracy
    stats = values.groupBy(*keys).agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("q"),
    ).select(*keys, "n", F.get("q", 0).alias("lo"), F.get("q", 1).alias("hi"))
    counted = values.where(F.col("v").isNotNull()).groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c")).join(stats, keys)
    # Everything below the bracket becomes one row per group before the running counts.
    start = F.when(F.col("v") >= F.col("lo"), F.col("v"))
    ranks = counted.where(F.col("v") <= F.col("hi")).groupBy(*keys, "n", start.alias("v")).agg(F.sum("c").alias("c"))
    upto = F.sum("c").over(Window.partitionBy(*keys).orderBy(F.col("v").asc_nulls_first()))
    ranks = ranks.select(*keys, "n", "v", upto.alias("upto"), (upto - F.col("c")).alias("before"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("before") <= rank) & (rank < F.col("upto")), F.col("v")))

    middle = (at(F.floor((F.col("n") - 1) / 2)) + at(F.floor(F.col("n") / 2))) / 2.0
    found = ranks.groupBy(*keys, "n").agg(middle.alias("median"))
    missed = F.raise_error(F.lit("the percentile sketch missed a middle rank; raise its accuracy")).cast("double")
    return found.select(*keys, "n", F.coalesce("median", missed).alias("median"))


def fit_label_medians(points: DataFrame, label: str, vector: str) -> DataFrame:
    """(label, rows, centroid): per label, the per-feature median of its vectors."""
    medians = group_medians(long_values(points, [label], vector), [label, "feature"])
    rows = points.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    per_label = medians.groupBy(label).agg(F.sort_array(F.collect_list(F.struct("feature", "median"))).alias("m"))
    return per_label.join(rows, label).select(
        label, "rows", F.transform("m", lambda e: e["median"]).alias("centroid"))


def labelled_consumption_features(spark: SparkSession, root: str) -> DataFrame:
    """(installation_id, cluster, features) of every complete feature vector under the exported medoids."""
    model = medoid_model(spark, root, "consumption")
    seg = consumption_segments(correlation_frame(spark, root), model)
    return seg.select("installation_id", "cluster", F.array(*CONSUMPTION_FEATURES).alias("features"))


def fit_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Median centroids per label: of the exported medoids themselves, and of the labelled installations."""
    medoids = load_medoids(spark, root)
    fits = []
    for name in MODEL_FEATURES:
        fitted = fit_label_medians(medoids.where(F.col("model") == name), "cluster", "vector")
        fits.append(fitted.select(F.lit(name).alias("model"), F.lit("medoids").alias("fit"), "cluster", "rows",
                                  "centroid"))
    labelled = labelled_consumption_features(spark, root)
    seg = fit_label_medians(labelled, "cluster", "features")
    fits.append(seg.select(F.lit("consumption").alias("model"), F.lit("segments").alias("fit"), "cluster", "rows",
                           "centroid"))
    out = fits[0]
    for f in fits[1:]:
        out = out.unionByName(f)
    return out.select("model", "fit", F.col("cluster").cast("int"), F.col("rows").cast("long"), "centroid")


def centroid_model(fitted: DataFrame, name: str) -> MedoidModel:
    """A fitted centroid table as a constant model (at most `MAX_MEDOIDS` rows)."""
    rows = fitted.orderBy("cluster").limit(MAX_MEDOIDS + 1).collect()
    if len(rows) > MAX_MEDOIDS:
        raise ValueError(f"more than {MAX_MEDOIDS} centroids")
    return MedoidModel(name, MODEL_FEATURES[name], tuple(int(r["cluster"]) for r in rows),
                       tuple(tuple(float(v) for v in r["centroid"]) for r in rows))


def segment_changes_between_models(spark: SparkSession, root: str) -> DataFrame:
    """Labels under the exported medoids against labels under the refitted median centroids."""
    labelled = labelled_consumption_features(spark, root)
    fitted = fit_label_medians(labelled, "cluster", "features")
    model = centroid_model(fitted, "consumption")
    best = D.nearest(D.vector_columns(F.col("features"), len(CONSUMPTION_FEATURES)), model)
    bound = labelled.select("installation_id", F.col("cluster").alias("old_cluster"), best.alias("_b"))
    return bound.select("installation_id", "old_cluster", F.col("_b.cluster").alias("new_cluster"),
                        (F.col("old_cluster") != F.col("_b.cluster")).alias("changed"))


# ---------------------------------------------------------------- k-medoids

def _assign(points: DataFrame, medoids: list[tuple[int, tuple[float, ...]]], dims: int) -> DataFrame:
    """(id, vector, medoid_id, distance): nearest medoid per point, ties to the smaller medoid id."""
    model = MedoidModel("k", tuple(str(i) for i in range(dims)), tuple(m for m, _ in medoids),
                        tuple(v for _, v in medoids))
    best = D.nearest(D.vector_columns(F.col("vector"), dims), model)
    bound = points.select("id", "vector", best.alias("_b"))
    return bound.select("id", "vector", F.col("_b.cluster").cast("long").alias("medoid_id"),
                        F.col("_b.distance").alias("distance"))


def member_costs(assigned: DataFrame, buckets: int = 64) -> DataFrame:
    """(medoid_id, id, cost): each member's sum of Manhattan distances to its cluster's members.

    Manhattan distance separates by feature, and for one feature the sum of
    |v - x_j| over a cluster is v * c - s + (S - s) - v * (N - c), where c
    and s are the count and sum of the cluster's values at or below v and N
    and S their totals. So every member's cost is exact without forming any
    pair of points. The running count and sum are split so that no cluster
    lands in one task: each (cluster, feature) group is cut into value
    ranges at approximate quantiles, running sums are taken within each
    range, and the totals of the lower ranges (a table of at most `buckets`
    rows per group) are added back. Equal values always share a range, so
    ties are counted exactly.
    """
    values = long_values(assigned, ["medoid_id", "id"], "vector")
    group = ["medoid_id", "feature"]
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = values.groupBy(*group).agg(F.percentile_approx("v", fractions, 1000).alias("cuts"))
    v = F.col("v")
    bucketed = values.join(cuts, group).select(
        *group, "id", "v", F.size(F.filter("cuts", lambda c: c < v)).alias("bucket"))
    totals = bucketed.groupBy(*group, "bucket").agg(F.count(v).alias("bn"), F.sum(v).alias("bs"))
    lower = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = totals.select(
        *group, "bucket",
        F.coalesce(F.sum("bn").over(lower), F.lit(0)).alias("n_below"),
        F.coalesce(F.sum("bs").over(lower), F.lit(0.0)).alias("s_below"),
        F.sum("bn").over(whole).alias("n"), F.sum("bs").over(whole).alias("total"),
    )
    running = (Window.partitionBy(*group, "bucket").orderBy("v")
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.select(*group, "id", "v", "bucket",
                            F.count(v).over(running).alias("c_local"), F.sum(v).over(running).alias("s_local"))
    joined = local.join(offsets, [*group, "bucket"])
    cnt_le = F.col("c_local") + F.col("n_below")
    sum_le = F.col("s_local") + F.col("s_below")
    cost = v * cnt_le - sum_le + (F.col("total") - sum_le) - v * (F.col("n") - cnt_le)
    per_feature = joined.select("medoid_id", "id", cost.alias("c"))
    return per_feature.groupBy("medoid_id", "id").agg(F.sum("c").alias("cost"))


def initial_medoids(points: DataFrame, seeds: MedoidModel, dims: int) -> list[tuple[int, tuple[float, ...]]]:
    """For each seed vector, the nearest point (ties to the smaller id) with a vector not yet chosen.

    There are fewer medoids than seeds only if there are fewer distinct points.
    """
    chosen: list[tuple[int, tuple[float, ...]]] = []
    free = points
    for vec in seeds.vectors:
        dist = D.manhattan(D.vector_columns(F.col("vector"), dims), vec)
        for row in free.select("id", "vector", dist.alias("d")).orderBy("d", "id").limit(1).collect():
            vector = tuple(float(x) for x in row["vector"])
            chosen.append((int(row["id"]), vector))
            free = free.where(F.col("vector") != F.array(*map(F.lit, vector)))
    return sorted(chosen)


def kmedoids(points: DataFrame, seeds: MedoidModel, work_dir: str, max_iter: int = 200) -> DataFrame:
    """k-medoids under Manhattan distance by alternating assignment and medoid update.

    `points` has (id, vector). The points are written once to `work_dir` so
    every pass rereads them instead of recomputing their lineage. Each pass
    assigns points to the nearest medoid and moves each medoid to the member
    with the least cost (ties to the smaller id; the current medoid stays
    unless another member is cheaper beyond rounding); the total cost never rises, so the loop reaches a fixed
    point: every medoid is a point, every point is with its nearest medoid,
    and every medoid has the least cost in its cluster. Raises if that takes
    more than `max_iter` passes. Returns (installation_id, medoid_id, distance).
    """
    dims = len(seeds.features)
    path = os.path.join(work_dir, "points")
    points.select("id", "vector").write.mode("overwrite").parquet(path)
    pts = points.sparkSession.read.parquet(path)
    medoids = initial_medoids(pts, seeds, dims)
    medoids = fit_medoids(pts, {0: medoids}, max_iter)[0]
    final = _assign(pts, medoids, dims)
    return final.select(F.col("id").alias("installation_id"), "medoid_id", "distance")


def consumption_points(spark: SparkSession, root: str) -> DataFrame:
    feats = complete_features(correlation_frame(spark, root))
    return feats.select(F.col("installation_id").alias("id"), F.array(*CONSUMPTION_FEATURES).alias("vector"))


def census_points(spark: SparkSession, root: str) -> DataFrame:
    checked = census_checked(tables.installations(spark, root)).where(F.col("census_status") == "ok")
    return checked.select(F.col("installation_id").alias("id"), F.array(*CENSUS_COLUMNS).alias("vector"))


def kmedoids_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Four consumption medoids re-derived from all complete feature vectors, seeded near the exported ones."""
    seeds = medoid_model(spark, root, "consumption")
    return kmedoids(consumption_points(spark, root), seeds, new_run_dir(spark, "kmedoids-consumption"))


def kmedoids_census(spark: SparkSession, root: str) -> DataFrame:
    """Three census medoids re-derived from all usable census vectors, seeded near the exported ones."""
    seeds = medoid_model(spark, root, "census")
    return kmedoids(census_points(spark, root), seeds, new_run_dir(spark, "kmedoids-census"))


def refit_and_reclassify(spark: SparkSession, root: str) -> DataFrame:
    """Refit consumption medoids by k-medoids and label each new medoid after the nearest exported one.

    Labels are matched one to one, closest pairs first, so every refitted
    segment keeps the name of the exported segment it replaces. Returns
    (installation_id, cluster, medoid_id, distance, previous_cluster, changed).
    """
    seeds = medoid_model(spark, root, "consumption")
    points = consumption_points(spark, root)
    assigned = kmedoids(points, seeds, new_run_dir(spark, "refit"))
    medoid_rows = points.join(assigned.select(F.col("medoid_id").alias("id")).distinct(), "id").collect()
    new = {int(r["id"]): tuple(float(x) for x in r["vector"]) for r in medoid_rows}
    pairs = sorted((sum(abs(a - b) for a, b in zip(vec, old)), label, mid)
                   for mid, vec in new.items() for label, old in zip(seeds.labels, seeds.vectors))
    label_of: dict[int, int] = {}
    used: set[int] = set()
    for _, label, mid in pairs:
        if mid not in label_of and label not in used:
            label_of[mid] = label
            used.add(label)
    mapping = spark.createDataFrame(list(label_of.items()), "medoid_id long, cluster int")
    previous = consumption_segments(correlation_frame(spark, root), seeds).select(
        "installation_id", F.col("cluster").alias("previous_cluster"))
    out = assigned.join(F.broadcast(mapping), "medoid_id").join(previous, "installation_id", "left")
    return out.select("installation_id", "cluster", "medoid_id", "distance", "previous_cluster",
                      (F.col("cluster") != F.col("previous_cluster")).alias("changed"))

