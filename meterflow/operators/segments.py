"""Stages 3 and 4: consumption and census segments by nearest medoid.

Both stages are row-local: features are derived within each installation's
row and compared with a few constant medoid vectors. Stage 3 uses the
consumption profile and three indicator correlations; stage 4 uses the
twelve census shares of the installation's block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import CENSUS_FEATURES, CONSUMPTION_FEATURES
from meterflow.functions import distance as D
from meterflow.functions.frames import keep_rows
from meterflow.functions.series import with_profile
from meterflow.functions.text import is_finite, parse_decimal_point
from meterflow.operators.correlation import correlation_frame
from meterflow.sources import tables
from meterflow.sources.medoids import MedoidModel, medoid_model

PROFILE_FEATURES = ("mean", "std", "median", "max", "min")


# ---------------------------------------------------------------- stage 3

def consumption_features(correlated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight consumption features of every ok stage-2 row, before validation.

    Features are named as in the medoid export and matched to it by name:
    mean, std, median, max, min, unemployment_r, cpi_r, exchange_r. The
    gas-price correlation is not a feature.
    """
    ok = correlated.where(F.col("status") == "ok")
    cols = ["installation_id", *keep, "unemployment_r", "cpi_r", "exchange_r"]
    prof = with_profile(ok, "consumption", "_p", keep=cols)
    return prof.select("installation_id", *keep, *[F.col(f"_p.{f}").alias(f) for f in PROFILE_FEATURES],
                       "unemployment_r", "cpi_r", "exchange_r")


def feature_check(features: DataFrame) -> DataFrame:
    """Add `feature_status` (missing, invalid_features, ok) and `bad` to feature rows.

    missing: the profile is null (fewer than the minimum values);
    invalid_features: some feature is null, NaN or infinite; a correlation
    of exactly -1 is valid.
    """
    bad = sum((~is_finite(F.col(f))).cast("int") for f in CONSUMPTION_FEATURES)
    status = (
        F.when(F.col("mean").isNull(), "missing")
        .when(bad > 0, "invalid_features")
        .otherwise("ok")
    )
    return features.select("*", status.alias("feature_status"), bad.cast("int").alias("bad"))


def complete_features(correlated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows whose eight features are all present and finite."""
    checked = feature_check(consumption_features(correlated, keep))
    return keep_rows(checked, F.col("feature_status") == "ok").drop("feature_status", "bad")


def classify_features(features: DataFrame, model: MedoidModel, names: tuple[str, ...] = CONSUMPTION_FEATURES,
                      cluster: str = "cluster", dist: str = "distance") -> DataFrame:
    """Add the nearest medoid's label and distance to validated feature rows."""
    best = D.nearest([F.col(n) for n in names], model)
    return features.select("*", best.alias("_best")).select(
        *features.columns, F.col("_best.cluster").alias(cluster), F.col("_best.distance").alias(dist),
    )


def consumption_segments(correlated: DataFrame, model: MedoidModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage 3 over stage-2 rows: complete features, cluster and distance."""
    return classify_features(complete_features(correlated, keep), model)


def consumption_segment_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage 3: profile usable series and assign the nearest consumption medoid."""
    model = medoid_model(spark, root, "consumption")
    seg = consumption_segments(correlation_frame(spark, root), model)
    return seg.select("installation_id", *CONSUMPTION_FEATURES, "cluster", "distance")


def validate_features(spark: SparkSession, root: str) -> DataFrame:
    """Status of each ok stage-2 row's feature vector before any row is dropped."""
    checked = feature_check(consumption_features(correlation_frame(spark, root)))
    return checked.select("installation_id", F.col("feature_status").alias("status"), "bad")


def drop_incomplete_features(spark: SparkSession, root: str) -> DataFrame:
    """Installations whose eight consumption features are all present and finite."""
    return complete_features(correlation_frame(spark, root)).select("installation_id", *CONSUMPTION_FEATURES)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The eight features packed into one vector in the medoid export's order."""
    feats = complete_features(correlation_frame(spark, root))
    return feats.select("installation_id", F.array(*CONSUMPTION_FEATURES).alias("features"))


def classify_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Nearest consumption medoid of every complete feature vector."""
    model = medoid_model(spark, root, "consumption")
    seg = consumption_segments(correlation_frame(spark, root), model)
    return seg.select("installation_id", "cluster", "distance")


# ---------------------------------------------------------------- stage 4

def census_parsed(installations: DataFrame) -> DataFrame:
    """(installation_id, census_null, c_<field>...) with each census field read as a number."""
    return installations.select(
        "installation_id", F.col("census").isNull().alias("census_null"),
        *[parse_decimal_point(F.col(f"census.{f}")).alias(f"c_{f}") for f in CENSUS_FEATURES],
    )


def census_checked(installations: DataFrame) -> DataFrame:
    """Parsed census fields with `bad_fields` and `census_status` (missing, invalid_features, ok)."""
    parsed = census_parsed(installations)
    bad = sum(F.col(f"c_{f}").isNull().cast("int") for f in CENSUS_FEATURES)
    status = F.when(F.col("census_null"), "missing").when(bad > 0, "invalid_features").otherwise("ok")
    return parsed.select(
        "*", F.when(~F.col("census_null"), bad).cast("int").alias("bad_fields"), status.alias("census_status"),
    )


CENSUS_COLUMNS = tuple(f"c_{f}" for f in CENSUS_FEATURES)


def census_segments(installations: DataFrame, model: MedoidModel) -> DataFrame:
    """Stage 4 over registry rows: (installation_id, status, cluster, distance) for every row."""
    checked = census_checked(installations)
    best = D.nearest([F.col(c) for c in CENSUS_COLUMNS], model)
    bound = checked.select("installation_id", "census_status", best.alias("_best"))
    ok = F.col("census_status") == "ok"
    return bound.select(
        "installation_id", F.col("census_status").alias("status"),
        F.when(ok, F.col("_best.cluster")).alias("cluster"), F.when(ok, F.col("_best.distance")).alias("distance"),
    )


def census_segment_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage 4: nearest census medoid from each installation's twelve census shares."""
    model = medoid_model(spark, root, "census")
    return census_segments(tables.installations(spark, root), model)


def census_vector_frame(installations: DataFrame) -> DataFrame:
    checked = census_checked(installations)
    vector = F.when(F.col("census_status") == "ok", F.array(*CENSUS_COLUMNS))
    return checked.select("installation_id", vector.alias("vector"), "bad_fields")


def census_vector(spark: SparkSession, root: str) -> DataFrame:
    """Each census record as twelve doubles in medoid order, null when any field is unusable."""
    return census_vector_frame(tables.installations(spark, root))


def classify_census(spark: SparkSession, root: str) -> DataFrame:
    """Nearest census medoid of every installation with a usable census record."""
    seg = census_segment_job(spark, root)
    return seg.where(F.col("status") == "ok").select("installation_id", "cluster", "distance")


# ---------------------------------------------------------------- distances to every medoid

def _ranked_frame(spark: SparkSession, root: str) -> DataFrame:
    """(model, installation_id, ranked): every medoid's distance, nearest first, both models."""
    consumption = medoid_model(spark, root, "consumption")
    census = medoid_model(spark, root, "census")
    feats = complete_features(correlation_frame(spark, root))
    cons = feats.select(F.lit("consumption").alias("model"), "installation_id",
                        D.ranked([F.col(f) for f in CONSUMPTION_FEATURES], consumption).alias("ranked"))
    checked = census_checked(tables.installations(spark, root)).where(F.col("census_status") == "ok")
    cens = checked.select(F.lit("census").alias("model"), "installation_id",
                          D.ranked([F.col(c) for c in CENSUS_COLUMNS], census).alias("ranked"))
    return cons.unionByName(cens)


def medoid_distances(spark: SparkSession, root: str) -> DataFrame:
    """Manhattan distance from every installation to every medoid of both models (long form)."""
    ranked = _ranked_frame(spark, root)
    return ranked.select("model", "installation_id", F.inline("ranked")).select(
        "model", "installation_id", "cluster", "distance",
    )


def segment_margin(spark: SparkSession, root: str) -> DataFrame:
    """Nearest and second-nearest medoid per model and installation, and the gap between them."""
    ranked = _ranked_frame(spark, root)
    first, second = F.get("ranked", 0), F.get("ranked", 1)
    return ranked.select(
        "model", "installation_id", first["cluster"].alias("cluster"), first["distance"].alias("distance"),
        second["cluster"].alias("second"), (second["distance"] - first["distance"]).alias("margin"),
    )
