"""Segment medoids exported by the modelling team.

The export is long: one row per model, line and feature, with the value as
text using a decimal comma. A model is a small, fixed-size parameter (k
medoids times its features); it is validated, then used as constants in the
classification expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import MODEL_FEATURES
from meterflow.functions.text import parse_decimal_comma
from meterflow.sources import tables

# Features by the headings of older wide exports.
OLDER_HEADINGS = {
    "mediaConsumos": "mean", "sdConsumos": "std", "medianaConsumos": "median", "maxConsumos": "max",
    "minConsumos": "min", "unemploymentRateCorr": "unemployment_r", "CPIBase2015Corr": "cpi_r",
    "exchangeCorr": "exchange_r", "CANT_HOG": "households", "EDAD_15A64": "age_15_64", "HOMBRES": "men",
    "INDIGENAS": "indigenous", "INMIGRANTES": "immigrants", "MATACEP": "acceptable_materials", "v1_Casa": "house",
    "v1_Departamento": "apartment", "v3a_Albanyileria": "wall_masonry", "v3a_Hormigon": "wall_concrete",
    "v3b_Hormigon": "roof_concrete", "v3b_Metal": "roof_metal",
}

# Upper bound on medoids per model; a larger export is not a segment model.
MAX_MEDOIDS = 1000


class InvalidMedoids(ValueError):
    """The medoid export is incomplete, repeats a feature or holds an unreadable value."""


@dataclass(frozen=True)
class MedoidModel:
    """Medoid vectors of one model, labelled by their line in the export."""

    name: str
    features: tuple[str, ...]
    labels: tuple[int, ...]
    vectors: tuple[tuple[float, ...], ...]


def medoid_vectors(raw: DataFrame) -> DataFrame:
    """(model, cluster, vector, bad) with the vector in each model's feature order.

    `bad` counts missing, repeated and unreadable values; a valid model has 0
    on every line.
    """
    parts = []
    for model, features in MODEL_FEATURES.items():
        rows = raw.where(F.col("model") == model)
        per_line = rows.groupBy("line_no").agg(
            *[F.count(F.when(F.col("feature") == f, 1)).alias(f"n_{i}") for i, f in enumerate(features)],
            *[F.max(F.when(F.col("feature") == f, parse_decimal_comma(F.col("value")))).alias(f"v_{i}")
              for i, f in enumerate(features)],
            F.count(F.when(~F.col("feature").isin(*features), 1)).alias("unknown"),
        )
        bad = sum((F.col(f"n_{i}") != 1).cast("int") + F.col(f"v_{i}").isNull().cast("int")
                  for i in range(len(features))) + F.col("unknown")
        parts.append(per_line.select(
            F.lit(model).alias("model"), F.col("line_no").alias("cluster"),
            F.array(*[F.col(f"v_{i}") for i in range(len(features))]).alias("vector"),
            bad.alias("bad"),
        ))
    return parts[0].unionByName(parts[1])


def load_medoids(spark: SparkSession, root: str) -> DataFrame:
    """Validated medoid vectors: one row per model and cluster (the export line).

    Fails on an unreadable value, a missing feature or a feature repeated on a line.
    """
    vectors = medoid_vectors(tables.medoids(spark, root))
    bad = vectors.where(F.col("bad") > 0).select("model", "cluster").limit(5).collect()
    if bad:
        raise InvalidMedoids(f"unreadable, missing or repeated medoid features at {bad}")
    return vectors.drop("bad")


def medoid_model(spark: SparkSession, root: str, model: str) -> MedoidModel:
    """One validated model as constants.

    A model is at most `MAX_MEDOIDS` lines of a few features, so its export
    rows are read in one scan-only action, with the bound checked, and
    checked on the driver: every line must have each feature exactly once,
    with a value that reads as a finite number once the decimal comma
    becomes a point.
    """
    features = MODEL_FEATURES[model]
    bound = MAX_MEDOIDS * (len(features) + 1)
    raw = tables.medoids(spark, root).where(F.col("model") == model)
    rows = raw.select("line_no", "feature", parse_decimal_comma(F.col("value")).alias("v")).limit(bound + 1).collect()
    if not rows:
        raise InvalidMedoids(f"no medoids for model {model}")
    if len(rows) > bound:
        raise InvalidMedoids(f"model {model} has more than {MAX_MEDOIDS} medoids")
    lines: dict[int, dict[str, list]] = {}
    for r in rows:
        lines.setdefault(r["line_no"], {}).setdefault(r["feature"], []).append(r["v"])
    labels, vectors = [], []
    for label in sorted(lines):
        values = lines[label]
        problems = [f for f in features if len(values.get(f, [])) != 1 or values[f][0] is None]
        problems += [f for f in values if f not in features]
        if problems:
            raise InvalidMedoids(f"{model} medoid line {label}: missing, repeated or unreadable {problems}")
        labels.append(int(label))
        vectors.append(tuple(float(values[f][0]) for f in features))
    return MedoidModel(name=model, features=features, labels=tuple(labels), vectors=tuple(vectors))


def wide_medoids(files: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """`files` with a row per medoid in their text `content`: its `vector`, and `cluster`, its place among the medoids from 1.

    Columns are matched by heading, in any order; empty lines don't count. Fails
    on a missing, repeated or unknown heading and on an unreadable value.
    """
    def feature(heading):
        name = F.regexp_replace(F.trim(F.translate(heading, '"', "")), r"^(census|censo)\.", "")
        known = F.create_map(*[F.lit(x) for pair in OLDER_HEADINGS.items() for x in pair])
        return F.coalesce(F.try_element_at(known, name), name)

    others = [c for c in files.columns if c != "content"]
    lines = F.split(F.regexp_replace("content", "\r", ""), "\n")
    medoids = F.filter(F.slice(lines, 2, F.size(lines)), lambda line: F.trim(line) != "")
    rows = (files.select(*others, F.transform(F.split(F.get(lines, F.lit(0)), ";"), feature).alias("names"),
                         F.posexplode(medoids).alias("before", "line"))
            .withColumn("cluster", F.col("before") + 1).withColumn("fields", F.split("line", ";")))
    values = [parse_decimal_comma(F.translate(F.get("fields", (F.array_position("names", f) - 1).cast("int")), '"', ""))
              for f in features]
    rows = rows.withColumn("vector", F.array(*values))
    good = ((F.size("names") == len(features)) & (F.size("fields") == len(features))
            & F.forall("vector", lambda v: v.isNotNull()))
    problem = F.raise_error(F.concat(F.lit("unreadable, missing or repeated medoid features: "), "line"))
    return rows.select(*others, "cluster", F.when(good, F.col("vector")).otherwise(problem).alias("vector"))


def read_medoid_csv(spark: SparkSession, path: str, features: tuple[str, ...]) -> DataFrame:
    """Medoids of a wide export file: semicolons, a quoted header, decimal commas; labelled in their order from 1."""
    return wide_medoids(spark.read.text(path, wholetext=True).withColumnRenamed("value", "content"), features)


def load_medoid_exports(spark: SparkSession, root: str) -> DataFrame:
    """Medoid vectors of every exported file, in each model's feature order."""
    files = tables.read_table(spark, root, "medoid_exports")
    parts = [wide_medoids(files.where(F.col("model") == model), features) for model, features in MODEL_FEATURES.items()]
    return parts[0].unionByName(parts[1])


def newest_exported_model(spark: SparkSession, root: str, model: str) -> MedoidModel:
    """The latest exported file of a model (ties to the greatest file name) as constants; fails when it has none."""
    files = tables.read_table(spark, root, "medoid_exports").where(F.col("model") == model)
    newest = files.orderBy(F.desc("exported_at"), F.desc("file_name")).limit(1)
    features = MODEL_FEATURES[model]
    rows = wide_medoids(newest, features).select("cluster", "vector").limit(MAX_MEDOIDS + 1).collect()
    if not rows:
        raise InvalidMedoids(f"no exported medoids for model {model}")
    if len(rows) > MAX_MEDOIDS:
        raise InvalidMedoids(f"model {model} has more than {MAX_MEDOIDS} medoids")
    rows.sort(key=lambda r: r["cluster"])
    return MedoidModel(model, features, tuple(r["cluster"] for r in rows), tuple(tuple(r["vector"]) for r in rows))
