"""Raw reading documents: one current document per installation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import new_run_dir
from meterflow.sources import tables


DOC_COLUMNS = ("doc_id", "readings", "loaded_at", "source")


def current_documents(docs: DataFrame, columns: tuple[str, ...] = DOC_COLUMNS) -> DataFrame:
    """Latest document per installation: greatest loaded_at, ties to greatest doc_id.

    Expressed as an aggregate (`max_by` over a unique ordering key), so each
    input partition keeps only its best document per installation before the
    shuffle: an installation with a very large number of versions is reduced
    map-side instead of landing whole in one task, as a window would.
    Documents without installation_id are dropped. `versions` counts the
    installation's documents. Only `columns` of the winning document travel
    through the shuffle.
    """
    doc = F.struct(*columns)
    order = F.struct("loaded_at", "doc_id")
    return (
        docs.where(F.col("installation_id").isNotNull())
        .groupBy("installation_id")
        .agg(F.max_by(doc, order).alias("d"), F.count(F.lit(1)).alias("versions"))
        .select("installation_id", *[F.col(f"d.{c}").alias(c) for c in columns], "versions")
    )


def normalise_source(source):
    return F.lower(F.trim(source))


def current_table(docs: DataFrame) -> DataFrame:
    """Current reading document per installation, source normalised, with its version count."""
    current = current_documents(docs)
    return current.select(
        "installation_id", "doc_id", "readings", "loaded_at",
        normalise_source(F.col("source")).alias("source"), "versions",
    )


def write_ingested_docs(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Ingest documents into three tables under `out_dir`.

    current: one document per installation; history: superseded documents,
    unchanged; quarantine: documents without installation_id, with reason
    no_key. Returns the table paths.
    """
    docs = tables.meter_docs(spark, root)
    paths = {name: os.path.join(out_dir, name) for name in ("current", "history", "quarantine")}
    current_table(docs).write.mode("overwrite").parquet(paths["current"])
    current = spark.read.parquet(paths["current"])
    keyed = docs.where(F.col("installation_id").isNotNull())
    keyed.join(current.select("doc_id"), "doc_id", "left_anti").write.mode("overwrite").parquet(paths["history"])
    (docs.where(F.col("installation_id").isNull()).withColumn("reason", F.lit("no_key"))
     .write.mode("overwrite").parquet(paths["quarantine"]))
    return paths


def ingest_meter_docs(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the reading documents and return the current-readings table as written."""
    paths = write_ingested_docs(spark, root, new_run_dir(spark, "ingest-docs"))
    return spark.read.parquet(paths["current"])
