"""Declared schemas and readers for the meter tables.

Every table is read with an explicit schema, so a file with a drifted schema
fails at the scan instead of silently changing types downstream, and Spark
never samples files to infer one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterflow.config import CENSUS_FEATURES

CENSUS_TYPE = T.StructType([T.StructField(name, T.StringType()) for name in CENSUS_FEATURES])

SCHEMAS: dict[str, T.StructType] = {
    "meter_docs": T.StructType([
        T.StructField("doc_id", T.StringType()),
        T.StructField("installation_id", T.LongType()),
        T.StructField("readings", T.ArrayType(T.LongType())),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]),
    "meter_reads": T.StructType([
        T.StructField("installation_id", T.LongType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("read_at", T.TimestampType()),
        T.StructField("reading", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]),
    "installations": T.StructType([
        T.StructField("installation_id", T.LongType()),
        T.StructField("account_ref", T.StringType()),
        T.StructField("commune", T.StringType()),
        T.StructField("tariff", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("census", CENSUS_TYPE),
    ]),
    "indicators": T.StructType([
        T.StructField("period", T.IntegerType()),
        T.StructField("unemployment_rate", T.DoubleType()),
        T.StructField("gas_price", T.DoubleType()),
        T.StructField("exchange_rate", T.DoubleType()),
        T.StructField("cpi", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
    ]),
    "medoid_exports": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]),
    "segment_history": T.StructType([
        T.StructField("run", T.IntegerType()),
        T.StructField("installation_id", T.LongType()),
        T.StructField("consumption_cluster", T.IntegerType()),
        T.StructField("census_cluster", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "medoids": T.StructType([
        T.StructField("model", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "stage_control": T.StructType([
        T.StructField("doc_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("needs_interpolation", T.ArrayType(T.LongType())),
        T.StructField("needs_macro_correlations", T.ArrayType(T.LongType())),
        T.StructField("needs_consumption_classification", T.ArrayType(T.LongType())),
        T.StructField("needs_census_classification", T.ArrayType(T.LongType())),
        T.StructField("updated_at", T.TimestampType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table `name` under `root` (`<root>/<name>.parquet`)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one meter table with its declared schema.

    `fmt` may be any file source Spark knows (parquet, json, orc); the
    document-store layout of nested arrays and records maps onto all of them.
    """
    path = table_path(root, name) if fmt == "parquet" else os.path.join(root, name)
    return spark.read.format(fmt).schema(SCHEMAS[name]).load(path)


def meter_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_docs")


def meter_reads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_reads")


def installations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "installations")


def indicators(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "indicators")


def medoids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "medoids")


def stage_control(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stage_control")


def segment_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_history")
