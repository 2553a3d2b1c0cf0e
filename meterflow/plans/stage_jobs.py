"""The four stages as jobs that save their results and hand their work on.

Each job handles every installation: it merges its rows into the meters or
segments table, takes its ids out of its own queue and puts them into the
next stage's. `tables_dir` names the folder that holds these tables (see
`plans.incremental`); jobs given the same folder build on each other's
tables. Without it, a job starts from empty tables in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import CONSUMPTION_FEATURES
from meterflow.operators.correlation import CORRELATION_COLUMNS
from meterflow.plans.incremental import IncrementalRun
from meterflow.session import new_run_dir


def run_stage(spark: SparkSession, root: str, stage: int, tables_dir: str | None) -> IncrementalRun:
    """Run one stage for every installation and commit its tables."""
    run = IncrementalRun(spark, root, tables_dir or new_run_dir(spark, f"stage-{stage}"))
    run.start()
    run.run_stage(stage, everything=True)
    return run


def save_consumption(spark: SparkSession, root: str, tables_dir: str | None = None) -> DataFrame:
    """Stage 1: fill and difference all series into the meters table, and queue them for correlation."""
    return run_stage(spark, root, 1, tables_dir).meters().select(
        "installation_id", "doc_id", "status", "readings", "filled", "consumption")


def save_correlations(spark: SparkSession, root: str, tables_dir: str | None = None) -> DataFrame:
    """Stage 2: merge the correlation columns into the meters table, and queue the ids for segmentation."""
    return run_stage(spark, root, 2, tables_dir).meters().select(
        "installation_id", "status", "consumption", *CORRELATION_COLUMNS)


def save_consumption_segments(spark: SparkSession, root: str, tables_dir: str | None = None) -> DataFrame:
    """Stage 3: merge features and segment into the segments table, and queue the survivors for the census stage."""
    return run_stage(spark, root, 3, tables_dir).segments().where(F.col("consumption_cluster").isNotNull()).select(
        "installation_id", *CONSUMPTION_FEATURES, F.col("consumption_cluster").alias("cluster"),
        F.col("consumption_distance").alias("distance"))


def save_census_segments(spark: SparkSession, root: str, tables_dir: str | None = None) -> DataFrame:
    """Stage 4: merge the census segment into the segments table, and clear the census queue."""
    return run_stage(spark, root, 4, tables_dir).segments().where(F.col("census_status").isNotNull()).select(
        "installation_id", F.col("census_status").alias("status"), F.col("census_cluster").alias("cluster"),
        F.col("census_distance").alias("distance"))


def save_advanced_queue(spark: SparkSession, root: str, tables_dir: str | None = None) -> DataFrame:
    """The queues after stage 1 wrote its results for the installations pending there and handed them on."""
    run = IncrementalRun(spark, root, tables_dir or new_run_dir(spark, "queue-advance"))
    run.start()
    run.run_stage(1)
    return run.queue()
