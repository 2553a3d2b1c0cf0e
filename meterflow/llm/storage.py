"""Corpus tables and the intermediate tables of an operator's run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import new_run_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` of the corpus under `root`."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


class Workspace:
    """Intermediate tables of one run, kept in the folder that the whole cluster shares.

    A table written here is read back instead of being recomputed, so a lost
    executor costs only the tasks it was running. Leaving the `with` block
    removes the folder, which this run made; what outlives it must be saved
    with `keep` first. Inside the block, Arrow batches have at most `batch_rows`
    rows, if given, for rows that are large, and the shuffle files of each table
    go as soon as it is written, so they don't add up over a run.
    """

    BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
    CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, name: str, batch_rows: int | None = None):
        self.spark, self.batch_rows = spark, batch_rows
        self.path = new_run_dir(spark, name)

    def __enter__(self) -> Workspace:
        self.rows_before, self.clean_up_before = self.spark.conf.get(self.BATCH_ROWS), self.spark.conf.get(self.CLEAN_UP)
        self.spark.conf.set(self.CLEAN_UP, "true")
        if self.batch_rows:
            self.spark.conf.set(self.BATCH_ROWS, str(min(self.batch_rows, int(self.rows_before) or self.batch_rows)))
        return self

    def __exit__(self, *exc) -> None:
        self.spark.conf.set(self.BATCH_ROWS, self.rows_before)
        self.spark.conf.set(self.CLEAN_UP, self.clean_up_before)
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """`df` written as Parquet and read back."""
        path = os.path.join(self.path, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """`df` in a reliable checkpoint, usable after the workspace is gone."""
        return checkpointed(df)


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and saved in the session's checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(new_run_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def small_side(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """`df`, of few fixed-width columns, marked for broadcasting if it has at most `most` rows, and else as it is."""
    return F.broadcast(df) if df.count() <= most else df


def blocks_for(rows: int, rows_per_block: int) -> int:
    """Number of blocks that hold `rows_per_block` rows each on average."""
    return max(1, -(-rows // rows_per_block))


def finite(x):
    """Whether array element `x` is a number: not null, NaN or infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
