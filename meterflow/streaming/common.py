"""Shared pieces of the streaming jobs.

Streams read a table folder with Structured Streaming's file source; each
micro-batch is applied with `foreachBatch` to tables kept as versioned
Parquet snapshots (`<table>/v=<batch id>`). A batch only reads versions of
earlier batches and writes its own, so replaying a batch after a failure,
which the checkpoint guarantees to happen with the same rows, rewrites the
same version with the same content: batch merges are idempotent, and the
newest complete version is the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.tables import SCHEMAS


#: Input of one micro-batch, about: a long history is caught up with in several.
MOST_BYTES = 200 << 30


def read_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table `name` under `root`: files `<root>/<name>*.parquet`, or folders of part files so named.

    A micro-batch takes `files_per_trigger` files, or about `MOST_BYTES`. A missing table raises, since a stream over no files would be empty without an error.
    """
    pattern = os.path.join(root, f"{name}*.parquet")
    fs, jpath, _ = _fs(spark, pattern)
    if not fs.globStatus(jpath):
        raise FileNotFoundError(f"no table at {pattern}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MOST_BYTES)
    return reader.parquet(pattern)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop; progress is checkpointed."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Versions `v=<n>` under `path` whose write finished (a `_SUCCESS` marker is present)."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


class VersionedTable:
    """A table kept as one Parquet snapshot per batch version."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema = spark, path, schema

    def version_path(self, version: int) -> str:
        return os.path.join(self.path, f"v={version}")

    def latest(self, before: int | None = None) -> DataFrame:
        """Newest committed version older than `before` (all versions when None); empty at first."""
        versions = [v for v in committed_versions(self.spark, self.path) if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.version_path(versions[-1]))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.version_path(version))


class AppendedTable:
    """A table appended to once per batch (`<path>/batch=<id>`); replaying a batch replaces its part."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema = spark, path, schema

    def part_path(self, batch: int) -> str:
        return os.path.join(self.path, f"batch={batch}")

    def before(self, batch: int) -> DataFrame:
        """Rows appended by earlier batches."""
        parts = [v for v in self._parts() if v < batch]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self.part_path(p) for p in parts])

    def all(self) -> DataFrame:
        return self.before(1 << 62)

    def write(self, df: DataFrame, batch: int) -> None:
        df.write.mode("overwrite").parquet(self.part_path(batch))

    def _parts(self) -> list[int]:
        fs, jpath, jvm = _fs(self.spark, self.path)
        if not fs.exists(jpath):
            return []
        out = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[6:]))
        return sorted(out)


FINGERPRINT = ("fingerprint", "fingerprint_check")


def with_fingerprint(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """`df` with a 96-bit hash of `columns` in two parts, equal for copies of a row."""
    # Hashes skip nulls, so which columns are null counts too.
    parts = [*columns, *[F.isnull(c) for c in columns]]
    return df.withColumn("fingerprint", F.xxhash64(*parts)).withColumn("fingerprint_check", F.hash(*parts))


class DeliveredRows(AppendedTable):
    """The rows of all batches, each distinct one in the batch that delivered it first.

    Copies are recognised by fingerprint against everything delivered before,
    so nothing depends on the order of arrival and nothing is held in state.
    """

    def take(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Keep the rows of `batch` that no earlier batch delivered, and return them."""
        rows = batch.dropDuplicates(list(FINGERPRINT))
        # Only the copies among the earlier rows meet the batch, so the history isn't shuffled for a small one.
        known = self.before(batch_id).join(rows.select(*FINGERPRINT), list(FINGERPRINT), "left_semi").select(*FINGERPRINT)
        self.write(rows.join(known, list(FINGERPRINT), "left_anti"), batch_id)
        return self.spark.read.schema(self.schema).parquet(self.part_path(batch_id))
