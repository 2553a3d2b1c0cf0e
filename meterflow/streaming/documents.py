"""Streaming jobs over reading documents and control documents.

Each micro-batch is merged by key into versioned snapshots (see
`streaming.common`): a document replaces an installation's current one only
when its (loaded_at, doc_id) is greater, so the final table does not depend
on the order in which documents arrive, and a replayed batch rewrites its
own version identically.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.operators.consumption import consumption_stage
from meterflow.operators.correlation import correlation_stage
from meterflow.operators.queues import queue_from_control_frame
from meterflow.operators.segments import census_segments, consumption_segments
from meterflow.plans.full_run import join_segments
from meterflow.session import new_run_dir
from meterflow.sources import tables
from meterflow.sources.documents import normalise_source
from meterflow.sources.indicators import indicator_window, latest_revisions
from meterflow.sources.medoids import medoid_model
from meterflow.sources.tables import SCHEMAS
from meterflow.streaming.common import AppendedTable, VersionedTable, read_stream, run_available

CURRENT_SCHEMA = T.StructType([
    T.StructField("installation_id", T.LongType()), T.StructField("doc_id", T.StringType()),
    T.StructField("readings", T.ArrayType(T.LongType())), T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source", T.StringType()), T.StructField("versions", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType(SCHEMAS["meter_docs"].fields + [T.StructField("reason", T.StringType())])
QUEUE_SCHEMA = "stage int, installation_id bigint"
SEGMENT_SCHEMA = "installation_id bigint, consumption_cluster int, census_cluster int"


def newest(docs: DataFrame) -> DataFrame:
    """Per installation, the document with the greatest (loaded_at, doc_id), summing `versions`."""
    doc = F.struct("doc_id", "readings", "loaded_at", "source")
    return docs.groupBy("installation_id").agg(
        F.max_by(doc, F.struct("loaded_at", "doc_id")).alias("d"), F.sum("versions").alias("versions"),
    ).select("installation_id", "d.doc_id", "d.readings", "d.loaded_at", "d.source",
             F.col("versions").cast("long").alias("versions"))


class CurrentDocsStream:
    """Keeps the current-readings table, a quarantine of keyless documents and a stage-1 queue of changes."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir
        self.current = VersionedTable(spark, os.path.join(state_dir, "current"), CURRENT_SCHEMA)
        self.quarantine = AppendedTable(spark, os.path.join(state_dir, "quarantine"), QUARANTINE_SCHEMA)
        self.queue = AppendedTable(spark, os.path.join(state_dir, "queue"), QUEUE_SCHEMA)

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge one batch; returns the ids whose current document changed."""
        self.quarantine.write(batch.where(F.col("installation_id").isNull()).withColumn("reason", F.lit("no_key")),
                              batch_id)
        keyed = batch.where(F.col("installation_id").isNotNull()).select(
            "installation_id", "doc_id", "readings", "loaded_at", normalise_source(F.col("source")).alias("source"),
            F.lit(1).cast("long").alias("versions"))
        touched = keyed.select("installation_id").distinct()
        prev = self.current.latest(before=batch_id)
        merged = newest(prev.join(touched, "installation_id", "left_semi").unionByName(keyed))
        self.current.write(prev.join(touched, "installation_id", "left_anti").unionByName(merged), batch_id)
        now = self.current.latest(before=batch_id + 1).join(touched, "installation_id", "left_semi")
        before = prev.select("installation_id", F.col("doc_id").alias("prev_doc"))
        changed = now.join(before, "installation_id", "left").where(
            F.col("prev_doc").isNull() | (F.col("prev_doc") != F.col("doc_id"))).select("installation_id")
        self.queue.write(changed.select(F.lit(1).alias("stage"), "installation_id"), batch_id)
        return self.spark.read.schema(QUEUE_SCHEMA).parquet(self.queue.part_path(batch_id)).select("installation_id")

    def run(self, root: str, handler=None, files_per_trigger: int | None = None) -> None:
        stream = read_stream(self.spark, root, "meter_docs", files_per_trigger)
        apply = handler or (lambda batch, batch_id: self.merge(batch, batch_id))
        run_available(stream.writeStream.foreachBatch(apply), os.path.join(self.state_dir, "checkpoint"))


def stream_docs_upsert(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The current-readings table kept up to date from a stream of reading documents."""
    job = CurrentDocsStream(spark, state_dir or new_run_dir(spark, "stream-docs"))
    job.run(root)
    return job.current.latest()


def stream_segment_refresh(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Both segments recomputed for installations whose current document changes, as documents stream in.

    Model parameters (indicator window, medoids) are loaded once. Each
    batch reruns stages 1 to 4 only for the changed installations and
    replaces their rows; an installation that no longer survives stage 3
    loses its row.
    """
    window = indicator_window(latest_revisions(tables.indicators(spark, root)))
    cons_model = medoid_model(spark, root, "consumption")
    cens_model = medoid_model(spark, root, "census")
    job = CurrentDocsStream(spark, state_dir or new_run_dir(spark, "stream-segments"))
    segments = VersionedTable(spark, os.path.join(job.state_dir, "segments"), SEGMENT_SCHEMA)
    registry = tables.installations(spark, root)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        changed = job.merge(batch, batch_id)
        current = job.current.latest(before=batch_id + 1).join(changed, "installation_id", "left_semi")
        stage1 = consumption_stage(current.select("installation_id", "doc_id", "readings"))
        seg3 = consumption_segments(correlation_stage(stage1, window), cons_model).select(
            "installation_id", F.col("cluster").alias("consumption_cluster"),
            F.col("distance").alias("consumption_distance"))
        seg4 = census_segments(registry.join(changed, "installation_id", "left_semi"), cens_model)
        fresh = join_segments(seg3, seg4).select("installation_id", "consumption_cluster", "census_cluster")
        prev = segments.latest(before=batch_id)
        segments.write(prev.join(changed, "installation_id", "left_anti").unionByName(fresh), batch_id)

    job.run(root, refresh)
    return segments.latest()


def stream_queue_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The long queue table maintained from control documents arriving as a stream.

    A repeated document (same doc_id) counts once: the latest version of
    each document is kept and the queue is derived from those documents.
    """
    state = state_dir or new_run_dir(spark, "stream-queue")
    control = VersionedTable(spark, os.path.join(state, "control"), SCHEMAS["stage_control"])
    queue = VersionedTable(spark, os.path.join(state, "queue"), "stage int, installation_id bigint, docs bigint")

    def apply(batch: DataFrame, batch_id: int) -> None:
        prev = control.latest(before=batch_id)
        docs = prev.unionByName(batch).groupBy("doc_id").agg(
            F.max_by(F.struct(*[c for c in SCHEMAS["stage_control"].fieldNames()]), F.col("updated_at")).alias("d"))
        control.write(docs.select("d.*"), batch_id)
        latest = control.latest(before=batch_id + 1)
        queue.write(queue_from_control_frame(latest).select(F.col("stage").cast("int"), "installation_id",
                                                            F.col("docs").cast("long")), batch_id)

    stream = read_stream(spark, root, "stage_control")
    run_available(stream.writeStream.foreachBatch(apply), os.path.join(state, "checkpoint"))
    return queue.latest()
