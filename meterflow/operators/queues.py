"""Per-stage work queues held in control documents.

Control documents list pending installations per stage in four arrays. They
are turned into one long table `queue(stage, installation_id)`, so that a
stage selects its work with a semi-join and hands ids on with set
operations instead of driver-side id lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import STAGE_QUEUES
from meterflow.sources import tables
from meterflow.sources.documents import current_documents


def _stage_entries() -> F.Column:
    return F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(col).alias("ids"))
                     for stage, col in STAGE_QUEUES.items()])


def control_entries(control: DataFrame) -> DataFrame:
    """(doc_id, stage, installation_id) once per document, stage and distinct non-null id."""
    per_stage = control.select("doc_id", F.inline(_stage_entries()))
    return per_stage.select("doc_id", "stage", F.explode(F.array_distinct("ids")).alias("installation_id")).where(
        F.col("installation_id").isNotNull()
    )


def queue_from_control_frame(control: DataFrame) -> DataFrame:
    """(stage, installation_id, docs): distinct pending ids per stage and the documents listing them."""
    return control_entries(control).groupBy("stage", "installation_id").agg(F.count(F.lit(1)).alias("docs"))


def queue_from_control(spark: SparkSession, root: str) -> DataFrame:
    """Control documents as a long queue table, one row per stage and pending installation."""
    return queue_from_control_frame(tables.stage_control(spark, root))


def distinct_pending_ids(spark: SparkSession, root: str, queue: str = "needs_interpolation") -> DataFrame:
    """Distinct non-null ids pending in one queue column across all control documents."""
    control = tables.stage_control(spark, root)
    ids = control.where(F.size(queue) > 0).select(F.explode(queue).alias("installation_id"))
    return ids.where(F.col("installation_id").isNotNull()).distinct()


def pending_control_docs(spark: SparkSession, root: str, queue: str = "needs_interpolation") -> DataFrame:
    """Control documents that still list work in a queue, with the array size (repeats included)."""
    control = tables.stage_control(spark, root)
    return control.where(F.size(queue) > 0).select("doc_id", F.size(queue).cast("int").alias("pending"))


def queue_lookup_frame(queue: DataFrame, stage: int) -> DataFrame:
    return queue.where(F.col("stage") == stage).select("installation_id")


def queue_lookup(spark: SparkSession, root: str, stage: int = 2) -> DataFrame:
    """Pending ids of one stage from the queue table."""
    return queue_lookup_frame(queue_from_control(spark, root), stage)


def queue_replace(queue: DataFrame, stage: int, new_ids: DataFrame) -> DataFrame:
    """The queue with one stage's ids replaced by `new_ids` (an empty frame clears the stage)."""
    others = queue.where(F.col("stage") != stage).select("stage", "installation_id")
    replaced = new_ids.select(F.lit(stage).cast("int").alias("stage"), "installation_id").distinct()
    return others.unionByName(replaced)


def advance_queue(queue: DataFrame, stage: int, consumed: DataFrame, output: DataFrame) -> DataFrame:
    """After stage `stage` ran: drop its consumed ids from its queue and merge its output into the next.

    Ids already waiting in the next queue stay; each id appears once per
    stage. Advancing again with the same ids changes nothing.
    """
    q = queue.select(F.col("stage").cast("int").alias("stage"), "installation_id")
    done = consumed.select(F.lit(stage).cast("int").alias("stage"), "installation_id")
    kept = q.join(done, ["stage", "installation_id"], "left_anti")
    if stage + 1 in STAGE_QUEUES:
        handed = output.select(F.lit(stage + 1).cast("int").alias("stage"), "installation_id")
        kept = kept.unionByName(handed)
    return kept.distinct()


def queue_advance(spark: SparkSession, root: str) -> DataFrame:
    """Stage-1 hand-off: its queue is consumed, ids with stage-1 output join the stage-2 queue."""
    from meterflow.operators.consumption import consumption_job

    queue = queue_from_control(spark, root)
    consumed = queue_lookup_frame(queue, 1)
    output = consumption_job(spark, root).select("installation_id").join(consumed, "installation_id", "left_semi")
    return advance_queue(queue, 1, consumed, output)


def status_update(control: DataFrame, status: F.Column) -> DataFrame:
    """(doc_id, old_status, status): the new status of each control document; queues are untouched."""
    return control.select("doc_id", F.col("status").alias("old_status"), status.alias("status"))


def work_left() -> F.Column:
    """True when any of the four queue arrays of a control document is non-empty."""
    has = [F.coalesce(F.size(c) > 0, F.lit(False)) for c in STAGE_QUEUES.values()]
    out = has[0]
    for h in has[1:]:
        out = out | h
    return out


def orphan_queue_ids(spark: SparkSession, root: str) -> DataFrame:
    """Queued ids with no data: no document (stages 1 to 3) or no registry row (stage 4)."""
    queue = queue_from_control(spark, root)
    docs = tables.meter_docs(spark, root).where(F.col("installation_id").isNotNull()).select("installation_id")
    registry = tables.installations(spark, root).select("installation_id")
    early = queue.where(F.col("stage") < 4).join(docs.distinct(), "installation_id", "left_anti")
    census = queue.where(F.col("stage") == 4).join(registry, "installation_id", "left_anti")
    return early.unionByName(census).select("stage", "installation_id", "docs")


def stage_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per stage: ids listed (repeats included), distinct ids, ids with documents, documents with work."""
    control = tables.stage_control(spark, root)
    per_doc = control.select("doc_id", F.inline(_stage_entries()))
    listed = per_doc.groupBy("stage").agg(
        F.sum(F.coalesce(F.size(F.filter("ids", lambda x: x.isNotNull())), F.lit(0))).alias("listed"),
        F.count(F.when(F.size("ids") > 0, 1)).alias("documents"),
    )
    queue = queue_from_control_frame(control)
    docs = tables.meter_docs(spark, root).where(F.col("installation_id").isNotNull()).select("installation_id")
    known = queue.join(docs.distinct(), "installation_id", "left_semi").groupBy("stage").agg(
        F.count(F.lit(1)).alias("known"))
    distinct = queue.groupBy("stage").agg(F.count(F.lit(1)).alias("distinct"))
    every = spark.range(min(STAGE_QUEUES), max(STAGE_QUEUES) + 1).select(F.col("id").cast("int").alias("stage"))
    stages = every.join(listed, "stage", "left").join(distinct, "stage", "left").join(known, "stage", "left")
    return stages.select(
        "stage", F.coalesce("listed", F.lit(0)).cast("long").alias("listed"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
        F.coalesce("known", F.lit(0)).cast("long").alias("known"), F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
    )


def pending_current_docs(spark: SparkSession, root: str, stage: int) -> DataFrame:
    """Current documents of installations pending in a stage's queue (a semi-join, not an id list)."""
    queue = queue_from_control(spark, root)
    pending = queue_lookup_frame(queue, stage)
    docs = tables.meter_docs(spark, root).join(pending, "installation_id", "left_semi")
    return current_documents(docs)


def semi_join_queue(spark: SparkSession, root: str, stage: int = 1) -> DataFrame:
    """Current documents of installations pending in the chosen stage queue."""
    return pending_current_docs(spark, root, stage).select("installation_id", "doc_id")


def scan_pending(spark: SparkSession, root: str) -> DataFrame:
    """Current reading documents due for stage 1."""
    return pending_current_docs(spark, root, 1).select("installation_id", "doc_id", "readings", "loaded_at")
