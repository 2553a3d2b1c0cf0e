"""Incremental runs: the four stages only for installations pending in the queues.

State lives in a folder of versioned Parquet snapshots plus a commit log:

    <state>/v<n>/queue      (stage, installation_id)
    <state>/v<n>/results    rows the stage computed, one per installation it handled
    <state>/v<n>/meters     stage 1 and 2 results by installation
    <state>/v<n>/segments   stage 3 and 4 results by installation
    <state>/v<n>/control    fingerprints of the control documents taken up so far
    <state>/commits         one row per committed version

A stage writes its result snapshots and the advanced queue under a new
version, then appends one commit row naming them. Readers only follow
committed versions, so a stage interrupted before its commit is simply run
again, overwriting the same uncommitted version: results are written before
the queues move, both queues change in one snapshot, and repeating a stage
or a finished run changes nothing. Once all four stages are committed, new or
changed control documents start another pass over the same tables.

A stage reads what the stage before it has just saved for the installations
that it handed on, and goes back to the documents only for installations
queued for this stage directly. The first results of a table are the table;
later ones are merged into it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.config import CONSUMPTION_FEATURES, STAGE_QUEUES
from meterflow.operators.consumption import consumption_frame
from meterflow.operators.correlation import CORRELATION_COLUMNS, correlation_stage
from meterflow.operators.merge import check_unique, merge_by_key
from meterflow.operators.queues import advance_queue, queue_from_control_frame
from meterflow.operators.segments import census_segments, consumption_segments
from meterflow.session import new_run_dir, path_exists
from meterflow.sources import tables
from meterflow.sources.indicators import indicator_window, latest_revisions
from meterflow.sources.medoids import medoid_model

STAGES = tuple(STAGE_QUEUES)

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("stage", T.IntegerType()),
    T.StructField("queue", T.StringType()),
    T.StructField("meters", T.StringType()),
    T.StructField("segments", T.StringType()),
    T.StructField("results", T.StringType()),
])

METERS_SCHEMA = T.StructType(
    [T.StructField("installation_id", T.LongType()), T.StructField("doc_id", T.StringType()),
     T.StructField("status", T.StringType()), T.StructField("readings", T.ArrayType(T.LongType())),
     T.StructField("filled", T.ArrayType(T.LongType())), T.StructField("consumption", T.ArrayType(T.DoubleType()))]
    + [T.StructField(c, T.DoubleType()) for c in CORRELATION_COLUMNS]
)

SEGMENTS_SCHEMA = T.StructType(
    [T.StructField("installation_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in CONSUMPTION_FEATURES]
    + [T.StructField("consumption_cluster", T.IntegerType()), T.StructField("consumption_distance", T.DoubleType()),
       T.StructField("census_status", T.StringType()), T.StructField("census_cluster", T.IntegerType()),
       T.StructField("census_distance", T.DoubleType())]
)

QUEUE_SCHEMA = "stage int, installation_id bigint"
CONTROL_SCHEMA = "fingerprint bigint"


@dataclass(frozen=True)
class Commit:
    """A committed version; the paths of tables without rows so far are null."""

    version: int
    stage: int
    queue: str
    meters: str | None
    segments: str | None
    results: str | None


def padded(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """`rows` with the columns of `schema`, null where they have none."""
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


class IncrementalRun:
    """Incremental passes over the queues of `root`, with their tables in `state_dir`.

    `docs` and `control` stand in for the tables `meter_docs` and
    `stage_control`, for instance to show them as they were on a date.
    """

    def __init__(self, spark: SparkSession, root: str, state_dir: str, docs: DataFrame | None = None,
                 control: DataFrame | None = None):
        self.spark, self.root, self.state_dir = spark, root, state_dir
        self._docs, self._control = docs, control
        self.commits_path = os.path.join(state_dir, "commits")

    @property
    def docs(self) -> DataFrame:
        return tables.meter_docs(self.spark, self.root) if self._docs is None else self._docs

    @property
    def control(self) -> DataFrame:
        return tables.stage_control(self.spark, self.root) if self._control is None else self._control

    # ------------------------------------------------------------ state

    def commits(self) -> list[Commit]:
        """The log, oldest first: one entry per stage of every pass. Read errors propagate."""
        if not path_exists(self.spark, self.commits_path):
            return []
        rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path).collect()
        return sorted((Commit(**r.asDict()) for r in rows), key=lambda c: c.version)

    def last_commit(self) -> Commit | None:
        """The newest committed version, or None before the run started."""
        log = self.commits()
        return log[-1] if log else None

    def _commit(self, commit: Commit) -> Commit:
        row = self.spark.range(1, numPartitions=1).select(
            *[F.lit(getattr(commit, f.name)).cast(f.dataType).alias(f.name) for f in COMMIT_SCHEMA.fields])
        row.write.mode("append").parquet(self.commits_path)
        return commit

    def _version_dir(self, version: int, name: str) -> str:
        return os.path.join(self.state_dir, f"v{version}", name)

    def read(self, path: str | None, schema) -> DataFrame:
        return self.spark.createDataFrame([], schema) if path is None else self.spark.read.schema(schema).parquet(path)

    def queue(self) -> DataFrame:
        return self.read(self.last_commit().queue, QUEUE_SCHEMA)

    def meters(self) -> DataFrame:
        return self.read(self.last_commit().meters, METERS_SCHEMA)

    def segments(self) -> DataFrame:
        return self.read(self.last_commit().segments, SEGMENTS_SCHEMA)

    def processed(self) -> DataFrame:
        """(stage, installation_id) handled by every stage of the latest pass."""
        done = self.spark.createDataFrame([], QUEUE_SCHEMA)
        for commit in reversed(self.commits()):
            if commit.stage == 0:
                break
            done = done.unionByName(self._handled(commit).select(F.lit(commit.stage).alias("stage"), "installation_id"))
        return done

    def _handled(self, commit: Commit) -> DataFrame:
        return self.read(commit.results, "installation_id bigint")

    def start(self) -> Commit:
        """Start a pass unless one is under way, and return the newest commit.

        A pass starts when the last is finished and some control documents are
        new or changed; it adds their ids to the queue and keeps the tables.
        """
        log = self.commits()
        last = log[-1] if log else None
        if last is not None and last.stage != STAGES[-1]:
            return last
        # Hashes skip nulls, so which columns are null counts too.
        control = self.control
        columns = control.columns
        fresh = control.withColumn("fingerprint", F.xxhash64(*columns, *map(F.isnull, columns)))
        version, waiting, taken = 0, self.read(None, QUEUE_SCHEMA), self.read(None, CONTROL_SCHEMA)
        if last is not None:
            begun = max(c.version for c in log if c.stage == 0)
            taken = self.read(self._version_dir(begun, "control"), CONTROL_SCHEMA)
            version, fresh = last.version + 1, fresh.join(taken, "fingerprint", "left_anti")
            if fresh.isEmpty():
                return last
            waiting = self.read(last.queue, QUEUE_SCHEMA)
        queue_path = self._version_dir(version, "queue")
        queue = queue_from_control_frame(fresh).select(F.col("stage").cast("int").alias("stage"), "installation_id")
        queue.unionByName(waiting).distinct().write.mode("overwrite").parquet(queue_path)
        taken.unionByName(fresh.select("fingerprint")).distinct().write.mode("overwrite").parquet(
            self._version_dir(version, "control"))
        return self._commit(Commit(version, 0, queue_path, last and last.meters, last and last.segments, None))

    # ------------------------------------------------------------ stages

    def _stage_result(self, stage: int, last: Commit, pending: DataFrame | None) -> DataFrame:
        """The rows that `stage` gives for the pending ids, or for all installations."""
        def due(table: DataFrame) -> DataFrame:
            return table if pending is None else table.join(pending, "installation_id", "left_semi")

        if stage == 4:
            cens = census_segments(due(tables.installations(self.spark, self.root)),
                                   medoid_model(self.spark, self.root, "census"))
            return cens.select("installation_id", F.col("status").alias("census_status"),
                               F.col("cluster").alias("census_cluster"), F.col("distance").alias("census_distance"))
        docs = due(self.docs.where(F.col("installation_id").isNotNull()))
        if stage == 1:
            return consumption_frame(docs)

        saved = None
        if last.stage == stage - 1 and last.meters is not None:
            handed = self._handled(last)
            saved = self.read(last.results, METERS_SCHEMA)
            docs = docs.join(handed, "installation_id", "left_anti")
            # The queue tells without the documents whether every installation was handed on.
            if pending is not None and pending.join(handed, "installation_id", "left_anti").isEmpty() or docs.isEmpty():
                docs = None
        if stage == 2:
            rows = consumption_frame(docs) if docs is not None else None
            if saved is not None:
                saved = saved.drop(*CORRELATION_COLUMNS)
                rows = saved if rows is None else saved.unionByName(rows)
            return self._correlated(rows)
        rows = self._correlated(consumption_frame(docs)) if docs is not None else None
        if saved is not None:
            rows = saved if rows is None else saved.unionByName(rows)
        seg = consumption_segments(rows, medoid_model(self.spark, self.root, "consumption"))
        return seg.select("installation_id", *CONSUMPTION_FEATURES, F.col("cluster").alias("consumption_cluster"),
                          F.col("distance").alias("consumption_distance"))

    def _correlated(self, rows: DataFrame) -> DataFrame:
        window = indicator_window(latest_revisions(tables.indicators(self.spark, self.root)))
        return correlation_stage(rows, window)

    def run_stage(self, stage: int, everything: bool = False) -> Commit:
        """Run one stage and commit its results and the advanced queue.

        It handles the installations pending in its queue, or with
        `everything` all of them. New readings clear an installation's
        correlations until stage 2 has run. Stage 3 removes those it handled
        from the segments that had a consumption segment and no longer qualify;
        census results of others stay.
        """
        last = self.last_commit()
        version = last.version + 1
        queue = self.read(last.queue, QUEUE_SCHEMA)
        pending = queue.where(F.col("stage") == stage).select("installation_id")

        table, schema = ("meters", METERS_SCHEMA) if stage <= 2 else ("segments", SEGMENTS_SCHEMA)
        results_path = self._version_dir(version, "results")
        rows = self._stage_result(stage, last, None if everything else pending)
        padded(rows, schema).write.mode("overwrite").parquet(results_path)
        results = self.read(results_path, schema)

        paths = {"meters": last.meters, "segments": last.segments}
        if paths[table] is None:
            if stage == 4:
                check_unique(results, "installation_id")
            paths[table] = results_path
        else:
            target = self.read(paths[table], schema)
            keys = results.select("installation_id")
            if table == "meters":
                merged = target.join(keys, "installation_id", "left_anti").unionByName(results)
            else:
                if stage == 3:
                    lost = target.where(F.col("consumption_cluster").isNotNull()).select("installation_id")
                    lost = lost if everything else lost.join(pending, "installation_id", "left_semi")
                    target = target.join(lost.join(keys, "installation_id", "left_anti"), "installation_id", "left_anti")
                merged = merge_by_key(target, results.select(rows.columns), "installation_id", check=stage == 4)
            paths[table] = self._version_dir(version, table)
            merged.write.mode("overwrite").parquet(paths[table])

        queue_path = self._version_dir(version, "queue")
        advance_queue(queue, stage, pending, results).write.mode("overwrite").parquet(queue_path)
        return self._commit(Commit(version, stage, queue_path, paths["meters"], paths["segments"], results_path))

    def run(self, stop_after: int | None = None) -> Commit:
        """Run the stages not yet committed, in order; stop after `stop_after` when given."""
        commit = self.start()
        for stage in STAGES:
            if commit.stage >= stage:  # committed before an interruption
                continue
            commit = self.run_stage(stage)
            if stop_after is not None and stage >= stop_after:
                break
        return commit


def incremental_segmentation_run(spark: SparkSession, root: str) -> DataFrame:
    """One full incremental pass in a fresh state folder; returns (stage, installation_id) processed."""
    run = IncrementalRun(spark, root, new_run_dir(spark, "incremental"))
    run.run()
    return run.processed()


def final_tables(run: IncrementalRun) -> dict[str, DataFrame]:
    """The final segments, meters and queue tables of a run."""
    return {"segments": run.segments(), "meters": run.meters(), "queue": run.queue()}


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same multiset of rows, compared on the cluster."""
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def same_tables(a: IncrementalRun, b: IncrementalRun) -> bool:
    left, right = final_tables(a), final_tables(b)
    return all(same_rows(left[name], right[name]) for name in left)


def rerun_after_interrupt(spark: SparkSession, root: str) -> DataFrame:
    """Resume runs stopped after stages 1, 2 and 3 and check they end like one uninterrupted run.

    Also checks that running a finished run again commits nothing. Returns
    the final segments table of the uninterrupted run.
    """
    uninterrupted = IncrementalRun(spark, root, new_run_dir(spark, "rerun-uninterrupted"))
    done = uninterrupted.run()
    for stop in (1, 2, 3):
        state = new_run_dir(spark, f"rerun-stop{stop}")
        IncrementalRun(spark, root, state).run(stop_after=stop)
        resumed = IncrementalRun(spark, root, state)
        resumed.run()
        if not same_tables(resumed, uninterrupted):
            raise AssertionError(f"a run resumed after stage {stop} ended with different tables")
    again = uninterrupted.run()
    if again.version != done.version:
        raise AssertionError("running a finished run again committed a new version")
    return uninterrupted.segments().select("installation_id", "consumption_cluster", "census_cluster")
