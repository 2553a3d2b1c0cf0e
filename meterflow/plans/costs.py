"""What an incremental pass handles, beside what a full run over the same documents would.

The figures count rows that a stage needs, not what storage reads. They follow
from the tables and queues that the pass left with each commit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import STAGE_QUEUES
from meterflow.plans.catch_up import CatchUp
from meterflow.plans.incremental import METERS_SCHEMA, QUEUE_SCHEMA, SEGMENTS_SCHEMA, IncrementalRun
from meterflow.session import new_run_dir
from meterflow.sources import tables

MEASURES = ("scanned", "written", "merged", "full_scanned", "full_written")


def pass_costs(run: IncrementalRun) -> DataFrame:
    """A row per `stage` of the latest finished pass, with its counts of rows.

    scanned: rows of the queued installations in the table that the stage reads;
    written: its results; merged: results whose installation had a row in the
    target table before. full_scanned and full_written: the same if every
    installation with a document had been queued for stage 1.
    """
    commits = {c.stage: c for c in run.commits()[-len(STAGE_QUEUES) - 1:]}
    if sorted(commits) != [0, *STAGE_QUEUES]:
        raise ValueError("the latest pass isn't finished")
    docs = run.docs.where(F.col("installation_id").isNotNull()).select("installation_id")
    registry = tables.installations(run.spark, run.root).select("installation_id")
    meters = run.meters().select("installation_id")
    segmented = run.segments().where(F.col("consumption_cluster").isNotNull()).select("installation_id")
    full = {1: (docs, meters), 2: (meters, meters), 3: (meters, segmented),
            4: (registry.join(segmented, "installation_id", "left_semi"), segmented.join(registry, "installation_id", "left_semi"))}

    def counted(stage: int, measure: str | None, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(stage).alias("stage"), F.lit(measure).alias("measure"))

    parts = []
    for stage in STAGE_QUEUES:
        before, after = commits[stage - 1], commits[stage]
        queued = run.read(before.queue, QUEUE_SCHEMA).where(F.col("stage") == stage).select("installation_id")
        source = docs if stage == 1 else registry if stage == 4 else run.read(before.meters, METERS_SCHEMA)
        target = (run.read(before.meters, METERS_SCHEMA) if stage <= 2 else run.read(before.segments, SEGMENTS_SCHEMA))
        results = run.read(after.results, "installation_id bigint")
        parts += [counted(stage, None, run.spark.range(1)),
                  counted(stage, "scanned", source.join(queued, "installation_id", "left_semi")),
                  counted(stage, "written", results),
                  counted(stage, "merged", results.join(target.select("installation_id"), "installation_id", "left_semi")),
                  counted(stage, "full_scanned", full[stage][0]), counted(stage, "full_written", full[stage][1])]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("stage").agg(*[F.count_if(F.col("measure") == m).alias(m) for m in MEASURES])


def incremental_costs(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Rows handled by every stage of every monthly pass; kept as the table `costs` beside the passes' own tables."""
    catch_up = CatchUp(spark, root, state_dir or new_run_dir(spark, "costs"))
    path = os.path.join(catch_up.state_dir, "costs")
    for month in catch_up.months_due():
        costs = pass_costs(catch_up.run_month(month))
        costs.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, f"run={month}"))
    schema = "stage int, " + ", ".join(f"{m} bigint" for m in MEASURES) + ", run date"
    return spark.read.schema(schema).parquet(path).select("run", "stage", *MEASURES)
