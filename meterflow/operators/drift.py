"""How stable the consumption segments are from run to run, over the history that the runs append to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators.reports import pick_display, with_commune_forms
from meterflow.sources import tables


def last_written(history: DataFrame) -> DataFrame:
    """(run, installation_id, cluster): what each run wrote last for an installation, as a restarted run writes again."""
    return history.groupBy("installation_id", "run").agg(F.max_by("consumption_cluster", "written_at").alias("cluster"))


def compared_runs(history: DataFrame) -> DataFrame:
    """(run, previous_run, installation_id, changed) of installations with a segment in a run and in the one before it.

    The run before is the next lower number in the whole history; an
    installation that skipped it isn't compared.
    """
    runs = history.select("run").distinct().select("run", F.lag("run").over(Window.orderBy("run")).alias("previous_run"))
    own = Window.partitionBy("installation_id").orderBy("run")
    paired = last_written(history).withColumn("own_previous", F.lag("run").over(own)).withColumn("before", F.lag("cluster").over(own))
    known = F.col("cluster").isNotNull() & F.col("before").isNotNull()
    return paired.join(runs, "run").where(known & (F.col("own_previous") == F.col("previous_run"))).select(
        "run", "previous_run", "installation_id", (F.col("cluster") != F.col("before")).alias("changed"))


def segment_drift(spark: SparkSession, root: str) -> DataFrame:
    """Share of installations that changed their consumption segment since the previous run, per run and commune."""
    registry = with_commune_forms(tables.installations(spark, root).select("installation_id", "commune"))
    forms = registry.where(F.col("_ckey").isNotNull()).groupBy("_ckey", "_cform").agg(F.count(F.lit(1)).alias("w"))
    rows = compared_runs(tables.segment_history(spark, root)).join(registry, "installation_id", "left")
    counts = rows.groupBy("run", "previous_run", "_ckey").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if("changed").alias("changed"))
    return counts.join(pick_display(forms, "_ckey", "_cform", "w"), "_ckey", "left").select(
        "run", "previous_run", F.col("display").alias("commune"), "compared", "changed",
        (F.col("changed") / F.col("compared")).alias("share"))
