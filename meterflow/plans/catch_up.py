"""Bringing the tables up to date month by month, as reading documents are loaded.

For every calendar month (UTC) in which documents were loaded, control
documents queue their installations for stage 1, and one incremental pass
follows. It sees the documents loaded up to the month's end and works on the
meters, segments and queues that earlier passes left, so each month costs only
what was loaded in it. A month is queued once, so run it when the month is over.
A folder that has some months already goes on from there.
"""

from __future__ import annotations

import datetime as dt
import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.plans.incremental import IncrementalRun
from meterflow.session import new_run_dir, path_exists
from meterflow.sources import tables

DAY_MICROS = 86_400_000_000


def month_of(timestamp: str) -> Column:
    """First day of the calendar month in UTC, in a session of any time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / DAY_MICROS).cast("int")), "month")


def loaded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Reading documents of known installations, with the `month` they were loaded in."""
    docs = tables.meter_docs(spark, root).where(F.col("installation_id").isNotNull())
    return docs.withColumn("month", month_of("loaded_at"))


class CatchUp:
    """Monthly passes over the documents of `root`, with their tables in `state_dir`."""

    def __init__(self, spark: SparkSession, root: str, state_dir: str):
        self.spark, self.root, self.state_dir = spark, root, state_dir
        self.docs = loaded_documents(spark, root)
        self.control_path = os.path.join(state_dir, "monthly-control")

    @functools.cached_property
    def months(self) -> list[dt.date]:
        """The months with documents, in order."""
        return [r["month"] for r in self.docs.select("month").distinct().orderBy("month").collect()]

    def queue_month(self, month: dt.date) -> None:
        """Write one control document per installation with documents of `month`, so that none grows with the month."""
        ids = self.docs.where(F.col("month") == month).select("installation_id").distinct()
        schema = tables.SCHEMAS["stage_control"]
        given = {"doc_id": F.format_string("%s-%d", F.lit(month.isoformat()), "installation_id"), "status": F.lit("pending"),
                 "needs_interpolation": F.array("installation_id"), "updated_at": F.lit(month).cast("timestamp")}
        ids.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode(
            "overwrite").parquet(os.path.join(self.control_path, f"month={month}"))

    def run_month(self, month: dt.date) -> IncrementalRun:
        """One pass over what was loaded in `month`; a month that is done changes nothing."""
        path = os.path.join(self.control_path, f"month={month}")
        if not path_exists(self.spark, os.path.join(path, "_SUCCESS")):
            self.queue_month(month)
        control = self.spark.read.schema(tables.SCHEMAS["stage_control"]).parquet(path)
        seen = self.docs.where(F.col("month") <= max([month, *self.queued_months()])).drop("month")
        run = IncrementalRun(self.spark, self.root, self.state_dir, seen, control)
        run.run()
        return run

    def queued_months(self) -> list[dt.date]:
        return [m for m in self.months if path_exists(self.spark, os.path.join(self.control_path, f"month={m}"))]

    def months_due(self) -> list[dt.date]:
        """The month queued last, whose pass may have been cut short, and all months not queued so far."""
        queued = self.queued_months()
        return queued[-1:] + [m for m in self.months if m not in queued]

    def run(self) -> IncrementalRun:
        """Run the months due."""
        run = IncrementalRun(self.spark, self.root, self.state_dir)
        for month in self.months_due():
            run = self.run_month(month)
        return run


def monthly_catch_up_runs(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Both segments of every installation after all monthly passes, and the last month that queued it."""
    catch_up = CatchUp(spark, root, state_dir or new_run_dir(spark, "catch-up"))
    segments = catch_up.run().segments()
    queued = catch_up.docs.groupBy("installation_id").agg(F.max("month").alias("last_run"))
    return segments.join(queued, "installation_id", "left").select(
        "installation_id", "consumption_cluster", "census_cluster", "last_run")
