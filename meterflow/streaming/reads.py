"""Streaming jobs over field read events.

A read is late when it reaches the platform more than 30 days after its
billing period closed (period 1 closes 2015-02-01 00:00 UTC, period p
p - 1 months later). Lateness is a property of each row, so late rows are
set aside by a plain filter and every job's final result equals its batch
counterpart over the rows that were on time.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.reads import READ_COLUMNS, normalise_channel, quarantine_reason, series_from_winners
from meterflow.session import new_run_dir
from meterflow.streaming.common import (
    FINGERPRINT, DeliveredRows, VersionedTable, read_stream, run_available, with_fingerprint,
)

FIRST_PERIOD_END = "2015-02-01"
LATENESS_DAYS = 30
TELEMETRY_LATENESS_DAYS = 2

SERIES_SCHEMA = "installation_id bigint, readings array<bigint>, reads bigint"
CONSUMPTION_SCHEMA = "installation_id bigint, period int, consumption bigint"


DAY = 86_400_000_000


def period_limit(period: Column, days: int = LATENESS_DAYS) -> Column:
    """Latest on-time arrival for a period, its month end plus `days` days, in microseconds since 1970 UTC."""
    end = F.add_months(F.lit(FIRST_PERIOD_END).cast("date"), period - 1)
    return (F.unix_date(end) + days).cast("long") * DAY


def is_late(days: int = LATENESS_DAYS) -> Column:
    return F.coalesce(F.unix_micros("ingested_at") > period_limit(F.col("period"), days), F.lit(False))


def utc_day(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / DAY).cast("int"))


def consumption_pairs(series: DataFrame) -> DataFrame:
    """(installation_id, period, consumption) for periods p >= 2 where p and p - 1 both have a read."""
    r = F.col("readings")
    n = F.greatest(F.size(r) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(r, 2, n), F.slice(r, 1, n),
                       lambda cur, prev: F.when((cur != -1) & (prev != -1), cur - prev))
    exploded = series.select("installation_id", F.posexplode(pairs).alias("pos", "consumption"))
    return exploded.where(F.col("consumption").isNotNull()).select(
        "installation_id", (F.col("pos") + 2).cast("int").alias("period"), "consumption")


WINNERS_SCHEMA = ("installation_id bigint, period int, w struct<read_at: timestamp, reading: bigint>, "
                  "reads bigint")
DELIVERED_SCHEMA = ("installation_id bigint, period int, read_at timestamp, reading bigint, "
                    "fingerprint bigint, fingerprint_check int")


class ReadSeriesStream:
    """Maintains the per-installation reading series (and per-period consumption) from a read stream.

    Re-sent copies are recognised by fingerprint, in whatever order reads
    arrive. Each micro-batch then merges its
    per-(installation, period) winners into a winners table of at most one
    row per period, and rebuilds the series of the installations it touched
    from that table alone, never from the read history.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir
        self.delivered = DeliveredRows(spark, os.path.join(state_dir, "delivered"), DELIVERED_SCHEMA)
        self.winners = VersionedTable(spark, os.path.join(state_dir, "winners"), WINNERS_SCHEMA)
        self.series = VersionedTable(spark, os.path.join(state_dir, "series"), SERIES_SCHEMA)
        self.consumption = VersionedTable(spark, os.path.join(state_dir, "consumption"), CONSUMPTION_SCHEMA)

    @staticmethod
    def on_time_clean(stream: DataFrame) -> DataFrame:
        """Usable, on-time reads with the fingerprint of their row."""
        kept = with_fingerprint(stream.where(~is_late() & quarantine_reason().isNull()), READ_COLUMNS)
        return kept.select("installation_id", "period", "read_at", "reading", *FINGERPRINT)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's winners per (installation, period), then rebuild the touched series."""
        keys = ["installation_id", "period"]
        fresh = self.delivered.take(batch, batch_id).groupBy(*keys).agg(F.max(F.struct("read_at", "reading")).alias("w"),
                                                                         F.count(F.lit(1)).alias("reads"))
        prev = self.winners.latest(before=batch_id)
        merged = (prev.join(fresh.select(*keys), keys, "left_semi").unionByName(fresh)
                  .groupBy(*keys).agg(F.max("w").alias("w"), F.sum("reads").cast("long").alias("reads")))
        self.winners.write(prev.join(fresh.select(*keys), keys, "left_anti").unionByName(merged), batch_id)
        winners = self.winners.latest(before=batch_id + 1)
        touched = fresh.select("installation_id").distinct()
        per_period = winners.join(touched, "installation_id", "left_semi").select(
            *keys, F.col("w.reading").alias("reading"), "reads")
        updated = series_from_winners(per_period)
        prev_s = self.series.latest(before=batch_id)
        self.series.write(prev_s.join(touched, "installation_id", "left_anti").unionByName(updated), batch_id)
        prev_c = self.consumption.latest(before=batch_id)
        self.consumption.write(prev_c.join(touched, "installation_id", "left_anti")
                               .unionByName(consumption_pairs(updated)), batch_id)

    def run(self, root: str, files_per_trigger: int | None = None) -> None:
        stream = self.on_time_clean(read_stream(self.spark, root, "meter_reads", files_per_trigger))
        run_available(stream.writeStream.foreachBatch(self.apply), os.path.join(self.state_dir, "checkpoint"))


def stream_reads_to_series(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Reading series assembled continuously from on-time field reads; a known `state_dir` resumes its stream."""
    job = ReadSeriesStream(spark, state_dir or new_run_dir(spark, "stream-series"))
    job.run(root)
    return job.series.latest()


def stream_period_consumption(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Per-period consumption from consecutive winning reads, kept current as corrected reads arrive."""
    job = ReadSeriesStream(spark, state_dir or new_run_dir(spark, "stream-consumption"))
    job.run(root)
    return job.consumption.latest()


LATE_COLUMNS = ("installation_id", "period", "read_at", "reading", "ingested_at", "days_late")
LATE_SCHEMA = ("installation_id bigint, period int, read_at timestamp, reading bigint, ingested_at timestamp, "
               "days_late int, fingerprint bigint, fingerprint_check int")


def late_reads(stream: DataFrame) -> DataFrame:
    """Late reads with the whole days by which they missed their period's limit, and the fingerprint of their row."""
    over = F.unix_micros("ingested_at") - period_limit(F.col("period"))
    late = with_fingerprint(stream.where(is_late()), READ_COLUMNS)
    return late.withColumn("days_late", F.floor(over / DAY).cast("int")).select(*LATE_COLUMNS, *FINGERPRINT)


def stream_late_reads_quarantine(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Late field reads diverted to a quarantine table as they arrive, each distinct row once.

    A known `state_dir` resumes its stream; a batch repeated after a failure
    replaces its own part of the table.
    """
    state = state_dir or new_run_dir(spark, "stream-late")
    quarantine = DeliveredRows(spark, os.path.join(state, "quarantine"), LATE_SCHEMA)
    writer = late_reads(read_stream(spark, root, "meter_reads")).writeStream
    run_available(writer.foreachBatch(lambda batch, batch_id: quarantine.take(batch, batch_id)),
                  os.path.join(state, "checkpoint"))
    return quarantine.all().select(*LATE_COLUMNS)


DAILY_SCHEMA = ("installation_id bigint, day date, reads bigint, first struct<read_at: timestamp, negated: bigint>, "
                "last struct<read_at: timestamp, reading: bigint>")
DAILY_DELIVERED_SCHEMA = ("installation_id bigint, day date, read_at timestamp, reading bigint, "
                          "fingerprint bigint, fingerprint_check int")


def telemetry_reads(stream: DataFrame) -> DataFrame:
    """Usable telemetry reads that reached the platform within two days of the end of their day."""
    t = stream.where((normalise_channel(F.col("channel")) == "telemetry") & F.col("installation_id").isNotNull()
                     & (F.col("reading") >= 0))
    day = utc_day("read_at")
    limit = (F.unix_date(day) + 1 + TELEMETRY_LATENESS_DAYS).cast("long") * DAY
    return t.where(F.unix_micros("ingested_at") <= limit).select(*READ_COLUMNS, day.alias("day"))


def telemetry_daily_usage(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Daily usage of telemetered meters, computed as a stream and updated per installation and day.

    Each micro-batch adds its reads to the days they belong to. A day is
    closed two days after its end, since later reads are dropped. At equal
    times the greater reading counts. A known `state_dir` resumes its stream.
    """
    state = state_dir or new_run_dir(spark, "stream-telemetry")
    delivered = DeliveredRows(spark, os.path.join(state, "delivered"), DAILY_DELIVERED_SCHEMA)
    table = VersionedTable(spark, os.path.join(state, "daily"), DAILY_SCHEMA)
    keys = ["installation_id", "day"]

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh = delivered.take(batch, batch_id).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("reads"), F.min(F.struct("read_at", (-F.col("reading")).alias("negated"))).alias("first"),
            F.max(F.struct("read_at", "reading")).alias("last"))
        days = table.latest(before=batch_id).unionByName(fresh).groupBy(*keys).agg(
            F.sum("reads").alias("reads"), F.min("first").alias("first"), F.max("last").alias("last"))
        table.write(days, batch_id)

    reads = with_fingerprint(telemetry_reads(read_stream(spark, root, "meter_reads")), READ_COLUMNS)
    reads = reads.select(*keys, "read_at", "reading", *FINGERPRINT)
    run_available(reads.writeStream.foreachBatch(update), os.path.join(state, "checkpoint"))
    first, last = -F.col("first.negated"), F.col("last.reading")
    return table.latest().select(*keys, "reads", first.alias("first_reading"), last.alias("last_reading"),
                                 (last - first).alias("usage"))
