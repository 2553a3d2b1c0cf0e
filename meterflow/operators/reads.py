"""Field read events: cleaning and assembly into per-period reading series.

`meter_reads` is the largest table and is skewed: one telemetered meter can
hold a large share of all rows. Every aggregation here is keyed by
(installation, period) first, with map-side partial aggregation, so a hot
meter is reduced to at most one row per period in each input partition
before anything is shuffled by installation alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import GAP_MARKER, PERIODS
from meterflow.operators.consumption import consumption_stage
from meterflow.session import new_run_dir
from meterflow.sources import tables
from meterflow.sources.documents import current_documents

READ_COLUMNS = ("installation_id", "period", "read_at", "reading", "channel", "ingested_at", "note")

# Clean reads above which an installation counts as a heavily read (telemetered) meter.
HOT_METER_READS = 1000

# Days after read_at beyond which a read counts as a late arrival in the channel summary.
LATE_ARRIVAL_DAYS = 30


def normalise_channel(channel):
    return F.lower(F.trim(channel))


def quarantine_reason(period_range: tuple[int, int] = (1, PERIODS)):
    """First reason a read is unusable: no_key, no_reading or bad_period; null when clean."""
    lo, hi = period_range
    return (
        F.when(F.col("installation_id").isNull(), "no_key")
        .when(F.col("reading").isNull() | (F.col("reading") < 0), "no_reading")
        .when(~F.col("period").between(lo, hi), "bad_period")
    )


def classified_reads(reads: DataFrame) -> DataFrame:
    """Distinct raw rows with the channel normalised and a quarantine `reason` (null when clean).

    Exact repeats are removed on the raw rows; the distinct is a hash
    aggregate over all columns, so repeats are combined map-side.
    """
    distinct = reads.select(*READ_COLUMNS).distinct()
    return distinct.select(
        "installation_id", "period", "read_at", "reading", normalise_channel(F.col("channel")).alias("channel"),
        "ingested_at", "note", quarantine_reason().alias("reason"),
    )


def clean_reads(reads: DataFrame) -> DataFrame:
    """Distinct usable reads, channel normalised; late arrivals are kept."""
    classified = classified_reads(reads)
    return classified.where(F.col("reason").isNull()).drop("reason")


def clean_meter_reads(spark: SparkSession, root: str) -> DataFrame:
    """Clean field reads of `root` (lazy): repeats dropped, channel normalised, unusable reads left out."""
    return clean_reads(tables.meter_reads(spark, root))


def write_ingested_reads(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the distinct reads once, partitioned by outcome: `clean` or the quarantine reason.

    Clean and quarantined reads are partitions of one table written by one
    job, so the distinct runs a single time; readers select a partition and
    the scan reads only its files. Returns the paths of the table and of its
    clean partition.
    """
    path = os.path.join(out_dir, "reads")
    classified = classified_reads(tables.meter_reads(spark, root))
    (classified.withColumn("outcome", F.coalesce(F.col("reason"), F.lit("clean")))
     .write.mode("overwrite").partitionBy("outcome").parquet(path))
    return {"reads": path, "clean": os.path.join(path, "outcome=clean")}


def quarantined_reads(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The quarantined reads of an ingest, with their reason."""
    return spark.read.parquet(paths["reads"]).where(F.col("outcome") != "clean").drop("outcome")


def ingest_meter_reads(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the field reads and return the clean reads table as written."""
    paths = write_ingested_reads(spark, root, new_run_dir(spark, "ingest-reads"))
    written = spark.read.parquet(paths["reads"]).where(F.col("outcome") == "clean")
    return written.select(*READ_COLUMNS)


def winning_reads(clean: DataFrame) -> DataFrame:
    """One row per installation and period: the read with the greatest read_at (ties: greatest reading).

    `reads` counts the distinct clean rows of the period.
    """
    return clean.groupBy("installation_id", "period").agg(
        F.max(F.struct("read_at", "reading")).alias("w"), F.count(F.lit(1)).alias("reads"),
    ).select("installation_id", "period", F.col("w.reading").alias("reading"), F.col("w.read_at").alias("read_at"),
             "reads")


def series_from_winners(winners: DataFrame, periods: int = PERIODS, marker: int = GAP_MARKER) -> DataFrame:
    """(installation_id, readings, reads): one `periods`-long array per installation, marker where no read.

    Each installation contributes at most `periods` entries, so the
    collected map per installation is bounded.
    """
    per_meter = winners.groupBy("installation_id").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "reading"))).alias("m"), F.sum("reads").alias("reads"),
    )
    readings = F.transform(F.sequence(F.lit(1), F.lit(periods)),
                           lambda p: F.coalesce(F.element_at("m", p), F.lit(marker).cast("long")))
    return per_meter.select("installation_id", readings.alias("readings"), F.col("reads").cast("long").alias("reads"))


def assemble_series(clean: DataFrame) -> DataFrame:
    return series_from_winners(winning_reads(clean))


def assemble_series_from_reads(spark: SparkSession, root: str) -> DataFrame:
    """One cumulative reading array per installation from its field reads, -1 for periods without a read."""
    return assemble_series(clean_meter_reads(spark, root))


def read_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per installation: periods with a usable read, periods missing, reads, and corrected periods."""
    clean = clean_meter_reads(spark, root)
    per_period = clean.groupBy("installation_id", "period").agg(
        F.count(F.lit(1)).alias("n"), F.min("read_at").alias("first"), F.max("read_at").alias("last"),
    )
    per_meter = per_period.groupBy("installation_id").agg(
        F.count(F.lit(1)).alias("periods"), F.sum("n").alias("reads"),
        F.count(F.when(F.col("first") != F.col("last"), 1)).alias("corrected"),
    )
    return per_meter.select(
        "installation_id", F.col("periods").cast("int").alias("periods"),
        (F.lit(PERIODS) - F.col("periods")).cast("int").alias("missing"), F.col("reads").cast("long").alias("reads"),
        F.col("corrected").cast("int").alias("corrected"),
    )


def read_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """How reads arrive per normalised channel: rows, exact repeats, reads without value, late arrivals."""
    reads = tables.meter_reads(spark, root)
    groups = reads.groupBy(*READ_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    no_reading = F.col("reading").isNull() | (F.col("reading") < 0)
    late = F.col("ingested_at") > F.col("read_at") + F.expr(f"INTERVAL {LATE_ARRIVAL_DAYS} DAYS")
    return groups.groupBy(normalise_channel(F.col("channel")).alias("channel")).agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("repeats"),
        F.sum(F.when(no_reading, F.col("copies")).otherwise(0)).alias("no_reading"),
        F.sum(F.when(F.coalesce(late, F.lit(False)), F.col("copies")).otherwise(0)).alias("late"),
    ).select("channel", *[F.col(c).cast("long").alias(c) for c in ("rows", "repeats", "no_reading", "late")])


def approx_reporting_meters(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct installations per period and channel (HyperLogLog++), exact row counts."""
    reads = tables.meter_reads(spark, root).where(F.col("installation_id").isNotNull())
    return reads.groupBy("period", normalise_channel(F.col("channel")).alias("channel")).agg(
        F.approx_count_distinct("installation_id", rsd).alias("installations"), F.count(F.lit(1)).alias("rows"),
    )


def docs_vs_reads_check(spark: SparkSession, root: str) -> DataFrame:
    """Per installation, document readings against the series assembled from field reads.

    Document position p (1 to 96) closes period p and is compared with the
    assembled element p - 1; gaps on either side are not compared. Both
    sides are keyed by installation, so the join is a plain equi-join.
    """
    docs = current_documents(tables.meter_docs(spark, root), ("readings",)).select("installation_id", "readings")
    series = assemble_series_from_reads(spark, root).select("installation_id", F.col("readings").alias("assembled"))
    joined = docs.join(series, "installation_id")
    diffs = F.filter(
        F.zip_with(F.slice(F.coalesce("readings", F.array().cast("array<bigint>")), 2, PERIODS), "assembled",
                   lambda d, a: F.when((d != GAP_MARKER) & (a != GAP_MARKER), F.abs(d - a))),
        lambda x: x.isNotNull(),
    )
    bound = joined.select("installation_id", diffs.alias("d"))
    compared = F.size("d")
    return bound.select(
        "installation_id", compared.cast("int").alias("compared"),
        F.size(F.filter("d", lambda x: x == 0)).cast("int").alias("equal"),
        F.when(compared > 0, F.array_max("d")).alias("max_abs_diff"),
    )


def hot_meter_series(spark: SparkSession, root: str, threshold: int = HOT_METER_READS) -> DataFrame:
    """Series, status and consumption of installations with more than `threshold` clean reads."""
    series = assemble_series_from_reads(spark, root).where(F.col("reads") > threshold)
    stage = consumption_stage(series.select("installation_id", "reads", "readings"))
    return stage.select("installation_id", "reads", "status", "consumption")
