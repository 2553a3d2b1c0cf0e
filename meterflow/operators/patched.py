"""Closing gaps in reading documents with field reads before the rest is interpolated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import GAP_MARKER, PERIODS
from meterflow.functions import series as S
from meterflow.operators.consumption import consumption_stage
from meterflow.operators.correlation import correlation_stage
from meterflow.operators.reads import assemble_series_from_reads
from meterflow.operators.segments import consumption_segments
from meterflow.sources import tables
from meterflow.sources.documents import current_documents
from meterflow.sources.indicators import indicator_window, latest_revisions
from meterflow.sources.medoids import medoid_model


def patched_readings(documents: DataFrame, series: DataFrame) -> DataFrame:
    """(installation_id, readings, patched_readings, patched, gaps_left): each document with gaps closed by reads.

    Position p of a document (1 to 96) closes period p, so a gap there takes
    element p - 1 of the installation's series of reads, if that was read. Other
    positions and the array's length stay; a null array stays null.
    """
    reads = series.select("installation_id", F.col("readings").alias("_reads"))

    def patch(x, p):
        read = F.when(p.between(1, PERIODS), F.get("_reads", p - 1))
        return F.when(S.is_gap(x) & (read != GAP_MARKER), read).otherwise(x)

    joined = documents.select("installation_id", "readings").join(reads, "installation_id", "left")
    patched = joined.select("installation_id", "readings", F.transform("readings", patch).alias("patched_readings"))
    gaps_left = F.coalesce(S.gap_count("patched_readings"), F.lit(0))
    return patched.select("*", (F.coalesce(S.gap_count("readings"), F.lit(0)) - gaps_left).cast("int").alias("patched"),
                          gaps_left.cast("int").alias("gaps_left"))


def segment_with_patched_readings(spark: SparkSession, root: str) -> DataFrame:
    """Consumption segments after closing gaps with field reads, beside those without.

    Both versions of a document go through stages 1 to 3 as rows of one table;
    a document without closed gaps goes through once.
    """
    documents = current_documents(tables.meter_docs(spark, root), ("readings",))
    patched = patched_readings(documents, assemble_series_from_reads(spark, root))
    after = F.struct(F.lit(True).alias("after"), F.col("patched_readings").alias("readings"))
    before = F.struct(F.lit(False).alias("after"), "readings")
    versions = patched.select("installation_id", "patched", "gaps_left",
                              F.inline(F.when(F.col("patched") > 0, F.array(after, before)).otherwise(F.array(after))))
    stage = consumption_stage(versions)
    window = indicator_window(latest_revisions(tables.indicators(spark, root)))
    segments = consumption_segments(correlation_stage(stage, window), medoid_model(spark, root, "consumption"), ("after",))
    clusters = segments.groupBy("installation_id").agg(
        F.max(F.when(F.col("after"), F.col("cluster"))).alias("cluster"),
        F.max(F.when(~F.col("after"), F.col("cluster"))).alias("cluster_before"))
    return stage.where("after").join(clusters, "installation_id", "left").select(
        "installation_id", "status", "patched", "gaps_left", "cluster",
        F.when(F.col("patched") > 0, F.col("cluster_before")).otherwise(F.col("cluster")).alias("old_cluster"))
