"""Stage 1: raw cumulative readings to gap-filled readings and consumption.

Each installation's current document is one row holding its readings as an
array. Gap finding, stepwise filling, differencing and validation are array
expressions on that row, so after the one aggregation that picks the current
document the stage is row-local: no further shuffle, whatever the number of
installations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import CORRELATION_WINDOW, GAP_MARKER, MIN_PROFILE_VALUES, MIN_READINGS
from meterflow.functions import series as S
from meterflow.functions.text import is_finite
from meterflow.sources import tables
from meterflow.sources.documents import current_documents


def consumption_stage(current: DataFrame, min_readings: int = MIN_READINGS, marker: int = GAP_MARKER) -> DataFrame:
    """Add status, filled and consumption to rows holding `readings`.

    status is the first of missing (null array), too_short (fewer than
    `min_readings`), all_missing (no known reading), negative (the filled
    meter runs backwards somewhere) and ok. filled is given for ok and
    negative rows, consumption (n - 1 doubles) for ok rows only. Longer
    arrays are used whole. Other columns pass through.
    """
    keep = [c for c in current.columns if c not in ("status", "filled", "consumption")]
    bound = current.select(*keep, S.known_values("readings", marker).alias("_known_values"))
    with_status = bound.select(*keep, S.series_status("readings", "_known_values", min_readings).alias("status"))
    fillable = F.col("status").isin("ok", "negative")
    filled = S.with_filled(with_status, "readings", "filled", when=fillable, marker=marker)
    return filled.select(
        *keep, "status", "filled",
        F.when(F.col("status") == "ok", S.first_difference("filled")).alias("consumption"),
    )


def consumption_frame(docs: DataFrame) -> DataFrame:
    """Stage 1 over a raw document table: one row per installation with a key."""
    current = current_documents(docs, ("doc_id", "readings")).select("installation_id", "doc_id", "readings")
    return consumption_stage(current).select(
        "installation_id", "doc_id", "status", "readings", "filled", "consumption"
    )


def consumption_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage 1 for every installation: current document, status, filled readings, consumption."""
    return consumption_frame(tables.meter_docs(spark, root))


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Classify every document (keyless ones included) by whether it can be filled.

    status: missing, too_short, all_missing or valid; backwards meters are
    judged later, on consumption.
    """
    docs = tables.meter_docs(spark, root)
    r = F.col("readings")
    n = F.when(r.isNotNull(), F.size(r))
    gaps = F.when(r.isNotNull(), S.gap_count(r))
    status = (
        F.when(r.isNull(), "missing")
        .when(F.size(r) < MIN_READINGS, "too_short")
        .when(F.size(r) == S.gap_count(r), "all_missing")
        .otherwise("valid")
    )
    return docs.select("doc_id", "installation_id", n.cast("int").alias("n"), gaps.cast("int").alias("gaps"),
                       status.alias("status"))


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Documents that carry an installation key; repeated keys stay."""
    docs = tables.meter_docs(spark, root)
    return docs.where(F.col("installation_id").isNotNull()).select("doc_id", "installation_id")


DEFAULT_KEY_LIST = (23001, 23002, 23003)


def filter_key_list(spark: SparkSession, root: str, ids: tuple[int, ...] = DEFAULT_KEY_LIST) -> DataFrame:
    """All document versions of an explicit list of installations (a pushed-down IN filter)."""
    docs = tables.meter_docs(spark, root)
    return docs.where(F.col("installation_id").isin(*ids)).select("doc_id", "installation_id", "loaded_at")


def _current_readings(spark: SparkSession, root: str) -> DataFrame:
    return current_documents(tables.meter_docs(spark, root), ("readings",)).select("installation_id", "readings")


def _current_with_known(spark: SparkSession, root: str) -> DataFrame:
    current = _current_readings(spark, root)
    return current.select("installation_id", "readings", S.known_positions("readings").alias("known"))


def gap_positions(spark: SparkSession, root: str) -> DataFrame:
    """One row per missed reading of each current document: position and whether it is null."""
    current = _current_readings(spark, root)
    return (
        current.select("installation_id", F.posexplode("readings").alias("pos", "value"))
        .where(S.is_gap(F.col("value")))
        .select("installation_id", F.col("pos").cast("int").alias("pos"), F.col("value").isNull().alias("is_null"))
    )


def first_valid_reading(spark: SparkSession, root: str) -> DataFrame:
    """First known reading of each current series and its position."""
    bound = _current_with_known(spark, root)
    first = F.get("known", 0)
    return (
        bound.where(F.size("known") > 0)
        .select("installation_id", first.cast("int").alias("pos"), F.get("readings", first).alias("value"))
    )


def _gaps_with_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Every gap of a current series that has a known reading, with its known neighbours."""
    bound = _current_with_known(spark, root).where(F.size("known") > 0)
    gaps = bound.select(
        "installation_id", "readings", "known",
        F.explode(S.gap_positions("readings")).alias("pos"),
    )
    with_pos = gaps.select(
        "installation_id", "readings", "pos",
        S.previous_known_position(F.col("known"), F.col("pos")).alias("prev_pos"),
        S.next_known_position(F.col("known"), F.col("pos")).alias("next_pos"),
    )
    return with_pos.select(
        "installation_id", F.col("pos").cast("int").alias("pos"),
        F.col("prev_pos").cast("int").alias("prev_pos"), F.get("readings", F.col("prev_pos")).alias("prev_value"),
        F.col("next_pos").cast("int").alias("next_pos"), F.get("readings", F.col("next_pos")).alias("next_value"),
    )


def next_valid_reading(spark: SparkSession, root: str) -> DataFrame:
    """For every gap, the next known reading after it (null when none follows)."""
    return _gaps_with_anchors(spark, root).select("installation_id", "pos", "next_pos", "next_value")


def previous_valid_reading(spark: SparkSession, root: str) -> DataFrame:
    """For every gap, the last known original reading before it (null for leading gaps)."""
    return _gaps_with_anchors(spark, root).select("installation_id", "pos", "prev_pos", "prev_value")


def interpolate_point(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line value at each interior gap between its original known neighbours.

    round_half_even(prev + (next - prev) * (pos - prev_pos) / (next_pos - prev_pos)).
    The numerator is an exact integer, so the quotient is the correctly
    rounded double and exact halves stay exact.
    """
    anchored = _gaps_with_anchors(spark, root).where(F.col("prev_pos").isNotNull() & F.col("next_pos").isNotNull())
    num = (F.col("next_value") - F.col("prev_value")) * (F.col("pos") - F.col("prev_pos"))
    value = F.rint(F.col("prev_value") + num / (F.col("next_pos") - F.col("prev_pos"))).cast("long")
    return anchored.select("installation_id", "pos", value.alias("value"))


def _filled_series(spark: SparkSession, root: str) -> DataFrame:
    """Current series with at least one known reading, filled (selected before filling)."""
    current = _current_readings(spark, root).where(F.exists("readings", lambda x: S.is_known(x)))
    return S.with_filled(current, "readings", "filled")


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stepwise gap filling of every current series that has a known reading, any length."""
    filled = _filled_series(spark, root)
    return filled.select("installation_id", "filled", S.gap_count("readings").cast("int").alias("filled_count"))


def first_difference(spark: SparkSession, root: str) -> DataFrame:
    """Per-period consumption of every filled series, negatives kept."""
    filled = _filled_series(spark, root)
    return filled.select("installation_id", S.first_difference("filled").alias("consumption"))


def flag_negative_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Backwards steps of every filled stage-1 series: count, first period, flag.

    Exactly the ok and negative rows carry a filled series; selecting them by
    status keeps the fill out of the predicate.
    """
    stage = consumption_job(spark, root).where(F.col("status").isin("ok", "negative"))
    diffs = stage.select("installation_id", S.first_difference("filled").alias("d"))
    drops = F.size(F.filter("d", lambda x: x < 0))
    first = F.array_position(F.transform("d", lambda x: x < 0), True)
    return diffs.select(
        "installation_id", drops.cast("int").alias("drops"),
        F.when(first > 0, first).cast("int").alias("first_drop"), (drops > 0).alias("negative"),
    )


def consumption_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Long form of stage 1: one row per installation and period.

    Rows without consumption keep one row with null period and consumption,
    so every installation appears with its status.
    """
    stage = consumption_job(spark, root)
    return long_consumption(stage)


def long_consumption(stage: DataFrame) -> DataFrame:
    """(installation_id, status, period, consumption) from stage-1 rows."""
    exploded = stage.select("installation_id", "status", F.posexplode_outer("consumption").alias("pos", "consumption"))
    return exploded.select(
        "installation_id", "status", (F.col("pos") + 1).cast("int").alias("period"), "consumption",
    )


def series_profile_frame(stage: DataFrame) -> DataFrame:
    """Profile of the whole consumption array of ok rows (see `functions.series.profile`)."""
    ok = S.with_profile(stage.where(F.col("status") == "ok"), "consumption", "p", keep=["installation_id"])
    return ok.select("installation_id", F.col("p.n").cast("int").alias("n"), "p.mean", "p.std", "p.median",
                     "p.max", "p.min")


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population deviation, exact median, maximum and minimum of each usable series."""
    return series_profile_frame(consumption_job(spark, root))


def approx_profile_median(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Series profile with an approximate median, for series too long to sort as one array.

    The consumption values are exploded and aggregated per installation with
    built-in aggregates: exact avg, stddev_pop, max and min, and a
    percentile_approx sketch for the median (rank error at most n / accuracy).
    The exploded rows stay in the partitions of the stage-1 aggregation,
    which is already keyed by installation, so no new shuffle is planned.
    Usable series have at least 95 values, so every ok row is present, and
    `explode_outer` gives the same rows as `explode`, for which Spark would add
    a filter on the array that fills every series again.
    """
    stage = consumption_job(spark, root).where(F.col("status") == "ok")
    values = stage.select("installation_id", F.explode_outer("consumption").alias("c"))
    agg = values.groupBy("installation_id").agg(
        F.count("c").alias("n"), F.avg("c").alias("mean"), F.stddev_pop("c").alias("std"),
        F.percentile_approx("c", 0.5, accuracy).alias("median"), F.max("c").alias("max"), F.min("c").alias("min"),
    )
    enough = F.col("n") >= MIN_PROFILE_VALUES
    return agg.select("installation_id", *[F.when(enough, F.col(c)).alias(c)
                                           for c in ("mean", "std", "median", "max", "min")])


def validate_profile_input(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stage-1 consumption series can be profiled."""
    stage = consumption_job(spark, root)
    c = F.col("consumption")
    status = (
        F.when(c.isNull(), "missing")
        .when(F.size(c) < MIN_PROFILE_VALUES, "too_short")
        .when(~F.forall(c, is_finite), "invalid")
        .otherwise("ok")
    )
    return stage.select("installation_id", status.alias("status"))


def correlation_eligibility(spark: SparkSession, root: str, window: int = CORRELATION_WINDOW) -> DataFrame:
    """Whether each consumption series is long and varied enough to correlate."""
    stage = consumption_job(spark, root)
    c = F.col("consumption")
    n = F.size(c)
    head = F.slice(c, 1, window)
    eligible = F.coalesce(c.isNotNull() & (n >= window) & (F.array_min(head) != F.array_max(head)), F.lit(False))
    return stage.select("installation_id", F.when(c.isNotNull(), n).cast("int").alias("n"), eligible.alias("eligible"))


def meter_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Installations per stage-1 status and their share of all installations."""
    counts = consumption_job(spark, root).groupBy("status").agg(F.count(F.lit(1)).alias("installations"))
    total = F.sum("installations").over(_whole())
    return counts.select("status", "installations", (F.col("installations") / total).alias("share"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def preview_rows(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k stage-1 rows with the smallest installation_id, chosen before any series is filled."""
    first = _current_readings(spark, root).orderBy("installation_id").limit(k)
    n = F.when(F.col("consumption").isNotNull(), F.size("consumption")).cast("int")
    return consumption_stage(first).select("installation_id", "status", n.alias("n_consumption"))


def duplicate_doc_report(spark: SparkSession, root: str) -> DataFrame:
    """Installations with several documents: count, first and last load, and whether readings differ.

    Two versions differ when their arrays are not equal (null equals null).
    All arrays equal means the least and greatest array coincide and either
    every version or none has an array.
    """
    docs = tables.meter_docs(spark, root).where(F.col("installation_id").isNotNull())
    agg = docs.groupBy("installation_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"), F.count("readings").alias("with_array"),
        F.min("readings").alias("lo"), F.max("readings").alias("hi"),
    )
    mixed = (F.col("with_array") > 0) & (F.col("with_array") < F.col("versions"))
    differ = mixed | F.coalesce(F.col("lo") != F.col("hi"), F.lit(False))
    return agg.where(F.col("versions") >= 2).select(
        "installation_id", "versions", "first_loaded", "last_loaded", differ.alias("differ"),
    )
