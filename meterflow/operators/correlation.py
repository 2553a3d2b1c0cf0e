"""Stage 2: correlation of each installation's consumption with the indicators.

The indicators of the correlation window are a validated parameter of fixed
size, folded into the plan as constants (see `functions.stats`); every
installation is then correlated within its own row, in the JVM, with no join
and no shuffle of the meter table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import CORRELATION_WINDOW, INDICATOR_PREFIX, INDICATORS
from meterflow.functions.frames import keep_rows
from meterflow.functions.stats import CenteredSeries, complement_square, pearson_p_value, pearson_r, window_summary
from meterflow.functions.text import format_pair
from meterflow.operators.consumption import consumption_job, long_consumption
from meterflow.sources import tables
from meterflow.sources.indicators import indicator_window, latest_revisions, load_indicators

# Upper bound on indicator periods joined by broadcast.
MAX_INDICATOR_PERIODS = 100_000

CORRELATION_COLUMNS = tuple(f"{INDICATOR_PREFIX[i]}_{s}" for i in INDICATORS for s in ("r", "p"))


def correlation_stage(stage: DataFrame, window_values: dict[str, list[float | None]],
                      window: int = CORRELATION_WINDOW) -> DataFrame:
    """Add `<indicator>_r` and `<indicator>_p` for the four indicators to stage-1 rows.

    x is the first `window` consumption values; rows with a null or shorter
    series get nulls. An indicator with a null in the window, or a constant
    one, nulls only its own pair. Values after the window are ignored.
    """
    c = F.col("consumption")
    with_window = stage.select(
        "*", F.when(c.isNotNull() & (F.size(c) >= window), F.slice(c, 1, window)).alias("_x"),
    )
    summarised = with_window.select("*", window_summary(F.col("_x")).alias("_xs"))
    rs = summarised.select(
        *stage.columns,
        *[pearson_r(F.col("_x"), F.col("_xs"), CenteredSeries.of(window_values[name]))
          .alias(f"{INDICATOR_PREFIX[name]}_r") for name in INDICATORS],
    )
    prefixes = [INDICATOR_PREFIX[name] for name in INDICATORS]
    with_c = rs.select("*", *[complement_square(F.col(f"{p}_r")).alias(f"_c_{p}") for p in prefixes])
    out = []
    for p in prefixes:
        out += [F.col(f"{p}_r"), pearson_p_value(F.col(f"{p}_r"), window, f"_c_{p}").alias(f"{p}_p")]
    return with_c.select(*stage.columns, *out)


def correlation_frame(spark: SparkSession, root: str, window: int = CORRELATION_WINDOW) -> DataFrame:
    """Stage 1 and 2 over the whole tables; fails when an indicator period of the window is missing."""
    values = indicator_window(latest_revisions(tables.indicators(spark, root)), window)
    return correlation_stage(consumption_job(spark, root), values, window)


def correlation_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage 2 for every installation: the consumption series and its eight correlation columns."""
    frame = correlation_frame(spark, root)
    return frame.select("installation_id", "status", "consumption", *CORRELATION_COLUMNS)


def correlation_columns(spark: SparkSession, root: str) -> DataFrame:
    """Only the key and the eight r and p columns of stage 2."""
    return correlation_frame(spark, root).select("installation_id", *CORRELATION_COLUMNS)


def long_correlations(frame: DataFrame, window: int = CORRELATION_WINDOW) -> DataFrame:
    """(installation_id, indicator, n, r, p): one row per installation and indicator."""
    entries = F.array(*[
        F.struct(F.lit(name).alias("indicator"), F.col(f"{INDICATOR_PREFIX[name]}_r").alias("r"),
                 F.col(f"{INDICATOR_PREFIX[name]}_p").alias("p"))
        for name in INDICATORS
    ])
    long = frame.select("installation_id", F.inline(entries))
    return long.select(
        "installation_id", "indicator", F.when(F.col("r").isNotNull(), F.lit(window)).cast("int").alias("n"), "r", "p",
    )


def indicator_correlations_long(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r, p-value and points used, per installation and indicator."""
    return long_correlations(correlation_frame(spark, root))


def correlation_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of r per indicator in bins of 0.1 (r = 1 falls in the top bin)."""
    long = keep_rows(long_correlations(correlation_frame(spark, root)), F.col("r").isNotNull())
    binned = long.select("indicator", F.least(F.floor(F.col("r") * 10), F.lit(9)).cast("int").alias("bin"), "r")
    return binned.groupBy("indicator", "bin").agg(
        F.count(F.lit(1)).alias("installations"), F.avg("r").alias("mean_r"),
    )


PAIR_FIELDS = tuple(f"{INDICATOR_PREFIX[name]}_pair" for name in INDICATORS)


def export_pairs(frame: DataFrame) -> DataFrame:
    """Legacy text pairs "(r, p)" per indicator, "None" when r is null."""
    return frame.select(
        "installation_id",
        *[format_pair(F.col(f"{INDICATOR_PREFIX[n]}_r"), F.col(f"{INDICATOR_PREFIX[n]}_p"))
          .alias(f"{INDICATOR_PREFIX[n]}_pair") for n in INDICATORS],
    )


def export_results_text(spark: SparkSession, root: str) -> DataFrame:
    """Correlation pairs rendered as the document store's legacy text fields."""
    return export_pairs(correlation_frame(spark, root))


def latest_indicator_table(spark: SparkSession, root: str) -> DataFrame:
    """Latest revision per period, checked to be small enough to broadcast."""
    latest = load_indicators(spark, root)
    periods = latest.count()
    if periods > MAX_INDICATOR_PERIODS:
        raise ValueError(f"{periods} indicator periods exceed the broadcast bound {MAX_INDICATOR_PERIODS}")
    return F.broadcast(latest.select("period", *INDICATORS))


def align_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Each usable consumption value beside the indicator values of its period (long form).

    The indicator side has one row per period, a count checked before it is
    broadcast, so the long consumption table is never shuffled.
    """
    long = long_consumption(consumption_job(spark, root)).where(F.col("status") == "ok")
    joined = long.join(latest_indicator_table(spark, root), "period")
    return joined.select("installation_id", "period", "consumption", *INDICATORS)
