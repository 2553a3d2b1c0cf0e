"""Economic indicators: revision resolution and the correlation window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import CORRELATION_WINDOW, INDICATORS
from meterflow.sources import tables


class IncompleteIndicatorWindow(ValueError):
    """A period of the correlation window has no indicator row."""


def latest_revisions(raw: DataFrame) -> DataFrame:
    """One row per period: the revision with the greatest published_at, nulls kept.

    `max_by` is a plain aggregate, so each input partition is reduced to one
    row per period before the shuffle.
    """
    values = F.struct(*INDICATORS, "published_at")
    return (
        raw.where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.max_by(values, F.col("published_at")).alias("v"), F.count(F.lit(1)).alias("revisions"))
        .select("period", *[F.col(f"v.{c}").alias(c) for c in INDICATORS], F.col("v.published_at").alias("published_at"),
                "revisions")
    )


def check_window(latest: DataFrame, window: int = CORRELATION_WINDOW) -> None:
    """Raise `IncompleteIndicatorWindow` unless periods 1 to `window` all have a row."""
    present = latest.where(F.col("period").between(1, window)).select("period").distinct().count()
    if present != window:
        raise IncompleteIndicatorWindow(f"indicator periods 1 to {window}: only {present} present")


def load_indicators(spark: SparkSession, root: str, window: int = CORRELATION_WINDOW) -> DataFrame:
    """Latest revision per period with its revision count; fails when the window is incomplete."""
    latest = latest_revisions(tables.indicators(spark, root))
    check_window(latest, window)
    return latest


def indicator_window(latest: DataFrame, window: int = CORRELATION_WINDOW) -> dict[str, list[float | None]]:
    """The indicator values of periods 1 to `window`, in period order, per indicator.

    The window is a fixed-size parameter of the correlation: at most `window`
    rows (one per period) are brought to the driver, in one action, and the
    load fails unless every period of the window is there.
    """
    rows = (latest.where(F.col("period").between(1, window)).orderBy("period")
            .select("period", *INDICATORS).limit(window + 1).collect())
    periods = [r["period"] for r in rows]
    if periods != list(range(1, window + 1)):
        missing = sorted(set(range(1, window + 1)) - set(periods))
        raise IncompleteIndicatorWindow(f"indicator periods missing from the window 1 to {window}: {missing[:10]}")
    return {name: [row[name] for row in rows] for name in INDICATORS}
