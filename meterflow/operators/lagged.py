"""By how many months consumption trails each economic indicator.

Prices and incomes act with a delay, so consumption is correlated with the
indicators of earlier months as well. The means and deviations of the shortened
windows come from running sums, taken off month by month; only the products of
the two series are summed anew for each lag. All of it stays within the
installation's row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import CORRELATION_WINDOW, INDICATOR_PREFIX, INDICATORS
from meterflow.functions.stats import literal_array
from meterflow.operators.correlation import correlation_stage
from meterflow.operators.consumption import consumption_job
from meterflow.sources import tables
from meterflow.sources.indicators import indicator_window, latest_revisions

# Longest delay looked for, in months.
MAX_LAG = 12


def window_sums(x: Column, max_lag: int) -> Column:
    """Sum `s` and sum of squares `q` of `x` without its first 0, 1, ... `max_lag` elements."""
    whole = F.struct(F.aggregate(x, F.lit(0.0), lambda t, v: t + v).alias("s"),
                     F.aggregate(x, F.lit(0.0), lambda t, v: t + v * v).alias("q"))

    def without(sums: Column, v: Column) -> Column:
        last = F.element_at(sums, -1)
        return F.concat(sums, F.array(F.struct((last["s"] - v).alias("s"), (last["q"] - v * v).alias("q"))))

    return F.aggregate(F.slice(x, 1, max_lag), F.array(whole), without)


def lagged_r(y: list[float | None], max_lag: int) -> Column:
    """struct(strength, earlier, r) per lag from 1: `r` of columns `_x` and the indicator values `y`, `lag` months before.

    Needs `_x`, the centred window, `_sums`, its `window_sums`, and `_equal`, the
    number of equal values at its end. An element is null where either side is
    constant or the indicator has a null.
    """
    n = len(y)
    known = next((i for i, v in enumerate(y) if v is None or math.isnan(v)), n)
    mean = math.fsum(y[:known]) / max(1, known)
    centred = [v - mean for v in y[:known]] + [0.0] * (n - known)
    sums, spreads = [], []
    for lag in range(1, max_lag + 1):
        part = centred[:n - lag]
        usable = n - lag <= known and min(part) < max(part)
        total = math.fsum(part)
        sums.append(total)
        spreads.append(math.fsum(v * v for v in part) - total * total / (n - lag) if usable else -1.0)
    x, total, spread = F.col("_x"), literal_array(sums), literal_array(spreads)
    values = literal_array(centred)

    def at(lag: Column) -> Column:
        pairs = F.lit(n) - lag
        products = F.zip_with(F.slice(x, lag + 1, pairs), F.slice(values, F.lit(1), pairs), lambda a, b: a * b)
        mine = F.get("_sums", lag)
        shared = F.aggregate(products, F.lit(0.0), lambda t, v: t + v) - mine["s"] * F.get(total, lag - 1) / pairs
        own = mine["q"] - mine["s"] * mine["s"] / pairs
        r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), shared / F.sqrt(own * F.get(spread, lag - 1))))
        usable = (F.get(spread, lag - 1) > 0) & (F.col("_equal") < pairs)
        return F.when(usable, F.struct(F.abs(r).alias("strength"), (-lag).alias("earlier"), r.alias("r")))

    return F.transform(F.sequence(F.lit(1), F.lit(max_lag)), at)


def lagged_correlations(stage: DataFrame, window_values: dict[str, list[float | None]], max_lag: int = MAX_LAG) -> DataFrame:
    """(installation_id, indicator, lag, r, r_same_month) for stage-1 rows with status ok.

    `lag` is the delay with the strongest correlation, the shortest of equally
    strong ones; it and `r` are null when no delay has a correlation.
    """
    window = len(next(iter(window_values.values())))
    ok = correlation_stage(stage.where(F.col("status") == "ok"), window_values, window)
    same = [f"{INDICATOR_PREFIX[name]}_r" for name in INDICATORS]
    head = ok.select("installation_id", *same, F.slice("consumption", 1, window).alias("_w"))
    mean = F.aggregate("_w", F.lit(0.0), lambda t, v: t + v) / window
    first_other = F.array_position(F.transform(F.reverse("_w"), lambda v: v != F.element_at("_w", -1)), True)
    centred = head.select("installation_id", *same, "_w", mean.alias("_mean"),
                          F.when(first_other > 0, first_other - 1).otherwise(window).alias("_equal"))
    centred = centred.select("installation_id", *same, "_equal", F.transform("_w", lambda v: v - F.col("_mean")).alias("_x"))
    summed = centred.select("*", window_sums(F.col("_x"), max_lag).alias("_sums"))

    def entry(name: str, r: str) -> Column:
        now = F.when(F.col(r).isNotNull(), F.struct(F.abs(r).alias("strength"), F.lit(0).alias("earlier"), F.col(r).alias("r")))
        best = F.array_max(F.concat(F.array(now), lagged_r(window_values[name], max_lag)))
        return F.struct(F.lit(name).alias("indicator"), best.alias("best"), F.col(r).alias("r_same_month"))

    long = summed.select("installation_id", F.inline(F.array(*map(entry, INDICATORS, same))))
    return long.select("installation_id", "indicator", (-F.col("best.earlier")).cast("int").alias("lag"),
                       F.col("best.r").alias("r"), "r_same_month")


def lagged_indicator_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The delay with which every usable installation's consumption follows each indicator best."""
    values = indicator_window(latest_revisions(tables.indicators(spark, root)), CORRELATION_WINDOW)
    return lagged_correlations(consumption_job(spark, root), values)
