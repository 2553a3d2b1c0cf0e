"""Column builders for cumulative reading series held as arrays.

A series is one `array<bigint>` per installation; position 0 opens period 1
and position p closes period p. All builders are built-in higher-order array
functions, evaluated in the JVM next to the scan, one row at a time, so the
cost grows linearly with the number of installations and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.config import GAP_MARKER, MIN_PROFILE_VALUES, MIN_READINGS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_known(x: Column, marker: int = GAP_MARKER) -> Column:
    """True for a reading that was taken: neither null nor the gap marker."""
    return F.coalesce(x != F.lit(marker), F.lit(False))


def is_gap(x: Column, marker: int = GAP_MARKER) -> Column:
    return ~is_known(x, marker)


def gap_count(readings: Column | str, marker: int = GAP_MARKER) -> Column:
    """Number of missed readings (gap marker or null) in the array."""
    return F.size(F.filter(_col(readings), lambda x: is_gap(x, marker)))


def known_positions(readings: Column | str, marker: int = GAP_MARKER) -> Column:
    """Ascending positions (from 0) of the readings that were taken."""
    return F.array_compact(
        F.transform(_col(readings), lambda x, i: F.when(is_known(x, marker), i))
    )


def known_values(readings: Column | str, marker: int = GAP_MARKER) -> Column:
    """The readings that were taken, in position order."""
    return F.filter(_col(readings), lambda x: is_known(x, marker))


def gap_positions(readings: Column | str, marker: int = GAP_MARKER) -> Column:
    """Ascending positions (from 0) of the missed readings."""
    return F.array_compact(
        F.transform(_col(readings), lambda x, i: F.when(is_gap(x, marker), i))
    )


def previous_known_position(known: Column, pos: Column) -> Column:
    """Greatest known position strictly before `pos`, or null."""
    return F.array_max(F.filter(known, lambda j: j < pos))


def next_known_position(known: Column, pos: Column) -> Column:
    """Smallest known position strictly after `pos`, or null."""
    return F.get(F.filter(known, lambda j: j > pos), 0)


def stepwise_fill_value(readings: Column, prev_pos: Column, next_pos: Column, pos: Column) -> Column:
    """Filled value of the interior gap at `pos` between known `prev_pos` and `next_pos`.

    Filling runs left to right and each rounded value anchors the next step:
    f[i] = round_half_even(f[i-1] + (a[next] - f[i-1]) / (next - i + 1)).
    Only the gaps of one run depend on each other, so the fold starts at the
    run's known left anchor and covers the run up to `pos`.
    """
    target = F.get(readings, next_pos)
    start = F.get(readings, prev_pos).cast("double")
    steps = F.sequence(prev_pos + 1, pos)
    return F.aggregate(
        steps, start,
        lambda acc, j: F.rint(acc + (target - acc) / (next_pos - j + 1)),
    ).cast("long")


def fill_gaps(readings: Column | str, known: Column | str, marker: int = GAP_MARKER) -> Column:
    """Series with every gap filled; `known` is `known_positions(readings)`.

    Leading gaps take the first known reading, trailing gaps repeat the last
    filled value (which is the last known reading), and interior gaps follow
    the stepwise rule of `stepwise_fill_value`. Needs at least one known
    reading; callers give other rows a null series. `with_filled` computes
    the same series faster on a DataFrame.
    """
    a, k = _col(readings), _col(known)

    def one(x, i):
        prev_pos = previous_known_position(k, i)
        next_pos = next_known_position(k, i)
        gap_value = (
            F.when(prev_pos.isNull(), F.get(a, F.get(k, 0)))
            .when(next_pos.isNull(), F.get(a, prev_pos))
            .otherwise(stepwise_fill_value(a, prev_pos, next_pos, i))
        )
        return F.when(is_known(x, marker), x).otherwise(gap_value)

    return F.transform(a, one)


def with_filled(df, readings: str, out: str, when=None, marker: int = GAP_MARKER, keep=None):
    """Add column `out`: `readings` with every gap filled (see `fill_gaps`), where `when` holds.

    The neighbours of each gap are found with native array searches on a
    bound array of known-flags (`array_position` over a slice, reversed for
    the previous one) and stored in two bound arrays, so the fill pass reads
    them instead of searching again; only interior gaps run a fold, over
    their own run. Rows where `when` is false, or with no known reading, get
    null.
    """
    keep = list(df.columns) if keep is None else list(keep)
    a = F.col(readings)
    cond = F.lit(True) if when is None else when
    flags = df.select(*keep, F.when(cond, F.transform(a, lambda x: is_known(x, marker))).alias("_kf"))
    kf = F.col("_kf")
    n = F.size(kf)
    reversed_flags = flags.select(*keep, "_kf", F.reverse(kf).alias("_rkf"))
    rkf = F.col("_rkf")

    def next_of(x, i):
        j = F.array_position(F.slice(kf, i + 2, n), True)
        return F.when(~x & (j > 0), (i + j).cast("int"))

    def prev_of(x, i):
        j = F.array_position(F.slice(rkf, n - i + 1, i), True)
        return F.when(~x & (j > 0), (i - j).cast("int"))

    anchors = reversed_flags.select(
        *keep, "_kf",
        F.transform(kf, prev_of).alias("_prev"), F.transform(kf, next_of).alias("_next"),
        (F.array_position(kf, True) - 1).cast("int").alias("_first"),
    )
    src, prev, nxt, first = F.col(readings), F.col("_prev"), F.col("_next"), F.col("_first")

    def one(x, i):
        p, q = F.get(prev, i), F.get(nxt, i)
        gap_value = (
            F.when(p.isNull(), F.get(src, first))
            .when(q.isNull(), F.get(src, p))
            .otherwise(stepwise_fill_value(src, p, q, i))
        )
        return F.when(is_known(x, marker), x).otherwise(gap_value)

    filled = F.when(kf.isNotNull() & (first >= 0), F.transform(src, one))
    return anchors.select(*keep, filled.alias(out))


def first_difference(series: Column | str) -> Column:
    """n values give n - 1 differences `s[k+1] - s[k]` as doubles; empty for n <= 1."""
    s = _col(series)
    m = F.greatest(F.size(s) - 1, F.lit(0))
    return F.zip_with(
        F.slice(s, 2, m), F.slice(s, 1, m), lambda later, earlier: (later - earlier).cast("double")
    )


def has_decrease(values: Column | str) -> Column:
    """True when some element is below its predecessor."""
    v = _col(values)
    m = F.greatest(F.size(v) - 1, F.lit(0))
    return F.exists(F.zip_with(F.slice(v, 2, m), F.slice(v, 1, m), lambda later, earlier: later < earlier),
                    lambda d: d)


def series_status(readings: Column | str, known_vals: Column | str, min_readings: int = MIN_READINGS) -> Column:
    """Stage-1 status of a raw series: missing, too_short, all_missing, negative or ok.

    `negative` is decided on the known readings alone: between two known
    readings the stepwise fill moves monotonically from the left anchor to
    the right one (each rounded step stays between the previous value and
    the target), and flat ends add zeros. So the filled series has a
    negative difference exactly when some known reading is below the known
    reading before it. Deciding it before filling keeps filters on status
    cheap: they never repeat the fill.
    """
    a, kv = _col(readings), _col(known_vals)
    return (
        F.when(a.isNull(), F.lit("missing"))
        .when(F.size(a) < min_readings, F.lit("too_short"))
        .when(F.size(kv) == 0, F.lit("all_missing"))
        .when(has_decrease(kv), F.lit("negative"))
        .otherwise(F.lit("ok"))
    )


def moments(values: Column | str) -> Column:
    """struct(n, mean, m2) of an array in one pass (Welford's update).

    m2 is the sum of squared deviations from the mean. A single fold keeps
    every intermediate inside the accumulator: no lambda refers to a mean
    computed elsewhere, which the optimizer could inline and recompute once
    per element.
    """
    init = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))

    def step(acc, x):
        n = acc["n"] + 1
        delta = x - acc["mean"]
        mean = acc["mean"] + delta / n
        return F.struct(n.alias("n"), mean.alias("mean"), (acc["m2"] + delta * (x - mean)).alias("m2"))

    return F.aggregate(_col(values), init, step)


def exact_median(sorted_values: Column) -> Column:
    """Median of an ascending array: the middle value, or the mean of the two middle values."""
    s = sorted_values
    n = F.size(s)
    half = F.floor(n / 2).cast("int")
    return F.when(n % 2 == 1, F.get(s, half)).otherwise((F.get(s, half - 1) + F.get(s, half)) / 2.0)


def with_profile(df, values: str, out: str = "profile", min_values: int = MIN_PROFILE_VALUES, keep=None):
    """Add struct `out` = (n, mean, std, median, max, min) of array column `values`.

    std is the population deviation (dividing by n); the median of an even
    count averages the two middle values. The five statistics are null when
    the series has fewer than `min_values` values; n is null only for a null
    series. The moments fold and the sorted copy are bound as columns first,
    so each is computed once per row however many statistics read them.
    """
    keep = list(df.columns) if keep is None else list(keep)
    v = F.col(values)
    bound = df.select(*keep, v.alias("_pv"), moments(v).alias("_pm"), F.sort_array(v).alias("_ps"))
    pv, pm, ps = F.col("_pv"), F.col("_pm"), F.col("_ps")
    n = F.size(pv)
    enough = pv.isNotNull() & (n >= min_values)

    def stat(e):
        return F.when(enough, e)

    return bound.select(*keep, F.struct(
        F.when(pv.isNotNull(), n).alias("n"),
        stat(pm["mean"]).alias("mean"),
        stat(F.sqrt(pm["m2"] / pm["n"])).alias("std"),
        stat(exact_median(ps)).alias("median"),
        stat(F.get(ps, n - 1)).alias("max"),
        stat(F.get(ps, 0)).alias("min"),
    ).alias(out))
