"""Pearson correlation against a fixed indicator window, and its p-value.

The indicator window is a validated, fixed-size parameter (one value per
period of the correlation window), so its side of the computation is done
once: each indicator enters the plan as a literal array already centred on
its mean. Per installation Spark then needs one fold for the moments of the
consumption window and one dot product per indicator.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.series import moments


@dataclass(frozen=True)
class CenteredSeries:
    """An indicator window centred on its mean, or unusable (null or constant)."""

    centered: tuple[float, ...] | None
    total: float = 0.0
    sum_squares: float = 0.0

    @classmethod
    def of(cls, values: list[float | None]) -> "CenteredSeries":
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            return cls(None)
        if min(values) == max(values):
            return cls(None)
        mean = math.fsum(values) / len(values)
        centered = tuple(float(v) - mean for v in values)
        return cls(centered, math.fsum(centered), math.fsum(c * c for c in centered))


def double_literal(value: float) -> str:
    """SQL text of a double literal that reads back as exactly `value`."""
    return f"{float(value)!r}D"


def literal_array(values) -> Column:
    """A constant array<double>, built as one SQL expression instead of one call per element."""
    return F.expr("array(" + ", ".join(double_literal(v) for v in values) + ")")


def window_summary(window: Column) -> Column:
    """struct(mean, m2, constant) of a consumption window; bind it once per row."""
    m = moments(window)
    return F.struct(m["mean"].alias("mean"), m["m2"].alias("m2"),
                    (F.array_min(window) == F.array_max(window)).alias("constant"))


def pearson_r(window: Column, summary: Column, y: CenteredSeries) -> Column:
    """Pearson coefficient of `window` against the centred indicator `y`, clamped to [-1, 1].

    `summary` is `window_summary(window)` bound as a column. Null when the
    window is null or constant, or when `y` is unusable. `window` must have
    exactly as many elements as `y`.
    """
    if y.centered is None:
        return F.lit(None).cast("double")
    yc = literal_array(y.centered)
    dot = F.aggregate(F.zip_with(window, yc, lambda a, b: a * b), F.lit(0.0), lambda s, t: s + t)
    sxy = dot - summary["mean"] * F.lit(y.total)
    r = sxy / F.sqrt(summary["m2"] * F.lit(y.sum_squares))
    return F.when(window.isNotNull() & ~summary["constant"], F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def _series_coefficients(dof: int) -> list[float]:
    """Coefficients a_k of S(c) = sum_k a_k c^k in the t-distribution tail series.

    For v degrees of freedom, o = v mod 2, the terms are t(0) = 1 and
    t(k) = t(k-1) * c * (2k - 1 + o) / (2k + o), for k < floor(v / 2)
    (Abramowitz and Stegun, Handbook of Mathematical Functions, 26.7.3-4).
    """
    odd = dof % 2
    coefs, a = [], 1.0
    for k in range(dof // 2):
        if k > 0:
            a *= (2 * k - 1 + odd) / (2 * k + odd)
        coefs.append(a)
    return coefs


def complement_square(r: Column) -> Column:
    """c = 1 - r^2 (never below 0), the argument of the tail series; bind it as a column."""
    a = F.abs(r)
    return F.greatest(F.lit(1.0) - a * a, F.lit(0.0))


def pearson_p_value(r: Column, points: int, c: str | None = None) -> Column:
    """Two-sided p-value of a Pearson r over `points` pairs (Student's t, points - 2 dof).

    Exact finite series rather than numerical integration: with c = 1 - r^2,
    S(c) the polynomial of `_series_coefficients`, even v gives
    p = 1 - |r| S and odd v gives p = 1 - (2 / pi)(asin|r| + |r| sqrt(c) S).
    The result is clamped to [0, 1]; null r gives null. The polynomial is
    written out in Horner form as plain arithmetic, which stays inside
    generated code; `c` names a bound column holding `complement_square(r)`
    so that it is computed once.
    """
    dof = points - 2
    if dof < 1:
        raise ValueError("a p-value needs at least three points")
    a = F.abs(r)
    if c is None:
        c_col, c_sql = complement_square(r), None
    else:
        c_col, c_sql = F.col(c), f"`{c}`"
    coefs = list(reversed(_series_coefficients(dof)))
    if c_sql is None:
        horner = F.lit(0.0)
        for coef in coefs:
            horner = horner * c_col + F.lit(coef)
    else:
        text = "0.0D"
        for coef in coefs:
            text = f"({text} * {c_sql} + {double_literal(coef)})"
        horner = F.expr(text)
    if dof % 2 == 0:
        p = F.lit(1.0) - a * horner
    else:
        p = F.lit(1.0) - F.lit(2.0 / math.pi) * (F.asin(F.least(a, F.lit(1.0))) + a * F.sqrt(c_col) * horner)
    return F.when(r.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))
