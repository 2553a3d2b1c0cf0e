import math

import pytest
from pyspark.sql import functions as F

from meterflow.config import INDICATORS
from meterflow.functions.stats import pearson_p_value
from meterflow.functions.text import format_pair, parse_pair
from meterflow.operators import correlation
from meterflow.operators.correlation import correlation_stage
from meterflow.sources import tables
from meterflow.sources.indicators import IncompleteIndicatorWindow, indicator_window, latest_revisions

import brute

INDICATOR = [2.0, 1.0, 4.0, 3.0, 5.0]


def correlate(spark, series, window=5, indicator=INDICATOR):
    series = [None if s is None else [float(v) for v in s] for s in series]
    df = spark.createDataFrame([(i, s, "ok") for i, s in enumerate(series)],
                               "installation_id long, consumption array<double>, status string")
    values = {name: indicator for name in INDICATORS}
    rows = correlation_stage(df, values, window).orderBy("installation_id").collect()
    return [(r["unemployment_r"], r["unemployment_p"]) for r in rows]


def test_unit_cases(spark):
    got = correlate(spark, [[1, 2, 3, 4, 5], [1, 2, 3, 4, 5, 99], [4, 2, 8, 6, 10], [4, 5, 2, 3, 1],
                            [3, 3, 3, 3, 3], [1, 2, 3, 4], None])
    assert got[0][0] == pytest.approx(0.8) and got[0][1] == pytest.approx(0.104088, abs=1e-6)
    assert got[1] == pytest.approx(got[0])
    assert got[2][0] == pytest.approx(1.0) and got[2][1] == pytest.approx(0.0, abs=1e-9)
    assert got[3][0] == pytest.approx(-1.0) and got[3][1] == pytest.approx(0.0, abs=1e-9)
    assert got[4] == (None, None) and got[5] == (None, None) and got[6] == (None, None)


def test_constant_or_null_indicator_voids_only_itself(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0, 5.0], "ok")],
                               "installation_id long, consumption array<double>, status string")
    values = {"unemployment_rate": INDICATOR, "gas_price": [1.0, None, 2.0, 3.0, 4.0],
              "exchange_rate": [7.0] * 5, "cpi": INDICATOR}
    r = correlation_stage(df, values, 5).first()
    assert r["gas_price_r"] is None and r["exchange_r"] is None and r["gas_price_p"] is None
    assert r["unemployment_r"] == pytest.approx(0.8) and r["cpi_r"] == pytest.approx(0.8)


@pytest.mark.parametrize("r,n", [(0.2, 95), (0.0, 95), (0.2, 96), (0.55, 95), (-0.9, 40), (0.3, 10), (0.05, 7)])
def test_p_value_matches_integration(spark, r, n):
    df = spark.createDataFrame([(r,)], "r double")
    p = df.select(pearson_p_value(F.col("r"), n).alias("p")).first()["p"]
    assert p == pytest.approx(brute.t_two_sided_p(r, n), abs=1e-9)


def test_p_value_reference_points(spark):
    df = spark.createDataFrame([(0.2,), (0.0,)], "r double")
    ps = [row["p"] for row in df.select(pearson_p_value(F.col("r"), 95).alias("p")).collect()]
    assert ps[0] == pytest.approx(0.051988, abs=1e-6) and ps[1] == pytest.approx(1.0)
    p96 = df.select(pearson_p_value(F.col("r"), 96).alias("p")).first()["p"]
    assert p96 == pytest.approx(0.050736, abs=1e-6)


def test_correlation_job_against_brute_force(spark, sf001):
    rows = correlation.correlation_job(spark, sf001).collect()
    window = indicator_window(latest_revisions(tables.indicators(spark, sf001)))
    checked = 0
    for row in rows:
        c = row["consumption"]
        for name, prefix in (("unemployment_rate", "unemployment"), ("cpi", "cpi"), ("exchange_rate", "exchange")):
            y = window[name]
            if c is None or len(c) < 95 or len(set(c[:95])) == 1 or any(v is None for v in y):
                assert row[f"{prefix}_r"] is None
                continue
            assert row[f"{prefix}_r"] == pytest.approx(brute.pearson(c[:95], y), abs=1e-9)
            checked += 1
    assert checked > 100


def test_scaling_law(spark):
    base = [float((i * 37) % 11 + i) for i in range(5)]
    got = correlate(spark, [base, [3.5 * v for v in base]])
    assert got[0][0] == pytest.approx(got[1][0], abs=1e-12)


def test_missing_window_period_fails(spark):
    df = spark.createDataFrame([(p, 1.0, 1.0, 1.0, 1.0, None) for p in range(1, 95)],
                               "period int, unemployment_rate double, gas_price double, exchange_rate double, "
                               "cpi double, published_at timestamp")
    with pytest.raises(IncompleteIndicatorWindow):
        indicator_window(df)


def test_pair_round_trip(spark):
    df = spark.createDataFrame([(0.25, 0.014), (-0.5, 2.5e-07), (None, None), (1 / 3, 0.1 + 0.2)], "r double, p double")
    text = df.select("r", "p", format_pair(F.col("r"), F.col("p")).alias("t"))
    back = text.select("r", "p", "t", parse_pair(F.col("t")).alias("b")).collect()
    for row in back:
        if row["r"] is None:
            assert row["t"] == "None" and row["b"]["r"] is None
        else:
            assert (row["b"]["r"], row["b"]["p"]) == (row["r"], row["p"])
    legacy = spark.createDataFrame([("(0.25, 0.014)",), ("(-0.5, 2.5e-07)",), ("None",), ("(nan, nan)",)], "t string")
    parsed = [r["b"] for r in legacy.select(parse_pair(F.col("t")).alias("b")).collect()]
    assert (parsed[0]["r"], parsed[0]["p"]) == (0.25, 0.014)
    assert parsed[1]["p"] == 2.5e-07 and parsed[2]["r"] is None
    assert math.isnan(parsed[3]["r"]) and math.isnan(parsed[3]["p"])
